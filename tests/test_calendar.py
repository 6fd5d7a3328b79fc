"""The date dimension against a day-by-day computation in Python."""

from __future__ import annotations

import calendar
import datetime as dt

from facetline.plans.calendar import DATE_DIMENSION_COLUMNS, build_date_dimension, date_dimension

from tests.conftest import tables


def expected_row(d: dt.date) -> tuple:
    iso = d.isocalendar()
    last = calendar.monthrange(d.year, d.month)[1]
    return (d, d.year, (d.month - 1) // 3 + 1, d.month, d.day, iso[2], iso[1], d.strftime("%A"),
            d.strftime("%B"), d.year * 100 + d.month, iso[2] >= 6, d.day == last)


def test_days_match_python_calendar(spark):
    # Two overlapping spans, one across a leap day and a year end, and a one-day span.
    bounds = spark.createDataFrame(
        [(dt.date(2023, 12, 20), dt.date(2024, 3, 5)), (dt.date(2024, 2, 1), dt.date(2024, 2, 2)),
         (dt.date(2020, 12, 31), dt.date(2020, 12, 31))], "start_date date, end_date date")
    got = sorted(tuple(r) for r in date_dimension(bounds).select(*DATE_DIMENSION_COLUMNS).collect())
    days = {dt.date(2020, 12, 31)} | {dt.date(2023, 12, 20) + dt.timedelta(i) for i in range(77)}
    assert got == [expected_row(d) for d in sorted(days)]


def test_span_covers_every_order_day(spark):
    dim = build_date_dimension(spark, tables("odd"))
    n, lo, hi = dim.selectExpr("count(*)", "min(date)", "max(date)").first()
    assert n == (hi - lo).days + 1
    assert dim.select("date").distinct().count() == n
