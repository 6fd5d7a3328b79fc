"""Working hours and ticket labels checked against a minute-by-minute count."""

from __future__ import annotations

import datetime as dt
import unicodedata
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from facetline.plans.service import PRIORITY_RULES, resolve_hours, ticket_sla
from facetline.settings import LOCAL_ZONE, WORK_PERIODS

UTC = dt.timezone.utc
LOCAL = ZoneInfo(LOCAL_ZONE)


def brute_hours(created: dt.datetime, completed: dt.datetime | None) -> int:
    """Count working seconds second by second in local time (test oracle)."""
    if completed is None:
        return 0
    s = created.replace(tzinfo=UTC).astimezone(LOCAL).replace(tzinfo=None)
    e = completed.replace(tzinfo=UTC).astimezone(LOCAL).replace(tzinfo=None)
    total = dt.timedelta()
    day = dt.datetime(s.year, s.month, s.day)
    while day <= e:
        if day.weekday() < 5:
            for a, b in WORK_PERIODS:
                ps, pe = day + dt.timedelta(minutes=a), day + dt.timedelta(minutes=b)
                lo, hi = max(s, ps), min(e, pe)
                if hi > lo:
                    total += hi - lo
        day += dt.timedelta(days=1)
    minutes = int(total.total_seconds() / 60 + 0.5)
    return minutes // 60


def local(y, m, d, hh, mm, ss=0, us=0):
    """A local wall-clock time as the naive UTC instant the tables store."""
    return dt.datetime(y, m, d, hh, mm, ss, us, tzinfo=LOCAL).astimezone(UTC).replace(tzinfo=None)


def test_resolve_hours_matches_brute_force(spark):
    pairs = [
        (local(2024, 3, 1, 17, 0), local(2024, 3, 4, 10, 30)),    # Friday evening to Monday morning: 2
        (local(2024, 3, 4, 12, 45), local(2024, 3, 4, 15, 0)),    # lunch break start: 1
        (local(2024, 3, 2, 10, 0), local(2024, 3, 3, 16, 0)),     # weekend only: 0
        (local(2024, 3, 4, 8, 0), local(2024, 3, 4, 8, 30)),      # before opening: 0
        (local(2024, 3, 4, 10, 0), local(2024, 3, 4, 9, 0)),      # completed before creation: 0
        (local(2024, 3, 4, 9, 0), None),                          # still open: 0
        (local(2024, 3, 4, 9, 0), local(2024, 3, 4, 9, 59, 30)),  # 59.5 minutes round up to an hour
        (local(2024, 3, 4, 9, 0), local(2024, 3, 4, 9, 59, 29, 999999)),
        (local(2023, 12, 29, 18, 50), local(2024, 1, 11, 10, 30)),
        (local(2024, 2, 28, 11, 0), local(2024, 3, 12, 13, 45)),
    ]
    df = spark.createDataFrame(pairs, "created timestamp_ntz, completed timestamp_ntz")
    got = [r[0] for r in df.select(resolve_hours(F.col("created"), F.col("completed"))).collect()]
    assert got == [brute_hours(a, b) for a, b in pairs]
    assert got[:2] == [2, 1]


def test_ticket_labels_ignore_unicode_form_case_and_padding(spark):
    text = "Gấp - ảnh hưởng bán hàng"
    rows = [
        ("r1", f"  {unicodedata.normalize('NFD', text)} ", "✅ Đã hoàn thành", local(2024, 3, 4, 9, 0),
         local(2024, 3, 4, 12, 0), None, dt.datetime(2024, 3, 5)),
        ("r2", "ẢNH HƯỞNG ĐẾN CÔNG VIỆC TRONG TUẦN", unicodedata.normalize("NFD", "❌ Đã hủy"),
         local(2024, 3, 4, 9, 0), None, None, dt.datetime(2024, 3, 5)),
        ("r3", None, "Closed", local(2024, 3, 4, 9, 0), local(2024, 3, 4, 10, 0), None, dt.datetime(2024, 3, 5)),
        ("r4", "Cần sớm trong ngày", "closed", local(2024, 3, 4, 9, 0), local(2024, 3, 8, 17, 0), None,
         dt.datetime(2024, 3, 5)),
    ]
    df = spark.createDataFrame(rows, "record_id string, ticket_priority string, ticket_status string, "
                                     "created_time timestamp_ntz, completed_at timestamp_ntz, "
                                     "completed_time timestamp_ntz, _db_updated_at timestamp_ntz")
    got = {r.record_id: (r.priority, r.status, r.resolve_hours, r.sla_met) for r in ticket_sla(df).collect()}
    assert got == {
        "r1": ("Critical", "Closed", 3, True),
        "r2": ("Medium", "Cancelled", 0, None),
        "r3": ("Unknown", "Closed", 1, None),
        "r4": ("High", "Closed", 39, False),
    }
    assert PRIORITY_RULES[0][2] == "Critical"
