"""Date dimension: one row per calendar day over the span the orders cover.

The span comes from the data (the earliest and latest local business dates of
storefront and ERP orders), so the dimension grows with the history. Its size
is the number of days, a few thousand even for decades, so the days are
generated from one bounds row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.timefn import local_date
from facetline.sources.tables import RawTables

DATE_DIMENSION_COLUMNS = ["date", "year", "quarter", "month", "day_of_month", "iso_weekday", "iso_week",
                          "day_name", "month_name", "year_month", "is_weekend", "is_month_end"]


def date_dimension(bounds: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Every day from ``start`` to ``end`` (inclusive) of each bounds row.

    ISO weekday runs 1 (Monday) to 7 (Sunday); ``iso_week`` is the ISO-8601
    week number; ``year_month`` is ``YYYYMM`` as an integer.
    """
    days = bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias("date")).distinct()
    d = F.col("date")
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), (F.weekday(d) + 1).alias("iso_weekday"),
        F.weekofyear(d).alias("iso_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.year(d) * 100 + F.month(d)).alias("year_month"),
        (F.weekday(d) >= 5).alias("is_weekend"), (d == F.last_day(d)).alias("is_month_end"))


def order_date_bounds(shop_orders: DataFrame, erp_orders: DataFrame) -> DataFrame:
    """One row: the earliest and latest local business date of any order version."""
    dates = (shop_orders.select(local_date("created_at").alias("d"))
             .unionByName(erp_orders.select(local_date("creation").alias("d"))))
    return dates.agg(F.min("d").alias("start_date"), F.max("d").alias("end_date")).filter(
        F.col("start_date").isNotNull())


def build_date_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar days spanning the order history."""
    t = RawTables(spark, tables)
    return date_dimension(order_date_bounds(t.shop_orders, t.erp_orders)).select(*DATE_DIMENSION_COLUMNS)
