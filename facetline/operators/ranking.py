"""Gap-free global ranking without a single-task window.

A bare ``Window.orderBy`` moves every row into one task. Instead the rows are
range-partitioned on the sort key (Spark samples the key to balance the
ranges), sorted inside each range, and numbered by position. Each range's
offset is the count of all earlier ranges; the offset table has one row per
partition, so its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetline.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_index(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                 total_col: str = "total", partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank over ``order`` (which must be a total order) and the row count."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    # Materialise once so that counts and positions come from the same rows.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias(total_col),
    )
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))
