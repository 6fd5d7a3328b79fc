"""Data-quality checks. Each returns the violating values with their row
counts; an empty result passes. Output columns: check_name, value, row_count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shape(df: DataFrame, check: str) -> DataFrame:
    return df.select(F.lit(check).alias("check_name"), F.col("value").cast("string"),
                     F.col("row_count").cast("bigint"))


def check_not_null(df: DataFrame, col: str, check: str | None = None) -> DataFrame:
    v = df.filter(F.col(col).isNull()).groupBy().agg(F.count(F.lit(1)).alias("row_count")) \
        .filter(F.col("row_count") > 0).select(F.lit(None).cast("string").alias("value"), "row_count")
    return _shape(v, check or f"not_null_{col}")


def check_unique(df: DataFrame, col: str, check: str | None = None) -> DataFrame:
    v = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")) \
        .agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
    return _shape(v, check or f"unique_{col}")


def check_accepted_values(df: DataFrame, col: str, values: Sequence, check: str | None = None) -> DataFrame:
    v = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)) \
        .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    return _shape(v, check or f"accepted_{col}")


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str,
                       check: str | None = None) -> DataFrame:
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    orphans = child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
    v = orphans.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    return _shape(v, check or f"relationship_{col}")
