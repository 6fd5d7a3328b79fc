"""Newest-row selection per business key.

``row_number() = 1`` right next to the window lets Spark insert a partial
group limit before the shuffle, so every map task sends at most one row per
key: a hot key costs one row per task, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetline.functions.casts import _col


def _order(order: Sequence) -> list[Column]:
    cols = []
    for o in order:
        if isinstance(o, str):
            cols.append(F.col(o).desc_nulls_last())
        else:
            cols.append(o)
    return cols


def latest_by_key(df: DataFrame, keys: Sequence, order: Sequence,
                  drop_null_keys: bool = True, drop_blank: bool = False) -> DataFrame:
    """One row per key: the first row under ``order``.

    ``order`` items given as column names sort descending with NULLs last
    ("newest first"); Column items are used as they are. Rows whose key is
    NULL (or blank, with ``drop_blank``) are dropped first.
    """
    key_cols = [_col(k) for k in keys]
    if drop_null_keys:
        for k in key_cols:
            df = df.filter(k.isNotNull())
            if drop_blank:
                df = df.filter(F.trim(k.cast("string")) != "")
    w = Window.partitionBy(*key_cols).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_k_with_ties(df: DataFrame, keys: Sequence, order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` per key, ties sharing a rank (so more than k may stay)."""
    w = Window.partitionBy(*[_col(c) for c in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)
