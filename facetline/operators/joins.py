"""Join patterns: tombstones, membership flags, reconciliation and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetline.functions.documents import json_field


def apply_tombstones(df: DataFrame, deleted: DataFrame, doctype: str, key: str = "name", guard: str | None = None) -> DataFrame:
    """Drop rows that have an unrestored tombstone of ``doctype`` for their key.

    ``restored`` NULL or 0 keeps the tombstone active; 1 restores the row. With ``guard``, a column of ``df``, a
    tombstone counts only if the copy of the deleted document in its ``data`` has the same value there: names may be
    given again to other documents. A copy that is broken or lacks the field matches nothing.
    The tombstone side is reduced to distinct keys before the anti join.
    """
    active = deleted.filter((F.col("deleted_doctype") == doctype) & (F.col("restored").isNull() | (F.col("restored") == 0)))
    on = {"_tomb_key": (F.col("deleted_name"), key)}
    if guard is not None:
        on["_tomb_guard"] = (json_field(F.try_parse_json("data"), guard, df.schema[guard].dataType.simpleString()), guard)
    active = active.select(*[value.alias(name) for name, (value, _) in on.items()]).distinct()
    same = [df[column] == active[name] for name, (_, column) in on.items()]
    return df.join(active, same, "left_anti")


def anti_join(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None, null_aware: bool = False) -> DataFrame:
    """Left rows whose ``key`` does not occur on the right.

    ``null_aware`` gives the answer of SQL's ``NOT IN``: one NULL on the right leaves no row, and a left NULL stays only
    if the right side is empty. Both facts come from one aggregate, so the join itself stays a hash join on the key.
    """
    keys = right.select(F.col(right_key or key).alias("_key"))
    kept = left.join(keys.distinct(), left[key] == F.col("_key"), "left_anti")
    if not null_aware:
        return kept
    missing = keys.agg(F.coalesce(F.bool_or(F.col("_key").isNull()), F.lit(False))).scalar()
    empty = keys.agg(F.count("*") == 0).scalar()
    return kept.filter(empty | (~missing & F.col(key).isNotNull()))


def first_on_or_after(left: DataFrame, right: DataFrame, key: str, left_time: str,
                      right_time: str, right_value: str, out: str) -> DataFrame:
    """As-of lookup: for each left row, the earliest right ``right_value`` at or
    after ``left_time`` with the same key (NULL if none).

    Both sides are unioned into one time line per key and a backward-looking
    ``first(ignorenulls)`` runs over it in descending time, so no pairs are
    formed: cost is one shuffle and a sort, even for hot keys.
    """
    l = left.select("*", F.col(key).alias("_k"), F.col(left_time).alias("_t"),
                    F.lit(None).cast(right.schema[right_value].dataType).alias("_v"),
                    F.lit(1).alias("_side"))
    r = right.select(F.col(key).alias("_k"), F.col(right_time).alias("_t"),
                     F.col(right_value).alias("_v"), F.lit(0).alias("_side"))
    for c in l.columns:
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast(l.schema[c].dataType))
    u = l.unionByName(r.select(*l.columns))
    w = (Window.partitionBy("_k").orderBy(F.col("_t").desc(), F.col("_side").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = u.withColumn(out, F.last("_v", ignorenulls=True).over(w))
    return found.filter(F.col("_side") == 1).drop("_k", "_t", "_v", "_side")


def join_on_or_after(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str) -> DataFrame:
    """Pairs of a left row and each right row of the same ``key`` at or after the left row's time.

    Rows meet in the months of the right side's times: a left row goes to every month from its own on, a right row
    to its own alone. A key that holds much of either side is thereby spread over as many groups as there are
    months. Rows without a key or time have no pairs. Column names must differ but for the key's.
    """
    def month(c):
        return F.year(c) * 12 + F.month(c)

    # Two numbers: the months that any right row falls into.
    span = right.agg(F.min(month(right_time)).alias("first"), F.max(month(right_time)).alias("last")).first()
    if span["first"] is None:
        return left.join(right.limit(0), key)
    start = F.greatest(month(left_time), F.lit(span["first"]))
    reach = left.where(F.col(key).isNotNull() & (start <= span["last"])).withColumn("_month", F.explode(F.sequence(start, F.lit(span["last"]))))
    return reach.join(right.withColumn("_month", month(right_time)), [key, "_month"]).where(F.col(right_time) >= F.col(left_time)).drop("_month")
