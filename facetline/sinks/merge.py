"""Merges as pure DataFrame functions, plus a Parquet table store.

Parquet has no ``MERGE``; a merge is computed as a new DataFrame and written
to a new version folder. The reader switches to it only after the write has
committed, so a lost executor or a failed write never leaves a half table, and
a path being read is never overwritten. Tables that grow are merged part by part:
a load reads and writes only the parts that its rows belong to.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, adding missing ones as NULL."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            # Equal types may differ in whether they allow NULLs, which no cast can change.
            same = df.schema[f.name].dataType.simpleString() == f.dataType.simpleString()
            cols.append(F.col(f.name) if same else F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           order: Sequence[Column]) -> DataFrame:
    """Whole-row merge on ``keys``.

    Target and batch rows are pooled and the first row per key under
    ``order`` wins; on a full tie the batch row wins. Keys absent from the
    batch survive, and merging the same batch again changes nothing. Columns
    that only one side has stay, as NULL in the other's rows.
    """
    src = batch.withColumn("_from_batch", F.lit(1))
    if target is not None:
        kept = [f for f in target.schema.fields if f.name not in batch.columns]
        schema = StructType([*batch.schema.fields, *kept])
        src = align(target, schema).withColumn("_from_batch", F.lit(0)).unionByName(src, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(*order, F.col("_from_batch").desc())
    return (src.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .drop("_rn", "_from_batch"))


def delete_insert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then insert every
    batch row (the key need not be unique). New batch columns are appended."""
    if target is None:
        return batch
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def replace_table(target: DataFrame | None, df: DataFrame, full_refresh: bool = False) -> DataFrame:
    """All rows of ``df`` in place of the target's. New columns are added;
    columns the target has and ``df`` lacks stay, as NULL. A full refresh
    takes ``df``'s schema as it is."""
    if target is None or full_refresh:
        return df
    kept = [f for f in target.schema.fields if f.name not in df.columns]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in kept])


def daily_snapshot(history: DataFrame | None, current: DataFrame, keys: Sequence[str],
                   order: Sequence[Column], day_col: str = "snapshot_date") -> DataFrame:
    """Upsert current rows into the history on ``keys + day``; rows of other
    days are untouched and keys already recorded for the day survive."""
    return upsert(history, current, [day_col, *keys], order)


# Rows that one task may write whatever their size; loads that would give a task more are cut by bytes.
TASK_ROWS = 100_000
# Folder name that Spark gives to a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _part_name(by: str) -> Column:
    return F.coalesce(F.col(by).cast("string"), F.lit(NO_VALUE))


class TableStore:
    """Versioned Parquet tables under one root folder.

    ``write`` stores a new version folder and then appends its name to the
    table's commit log; ``read`` follows the newest logged version. Cursors
    and other small job state are an append-only log of JSON snapshots beside
    the versions. Every file is written by Spark's own commit protocol, so the
    root may be any file system the cluster reads (HDFS, object stores): a
    failed write leaves no log entry and readers keep the previous version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _newest(self, log: str, schema: str):
        try:
            entries = self.spark.read.schema(schema).json(log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing committed yet
        rows = entries.orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0] if rows else None

    def _append(self, log: str, value: str, field: str) -> None:
        entry = self.spark.createDataFrame([(time.time_ns(), value)], f"seq long, {field} string")
        entry.coalesce(1).write.mode("append").json(log)

    def current_version(self, name: str) -> str | None:
        row = self._newest(f"{self._table_dir(name)}/_versions", "seq long, version string")
        return None if row is None else row["version"]

    def read(self, name: str) -> DataFrame | None:
        version = self.current_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(f"{self._table_dir(name)}/{version}")

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        version = f"v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self._table_dir(name)}/{version}")
        self._append(f"{self._table_dir(name)}/_versions", version, "version")
        return version

    def _loads(self, name: str) -> tuple[StructType | None, dict[str, list[str]]]:
        """Schema of a table in parts, and the loads it consists of, each with the parts that later ones replaced."""
        try:
            log = self.spark.read.schema("seq long, load string, schema string, parts array<string>").json(f"{self._table_dir(name)}/_loads")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, {}
        parts = log.select("seq", "load", "schema", F.explode("parts").alias("part"))
        replaced = F.col("seq") < F.max("seq").over(Window.partitionBy("part"))
        loads = parts.withColumn("replaced", replaced).groupBy("seq", "load", "schema").agg(
            F.collect_list(F.when(F.col("replaced"), F.col("part"))).alias("gone"), F.bool_and("replaced").alias("all_gone")).where("not all_gone").collect()
        if not loads:
            return None, {}
        return StructType.fromJson(json.loads(max(loads, key=lambda r: r["seq"])["schema"])), {r["load"]: r["gone"] for r in loads}

    def read_parts(self, name: str, by: str, only: Sequence[str] | None = None) -> DataFrame | None:
        """The table that ``merge_parts`` keeps, or ``only`` some of its parts; None before the first load."""
        schema, loads = self._loads(name)
        if schema is None:
            return None
        root, part = self._table_dir(name), _part_name(by)
        # Conditions on folder names alone: files of other parts are never opened.
        table = self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/_load={load}" for load in loads])
        for load, gone in loads.items():
            if gone:
                table = table.where((F.col("_load") != load) | ~part.isin(gone))
        if only is not None:
            table = table.where(part.isin(list(only)))
        return table.select(*schema.names)

    def merge_parts(self, name: str, batch: DataFrame, by: str, keys: Sequence[str],
                    merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Merge ``batch`` into the parts of the table that it touches; the files of all others stay as they are.

        ``by`` is the column that names a row's part: a day, or a value that follows from the key, so that all
        versions of a row meet in one part. ``merge`` gets the stored rows of the touched parts and the batch, and
        must leave a row in each of them. New files go beside the old ones; readers follow the log of loads, which
        is written last, so they see a load whole or not at all. Files that a load replaces are not deleted here:
        someone may still read them, and only their owner knows how long to keep them.
        """
        counts = {r["part"]: r["count"] for r in batch.groupBy(_part_name(by).alias("part")).count().collect()}
        if not counts:
            return
        stored, largest, total = self.read_parts(name, by, list(counts)), max(counts.values()), sum(counts.values())
        if stored is not None:
            known = stored.groupBy(by).count().agg(F.max("count").alias("largest"), F.sum("count").alias("total")).first()
            largest, total = largest + (known["largest"] or 0), total + (known["total"] or 0)
        merged = merge(stored, batch)
        if stored is not None:
            merged = merged.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema.fields if f.name not in merged.columns])
        load, tasks = uuid.uuid4().hex, max(self.spark.sparkContext.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        rows = merged.withColumn("_load", F.lit(load))
        if max(largest, total / tasks) > TASK_ROWS and self.spark.conf.get("spark.sql.adaptive.enabled") == "true":
            # Spark cuts large parts and joins small ones, so that every task sorts and writes about the same number of
            # bytes, however wide the rows are.
            dealt = rows.hint("rebalance", by)
        else:
            # Small parts are written side by side; without adaptive execution, a large one is written by several tasks.
            dealt = rows.repartition(tasks, by, F.pmod(F.xxhash64(*keys), F.lit(-(-largest // TASK_ROWS))))
        dealt.write.mode("append").partitionBy("_load", by).parquet(self._table_dir(name))
        entry = self.spark.createDataFrame([(time.time_ns(), load, merged.schema.json(), sorted(counts))],
                                           "seq long, load string, schema string, parts array<string>")
        entry.coalesce(1).write.mode("append").json(f"{self._table_dir(name)}/_loads")

    def read_state(self, name: str) -> dict:
        row = self._newest(f"{self._table_dir(name)}/_state", "seq long, state string")
        return {} if row is None else json.loads(row["state"])

    def write_state(self, name: str, state: dict) -> None:
        self._append(f"{self._table_dir(name)}/_state", json.dumps(state, default=str), "state")
