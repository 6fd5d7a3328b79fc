"""Merges into stored tables: upsert, delete-insert, replace and daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from facetline.sinks.merge import TableStore, daily_snapshot, delete_insert, replace_table, upsert


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_upsert_batch_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (None, "n", 10)], "k int, v string, t int")
    batch = spark.createDataFrame([(1, "A", 10), (3, "c", 5), (2, "old", 9)], "k int, v string, t int")
    order = [F.col("t").desc_nulls_last()]
    once = upsert(target, batch, ["k"], order)
    assert rows(once, "k", "v") == sorted([(1, "A"), (2, "b"), (3, "c"), (None, "n")], key=repr)
    twice = upsert(once, batch, ["k"], order)
    assert rows(twice, "k", "v", "t") == rows(once, "k", "v", "t")


def test_upsert_into_nothing_keeps_newest_per_key(spark):
    batch = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (1, "y", 2)], "k int, v string, t int")
    out = upsert(None, batch, ["k"], [F.col("t").desc()])
    assert rows(out, "k", "v") == [(1, "y")]


def test_delete_insert_keeps_every_batch_row(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    batch = spark.createDataFrame([(1, "x", 1), (1, "x", 1)], "k int, v string, extra int")
    out = delete_insert(target, batch, ["k"])
    assert rows(out, "k", "v", "extra") == sorted([(1, "x", 1), (1, "x", 1), (2, "c", None)], key=repr)


def test_replace_table_keeps_vanished_columns_as_null(spark):
    target = spark.createDataFrame([(1, "a", 5)], "k int, v string, gone int")
    df = spark.createDataFrame([(2, "b", True)], "k int, v string, new boolean")
    out = replace_table(target, df)
    assert out.columns == ["k", "v", "new", "gone"]
    assert rows(out, "k", "v", "new", "gone") == [(2, "b", True, None)]
    assert replace_table(target, df, full_refresh=True).columns == ["k", "v", "new"]


def test_daily_snapshot_replaces_only_the_same_day(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    history = spark.createDataFrame([(d1, 1, 5), (d2, 1, 6), (d2, 2, 7)], "snapshot_date date, k int, q int")
    current = spark.createDataFrame([(d2, 1, 60)], "snapshot_date date, k int, q int")
    out = daily_snapshot(history, current, ["k"], [F.lit(0)])
    assert rows(out, "snapshot_date", "k", "q") == sorted([(d1, 1, 5), (d2, 1, 60), (d2, 2, 7)], key=repr)


def files(root):
    return {str(p.relative_to(root)) for p in root.rglob("*.parquet")}


def test_merging_parts_leaves_other_days_and_readers_alone(spark, tmp_path):
    store, order = TableStore(spark, str(tmp_path)), [F.col("t").desc_nulls_last()]
    days = [dt.date(2024, 1, n) for n in (1, 2, 3)]
    merge = lambda target, batch: upsert(target, batch, ["k"], order)
    load = lambda given, schema="day date, k int, t int": store.merge_parts("stock", spark.createDataFrame(given, schema), "day", ["k"], merge)
    assert store.read_parts("stock", "day") is None
    load([])
    load([(days[0], 1, 1), (days[1], 2, 1), (None, 9, 1)])
    before, old = files(tmp_path), store.read_parts("stock", "day")
    load([(days[1], 2, 5), (days[1], 3, 1), (days[2], 4, 1)])
    # New files lie in the touched days alone, and nothing that a reader may hold has gone.
    added = files(tmp_path) - before
    assert before <= files(tmp_path) and {x.split("/")[2] for x in added} == {"day=2024-01-02", "day=2024-01-03"}
    assert rows(old) == rows(spark.createDataFrame([(days[0], 1, 1), (days[1], 2, 1), (None, 9, 1)], "day date, k int, t int"))
    expected = [(days[0], 1, 1), (days[1], 2, 5), (days[1], 3, 1), (days[2], 4, 1), (None, 9, 1)]
    assert rows(store.read_parts("stock", "day")) == sorted(expected, key=repr)
    # A column that a later load brings is NULL elsewhere; one that it lacks stays.
    load([(days[0], 1, 7, "new")], "day date, k int, t int, note string")
    load([(days[0], 5, 7)])
    found = {r.k: (r.t, r.note) for r in store.read_parts("stock", "day").collect()}
    assert found == {1: (7, "new"), 2: (5, None), 3: (1, None), 4: (1, None), 5: (7, None), 9: (1, None)}


def test_a_large_part_is_written_by_several_tasks(spark, tmp_path):
    store, n = TableStore(spark, str(tmp_path)), 150_000
    batch = spark.range(n).select("id", F.lit(0).alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        store.merge_parts("wide", batch, "part", ["id"], lambda target, new: upsert(target, new, ["id"], []))
    finally:
        spark.conf.set(size, before)
    table = store.read_parts("wide", "part")
    written = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert sum(written) == n == table.distinct().count()
    assert max(written) <= n / 3
