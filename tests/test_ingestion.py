"""Loads merged into a table store: replays, late pages, cursors and streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from facetline.plans.ingestion import TICKETS, ERP_ORDERS, ingest, merge_batch
from facetline.sinks.merge import TableStore
from facetline.sources.tables import read_table
from facetline.streaming.upsert import run_upsert
from facetline.plans.ingestion import CHAT_MESSAGES
from tests.conftest import tables


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp")))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replaying_a_batch_changes_nothing(spark):
    raw = read_table(spark, tables("sf0.01"), "tickets")
    once = merge_batch(None, raw, TICKETS)
    twice = merge_batch(once, raw, TICKETS)
    cols = ["record_id", "ticket_status", "_db_updated_at"]
    assert _rows(once, cols) == _rows(twice, cols)


def test_old_batch_never_replaces_newer_version(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    schema = ("record_id string, ticket_name string, ticket_priority string, ticket_status string, "
              "created_time timestamp_ntz, completed_at timestamp_ntz, completed_time timestamp_ntz, "
              "_db_updated_at timestamp_ntz")
    new = spark.createDataFrame([("a", "n", "p", "new", t0, None, None, t1)], schema)
    old = spark.createDataFrame([("a", "n", "p", "old", t0, None, None, t0),
                                 ("b", "n", "p", "only", t0, None, None, t0)], schema)
    merged = merge_batch(merge_batch(None, new, TICKETS), old, TICKETS)
    assert _rows(merged, ["record_id", "ticket_status"]) == [("a", "new"), ("b", "only")]


def test_cursor_resumes_after_the_last_load(spark):
    raw = read_table(spark, tables("sf0.01"), "erp_orders")
    store = _store(spark)
    split = raw.agg(F.expr("percentile_approx(modified, 0.5)")).first()[0]
    first = raw.filter(F.col("modified") <= F.lit(split))
    ingest(store, ERP_ORDERS, first)
    cursor = store.read_state("erp_orders")["cursor"]
    assert cursor["modified"] is not None
    # The second load sees the whole input again: rows at or before the cursor
    # are skipped, and the result equals one load of everything.
    out = ingest(store, ERP_ORDERS, raw)
    full = merge_batch(None, raw, ERP_ORDERS)
    cols = ["name", "modified", "_db_updated_at"]
    assert _rows(out, cols) == _rows(full, cols)


def test_stream_restart_gives_the_same_table(spark):
    src = tempfile.mkdtemp(prefix="landed-")
    raw = read_table(spark, tables("sf0.01"), "chat_messages")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(os.path.join(src, "part0"))
    folder0 = os.path.join(src, "part0")
    for f in os.listdir(folder0):
        if f.endswith(".parquet"):
            os.rename(os.path.join(folder0, f), os.path.join(src, f"chat_messages-a-{f}"))
    store, ck = _store(spark), os.path.join(src, "_checkpoint")
    run_upsert(spark, src, store, CHAT_MESSAGES, ck)
    # More files land, including a replay of the first half; the stream restarts
    # from its checkpoint.
    for i, part in enumerate([halves[1], halves[0]]):
        d = os.path.join(src, f"part{i + 1}")
        part.write.parquet(d)
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.rename(os.path.join(d, f), os.path.join(src, f"chat_messages-b{i}-{f}"))
    out = run_upsert(spark, src, store, CHAT_MESSAGES, ck)
    full = merge_batch(None, raw, CHAT_MESSAGES)
    cols = ["id", "conversation_id", "page_id", "_db_updated_at"]
    assert _rows(out, cols) == _rows(full, cols)


def test_error_flag_fails_the_load(spark):
    from facetline.plans.ingestion import JOURNAL_DOCS
    raw = read_table(spark, tables("sf0.001"), "journal_docs").withColumn("success", F.lit(False))
    with pytest.raises(Exception):
        merge_batch(None, raw, JOURNAL_DOCS).collect()
