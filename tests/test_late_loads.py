"""Loads in landing order, failed pages and message tables of several files."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from facetline.plans.ingestion import (
    CHAT_MESSAGES, ERP_ORDERS, JOURNAL_DOCS, LEADS, STOREFRONT_ORDERS, ingest, ingest_landed, merge_batch,
)
from facetline.plans.messages import stream_chat_messages
from facetline.sinks.merge import TableStore, upsert
from facetline.sources.tables import read_table
from tests.conftest import tables


def newest(df, res):
    return sorted(tuple(map(str, r)) for r in df.select(*res.keys, *res.order).collect())


@pytest.mark.parametrize("res", [STOREFRONT_ORDERS, ERP_ORDERS, LEADS], ids=lambda r: r.table)
def test_loads_in_landing_order_equal_one_full_load(spark, tmp_path, res):
    raw = read_table(spark, tables("sf0.01"), res.table)
    cuts = raw.agg(F.expr("percentile(unix_micros(cast(_db_updated_at as timestamp)), array(0.25, 0.5, 0.75))")).first()[0]
    landed = F.expr("unix_micros(cast(_db_updated_at as timestamp))")
    store, low = TableStore(spark, str(tmp_path)), None
    for high in [*cuts, None]:
        part = raw if low is None else raw.filter(landed > low)
        out = ingest(store, res, part if high is None else part.filter(landed <= high))
        low = high
    assert newest(out, res) == newest(merge_batch(None, raw, res), res)


def test_failed_page_stops_the_load_even_without_an_id(spark, tmp_path):
    pages = read_table(spark, tables("sf0.001"), "journal_docs").limit(3).withColumn("success", F.lit(True))
    failed = pages.limit(1).withColumn("id", F.lit(None).cast("string")).withColumn("success", F.lit(False))
    pages.write.parquet(f"{tmp_path}/good/journal_docs.parquet")
    pages.unionByName(failed).write.parquet(f"{tmp_path}/bad/journal_docs.parquet")
    assert ingest_landed(spark, f"{tmp_path}/good", JOURNAL_DOCS).count() == 3
    with pytest.raises(PySparkException):
        ingest_landed(spark, f"{tmp_path}/bad", JOURNAL_DOCS)


def test_message_table_of_several_files_streams_like_one(spark, tmp_path):
    raw = read_table(spark, tables("sf0.001"), "chat_messages")
    raw.repartition(4).write.parquet(f"{tmp_path}/landed/chat_messages.parquet")
    for _ in range(2):
        out = stream_chat_messages(spark, f"{tmp_path}/landed", f"{tmp_path}/store", f"{tmp_path}/checkpoint")
        assert newest(out, CHAT_MESSAGES) == newest(merge_batch(None, raw, CHAT_MESSAGES), CHAT_MESSAGES)


def test_columns_that_a_batch_lacks_survive(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, extra string, t int")
    merged = upsert(target, spark.createDataFrame([(2, 2, "n")], "k int, t int, new string"), ["k"], [F.col("t").desc()])
    assert sorted((r.k, r.extra, r.t, r.new) for r in merged.collect()) == [(1, "a", 1, None), (2, None, 2, "n")]
