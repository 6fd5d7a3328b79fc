"""Jobs that keep tables between runs: chat conversations, the inbox mart and the stock history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from facetline.plans.catalog import variant_prices
from facetline.plans.chat import backfill_chat_month, chat_page_cursors, inbox_conversations, load_conversations, load_inbox, stored_conversations
from facetline.plans.staging import current_conversations
from facetline.plans.inventory import record_stock, snapshot_stock_daily
from facetline.sinks.merge import TableStore
from facetline.sources.tables import read_table
from tests.conftest import tables
from tests.raw_rows import raw_table

DAY = dt.datetime(2024, 5, 1)


def rows(df, *columns):
    return sorted(tuple(map(str, r)) for r in (df.select(*columns) if columns else df).collect())


def test_inbox_runs_in_load_order_equal_a_full_build(spark, tmp_path):
    source, store = read_table(spark, tables("sf0.001"), "chat_conversations"), TableStore(spark, str(tmp_path))
    for until in ("2023-09-01", "2024-06-01", "2100-01-01"):
        out = load_inbox(store, source.filter(F.col("_db_updated_at") < F.lit(until).cast("timestamp_ntz")))
    columns = ["conversation_id", "page_id", "message_count", "updated_at"]
    assert rows(out, *columns) == rows(inbox_conversations(source), *columns)


def test_month_backfill_fills_the_table_and_leaves_cursors(spark, tmp_path):
    source, store = read_table(spark, tables("sf0.01"), "chat_conversations"), TableStore(spark, str(tmp_path))
    in_month = (F.col("updated_at") >= "2024-06-01") & (F.col("updated_at") < "2024-07-01")
    load_conversations(store, source.filter(~in_month), "2023-03-01")
    cursors = rows(store.read("page_cursors"), "page_id", "cursor")
    assert cursors == rows(chat_page_cursors(source.filter(~in_month), "2023-03-01"))
    merged = backfill_chat_month(store, source, "2024-06-01")
    assert merged.count() == source.filter(in_month & F.col("id").isNotNull()).select("id", "page_id").distinct().count() > 0
    key = ["id", "page_id", "updated_at", "message_count"]
    assert rows(stored_conversations(store), *key) == rows(current_conversations(source), *key)
    assert rows(store.read("page_cursors"), "page_id", "cursor") == cursors
    # A page that sends nothing keeps its cursor, and an older load moves none back.
    load_conversations(store, source.filter(F.col("updated_at") < "2023-06-01"), "2023-03-01")
    assert rows(store.read("page_cursors"), "page_id", "cursor") == cursors


def test_a_chat_page_that_failed_goes_on_from_its_own_cursor(spark, tmp_path):
    source, store = read_table(spark, tables("sf0.001"), "chat_conversations"), TableStore(spark, str(tmp_path))
    key, early = ["id", "page_id", "updated_at", "message_count"], F.col("updated_at") < "2024-01-01"
    bad = source.filter(early).groupBy("page_id").count().orderBy(F.desc("count")).first()["page_id"]
    load_conversations(store, source.filter(early))
    before = {r.page_id: r.cursor for r in store.read("page_cursors").collect()}
    # The page's last response is made to fail, as a rejected token would make it.
    failed = (F.col("page_id") == bad) & (F.col("updated_at") == source.filter(F.col("page_id") == bad).agg(F.max("updated_at")).first()[0])
    load_conversations(store, source.withColumn("success", ~failed))
    after = {r.page_id: r.cursor for r in store.read("page_cursors").collect()}
    assert after[bad] == before[bad] and all(after[p] >= before[p] for p in before) and after != before
    expected = source.filter(early | (F.col("page_id") != bad))
    assert rows(stored_conversations(store), *key) == rows(current_conversations(expected), *key)
    load_conversations(store, source)
    assert rows(stored_conversations(store), *key) == rows(current_conversations(source), *key)


def test_stock_history_merges_runs_of_one_day(spark, tmp_path):
    reading = lambda loc, hour, quantity: {"loc_id": loc, "variant_id": 5, "qty_available": quantity, "_db_updated_at": DAY + dt.timedelta(hours=hour)}
    runs = [[reading(1, 1, 10), reading(2, 1, 20), reading(1, 30, 5)], [reading(1, 9, 11), reading(1, 8, 99)], [reading(1, 2, 77)]]
    store = TableStore(spark, str(tmp_path))
    for run in runs:
        out = record_stock(store, raw_table(spark, "stock_levels", *run))
    assert sorted((r.snapshot_date.day, r.loc_id, r.qty_available) for r in out.collect()) == [(1, 1, 11), (1, 2, 20), (2, 1, 5)]
    assert rows(out) == rows(snapshot_stock_daily(raw_table(spark, "stock_levels", *sum(runs, []))))


def test_prices_report_their_branch(spark):
    variants = spark.createDataFrame([(v, p, Decimal(1000)) for v, p in ((1, 1), (2, 1), (3, 2), (4, 3))], "variant_id long, product_id long, price decimal(20,4)")
    deals = spark.createDataFrame([(1, Decimal(10), None, DAY), (1, Decimal(20), DAY, None), (1, Decimal(90), None, DAY - dt.timedelta(1)), (3, Decimal(50), DAY + dt.timedelta(1), None)],
                                  "product_id long, discount_percent decimal(20,4), starts_at timestamp_ntz, ends_at timestamp_ntz")
    own = spark.createDataFrame([(2, Decimal(700)), (1, Decimal(0)), (3, Decimal(1))], "variant_id long, sale_price decimal(20,4)")
    found = {r.variant_id: (int(r.sale_price), r.price_branch) for r in variant_prices(variants, deals, own, DAY).collect()}
    assert found == {1: (800, "collection"), 2: (700, "override"), 3: (840, "default"), 4: (840, "default")}
