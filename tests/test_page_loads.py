"""Order pages and nested orders: every way of landing ends in the same tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from facetline.plans.ingestion import STOREFRONT_ORDERS, merge_batch, stored_table
from facetline.plans.nested_loads import DOCUMENTS, ITEMS, ORDERS, load_orders_and_items
from facetline.plans.page_loads import QUARANTINE, load_order_pages
from facetline.sinks.merge import TableStore
from facetline.sources.pages import page_text
from facetline.sources.tables import read_table
from tests.conftest import tables

T0 = dt.datetime(2024, 1, 1, 8, 30, 0, 123456)


def whole(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_pages_load_exactly_and_broken_ones_are_set_aside(spark, tmp_path):
    orders = read_table(spark, tables("sf0.001"), "shop_orders")
    pages = orders.groupBy((F.col("id") % 9).alias("page_no")).agg(page_text(F.collect_list(F.struct(*orders.columns)), "orders").alias("body"))
    given = {r.page_no: r.body for r in pages.collect()}
    # Pages made up for the test: cut off near the end, no text, another envelope, an empty list.
    texts = {n: t[:-3] if n in (2, 5) else t for n, t in given.items()} | {20: None, 21: "{}", 22: '{"orders": []}', 23: "[1", 24: ""}
    store, landed = TableStore(spark, str(tmp_path)), list(texts.items())
    random.Random(1).shuffle(landed)
    reports = {}
    for part in (landed[:5], landed[5:], landed[:7]):
        reports |= {r.page_no: r for r in load_order_pages(store, spark.createDataFrame(part, "page_no long, body string")).collect()}
    kept = orders.where(~(F.col("id") % 9).isin(2, 5))
    assert whole(stored_table(store, STOREFRONT_ORDERS)) == whole(merge_batch(None, kept, STOREFRONT_ORDERS))
    assert {n for n, r in reports.items() if r.status == "broken"} == {2, 5, 20, 23, 24}
    assert {r.page_no: r.body for r in store.read_parts(QUARANTINE, "_part").collect()} == {n: texts[n] or "" for n in (2, 5, 20, 23, 24)}
    assert tuple(reports[2])[2:] == (None,) * 5 and tuple(reports[22])[2:] == (0, 0, 0, None, None)
    for page, rows in ((n, [r for r in kept.collect() if r.id % 9 == n]) for n in (0, 1)):
        assert tuple(reports[page])[2:] == (len(rows), len({r.id for r in rows}), sum(len(r.line_items or []) for r in rows),
                                            sum(r.total_price for r in rows if r.total_price is not None), max(r.updated_at for r in rows))


def order(name, hour, status=1):
    return name, T0 + dt.timedelta(hours=hour), T0, status


def item(order_name, name, hour, idx, price=1):
    return order_name, name, T0 + dt.timedelta(hours=hour), T0, idx, "sku", Decimal(1), Decimal(price), Decimal(price)


def test_orders_and_items_nest_alike_however_they_land(spark, tmp_path):
    orders = [order("SO-1", 1), order("SO-1", 3, 2), order("SO-2", 2), order("SO-x", 2), order("SO-3000000", 1)]
    items = [item("SO-1", "b", 1, 1), item("SO-1", "a", 1, 2), item("SO-1", "a", 2, None, 7), item("SO-1", "c", 1, 1), item("SO-3000000", "z", 1, 5),
             item("SO-9", "waits", 1, 1)]
    expected = {"SO-1": (2, [("b", 1, 1), ("c", 1, 1), ("a", None, 7)]), "SO-2": (1, None), "SO-x": (1, None), "SO-3000000": (1, [("z", 5, 1)])}
    heads = lambda rows: spark.createDataFrame(rows, "name string, modified timestamp_ntz, _db_updated_at timestamp_ntz, docstatus int")
    lines = lambda rows: spark.createDataFrame(rows, "order_name string, name string, modified timestamp_ntz, _db_updated_at timestamp_ntz, idx int, "
                                                     "sku string, qty decimal(20,4), rate decimal(20,4), net_amount decimal(20,4)")
    ways = [[(orders, items)], [(None, items[3:]), (orders[1:3], None), (orders[:1] + orders[3:], items[:3]), (orders[:1], items[:1])],
            [(orders, None), (None, items[2:4]), (None, items)]]
    for n, way in enumerate(ways):
        store = TableStore(spark, f"{tmp_path}/{n}")
        for some_orders, some_items in way:
            out = load_orders_and_items(store, some_orders and heads(some_orders), some_items and lines(some_items))
        found = {r.name: (r.docstatus, r["items"] and [(i.name, i.idx, int(i.rate)) for i in r["items"]]) for r in out.collect()}
        assert found == expected
        assert store.read_state(ORDERS.table)["cursor"]["name"] == "SO-1" and store.read_state(ITEMS.table)["cursor"]["name"] == "a"
    # An order that comes after its item finds it.
    assert [i.name for r in load_orders_and_items(store, heads([order("SO-9", 1)]), None).where("name = 'SO-9'").collect() for i in r["items"]] == ["waits"]


def test_many_nested_orders_are_written_by_several_tasks(spark, tmp_path):
    n, landed = 150_000, F.lit(T0).cast("timestamp_ntz")
    heads = spark.range(n).select(F.format_string("SO-%06d", "id").alias("name"), landed.alias("modified"), landed.alias("_db_updated_at"), F.lit(1).alias("docstatus"))
    money = F.lit(1).cast("decimal(20,4)")
    lines = heads.select(F.col("name").alias("order_name"), F.lit("a").alias("name"), "modified", "_db_updated_at", F.lit(1).alias("idx"),
                         F.sha2("name", 256).alias("sku"), money.alias("qty"), money.alias("rate"), money.alias("net_amount"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        out = load_orders_and_items(TableStore(spark, str(tmp_path)), heads, lines)
    finally:
        spark.conf.set(size, before)
    # All these orders belong to one part of the table.
    written = [r["count"] for r in out.where("items[0].sku = sha2(name, 256)").groupBy(F.input_file_name()).count().collect()]
    assert sum(written) == n and max(written) <= n / 3


def test_more_orders_are_nested_by_more_tasks(spark, tmp_path):
    n, landed, nested = 200_000, F.lit(T0).cast("timestamp_ntz"), []

    class Watched(TableStore):
        def merge_parts(self, name, batch, *args):
            if name == DOCUMENTS.table:
                nested.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())
            super().merge_parts(name, batch, *args)

    heads = spark.range(n).select(F.format_string("SO-%06d", "id").alias("name"), landed.alias("modified"), landed.alias("_db_updated_at"), F.lit(1).alias("docstatus"))
    money = F.lit(1).cast("decimal(20,4)")
    lines = heads.select(F.col("name").alias("order_name"), F.lit("a").alias("name"), "modified", "_db_updated_at", F.lit(1).alias("idx"),
                         F.col("name").alias("sku"), money.alias("qty"), money.alias("rate"), money.alias("net_amount"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        out = load_orders_and_items(Watched(spark, str(tmp_path)), heads, lines)
        assert out.where("size(items) = 1 and items[0].sku = name").count() == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(nested) == n and max(nested) <= 60_000
