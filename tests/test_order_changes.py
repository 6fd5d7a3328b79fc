"""Tables that follow changing orders give the same result however the changes are cut into loads; retention by plain counting."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from facetline.plans import reference_sql
from facetline.plans.order_changes import record_statuses, stream_channel_revenue
from facetline.sinks.merge import TableStore
from facetline.sources.tables import read_table
from tests.conftest import tables
from tests.frames import assert_same_rows
from tests.raw_rows import raw_table

DAY = dt.datetime(2024, 3, 1)


def version(order, day, status, **other):
    at = DAY + dt.timedelta(day)
    return {"id": order, "updated_at": at, "_db_updated_at": at, "created_at": DAY, "financial_status": status, "cancelled_status": "uncancelled", **other}


def test_late_versions_split_and_join_status_periods(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def load(*versions):
        rows = record_statuses(store, raw_table(spark, "shop_orders", *versions)).orderBy("order_id", "valid_from").collect()
        return [(r.order_id, (r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days, r.financial_status) for r in rows]

    assert load(version(1, 1, "pending"), version(1, 9, "pending"), version(2, 1, None)) == [(1, 1, None, "pending"), (2, 1, None, None)]
    split = [(1, 1, 5, "pending"), (1, 5, 9, "paid"), (1, 9, None, "pending"), (2, 1, None, None)]
    assert load(version(1, 5, "paid")) == split
    assert load(version(1, 5, "paid"), version(2, 3, None)) == split
    # The same version again with another status, landed later: the periods join.
    assert load(version(1, 5, "pending", _db_updated_at=DAY + dt.timedelta(20))) == [(1, 1, None, "pending"), (2, 1, None, None)]


def test_orders_in_far_apart_ranges_keep_their_history(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    record_statuses(store, raw_table(spark, "shop_orders", version(1, 1, "paid"), version(5_000_000, 1, "paid")))
    files = {p for p in tmp_path.rglob("*.parquet") if "_part=0" in str(p)}
    history = record_statuses(store, raw_table(spark, "shop_orders", version(5_000_000, 2, "refunded")))
    assert history.count() == 3
    assert files == {p for p in tmp_path.rglob("*.parquet") if "_part=0" in str(p)}


def test_revenue_stream_resumes_and_corrects_itself(spark, tmp_path):
    source, landed = read_table(spark, tables("sf0.001"), "shop_orders"), tmp_path / "landed"
    store = TableStore(spark, str(tmp_path / "tables"))
    run = lambda: stream_channel_revenue(spark, str(landed), store, str(tmp_path / "checkpoint"), max_files=1)
    newer = F.col("updated_at") > "2024-01-01"
    source.filter(newer).coalesce(1).write.parquet(str(landed / "shop_orders-1.parquet"))
    run()
    # Older versions and repeats land after the newest ones; the stream goes on where it stopped.
    source.filter(~newer).coalesce(1).write.parquet(str(landed / "shop_orders-2.parquet"))
    source.filter(newer).coalesce(1).write.parquet(str(landed / "shop_orders-3.parquet"))
    assert_same_rows(run(), reference_sql("stream_channel_revenue"), tables("sf0.001"))
    assert_same_rows(run(), reference_sql("stream_channel_revenue"), tables("sf0.001"))


def test_an_order_that_is_cancelled_leaves_its_day(spark, tmp_path):
    landed, store = tmp_path / "landed", TableStore(spark, str(tmp_path / "tables"))
    run = lambda: stream_channel_revenue(spark, str(landed), store, str(tmp_path / "checkpoint"))
    raw_table(spark, "shop_orders", version(1, 1, "paid", total_price=Decimal(5))).write.parquet(str(landed / "shop_orders-1.parquet"))
    assert [(r.orders, r.revenue) for r in run().collect()] == [(1, Decimal(5))]
    raw_table(spark, "shop_orders", version(1, 2, "paid", total_price=Decimal(5), cancelled_status="cancelled")).write.parquet(
        str(landed / "shop_orders-2.parquet"))
    assert run().collect() == []
