"""Tables that follow storefront orders as they change: the history of their statuses, and live revenue per channel.

Both keep a narrow table of orders in ranges of order ids beside their result. A load or micro-batch reads and writes
only the ranges that its orders belong to, and doing it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.functions.timefn import local_date
from facetline.plans.ingestion import PART, STOREFRONT_ORDERS
from facetline.session import scratch_path, stage_table
from facetline.sinks.merge import TableStore, delete_insert, upsert
from facetline.sources.tables import RawTables
from facetline.streaming.upsert import landed_stream

STATUSES = ["financial_status", "fulfillment_status", "cancelled_status"]
HISTORY_COLUMNS = ["order_id", "valid_from", "valid_to", *STATUSES]


def status_periods(versions: DataFrame) -> DataFrame:
    """Periods in which an order's statuses stayed the same, from one row per order and ``updated_at``.

    Missing statuses equal each other, and one that comes back later begins a new period.
    """
    by_time = Window.partitionBy("id").orderBy("updated_at")
    now = F.struct(*STATUSES)
    begins = versions.withColumn("_before", F.lag(now).over(by_time)).filter(~F.col("_before").eqNullSafe(now))
    return begins.select(F.col("id").alias("order_id"), F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to"), *STATUSES)


def record_statuses(store: TableStore, shop_orders: DataFrame) -> DataFrame:
    """Add landed order versions to the stored status history.

    All versions of an order stay known, in a few narrow columns: one that lands late may split, shorten or join
    periods. The periods of the orders in this load are worked out anew and replace their old ones.
    """
    landed = shop_orders.filter("id is not null and updated_at is not null").select(
        "id", "updated_at", "_db_updated_at", *STATUSES).withColumn(PART, STOREFRONT_ORDERS.part())
    newest = [F.col("_db_updated_at").desc_nulls_last()]
    store.merge_parts("order_versions", landed, PART, ["id"], lambda known, new: upsert(known, new, ["id", "updated_at"], newest))
    touched = [str(r[PART]) for r in landed.select(PART).distinct().collect()]
    versions = store.read_parts("order_versions", PART, touched)
    if versions is not None:
        changed = versions.join(landed.select("id").distinct(), "id", "left_semi")
        periods = stage_table(status_periods(changed), "status-periods")
        periods = periods.withColumn("id", F.col("order_id")).withColumn(PART, STOREFRONT_ORDERS.part()).drop("id")
        store.merge_parts("order_status_history", periods, PART, ["order_id"], lambda known, new: delete_insert(known, new, ["order_id"]))
    history = store.read_parts("order_status_history", PART)
    return status_periods(landed).limit(0) if history is None else history.select(*HISTORY_COLUMNS)


def count_revenue(store: TableStore, changes: DataFrame) -> None:
    """Bring the stored revenue up to date with changed orders.

    The newest version of each order is stored with its day and channel, and the totals are kept per range of order
    ids. Those of the touched ranges are summed anew from their orders, so an order that moves to another day, is
    cancelled or comes twice is never counted wrongly, and a batch that is repeated after a failure gives the same totals.
    """
    orders = changes.filter("id is not null").select(
        "id", "updated_at", "_db_updated_at", local_date("created_at").alias("order_date"), F.col("source_name").alias("sales_channel"),
        F.coalesce(F.col("cancelled_status") == "uncancelled", F.lit(False)).alias("counts"), F.coalesce("total_price", F.lit(0)).alias("amount"),
    ).withColumn(PART, STOREFRONT_ORDERS.part())
    newest = [F.col(c).desc_nulls_last() for c in STOREFRONT_ORDERS.order]
    store.merge_parts("counted_orders", orders, PART, ["id"], lambda known, new: upsert(known, new, ["id"], newest))
    touched = [str(r[PART]) for r in orders.select(PART).distinct().collect()]
    if touched:
        # Days without a counted order keep a row of zeros, so that every touched range has rows to replace its old ones.
        totals = store.read_parts("counted_orders", PART, touched).groupBy(PART, "order_date", "sales_channel").agg(
            F.count_if("counts").alias("orders"), F.sum(F.when(F.col("counts"), F.col("amount")).otherwise(0)).alias("revenue"))
        store.merge_parts("channel_revenue", totals, PART, ["order_date", "sales_channel"], lambda known, new: new)


def channel_revenue(store: TableStore) -> DataFrame | None:
    """Orders and revenue per local day and sales channel as counted so far; None before the first batch."""
    totals = store.read_parts("channel_revenue", PART)
    if totals is None:
        return None
    return totals.groupBy("order_date", "sales_channel").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,4)").alias("revenue")).filter("orders > 0")


def stream_channel_revenue(spark: SparkSession, landed: str, store: TableStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Count everything that has landed in folder ``landed`` since the stream last stopped."""
    stream = landed_stream(spark, landed, STOREFRONT_ORDERS.table, max_files)
    query = stream.writeStream.foreachBatch(lambda batch, _: count_revenue(store, batch)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    revenue = channel_revenue(store)
    if revenue is None:
        return spark.createDataFrame([], "order_date date, sales_channel string, orders long, revenue decimal(20,4)")
    return revenue


# Jobs reading a folder of raw tables.

def build_order_status_history(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Status history of storefront orders; a fresh store is made when none is named."""
    return record_statuses(TableStore(spark, store_root or scratch_path(spark, "order-history")), RawTables(spark, tables).shop_orders)


def build_stream_channel_revenue(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Live revenue per channel and local day; a fresh store is made when none is named."""
    root = store_root or scratch_path(spark, "channel-revenue")
    return stream_channel_revenue(spark, tables, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")
