"""Incremental refresh of the unified orders table.

Each run keeps one high-water mark per source (the storefront load time and
the ERP load time, tombstones included) and recomputes only the affected
orders, from every stored version of both sides, so the table always equals a
full build over everything loaded so far.

Affected orders are found with semi joins over key sets, never by collecting
keys: storefront ids changed since the mark; ERP orders changed or newly
tombstoned since the mark, with every storefront id any of their versions
claims; every current ERP order claiming an affected storefront id (the claim
winner may change); ERP orders without a storefront id; and all orders of an
affected split group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.casts import safe_number
from facetline.plans.sales import UNIFIED_ORDER_COLUMNS, unified_orders
from facetline.plans.staging import newest_erp_orders
from facetline.session import scratch_path
from facetline.settings import SALES_ORDER_DOCTYPE
from facetline.sinks.merge import TableStore
from facetline.sources.tables import RawTables

TABLE = "unified_orders"


def _claim(df: DataFrame) -> F.Column:
    return safe_number(F.trim(F.col("haravan_order_id")), "bigint")


def _since(df: DataFrame, mark) -> DataFrame:
    return df if mark is None else df.filter(F.col("_db_updated_at") > F.lit(mark).cast("timestamp_ntz"))


def affected_keys(shop_orders: DataFrame, erp_orders: DataFrame, deleted_docs: DataFrame,
                  shop_mark, erp_mark) -> tuple[DataFrame, DataFrame]:
    """Storefront ids and ERP names whose unified rows must be recomputed."""
    changed_ids = _since(shop_orders, shop_mark).select(F.col("id").alias("sid"))
    tomb = _since(deleted_docs, erp_mark).filter(F.col("deleted_doctype") == SALES_ORDER_DOCTYPE).select(
        F.col("deleted_name").alias("name"))
    changed_names = _since(erp_orders, erp_mark).select("name").unionByName(tomb)
    claims = erp_orders.select("name", _claim(erp_orders).alias("sid"))
    current = newest_erp_orders(erp_orders).select("name", _claim(erp_orders).alias("sid"), "split_order_group")
    no_shop = current.filter(F.col("sid").isNull()).select("name")

    names0 = changed_names.unionByName(no_shop).distinct()
    ids0 = changed_ids.unionByName(
        claims.join(names0, "name", "left_semi").select("sid")).filter(F.col("sid").isNotNull()).distinct()
    names1 = names0.unionByName(current.join(ids0, "sid", "left_semi").select("name")).distinct()

    # Split groups of the affected orders: the ERP group, else the storefront customer.
    shop_groups = shop_orders.select(F.col("id").alias("sid"), F.col("customer.id").cast("string").alias("grp"))
    groups = (current.join(names1, "name", "left_semi").select(F.col("split_order_group").alias("grp"))
              .unionByName(shop_groups.join(ids0, "sid", "left_semi").select("grp"))
              .filter(F.col("grp").isNotNull()).distinct())
    group_names = current.join(groups, current["split_order_group"] == groups["grp"], "left_semi").select("name")
    group_ids = shop_groups.join(groups, "grp", "left_semi").select("sid")

    names2 = names1.unionByName(group_names).distinct()
    ids2 = (ids0.unionByName(group_ids)
            .unionByName(current.join(names2, "name", "left_semi").select("sid"))
            .filter(F.col("sid").isNotNull()).distinct())
    names3 = names2.unionByName(current.join(ids2, "sid", "left_semi").select("name")).distinct()
    return ids2, names3


def refresh_unified_orders(target: DataFrame | None, shop_orders: DataFrame, erp_orders: DataFrame,
                           deleted_docs: DataFrame, shop_mark=None, erp_mark=None) -> DataFrame:
    """The unified orders table after replacing the affected orders' rows."""
    if target is None:
        return unified_orders(shop_orders, erp_orders, deleted_docs)
    ids, names = affected_keys(shop_orders, erp_orders, deleted_docs, shop_mark, erp_mark)
    fresh = unified_orders(shop_orders.join(ids.withColumnRenamed("sid", "id"), "id", "left_semi"),
                           erp_orders.join(names, "name", "left_semi"), deleted_docs)
    stale_by_name = target.join(names.withColumnRenamed("name", "erp_order_id"), "erp_order_id", "left_semi")
    stale_by_id = target.join(ids.withColumnRenamed("sid", "haravan_order_id"), "haravan_order_id", "left_semi")
    stale = stale_by_name.unionByName(stale_by_id).select("order_id").distinct()
    kept = target.join(stale, "order_id", "left_anti")
    return kept.unionByName(fresh.select(*UNIFIED_ORDER_COLUMNS))


def run_refresh(store: TableStore, shop_orders: DataFrame, erp_orders: DataFrame,
                deleted_docs: DataFrame) -> DataFrame:
    """One scheduled run: refresh from the stored marks, write a version, then move the marks."""
    state = store.read_state(TABLE)
    target = store.read(TABLE)
    out = refresh_unified_orders(target, shop_orders, erp_orders, deleted_docs,
                                 state.get("shop_mark"), state.get("erp_mark"))
    store.write(TABLE, out)
    marks = (shop_orders.agg(F.max("_db_updated_at").alias("m")).first()["m"],
             erp_orders.select("_db_updated_at").unionByName(deleted_docs.select("_db_updated_at"))
             .agg(F.max("_db_updated_at").alias("m")).first()["m"])
    store.write_state(TABLE, {"shop_mark": None if marks[0] is None else str(marks[0]),
                              "erp_mark": None if marks[1] is None else str(marks[1])})
    return store.read(TABLE)


def loaded_by(df: DataFrame, cutoff) -> DataFrame:
    """Rows landed up to ``cutoff``: what the sources held at that time."""
    return df.filter(F.col("_db_updated_at") <= F.lit(cutoff).cast("timestamp_ntz"))


REFRESH_COLUMNS = ["order_id", "order_number", "total_price", "split_order_group"]


def build_refresh_unified_orders(spark: SparkSession, tables: str,
                                 runs: tuple[str, ...] = ("2024-06-30 00:00:00",)) -> DataFrame:
    """A first run over what had landed by each of ``runs``, then a run over everything."""
    t = RawTables(spark, tables)
    shop, erp, tomb = t.shop_orders, t.erp_orders, t.deleted_docs
    store = TableStore(spark, scratch_path(spark, "unified-orders"))
    for cutoff in runs:
        run_refresh(store, loaded_by(shop, cutoff), loaded_by(erp, cutoff), loaded_by(tomb, cutoff))
    return run_refresh(store, shop, erp, tomb).select(*REFRESH_COLUMNS)
