"""Catalog variants, stock by location and variant, daily stock history and
sold quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.operators.dedup import latest_by_key
from facetline.plans.staging import (
    STOCK_ORDER, current_products, current_shop_orders, current_stock, product_variants,
)
from facetline.session import scratch_path
from facetline.settings import EARRING_TYPE
from facetline.sinks.merge import TableStore, daily_snapshot
from facetline.sources.tables import RawTables, read_table


def storefront_variants(shop_products: DataFrame) -> DataFrame:
    """One row per variant of the current catalog with nested stock flattened
    and the product's variant and image counts."""
    p = current_products(shop_products)
    return p.select(
        F.col("id").alias("product_id"),
        F.coalesce(F.size("variants"), F.lit(0)).cast("int").alias("variant_count"),
        F.coalesce(F.size("images"), F.lit(0)).cast("int").alias("image_count"),
        F.explode("variants").alias("v"),
    ).filter(F.col("v.id").isNotNull()).select(
        F.col("v.id").alias("variant_id"), "product_id",
        F.col("v.sku").alias("sku"), F.col("v.price").alias("price"),
        F.col("v.inventory_advance.qty_onhand").alias("qty_onhand"),
        F.col("v.inventory_advance.qty_available").alias("qty_available"),
        "variant_count", "image_count",
    )


def variant_images(shop_products: DataFrame) -> DataFrame:
    """Per variant, the sources of its product's images whose variant list is
    NULL, empty or contains it, ordered by position then image id (NULLs last).

    The match is evaluated inside each product row, so no pairs are shuffled."""
    p = current_products(shop_products)
    per_variant = p.select(
        F.coalesce(F.col("images"), F.array()).alias("images"),
        F.explode("variants").alias("v"),
    ).filter(F.col("v.id").isNotNull())
    vid = F.col("v.id")
    chosen = F.filter("images", lambda i: i["variant_ids"].isNull() | (F.size(i["variant_ids"]) == 0)
                      | F.array_contains(i["variant_ids"], vid))
    keyed = F.transform(chosen, lambda i: F.struct(
        i["position"].isNull().alias("k0"), i["position"].alias("k1"),
        i["id"].isNull().alias("k2"), i["id"].alias("k3"), i["src"].alias("src")))
    return per_variant.select(vid.alias("variant_id"),
                              F.transform(F.array_sort(keyed), lambda s: s["src"]).alias("images"))


def variant_titles(shop_products: DataFrame) -> DataFrame:
    """Variant id to its current product's title and the variant price (one row per variant)."""
    v = product_variants(current_products(shop_products)).filter(F.col("variant_id").isNotNull())
    return latest_by_key(v, ["variant_id"], [F.col("product_id").desc()]).select(
        "variant_id", F.col("title").alias("product_title"), "price")


def stock_by_location(stock_levels: DataFrame, shop_products: DataFrame) -> DataFrame:
    """Current positive available stock per location and variant, with product title."""
    s = current_stock(stock_levels).filter(F.col("qty_available") > 0)
    titles = variant_titles(shop_products).select("variant_id", "product_title")
    return s.join(titles, "variant_id", "left").select(
        "loc_id", "variant_id", "product_id", "product_title", "qty_available")


def stock_by_variant(stock_levels: DataFrame) -> DataFrame:
    """Per variant: positive-stock locations as a map and a sorted list, total
    stock including negatives, and the primary (largest positive) location."""
    s = current_stock(stock_levels)
    pos = F.col("qty_available") > 0
    agg = s.groupBy("variant_id").agg(
        F.collect_list(F.when(pos, F.struct("loc_id", "qty_available"))).alias("entries"),
        F.sum("qty_available").cast("bigint").alias("total_available"),
        F.max(F.when(pos, F.col("loc_id"))).alias("primary_location"),
    )
    has = F.size("entries") > 0
    return agg.select(
        "variant_id",
        F.when(has, F.map_from_entries("entries")).alias("stock_map"),
        F.when(has, F.array_sort(F.transform("entries", lambda e: e["loc_id"]))).alias("locations"),
        "total_available", "primary_location",
    )


SNAPSHOT_COLUMNS = ["snapshot_date", "loc_id", "variant_id", "product_id", "qty_onhand",
                    "qty_commited", "qty_incoming", "qty_available"]


def last_readings(stock_levels: DataFrame) -> DataFrame:
    """Last reading per UTC day, location and variant, with its time."""
    s = stock_levels.withColumn("snapshot_date", F.to_date("_db_updated_at"))
    return latest_by_key(s, ["snapshot_date", "loc_id", "variant_id"], STOCK_ORDER).select(*SNAPSHOT_COLUMNS, "_db_updated_at")


def snapshot_stock_daily(stock_levels: DataFrame) -> DataFrame:
    """Daily stock history of all given readings."""
    return last_readings(stock_levels).select(*SNAPSHOT_COLUMNS)


def record_stock(store: TableStore, stock_levels: DataFrame) -> DataFrame:
    """Merge readings into the stored history, which is partitioned by day.

    Another run on the same day replaces older readings of that day and keeps those that it lacks; the files
    of days without a new reading are neither read nor written.
    """
    keys, order = ["loc_id", "variant_id"], [F.col(c).desc_nulls_last() for c in STOCK_ORDER]
    store.merge_parts("stock_history", last_readings(stock_levels), "snapshot_date", keys,
                      lambda history, readings: daily_snapshot(history, readings, keys, order))
    history = store.read_parts("stock_history", "snapshot_date")
    return snapshot_stock_daily(stock_levels) if history is None else history.select(*SNAPSHOT_COLUMNS)


def stock_movements_monthly(stock_levels: DataFrame) -> DataFrame:
    """Opening, inward, outward and closing quantity per location, variant and month, up to the newest reading's month.

    Readings are compared within their month, and one row for each month links the months, so a pair that is read
    every minute is still spread over as many groups as there are months.
    """
    readings = stock_levels.filter("variant_id is not null and qty_onhand is not null")
    pair, at = ["loc_id", "variant_id"], F.col("_db_updated_at")
    readings = readings.groupBy(*pair, at.alias("at")).agg(F.max("qty_onhand").cast("long").alias("quantity")).withColumn("month", F.trunc("at", "month"))
    change = F.col("quantity") - F.lag("quantity").over(Window.partitionBy(*pair, "month").orderBy("at"))
    months = readings.withColumn("change", change).groupBy(*pair, "month").agg(
        F.sum(F.greatest("change", F.lit(0))).alias("up"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("down"),
        F.min_by("quantity", "at").alias("first"), F.max_by("quantity", "at").alias("closing_quantity"))
    # A month lasts until the next one with readings; in those between, nothing moves.
    by_month = Window.partitionBy(*pair).orderBy("month")
    newest = stock_levels.filter("variant_id is not null and qty_onhand is not null").agg(F.trunc(F.max("_db_updated_at"), "month")).scalar()
    months = months.select(
        "*", F.lag("closing_quantity", 1, 0).over(by_month).alias("opening_quantity"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), newest).alias("until"))
    jump = F.col("first") - F.col("opening_quantity")
    spread = months.select("*", jump.alias("jump"), F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("at_month"))
    own = F.col("at_month") == F.col("month")
    moved = lambda within, part: F.when(own, F.coalesce(F.col(within), F.lit(0)) + F.greatest(part, F.lit(0))).otherwise(0).cast("long")
    return spread.select(
        *pair, F.col("at_month").alias("month"), F.when(own, F.col("opening_quantity")).otherwise(F.col("closing_quantity")).alias("opening_quantity"),
        moved("up", F.col("jump")).alias("inward_quantity"), moved("down", -F.col("jump")).alias("outward_quantity"), "closing_quantity")


def inventory_balance_daily(history: DataFrame, shop_products: DataFrame) -> DataFrame:
    """Daily stock history valued at the current catalog price."""
    titles = variant_titles(shop_products)
    return history.join(titles, "variant_id", "left").select(
        "snapshot_date", "loc_id", "variant_id", "qty_onhand", "product_title", "price",
        (F.col("qty_onhand") * F.col("price")).cast("decimal(20,4)").alias("stock_value"),
    )


def sold_quantities(shop_orders: DataFrame) -> DataFrame:
    """Sold quantity per product over uncancelled current orders; earrings
    count as pairs (half); rounded half away from zero."""
    o = current_shop_orders(shop_orders).filter(F.col("cancelled_status") == "uncancelled")
    lines = o.select(F.explode("line_items").alias("l")).filter(F.col("l.product_id").isNotNull())
    qty = F.col("l.quantity").cast("decimal(20,4)") * F.when(
        F.col("l.type") == EARRING_TYPE, F.lit(0.5).cast("decimal(2,1)")).otherwise(F.lit(1).cast("decimal(2,1)"))
    return (lines.groupBy(F.col("l.product_id").alias("product_id"))
            .agg(F.round(F.sum(qty), 0).cast("bigint").alias("sold_qty")))


def sold_variants(shop_orders: DataFrame) -> DataFrame:
    """Distinct variants ever sold, over all landed order versions."""
    lines = shop_orders.select(F.explode("line_items").alias("l")).filter(F.col("l.variant_id").isNotNull())
    return lines.groupBy(F.col("l.variant_id").alias("variant_id")).agg(
        F.max("l.product_id").alias("product_id"))


def product_dimension(shop_products: DataFrame) -> DataFrame:
    """Variant-grain product dimension of the current catalog."""
    v = product_variants(current_products(shop_products)).filter(F.col("variant_id").isNotNull())
    return v.select(F.col("variant_id").alias("product_key"), "product_id", "title", "variant_title",
                    "product_type", "published_scope", "sku", "barcode", "price")


def changed_variant_stock(shop_products: DataFrame, stock_levels: DataFrame, since) -> DataFrame:
    """Current stock at every location for variants of products changed after ``since``."""
    changed = (shop_products.filter(F.col("updated_at") > F.lit(since).cast("timestamp_ntz"))
               .select(F.explode("variants.id").alias("variant_id"))
               .filter(F.col("variant_id").isNotNull()).distinct())
    s = current_stock(stock_levels)
    return s.join(changed, "variant_id", "left_semi").select(
        "loc_id", "variant_id", "qty_onhand", "qty_available")


def selling_locations(locations: DataFrame) -> DataFrame:
    """Locations whose stock is on sale: those not flagged as unavailable."""
    return locations.filter(~F.coalesce(F.col("is_unavailable_quantity"), F.lit(False)))


def stock_availability_feed(stock_levels: DataFrame, locations: DataFrame, shop_products: DataFrame) -> DataFrame:
    """Variants that a storefront visitor can buy: positive stock summed over the locations that sell.

    A location sells unless its stock is flagged as unavailable. Negative readings reduce the sum.
    """
    selling = selling_locations(locations).select(
        F.col("id").alias("loc_id"), F.col("name").alias("store_name"))
    stock = current_stock(stock_levels).select("loc_id", "variant_id", "qty_available").join(selling, "loc_id")
    store = F.struct(F.col("loc_id").alias("store_id"), "store_name", F.col("qty_available").alias("quantity"))
    totals = stock.groupBy("variant_id").agg(
        F.sum("qty_available").cast("bigint").alias("available_quantity"),
        F.array_sort(F.collect_list(F.when(F.col("qty_available") > 0, store))).alias("stores")).filter("available_quantity > 0")
    products = product_variants(current_products(shop_products)).groupBy("variant_id").agg(F.min("product_id").alias("product_id"))
    return totals.join(products, "variant_id", "left").select("variant_id", "product_id", "available_quantity", "stores")


# Jobs reading a folder of raw tables.

def build_storefront_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog variants with stock fields and product counts."""
    return storefront_variants(RawTables(spark, tables).shop_products)


def build_variant_images(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered image list per catalog variant."""
    return variant_images(RawTables(spark, tables).shop_products)


def build_stock_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Availability feed: positive stock per location and variant."""
    t = RawTables(spark, tables)
    return stock_by_location(t.stock_levels, t.shop_products)


def build_stock_by_variant(spark: SparkSession, tables: str) -> DataFrame:
    """Stock summary per variant across locations."""
    return stock_by_variant(RawTables(spark, tables).stock_levels)


def build_snapshot_stock_daily(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Stock readings merged into the daily history; a fresh store is made when none is named."""
    store = TableStore(spark, store_root or scratch_path(spark, "stock"))
    return record_stock(store, RawTables(spark, tables).stock_levels)


def build_inventory_balance_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily stock history with current names and prices."""
    t = RawTables(spark, tables)
    return inventory_balance_daily(snapshot_stock_daily(t.stock_levels), t.shop_products)


def build_sold_quantities(spark: SparkSession, tables: str) -> DataFrame:
    """Units sold per product."""
    return sold_quantities(RawTables(spark, tables).shop_orders)


def build_sold_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Variants that were ever sold."""
    return sold_variants(RawTables(spark, tables).shop_orders)


def build_product_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Product dimension at variant grain."""
    return product_dimension(RawTables(spark, tables).shop_products)


def build_changed_variant_stock(spark: SparkSession, tables: str,
                                since: str = "2024-06-30 00:00:00") -> DataFrame:
    """Stock to refresh for products changed since the cursor."""
    t = RawTables(spark, tables)
    return changed_variant_stock(t.shop_products, t.stock_levels, since)


def build_stock_availability_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Stock on sale per variant, with the stores that hold it."""
    t = RawTables(spark, tables)
    return stock_availability_feed(t.stock_levels, read_table(spark, tables, "locations"), t.shop_products)


def build_stock_movements_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Month-end stock report per location and variant."""
    return stock_movements_monthly(RawTables(spark, tables).stock_levels)
