"""Marts of merchandising records: collection deals and one-off products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.plans.inventory import sold_variants
from facetline.plans.staging import current_shop_orders
from facetline.session import stage_table
from facetline.sources.tables import RawTables, read_table


def deal_is_active(as_of: str) -> Column:
    """Whether a collection's deal runs on ``as_of``; NULL while a missing date could decide it."""
    day = F.lit(as_of).cast("date")
    return (F.col("start_date") <= day) & (day <= F.col("end_date"))


def deal_order(active: Column, collection: str = "id") -> Column:
    """Sorts the deals of one product or diamond: the smallest value is the best deal."""
    return F.struct(
        F.when(active.isNull(), 0).when(active, 1).otherwise(2).alias("activity"), F.col("start_date").isNull().alias("undated"),
        F.col("discount_value").isNull().alias("valueless"), (-F.col("discount_value")).alias("value"), F.col(collection).alias("collection"))


def collection_deals(merch_records: DataFrame, as_of: str) -> DataFrame:
    """Every deal that a collection grants to a product or diamond, the best one of each first.

    Whether a deal runs on ``as_of`` is unknown while a date is missing that could decide it; such deals
    rank before running ones, and those before expired ones.
    """
    entities = lambda kind, ids: F.transform(
        F.array_distinct(F.filter(F.coalesce(F.col(ids), F.array()), lambda x: x.isNotNull())),
        lambda x: F.struct(F.lit(kind).alias("entity_type"), x.alias("entity_id")))
    deals = merch_records.filter("source_table = 'collections'").select(
        F.explode(F.concat(entities("product", "product_ids"), entities("diamond", "diamond_ids"))).alias("e"),
        F.col("id").alias("collection_id"), "discount_type", "discount_value", "is_excluded", "start_date",
        deal_is_active(as_of).alias("is_active"))
    best = Window.partitionBy("e").orderBy(deal_order(F.col("is_active"), "collection_id"))
    return deals.withColumn("deal_rank", F.row_number().over(best)).select(
        "e.entity_type", "e.entity_id", "collection_id", "discount_type", "discount_value", "is_excluded", "is_active", "deal_rank")


def sold_temporary_products(merch_records: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Certificate numbers of one-off products of which the storefront has sold the variant."""
    sold = sold_variants(shop_orders).select(F.col("variant_id").alias("shop_variant_id"), F.col("product_id").alias("shop_product_id"))
    certified = merch_records.filter("source_table = 'temporary_products' and report_no is not null")
    return certified.join(sold, ["shop_variant_id", "shop_product_id"], "left_semi").select(
        F.col("id").alias("temporary_product_id"), "report_no")


def bought_together(shop_orders: DataFrame) -> DataFrame:
    """Products found in one order with each product, those with most shared baskets first.

    Pairs are formed inside each order's row and summed before they are shuffled, so a best-seller costs every task
    one row for each companion. Ranks are given per product over the products of the catalog, not over orders.
    """
    orders = current_shop_orders(shop_orders.select("id", "updated_at", "_db_updated_at", "cancelled_status", "line_items.product_id"))
    products = F.array_distinct(F.array_compact("product_id"))
    baskets = stage_table(orders.filter("cancelled_status = 'uncancelled'").select(products.alias("products")).filter(F.size("products") > 0), "baskets")
    sold = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("sold"))
    pairs = baskets.filter(F.size("products") > 1).select("products", F.explode("products").alias("product_id")).select(
        "product_id", F.explode("products").alias("companion_id")).filter("product_id <> companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("baskets"))
    pairs = pairs.join(sold, "product_id").join(sold.toDF("companion_id", "companion_sold"), "companion_id")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("baskets"), "companion_sold", "companion_id"))
    total = baskets.agg(F.count("*")).scalar()
    # Symmetric in both products, so that the two rows of a pair show one figure.
    lift = F.col("baskets") * total / (F.col("sold") * F.col("companion_sold"))
    return pairs.select("product_id", "companion_id", "baskets", (F.col("baskets") / F.col("sold")).alias("confidence"), lift.alias("lift"),
                        rank.alias("companion_rank"))


# Jobs reading a folder of raw tables.

def build_collection_deals(spark: SparkSession, tables: str, as_of: str = "2024-07-01") -> DataFrame:
    """Ranked deals of products and diamonds."""
    return collection_deals(read_table(spark, tables, "merch_records"), as_of)


def build_sold_temporary_products(spark: SparkSession, tables: str) -> DataFrame:
    """One-off products that were sold."""
    return sold_temporary_products(read_table(spark, tables, "merch_records"), RawTables(spark, tables).shop_orders)


def build_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Products bought in the same storefront order."""
    return bought_together(RawTables(spark, tables).shop_orders)
