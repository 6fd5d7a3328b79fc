"""Designs, the product dimension with its fallbacks, and the feeds built on both.

A storefront product has merchandising records, of which the newest one counts; that record describes
each variant and names the product's design.  Collections grant deals to products and diamonds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.casts import safe_number
from facetline.operators.dedup import latest_by_key
from facetline.operators.ranking import global_index
from facetline.plans.catalog import DEFAULT_DISCOUNT, FEED_KARATS, WEB_SCOPES, WEDDING_PRODUCT_TYPE
from facetline.plans.inventory import sold_variants, stock_availability_feed
from facetline.plans.merchandising import collection_deals, deal_is_active, deal_order, sold_temporary_products
from facetline.plans.staging import current_products, current_stock
from facetline.session import stage_table
from facetline.sources.tables import RawTables, read_table

# Variants of the storefront feed: gold of these karats, with natural diamonds or without stones.
FEED_FINENESS = tuple(f"Vàng {karat}" for karat in FEED_KARATS)
FEED_STONES = ("Kim Cương Tự Nhiên", "Không Đính Đá")

# Diamonds shown with a setting: their certifier, and the range of their longer edge in millimetres.
PAIRED_LAB, PAIRED_EDGE = "GIA", (4.5, 4.6)

# Storefront types of loose stones, which sales staff search elsewhere.
LOOSE_STONE_TYPES = ("Round", "Pear")

AS_OF = "2024-07-01"


def of_kind(merch_records: DataFrame, kind: str) -> DataFrame:
    return merch_records.filter(F.col("source_table") == kind)


def listed(column) -> Column:
    """An array column, empty where it is NULL."""
    return F.coalesce(column, F.array())


def catalog_designs(merch_records: DataFrame) -> DataFrame:
    """One row per design with its media counts, preferred media record and retouched pictures per colour.

    The preferred record has retouched pictures if any has, then is the newest.  All of it is computed
    inside the design's row, so nothing is shuffled.
    """
    urls = lambda m: F.filter(listed(m["retouch"]), lambda url: url.isNotNull())
    best = F.array_max(F.transform("media", lambda m: F.struct(
        F.coalesce(F.size(m["retouch"]) > 0, F.lit(False)).alias("retouched"), m["updated_at"].alias("at"), m["id"].alias("id"),
        m["retouch"].alias("retouch"), m["images"].alias("images"))))
    coloured = F.filter("media", lambda m: m["material_color"].isNotNull() & (F.size(urls(m)) > 0))
    designs = of_kind(merch_records, "designs").withColumn("media", listed(F.col("media"))).select(
        "*", best.alias("best"), coloured.alias("coloured"),
        F.array_distinct(F.transform(coloured, lambda m: m["material_color"])).alias("colours"))
    pictures = F.transform("colours", lambda colour: F.array_sort(F.flatten(F.transform(
        F.filter("coloured", lambda m: m["material_color"] == colour), urls))))
    return designs.select(
        F.col("id").alias("design_id"), "design_code", "design_type", "gender", "collection_name",
        F.size("media").alias("image_count"),
        F.exists("media", lambda m: F.coalesce(m["synced"], F.lit(False))).alias("has_synced_image"),
        F.col("best.id").alias("media_id"), "best.retouch", "best.images", F.map_from_arrays("colours", pictures).alias("colour_images"))


def merchandised_variants(shop_products: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Every storefront variant with its product, the product's newest merchandising record and its own part of it."""
    records = latest_by_key(catalog_products, ["shop_product_id"], ["updated_at", "_db_updated_at", "id"]).select(
        "shop_product_id", "design_id", F.col("design_code").alias("product_design_code"), F.col("variants").alias("parts"))
    products = current_products(shop_products).select(
        F.col("id").alias("product_id"), "title", F.col("product_type").alias("shop_product_type"), "published_scope", "variants")
    rows = products.join(records, F.col("product_id") == F.col("shop_product_id"), "left").select(
        "*", F.explode("variants").alias("v")).filter("v.id is not null")
    own = F.array_max(F.transform(
        F.filter(listed(F.col("parts")), lambda p: p["shop_variant_id"] == F.col("v.id")),
        lambda p: F.struct(p["id"].alias("id"), p.alias("part"))))["part"]
    return rows.withColumn("own", own).select(
        F.col("v.id").alias("variant_id"), "product_id", "title", "v.sku", "v.price", "shop_product_type", "published_scope", "design_id",
        F.coalesce("own.category", "shop_product_type").alias("product_type"),
        F.coalesce("own.design_code", "product_design_code").alias("design_code"),
        "own.fineness", "own.material_color", "own.applique_material", "own.ring_size", "own.final_discount_price")


def best_promotions(merch_records: DataFrame, ids: str, as_of: str) -> DataFrame:
    """The best deal's collection for each id in the list column ``ids``; partial minima leave little to shuffle."""
    return of_kind(merch_records, "collections").select(
        F.explode(ids).alias("entity_id"), "id", deal_order(deal_is_active(as_of)).alias("place")).filter(
        "entity_id is not null").groupBy("entity_id").agg(F.min_by("id", "place").alias("collection_id"))


def sales_dimensions(variants: DataFrame, merch_records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Product dimension at variant grain; ``variants`` are :func:`merchandised_variants`.

    The promotion is the best one of the variant itself, else of its product.
    """
    own = best_promotions(merch_records, "variant_ids", as_of).select(
        F.col("entity_id").alias("variant_id"), F.col("collection_id").alias("own_promotion"))
    shared = best_promotions(merch_records, "product_ids", as_of).select(
        F.col("entity_id").alias("product_id"), F.col("collection_id").alias("product_promotion"))
    return variants.join(own, "variant_id", "left").join(shared, "product_id", "left").select(
        "variant_id", "product_id", "title", "sku", "price", "product_type", "design_id", "design_code", "fineness", "material_color",
        F.coalesce("own_promotion", "product_promotion").alias("promotion_id"))


def less_percent(price: Column, percent: Column) -> Column:
    """``price`` reduced by ``percent``, to four places; the narrow types keep every digit until then."""
    return F.round(price * (F.lit(100) - percent).cast("decimal(12,4)") * F.lit(0.01).cast("decimal(2,2)"), 4).cast("decimal(20,4)")


def deal_price(price: Column, kind: Column, value: Column) -> Column:
    """``price`` after a deal of a percentage or an amount; other deals, or none, leave it."""
    value = F.coalesce(value, F.lit(0).cast("decimal(20,4)"))
    return F.when(kind == "percent", less_percent(price, value)).when(
        kind == "amount", (price - value).cast("decimal(20,4)")).otherwise(price)


def first_deals(deals: DataFrame, entity_type: str) -> DataFrame:
    """The deal that ranks first for each entity of one type."""
    return deals.filter((F.col("entity_type") == entity_type) & (F.col("deal_rank") == 1)).select("entity_id", "discount_type", "discount_value")


def jewelry_variant_feed(variants: DataFrame, merch_records: DataFrame, available: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Variants for the storefront feed with sale price, pictures of their colour and a diamond to show with them.

    A variant whose product has a deal costs its own discounted price, or else the price less the largest
    percentage; any other gets the default discount.  Diamonds are dealt to the variants in turn; wedding
    rings and products without a type get none.
    """
    deals = collection_deals(merch_records, as_of).filter("entity_type = 'product'").groupBy(F.col("entity_id").alias("product_id")).agg(
        F.max(F.when(F.col("discount_type") == "percent", F.col("discount_value"))).alias("percent"), F.max("is_active").alias("active"))
    set_stones = of_kind(merch_records, "serials").filter(F.size("diamond_ids") > 0).select(F.col("shop_variant_id").alias("variant_id"))
    pictures = catalog_designs(merch_records).select("design_id", "colour_images")
    shown = variants.filter(
        (F.col("price") > 0) & F.col("published_scope").isin(*WEB_SCOPES) & F.col("design_id").isNotNull()
        & F.col("fineness").isin(*FEED_FINENESS) & F.col("applique_material").isin(*FEED_STONES)).join(set_stones, "variant_id", "left_anti")
    percent = F.coalesce("percent", F.lit(0).cast("decimal(20,4)"))
    own_price = F.when(F.col("final_discount_price") != 0, F.col("final_discount_price"))
    sale = F.when((percent > 0) | F.coalesce("active", F.lit(False)), F.coalesce(own_price, less_percent(F.col("price"), percent))).otherwise(
        less_percent(F.col("price"), F.lit(DEFAULT_DISCOUNT)))
    feed = stage_table(shown.join(deals, "product_id", "left").join(pictures, "design_id", "left").select(
        "variant_id", "product_id", "price", sale.cast("decimal(20,4)").alias("sale_price"), "fineness", "material_color",
        listed(F.try_element_at("colour_images", F.col("material_color"))).alias("images"),
        F.coalesce(F.col("shop_product_type") != WEDDING_PRODUCT_TYPE, F.lit(False)).alias("paired")), "variant-feed")

    low, high = (F.lit(edge).cast("decimal(9,4)") for edge in PAIRED_EDGE)
    stones = of_kind(merch_records, "diamonds").filter(
        (F.col("report_lab") == PAIRED_LAB) & (F.col("edge_size_2") >= low) & (F.col("edge_size_2") < high)).select(
        F.col("id").alias("diamond_id"), F.col("shop_variant_id").alias("stone_variant")).join(
        available.select(F.col("variant_id").alias("stone_variant")), "stone_variant", "left_semi")
    stones = global_index(stones, [F.col("stone_variant"), F.col("diamond_id")], "slot", "stones")
    count = stones.agg(F.max("stones")).first()[0]
    turns = global_index(feed.filter("paired"), [F.col("variant_id")], "turn", "turns").withColumn(
        "slot", F.pmod(F.col("turn") - 1, F.lit(count).cast("long")) + 1)
    columns = ["variant_id", "product_id", "price", "sale_price", "fineness", "material_color", "images"]
    return turns.join(stones.select("slot", "diamond_id"), "slot", "left").select(*columns, "diamond_id").unionByName(
        feed.filter("not paired").select(*columns, F.lit(None).cast("long").alias("diamond_id")))


def priced_variants(variants: DataFrame, merch_records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Variants of designed products with the price that the product's first deal gives."""
    deals = first_deals(collection_deals(merch_records, as_of), "product").withColumnRenamed("entity_id", "product_id")
    return variants.filter("design_id is not null").join(deals, "product_id", "left").withColumn(
        "sale_price", deal_price(F.col("price"), F.col("discount_type"), F.col("discount_value")))


def jewelry_search_feed(variants: DataFrame, merch_records: DataFrame, stock_levels: DataFrame, locations: DataFrame,
                        shop_orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Designed products with one entry for each variant and location that keeps it, empty places included."""
    places = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    stock = current_stock(stock_levels).filter("qty_available >= 0").select(
        "variant_id", F.col("loc_id").alias("location_id"), F.col("qty_available").alias("quantity")).join(places, "location_id", "left")
    serials = of_kind(merch_records, "serials").filter("shop_variant_id is not null and stock_at is not null").groupBy(
        F.col("shop_variant_id").alias("variant_id"), F.col("stock_at").alias("location_name")).agg(
        F.array_sort(F.collect_list("serial_number")).alias("serial_numbers"))
    sold = sold_variants(shop_orders).select("variant_id", F.lit(True).alias("sold"))
    rows = priced_variants(variants, merch_records, as_of).filter(~F.col("shop_product_type").isin(*LOOSE_STONE_TYPES)).join(
        stock, "variant_id").join(serials, ["variant_id", "location_name"], "left").join(sold, "variant_id", "left")
    entry = F.struct(
        "variant_id", "location_id", "location_name", "quantity", "price", "sale_price",
        listed(F.col("serial_numbers")).alias("serial_numbers"), F.coalesce("sold", F.lit(False)).alias("is_sold"))
    return rows.groupBy("product_id", "title", F.col("shop_product_type").alias("product_type"), "design_id").agg(
        F.sum("quantity").alias("total_quantity"), F.array_sort(F.collect_list(entry)).alias("entries"))


def jewelry_retouch_feed(variants: DataFrame, merch_records: DataFrame, stock_levels: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Products whose design has retouched pictures, with their priced variants, lowest price and ring sizes."""
    designs = catalog_designs(merch_records).filter(F.size("retouch") > 0).select("design_id", "retouch")
    stock = current_stock(stock_levels).groupBy("variant_id").agg(F.sum("qty_available").alias("available"))
    rows = priced_variants(variants, merch_records, as_of).filter("sale_price > 0").join(stock, "variant_id", "left").withColumn(
        "quantity", F.coalesce("available", F.lit(0)).cast("long"))
    products = rows.groupBy("product_id", "title", "design_id").agg(
        F.min("sale_price").alias("min_sale_price"), F.sum("quantity").alias("total_quantity"),
        F.array_sort(F.collect_list(safe_number(F.trim("ring_size")))).alias("ring_sizes"),
        F.array_sort(F.collect_list(F.struct("variant_id", "price", "sale_price", "quantity"))).alias("variants"))
    return products.join(designs, "design_id").select(
        "product_id", "title", "design_id", "retouch", "min_sale_price", "total_quantity", "ring_sizes", "variants")


def diamond_sales_feed(merch_records: DataFrame, stock_levels: DataFrame, locations: DataFrame, shop_orders: DataFrame,
                       as_of: str = AS_OF) -> DataFrame:
    """Every loose diamond with its price after its first deal, where it lies, and whether it was sold or set.

    Each addition is found by the diamond's id, so diamonds without a listing don't meet on one empty key.
    """
    diamonds = of_kind(merch_records, "diamonds").withColumnRenamed("id", "diamond_id")
    deals = collection_deals(merch_records, as_of).filter("entity_type = 'diamond'").groupBy(F.col("entity_id").alias("diamond_id")).agg(
        F.min_by(F.struct("discount_type", "discount_value"), "deal_rank").alias("deal"),
        F.array_sort(F.collect_list("collection_id")).alias("collection_ids"))
    links = diamonds.filter("shop_variant_id is not null").select("diamond_id", F.col("shop_variant_id").alias("variant_id"), F.col("shop_product_id").alias("product_id"))
    stock = current_stock(stock_levels).filter("qty_available > 0").select("variant_id", "loc_id")
    warehouses = links.join(stock, "variant_id").join(locations.select(F.col("id").alias("loc_id"), "name"), "loc_id").groupBy("diamond_id").agg(
        F.array_sort(F.collect_list("name")).alias("warehouses"))
    sold = links.join(sold_variants(shop_orders), ["variant_id", "product_id"], "left_semi").select("diamond_id", F.lit(True).alias("is_sold"))
    combos = of_kind(merch_records, "serials").select(F.explode("diamond_ids").alias("diamond_id")).filter("diamond_id is not null").distinct().withColumn(
        "is_in_combo", F.lit(True))
    temporary = diamonds.filter("report_no is not null").join(sold_temporary_products(merch_records, shop_orders).select("report_no"), "report_no", "left_semi").select(
        "diamond_id", F.lit(True).alias("is_sold_as_temporary"))
    newest_first = F.transform(listed(F.col("history")), lambda h: F.struct(
        h["happened_at"].isNull(), -F.unix_micros(h["happened_at"].cast("timestamp")), h["stage"].isNull(), h["stage"], h["status"].isNull(), h["status"], h.alias("h")))
    wide = diamonds.select("diamond_id", "report_no", "shape", "carat", "price", F.transform(F.array_sort(newest_first), lambda x: x["h"]).alias("history"))
    for part in (deals, warehouses, combos, sold, temporary):
        wide = wide.join(part, "diamond_id", "left")
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    return wide.select(
        "diamond_id", "report_no", "shape", "carat", "price",
        deal_price(F.col("price"), F.col("deal.discount_type"), F.col("deal.discount_value")).alias("sale_price"),
        listed(F.col("warehouses")).alias("warehouses"), listed(F.col("collection_ids")).alias("collection_ids"), "history",
        flag("is_in_combo"), flag("is_sold"), flag("is_sold_as_temporary"))


# Jobs reading a folder of raw tables.

def _variants(spark: SparkSession, tables: str) -> DataFrame:
    return merchandised_variants(read_table(spark, tables, "shop_products"), read_table(spark, tables, "catalog_products"))


def build_catalog_designs(spark: SparkSession, tables: str) -> DataFrame:
    """Designs with their media."""
    return catalog_designs(read_table(spark, tables, "merch_records"))


def build_sales_dimensions(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Product dimension with design and promotion."""
    return sales_dimensions(_variants(spark, tables), read_table(spark, tables, "merch_records"), as_of)


def build_jewelry_variant_feed(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Storefront feed of jewelry variants."""
    t = RawTables(spark, tables)
    available = stock_availability_feed(t.stock_levels, read_table(spark, tables, "locations"), t.shop_products)
    return jewelry_variant_feed(_variants(spark, tables), read_table(spark, tables, "merch_records"), available, as_of)


def build_jewelry_search_feed(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Product search of sales staff."""
    t = RawTables(spark, tables)
    return jewelry_search_feed(_variants(spark, tables), read_table(spark, tables, "merch_records"), t.stock_levels,
                               read_table(spark, tables, "locations"), t.shop_orders, as_of)


def build_jewelry_retouch_feed(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Products with retouched pictures."""
    return jewelry_retouch_feed(_variants(spark, tables), read_table(spark, tables, "merch_records"), RawTables(spark, tables).stock_levels, as_of)


def build_diamond_sales_feed(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Loose diamonds for sales staff."""
    t = RawTables(spark, tables)
    return diamond_sales_feed(read_table(spark, tables, "merch_records"), t.stock_levels, read_table(spark, tables, "locations"), t.shop_orders, as_of)
