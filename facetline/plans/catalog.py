"""Catalog feeds: variant sale prices, the published jewelry feed, the loose
diamond catalog, the pairing of ring settings with stocked diamonds and the
wedding-ring sets.

Product titles read ``<type> <design code> <collection>`` and variant titles
``<karat> / <colour>``; the feeds parse both with built-in string functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.operators.dedup import latest_by_key
from facetline.operators.ranking import global_index
from facetline.plans.inventory import selling_locations, sold_quantities
from facetline.plans.staging import current_products, current_stock, product_variants
from facetline.settings import EARRING_TYPE
from facetline.sources.tables import RawTables, read_table

# Storefront scopes shown on the web shop.
WEB_SCOPES = ("global", "web")

# Product types: loose certified stones, and ring settings that hold one.
STONE_PRODUCT_TYPE = "Kim cương viên"
SETTING_PRODUCT_TYPE = "Vỏ nhẫn"

# Product type of wedding rings, and the two genders a wedding set pairs.
WEDDING_PRODUCT_TYPE = "Nhẫn cưới"
SET_GENDERS = ("female", "male")

# Scope a wedding set's members need to appear in the web feed.
WEDDING_FEED_SCOPE = "global"

# Default discount in percent when no collection deal applies.
DEFAULT_DISCOUNT = 16

# Materials whose prices the feed reports, each falling back on the other.
FEED_KARATS = ("14K", "18K")


def catalog_variants(shop_products: DataFrame) -> DataFrame:
    """Current catalog at variant grain with design code, collection, karat and colour."""
    p = current_products(shop_products)
    v = product_variants(p).filter(F.col("variant_id").isNotNull())
    title = F.col("title")
    return v.select(
        "product_id", "title", "product_type", "published_scope", "variant_id", "variant_title", "sku",
        "barcode", "price",
        F.regexp_extract(title, r"\b(DS\d+)\b", 1).alias("design_code"),
        F.nullif(F.regexp_extract(title, r"\bDS\d+\s+(.+)$", 1), F.lit("")).alias("collection"),
        F.trim(F.split_part(F.col("variant_title"), F.lit("/"), F.lit(1))).alias("karat"),
        F.trim(F.split_part(F.col("variant_title"), F.lit("/"), F.lit(2))).alias("colour"))


def variant_stock(stock_levels: DataFrame, locations=None) -> DataFrame:
    """Current available stock per variant (negative readings count as 0),
    over ``locations`` when given, with the locations holding it."""
    s = current_stock(stock_levels)
    if locations:
        s = s.filter(F.col("loc_id").isin(*locations))
    positive = F.greatest(F.col("qty_available"), F.lit(0))
    return s.groupBy("variant_id").agg(
        F.sum(positive).cast("bigint").alias("available"),
        F.sort_array(F.collect_set(F.when(positive > 0, F.col("loc_id")))).alias("locations"))


def variant_prices(variants: DataFrame, deals: DataFrame, overrides: DataFrame, as_of,
                   default_discount: int = DEFAULT_DISCOUNT) -> DataFrame:
    """Sale price per variant and the branch that set it.

    ``deals`` (product_id, discount_percent, starts_at, ends_at) are collection
    deals; the product's largest discount valid at ``as_of`` (window
    inclusive, open ends allowed) gives the collection price. ``overrides``
    (variant_id, sale_price) are manual prices. A product with a deal takes
    its non-zero override, else the collection price; any other variant is
    ``default_discount`` percent off.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    valid = deals.filter((F.col("starts_at").isNull() | (F.col("starts_at") <= t))
                         & (F.col("ends_at").isNull() | (F.col("ends_at") >= t)))
    best = valid.groupBy("product_id").agg(F.max("discount_percent").alias("discount_percent"))
    j = variants.join(best, "product_id", "left").join(
        overrides.filter(F.col("sale_price") > 0).select("variant_id", "sale_price"), "variant_id", "left")
    collection_price = F.col("price") * (F.lit(100) - F.col("discount_percent")) / F.lit(100)
    default_price = F.col("price") * F.lit((100 - default_discount) / 100.0)
    branch = (F.when(F.col("discount_percent").isNotNull() & F.col("sale_price").isNotNull(), "override")
              .when(F.col("discount_percent").isNotNull(), "collection")
              .otherwise("default"))
    price = (F.when(branch == "override", F.col("sale_price"))
             .when(branch == "collection", collection_price).otherwise(default_price))
    return j.select("variant_id", "product_id", F.col("price").alias("list_price"), "discount_percent",
                    F.round(price, 0).cast("decimal(20,4)").alias("sale_price"), branch.alias("price_branch"))


def jewelry_product_feed(variants: DataFrame, stock: DataFrame, sold: DataFrame) -> DataFrame:
    """One row per published jewelry product for the web shop feed.

    The price range is that of the material of the product's cheapest
    14K/18K variant; 14K and 18K prices fall back on each other; earrings,
    sold in pairs, show doubled prices. Stock sums the variants' available
    stock and the paid quantity is the uncancelled sold quantity.
    """
    v = variants.filter(F.col("published_scope").isin(*WEB_SCOPES)
                        & (F.col("product_type") != STONE_PRODUCT_TYPE))
    v = v.join(stock.select("variant_id", "available"), "variant_id", "left")
    pair = F.when(F.col("product_type") == EARRING_TYPE, F.lit(2)).otherwise(F.lit(1))
    v = v.withColumn("unit_price", F.col("price") * pair)
    eligible = F.col("karat").isin(*FEED_KARATS)
    per = v.groupBy("product_id").agg(
        F.first("title").alias("title"), F.first("product_type").alias("category"),
        F.first("design_code").alias("design_code"),
        F.min(F.when(F.col("karat") == "14K", F.col("unit_price"))).alias("_p14"),
        F.min(F.when(F.col("karat") == "18K", F.col("unit_price"))).alias("_p18"),
        F.min_by(F.col("karat"), F.when(eligible, F.col("unit_price"))).alias("_material"),
        F.sum(F.coalesce("available", F.lit(0))).cast("bigint").alias("stock"),
        F.sort_array(F.collect_set("collection")).alias("collections"),
        F.count(F.lit(1)).cast("int").alias("variant_count"))
    ranges = v.join(per.select("product_id", "_material"), "product_id").filter(
        F.col("karat") == F.col("_material")).groupBy("product_id").agg(
        F.min("unit_price").alias("price_min"), F.max("unit_price").alias("price_max"))
    out = per.join(ranges, "product_id", "left").join(sold, "product_id", "left")
    return out.select(
        "product_id", F.concat_ws(" ", "category", "design_code", F.get("collections", 0)).alias("feed_title"),
        "title", "category", F.col("_material").alias("material"), "price_min", "price_max",
        F.coalesce("_p14", "_p18").cast("decimal(20,4)").alias("price_14k"),
        F.coalesce("_p18", "_p14").cast("decimal(20,4)").alias("price_18k"),
        "stock", F.coalesce("sold_qty", F.lit(0)).cast("bigint").alias("paid_quantity"), "collections",
        "variant_count")


def jewelry_images(shop_products: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Image count per product, and whether any of its merchandising records has a 360-degree view."""
    views = catalog_products.filter("shop_product_id is not null").groupBy(F.col("shop_product_id").alias("product_id")).agg(
        F.max("has_360").alias("has_360"))
    images = current_products(shop_products).select(
        F.col("id").alias("product_id"), F.size(F.coalesce(F.col("images"), F.array())).alias("image_count"))
    return images.join(views, "product_id", "left").select(
        "product_id", "image_count", F.coalesce("has_360", F.lit(False)).alias("has_360"))


def excluded_products(merch_records: DataFrame) -> DataFrame:
    """Products that excluded collections hold, by themselves or through their diamonds."""
    excluded = merch_records.filter("source_table = 'collections' and is_excluded")
    diamonds = merch_records.filter("source_table = 'diamonds'").select(F.col("id").alias("diamond_id"), F.col("shop_product_id").alias("product_id"))
    held = excluded.select(F.explode("diamond_ids").alias("diamond_id")).join(diamonds, "diamond_id").select("product_id")
    return excluded.select(F.explode("product_ids").alias("product_id")).unionByName(held).filter("product_id is not null").distinct()


def diamond_catalog(variants: DataFrame, stock: DataFrame, images: DataFrame, selling: Sequence[int], excluded: DataFrame) -> DataFrame:
    """Published, available loose diamonds with price, images, collections and certificate.

    A diamond is listed when its product has a single variant, one of the ``selling`` locations
    has it in stock, and its product is not among the ``excluded`` ones. The certificate number
    is the barcode.
    """
    d = variants.filter((F.col("product_type") == STONE_PRODUCT_TYPE) & F.col("published_scope").isin(*WEB_SCOPES))
    counts = d.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    d = d.join(counts, "product_id").join(stock, "variant_id").filter(F.col("available") > 0)
    d = d.join(excluded.select("product_id", F.lit(True).alias("_excluded")), "product_id", "left")
    sells = F.arrays_overlap("locations", F.array(*map(F.lit, selling)).cast("array<bigint>"))
    listed = (F.col("_n") == 1) & F.coalesce(sells, F.lit(False)) & F.col("_excluded").isNull()
    return d.join(images, "product_id", "left").select(
        "variant_id", "product_id", "title", "sku", F.col("barcode").alias("certificate_number"), "price",
        "available", "locations", "collection", "image_count", "has_360", listed.alias("is_listed"))


def setting_diamond_pairs(variants: DataFrame, stock: DataFrame) -> DataFrame:
    """Each stocked ring setting paired, in turn, with a stocked loose diamond.

    Settings and diamonds are numbered in their own id order with a
    distributed gap-free rank; setting ``i`` takes diamond ``i mod m``, where
    ``m`` is the number of diamonds. The pairing is an equi-join on that
    number, so no setting-by-diamond pairs are formed.
    """
    stocked = variants.join(stock.filter(F.col("available") > 0).select("variant_id"), "variant_id", "left_semi")
    settings = stocked.filter(F.col("product_type") == SETTING_PRODUCT_TYPE).select(
        F.col("variant_id").alias("setting_variant_id"), F.col("design_code").alias("setting_design"),
        F.col("karat").alias("setting_karat"))
    stones = stocked.filter(F.col("product_type") == STONE_PRODUCT_TYPE).select(
        F.col("variant_id").alias("diamond_variant_id"), F.col("barcode").alias("certificate_number"),
        F.col("price").alias("diamond_price"))
    s = global_index(settings, [F.col("setting_variant_id").asc()], rank_col="_i", total_col="_settings")
    d = global_index(stones, [F.col("diamond_variant_id").asc()], rank_col="_j", total_col="_m")
    # The diamond count is one aggregated value; with no diamonds no setting is paired.
    m = d.agg(F.max("_m")).first()[0] or 0
    if m == 0:
        return s.select("setting_variant_id", "setting_design", "setting_karat",
                        F.lit(None).cast("bigint").alias("diamond_variant_id"),
                        F.lit(None).cast("string").alias("certificate_number"),
                        F.lit(None).cast("decimal(20,4)").alias("diamond_price")).filter(F.lit(False))
    s = s.withColumn("_slot", F.pmod(F.col("_i") - 1, F.lit(m)) + 1)
    j = s.join(d, s["_slot"] == d["_j"])
    return j.select("setting_variant_id", "setting_design", "setting_karat", "diamond_variant_id",
                    "certificate_number", "diamond_price", F.col("_i").alias("turn"))


def wedding_ring_sets(designs: DataFrame, variants: DataFrame, stock: DataFrame) -> DataFrame:
    """Wedding sets that have a member of each gender, with summed prices and
    stock and their members nested with their variants.

    ``designs`` (set_id, design_code, gender) registers the design codes of
    each set. A member is a wedding-ring product of a registered design; its
    price is its cheapest variant and its stock the sum over its variants, so
    every member counts once in the set sums however many variants it has.
    ``is_web_listed`` holds when every member has the web feed's scope.
    The catalog is a reference table, so a set's members and variants are
    bounded by the catalog, not by the order volume.
    """
    v = variants.filter(F.col("product_type") == WEDDING_PRODUCT_TYPE).join(
        stock.select("variant_id", "available"), "variant_id", "left")
    v = v.withColumn("available", F.coalesce("available", F.lit(0)).cast("bigint"))
    members = v.groupBy("product_id", "design_code").agg(
        F.first("title").alias("title"), F.first("published_scope").alias("published_scope"),
        F.min("price").alias("price"), F.sum("available").cast("bigint").alias("stock"),
        F.sort_array(F.collect_list(F.struct("variant_id", "karat", "colour", "sku", "price", "available")))
        .alias("variants"))
    d = designs.select("set_id", "design_code", F.lower(F.trim("gender")).alias("gender")).filter(
        F.col("gender").isin(*SET_GENDERS)).dropDuplicates(["set_id", "design_code", "gender"])
    m = d.join(members, "design_code")
    sets = m.groupBy("set_id").agg(
        F.count_distinct("gender").alias("_genders"),
        F.count_distinct("product_id").cast("int").alias("member_count"),
        F.sum("price").cast("decimal(20,4)").alias("price_total"),
        F.sum("stock").cast("bigint").alias("stock_total"),
        F.sum(F.when(F.col("gender") == "female", F.col("stock"))).alias("_female_stock"),
        F.sum(F.when(F.col("gender") == "male", F.col("stock"))).alias("_male_stock"),
        F.bool_and(F.coalesce(F.col("published_scope") == WEDDING_FEED_SCOPE, F.lit(False))).alias("is_web_listed"),
        F.array_join(F.sort_array(F.collect_set("design_code")), ", ").alias("design_codes"),
        F.sort_array(F.collect_list(F.struct("gender", "design_code", "product_id", "title", "price", "stock",
                                             "variants"))).alias("members"))
    return sets.filter(F.col("_genders") == len(SET_GENDERS)).select(
        "set_id", F.concat_ws(" ", F.lit(WEDDING_PRODUCT_TYPE), "set_id").alias("set_title"), "design_codes",
        "member_count", "price_total", "stock_total",
        F.greatest(F.lit(0), F.least("_female_stock", "_male_stock")).cast("bigint").alias("pairs_in_stock"),
        "is_web_listed", "members")


# Jobs reading a folder of raw tables.

def build_variant_prices(spark: SparkSession, tables: str, as_of: str = "2024-07-01") -> DataFrame:
    """Variant sale prices under the collections' percentage deals and the merchandising records' own prices."""
    deals = read_table(spark, tables, "merch_records").filter("source_table = 'collections' and discount_type = 'percent' and discount_value > 0").select(
        F.explode("product_ids").alias("product_id"), F.col("discount_value").alias("discount_percent"),
        F.col("start_date").cast("timestamp_ntz").alias("starts_at"), F.col("end_date").cast("timestamp_ntz").alias("ends_at"))
    records = latest_by_key(read_table(spark, tables, "catalog_products"), ["shop_product_id"], ["updated_at", "_db_updated_at", "id"])
    overrides = records.select(F.explode("variants").alias("v")).groupBy(F.col("v.shop_variant_id").alias("variant_id")).agg(
        F.max_by("v.final_discount_price", "v.id").alias("sale_price"))
    return variant_prices(catalog_variants(RawTables(spark, tables).shop_products), deals, overrides, as_of)


def build_jewelry_product_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Published jewelry feed with prices, stock and sold quantity."""
    t = RawTables(spark, tables)
    feed = jewelry_product_feed(catalog_variants(t.shop_products), variant_stock(t.stock_levels),
                                sold_quantities(t.shop_orders))
    return feed.join(jewelry_images(t.shop_products, read_table(spark, tables, "catalog_products")), "product_id", "left")


def build_diamond_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Loose diamond catalog, listed by the locations that sell and the collections' exclusions."""
    t = RawTables(spark, tables)
    # The retailer's stores and warehouses: a short reference list.
    selling = [r.id for r in selling_locations(read_table(spark, tables, "locations")).select("id").collect()]
    return diamond_catalog(catalog_variants(t.shop_products), variant_stock(t.stock_levels),
                           jewelry_images(t.shop_products, read_table(spark, tables, "catalog_products")),
                           selling, excluded_products(read_table(spark, tables, "merch_records")))


def build_setting_diamond_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Ring settings paired with stocked diamonds."""
    t = RawTables(spark, tables)
    return setting_diamond_pairs(catalog_variants(t.shop_products), variant_stock(t.stock_levels))


def wedding_designs(merch_records: DataFrame) -> DataFrame:
    """The design register's collections as wedding sets, with the gender that each design is made for."""
    gender = F.when(F.col("gender") == "Nam", "male").when(F.col("gender") == "Nữ", "female")
    return merch_records.filter("source_table = 'designs' and collection_name is not null").select(
        F.col("collection_name").alias("set_id"), "design_code", gender.alias("gender"))


def build_wedding_ring_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Wedding sets over the catalog and the design register."""
    t = RawTables(spark, tables)
    return wedding_ring_sets(wedding_designs(read_table(spark, tables, "merch_records")), catalog_variants(t.shop_products),
                             variant_stock(t.stock_levels))
