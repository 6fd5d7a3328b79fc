"""Storefront normalisation: order lines, payments, customers and ranks.

Order lines, payments and type lists are computed inside each order row with
array functions, so they need no shuffle beyond the newest-version dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.casts import blank_to_null
from facetline.functions.masking import mask_birth_date, mask_email, mask_name, mask_phone
from facetline.operators.graph import ancestry_min
from facetline.operators.ranking import global_index
from facetline.plans.staging import current_shop_orders
from facetline.sources.tables import RawTables


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per line item with ``line_index``: the rank of the line id within
    its order (ties by array position, NULL ids last), not the array position."""
    ranked = orders.select(
        F.col("id").alias("order_id"), "order_number",
        F.array_sort(F.transform(
            F.coalesce(F.col("line_items"), F.array()),
            lambda x, i: F.struct(x["id"].isNull().alias("k0"), x["id"].alias("k1"),
                                  i.alias("k2"), x.alias("line")),
        )).alias("ranked"),
    )
    return ranked.select("order_id", "order_number", F.posexplode("ranked").alias("pos", "r")).select(
        "order_id", "order_number",
        F.col("r.line.id").alias("line_id"),
        (F.col("pos") + 1).cast("int").alias("line_index"),
        F.col("r.line.product_id").alias("product_id"),
        F.col("r.line.variant_id").alias("variant_id"),
        F.col("r.line.sku").alias("sku"),
        F.col("r.line.barcode").alias("barcode"),
        F.col("r.line.type").alias("type"),
        F.col("r.line.quantity").alias("quantity"),
        F.col("r.line.price").alias("price"),
        F.col("r.line.total_discount").alias("total_discount"),
    )


STOREFRONT_ORDER_LINE_COLUMNS = ["order_id", "order_number", "line_id", "line_index", "product_id",
                                 "variant_id", "sku", "barcode", "quantity", "price", "total_discount"]


def storefront_order_lines(shop_orders: DataFrame) -> DataFrame:
    return order_lines(current_shop_orders(shop_orders)).select(*STOREFRONT_ORDER_LINE_COLUMNS)


PAID_KINDS = ("capture", "sale")


def storefront_order_payments(shop_orders: DataFrame) -> DataFrame:
    """Per current order: transaction and fulfilment counts, the latest (element
    0) payment and fulfilment, and the captured total."""
    o = current_shop_orders(shop_orders)
    zero = F.lit(0).cast("decimal(38,4)")
    paid = F.aggregate(
        F.filter(F.coalesce(F.col("transactions"), F.array()), lambda t: t["kind"].isin(*PAID_KINDS)),
        zero, lambda acc, t: acc + F.coalesce(t["amount"], zero),
    )
    return o.select(
        F.col("id").alias("order_id"),
        F.coalesce(F.size("transactions"), F.lit(0)).cast("int").alias("transaction_count"),
        F.coalesce(F.size("fulfillments"), F.lit(0)).cast("int").alias("fulfillment_count"),
        F.get("transactions", 0)["gateway"].alias("latest_gateway"),
        F.get("transactions", 0)["kind"].alias("latest_kind"),
        F.get("fulfillments", 0)["status"].alias("latest_fulfillment_status"),
        F.get("fulfillments", 0)["carrier_status_name"].alias("carrier_status"),
        paid.cast("decimal(20,4)").alias("paid_total"),
    )


def storefront_customers(shop_orders: DataFrame) -> DataFrame:
    """One profile per customer id, from the newest order version carrying it.

    An aggregation (not a window) picks the newest profile, so a walk-in
    customer id on a large share of orders is pre-aggregated on every map task.
    """
    rows = shop_orders.filter(F.col("customer").isNotNull() & F.col("customer.id").isNotNull())
    agg = rows.groupBy(F.col("customer.id").alias("customer_id")).agg(
        F.max_by(F.col("customer"), F.struct("updated_at", "_db_updated_at", "id")).alias("c"),
        F.count_distinct("id").alias("order_count"),
    )
    last = blank_to_null(F.trim(F.col("c.last_name")))
    first = blank_to_null(F.trim(F.col("c.first_name")))
    full = F.concat_ws(" ", last, first)
    return agg.select(
        "customer_id",
        F.when(full == "", F.lit(None).cast("string")).otherwise(full).alias("full_name"),
        F.col("c.email").alias("email"),
        F.col("c.phone").alias("phone"),
        F.when(F.col("c.gender") == 1, "Male").when(F.col("c.gender") == 2, "Female")
        .otherwise("Unknown").alias("gender"),
        F.col("c.birthday").alias("birthday"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


def masked_customer_contacts(customers: DataFrame) -> DataFrame:
    """Customer profiles with e-mail, phone, name and birth date masked."""
    return customers.select(
        "customer_id",
        mask_email("email").alias("email"),
        mask_phone("phone").alias("phone"),
        mask_name("full_name").alias("name"),
        mask_birth_date("birthday").alias("birth"),
    )


def order_type_lists(shop_orders: DataFrame) -> DataFrame:
    """Sorted distinct line types of each current order, joined with ' + '."""
    o = current_shop_orders(shop_orders)
    types = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("line_items"), F.array()), lambda x: x["type"]),
        lambda t: t.isNotNull())))
    return (o.select(F.col("id").alias("order_id"), types.alias("t"))
            .filter(F.size("t") > 0)
            .select("order_id", F.array_join("t", " + ").alias("types")))


def global_order_rank(shop_orders: DataFrame) -> DataFrame:
    """Gap-free rank of current orders by (created_at, id) and the order count."""
    o = current_shop_orders(shop_orders).select(F.col("id").alias("order_id"), "created_at")
    ranked = global_index(o, [F.col("created_at").asc(), F.col("order_id").asc()])
    return ranked.select("order_id", F.col("rank").cast("bigint"), F.col("total").cast("bigint"))


def order_ancestry_dates(shop_orders: DataFrame, max_nodes: int = 100) -> DataFrame:
    """Earliest creation time over each order and its chain of parent orders."""
    o = current_shop_orders(shop_orders).select("id", "ref_order_id", "created_at")
    walked = ancestry_min(o, "id", "ref_order_id", "created_at", max_nodes=max_nodes)
    return walked.select(F.col("id").alias("order_id"),
                         F.col("min_value").alias("root_created_at"), "depth")


def orders_cursor_window(shop_orders: DataFrame, start, end, cursor=None) -> DataFrame:
    """Order records with ``start <= updated_at < end`` strictly after the stored
    ``(updated_at, id)`` cursor, repeats included, with the next cursor."""
    df = shop_orders.filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull()
                            & (F.col("updated_at") >= F.lit(start).cast("timestamp_ntz"))
                            & (F.col("updated_at") < F.lit(end).cast("timestamp_ntz")))
    if cursor is not None:
        c_at = F.lit(cursor[0]).cast("timestamp_ntz")
        c_id = F.lit(cursor[1]).cast("bigint")
        df = df.filter((F.col("updated_at") > c_at)
                       | ((F.col("updated_at") == c_at) & (F.col("id") > c_id)))
    df = df.select("id", "updated_at")
    # The next cursor is one row; it is computed once and attached as literals.
    nxt = df.agg(F.max(F.struct("updated_at", "id")).alias("m")).first()["m"]
    return df.select(
        "id", "updated_at",
        F.lit(nxt["updated_at"] if nxt else None).cast("timestamp_ntz").alias("next_cursor_at"),
        F.lit(nxt["id"] if nxt else None).cast("bigint").alias("next_cursor_id"),
    )


# Jobs reading a folder of raw tables.

def build_storefront_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line items of current storefront orders, positioned by line id."""
    return storefront_order_lines(RawTables(spark, tables).shop_orders)


def build_storefront_order_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payment and fulfilment summary per current storefront order."""
    return storefront_order_payments(RawTables(spark, tables).shop_orders)


def build_storefront_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Storefront customer profiles from the newest order version carrying them."""
    return storefront_customers(RawTables(spark, tables).shop_orders)


def build_masked_customer_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Customer contacts with personal data masked for marts."""
    return masked_customer_contacts(storefront_customers(RawTables(spark, tables).shop_orders))


def build_order_type_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Product types sold in each current order, as one label."""
    return order_type_lists(RawTables(spark, tables).shop_orders)


def build_global_order_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Global creation-order rank of current storefront orders."""
    return global_order_rank(RawTables(spark, tables).shop_orders)


def build_order_ancestry_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Root creation time of each order through its parent chain."""
    return order_ancestry_dates(RawTables(spark, tables).shop_orders)


def build_orders_cursor_window(spark: SparkSession, tables: str,
                               start: str = "2023-01-01 00:00:00", end: str = "2025-01-01 00:00:00",
                               cursor: tuple[str, int] | None = ("2024-06-30 00:00:00", 0)) -> DataFrame:
    """One incremental extraction window of storefront orders after a cursor."""
    return orders_cursor_window(RawTables(spark, tables).shop_orders, start, end, cursor)
