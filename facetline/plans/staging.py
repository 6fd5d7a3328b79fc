"""Current versions of the raw sources.

Loaders land every version of a record; marts read only the newest one per
business key. These functions are the single place where "current" is defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetline.operators.dedup import latest_by_key
from facetline.operators.joins import apply_tombstones
from facetline.settings import LEAD_DOCTYPE, SALES_ORDER_DOCTYPE


def current_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Newest storefront order version per id (updated_at, then load time)."""
    return latest_by_key(shop_orders, ["id"], ["updated_at", "_db_updated_at"])


def current_products(shop_products: DataFrame) -> DataFrame:
    """Newest catalog row per product id."""
    return latest_by_key(shop_products, ["id"], ["updated_at", "_db_updated_at"])


STOCK_ORDER = ["_db_updated_at", "qty_onhand", "qty_available", "qty_commited", "qty_incoming"]


def current_stock(stock_levels: DataFrame) -> DataFrame:
    """Latest reading per (loc_id, variant_id); equal times prefer larger quantities."""
    return latest_by_key(stock_levels, ["loc_id", "variant_id"], STOCK_ORDER)


def newest_erp_orders(erp_orders: DataFrame) -> DataFrame:
    """Newest ERP sales-order version per name (modified, then load time)."""
    return latest_by_key(erp_orders, ["name"], ["modified", "_db_updated_at"])


def current_erp_orders(erp_orders: DataFrame, deleted_docs: DataFrame | None = None) -> DataFrame:
    """Newest ERP orders that are not cancelled (docstatus 2) and, when
    tombstones are given, not deleted."""
    df = newest_erp_orders(erp_orders).filter(F.col("docstatus") != 2)
    if deleted_docs is not None:
        df = apply_tombstones(df, deleted_docs, SALES_ORDER_DOCTYPE)
    return df


def current_leads(leads: DataFrame, deleted_docs: DataFrame | None = None) -> DataFrame:
    """Newest lead version per name, minus deleted leads when tombstones are given."""
    df = latest_by_key(leads, ["name"], ["modified", "_db_updated_at"])
    if deleted_docs is not None:
        df = apply_tombstones(df, deleted_docs, LEAD_DOCTYPE)
    return df


CONVERSATION_ORDER = ["updated_at", "_db_updated_at", "message_count"]


def current_conversations(chat_conversations: DataFrame) -> DataFrame:
    """Newest chat conversation version per (id, page_id)."""
    return latest_by_key(chat_conversations, ["id", "page_id"], CONVERSATION_ORDER)


def current_journal_docs(journal_docs: DataFrame) -> DataFrame:
    """Latest load of each accounting journal document."""
    return latest_by_key(journal_docs, ["id"], ["_db_updated_at"])


def current_tickets(tickets: DataFrame) -> DataFrame:
    """Latest load of each help-desk record."""
    return latest_by_key(tickets, ["record_id"], ["_db_updated_at", "completed_time", "completed_at"])


def product_variants(products: DataFrame) -> DataFrame:
    """One row per variant of the given product rows, with product fields."""
    return products.select(
        F.col("id").alias("product_id"), "title", "product_type", "published_scope",
        F.explode("variants").alias("v"),
    ).select("product_id", "title", "product_type", "published_scope",
             F.col("v.id").alias("variant_id"), F.col("v.title").alias("variant_title"),
             F.col("v.sku").alias("sku"), F.col("v.barcode").alias("barcode"),
             F.col("v.price").alias("price"),
             F.col("v.inventory_advance").alias("inventory_advance"))
