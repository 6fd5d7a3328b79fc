"""Loads of storefront order pages, with broken pages set aside.

Whole pages are merged into the raw order table on the order id. The text of a broken page goes to a
quarantine table, from which it can be repaired or fetched again; none of its orders are loaded. Pages may
come in any order and repeatedly: the newest version of an order wins whichever page brings it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetline.plans.ingestion import HASH_PARTS, PART, STOREFRONT_ORDERS, complete_records, merge_stored
from facetline.session import stage_table
from facetline.sinks.merge import TableStore, upsert
from facetline.sources.pages import read_json_pages
from facetline.sources.schemas import MONEY, SHOP_ORDERS

QUARANTINE = "broken_order_pages"


def _of_records(field: str) -> Column:
    return F.transform("records", lambda r: r[field])


def page_report(parsed: DataFrame) -> DataFrame:
    """One row per page: whether it was loaded, and what it holds."""
    lines = F.aggregate(_of_records("line_items"), F.lit(0).cast("long"), lambda n, items: n + F.coalesce(F.size(items), F.lit(0)))
    prices = F.array_compact(_of_records("total_price"))
    total = F.aggregate(prices, F.lit(0).cast("decimal(38,4)"), lambda n, price: (n + price).cast("decimal(38,4)"))
    whole = F.col("records").isNotNull()
    return parsed.select(
        "page_no", F.when(whole, "loaded").otherwise("broken").alias("status"),
        F.when(whole, F.size("records")).cast("long").alias("records"),
        F.when(whole, F.size(F.array_distinct(F.array_compact(_of_records("id"))))).cast("long").alias("orders"),
        F.when(whole, lines).alias("lines"),
        F.when(F.size(prices) > 0, total).cast(MONEY).alias("total_price"),
        F.array_max(_of_records("updated_at")).alias("newest_update"))


def load_order_pages(store: TableStore, pages: DataFrame) -> DataFrame:
    """Load landed pages (``page_no``, ``body``) with a list of ``orders`` each, and report on every page."""
    # Parsed once; the report, the merge and the quarantine read their own columns of it.
    parsed = stage_table(read_json_pages(pages, SHOP_ORDERS, "orders"), "order-pages")
    orders = parsed.select(F.explode("records").alias("r")).select("r.*")
    merge_stored(store, STOREFRONT_ORDERS, complete_records(orders, STOREFRONT_ORDERS))
    broken = parsed.where("broken_text is not null").select("page_no", F.col("broken_text").alias("body"))
    store.merge_parts(QUARANTINE, broken.withColumn(PART, F.pmod(F.xxhash64("page_no"), F.lit(HASH_PARTS))), PART, ["page_no"],
                      lambda known, new: upsert(known, new, ["page_no", "body"], [F.lit(0)]))
    return page_report(parsed)
