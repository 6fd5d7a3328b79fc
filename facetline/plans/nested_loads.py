"""Loads of ERP orders whose item rows land apart.

Orders and items are merged into tables of their own, each with its own cursor, and every order's newest
items are nested into its document. Either side may land first, late or repeatedly: an item waits in its table
until its order comes, and the documents end up the same. All three tables are stored in parts by the order's
name, and a load nests again only the orders that it touched.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetline.plans.ingestion import ERP_ORDERS, PART, Resource, complete_records, merge_stored, next_state, stored_table
from facetline.session import stage_table
from facetline.sinks.merge import TableStore, upsert
from facetline.sources.schemas import MONEY

ORDERS = replace(ERP_ORDERS, table="erp_order_heads")
# Item rows: ``order_name`` is the order's, ``name`` the item's own.
ITEMS = Resource("erp_order_items", ("order_name", "name"), ("modified", "_db_updated_at", "idx"), ("order_name", "name"),
                 cursor="modified", numbered=True)
DOCUMENTS = Resource("erp_order_documents", ("name",), ("modified",), ("name",), numbered=True)
ITEM_FIELDS = {"name": "string", "idx": "int", "sku": "string", "qty": MONEY, "rate": MONEY, "net_amount": MONEY}
NESTED = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in ITEM_FIELDS.items())}>>"
# Orders that one task nests.
TASK_ORDERS = 50_000


def nest_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with their items as an array, by position and then name; NULL without items."""
    place = [F.col("idx").isNull().alias("unplaced"), F.col("idx").alias("place"), F.col("name").alias("item")]
    placed = items.select(F.col("order_name").alias("_order"), F.struct(*place, F.struct(*[F.col(c).cast(kind).alias(c) for c, kind in ITEM_FIELDS.items()]).alias("row")).alias("i"))
    nested = placed.groupBy("_order").agg(F.transform(F.array_sort(F.collect_list("i")), lambda i: i["row"]).alias("items"))
    return orders.join(nested, orders["name"] == nested["_order"], "left").drop("_order")


def _load(store: TableStore, res: Resource, batch: DataFrame) -> None:
    """Merge a batch and move the cursor from which the resource is fetched next."""
    merge_stored(store, res, batch)
    state = store.read_state(res.table)
    advanced = next_state(batch, res, state)
    if advanced != state:
        store.write_state(res.table, advanced)


def _dealt(touched: DataFrame) -> DataFrame:
    """The touched orders, dealt over more tasks the more they are.

    Joins with them keep this dealing. Names take many times the memory of their files, so that Spark would also send
    millions of them to every task.
    """
    tasks = -(-touched.count() // TASK_ORDERS)
    if tasks > int(touched.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        touched = touched.repartition(tasks, "name")
    return touched.hint("merge") if tasks > 1 else touched


def _rows_of(store: TableStore, res: Resource, parts: list[str], touched: DataFrame, key: str) -> DataFrame | None:
    """Stored rows of the touched orders, read from their parts alone."""
    table = store.read_parts(res.table, PART, parts)
    return None if table is None else table.drop(PART).join(touched.select(F.col("name").alias(key)), key, "left_semi")


def load_orders_and_items(store: TableStore, orders: DataFrame | None, items: DataFrame | None) -> DataFrame | None:
    """Load landed orders, landed item rows or both; returns the stored documents."""
    names = []
    for res, batch in ((ORDERS, orders), (ITEMS, items)):
        if batch is not None:
            batch = complete_records(batch, res)
            _load(store, res, batch)
            names.append(batch.select(F.col(res.keys[0]).alias("name")))
    touched = names[0] if len(names) == 1 else names[0].unionByName(names[1])
    touched = stage_table(touched.distinct().withColumn(PART, DOCUMENTS.part()), "touched-orders")
    parts, touched = [str(r[0]) for r in touched.select(PART).distinct().collect()], _dealt(touched)
    heads, rows = _rows_of(store, ORDERS, parts, touched, "name"), _rows_of(store, ITEMS, parts, touched, "order_name")
    if heads is not None:
        documents = heads.withColumn("items", F.lit(None).cast(NESTED)) if rows is None else nest_items(heads, rows)
        documents = documents.withColumn(PART, DOCUMENTS.part())
        # A document nested anew takes the place of the stored one.
        store.merge_parts(DOCUMENTS.table, documents, PART, ["name"], lambda stored, new: upsert(stored, new, ["name"], []))
    return stored_table(store, DOCUMENTS)
