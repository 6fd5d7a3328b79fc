"""Loads of the merchandising tables, each with a cursor of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.session import scratch_path
from facetline.sinks.merge import TableStore, upsert
from facetline.sources.tables import read_table

# Kinds of record that land together in one table, each stored in one of its own.
MERCH_TABLES = ("designs", "collections", "diamonds", "serials", "temporary_products")

VERSION = ("updated_at", "_db_updated_at")


def unseen_records(batch: DataFrame, stored: DataFrame, cursor: str | None) -> DataFrame:
    """Records updated after the cursor, and late ones that are new to the table or newer than its version."""
    if cursor is None:
        return batch
    after = F.coalesce(F.col("updated_at") > F.lit(cursor).cast("timestamp_ntz"), F.lit(False))
    known = stored.select("id", F.struct(*VERSION).alias("_stored"))
    late = batch.filter(~after).join(known, "id", "left").filter(
        F.col("_stored").isNull() | (F.struct(*VERSION) > F.col("_stored"))).drop("_stored")
    return batch.filter(after).unionByName(late)


def load_records(store: TableStore, table: str, batch: DataFrame) -> None:
    """Merge one load into its stored table on ``id``, newest version first, and then move the table's cursor.

    Columns that the load lacks keep their stored values.  A load with nothing new writes nothing.
    """
    stored, batch = store.read(table), batch.filter("id is not null")
    if stored is not None:
        batch = unseen_records(batch, stored, store.read_state(table).get("cursor"))
        if batch.isEmpty():
            return
        absent = [name for name in stored.columns if name not in batch.columns]
        if absent:
            batch = batch.join(stored.select("id", *absent), "id", "left")
    store.write(table, upsert(stored, batch, ["id"], [F.col(name).desc_nulls_last() for name in VERSION]))
    newest = store.read(table).agg(F.max("updated_at")).first()[0]
    if newest is not None:
        store.write_state(table, {"cursor": str(newest)})


def ingest_catalog(store: TableStore, catalog_products: DataFrame, merch_records: DataFrame) -> DataFrame:
    """Load all six merchandising tables and report their rows and where the next load resumes."""
    loads = {"catalog_products": catalog_products} | {
        kind: merch_records.filter(F.col("source_table") == kind) for kind in MERCH_TABLES}
    for table, batch in loads.items():
        load_records(store, table, batch)
    return reduce(DataFrame.unionByName, [
        store.read(table).agg(F.count("*").alias("stored_rows"), F.max("updated_at").alias("next_cursor")).select(
            F.lit(table).alias("table_name"), "stored_rows", "next_cursor") for table in loads])


def build_ingest_catalog(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Load a folder's merchandising records; a fresh store is made under the checkpoint folder when none is named."""
    store = TableStore(spark, store_root or scratch_path(spark, "merchandising"))
    return ingest_catalog(store, read_table(spark, tables, "catalog_products"), read_table(spark, tables, "merch_records"))
