"""Ingestion jobs: landed record pages merged into the raw tables.

A loader lands every version of a record, in any order and possibly twice.
Each resource declares its key, its version order (newest first), the fields
a record must carry, and its incremental cursor. A load drops incomplete
records, takes those after the stored cursor and those that landed since the
last load (a record may arrive weeks after its update), merges them on the key into the
parts of the target that they touch, and only then advances the cursor. A lost executor or a failed load therefore leaves the old version and
the old cursor in place, and rerunning the load is harmless: the merge is
idempotent, so replays and late pages never replace a newer version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from facetline.session import scratch_path
from facetline.sinks.merge import TableStore, upsert
from facetline.sources.tables import read_table


# When a row reached the warehouse.
LANDED = "_db_updated_at"
# Column that names a stored row's part, the keys in a range of numbered ones, and the parts of tables with other keys.
PART = "_part"
PART_KEYS = 1_000_000
HASH_PARTS = 16


@dataclass(frozen=True)
class Resource:
    """How one landed resource merges into its raw table."""

    table: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    required: tuple[str, ...]
    cursor: str | None = None
    error_flag: str | None = None
    numbered: bool = False
    """The key ends in a number that grows with time."""

    def part(self) -> Column:
        """The part of the table that a key belongs to.

        Numbered keys are stored in ranges, so that a load, mostly of recent records, touches few of them.
        """
        if self.numbered:
            number = F.regexp_extract(F.col(self.keys[0]).cast("string"), "([0-9]{1,18})$", 1).try_cast("long")
            return F.coalesce(F.floor(number / PART_KEYS), F.lit(-1)).cast("long")
        return F.pmod(F.xxhash64(*self.keys), F.lit(HASH_PARTS))

    def order_columns(self) -> list[Column]:
        return [F.col(c).desc_nulls_last() for c in self.order]


# The resources of the raw warehouse: key, version order and required fields.
STOREFRONT_ORDERS = Resource("shop_orders", ("id",), ("updated_at", "_db_updated_at"), ("id", "updated_at"),
                             cursor="updated_at", numbered=True)
ERP_ORDERS = Resource("erp_orders", ("name",), ("modified", "_db_updated_at"), ("name", "modified"),
                      cursor="modified", numbered=True)
LEADS = Resource("leads", ("name",), ("modified", "_db_updated_at"), ("name", "modified"), cursor="modified", numbered=True)
STOCK_LEVELS = Resource("stock_levels", ("loc_id", "variant_id"),
                        ("_db_updated_at", "qty_onhand", "qty_available", "qty_commited", "qty_incoming"),
                        ("loc_id", "variant_id"))
TICKETS = Resource("tickets", ("record_id",), ("_db_updated_at", "completed_time", "completed_at"),
                   ("record_id",))
JOURNAL_DOCS = Resource("journal_docs", ("id",), ("_db_updated_at",), ("id",), error_flag="success")
CHAT_MESSAGES = Resource("chat_messages", ("id", "conversation_id", "page_id"), ("_db_updated_at",),
                         ("id", "conversation_id", "page_id"))


def check_error_flag(batch: DataFrame, flag: str | None) -> DataFrame:
    """Fail the whole load when a landed envelope reports failure.

    The check is part of the plan, so a failing page stops the job before any
    table version or cursor is written.
    """
    if flag is None or flag not in batch.columns:
        return batch
    bad = F.col(flag).isNotNull() & ~F.col(flag).cast("boolean")
    failed = F.raise_error(F.lit(f"landed page reports {flag}=false")).cast("boolean")
    return batch.filter(F.when(bad, failed).otherwise(True)).drop(flag)


def landed_pages(spark: SparkSession, tables: str, res: Resource) -> DataFrame:
    """A folder's landed pages of ``res``, with the envelope's error flag where the files have one."""
    pages = read_table(spark, tables, res.table)
    path = f"{tables.rstrip('/')}/{res.table}.parquet"
    if res.error_flag is None or res.error_flag not in spark.read.parquet(path).columns:
        return pages
    return spark.read.schema(StructType([*pages.schema.fields, StructField(res.error_flag, BooleanType())])).parquet(path)


def complete_records(batch: DataFrame, res: Resource) -> DataFrame:
    """Records that carry every required field."""
    cond = None
    for c in res.required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return batch.filter(cond)


def pending_records(batch: DataFrame, res: Resource, state: dict) -> DataFrame:
    """Rows after the stored cursor, and late ones: landed no earlier than the newest row of the last load."""
    cursor, landed = state.get("cursor"), state.get("landed")
    if not cursor or res.cursor is None or LANDED not in batch.columns:
        return batch
    cols = [res.cursor, *res.keys]
    stored = F.struct(*[F.lit(cursor[c]).cast(batch.schema[c].dataType).alias(c) for c in cols])
    late = F.lit(True) if landed is None else F.coalesce(
        F.col(LANDED) >= F.lit(landed).cast(batch.schema[LANDED].dataType), F.lit(True))
    return batch.filter((F.struct(*[F.col(c) for c in cols]) > stored) | late)


def next_state(batch: DataFrame, res: Resource, state: dict) -> dict:
    """The state with the greatest ``(cursor, key...)`` and landing time seen so far: one aggregated row."""
    if res.cursor is None or LANDED not in batch.columns:
        return state
    cols = [res.cursor, *res.keys]
    row = batch.agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("m"), F.max(LANDED).alias("landed")).first()
    if row["m"] is None:
        return state
    cursor = {c: str(row["m"][c]) for c in cols}
    old = state.get("cursor")
    if old and old[res.cursor] > cursor[res.cursor]:
        cursor = old
    return {**state, "cursor": cursor, "landed": max(filter(None, (state.get("landed"), row["landed"] and str(row["landed"]))), default=None)}


def merge_batch(target: DataFrame | None, batch: DataFrame, res: Resource) -> DataFrame:
    """Whole-row upsert of a landed batch on the resource key; newest version wins,
    a full tie goes to the batch."""
    batch = complete_records(check_error_flag(batch, res.error_flag), res)
    return upsert(target, batch, list(res.keys), res.order_columns())


def stored_table(store: TableStore, res: Resource) -> DataFrame | None:
    """The resource's raw table, or None before the first load."""
    table = store.read_parts(res.table, PART)
    return None if table is None else table.drop(PART)


def merge_stored(store: TableStore, res: Resource, records: DataFrame) -> None:
    """Merge complete records into the parts of the raw table that they belong to."""
    store.merge_parts(res.table, records.withColumn(PART, res.part()), PART, res.keys, lambda target, batch: merge_batch(target, batch, res))


def ingest(store: TableStore, res: Resource, batch: DataFrame) -> DataFrame:
    """Run one load: resume after the cursor, merge the touched parts, advance the cursor."""
    state = store.read_state(res.table)
    pending = pending_records(complete_records(check_error_flag(batch, res.error_flag), res), res, state)
    merge_stored(store, res, pending)
    advanced = next_state(pending, res, state)
    if advanced != state:
        store.write_state(res.table, advanced)
    table = stored_table(store, res)
    return pending if table is None else table


def ingest_landed(spark: SparkSession, tables: str, res: Resource, store_root: str | None = None,
                  extra: Sequence[DataFrame] = ()) -> DataFrame:
    """Load a folder's landed pages of ``res`` (plus optional extra batches, in order)
    into a table store; a fresh store is made under the checkpoint folder when none is named."""
    store = TableStore(spark, store_root or scratch_path(spark, f"raw-{res.table}"))
    out = ingest(store, res, landed_pages(spark, tables, res))
    for b in extra:
        out = ingest(store, res, b)
    return out


# Jobs reading a folder of landed pages.

def build_ingest_storefront_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Storefront order pages merged on id by update time."""
    return ingest_landed(spark, tables, STOREFRONT_ORDERS)


def build_ingest_erp_orders(spark: SparkSession, tables: str) -> DataFrame:
    """ERP sales-order documents merged on name by modified time."""
    return ingest_landed(spark, tables, ERP_ORDERS)


def build_ingest_leads(spark: SparkSession, tables: str) -> DataFrame:
    """CRM lead documents merged on name by modified time."""
    return ingest_landed(spark, tables, LEADS)


def build_ingest_stock_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Stock readings merged on (location, variant)."""
    return ingest_landed(spark, tables, STOCK_LEVELS)


def build_ingest_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Help-desk records merged on record id."""
    return ingest_landed(spark, tables, TICKETS)


def build_ingest_journal_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Accounting journal documents merged on id by load time."""
    return ingest_landed(spark, tables, JOURNAL_DOCS)
