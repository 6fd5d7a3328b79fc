"""Reloading chat messages in batches, the longest outdated conversations first.

The plan is stored with every stale conversation in one numbered batch. A run takes the batch after the last
finished one, so that an interrupted reload goes on where it stopped and no conversation is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.operators.ranking import global_index
from facetline.plans.chat import loaded_messages, stale_conversations
from facetline.session import scratch_path, stage_table
from facetline.sinks.merge import TableStore
from facetline.sources.tables import RawTables

BATCH_SIZE = 2000
PLAN = "message_reloads"
PLAN_COLUMNS = ["conversation_id", "page_id", "reason", "loaded_until", "position", "batch"]


def message_reload_batches(chat_conversations: DataFrame, chat_messages: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Every stale conversation with its position over all pages and its batch.

    Conversations without messages come first, then those whose newest loaded message is oldest.
    """
    newest = loaded_messages(chat_messages).select("conversation_id", "page_id", F.col("newest_message_at").alias("loaded_until"))
    stale = stale_conversations(chat_conversations, chat_messages).join(newest, ["conversation_id", "page_id"], "left")
    stale = stage_table(stale.select("conversation_id", "page_id", "reason", "loaded_until"), "stale-conversations")
    placed = global_index(stale, [F.col("loaded_until").asc_nulls_first(), F.col("page_id"), F.col("conversation_id")], "position")
    return placed.withColumn("batch", F.floor((F.col("position") - 1) / batch_size) + 1).select(*PLAN_COLUMNS)


def start_reload(store: TableStore, plan: DataFrame) -> DataFrame:
    """Store a new plan in place of the last one, with no batch finished."""
    store.write(PLAN, plan)
    store.write_state(PLAN, {"finished": 0})
    return store.read(PLAN)


def next_batch(store: TableStore) -> DataFrame | None:
    """The conversations to reload next, in order; None once all are done or before there is a plan."""
    plan = store.read(PLAN)
    if plan is None:
        return None
    batch = plan.filter(F.col("batch") == store.read_state(PLAN)["finished"] + 1).orderBy("position")
    return None if batch.isEmpty() else batch


def finish_batch(store: TableStore) -> None:
    """Note that the messages of the current batch are loaded."""
    store.write_state(PLAN, {"finished": store.read_state(PLAN)["finished"] + 1})


def build_message_reload_batches(spark: SparkSession, tables: str, batch_size: int = BATCH_SIZE, store_root: str | None = None) -> DataFrame:
    """A new plan over all stale conversations; a fresh store is made when none is named."""
    t = RawTables(spark, tables)
    plan = message_reload_batches(t.chat_conversations, t.chat_messages, batch_size)
    return start_reload(TableStore(spark, store_root or scratch_path(spark, "reloads")), plan)
