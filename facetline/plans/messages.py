"""Chat messages: landed files streamed into the message table, and how long customers wait for an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.functions.timefn import local_date
from facetline.operators.dedup import latest_by_key
from facetline.plans.ingestion import CHAT_MESSAGES
from facetline.session import scratch_path
from facetline.sinks.merge import TableStore
from facetline.sources.tables import RawTables
from facetline.streaming.upsert import run_upsert


def stream_chat_messages(spark: SparkSession, landed: str, store_root: str, checkpoint: str) -> DataFrame:
    """Upsert the landed message files in folder ``landed`` into the store, keyed by
    (id, conversation_id, page_id), newest load winning."""
    return run_upsert(spark, landed, TableStore(spark, store_root), CHAT_MESSAGES, checkpoint)


def chat_response_times(chat_messages: DataFrame) -> DataFrame:
    """Waits of customers per page and local day on which they began.

    A wait begins with a customer's message that comes first or follows the page's, and ends with the page's
    next message.  Conversations are ordered day by day, and one row for each of their days links the days,
    so a conversation that holds much of the table is still spread over many tasks.
    """
    messages = latest_by_key(chat_messages, CHAT_MESSAGES.keys, ["_db_updated_at"]).filter("from_id is not null").select(
        "page_id", "conversation_id", "id", F.col("inserted_at").alias("at"), local_date("inserted_at").alias("day"),
        (F.col("from_id") == F.col("page_id")).alias("by_page"))
    talk = ["page_id", "conversation_id"]
    answer = F.when(F.col("by_page"), F.col("at"))
    days = messages.groupBy(*talk, "day").agg(F.max_by("by_page", F.struct("at", "id")).alias("last_by_page"), F.min(answer).alias("first_answer"))
    by_day = Window.partitionBy(*talk).orderBy("day")
    days = days.select(
        *talk, "day", F.lag("last_by_page", 1, True).over(by_day).alias("page_before"),
        F.min("first_answer").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("answer_after"))
    within = Window.partitionBy(*talk, "day").orderBy("at", "id")
    waits = messages.select(
        "*", F.lag("by_page").over(within).alias("previous"),
        F.min(answer).over(within.rowsBetween(1, Window.unboundedFollowing)).alias("answer")).filter(
        "not by_page and coalesce(previous, true)").join(days, [*talk, "day"]).filter("coalesce(previous, page_before)")
    seconds = F.timestamp_diff("MICROSECOND", F.col("at"), F.coalesce("answer", "answer_after")) / 1e6
    return waits.withColumn("seconds", seconds).groupBy("page_id", "day").agg(
        F.count("*").alias("waits"), F.count_if(F.col("seconds").isNull()).alias("unanswered"),
        F.avg("seconds").alias("avg_wait_seconds"), F.max("seconds").alias("max_wait_seconds"))


def build_chat_response_times(spark: SparkSession, tables: str) -> DataFrame:
    """Waiting times in the chat inbox."""
    return chat_response_times(RawTables(spark, tables).chat_messages)


def build_stream_chat_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Stream a folder's landed messages into a fresh message table."""
    root = scratch_path(spark, "chat-messages")
    return stream_chat_messages(spark, tables, f"{root}/tables", f"{root}/checkpoint")
