"""Chat inbox: conversation profiles, tag events, the inbox mart and its
incremental build, and the message-sync bookkeeping (cursors, stale
conversations, progress).

Profiles and tags are computed inside each conversation row with array
functions; message counts are grouped per conversation, so a page that holds
a large share of conversations is not a single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.casts import DATE_PREFIX
from facetline.operators.dedup import latest_by_key
from facetline.plans.ingestion import Resource, complete_records, landed_pages, merge_stored, stored_table
from facetline.plans.staging import CONVERSATION_ORDER, current_conversations
from facetline.session import scratch_path, stage_table
from facetline.settings import INBOX_TYPE, PLACEHOLDER_BIRTH_YEAR
from facetline.sinks.merge import TableStore
from facetline.sources.tables import RawTables

# No cursor lies before this moment, from which conversations are kept.
CURSOR_START = "2023-01-01 00:00:00"


def latest_added_tags(histories) -> F.Column:
    """Texts of tags whose latest ``add`` (by inserted_at text, then array
    position) is kept, sorted by tag id. Removals are ignored."""
    adds = F.filter(
        F.transform(F.coalesce(histories, F.array()), lambda h, i: F.struct(
            h["payload"]["tag"]["id"].alias("tag_id"), h["inserted_at"].alias("at"), i.alias("pos"),
            h["payload"]["tag"]["text"].alias("text"), h["payload"]["action"].alias("action"))),
        lambda e: (e["action"] == "add") & e["tag_id"].isNotNull())
    ordered = F.array_sort(adds)
    n = F.size(ordered)
    last_of_tag = F.filter(ordered, lambda e, i: (i == n - 1) | (F.get(ordered, i + 1)["tag_id"] != e["tag_id"]))
    return F.transform(last_of_tag, lambda e: e["text"])


def conversation_profile(chat_conversations: DataFrame) -> DataFrame:
    c = current_conversations(chat_conversations)
    return c.select(
        F.col("id").alias("conversation_id"), "page_id",
        F.col("page_customer.name").alias("customer_name"),
        F.col("page_customer.gender").alias("customer_gender"),
        F.get("recent_phone_numbers", 0)["phone_number"].alias("first_phone"),
        F.get("assignee_ids", 0).alias("first_assignee"),
        latest_added_tags(F.col("tag_histories")).alias("tags"),
    )


TAG_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def conversation_tag_events(chat_conversations: DataFrame) -> DataFrame:
    c = current_conversations(chat_conversations)
    e = c.select(F.col("id").alias("conversation_id"), "page_id",
                 F.posexplode("tag_histories").alias("pos", "h"))
    at = F.col("h.inserted_at")
    return e.select(
        "conversation_id", "page_id", (F.col("pos") + 1).cast("int").alias("event_index"),
        F.when(at.rlike(TAG_TIME), at.try_cast("timestamp_ntz")).alias("inserted_at"),
        F.col("h.payload.action").alias("action"),
        F.col("h.payload.tag.id").alias("tag_id"),
        F.col("h.payload.tag.text").alias("tag_text"),
    )


def parse_birthday(text) -> F.Column:
    """``YYYY-MM-DD`` text to a date; malformed, impossible or placeholder-year text is NULL."""
    d = F.when(text.rlike(DATE_PREFIX + r"\z"), text.try_cast("date"))
    return F.when(F.year(d) != PLACEHOLDER_BIRTH_YEAR, d)


INBOX_COLUMNS = ["conversation_id", "page_id", "message_count", "birthday", "last_from_page",
                 "last_customer_message_at", "last_page_message_at", "updated_at"]


def inbox_rows(conversations: DataFrame) -> DataFrame:
    """Inbox mart rows from already-current conversations (keeps the load time)."""
    c = conversations.filter(F.col("type") == INBOX_TYPE)
    from_page = F.col("last_sent_by.id") == F.col("page_id")
    return c.select(
        F.col("id").alias("conversation_id"), "page_id", "message_count",
        parse_birthday(F.col("page_customer.birthday")).alias("birthday"),
        from_page.alias("last_from_page"),
        F.when(~from_page, F.col("updated_at")).alias("last_customer_message_at"),
        F.when(from_page, F.col("updated_at")).alias("last_page_message_at"),
        "updated_at", "_db_updated_at",
    )


def inbox_conversations(chat_conversations: DataFrame) -> DataFrame:
    return inbox_rows(current_conversations(chat_conversations)).select(*INBOX_COLUMNS)


def refresh_inbox(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """One incremental run of the inbox mart.

    Rows landed after the target's newest load time (all rows for an empty
    target) name the affected conversations; those are re-derived from every
    source row of theirs, deleted from the target and inserted again. A late
    load carrying an older version therefore cannot replace a newer one.
    """
    if target is None:
        batch = source
    else:
        mark = target.agg(F.max("_db_updated_at").alias("m")).first()["m"]
        batch = source if mark is None else source.filter(F.col("_db_updated_at") > F.lit(mark))
    affected = batch.select("id", "page_id").distinct()
    rows = current_conversations(source.join(affected, ["id", "page_id"], "left_semi"))
    fresh = inbox_rows(rows)
    if target is None:
        return fresh
    keys = affected.select(F.col("id").alias("conversation_id"), "page_id")
    kept = target.join(keys, ["conversation_id", "page_id"], "left_anti")
    return kept.unionByName(fresh)


INBOX_INCREMENTAL_COLUMNS = ["conversation_id", "page_id", "message_count", "updated_at"]


def chat_page_cursors(chat_conversations: DataFrame, start) -> DataFrame:
    """Next conversation cursor per page, never before ``start``."""
    s = F.lit(start).cast("timestamp")
    return chat_conversations.groupBy("page_id").agg(F.max("updated_at").alias("m")).select(
        "page_id", F.greatest(s, F.coalesce(F.col("m"), s)).alias("cursor"))


def loaded_messages(chat_messages: DataFrame) -> DataFrame:
    """Distinct loaded message ids and newest message time per conversation."""
    return chat_messages.groupBy("conversation_id", "page_id").agg(
        F.count_distinct("id").alias("loaded_count"), F.max("inserted_at").alias("newest_message_at"))


def stale_conversations(chat_conversations: DataFrame, chat_messages: DataFrame) -> DataFrame:
    """Every conversation whose messages need reloading, with the reason."""
    c = current_conversations(chat_conversations).select(
        F.col("id").alias("conversation_id"), "page_id", "message_count", "updated_at")
    j = c.join(loaded_messages(chat_messages), ["conversation_id", "page_id"], "left")
    loaded = F.coalesce(F.col("loaded_count"), F.lit(0))
    reason = (F.when(loaded == 0, "new").when(F.col("message_count") > loaded, "more_messages")
              .when(F.col("updated_at") > F.col("newest_message_at"), "edited"))
    return (j.filter(F.col("message_count") > 0).withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("conversation_id", "page_id", "message_count", loaded.cast("bigint").alias("loaded_count"),
                    "reason"))


def sync_progress(chat_conversations: DataFrame, chat_messages: DataFrame) -> DataFrame:
    """Per page: conversations done and pending and message counts."""
    c = current_conversations(chat_conversations).select(
        F.col("id").alias("conversation_id"), "page_id", "message_count")
    j = c.join(loaded_messages(chat_messages), ["conversation_id", "page_id"], "left")
    loaded = F.coalesce(F.col("loaded_count"), F.lit(0))
    done = loaded >= F.col("message_count")
    agg = j.groupBy("page_id").agg(
        F.count_if(done).alias("done"), F.count(F.lit(1)).alias("n"),
        F.sum("message_count").alias("target_messages"),
        F.sum(F.least(loaded, F.col("message_count"))).alias("loaded_messages"))
    return agg.select("page_id", F.col("done").cast("bigint"), (F.col("n") - F.col("done")).cast("bigint").alias("pending"),
                      F.col("target_messages").cast("bigint"), F.col("loaded_messages").cast("bigint"),
                      (F.col("target_messages") - F.col("loaded_messages")).cast("bigint").alias("remaining_messages"))


CONVERSATIONS = Resource("chat_conversations", ("id", "page_id"), tuple(CONVERSATION_ORDER), ("id",), cursor="updated_at",
                         error_flag="success", numbered=True)


def month_rows(chat_conversations: DataFrame, month) -> DataFrame:
    """Conversation rows updated within the calendar month starting at ``month``."""
    m = F.lit(month).cast("date")
    start = m.cast("timestamp")
    end = F.add_months(m, 1).cast("timestamp")
    return chat_conversations.filter((F.col("updated_at") >= start) & (F.col("updated_at") < end))


def stored_conversations(store: TableStore) -> DataFrame | None:
    """Newest version of every loaded conversation, or None before the first load."""
    return stored_table(store, CONVERSATIONS)


def pages_that_answered(landed: DataFrame) -> DataFrame:
    """Rows of the chat pages that landed whole: one response marked as failed leaves out its page, not the others."""
    flag = CONVERSATIONS.error_flag
    if flag not in landed.columns:
        return landed
    failed = landed.filter(~F.col(flag)).select("page_id").distinct()
    return landed.join(failed, "page_id", "left_anti").drop(flag)


def after_page_cursors(landed: DataFrame, cursors: DataFrame | None) -> DataFrame:
    """Rows updated after their own page's cursor, and late ones: landed no earlier than the page's newest row so far."""
    if cursors is None:
        return landed
    known = cursors.select(F.col("page_id").alias("_page"), F.col("cursor").alias("_since"), F.col("landed").alias("_landed"))
    seen = (F.col("updated_at") <= F.col("_since")) & (F.col("_db_updated_at") < F.col("_landed"))
    return landed.join(known, F.col("page_id") == F.col("_page"), "left").filter(~F.coalesce(seen, F.lit(False))).drop(*known.columns)


def load_conversations(store: TableStore, landed: DataFrame, start=CURSOR_START) -> DataFrame:
    """One load of chat conversations; every page resumes from its own cursor.

    Only the parts of the stored table that pending rows belong to are written. Then the cursors of the pages that
    sent rows advance. A page that failed or sent nothing keeps its cursor and goes on from there next time, and no
    cursor moves back. A load that stops between the two writes is repeated without harm.
    """
    cursors = store.read("page_cursors")
    pending = after_page_cursors(complete_records(pages_that_answered(landed), CONVERSATIONS), cursors)
    merge_stored(store, CONVERSATIONS, pending)
    newest = pending.groupBy("page_id").agg(F.max("_db_updated_at").alias("landed")).join(chat_page_cursors(pending, start), "page_id")
    if cursors is not None:
        newest = newest.unionByName(cursors)
    store.write("page_cursors", newest.groupBy("page_id").agg(F.max("cursor").alias("cursor"), F.max("landed").alias("landed")))
    table = stored_conversations(store)
    return pending if table is None else table


def backfill_chat_month(store: TableStore, chat_conversations: DataFrame, month) -> DataFrame:
    """Merge one month's newest version of each conversation into the stored table; the cursors stay.

    Returns the rows that were merged.
    """
    rows = stage_table(latest_by_key(month_rows(chat_conversations, month), ["id", "page_id"], CONVERSATION_ORDER), "chat-month")
    merge_stored(store, CONVERSATIONS, rows)
    return rows.select("id", "page_id", "updated_at", "message_count")


def load_inbox(store: TableStore, source: DataFrame) -> DataFrame:
    """One incremental run over the stored inbox mart."""
    store.write("inbox", refresh_inbox(store.read("inbox"), source))
    return store.read("inbox")


# Jobs reading a folder of raw tables.

def build_conversation_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile, phone, assignee and tags per conversation."""
    return conversation_profile(RawTables(spark, tables).chat_conversations)


def build_conversation_tag_events(spark: SparkSession, tables: str) -> DataFrame:
    """Tag history events of conversations."""
    return conversation_tag_events(RawTables(spark, tables).chat_conversations)


def build_inbox_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Inbox conversation mart."""
    return inbox_conversations(RawTables(spark, tables).chat_conversations)


def build_inbox_conversations_incremental(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Incremental run of the inbox mart in ``store_root``.

    Without one, a fresh store takes what had landed a day before the newest row and is then brought up to date.
    """
    source = RawTables(spark, tables).chat_conversations
    store = TableStore(spark, store_root or scratch_path(spark, "inbox"))
    if store_root is None:
        newest = source.agg(F.max("_db_updated_at")).first()[0]
        load_inbox(store, source.filter(F.col("_db_updated_at") <= F.lit(newest).cast("timestamp_ntz") - F.expr("interval 1 day")))
    return load_inbox(store, source).select(*INBOX_INCREMENTAL_COLUMNS)


def build_chat_page_cursors(spark: SparkSession, tables: str, start: str = CURSOR_START) -> DataFrame:
    """Next conversation cursor per chat page."""
    return chat_page_cursors(RawTables(spark, tables).chat_conversations, start)


def build_stale_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Conversations whose messages must be reloaded."""
    t = RawTables(spark, tables)
    return stale_conversations(t.chat_conversations, t.chat_messages)


def build_sync_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Message-sync progress per page."""
    t = RawTables(spark, tables)
    return sync_progress(t.chat_conversations, t.chat_messages)


def build_ingest_chat_conversations(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Landed conversations merged into the stored table; a fresh store is made when none is named."""
    store = TableStore(spark, store_root or scratch_path(spark, "chat"))
    return load_conversations(store, landed_pages(spark, tables, CONVERSATIONS))


def build_backfill_chat_month(spark: SparkSession, tables: str, month: str = "2024-06-01", store_root: str | None = None) -> DataFrame:
    """One month of conversations merged into the stored table; a fresh store is made when none is named."""
    store = TableStore(spark, store_root or scratch_path(spark, "chat"))
    return backfill_chat_month(store, RawTables(spark, tables).chat_conversations, month)
