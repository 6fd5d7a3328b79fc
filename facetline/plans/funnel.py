"""Lead-to-order funnel: orders a lead brought, touchpoint conversion and
leads whose customers were just fulfilled.

Leads and orders meet on the ERP customer and on months, so that a customer
with much of all orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.functions.casts import blank_to_null
from facetline.functions.text import band, strip_tags
from facetline.functions.timefn import local_date
from facetline.operators.joins import first_on_or_after, join_on_or_after
from facetline.operators.dedup import latest_by_key
from facetline.plans.crm import exclude_accounts, lead_activities
from facetline.plans.documents import current_documents
from facetline.plans.sales import order_sources, sales_orders_wide, unified_orders_wide
from facetline.plans.staging import current_erp_orders, current_leads
from facetline.session import stage_table
from facetline.sources.tables import RawTables, read_table

# Days from the lead's start to the order: inclusive upper edges and labels.
DELAY_EDGES = (7, 14, 30, 60, 90)
DELAY_LABELS = ("0-7", "8-14", "15-30", "31-60", "61-90", ">90")

# ERP fulfilment status of a delivered order.
FULFILLED_STATUS = "Delivered"


def _retained_leads(leads: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    return exclude_accounts(current_leads(leads, deleted_docs), "lead_owner")


def latest_opportunities(erp_docs: DataFrame) -> DataFrame:
    """The newest opportunity of each lead."""
    o = exclude_accounts(current_documents(erp_docs, "Opportunity"), "opportunity_owner")
    return latest_by_key(o, ["party_name"], ["creation", "modified", "name"]).select(
        F.col("party_name").alias("lead_id"), F.col("name").alias("opportunity_id"), F.col("status").alias("opportunity_status"),
        F.col("sales_stage").alias("opportunity_stage"), "opportunity_amount")


def lead_notes(leads: DataFrame, deleted_docs: DataFrame, erp_docs: DataFrame) -> DataFrame:
    """Remarks on each lead and on its opportunities, without HTML tags and oldest first."""
    own = lead_activities(leads, deleted_docs).filter("activity_type = 'note'").select(
        "lead_id", F.col("activity_at").alias("at"), F.lit("lead").alias("about"), "note")
    remarks = F.concat_ws("\n", *[blank_to_null(F.col(c)) for c in ("budget_lead", "purpose_lead", "order_lost_reason")])
    theirs = exclude_accounts(current_documents(erp_docs, "Opportunity"), "opportunity_owner").select(
        F.col("party_name").alias("lead_id"), F.col("modified").alias("at"), F.lit("opportunity").alias("about"), remarks.alias("note"))
    notes = own.unionByName(theirs).withColumn("note", strip_tags("note")).filter("lead_id is not null and trim(note) <> ''")
    return notes.groupBy("lead_id").agg(F.array_sort(F.collect_list(F.struct("at", "about", "note"))).alias("notes"))


def lead_order_funnel(leads: DataFrame, orders: DataFrame, deleted_docs: DataFrame, erp_docs: DataFrame) -> DataFrame:
    """Lead x valid orders of its customer placed on or after the lead's start.

    The start is the later of entry and conversion. Timing markers compare
    local dates: the same day, the same month, or another month; the delay in
    days falls into bands at 7, 14, 30, 60 and 90. Leads without such orders
    keep one row with empty order fields. Every row carries the lead's newest
    opportunity and the notes on both. ``orders`` are valid sales orders
    with ``created_at``.
    """
    l = _retained_leads(leads, deleted_docs).select(
        F.col("name").alias("lead_id"), F.col("customer").alias("customer_id"), "lead_owner",
        F.col("creation").alias("lead_created_at"),
        F.greatest("creation", F.coalesce("converted_on", "creation")).alias("start_at"),
        ((F.col("qualification_status") == "Qualified") | (F.col("status") == "Converted")
         | F.col("qualified_on").isNotNull()).eqNullSafe(True).alias("is_qualified"))
    o = orders.select("customer_id", "order_id", F.col("created_at").alias("order_created_at"),
                      "order_date", "total_price")
    pairs = join_on_or_after(l.select("lead_id", "customer_id", "start_at"), o, "customer_id", "start_at", "order_created_at")
    j = l.join(pairs.drop("customer_id", "start_at"), "lead_id", "left")
    start_date = local_date("start_at")
    days = F.datediff("order_date", start_date)
    timing = (F.when(F.col("order_id").isNull(), None)
              .when(F.col("order_date") == start_date, "same_day")
              .when(F.trunc("order_date", "month") == F.trunc(start_date, "month"), "same_month")
              .otherwise("other_month"))
    w = Window.partitionBy("lead_id").orderBy(F.col("order_created_at").asc_nulls_last(), "order_id")
    funnel = j.select(
        "lead_id", "customer_id", "lead_owner", "is_qualified", "lead_created_at", "start_at", "order_id",
        "order_created_at", "order_date", "total_price", timing.alias("order_timing"),
        days.alias("days_to_order"),
        F.when(F.col("order_id").isNotNull(), band(days, DELAY_EDGES, DELAY_LABELS, upper_inclusive=True))
        .alias("delay_band"),
        (F.col("order_id").isNotNull() & (F.row_number().over(w) == 1)).alias("is_first_order"))
    return funnel.join(latest_opportunities(erp_docs), "lead_id", "left").join(lead_notes(leads, deleted_docs, erp_docs), "lead_id", "left")


def lead_touchpoints(leads: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Dated lead touchpoints: the first reach and the qualification meeting."""
    l = _retained_leads(leads, deleted_docs).filter(F.col("customer").isNotNull())
    kinds = F.array(F.struct(F.lit("first_reach").alias("kind"), F.col("first_reach_at").alias("at")),
                    F.struct(F.lit("qualification").alias("kind"), F.col("qualified_on").alias("at")))
    return l.select(F.col("name").alias("lead_id"), F.col("customer").alias("customer_id"),
                    F.explode(kinds).alias("t")).filter(F.col("t.at").isNotNull()).select(
        "lead_id", "customer_id", F.col("t.kind").alias("kind"), F.col("t.at").alias("appointment_at"))


def appointment_conversion(appointments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each appointment with its customer's first order day on or after it.

    Revenue is that day's order total; among appointments of the same lead,
    month and order day only the latest earns it. The order day is found with
    an as-of lookup over the days of each customer, which are few however many
    appointments and orders a customer has.
    """
    days = orders.groupBy("customer_id", "order_date").agg(F.sum("total_price").alias("day_revenue"))
    days = days.withColumn("day_start", F.col("order_date").cast("timestamp_ntz"))
    a = appointments.withColumn("appointment_date", local_date("appointment_at"))
    asked = a.select("customer_id", "appointment_date").distinct().withColumn("_from", F.col("appointment_date").cast("timestamp_ntz"))
    found = first_on_or_after(asked, days, "customer_id", "_from", "day_start", "order_date", "first_order_date")
    found = found.join(days.select("customer_id", F.col("order_date").alias("first_order_date"), "day_revenue"),
                       ["customer_id", "first_order_date"], "left")
    found = a.join(found, ["customer_id", "appointment_date"], "left")
    w = Window.partitionBy("lead_id", F.trunc("appointment_date", "month"), "first_order_date").orderBy(
        F.col("appointment_at").desc(), F.col("kind").desc())
    earns = F.col("first_order_date").isNotNull() & (F.row_number().over(w) == 1)
    return found.select(
        "lead_id", "customer_id", "kind", "appointment_at", "appointment_date", "first_order_date",
        F.datediff("first_order_date", "appointment_date").alias("days_to_order"),
        earns.alias("earns_revenue"),
        F.when(earns, F.col("day_revenue")).otherwise(F.lit(0)).cast("decimal(20,4)").alias("revenue"))


def recently_fulfilled_leads(leads: DataFrame, erp_orders: DataFrame, deleted_docs: DataFrame,
                             as_of=None, minutes: int = 15) -> DataFrame:
    """Newest lead of each customer whose delivered order changed in the last
    ``minutes`` before ``as_of`` (default: the newest ERP change), if that lead
    has a chat conversation."""
    o = current_erp_orders(erp_orders, deleted_docs)
    if as_of is None:
        # The newest change is a single aggregated value.
        as_of = o.agg(F.max("modified")).first()[0]
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = o.filter((F.col("fulfillment_status") == FULFILLED_STATUS) & (F.col("modified") <= end)
                      & (F.col("modified") > end - F.expr(f"interval {int(minutes)} minutes")))
    customers = recent.groupBy(F.col("customer").alias("customer_id")).agg(
        F.max("modified").alias("fulfilled_at"), F.count(F.lit(1)).alias("orders"))
    l = _retained_leads(leads, deleted_docs).filter(F.col("customer").isNotNull())
    w = Window.partitionBy("customer").orderBy(F.col("modified").desc(), F.col("name").desc())
    newest = l.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    newest = newest.filter(F.col("pancake_data.conversation_id").isNotNull())
    return customers.join(newest, customers["customer_id"] == newest["customer"]).select(
        F.col("name").alias("lead_id"), "customer_id", F.col("pancake_data.page_id").alias("page_id"),
        F.col("pancake_data.conversation_id").alias("conversation_id"), "fulfilled_at", "orders")


# Jobs reading a folder of raw tables.

def _valid_orders(t: RawTables) -> DataFrame:
    return sales_orders_wide(unified_orders_wide(order_sources(t.shop_orders, t.erp_orders, t.deleted_docs)))


def build_lead_order_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Lead x orders funnel."""
    t = RawTables(spark, tables)
    # Read twice: for the months that orders span, and for the join.
    orders = stage_table(_valid_orders(t).select("customer_id", "order_id", "created_at", "order_date", "total_price"), "valid-orders")
    return lead_order_funnel(t.leads, orders, t.deleted_docs, read_table(spark, tables, "erp_docs"))


def build_appointment_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Touchpoint-to-order conversion with revenue credited once per day."""
    t = RawTables(spark, tables)
    return appointment_conversion(lead_touchpoints(t.leads, t.deleted_docs), _valid_orders(t))


def build_recently_fulfilled_leads(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Leads to message after their order was delivered."""
    t = RawTables(spark, tables)
    return recently_fulfilled_leads(t.leads, t.erp_orders, t.deleted_docs, as_of)
