"""What advertising campaigns bring in: leads, and the orders of those leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.plans.crm import exclude_accounts
from facetline.plans.documents import current_documents
from facetline.plans.marketing import latest_ad_days
from facetline.plans.staging import current_erp_orders, current_leads
from facetline.session import stage_table
from facetline.sources.tables import RawTables, read_table


def lead_ads(erp_docs: DataFrame) -> DataFrame:
    """The first ad of the newest contact that names a lead and any ads."""
    contacts = current_documents(erp_docs, "Contact").filter(F.size("ad_ids") > 0).select(
        "name", "modified", F.get("ad_ids", F.lit(0)).alias("ad_id"), F.explode("dynamic_links").alias("link"))
    return contacts.filter("link.link_doctype = 'Lead' and link.link_name is not null").groupBy(F.col("link.link_name").alias("lead_id")).agg(
        F.max_by("ad_id", F.struct("modified", "name")).alias("ad_id"))


def lead_of_order(orders: DataFrame, leads: DataFrame) -> DataFrame:
    """``orders`` (customer, at, amount) with the customer's newest lead (customer, at, lead_id) so far.

    Times are compared within a customer's day, and one row for each day carries the newest lead on to the
    next, so a customer with very many orders is spread over many tasks.  Orders without a lead are left out.
    """
    lead = F.when(F.col("lead_id").isNotNull(), F.struct("at", "lead_id"))
    events = orders.filter("customer is not null").unionByName(leads.filter("customer is not null"), allowMissingColumns=True).withColumn(
        "day", F.to_date("at")).withColumn("lead", lead)
    before = Window.partitionBy("customer").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("customer", "day").agg(F.max("lead").alias("newest")).select(
        "customer", "day", F.max("newest").over(before).alias("earlier"))
    # Without a row frame, leads of the very moment of an order count too.
    so_far = F.max("lead").over(Window.partitionBy("customer", "day").orderBy("at"))
    return events.withColumn("so_far", so_far).filter("lead_id is null").join(days, ["customer", "day"]).select(
        "amount", F.coalesce("so_far", "earlier")["lead_id"].alias("lead_id")).filter("lead_id is not null")


def campaign_return(ad_insights: DataFrame, erp_docs: DataFrame, leads: DataFrame, erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Spend per campaign beside the leads, conversions, orders and revenue that its ads brought in.

    An ad counts for the campaign of its latest day.  An order counts for its customer's newest lead at the
    time, and through that lead's ad for one campaign at most.
    """
    days = latest_ad_days(ad_insights).select("ad_id", "date_start", "campaign_id", "spend")
    spend = days.filter("campaign_id is not null").groupBy("campaign_id").agg(F.sum("spend").alias("spend"))
    ads = days.groupBy("ad_id").agg(F.max_by("campaign_id", "date_start").alias("lead_campaign")).filter("lead_campaign is not null")
    people = stage_table(exclude_accounts(current_leads(leads, deleted_docs), "lead_owner").select(
        F.col("name").alias("lead_id"), "customer", F.col("creation").alias("at"), "status"), "campaign-leads")
    orders = current_erp_orders(erp_orders, deleted_docs).select("customer", F.col("creation").alias("at"), F.col("total_amount").alias("amount"))
    sales = lead_of_order(orders, people.select("lead_id", "customer", "at")).groupBy("lead_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    brought = people.join(lead_ads(erp_docs), "lead_id").join(ads, "ad_id").join(sales, "lead_id", "left").groupBy(
        F.col("lead_campaign").alias("campaign_id")).agg(
        F.count("*").alias("leads"), F.count_if(F.col("status") == "Converted").alias("converted_leads"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    money = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(20,4)")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return spend.join(brought, "campaign_id", "left").select(
        "campaign_id", money("spend").alias("spend"), count("leads"), count("converted_leads"), count("orders"), money("revenue").alias("revenue"),
        F.when(money("spend") != 0, money("revenue").cast("double") / money("spend").cast("double")).alias("return_on_spend"))


def build_campaign_return(spark: SparkSession, tables: str) -> DataFrame:
    """Return on ad spend per campaign."""
    t = RawTables(spark, tables)
    return campaign_return(t.ad_insights, read_table(spark, tables, "erp_docs"), t.leads, t.erp_orders, t.deleted_docs)
