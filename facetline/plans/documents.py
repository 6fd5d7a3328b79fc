"""Marts of ERP documents beside sales orders: contacts, opportunities and trade-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.masking import mask_email, mask_phone
from facetline.functions.timefn import local_time
from facetline.operators.dedup import latest_by_key
from facetline.operators.quality import check_not_null, check_relationship, check_unique
from facetline.plans.crm import exclude_accounts
from facetline.plans.erp import sales_persons
from facetline.plans.staging import current_leads
from facetline.sources.tables import RawTables, read_table


def current_documents(erp_docs: DataFrame, doctype: str) -> DataFrame:
    """Newest version of each document of one type."""
    return latest_by_key(erp_docs.filter(F.col("doctype") == doctype), ["name"], ["modified", "_db_updated_at"])


def newest_contacts(erp_docs: DataFrame) -> DataFrame:
    """The newest contact ``c`` of each chat customer; contacts without one count as one customer.

    An aggregation picks it, so that the many contacts without a chat customer are reduced before the shuffle.
    """
    contact = F.struct("name", "full_name", F.coalesce("phone", "mobile_no").alias("phone"), "dynamic_links", "ad_ids", "modified")
    return current_documents(erp_docs, "Contact").groupBy("pancake_customer_id").agg(
        F.max_by(contact, F.struct("modified", "name")).alias("c"))


def latest_contacts(erp_docs: DataFrame) -> DataFrame:
    """Newest contact per chat customer with its first lead, and the ads that it came through first and last."""
    link, ads = F.get("c.dynamic_links", F.lit(0)), F.col("c.ad_ids")
    return newest_contacts(erp_docs).select(
        F.col("c.name").alias("contact_id"), "pancake_customer_id", "c.full_name", "c.phone",
        F.when(link["link_doctype"] == "Lead", link["link_name"]).alias("primary_lead_id"),
        F.get(ads, F.lit(0)).alias("first_ad_id"),
        F.when(F.size(ads) > 1, F.get(ads, F.size(ads) - 1)).alias("last_ad_id"),
        F.col("c.modified").alias("updated_at"))


def sales_opportunities(erp_docs: DataFrame, leads: DataFrame, deleted_docs: DataFrame, staff: DataFrame) -> DataFrame:
    """Opportunities with their sales person and region, and the masked e-mail and the ads of their lead."""
    o = exclude_accounts(current_documents(erp_docs, "Opportunity"), "opportunity_owner")
    persons = sales_persons(staff).filter("employee_email is not null").groupBy("employee_email").agg(
        F.min_by(F.struct("sales_person_id", F.col("region").alias("person_region")), "sales_person_id").alias("person"))
    lead = exclude_accounts(current_leads(leads, deleted_docs), "lead_owner").select(
        F.col("name").alias("lead_name"), F.col("email_id").alias("lead_email"), F.col("pancake_data.customer_id").alias("chat_customer"))
    contacts = newest_contacts(erp_docs).filter("pancake_customer_id is not null").select(
        F.col("pancake_customer_id").alias("chat_customer"), F.col("c.ad_ids").alias("lead_ads"))
    wide = (o.select("name", "party_name", "opportunity_owner", "region", "phone", "status", "sales_stage", "budget_lead", "purpose_lead",
                     "opportunity_amount", "expected_delivery_date")
            .join(persons, F.col("opportunity_owner") == F.col("employee_email"), "left")
            .join(lead.join(contacts, "chat_customer", "left"), F.col("party_name") == F.col("lead_name"), "left"))
    return wide.select(
        F.col("name").alias("opportunity_id"), F.col("party_name").alias("lead_id"), F.col("person.sales_person_id").alias("sales_person_id"),
        F.coalesce("person.person_region", "region").alias("region"), mask_email("lead_email").alias("email"), mask_phone("phone").alias("phone"),
        "status", "sales_stage", F.col("budget_lead").alias("budget"), F.col("purpose_lead").alias("demand"),
        F.col("opportunity_amount").alias("amount"), "expected_delivery_date", F.col("lead_ads").alias("ad_ids"))


def buyback_exchanges(erp_docs: DataFrame) -> DataFrame:
    """One row per traded-in item, with the local day and part of the day; an exchange without items has one row."""
    at = local_time("submitted_date")
    part = F.when(F.hour(at) < 12, "Trước 12h").when(F.hour(at) < 18, "Trước 18h").otherwise("Sau 18h")
    stone = F.coalesce(F.lower("i.item_code").contains("gia"), F.lit(False))
    return current_documents(erp_docs, "Buyback Exchange").select("*", F.explode_outer("items").alias("i")).select(
        F.col("name").alias("exchange_id"), F.col("i.name").alias("item_id"), "instance_type", "status",
        F.to_date(at).alias("submitted_date"), part.alias("submitted_hour"), "order_code", "i.item_code",
        F.when(stone, "Kim cương").otherwise("Vỏ trang sức").alias("category"),
        "i.sale_price", "i.buyback_percentage", "i.buyback_price", "refund_amount")


# Jobs reading a folder of raw tables.

def build_latest_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Newest contact of each chat customer."""
    return latest_contacts(read_table(spark, tables, "erp_docs"))


def build_sales_opportunities(spark: SparkSession, tables: str) -> DataFrame:
    """Opportunity mart; fails if an opportunity repeats, lacks its id or names an unknown sales person."""
    t = RawTables(spark, tables)
    mart = sales_opportunities(read_table(spark, tables, "erp_docs"), t.leads, t.deleted_docs, t.staff)
    broken = check_unique(mart, "opportunity_id").unionByName(check_not_null(mart, "opportunity_id")).unionByName(
        check_relationship(mart, "sales_person_id", sales_persons(t.staff), "sales_person_id")).take(5)
    if broken:
        raise ValueError(f"opportunity mart breaks its checks: {broken}")
    return mart


def build_buyback_exchanges(spark: SparkSession, tables: str) -> DataFrame:
    """Items that customers traded in."""
    return buyback_exchanges(read_table(spark, tables, "erp_docs"))
