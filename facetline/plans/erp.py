"""ERP normalisation: tombstones, order items, payment references, sales
teams, bridges, staff and targets.

Child rows live as arrays inside each order, so flattening and per-order
totals are computed in the row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.casts import DATE_PREFIX, blank_to_null, json_number, safe_number
from facetline.operators.joins import apply_tombstones
from facetline.plans.staging import current_erp_orders, newest_erp_orders
from facetline.operators.dedup import latest_by_key
from facetline.settings import LEAD_DOCTYPE, SALES_ORDER_DOCTYPE
from facetline.sources.tables import RawTables


def apply_erp_tombstones(erp_orders: DataFrame, leads: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Newest ERP orders and leads without the documents deleted in the ERP."""
    orders = apply_tombstones(newest_erp_orders(erp_orders), deleted_docs, SALES_ORDER_DOCTYPE)
    newest_leads = latest_by_key(leads, ["name"], ["modified", "_db_updated_at"])
    kept_leads = apply_tombstones(newest_leads, deleted_docs, LEAD_DOCTYPE)
    return (orders.select(F.lit(SALES_ORDER_DOCTYPE).alias("doctype"), "name", "modified")
            .unionByName(kept_leads.select(F.lit(LEAD_DOCTYPE).alias("doctype"), "name", "modified")))


ERP_LINE_COLUMNS = ["erp_order_id", "item_id", "idx", "sku", "haravan_variant_id", "qty", "rate",
                    "amount", "net_amount", "serial_numbers", "type"]


def erp_items(orders: DataFrame, *carried: str) -> DataFrame:
    """One row per embedded item of the given orders, with the ``carried`` columns of its order."""
    return orders.select(F.col("name").alias("erp_order_id"), *carried, F.explode("items").alias("i")).select(
        "erp_order_id", *carried, F.col("i.name").alias("item_id"), F.col("i.idx").alias("idx"),
        F.col("i.sku").alias("sku"), F.col("i.haravan_variant_id").alias("haravan_variant_id"),
        F.col("i.qty").alias("qty"), F.col("i.rate").alias("rate"), F.col("i.amount").alias("amount"),
        F.col("i.net_amount").alias("net_amount"), F.col("i.serial_numbers").alias("serial_numbers"),
        F.col("i.type").alias("type"))


def erp_order_lines(erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    return erp_items(current_erp_orders(erp_orders, deleted_docs)).select(*ERP_LINE_COLUMNS)


def order_item_serials(erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Serial numbers of current ERP items, one row per non-empty newline-separated piece."""
    lines = erp_order_lines(erp_orders, deleted_docs)
    return (lines.select("erp_order_id", "item_id", F.explode(F.split("serial_numbers", "\n")).alias("serial_number"))
            .filter(F.col("serial_number") != ""))


PAYMENT_REF_SCHEMA = ("array<struct<parentfield:string,reference_name:string,payment_order_status:string,"
                      "allocated_amount:string,paid_amount:string,mode_of_payment:string,"
                      "payment_date:string>>")


def parse_payment_refs(text) -> F.Column:
    """Payment references from landed JSON text: invalid text is an empty
    array, NULL stays NULL. Blank strings become NULL and numbers decimals.

    The text is read as the only element of an outer array, so that anything
    after its own end makes it invalid.
    """
    outer = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{PAYMENT_REF_SCHEMA}>", {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(outer) == 1, F.get(outer, 0))
    refs = F.when(text.isNull(), F.lit(None)).otherwise(F.coalesce(parsed, F.array()))
    date_text = lambda r: blank_to_null(r["payment_date"])
    return F.transform(refs, lambda r: F.struct(
        blank_to_null(r["parentfield"]).alias("parentfield"),
        blank_to_null(r["reference_name"]).alias("reference_name"),
        blank_to_null(r["payment_order_status"]).alias("payment_order_status"),
        json_number(blank_to_null(r["allocated_amount"])).alias("allocated_amount"),
        json_number(blank_to_null(r["paid_amount"])).alias("paid_amount"),
        blank_to_null(r["mode_of_payment"]).alias("mode_of_payment"),
        F.when(date_text(r).rlike(DATE_PREFIX + r"\z"), date_text(r).try_cast("date")).alias("payment_date"),
    ))


PAYMENT_ENTRY_COLUMNS = ["parentfield", "reference_name", "payment_order_status", "allocated_amount",
                         "paid_amount", "mode_of_payment", "payment_date"]


def erp_payment_entries(erp_orders: DataFrame) -> DataFrame:
    """One row per payment reference of current (not cancelled) ERP orders."""
    o = current_erp_orders(erp_orders)
    return o.select(F.col("name").alias("erp_order_id"),
                    F.posexplode(parse_payment_refs(F.col("payment_entry_references"))).alias("p", "r")
                    ).select("erp_order_id", (F.col("p") + 1).cast("int").alias("element_index"),
                             *[F.col("r." + c).alias(c) for c in PAYMENT_ENTRY_COLUMNS])


def sales_teams(erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Team rows of current ERP orders that name a person, with the order's
    summed percentage over those rows."""
    return team_rows(current_erp_orders(erp_orders, deleted_docs))


def team_rows(o: DataFrame) -> DataFrame:
    """Team rows of the given ERP orders that name a person, with the order's
    summed percentage over those rows."""
    kept = F.filter(F.coalesce(F.col("sales_team"), F.array()),
                    lambda t: t["sales_person"].isNotNull() & (F.trim(t["sales_person"]) != ""))
    pcts = F.filter(F.transform(kept, lambda t: t["allocated_percentage"]), lambda p: p.isNotNull())
    total = F.when(F.size(pcts) > 0, F.aggregate(pcts, F.lit(0).cast("decimal(38,4)"), lambda a, p: a + p))
    return o.select(F.col("name").alias("erp_order_id"), total.cast("decimal(9,4)").alias("order_total_percentage"),
                    F.explode(kept).alias("t")).select(
        "erp_order_id", F.col("t.name").alias("order_sales_team_id"),
        F.col("t.sales_person").alias("sales_person"),
        F.col("t.allocated_percentage").alias("allocated_percentage"),
        F.col("t.allocated_amount").alias("allocated_amount"),
        F.col("t.incentives").alias("incentives"), "order_total_percentage")


def _bridge(erp_orders: DataFrame, deleted_docs: DataFrame, array_col: str, field: str) -> DataFrame:
    o = current_erp_orders(erp_orders, deleted_docs)
    values = F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col(array_col), F.array()), lambda x: x[field]),
        lambda v: v.isNotNull() & (F.trim(v) != "")))
    return o.select(F.col("name").alias("erp_order_id"), F.explode(values).alias(field)).select(
        F.concat_ws(":", "erp_order_id", field).alias("bridge_key"), "erp_order_id", field)


def order_category_bridge(erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Order x product category."""
    return _bridge(erp_orders, deleted_docs, "product_categories", "product_category")


def order_purpose_bridge(erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Order x purchase purpose."""
    return _bridge(erp_orders, deleted_docs, "sales_order_purposes", "purchase_purpose")


def staff_safe_casts(staff: DataFrame) -> DataFrame:
    """Commission rates read as numbers only when they are plain decimals."""
    return staff.select("name", "commission_rate",
                        safe_number("commission_rate", "decimal(20,4)").alias("commission_rate_num"))


NATIONAL_PARENTS = ("PRESALE", "BOARD")


def sales_persons(staff: DataFrame) -> DataFrame:
    """Non-group staff with region, store and position parsed from the parent
    group's ``REGION-STORE-POSITION`` name."""
    s = staff.filter((F.col("is_group") == 0) & (F.col("docstatus") < 2))
    parts = F.split(F.col("parent_sales_person"), "-")
    three = F.size(parts) == 3
    national = F.col("parent_sales_person").isin(*NATIONAL_PARENTS)
    return s.select(
        F.col("name").alias("sales_person_id"), "sales_person_name", "employee_email",
        F.col("parent_sales_person").alias("parent_name"),
        F.when(national, F.lit("National")).when(three, F.trim(F.get(parts, 0))).alias("region"),
        F.when(national, F.lit(None).cast("string")).when(three, F.trim(F.get(parts, 1))).alias("store"),
        F.when(national, F.col("parent_sales_person")).when(three, F.trim(F.get(parts, 2))).alias("position"),
        (F.col("enabled") == 1).alias("enabled"),
    )


def monthly_targets(staff: DataFrame) -> DataFrame:
    """One row per embedded monthly target with the calendar month it covers;
    the month is the last two characters of ``distribution_id``."""
    t = staff.filter(F.col("is_group") == 0).select(
        F.col("name").alias("sales_person_id"), F.explode("targets").alias("t"))
    month = safe_number(F.right(F.col("t.distribution_id"), F.lit(2)), "int")
    year = safe_number(F.col("t.fiscal_year"), "int")
    t = t.select("*", month.alias("m"), year.alias("y")).filter(
        F.col("m").between(1, 12) & F.col("y").isNotNull())
    start = F.try_make_timestamp(F.col("y"), F.col("m"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return t.select(
        F.col("t.name").alias("target_id"), "sales_person_id",
        start.alias("month_start"), F.last_day(start).alias("month_end"),
        F.col("t.target_amount").alias("target_amount"), F.col("t.target_qty").alias("target_qty"),
        F.col("t.target_lead_received").alias("target_lead_received"),
    ).filter(F.col("month_start").isNotNull())


# Jobs reading a folder of raw tables.

def build_apply_erp_tombstones(spark: SparkSession, tables: str) -> DataFrame:
    """Surviving ERP orders and leads after deletions."""
    t = RawTables(spark, tables)
    return apply_erp_tombstones(t.erp_orders, t.leads, t.deleted_docs)


def build_erp_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Items of current ERP sales orders."""
    t = RawTables(spark, tables)
    return erp_order_lines(t.erp_orders, t.deleted_docs)


def build_order_item_serials(spark: SparkSession, tables: str) -> DataFrame:
    """Serial numbers of ERP order items."""
    t = RawTables(spark, tables)
    return order_item_serials(t.erp_orders, t.deleted_docs)


def build_erp_payment_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Payment references of ERP orders from landed JSON text."""
    return erp_payment_entries(RawTables(spark, tables).erp_orders)


def build_sales_teams(spark: SparkSession, tables: str) -> DataFrame:
    """Sales-team member rows of current ERP orders."""
    t = RawTables(spark, tables)
    return sales_teams(t.erp_orders, t.deleted_docs)


def build_order_category_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Order x product category bridge."""
    t = RawTables(spark, tables)
    return order_category_bridge(t.erp_orders, t.deleted_docs)


def build_order_purpose_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Order x purchase purpose bridge."""
    t = RawTables(spark, tables)
    return order_purpose_bridge(t.erp_orders, t.deleted_docs)


def build_staff_safe_casts(spark: SparkSession, tables: str) -> DataFrame:
    """Tolerant numeric reading of staff commission rates."""
    return staff_safe_casts(RawTables(spark, tables).staff)


def build_sales_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Sales-person dimension."""
    return sales_persons(RawTables(spark, tables).staff)


def build_monthly_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sales targets per person."""
    return monthly_targets(RawTables(spark, tables).staff)
