"""Sales pipeline: unified orders and lines across storefront and ERP, valid
sales, attributions to sales people, daily KPI against targets, customer value
and the sales data-quality checks.

Group totals are computed with an aggregation joined back on the group key
rather than a window: the aggregation combines partial sums on every map task,
so a very large split group (or walk-in customer) does not land in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.functions.casts import safe_number
from facetline.functions.masking import mask_email, mask_phone
from facetline.functions.text import band
from facetline.functions.timefn import completed_years, local_date
from facetline.operators.dedup import latest_by_key
from facetline.operators.quality import check_accepted_values, check_not_null, check_relationship, check_unique
from facetline.plans.erp import erp_items, monthly_targets, sales_persons, team_rows
from facetline.plans.staging import current_erp_orders, current_products, current_shop_orders
from facetline.plans.storefront import order_lines, storefront_customers
from facetline.session import stage_table
from facetline.settings import (
    AGE_BAND_EDGES, AGE_BAND_LABELS, COMPENSATION_TAG, EXCLUDED_CHANNEL_MARK, EXCLUDED_CHANNELS,
    MIN_SALE_TOTAL, ORDER_BAND_EDGES, ORDER_BAND_LABELS, UNKNOWN_LABEL,
)
from facetline.sources.tables import RawTables

PERCENT = Decimal("0.01")


def _matched_erp(erp: DataFrame) -> DataFrame:
    """ERP orders with ``match_id``: the storefront id that they claim (trimmed
    integer text), only for the claim that wins (greatest modified, then name).

    Claims are compared by their keys alone and joined back on the name, by which
    the newest orders already lie: no order is shuffled again with its items."""
    claims = erp.select("name", "modified", safe_number(F.trim(F.col("haravan_order_id")), "bigint").alias("match_id"))
    winners = latest_by_key(claims, ["match_id"], ["modified", "name"]).select("name", "match_id")
    return erp.join(winners, "name", "left")


@dataclass(frozen=True)
class OrderSources:
    """The shared base of the sales marts: current storefront orders
    (``shop``) and current ERP orders with their storefront match (``erp``).

    Build it once per job with :func:`order_sources`. A job whose plan reads
    the base in several branches (orders, lines, teams, serials) stages it,
    so the raw versions are deduplicated and matched once, not per branch.

    The sales teams of the current ERP orders (``teams``) are a table of their
    own, which is not staged: only attributions read them, and they would make
    up much of every staged ERP order.
    """
    shop: DataFrame
    erp: DataFrame
    teams: DataFrame

    def staged(self) -> "OrderSources":
        return OrderSources(stage_table(self.shop, "current-shop-orders"),
                            stage_table(self.erp, "current-erp-orders"), self.teams)


# What the sales marts read of each order and of its storefront lines.
SHOP_ORDER_COLUMNS = ["id", "order_number", "source_name", "total_price", "cancelled_status", "confirmed_status",
                      "tags", "created_at", "updated_at", "_db_updated_at"]
SHOP_LINE_FIELDS = ["id", "product_id", "variant_id", "sku", "barcode", "type", "quantity", "price", "total_discount"]
ERP_ORDER_COLUMNS = ["name", "order_number", "haravan_order_id", "customer", "split_order_group", "primary_sales_person",
                     "real_order_date", "financial_status", "fulfillment_status", "total_amount", "net_total",
                     "paid_amount", "total_qty", "items", "docstatus", "creation", "modified", "_db_updated_at"]
ERP_TEAM_COLUMNS = ["name", "sales_team", "docstatus", "modified", "_db_updated_at"]


def order_sources(shop_orders: DataFrame, erp_orders: DataFrame, deleted_docs: DataFrame,
                  stage: bool = False) -> OrderSources:
    """Current storefront and ERP orders from the raw landed versions.

    Finding the newest version shuffles every landed one, and a staged base is
    written in full, so fields that no sales mart reads are left out first."""
    shop = shop_orders.select(
        *SHOP_ORDER_COLUMNS, F.struct("customer.id").alias("customer"),
        F.transform("line_items", lambda x: F.struct(*[x[f].alias(f) for f in SHOP_LINE_FIELDS])).alias("line_items"))
    erp = erp_orders.select(*ERP_ORDER_COLUMNS)
    teams = erp_orders.select(*ERP_TEAM_COLUMNS)
    src = OrderSources(current_shop_orders(shop), _matched_erp(current_erp_orders(erp, deleted_docs)),
                       current_erp_orders(teams, deleted_docs))
    return src.staged() if stage else src


def unified_order_frame(shop: DataFrame, erp: DataFrame) -> DataFrame:
    """Full outer join of current storefront orders and matched current ERP
    orders (see :func:`order_sources`) on the storefront id, keeping both
    sides' fields (``s_*`` and ``e_*``)."""
    s = shop.select(*[F.col(c).alias("s_" + c) for c in
                      ("id", "order_number", "source_name", "total_price", "cancelled_status",
                       "confirmed_status", "tags", "created_at", "customer")])
    e = erp.select(*[F.col(c).alias("e_" + c) for c in
                                   ("name", "order_number", "customer", "split_order_group", "total_amount",
                                    "net_total", "paid_amount", "total_qty", "financial_status", "creation",
                                    "match_id", "real_order_date", "primary_sales_person", "fulfillment_status")])
    # Orders without a match would all share one NULL key; they skip the join.
    matched = e.filter(F.col("e_match_id").isNotNull())
    j = s.join(matched, s["s_id"] == matched["e_match_id"], "full").unionByName(
        e.filter(F.col("e_match_id").isNull()), allowMissingColumns=True)
    shop_customer = F.col("s_customer.id").cast("string")
    return j.select(
        "*",
        F.coalesce(F.col("e_name"), F.col("s_id").cast("string")).alias("order_id"),
        F.col("e_name").alias("erp_order_id"),
        F.col("s_id").alias("haravan_order_id"),
        F.coalesce(F.col("s_order_number"), F.col("e_order_number")).alias("order_number"),
        F.col("s_source_name").alias("sales_channel"),
        F.coalesce(F.col("e_customer"), shop_customer).alias("customer_id"),
        F.coalesce(F.col("e_split_order_group"), shop_customer).alias("split_order_group"),
        F.coalesce(F.col("s_total_price"), F.col("e_total_amount")).alias("total_price"),
        F.col("s_cancelled_status").alias("cancelled_status"),
        F.col("s_confirmed_status").alias("confirmed_status"),
        F.col("s_tags").alias("tags"),
        F.coalesce(F.col("s_created_at"), F.col("e_creation")).alias("created_at"),
    )


UNIFIED_ORDER_COLUMNS = ["order_id", "erp_order_id", "haravan_order_id", "order_number", "sales_channel",
                         "customer_id", "split_order_group", "total_price", "cancelled_status",
                         "confirmed_status", "tags", "created_at"]


def unified_orders_wide(src: OrderSources) -> DataFrame:
    return unified_order_frame(src.shop, src.erp)


def unified_orders(shop_orders: DataFrame, erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """One row per order across storefront and ERP."""
    return unified_orders_wide(order_sources(shop_orders, erp_orders, deleted_docs)).select(*UNIFIED_ORDER_COLUMNS)


def unified_items_wide(src: OrderSources) -> DataFrame:
    """Storefront lines (positioned by line id) full-joined to ERP items (by
    ``idx``) of the matched order. Keeps source fields for flags downstream."""
    shop, erp = src.shop, src.erp
    matches = erp.filter(F.col("match_id").isNotNull()).select(
        F.col("match_id").alias("m_shop_id"), F.col("name").alias("m_erp_name"))
    sl = order_lines(shop).join(matches, F.col("order_id") == F.col("m_shop_id"), "left").select(
        F.col("order_id").alias("s_order_id"), F.col("m_erp_name").alias("s_erp_name"),
        F.col("line_id").alias("s_line_id"), F.col("line_index").alias("s_line_index"),
        F.col("variant_id").alias("s_variant_id"), F.col("sku").alias("s_sku"),
        F.col("barcode").alias("s_barcode"), F.col("quantity").alias("s_quantity"),
        F.col("product_id").alias("s_product_id"), F.col("type").alias("s_type"),
        F.col("price").alias("s_price"), F.col("total_discount").alias("s_discount"),
        F.lit(True).alias("s_present"))
    ei = erp_items(erp, "match_id").select(
        F.col("erp_order_id").alias("e_order_id"), F.col("match_id").alias("e_shop_id"), F.col("item_id").alias("e_item_id"),
        F.col("idx").alias("e_idx"), F.col("haravan_variant_id").alias("e_variant_id"),
        F.col("sku").alias("e_sku"), F.col("qty").alias("e_qty"), F.col("rate").alias("e_rate"),
        (F.col("amount") - F.col("net_amount")).alias("e_discount"), F.col("type").alias("e_type"),
        F.col("serial_numbers").alias("e_serial_numbers"))
    matched = ei.filter(F.col("e_shop_id").isNotNull())
    j = sl.join(matched, (F.col("s_order_id") == F.col("e_shop_id")) & (F.col("s_line_index") == F.col("e_idx")),
                "full").unionByName(ei.filter(F.col("e_shop_id").isNull()), allowMissingColumns=True)
    quantity = F.coalesce(F.col("s_quantity").cast("decimal(20,4)"), F.col("e_qty"))
    price = F.coalesce(F.col("s_price"), F.col("e_rate"))
    discount = F.coalesce(F.col("s_discount"), F.col("e_discount"))
    gross = (price * quantity).cast("decimal(20,4)")
    return j.select(
        "*",
        F.coalesce(F.col("e_item_id"), F.concat_ws(":", F.col("s_order_id").cast("string"),
                                                   F.col("s_line_id").cast("string"))).alias("order_item_id"),
        F.coalesce(F.col("e_order_id"), F.col("s_erp_name"), F.col("s_order_id").cast("string")).alias("order_id"),
        F.coalesce(F.col("s_line_index"), F.col("e_idx")).alias("line_index"),
        F.coalesce(F.col("s_variant_id"), F.col("e_variant_id")).alias("variant_id"),
        quantity.alias("quantity"), price.alias("price"), discount.cast("decimal(20,4)").alias("discount"),
        gross.alias("gross_amount"),
        (gross - F.coalesce(discount, F.lit(0))).cast("decimal(20,4)").alias("net_amount"),
    )


UNIFIED_ITEM_COLUMNS = ["order_item_id", "order_id", "line_index", "variant_id", "quantity", "price",
                        "discount", "gross_amount", "net_amount"]


def unified_order_items(shop_orders: DataFrame, erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """One row per order line across storefront and ERP."""
    return unified_items_wide(order_sources(shop_orders, erp_orders, deleted_docs)).select(*UNIFIED_ITEM_COLUMNS)


def is_valid_sale(df: DataFrame) -> F.Column:
    """Sales rule: ORDER-numbered, counted channel, uncancelled, confirmed,
    not a compensation order, and above the minimum total."""
    channel = F.col("sales_channel")
    return (F.col("order_number").startswith("ORDER")
            & channel.isNotNull() & ~channel.isin(*EXCLUDED_CHANNELS) & ~channel.contains(EXCLUDED_CHANNEL_MARK)
            & (F.col("cancelled_status") == "uncancelled") & (F.col("confirmed_status") == "confirmed")
            & (F.col("tags").isNull() | ~F.col("tags").contains(COMPENSATION_TAG))
            & (F.col("total_price") > MIN_SALE_TOTAL))


def group_total(df: DataFrame, group_col: str, id_col: str, amount_col: str, out: str) -> DataFrame:
    """Add ``out``: sum of ``amount_col`` over rows of the same group (a NULL
    group is the row's own id)."""
    g = F.coalesce(F.col(group_col), F.concat(F.lit("\u0000"), F.col(id_col).cast("string")))
    df = df.withColumn("_grp", g)
    totals = df.groupBy("_grp").agg(F.sum(amount_col).cast("decimal(20,4)").alias(out))
    return df.join(totals, "_grp").drop("_grp")


SALES_ORDER_COLUMNS = ["order_id", "order_number", "sales_channel", "customer_id", "order_date",
                       "total_price", "group_total", "price_range"]


def sales_orders_wide(unified: DataFrame) -> DataFrame:
    valid = unified.filter(is_valid_sale(unified)).withColumn("order_date", local_date("created_at"))
    valid = group_total(valid, "split_order_group", "order_id", "total_price", "group_total")
    edges = [e * 1_000_000 for e in ORDER_BAND_EDGES]
    return valid.withColumn("price_range", band("group_total", edges, ORDER_BAND_LABELS, upper_inclusive=False))


def sales_orders(src: OrderSources) -> DataFrame:
    """Valid sales orders with local date and price band on the split-group total."""
    return sales_orders_wide(unified_orders_wide(src)).select(*SALES_ORDER_COLUMNS)


def sales_order_items(src: OrderSources, shop_products: DataFrame) -> DataFrame:
    """Lines of valid orders with catalog and identifier flags."""
    valid = sales_orders(src).select("order_id")
    items = unified_items_wide(src).join(valid, "order_id", "left_semi")
    catalog = (shop_products.select(F.explode("variants.id").alias("_vid")).filter(F.col("_vid").isNotNull())
               .distinct())
    items = items.join(catalog, items["variant_id"] == catalog["_vid"], "left")
    blank = lambda c: F.col(c).isNull() | (F.trim(F.col(c)) == "")
    missing = F.when(F.col("s_present"), blank("s_sku") & blank("s_barcode")).otherwise(blank("e_sku"))
    return items.select("order_item_id", "order_id", "variant_id",
                        F.col("_vid").isNotNull().alias("in_catalog"),
                        F.col("variant_id").isNull().alias("missing_variant"),
                        F.coalesce(missing, F.lit(False)).alias("missing_sku_barcode"), "net_amount")


ATTRIBUTION_COLUMNS = ["attribution_key", "order_id", "sales_person", "order_date", "allocated_percentage",
                       "allocated_gross", "allocated_net", "allocated_qty", "is_anomaly"]


def sales_attributions(src: OrderSources) -> DataFrame:
    """Valid orders split over their sales-team members by percentage."""
    wide = sales_orders_wide(unified_orders_wide(src)).filter(F.col("erp_order_id").isNotNull())
    teams = team_rows(src.teams)
    j = wide.join(teams, "erp_order_id")
    pct = F.coalesce(F.col("allocated_percentage"), F.lit(100).cast("decimal(9,4)"))
    share = lambda c: (F.col(c) * pct * F.lit(PERCENT)).cast("decimal(20,4)")
    total = F.col("order_total_percentage")
    return j.select(
        F.concat_ws(":", "order_id", "order_sales_team_id").alias("attribution_key"),
        "order_id", "sales_person", "order_date", "allocated_percentage",
        share("total_price").alias("allocated_gross"),
        share("e_net_total").alias("allocated_net"),
        share("e_total_qty").alias("allocated_qty"),
        (total.isNull() | (total < Decimal("99.99")) | (total > Decimal("100.01"))).alias("is_anomaly"),
    )


KPI_COLUMNS = ["sales_person", "date", "net", "gross", "qty", "orders", "daily_target", "mtd_net",
               "mtd_target", "achievement"]


def spread_targets(targets: DataFrame, as_of) -> DataFrame:
    """Each monthly target spread evenly over the days of its month, summed
    per person and day. Days are generated from the month bounds, so no
    range join against a calendar is needed."""
    as_of_d = F.lit(as_of).cast("date")
    first = F.make_date(F.year(as_of_d) - 2, F.lit(1), F.lit(1))
    t = targets.filter((F.col("month_start") >= first) & (F.col("month_start") <= as_of_d))
    days = F.dayofmonth(F.col("month_end"))
    t = t.select(F.col("sales_person_id").alias("sales_person"),
                 F.explode(F.sequence("month_start", "month_end")).alias("date"),
                 (F.col("target_amount") / days).cast("decimal(38,6)").alias("daily_target"))
    return t.groupBy("sales_person", "date").agg(F.sum("daily_target").cast("decimal(38,6)").alias("daily_target"))


def sales_kpi_daily(attributions: DataFrame, targets: DataFrame, as_of) -> DataFrame:
    """Person x day actuals full-joined to spread targets, with month-to-date
    sums and achievement. The achievement of a target so small that the ratio
    has more than five digits before the point is NULL."""
    actual = attributions.groupBy("sales_person", F.col("order_date").alias("date")).agg(
        F.sum("allocated_net").cast("decimal(20,4)").alias("net"),
        F.sum("allocated_gross").cast("decimal(20,4)").alias("gross"),
        F.sum("allocated_qty").cast("decimal(20,4)").alias("qty"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))
    j = actual.join(spread_targets(targets, as_of), ["sales_person", "date"], "full")
    z4 = F.lit(0).cast("decimal(20,4)")
    j = j.select("sales_person", "date",
                 F.coalesce("net", z4).alias("net"), F.coalesce("gross", z4).alias("gross"),
                 F.coalesce("qty", z4).alias("qty"), F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                 F.coalesce("daily_target", F.lit(0).cast("decimal(38,6)")).alias("daily_target"))
    w = (Window.partitionBy("sales_person", F.trunc("date", "month")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    j = j.withColumn("mtd_net", F.sum("net").over(w).cast("decimal(20,4)")) \
         .withColumn("mtd_target", F.sum("daily_target").over(w).cast("decimal(38,6)"))
    ach = F.when(F.col("mtd_target") != 0, F.round(F.col("mtd_net") / F.col("mtd_target"), 4))
    return j.withColumn("achievement", ach.try_cast("decimal(9,4)")).select(*KPI_COLUMNS)


CUSTOMER_VALUE_COLUMNS = ["customer_id", "masked_email", "masked_phone", "age_group", "order_count",
                          "total_value", "avg_value", "first_order_date", "last_order_date", "is_repeat"]


def age_group(birth, as_of) -> F.Column:
    years = completed_years(birth, F.lit(as_of).cast("date"))
    return F.when(F.col(birth).isNull() if isinstance(birth, str) else birth.isNull(), F.lit(UNKNOWN_LABEL)) \
        .otherwise(band(years, AGE_BAND_EDGES, AGE_BAND_LABELS, upper_inclusive=True))


def customer_value(src: OrderSources, shop_orders: DataFrame, as_of) -> DataFrame:
    """Per customer: masked profile, age group, order count, value and dates.

    Counts valid orders and every unified order not numbered ``ORDER...``;
    profiles come from the raw storefront orders."""
    unified = unified_orders_wide(src)
    valid = sales_orders_wide(unified).select("customer_id", "order_id", "total_price", "created_at")
    other = unified.filter(F.col("order_number").isNotNull() & ~F.col("order_number").startswith("ORDER")) \
        .select("customer_id", "order_id", "total_price", "created_at")
    counted = valid.unionByName(other).filter(F.col("customer_id").isNotNull()) \
        .withColumn("local_date", local_date("created_at"))
    agg = counted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_price").cast("decimal(20,4)").alias("total_value"),
        F.min("local_date").alias("first_order_date"), F.max("local_date").alias("last_order_date"))
    profiles = storefront_customers(shop_orders).select(
        F.col("customer_id").cast("string").alias("customer_id"), "email", "phone", "birthday")
    j = agg.join(profiles, "customer_id", "left")
    return j.select(
        "customer_id", mask_email("email").alias("masked_email"), mask_phone("phone").alias("masked_phone"),
        age_group(F.col("birthday"), as_of).alias("age_group"),
        F.col("order_count").cast("bigint").alias("order_count"), "total_value",
        F.round(F.col("total_value") / F.col("order_count"), 4).cast("decimal(20,4)").alias("avg_value"),
        "first_order_date", "last_order_date", (F.col("order_count") > 1).alias("is_repeat"))


# Price bands of the wide metrics table on the order total, in millions of
# VND: below 30, 30 to 50 inclusive, then up to 80, up to 120, above 120.
METRIC_BAND_LABELS = ("1. <30", "2. 30-50", "3. 50-80", "4. 80-120", "5. >120")

# Storefront line type of placeholder products sold before a catalog item exists.
VIRTUAL_TYPE = "virtual"


def metric_price_band(c) -> F.Column:
    m = 1_000_000
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c < 30 * m, METRIC_BAND_LABELS[0]).when(c <= 50 * m, METRIC_BAND_LABELS[1])
            .when(c <= 80 * m, METRIC_BAND_LABELS[2]).when(c <= 120 * m, METRIC_BAND_LABELS[3])
            .when(c > 120 * m, METRIC_BAND_LABELS[4]))


def allocate(measure: str, grain: list[str]) -> F.Column:
    """``measure`` divided by the number of rows sharing ``grain``, so that a
    sum over a fanned-out table counts the measure once per grain."""
    return F.col(measure) / F.count(F.lit(1)).over(Window.partitionBy(*grain))


SALES_ALL_METRICS_COLUMNS = [
    "date", "sales_person", "daily_target", "kpi_row_count", "allocated_daily_target",
    "order_id", "order_number", "order_date", "split_order_group", "customer_id", "sales_channel",
    "total_price", "total_price_range", "order_row_count", "allocated_total_price",
    "attribution_key", "allocated_percentage", "allocated_amount", "allocated_amount_by_order",
    "order_item_id", "variant_id", "product_id", "product_name", "product_type", "item_type",
    "product_quantity", "allocated_product_quantity", "product_total_price", "allocated_product_total_price",
    "customer_age_group", "customer_gender",
    "salesperson_name", "salesperson_region", "salesperson_store", "salesperson_position", "salesperson_parent",
    "primary_sales_person", "primary_salesperson_name", "primary_salesperson_region",
    "primary_salesperson_store", "primary_salesperson_position",
]


def sales_all_metrics(src: OrderSources, shop_orders: DataFrame, staff: DataFrame, shop_products: DataFrame,
                      as_of) -> DataFrame:
    """KPI day x order x line x person, with allocated additive measures.

    Starts from the daily KPI rows, so a day with a target and no sale keeps
    one row, and orders without a named sales-team member do not appear.
    Every measure repeated by the fan-out is divided by the rows of its own
    grain (KPI day, order, attribution row, line), so sums over any slice of
    the table equal the source totals. A paid ``virtual`` storefront line
    takes the ERP item type, and so does a line the storefront lacks.

    Customer and product attributes are joined at order and line grain before
    the fan-out, so the widest frame is shuffled only for the KPI join.
    """
    orders = sales_orders_wide(unified_orders_wide(src))
    profiles = storefront_customers(shop_orders).select(
        F.col("customer_id").cast("string").alias("customer_id"),
        age_group(F.col("birthday"), as_of).alias("customer_age_group"),
        F.col("gender").alias("customer_gender"))
    orders = orders.join(profiles, "customer_id", "left").select(
        "order_id", "erp_order_id", "order_number", "order_date", "split_order_group", "customer_id",
        "sales_channel", "total_price", F.col("e_primary_sales_person").alias("primary_sales_person"),
        "customer_age_group", "customer_gender")

    products = current_products(shop_products).select(
        F.col("id").alias("product_id"), F.col("title").alias("product_name"))
    items = unified_items_wide(src).join(orders.select("order_id"), "order_id", "left_semi")
    s_type = F.col("s_type")
    product_type = F.when((F.lower(s_type) == VIRTUAL_TYPE) & (F.col("gross_amount") > 0),
                          F.coalesce(F.col("e_type"), s_type)).otherwise(F.coalesce(s_type, F.col("e_type")))
    items = items.select("order_id", "order_item_id", "variant_id", F.col("s_product_id").alias("product_id"),
                         product_type.alias("product_type"), F.col("e_type").alias("item_type"),
                         F.col("quantity").alias("product_quantity"),
                         F.col("gross_amount").alias("product_total_price"))
    items = items.join(products, "product_id", "left")

    teams = team_rows(src.teams).select(
        "erp_order_id", "order_sales_team_id", F.col("sales_person").alias("attributed_person"),
        "allocated_percentage", "allocated_amount")

    # No KPI row takes orders without a named member, so they end here: all that the ERP lacks would share one NULL key.
    sales = (orders.join(items, "order_id", "left")
             .join(teams, "erp_order_id")
             .withColumn("attribution_key", F.when(F.col("order_sales_team_id").isNotNull(),
                                                   F.concat_ws(":", "order_id", "order_sales_team_id"))))
    sales = sales.select(
        "*",
        F.count(F.lit(1)).over(Window.partitionBy("order_id")).alias("order_row_count"),
        allocate("total_price", ["order_id"]).cast("decimal(38,6)").alias("allocated_total_price"),
        allocate("allocated_amount", ["order_id", "attribution_key"]).cast("decimal(38,6)")
        .alias("allocated_amount_by_order"),
        allocate("product_quantity", ["order_id", "order_item_id"]).cast("decimal(38,6)")
        .alias("allocated_product_quantity"),
        allocate("product_total_price", ["order_id", "order_item_id"]).cast("decimal(38,6)")
        .alias("allocated_product_total_price"),
        metric_price_band("total_price").alias("total_price_range"))

    attributions = sales_attributions(src)
    kpi = sales_kpi_daily(attributions, monthly_targets(staff), as_of).select("sales_person", "date", "daily_target")
    j = kpi.join(sales, (kpi["date"] == sales["order_date"]) & (kpi["sales_person"] == sales["attributed_person"]),
                 "left")
    j = j.select("*",
                 F.count(F.lit(1)).over(Window.partitionBy("date", "sales_person")).alias("kpi_row_count"),
                 allocate("daily_target", ["date", "sales_person"]).cast("decimal(38,6)")
                 .alias("allocated_daily_target"))

    persons = sales_persons(staff)
    person = persons.select(
        F.col("sales_person_id").alias("sales_person"), F.col("sales_person_name").alias("salesperson_name"),
        F.col("region").alias("salesperson_region"), F.col("store").alias("salesperson_store"),
        F.col("position").alias("salesperson_position"), F.col("parent_name").alias("salesperson_parent"))
    primary = persons.select(
        F.col("sales_person_id").alias("primary_sales_person"),
        F.col("sales_person_name").alias("primary_salesperson_name"),
        F.col("region").alias("primary_salesperson_region"), F.col("store").alias("primary_salesperson_store"),
        F.col("position").alias("primary_salesperson_position"))
    j = j.join(person, "sales_person", "left").join(primary, "primary_sales_person", "left")
    return j.select(*SALES_ALL_METRICS_COLUMNS)


def receivable_lines(src: OrderSources) -> DataFrame:
    """Non-gift lines of uncancelled, not fully paid orders of at least the
    minimum total, outside excluded channels, with the order's debt and the
    ERP item's type, serials and the order's fulfilment status."""
    u = unified_orders_wide(src)
    channel = F.col("sales_channel")
    orders = u.filter(F.col("erp_order_id").isNotNull() & (F.col("cancelled_status") == "uncancelled")
                      & (F.col("total_price") >= MIN_SALE_TOTAL)
                      & F.col("e_financial_status").isNotNull() & (F.col("e_financial_status") != "Paid")
                      & (channel.isNull() | ~channel.isin(*EXCLUDED_CHANNELS) & ~channel.contains(EXCLUDED_CHANNEL_MARK))
                      ).select("order_id", F.col("e_fulfillment_status").alias("fulfillment_status"), (F.col("e_total_amount") - F.col("e_paid_amount"))
                               .cast("decimal(20,4)").alias("debt"))
    items = unified_items_wide(src).filter(~F.col("e_type").eqNullSafe("gift"))
    return items.join(orders, "order_id").select(
        "order_item_id", "order_id", "net_amount", "debt", "variant_id", F.col("e_type").alias("item_type"),
        F.col("e_serial_numbers").alias("serial_numbers"), "fulfillment_status")


def receivable_items(src: OrderSources) -> DataFrame:
    """Non-gift lines of uncancelled, not fully paid orders of at least the
    minimum total, outside excluded channels, with the order's debt."""
    return receivable_lines(src).select(
        "order_item_id", "order_id", "net_amount", "debt")


def quality_checks_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Violations of the sales marts' declared checks; empty means passing."""
    return (check_not_null(orders, "order_id", "not_null_order_id")
            .unionByName(check_unique(orders, "order_id", "unique_order_id"))
            .unionByName(check_accepted_values(orders, "price_range", ORDER_BAND_LABELS, "accepted_price_range"))
            .unionByName(check_relationship(items, "order_id", orders, "order_id", "relationship_items_orders")))


# Jobs reading a folder of raw tables. Jobs whose plan reads the order base
# in three or more branches stage it once (see OrderSources); with two, the
# write would cost about as much as the recomputation it saves.

def sources(spark: SparkSession, tables: str, stage: bool = False) -> OrderSources:
    """The order base of the raw tables in ``tables``."""
    t = RawTables(spark, tables)
    return order_sources(t.shop_orders, t.erp_orders, t.deleted_docs, stage=stage)


def build_unified_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders reconciled across storefront and ERP."""
    return unified_orders_wide(sources(spark, tables)).select(*UNIFIED_ORDER_COLUMNS)


def build_unified_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines reconciled across storefront and ERP."""
    return unified_items_wide(sources(spark, tables)).select(*UNIFIED_ITEM_COLUMNS)


def build_sales_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Valid sales orders mart."""
    return sales_orders(sources(spark, tables))


def build_sales_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of valid sales orders with data flags."""
    return sales_order_items(sources(spark, tables, stage=True), RawTables(spark, tables).shop_products)


def build_sales_attributions(spark: SparkSession, tables: str) -> DataFrame:
    """Order amounts attributed to sales-team members."""
    return sales_attributions(sources(spark, tables))


def build_sales_kpi_daily(spark: SparkSession, tables: str, as_of: str = "2024-12-31") -> DataFrame:
    """Daily sales KPI per person against monthly targets."""
    attributions = sales_attributions(sources(spark, tables))
    return sales_kpi_daily(attributions, monthly_targets(RawTables(spark, tables).staff), as_of)


def build_customer_value(spark: SparkSession, tables: str, as_of: str = "2024-12-31") -> DataFrame:
    """Customer value dimension."""
    return customer_value(sources(spark, tables, stage=True), RawTables(spark, tables).shop_orders, as_of)


def build_receivable_items(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of orders with money still owed."""
    return receivable_items(sources(spark, tables, stage=True))


def build_quality_checks_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Data-quality violations of the sales marts."""
    t = RawTables(spark, tables)
    src = sources(spark, tables, stage=True)
    return quality_checks_sales(sales_orders(src), sales_order_items(src, t.shop_products))


def build_sales_all_metrics(spark: SparkSession, tables: str, as_of: str = "2024-12-31") -> DataFrame:
    """Wide sales table at KPI day x order x line x person grain."""
    t = RawTables(spark, tables)
    return sales_all_metrics(sources(spark, tables, stage=True), t.shop_orders, t.staff, t.shop_products, as_of)
