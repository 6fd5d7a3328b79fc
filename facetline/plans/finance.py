"""Finance marts: order payments and deposits, payment groups and
reconciliation, journal credits, supplier concentration and ledger lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.operators.dedup import top_k_with_ties
from facetline.plans.erp import parse_payment_refs
from facetline.plans.sales import receivable_lines, sources
from facetline.plans.staging import current_erp_orders, current_journal_docs, current_stock
from facetline.session import stage_table
from facetline.settings import DEPOSIT_SHARE
from facetline.sources.tables import RawTables

SHARE = Decimal(str(DEPOSIT_SHARE))


def _group_key() -> F.Column:
    # A NULL split group is the order alone; the prefix cannot occur in names.
    return F.coalesce(F.col("split_order_group"), F.concat(F.lit("\u0000"), F.col("name")))


def order_payments_wide(erp_orders: DataFrame, deleted_docs: DataFrame, stage: bool = False) -> DataFrame:
    """Current ERP orders x payment references with group totals and the
    deposit test. The plan reads the current orders four times (group totals,
    references, and both again for the deposit test); ``stage`` writes their
    five needed columns once instead of deduplicating the raw versions four times."""
    o = current_erp_orders(erp_orders, deleted_docs).select(
        "name", "split_order_group", "real_order_date", "total_amount", "payment_entry_references")
    if stage:
        o = stage_table(o, "erp-order-payments")
    o = o.withColumn("_grp", _group_key())
    totals = o.groupBy("_grp").agg(F.sum("total_amount").cast("decimal(20,4)").alias("group_total"))
    refs = F.coalesce(parse_payment_refs(F.col("payment_entry_references")), F.array())
    rows = o.select("name", "split_order_group", "_grp", "real_order_date", F.explode_outer(refs).alias("r"))
    rows = rows.join(totals, "_grp").select(
        "*", ((F.col("r.parentfield") == "payment_entries") & (F.col("r.payment_order_status") == "success"))
        .eqNullSafe(True).alias("counts_as_paid"))
    met = rows.groupBy("_grp").agg(F.max(
        F.col("counts_as_paid") & (F.col("r.paid_amount") >= F.col("group_total") * F.lit(SHARE))).alias("_met"))
    return rows.join(met, "_grp").withColumn(
        "deposit_status",
        F.when(F.col("group_total").isNull() | (F.col("group_total") <= 0), "Undetermined")
        .when(F.col("_met").eqNullSafe(True), "Met").otherwise("Not met"))


ORDER_PAYMENT_COLUMNS = ["erp_order_id", "reference_name", "split_order_group", "group_total", "paid_amount",
                         "counts_as_paid", "deposit_status"]


def order_payments(erp_orders: DataFrame, deleted_docs: DataFrame, stage: bool = False) -> DataFrame:
    """Order x payment reference with group totals and the deposit test."""
    return order_payments_wide(erp_orders, deleted_docs, stage).select(
        F.col("name").alias("erp_order_id"), F.col("r.reference_name").alias("reference_name"),
        "split_order_group", "group_total", F.col("r.paid_amount").alias("paid_amount"),
        "counts_as_paid", "deposit_status")


def payment_groups(payments: DataFrame) -> DataFrame:
    """Per split group: rows, total, paid, balance and the deposit test on the sum."""
    g = payments.filter(F.col("split_order_group").isNotNull()).groupBy("split_order_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("split_order_count"),
        F.max("group_total").alias("group_total"),
        F.sum(F.when(F.col("counts_as_paid"), F.col("paid_amount"))).cast("decimal(20,4)").alias("paid"))
    return g.select("split_order_group", "split_order_count", "group_total", "paid",
                    (F.col("group_total") - F.col("paid")).cast("decimal(20,4)").alias("balance"),
                    (F.col("paid") >= F.col("group_total") * F.lit(SHARE)).alias("deposit_met"))


def payment_reconciliation(erp_orders: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Positive payment entries of any status, labelled by timing against the order date."""
    o = current_erp_orders(erp_orders, deleted_docs)
    rows = o.select("name", "real_order_date",
                    F.explode(F.coalesce(parse_payment_refs(F.col("payment_entry_references")), F.array())).alias("r"))
    rows = rows.filter((F.col("r.parentfield") == "payment_entries") & (F.col("r.paid_amount") > 0))
    pd, od = F.col("r.payment_date"), F.col("real_order_date")
    return rows.select(
        F.col("name").alias("erp_order_id"), F.col("r.reference_name").alias("reference_name"),
        F.col("r.payment_order_status").alias("payment_order_status"), F.col("r.paid_amount").alias("paid_amount"),
        pd.alias("payment_date"),
        F.when(pd.isNull() | od.isNull(), "no_date").when(pd < od, "before_order").otherwise("on_or_after_order")
        .alias("timing"))


JOURNAL_GROUPS = ("214", "331")


def journal_monthly(journal_docs: DataFrame) -> DataFrame:
    """Credits to accounts 214... and 331... from the first line of each
    document, dated to the end of the following month."""
    d = current_journal_docs(journal_docs).select(F.get("data_details", 0).alias("l")).filter(
        F.col("l").isNotNull())
    grp = F.when(F.col("l.account_number").startswith("214"), "214") \
        .when(F.col("l.account_number").startswith("331"), "331")
    d = d.select(F.last_day(F.add_months(F.col("l.posted_date"), 1)).alias("period_end"),
                 grp.alias("account_group"), F.col("l.credit_amount").alias("credit")).filter(
        F.col("account_group").isNotNull())
    return d.groupBy("period_end", "account_group").agg(
        F.sum("credit").cast("decimal(20,4)").alias("credit"), F.count(F.lit(1)).cast("bigint").alias("line_count"))


def ledger_lines(journal_docs: DataFrame) -> DataFrame:
    """Journal documents flattened into numbered lines."""
    d = current_journal_docs(journal_docs).select(
        F.col("id").alias("doc_id"), "refno", F.posexplode("data_details").alias("pos", "l"))
    return d.select("doc_id", "refno", (F.col("pos") + 1).cast("int").alias("line_index"),
                    *[F.col("l." + c).alias(c) for c in ("posted_date", "account_number",
                                                          "corresponding_account_number", "account_object_name",
                                                          "debit_amount", "credit_amount")])


def supplier_concentration(journal_docs: DataFrame, top: int = 3) -> DataFrame:
    """Monthly share of supplier credits held by the top suppliers, ties included."""
    lines = ledger_lines(journal_docs).filter(
        F.col("account_number").startswith("331") & F.col("account_object_name").isNotNull()
        & F.col("corresponding_account_number").isNotNull()
        & ~F.col("corresponding_account_number").startswith("331"))
    per = lines.groupBy(F.trunc("posted_date", "month").alias("month"), "account_object_name").agg(
        F.sum("credit_amount").alias("credit"))
    months = per.groupBy("month").agg(F.sum("credit").cast("decimal(20,4)").alias("total_credit"),
                                      F.count(F.lit(1)).cast("bigint").alias("suppliers"))
    tops = top_k_with_ties(per, ["month"], [F.col("credit").desc_nulls_last()], top).groupBy("month").agg(
        F.sum("credit").cast("decimal(20,4)").alias("top3_credit"))
    j = months.join(tops, "month", "left")
    return j.select("month", "total_credit", "top3_credit",
                    F.when(F.col("total_credit") != 0,
                           F.round(F.col("top3_credit") / F.col("total_credit"), 4)).cast("decimal(9,4)")
                    .alias("top3_share"), "suppliers")


AGE_EDGES = (30, 60, 90)


def supplier_payables_ageing(journal_docs: DataFrame, as_of) -> DataFrame:
    """What each supplier is owed on ``as_of``, split by the age of the credits that are still open.

    Payments settle the oldest credits first, whenever they were made, so a credit is open as far as the credits up to
    its day exceed all payments. Lines are summed per supplier and day before they are put in order: a supplier with
    much of the ledger has one row for each day.
    """
    day = F.lit(as_of).cast("date")
    lines = ledger_lines(journal_docs).filter(F.col("account_number").startswith("331") & F.col("account_object_name").isNotNull()
                                              & (F.col("posted_date") <= day))
    credit, debit, none = F.coalesce("credit_amount", F.lit(0)), F.coalesce("debit_amount", F.lit(0)), F.lit(0)
    days = lines.groupBy(F.col("account_object_name").alias("supplier"), "posted_date").agg(
        F.sum(F.greatest(credit, none) + F.greatest(-debit, none)).alias("owed"), F.sum(F.greatest(debit, none) + F.greatest(-credit, none)).alias("paid"))
    every = Window.partitionBy("supplier")
    upto = F.sum("owed").over(every.orderBy("posted_date")) - F.sum("paid").over(every)
    days = days.withColumn("open", F.greatest(F.least(upto, F.col("owed")), none)).withColumn("age", F.date_diff(day, F.col("posted_date")))
    bands = [f"days_{low}_{high}" for low, high in zip((0, *(e + 1 for e in AGE_EDGES)), AGE_EDGES)] + [f"days_over_{AGE_EDGES[-1]}"]
    lows, highs = (-1, *AGE_EDGES), (*AGE_EDGES, 1 << 30)
    return days.groupBy("supplier").agg(
        F.sum(F.col("owed") - F.col("paid")).cast("decimal(20,4)").alias("balance"),
        *[F.sum(F.when((F.col("age") > low) & (F.col("age") <= high), F.col("open")).otherwise(0)).cast("decimal(20,4)").alias(name)
          for name, low, high in zip(bands, lows, highs)],
        F.min(F.when(F.col("open") > 0, F.col("posted_date"))).alias("oldest_open_date"))


# Jobs reading a folder of raw tables.

def build_order_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Order payments with deposit status."""
    t = RawTables(spark, tables)
    return order_payments(t.erp_orders, t.deleted_docs, stage=True)


def build_payment_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Payments summed per split-order group."""
    t = RawTables(spark, tables)
    return payment_groups(order_payments(t.erp_orders, t.deleted_docs, stage=True))


def build_payment_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Payment entries labelled by timing."""
    t = RawTables(spark, tables)
    return payment_reconciliation(t.erp_orders, t.deleted_docs)


def build_journal_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly journal credits to accrual and payable accounts."""
    return journal_monthly(RawTables(spark, tables).journal_docs)


def build_ledger_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered journal lines."""
    return ledger_lines(RawTables(spark, tables).journal_docs)


def build_supplier_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly supplier concentration risk."""
    return supplier_concentration(RawTables(spark, tables).journal_docs)


# Statement lines by code, after the national chart of accounts: (statement,
# code, account prefixes, sign). Sign +1 reads debit minus credit (assets and
# expenses), -1 credit minus debit (liabilities, equity and income).
STATEMENT_LINES = [
    ("balance_sheet", "100", ("111", "112", "113", "121", "128", "131", "133", "136", "138", "141", "15"), 1),
    ("balance_sheet", "130", ("131", "133", "136", "138"), 1),
    ("balance_sheet", "140", ("15",), 1),
    ("balance_sheet", "300", ("3",), -1),
    ("balance_sheet", "310", ("331", "333", "334", "335", "336", "337", "338"), -1),
    ("balance_sheet", "311", ("331",), -1),
    ("balance_sheet", "400", ("4",), -1),
    ("income_statement", "10", ("511",), -1),
    ("income_statement", "_521", ("521",), 1),
    ("income_statement", "11", ("632",), 1),
    ("income_statement", "21", ("515",), -1),
    ("income_statement", "_635", ("635",), 1),
    ("income_statement", "25", ("641",), 1),
    ("income_statement", "26", ("642",), 1),
    ("income_statement", "31", ("711",), -1),
    ("income_statement", "_811", ("811",), 1),
    ("income_statement", "_821", ("821",), 1),
]

# Cash accounts, and the counterpart prefixes of investing and financing flows
# that the operating cash flow (code 20) leaves out.
CASH_ACCOUNTS = ("111", "112", "113")
NON_OPERATING_COUNTERPARTS = ("21", "22", "24", "34", "41", "111", "112", "113")

STATEMENT_CODES = {
    "balance_sheet": ["100", "130", "140", "300", "310", "311", "400"],
    "income_statement": ["10", "11", "20", "21", "25", "26", "31", "60"],
    "cash_flow": ["20"],
}


def _starts(c: F.Column, prefixes) -> F.Column:
    cond = None
    for p in prefixes:
        term = c.startswith(p)
        cond = term if cond is None else cond | term
    return cond


def _key(statement: str, code: str) -> str:
    return f"{statement}:{code}"


def statement_movements(journal_docs: DataFrame) -> DataFrame:
    """Monthly movement per statement line: one row per month, one column per
    ``statement:code``. Each journal line is tagged with every line it feeds
    in one pass, so the journal is scanned and shuffled once."""
    lines = ledger_lines(journal_docs).filter(F.col("posted_date").isNotNull()).select(
        F.trunc("posted_date", "month").alias("month"), "account_number", "corresponding_account_number",
        (F.coalesce("debit_amount", F.lit(0)) - F.coalesce("credit_amount", F.lit(0))).alias("net"))
    acct, other = F.col("account_number"), F.col("corresponding_account_number")
    tags = [F.when(_starts(acct, prefixes), F.struct(F.lit(_key(st, code)).alias("k"),
                                                     (F.col("net") * F.lit(sign)).alias("v")))
            for st, code, prefixes, sign in STATEMENT_LINES]
    operating = _starts(acct, CASH_ACCOUNTS) & ~F.coalesce(_starts(other, NON_OPERATING_COUNTERPARTS), F.lit(False))
    tags.append(F.when(operating, F.struct(F.lit(_key("cash_flow", "20")).alias("k"), F.col("net").alias("v"))))
    tagged = lines.select("month", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("t"))
    keys = [_key(st, c) for st, c, _, _ in STATEMENT_LINES] + [_key("cash_flow", "20")]
    wide = tagged.select("month", F.col("t.k").alias("k"), F.col("t.v").alias("v")).groupBy("month").pivot(
        "k", keys).agg(F.sum("v"))
    span = wide.agg(F.min("month").alias("a"), F.max("month").alias("b"))
    months = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    return months.join(wide, "month", "left").select(
        "month", *[F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("decimal(20,4)").alias(k) for k in keys])


def financial_statements_monthly(journal_docs: DataFrame) -> DataFrame:
    """Balance sheet, income statement and cash flow per month, one column per code.

    ``amount_<code>`` is the month's figure and ``prev_amount_<code>`` the
    previous month's; balance-sheet figures are closing balances (cumulative),
    the others the month's flows. Months between the first and last posting
    are all present. Everything after the single aggregation works on one row
    per month, so it is small whatever the journal size.
    """
    wide = statement_movements(journal_docs)

    def c(st: str, code: str) -> F.Column:
        return F.col(f"`{_key(st, code)}`")

    inc = "income_statement"
    revenue = c(inc, "10") - c(inc, "_521")
    gross = revenue - c(inc, "11")
    figures = {
        "balance_sheet": {code: c("balance_sheet", code) for code in STATEMENT_CODES["balance_sheet"]},
        inc: {"10": revenue, "11": c(inc, "11"), "20": gross, "21": c(inc, "21"), "25": c(inc, "25"),
              "26": c(inc, "26"), "31": c(inc, "31"),
              "60": gross + c(inc, "21") - c(inc, "_635") - c(inc, "25") - c(inc, "26") + c(inc, "31")
              - c(inc, "_811") - c(inc, "_821")},
        "cash_flow": {"20": c("cash_flow", "20")},
    }
    # One row per month: ordering the month table needs no partitioning.
    w = Window.orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = None
    for statement, codes in figures.items():
        part = wide.select("month", *[v.alias(k) for k, v in codes.items()])
        if statement == "balance_sheet":
            part = part.select("month", *[F.sum(k).over(running).alias(k) for k in codes])
        part = part.select(
            F.lit(statement).alias("statement"), "month",
            *[F.col(k).cast("decimal(20,4)").alias(f"amount_{k}") for k in codes],
            *[F.coalesce(F.lag(k).over(w), F.lit(0)).cast("decimal(20,4)").alias(f"prev_amount_{k}")
              for k in codes])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def build_financial_statements_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly financial statements from the journal."""
    return financial_statements_monthly(RawTables(spark, tables).journal_docs)


# ERP item type of a certified loose stone, which is ready once it is in stock.
STONE_TYPE = "diamond"
DELIVERED = "Delivered"


def variant_in_stock(stock_levels: DataFrame, ignored_locations=()) -> DataFrame:
    """Variants with positive available stock at a counted location."""
    s = current_stock(stock_levels)
    if ignored_locations:
        s = s.filter(~F.col("loc_id").isin(*ignored_locations))
    return s.groupBy("variant_id").agg(
        F.sum(F.greatest(F.col("qty_available"), F.lit(0))).alias("available")).filter(F.col("available") > 0)


def pending_order_readiness(receivable_lines: DataFrame, stock_levels: DataFrame,
                            ignored_locations=()) -> DataFrame:
    """Readiness of each receivable order from stock and serial records.

    A stone line is ready when its variant is in stock; any other line also
    needs a serial number recorded against it. An order is ``delivered`` when
    the ERP says so, ``complete`` when every line is ready and ``waiting``
    otherwise; its debt is the ERP total minus the paid amount.
    ``receivable_lines`` carry order_id, order_item_id, variant_id, item type,
    serial numbers, fulfilment status and debt.
    """
    stocked = variant_in_stock(stock_levels, ignored_locations).select("variant_id", F.lit(True).alias("_stocked"))
    lines = receivable_lines.join(stocked, "variant_id", "left")
    has_serial = F.size(F.filter(F.split(F.coalesce("serial_numbers", F.lit("")), "\n"),
                                 lambda x: F.trim(x) != "")) > 0
    stocked_col = F.coalesce(F.col("_stocked"), F.lit(False))
    ready = F.when(F.col("item_type") == STONE_TYPE, stocked_col).otherwise(stocked_col & has_serial)
    per = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_if(ready).cast("bigint").alias("ready_lines"),
        F.max("fulfillment_status").alias("fulfillment_status"),
        F.max("debt").alias("debt"))
    status = (F.when(F.col("fulfillment_status") == DELIVERED, "delivered")
              .when(F.col("ready_lines") == F.col("line_count"), "complete").otherwise("waiting"))
    return per.select("order_id", "line_count", "ready_lines", status.alias("readiness"), "debt")


def build_pending_order_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """Receivable orders with their readiness to hand over."""
    t = RawTables(spark, tables)
    return pending_order_readiness(receivable_lines(sources(spark, tables, stage=True)), t.stock_levels)


def build_supplier_payables_ageing(spark: SparkSession, tables: str, as_of: str = "2024-12-31") -> DataFrame:
    """Open supplier credits by age on a day."""
    return supplier_payables_ageing(RawTables(spark, tables).journal_docs, as_of)
