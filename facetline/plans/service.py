"""Service-level marts: help-desk working hours and SLA, and system
availability per monitor with compliance and risk bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.functions.text import folded, map_labels, nfc
from facetline.functions.timefn import local_time
from facetline.plans.staging import current_tickets
from facetline.settings import SLA_HOURS, WORK_PERIODS
from facetline.sources.tables import RawTables

_EPOCH = dt.datetime(1970, 1, 1)
_DAY = 86400
_MINUTE_US = 60_000_000
_DAY_US = _DAY * 1_000_000

# Share of the time that a system should be up.
AVAILABILITY_TARGET = 0.999

# Priority labels: (kind, patterns, label) over NFC, trimmed, lower-cased text.
PRIORITY_RULES = [
    ("contains", ["gấp"], "Critical"),
    ("contains", ["cần sớm"], "High"),
    ("contains", ["bình thường"], "Medium"),
    ("eq", ["ảnh hưởng đến công việc trong tuần"], "Medium"),
    ("contains", ["có thể chờ sau"], "Low"),
]

# Status labels, first match wins, over the same folded text.
STATUS_RULES = [
    ("contains", ["ticket mới"], "New"),
    ("contains", ["đã tiếp nhận", "chờ xử lý"], "Accepted"),
    ("contains", ["đang xử lý"], "In Progress"),
    ("contains", ["đang review"], "In Review"),
    ("contains", ["chờ phản hồi"], "Waiting Response"),
    ("contains", ["on hold"], "On Hold"),
    ("contains", ["đã hoàn thành", "closed"], "Closed"),
    ("contains", ["đã hủy", "cancelled"], "Cancelled"),
]


def _wall_micros(c) -> F.Column:
    """Microseconds since 1970 of a wall-clock timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c.cast("timestamp_ntz"))


def working_micros(start, end, periods=WORK_PERIODS) -> F.Column:
    """Microseconds of Monday-to-Friday working periods between two local wall-clock times.

    Each day between the two dates contributes the overlap of ``[start, end)``
    with its periods. Time before the first working moment overlaps nothing,
    so moving the start forward to it changes no sum; an end at or before that
    moment gives 0. Pure integer arithmetic in one expression, so it stays in
    generated code.
    """
    s, e = _wall_micros(start), _wall_micros(end)
    days = F.sequence(F.floor(s / _DAY_US), F.floor(e / _DAY_US))
    zero = F.lit(0).cast("bigint")

    def day_micros(d):
        # 1970-01-01 was a Thursday: (d + 3) % 7 numbers Monday as 0.
        total = zero
        for a, b in periods:
            ps, pe = d * _DAY_US + a * _MINUTE_US, d * _DAY_US + b * _MINUTE_US
            total = total + F.greatest(zero, F.least(e, pe) - F.greatest(s, ps))
        return F.when(F.pmod(d + 3, 7) < 5, total).otherwise(zero)

    summed = F.aggregate(days, zero, lambda acc, d: acc + day_micros(d))
    return F.when(s.isNull() | e.isNull() | (e <= s), zero).otherwise(summed)


def resolve_hours(created, completed) -> F.Column:
    """Working hours to resolve: working minutes rounded half up, then whole hours."""
    us = working_micros(local_time(created), local_time(completed))
    minutes = F.round(us.cast("decimal(20,0)") / F.lit(_MINUTE_US).cast("decimal(20,0)")).cast("bigint")
    return F.floor(minutes / 60).cast("int")


def ticket_business_hours(tickets: DataFrame) -> DataFrame:
    """Working hours between creation and completion of each ticket."""
    t = current_tickets(tickets)
    return t.select("record_id", F.coalesce(resolve_hours(F.col("created_time"), F.col("completed_at")),
                                            F.lit(0)).alias("resolve_hours"))


def ticket_sla(tickets: DataFrame, limits: dict[str, int] = SLA_HOURS) -> DataFrame:
    """Normalised priority and status, and whether a closed ticket met its limit."""
    t = current_tickets(tickets).select(
        "record_id", map_labels(folded("ticket_priority"), PRIORITY_RULES, "Unknown").alias("priority"),
        map_labels(folded("ticket_status"), STATUS_RULES, "Unknown").alias("status"),
        F.coalesce(resolve_hours(F.col("created_time"), F.col("completed_at")), F.lit(0)).alias("resolve_hours"))
    limit = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])[F.col("priority")]
    return t.withColumn("sla_met", F.when((F.col("status") == "Closed") & limit.isNotNull(),
                                          F.col("resolve_hours") <= limit))


def outages(tickets: DataFrame) -> DataFrame:
    """One row per system and stretch of time in which at least one of its incidents was open.

    An incident ticket is named ``<system> #<n>`` and lasts from its creation to its completion; without a
    usable completion it lasts until the end of the day. Incidents that begin and end at once are no outage.
    """
    t = current_tickets(tickets)
    begin, done = F.col("created_time"), F.col("completed_at")
    t = t.select(F.trim(nfc(F.regexp_replace("ticket_name", r"\s*#\d+\s*$", ""))).alias("system"), begin.alias("begin"),
                 F.when(done >= begin, done).otherwise(F.date_add(F.to_date(begin), 1).cast("timestamp_ntz")).alias("end"))
    t = t.filter((F.col("system") != "") & (F.col("end") > F.col("begin")))
    # An incident opens a new stretch if all earlier ones of its system are over.
    earlier = Window.partitionBy("system").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("opens", F.coalesce(F.col("begin") > F.max("end").over(earlier), F.lit(True)).cast("int"))
    upto = Window.partitionBy("system").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, 0)
    return t.withColumn("stretch", F.sum("opens").over(upto)).groupBy("system", "stretch").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.count("*").alias("incidents")).drop("stretch")


def uptime_sla(tickets: DataFrame, target: float = AVAILABILITY_TARGET) -> DataFrame:
    """Availability of each system on every day and in every month from its first to its last outage.

    The target leaves a budget of seconds that a system may be down in a period. ``budget_used`` is the share of
    it that outages took: up to 1 the period complies, up to 10 it needs watching, beyond that it is critical.
    """
    down = outages(tickets)
    last = F.to_date(F.col("end") - F.expr("interval 1 microsecond"))
    daily = down.select("system", "begin", "end", F.explode(F.sequence(F.to_date("begin"), last)).alias("day"))
    seconds = F.timestamp_diff("SECOND", F.greatest("begin", F.col("day").cast("timestamp_ntz")),
                               F.least("end", F.date_add("day", 1).cast("timestamp_ntz")))
    daily = daily.groupBy("system", "day").agg(F.sum(seconds).alias("down_seconds"), F.count("*").alias("outages"))
    span = down.groupBy("system").agg(F.min(F.to_date("begin")).alias("first"), F.max(last).alias("last"))
    days = span.select("system", F.explode(F.sequence("first", "last")).alias("day")).join(daily, ["system", "day"], "left")
    periods = days.select("system", "down_seconds", "outages", F.explode(F.array(
        F.struct(F.lit("day").alias("period"), F.col("day").alias("starts_on")),
        F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("starts_on")))).alias("p"))
    summed = periods.groupBy("system", "p.period", "p.starts_on").agg(
        (F.count("*") * _DAY).alias("seconds"), F.coalesce(F.sum("down_seconds"), F.lit(0)).alias("down_seconds"),
        F.coalesce(F.sum("outages"), F.lit(0)).alias("outages"))
    used = F.col("down_seconds") / (F.col("seconds") * F.lit(1 - target))
    return summed.select("*", (1 - F.col("down_seconds") / F.col("seconds")).alias("availability"), used.alias("budget_used"),
                         (used <= 1).alias("complies"),
                         F.when(used <= 1, "within budget").when(used <= 10, "watch").otherwise("critical").alias("risk"))


# Jobs reading a folder of raw tables.

def build_ticket_business_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Working hours to resolve each ticket."""
    return ticket_business_hours(RawTables(spark, tables).tickets)


def build_ticket_sla(spark: SparkSession, tables: str) -> DataFrame:
    """Ticket priority, status and SLA outcome."""
    return ticket_sla(RawTables(spark, tables).tickets)


def build_uptime_sla(spark: SparkSession, tables: str) -> DataFrame:
    """Availability bands per monitored system, from incident tickets."""
    return uptime_sla(RawTables(spark, tables).tickets)
