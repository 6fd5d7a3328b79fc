"""Marketing marts: ad entities, daily ad performance, segment labels,
zero-filled daily grids per campaign and per ad platform, and hourly
search-campaign metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.functions.text import name_part, surrogate_key
from facetline.operators.dedup import latest_by_key
from facetline.settings import UNKNOWN_LABEL
from facetline.sources.tables import RawTables

# Action types counted as columns: output column -> action_type as reported.
ACTION_COLUMNS = {
    "conversations": "onsite_conversion.messaging_conversation_started_7d",
    "leads": "lead",
    "link_clicks": "link_click",
    "post_engagement": "post_engagement",
}

# Segment codes of campaign and ad-set names (CAMPAIGN = PRICE_OBJECTIVE_REGION_Cn,
# ADSET = AUDIENCE_AGES_Sn) and the labels they stand for.
PRICE_SEGMENTS = {"ENTRY": "Entry", "MID": "Mid-range", "LUX": "Luxury"}
OBJECTIVES = {"MESS": "Mess", "VIEW": "View", "PUSH": "Push"}
REGIONS = {"HCM": "Hồ Chí Minh", "HN": "Hà Nội", "DN": "Đà Nẵng", "CT": "Cần Thơ", "ALL": "Tất cả",
           "VN": "Việt Nam"}
AUDIENCES = {"BROAD": "Broad", "INT": "Interest", "LAL": "Lookalike", "RT": "Retargeting"}

# Ad platforms of the omnichannel grid.
PLATFORMS = ("Facebook", "Google", "TikTok")


def ad_entities(ad_insights: DataFrame) -> DataFrame:
    """Latest name of every ad, ad set and campaign with its first three name codes.

    The newest extract wins (ties: the greatest name). ``max`` over a struct is
    a map-side partial aggregate, so an entity present on every day costs one
    row per task before the shuffle.
    """
    levels = [("ad", "ad_id", "ad_name"), ("adset", "adset_id", "adset_name"),
              ("campaign", "campaign_id", "campaign_name")]
    rows = None
    for level, id_col, name_col in levels:
        part = ad_insights.select(F.lit(level).alias("level"), F.col(id_col).alias("entity_id"),
                                  F.struct(F.col("_airbyte_extracted_at").alias("t"),
                                           F.col(name_col).alias("name")).alias("v"))
        rows = part if rows is None else rows.unionByName(part)
    latest = rows.filter(F.col("entity_id").isNotNull()).groupBy("level", "entity_id").agg(
        F.max("v").alias("v"))
    return latest.select("level", "entity_id", F.col("v.name").alias("name"),
                         *[name_part(F.col("v.name"), "_", i).alias(f"part_{i}") for i in (1, 2, 3)])


def _action_sum(action_type: str) -> F.Column:
    matching = F.filter(F.coalesce(F.col("actions"), F.array()), lambda a: a["action_type"] == F.lit(action_type))
    return F.aggregate(matching, F.lit(0.0),
                       lambda acc, a: acc + F.coalesce(a["value"].try_cast("double"), F.lit(0.0)))


def _guarded(n: F.Column, d: F.Column, factor: float = 1.0) -> F.Column:
    return F.when(d > 0, n.cast("double") / d.cast("double") * factor).otherwise(F.lit(0.0))


def latest_ad_days(ad_insights: DataFrame) -> DataFrame:
    """The newest extract of each (ad, day); ties go to the greatest numbers."""
    return latest_by_key(ad_insights, ["ad_id", "date_start"],
                         ["_airbyte_extracted_at", "spend", "clicks", "impressions"])


def ad_performance_daily(ad_insights: DataFrame) -> DataFrame:
    """Daily ad performance with action columns and guarded ratios."""
    d = latest_ad_days(ad_insights).select(
        "ad_id", F.col("date_start").alias("date"), "campaign_id", "adset_id", "ad_name", "adset_name",
        "campaign_name", "spend", "clicks", "impressions",
        *[_action_sum(t).alias(c) for c, t in ACTION_COLUMNS.items()])
    return d.select(
        "ad_id", "date", "campaign_id", "spend", "clicks", "impressions", *ACTION_COLUMNS,
        _guarded(F.col("clicks"), F.col("impressions"), 100.0).alias("ctr"),
        _guarded(F.col("spend"), F.col("clicks")).alias("cpc"),
        _guarded(F.col("spend"), F.col("leads")).alias("cost_per_lead"),
        _guarded(F.col("spend"), F.col("conversations")).alias("cost_per_conversation"),
        "adset_id", "ad_name", "adset_name", "campaign_name")


AD_PERFORMANCE_COLUMNS = ["ad_id", "date", "campaign_id", "spend", "clicks", "impressions", *ACTION_COLUMNS,
                          "ctr", "cpc", "cost_per_lead", "cost_per_conversation"]


CAMPAIGN_DAILY_COLUMNS = ["campaign_id", "date", "campaign_name", "ads", "spend", "clicks", "impressions",
                          *ACTION_COLUMNS, "ctr", "cpc"]


def social_campaign_daily(performance: DataFrame) -> DataFrame:
    """Campaign x day totals of the newest ad-day extracts, with CTR (percent)
    and CPC as ratios of the day's sums (0 when the divisor is 0).

    The aggregation combines partial sums on every map task, so a campaign
    running many ads every day never gathers its rows in one task.
    """
    g = performance.groupBy("campaign_id", "date").agg(
        F.max("campaign_name").alias("campaign_name"), F.count(F.lit(1)).cast("bigint").alias("ads"),
        F.sum("spend").cast("decimal(20,4)").alias("spend"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"), *[F.sum(c).alias(c) for c in ACTION_COLUMNS])
    return g.select(*CAMPAIGN_DAILY_COLUMNS[:-2],
                    _guarded(F.col("clicks"), F.col("impressions"), 100.0).alias("ctr"),
                    _guarded(F.col("spend"), F.col("clicks")).alias("cpc"))


def _label(code: F.Column, labels: dict[str, str]) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.element_at(mapping, F.upper(code)), F.lit(UNKNOWN_LABEL))


def ad_segments(performance: DataFrame, channel: str = PLATFORMS[0]) -> DataFrame:
    """Segment labels on daily ad rows (no aggregation); ``channel`` names the platform that reported them.

    Price segment, objective and region come from the campaign name's codes,
    the audience from the ad set name's first code and the age range from its
    second. Started conversations count as leads and reported leads as
    qualified leads.
    """
    return performance.select(
        "date", "ad_id", "adset_id", "campaign_id", "ad_name", "adset_name", "campaign_name",
        _label(name_part("campaign_name", "_", 1), PRICE_SEGMENTS).alias("price_segment"),
        F.lit(channel).alias("channel"),
        _label(name_part("campaign_name", "_", 2), OBJECTIVES).alias("ad_objective"),
        _label(name_part("campaign_name", "_", 3), REGIONS).alias("ad_region"),
        _label(name_part("adset_name", "_", 1), AUDIENCES).alias("audience_type"),
        F.nullif(name_part("adset_name", "_", 2), F.lit("")).alias("age_range"),
        "spend", "clicks", "impressions",
        F.col("conversations").alias("lead"), F.col("leads").alias("qualified_lead"))


def _days(start, end) -> F.Column:
    return F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day")))


def marketing_daily_grid(performance: DataFrame, start, end) -> DataFrame:
    """Spend, clicks and impressions per campaign for every day in [start, end], 0 where none.

    Every campaign seen in the input gets its own run of days from a
    generator, so the grid grows row by row with no cross product.
    """
    facts = performance.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id", "date").agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    campaigns = performance.filter(F.col("campaign_id").isNotNull()).select("campaign_id").distinct()
    grid = campaigns.select("campaign_id", _days(start, end).alias("date"))
    j = grid.join(facts, ["campaign_id", "date"], "left")
    return j.select(
        F.concat_ws(":", "campaign_id", F.date_format("date", "yyyy-MM-dd")).alias("perf_key"),
        "campaign_id", "date",
        F.coalesce("spend", F.lit(0)).cast("decimal(20,4)").alias("spend"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"))


def platform_daily(performance: DataFrame, platform: str) -> DataFrame:
    """Daily spend, clicks and impressions of one platform's campaign rows."""
    return performance.groupBy(F.col("date").alias("report_date")).agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions")).withColumn("platform_name", F.lit(platform))


def omnichannel_daily(spark: SparkSession, platform_days: list[DataFrame], as_of,
                      start: str = "2020-01-01") -> DataFrame:
    """Every day from ``start`` to ``as_of`` for every platform, zero-filled.

    ``platform_days`` are :func:`platform_daily` frames; a platform without
    data simply has no facts and reports zeros.
    """
    facts = None
    for p in platform_days:
        facts = p if facts is None else facts.unionByName(p)
    facts = facts.groupBy("report_date", "platform_name").agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    days = spark.range(1).select(_days(start, as_of).alias("report_date"))
    grid = days.select("report_date", F.explode(F.array(*[F.lit(p) for p in PLATFORMS])).alias("platform_name"))
    j = grid.join(facts, ["report_date", "platform_name"], "left")
    return j.select(
        "report_date", "platform_name",
        F.coalesce("spend", F.lit(0)).cast("decimal(20,4)").alias("total_spend"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("total_impressions"),
        surrogate_key(F.date_format("report_date", "yyyy-MM-dd"), "platform_name").alias("marketing_perf_key"))


# Search-ad report amounts are in millionths of the account currency.
MICROS = 1_000_000

SEARCH_REPORT_KEY = ["campaign_id", "date", "hour", "network"]


def search_campaign_hourly(report: DataFrame) -> DataFrame:
    """Search-ad campaign metrics per campaign, day and hour, summed over networks.

    ``report`` rows (campaign_id, campaign_name, date, hour, network,
    cost_micros, clicks, impressions, conversions, conversions_value,
    extracted_at) are extracted repeatedly; the newest extract of each
    campaign, day, hour and network counts. Cost is converted from micros;
    CTR (percent), CPC and ROAS are 0 when their denominator is not positive.
    The dedup window keeps one row per key before the shuffle of the sum, and
    the sum is a partial aggregate, so a campaign running every hour costs at
    most one row per key and task.
    """
    latest = latest_by_key(report, SEARCH_REPORT_KEY, ["extracted_at", "cost_micros", "clicks", "impressions"])
    hourly = latest.groupBy("campaign_id", "date", "hour").agg(
        F.max_by("campaign_name", "extracted_at").alias("campaign_name"),
        F.count(F.lit(1)).cast("int").alias("networks"),
        (F.sum("cost_micros") / F.lit(MICROS)).cast("decimal(20,4)").alias("cost"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("conversions").cast("double").alias("conversions"),
        F.sum("conversions_value").cast("double").alias("conversions_value"))
    return hourly.select(
        surrogate_key("campaign_id", F.date_format("date", "yyyy-MM-dd"), "hour").alias("campaign_hour_key"),
        "campaign_id", "campaign_name", "date", "hour", "networks", "cost", "clicks", "impressions",
        "conversions", "conversions_value",
        _guarded(F.col("clicks"), F.col("impressions"), 100.0).alias("ctr"),
        _guarded(F.col("cost"), F.col("clicks")).alias("cpc"),
        _guarded(F.col("conversions_value"), F.col("cost")).alias("roas"))


# Jobs reading a folder of raw tables.

def build_ad_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Latest ad, ad-set and campaign names with their codes."""
    return ad_entities(RawTables(spark, tables).ad_insights)


def build_ad_performance_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily ad performance from the newest extracts."""
    return ad_performance_daily(RawTables(spark, tables).ad_insights).select(*AD_PERFORMANCE_COLUMNS)


def build_ad_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Daily ad rows with segment labels."""
    return ad_segments(ad_performance_daily(RawTables(spark, tables).ad_insights))


def build_marketing_daily_grid(spark: SparkSession, tables: str, start: str = "2023-01-01",
                               end: str = "2024-12-31") -> DataFrame:
    """Zero-filled campaign x day grid over [start, end]."""
    return marketing_daily_grid(ad_performance_daily(RawTables(spark, tables).ad_insights), start, end)


def build_social_campaign_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily social-ads campaign totals from the ad extracts."""
    return social_campaign_daily(ad_performance_daily(RawTables(spark, tables).ad_insights))


def build_omnichannel_daily(spark: SparkSession, tables: str, as_of: str = "2024-12-31") -> DataFrame:
    """Zero-filled platform x day grid; the social-ads extracts feed Facebook.

    The folder holds no search or short-video ad extracts, so those two
    platforms report zeros.
    """
    perf = ad_performance_daily(RawTables(spark, tables).ad_insights)
    empty = perf.filter(F.lit(False))
    frames = [platform_daily(perf, "Facebook"), platform_daily(empty, "Google"), platform_daily(empty, "TikTok")]
    return omnichannel_daily(spark, frames, as_of)

