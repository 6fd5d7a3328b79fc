"""Sales rolled up the staff tree.

Persons stand under groups, and groups under others. Each row of the tree counts everything beneath it,
and takes region and store from the nearest group that names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.operators.graph import ancestors
from facetline.plans.sales import build_sales_attributions
from facetline.sources.tables import RawTables


def staff_places(staff: DataFrame, chains: DataFrame) -> DataFrame:
    """Region and store of each staff row, from itself or the nearest group above whose name has three parts.

    ``chains`` are ``(node, ancestor, distance)`` with every row at distance 0 from itself.
    """
    parts = F.split("sales_person_name", "-")
    named = staff.filter((F.col("is_group") == 1) & (F.size(parts) == 3)).select(
        F.col("name").alias("ancestor"), F.struct(F.trim(parts[0]).alias("region"), F.trim(parts[1]).alias("store")).alias("place"))
    return chains.join(named, "ancestor").groupBy("node").agg(F.min_by("place", "distance").alias("place"))


def sales_by_staff_tree(staff: DataFrame, attributions: DataFrame) -> DataFrame:
    """Per staff row, the people, distinct orders and net amount of its whole branch, with its region and store."""
    own = staff.select(F.col("name").alias("node"), F.col("name").alias("ancestor"), F.lit(0).alias("distance"))
    above = ancestors(staff, "name", "parent_sales_person").filter("node <> ancestor")
    chains = own.unionByName(above)
    people = staff.filter("is_group = 0").select(F.col("name").alias("node"))
    heads = chains.join(people, "node").groupBy("ancestor").agg(F.count("*").alias("people"))
    # Sums combine per person before they go up; orders must stay apart, as two people may share one.
    sold = attributions.groupBy(F.col("sales_person").alias("node"), "order_id").agg(F.sum("allocated_net").alias("net"))
    sales = chains.join(sold, "node").groupBy("ancestor", "order_id").agg(F.sum("net").alias("net")).groupBy("ancestor").agg(
        F.count("order_id").alias("orders"), F.sum("net").alias("net"))
    places = staff_places(staff, chains).withColumnRenamed("node", "ancestor")
    rows = staff.select(F.col("name").alias("ancestor"), F.coalesce(F.col("is_group") == 1, F.lit(False)).alias("is_group"))
    zero = F.lit(0)
    return rows.join(places, "ancestor", "left").join(heads, "ancestor", "left").join(sales, "ancestor", "left").select(
        F.col("ancestor").alias("staff_id"), "is_group", "place.region", "place.store", F.coalesce("people", zero).cast("bigint").alias("people"),
        F.coalesce("orders", zero).cast("bigint").alias("orders"), F.coalesce("net", zero).cast("decimal(20,4)").alias("net"))


def build_sales_by_staff_tree(spark: SparkSession, tables: str) -> DataFrame:
    """People, orders and net amount of every branch of the staff tree."""
    return sales_by_staff_tree(RawTables(spark, tables).staff, build_sales_attributions(spark, tables))
