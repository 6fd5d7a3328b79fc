"""Centroid clustering of embedding vectors in integer arithmetic, on built-in Spark expressions alone.

Components are scaled and floored to integers once, so that distances, sums and means are exact and a result
does not depend on the order in which rows are added up.  Each round sends every vector to its nearest centroid:
``zip_with`` and ``aggregate`` multiply it by literal centroid arrays, which gives the squared distances, and
``array_min`` over (distance, number) pairs picks the nearest, the smaller number on a tie.  A centroid then moves
to the mean of its vectors, from column sums that combine before the shuffle; one row for each centroid reaches
the driver.

A step through an array costs far more than the product it makes, so several centroids share one literal array:
its components are numbers whose digits, in a base above any product of a vector and a centroid, are those of the
centroids.  The digits of the sum are then the single products.  Longer vectors leave room for fewer digits.

Vectors that are null, of another length, or hold a null or non-finite component are left out.  Repeated rows
count as often as they occur.  A vector without an id is clustered but never starts a cluster; equal ids start
one in the order of their vectors.  With fewer vectors than clusters there are fewer clusters, and an empty table
gives no rows.  Distances are 64-bit integers: a vector too long for them stops the job rather than being
assigned wrongly.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetline.session import stage_table

CLUSTERS = 8
ROUNDS = 10
DIMENSION = 64
SCALE = 1024
SEED = 3


def scaled_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """Ids, integer components and squared lengths of the vectors that can be clustered."""
    whole = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    usable = (F.size("v") == dimension) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = whole.where(usable).select("vec_id", F.transform("v", lambda x: F.floor(x * float(scale))).alias("v"))
    return scaled.withColumn("length2", F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x))


def first_centroids(scaled: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """The vectors whose ids have the smallest salted hashes."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = scaled.where("vec_id is not null").select(lot.alias("lot"), "v").orderBy("lot", "v").limit(clusters)
    return [list(r.v) for r in rows.collect()]


def shared_arrays(centroids: list[list[int]], longest2: int) -> tuple[int, list[list[list[int]]]]:
    """A base above twice any product of a centroid and a vector, and the centroids in groups whose sums fit a long."""
    reach = math.isqrt(longest2 * max(sum(x * x for x in c) for c in centroids)) + 1
    base, size = 2 * reach + 1, 1
    while base ** (size + 1) // 2 + base < 1 << 63:
        size += 1
    return base, [centroids[n:n + size] for n in range(0, len(centroids), size)]


def assign(scaled: DataFrame, centroids: list[list[int]], longest2: int) -> DataFrame:
    """``scaled`` with each vector's nearest centroid and its squared distance; no vector's squared length passes ``longest2``."""
    base, groups = shared_arrays(centroids, longest2)
    totals, options = [], []
    for n, group in enumerate(groups):
        numbers = ",".join(f"{sum(c[at] * base ** k for k, c in enumerate(group))}L" for at in range(len(group[0])))
        products = F.zip_with("v", F.expr(f"array({numbers})"), lambda x, c: x * c)
        totals.append(F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias(f"total{n}"))
        rest = F.col(f"total{n}")
        for c in group:
            product = F.pmod(rest + base // 2, F.lit(base)) - base // 2
            rest = F.call_function("div", rest - product, F.lit(base))
            distance = F.col("length2") + sum(x * x for x in c) - 2 * product
            options.append(F.struct(distance.alias("distance"), F.lit(len(options)).alias("cluster")))
    return scaled.select("*", *totals).select(*scaled.columns, F.array_min(F.array(*options)).alias("nearest")).select(
        *scaled.columns, "nearest.cluster", "nearest.distance")


def moved(scaled: DataFrame, centroids: list[list[int]], longest2: int) -> list[list[int]]:
    """Centroids at the floored mean of their vectors; one without vectors stays where it is."""
    sums = [F.sum(F.col("v")[n]).alias(f"s{n}") for n in range(len(centroids[0]))]
    new = list(centroids)
    for row in assign(scaled, centroids, longest2).groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        new[row.cluster] = [row[f"s{n}"] // row.n for n in range(len(sums))]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimension: int = DIMENSION,
                    scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's cluster and squared distance, with the sums of distances and a digest of the centroid."""
    scaled = stage_table(scaled_vectors(vectors, id_column, vector_column, dimension, scale), "scaled-vectors")
    centroids = first_centroids(scaled, clusters, seed)
    if not centroids:
        centroids = [[0] * dimension]
    longest2 = scaled.agg(F.max("length2")).first()[0] or 0
    for _ in range(rounds):
        before, centroids = centroids, moved(scaled, centroids, longest2)
        if centroids == before:
            break  # no later round would move them either
    assigned = stage_table(assign(scaled, centroids, longest2).drop("v", "length2"), "assigned-vectors")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = F.array(*(F.lit(inertia.get(n, 0)).cast("long") for n in range(len(centroids))))
    return assigned.select("vec_id", "cluster", "distance", of_cluster[F.col("cluster")].alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                           F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"))
