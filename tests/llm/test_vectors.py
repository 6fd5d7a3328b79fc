"""Clustering and search of embedding vectors, against plain versions over all pairs."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetline.llm import centroids, neighbours

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def odd_vectors(spark, count: int = 300, size: int = 64, spread: float = 1.0, seed: int = 2):
    """Random vectors with copies and near copies, and rows that are no vectors; columns named like results."""
    pick = np.random.default_rng(seed)
    rows = (pick.normal(size=(count, size)) / np.sqrt(size) * spread).astype(np.float32)
    rows[10:60] = rows[3]
    rows[60:80] = rows[4] + pick.normal(size=(20, size)).astype(np.float32) * np.float32(0.01 * spread)
    given = [(n, r.tolist(), "clash", None) for n, r in enumerate(rows)]
    given += [(9000, None, None, None), (9050, [], None, None), (9100, [1.0] * (size - 1), None, None), (9150, [None] + [1.0] * (size - 1), None, None),
              (9200, [float("nan")] + [1.0] * (size - 1), None, None), (9250, [float("-inf")] + [1.0] * (size - 1), None, None)]
    return spark.createDataFrame(given, SCHEMA).repartition(5), rows.astype(np.float64)


def plain_clusters(rows: np.ndarray) -> dict[int, tuple]:
    v = np.floor(1024 * rows).astype(np.int64).astype(object)
    first = sorted(range(len(v)), key=lambda n: hashlib.sha256(f"3:{n}".encode()).hexdigest())[:8]
    places = [v[n] for n in first]
    nearest = lambda: [min((int(((x - c) ** 2).sum()), n) for n, c in enumerate(places)) for x in v]
    for _ in range(10):
        of = [n for _, n in nearest()]
        for n in range(len(places)):
            own = [x for x, k in zip(v, of) if k == n]
            if own:
                places[n] = sum(own) // len(own)
    found = nearest()
    totals = [sum(d for d, k in found if k == n) for n in range(len(places))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in places]
    return {n: (k, d, totals[k], sum(totals), digests[k]) for n, (d, k) in enumerate(found)}


@pytest.mark.parametrize("spread", [1.0, 40.0, 50_000.0])
def test_clusters_match_plain_version_for_vectors_of_any_length(spark, spread):
    vectors, rows = odd_vectors(spark, spread=spread)
    found = centroids.cluster_vectors(vectors)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain_clusters(rows)


def test_few_repeated_and_missing_ids(spark):
    one, two = [1.0] * 64, [-1.0] * 64
    vectors = spark.createDataFrame([(1, one), (1, one), (None, two), (2, two)], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(vectors).collect()
    assert len(found) == 4 and {r.distance for r in found} == {0}
    assert centroids.cluster_vectors(vectors.limit(0)).count() == 0


def plain_neighbours(rows: np.ndarray, asked: list[int], wanted: int) -> list[tuple]:
    lengths, out = np.sqrt((rows * rows).sum(1)), []
    for query in asked:
        near = (rows[query] * rows).sum(1) / (lengths[query] * lengths)
        others = sorted((-s, n) for n, s in enumerate(near.tolist()) if n != query)[:wanted]
        out += [(query, rank, n, -s) for rank, (s, n) in enumerate(others, 1)]
    return out


@pytest.mark.parametrize("block_rows", [neighbours.BLOCK_ROWS, 7])
def test_neighbours_match_all_pairs_where_all_must_be_found(spark, block_rows):
    vectors, rows = odd_vectors(spark)
    asked = F.col("vec_id") % 5 == 0
    found = neighbours.nearest(vectors, asked, recall=1.0, block_rows=block_rows)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    expected = plain_neighbours(rows, list(range(0, 300, 5)), 5)
    got = sorted(tuple(r) for r in found.collect())
    assert [x[:3] for x in got] == [x[:3] for x in expected]
    assert np.allclose([x[3] for x in got], [x[3] for x in expected], rtol=0, atol=1e-12)
    assert neighbours.measured_recall(vectors, found, asked) == 1.0


def test_most_neighbours_are_found_by_fewer_axes(spark):
    vectors, rows = odd_vectors(spark, 3000, seed=8)
    found = {tuple(r) for r in neighbours.nearest(vectors, F.col("vec_id") % 10 == 0).select("query_id", "vec_id").collect()}
    truth = {(x[0], x[2]) for x in plain_neighbours(rows, list(range(0, 3000, 10)), 5)}
    assert len(found) == len(truth) and len(found & truth) >= 0.9 * len(truth)


def test_few_repeated_and_missing_candidates(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, []), (50, [2.0, 0.0]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (100, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, dimension=2)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 50, 1.0), (0, 2, 3, 0.0), (50, 1, 0, 1.0), (50, 2, 3, 0.0)]
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert neighbours.nearest(vectors, F.col("vec_id") < 0, dimension=2).count() == 0
