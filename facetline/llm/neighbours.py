"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A table of the index turns every vector by a fast pseudo-rotation (random signs and a Hadamard transform, three
times) and files it under the signed axis that it then lies closest to.  A query is turned in the same way and
looks under several axes, its closest ones first; the vectors found under them in any table are ranked by their
exact cosine, in double precision.

How many axes a query has to try depends on the data.  It is fitted on a bounded sample of queries, for which the
true neighbours are found by comparing them with all vectors; ``measured_recall`` compares a result with the truth in
the same way.  Every vector is indexed and there is no cap on the vectors under an axis: crowded axes are split into
blocks of bounded size, each of which sees all queries of its axis.

Of equal vectors only the ones with the smallest ids can be among the nearest, and equal queries have equal
neighbours, so copies are reduced to that before they are sent on.

Vectors take no part if they are null, zero, of another length, hold null or non-finite components, or have no id.
Rows repeated under one id count once; an id with several vectors is as near as the nearest of them.  Ties go to
the smaller id.  A query with fewer candidates than asked for
gets all of them; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from facetline.llm.arrays import thinned

NEAREST = 5
DIMENSION = 64
TABLES = 3
SEED = 13
# Queries on which the number of axes is fitted, and the share of their neighbours that must be found.
SAMPLE = 200
RECALL = 0.95
BLOCK_ROWS = 1 << 15
PRODUCTS = 1 << 22


def signs(dimension: int, tables: int) -> np.ndarray:
    """Random signs of each table's three turns; the width is a power of two."""
    width = 1 << (dimension - 1).bit_length()
    return np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, 3, width))


def turned(vectors: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """Vectors after a pseudo-rotation, up to a common factor."""
    out = np.zeros((len(vectors), flips.shape[1]))
    out[:, :vectors.shape[1]] = vectors
    for flip in flips:
        out *= flip
        step = 1
        while step < out.shape[1]:
            pairs = out.reshape(len(out), out.shape[1] // (2 * step), 2, step)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(out.shape)
            step *= 2
    return out


def closeness(vectors: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """How close each vector lies to every signed axis after a table's turn."""
    out = turned(vectors, flips)
    return np.concatenate((out, -out), 1)


def usable_vectors(ids: pa.Array, column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components, one row each, of the vectors that take part."""
    right = pc.and_(pc.equal(pc.fill_null(pc.list_value_length(column), -1), dimension), pc.is_valid(ids))
    rows = column.filter(right).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
    good = np.isfinite(rows).all(1) & rows.any(1)
    return ids.filter(right).to_numpy(zero_copy_only=False)[good].astype(np.int64), rows[good]


def first_copies(ids: np.ndarray, rows: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` smallest ids of each distinct vector; a repeated id counts once."""
    if not len(ids):
        return np.empty(0, np.int64)
    contents = np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    _, vector = np.unique(contents, return_inverse=True)
    order = np.lexsort((ids, vector))
    new = np.concatenate(([True], (np.diff(vector[order]) != 0) | (np.diff(ids[order]) != 0)))
    return leading(vector[order[new]], order[new], wanted)


def leading(group: np.ndarray, places: np.ndarray, wanted: int) -> np.ndarray:
    """The first ``wanted`` of ``places`` in each run of equal groups."""
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.empty(0, np.int64)
    position = np.arange(len(group)) - np.repeat(first, np.diff(np.concatenate((first, [len(group)]))))
    return places[position < wanted]


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(1))


def best_matches(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` nearest rows of each query: the query's place, the row's place and their cosine."""
    found = []
    query_lengths, row_lengths = lengths(queries), lengths(rows)
    units = (rows / row_lengths[:, None]).T
    step = max(1, PRODUCTS // max(1, len(rows)))
    for at in range(0, len(queries) if len(rows) else 0, step):
        near = queries[at:at + step] / query_lengths[at:at + step, None] @ units
        least = np.partition(near, -wanted, axis=1)[:, -wanted] if len(rows) > wanted else np.full(len(near), -2.0)
        # Rounding differs with a row's place in the product; the slack keeps ties for the exact measure.
        query, row = np.nonzero(near >= least[:, None] - 1e-12)
        query += at
        score = (queries[query] * rows[row]).sum(1) / (query_lengths[query] * row_lengths[row])
        order = np.lexsort((ids[row], -score, query))
        kept = leading(query[order], order, wanted)
        found.append((query[kept], row[kept], score[kept]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(map(np.concatenate, zip(*found)))


def true_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, wanted: int) -> DataFrame:
    """The exactly nearest other vectors of a bounded set of queries, compared with every vector."""
    def run(batches):
        held = None
        for batch in batches:
            own, rows = usable_vectors(*batch.columns, queries.shape[1])
            kept = first_copies(own, rows, wanted + 1)
            query, row, score = best_matches(queries, own[kept], rows[kept].astype(np.float64), wanted + 1)
            new = query, own[kept][row], score, rows[kept][row].astype(np.float64)
            held = new if held is None else tuple(map(np.concatenate, zip(held, new)))
            order = np.lexsort((held[1], -held[2], held[0]))
            held = tuple(x[leading(held[0][order], order, wanted + 1)] for x in held)
        if held is not None:
            query, row, score, found = held
            other = ids[query] != row
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[other]]), pa.array(row[other]), pa.array(score[other]),
                                              pa.array(found[other].tolist(), pa.list_(pa.float64()))], ["query_id", "vec_id", "score", "embedding"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = vectors.mapInArrow(run, "query_id long, vec_id long, score double, embedding array<double>").distinct()
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def sample_of(queries: DataFrame, size: int, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` queries, those whose ids have the smallest hashes."""
    lot = F.xxhash64("vec_id")
    table = pa.Table.from_pylist([r.asDict() for r in thinned(queries, lot, size).orderBy(lot, "vec_id").limit(size).collect()],
                                 pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])).combine_chunks()
    if not len(table):
        return np.empty(0, np.int64), np.empty((0, dimension))
    return usable_vectors(table.column(0).chunk(0), table.column(1).chunk(0), dimension)


def fitted_axes(vectors: DataFrame, queries: DataFrame, flips: np.ndarray, wanted: int, dimension: int, sample: int, recall: float) -> int:
    """The least number of axes under which the sample's queries find the given share of their true neighbours."""
    ids, rows = sample_of(queries, sample, dimension)
    truth = true_neighbours(vectors, ids, rows, wanted).select("query_id", "embedding").collect() if len(ids) else []
    if not truth:
        return 1
    place = {n: at for at, n in enumerate(ids.tolist())}
    of, found = np.array([place[r.query_id] for r in truth]), np.array([r.embedding for r in truth])
    tries = np.full(len(truth), 2 * flips.shape[2])
    for table in flips:
        near = closeness(rows, table)[of]
        own = closeness(found, table).argmax(1)
        tries = np.minimum(tries, (near > near[np.arange(len(own)), own][:, None]).sum(1) + 1)
    return int(np.sort(tries)[int(np.ceil(recall * len(tries))) - 1])


def search(batches: Iterator[pa.RecordBatch], dimension: int, kind: type, wanted: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of each query in one block; a block's vectors come before its queries."""
    block, held, built = None, [], None
    for batch in batches:
        slot, part, asks, ids = (batch.column(n).to_numpy(zero_copy_only=False) for n in range(4))
        rows = np.frombuffer(b"".join(batch.column(4).to_pylist()), kind).reshape(-1, dimension)
        edges = np.flatnonzero((np.diff(slot) != 0) | (np.diff(part) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(slot)]):
            if a == b:
                continue
            if block != (slot[a], part[a]):
                block, held, built = (slot[a], part[a]), [], None
            if not asks[a]:
                held.append((ids[a:b], rows[a:b]))
                continue
            if built is None:
                if not held:
                    continue
                own, found = map(np.concatenate, zip(*held))
                kept = first_copies(own, found, wanted)
                built, held = (own[kept], found[kept].astype(np.float64)), []
            query, row, score = best_matches(rows[a:b].astype(np.float64), *built, wanted)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][query]), pa.array(built[0][row]), pa.array(score)], ["asked", "vec_id", "score"])


def filed(vectors: DataFrame, flips: np.ndarray, dimension: int, copies: int | None, places: Callable) -> DataFrame:
    """Vectors under the (slot, block) pairs that ``places`` gives for their closeness to a table's axes."""
    asks = copies is None

    def run(batches):
        for batch in batches:
            ids, rows = usable_vectors(*batch.columns, dimension)
            if copies:
                kept = first_copies(ids, rows, copies)
                ids, rows = ids[kept], rows[kept]
            for number, table in enumerate(flips):
                row, slot, block = places(number, closeness(rows, table), ids)
                for at in range(0, len(row), 10_000):
                    some = row[at:at + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(slot[at:at + 10_000], pa.int32()), pa.array(block[at:at + 10_000], pa.int32()), pa.array(np.full(len(some), asks)),
                         pa.array(ids[some]), pa.array([x.tobytes() for x in rows[some]], pa.binary())], ["slot", "block", "asks", "id", "vector"])

    return vectors.mapInArrow(run, "slot int, block int, asks boolean, id long, vector binary")


def id_and_vector(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    return vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("embedding"))


def asking(vectors: DataFrame, asked: Column, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The queries among the vectors, each once."""
    return id_and_vector(vectors.where(asked), id_column, vector_column).where("vec_id is not null and embedding is not null").distinct()


def nearest(vectors: DataFrame, asked: Column, wanted: int = NEAREST, dimension: int = DIMENSION, tables: int = TABLES, id_column: str = "vec_id",
            vector_column: str = "embedding", sample: int = SAMPLE, recall: float = RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The nearest other vectors of each vector for which ``asked`` holds, nearest first."""
    queries, vectors = asking(vectors, asked, id_column, vector_column), id_and_vector(vectors, id_column, vector_column)
    kind = np.float64 if vectors.schema["embedding"].dataType == ArrayType(DoubleType()) else np.float32
    flips = signs(dimension, tables)
    axes = 2 * flips.shape[2]
    tries = fitted_axes(vectors, queries, flips, wanted, dimension, sample, recall)

    def own_axis(number, near, ids):
        return np.arange(len(near)), number * axes + near.argmax(1), np.zeros(len(near), np.int64)

    sizes = {r.slot: r.n for r in filed(vectors, flips, dimension, wanted + 1, own_axis).groupBy("slot").agg(F.count("*").alias("n")).collect()}
    blocks = np.array([-(-sizes.get(n, 0) // block_rows) for n in range(tables * axes)])

    def file_row(number, near, ids):
        row, slot, _ = own_axis(number, near, ids)
        return row, slot, ids % np.maximum(blocks[slot], 1)

    def look_up(number, near, ids):
        slot = number * axes + np.argpartition(-near, min(tries, axes) - 1, axis=1)[:, :tries].ravel()
        row, count = np.repeat(np.arange(len(near)), tries), blocks[slot]
        return np.repeat(row, count), np.repeat(slot, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)

    distinct = queries.groupBy("embedding").agg(F.min("vec_id").alias("asked"))
    both = filed(vectors, flips, dimension, wanted + 1, file_row).unionByName(
        filed(distinct.select("asked", "embedding"), flips, dimension, None, look_up))
    found = both.repartition("slot", "block").sortWithinPartitions("slot", "block", "asks").mapInArrow(
        lambda batches: search(batches, dimension, kind, wanted + 1), "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("asked", "vec_id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted + 1)
    pairs = queries.join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), "asked").join(found, "asked").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    others = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
    return others.where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def measured_recall(vectors: DataFrame, found: DataFrame, asked: Column, wanted: int = NEAREST, dimension: int = DIMENSION, sample: int = SAMPLE,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> float:
    """Share of the true neighbours of a sample of queries that ``found``, a result of ``nearest``, holds."""
    ids, rows = sample_of(asking(vectors, asked, id_column, vector_column), sample, dimension)
    truth = true_neighbours(id_and_vector(vectors, id_column, vector_column), ids, rows, wanted).select("query_id", "vec_id")
    return truth.join(found, ["query_id", "vec_id"], "left_semi").count() / max(1, truth.count())
