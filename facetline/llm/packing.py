"""Best-fit packing of token sequences: best-fit decreasing over open sequences.

Texts are encoded once; each becomes pieces of at most the capacity, of which only the first
may be shorter.  Best-fit decreasing puts each piece, longest first, into the fullest open
sequence that still holds it, found in a segment tree over the remaining capacities.  Pieces of
one length are interchangeable, so the tree is asked once for a whole run of them and the plan
follows from the number of pieces of each length: at most one count per length reaches the
driver, however many documents there are.  Every piece then finds its own place from its rank
among the pieces of its length.

A null or empty text is one piece that holds just the end id.  Repeated rows and ids are packed
as often as they occur; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetline.llm import arrays
from facetline.llm.tokens import ENCODED_BYTES, id_type, text_encoder, tokenizer_bytes
from facetline.session import stage_table

CAPACITY = 2048


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, first: int, count: int) -> None:
        """``count`` sequences from number ``first`` on have ``remaining`` places left."""
        self.runs[remaining].append((first, count))
        node = remaining + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = True
            node //= 2

    def take(self, remaining: int) -> tuple[int, int]:
        run = self.runs[remaining].pop()
        node = remaining + self.leaves
        if not self.runs[remaining]:
            self.filled[node] = False
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = False
        return run

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that a sequence has."""
        node = length + self.leaves
        if self.filled[node]:
            return length
        while node > 1:
            if not node & 1 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Rows are (length, first rank, first sequence, pieces per sequence, first offset): the pieces of
    that length from that rank on fill the sequences in turn.  Ordered by length and rank.
    """
    sequences, rows, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = sequences.tightest(length)
            if remaining is None:
                remaining, fit = capacity, capacity // length
                first, count = used, -(-left // fit)
                used += count
            else:
                first, count = sequences.take(remaining)
                fit = remaining // length
            # A sequence that has taken one piece is the tightest for the next, until it is full.
            full = min(count, left // fit)
            rest = left - full * fit if full < count else 0
            rows.append((length, rank, first, fit, capacity - remaining))
            if full:
                sequences.add(remaining - fit * length, first, full)
            if rest:
                sequences.add(remaining - rest * length, first + full, 1)
            if count > full + bool(rest):
                sequences.add(remaining, first + full + bool(rest), count - full - bool(rest))
            rank, left = rank + full * fit + rest, left - full * fit - rest
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_pieces(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number, start and length of the pieces of texts with so many ids."""
    pieces = -(-counts // capacity)
    row = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (counts - (pieces - 1) * capacity)[row]
    start = np.where(number > 0, first + (number - 1) * capacity, 0)
    return row, number, start, np.where(number > 0, capacity, first)


def encode_pieces(documents: DataFrame, tokenizer: bytes, end_id: int, capacity: int, with_ids: bool, kind: str) -> DataFrame:
    """Pieces with their checksum, and their rank among those of their length in the same task."""
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task long, task_rank long"
              + ", ids binary" * with_ids)

    def begin():
        encoder, seen, task = text_encoder(tokenizer), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, counts = encoder.encode(batch.column(1))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4", copy=False)
            row, number, start, length = cut_pieces(counts + 1, capacity)
            edges = np.concatenate(([0], np.cumsum(length)))
            data = memoryview(ids).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen[:] += np.bincount(length, minlength=capacity + 1)
            columns = [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start), pa.array(length),
                       pa.array(sums, pa.int64()), pa.array(np.full(len(row), task)), pa.array(rank)]
            if with_ids:
                short = ids.astype(kind)
                columns.append(pa.BinaryArray.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer((edges * short.itemsize).astype(np.int32)), pa.py_buffer(short)]))
            return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in schema.split(", ")])
        return apply

    return arrays.map_texts(documents, begin, schema, limit=ENCODED_BYTES)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = CAPACITY,
                   with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document, and its sequence and offset there.

    ``with_ids`` adds the piece's token ids as little-endian integers of the type that ``tokens.id_type``
    names; ordered by offset they make up the sequence.
    """
    spark = documents.sparkSession
    definition = tokenizer_bytes(spark, tokenizer)
    pieces = stage_table(encode_pieces(arrays.id_and_text(documents, id_column, text_column),
                                       definition, end_id, capacity, with_ids, id_type(definition, end_id)), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    counts = {r.length: r.pieces for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = plan_packing(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank", (F.col("before") + F.col("task_rank")).alias("rank"))
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task long, task_rank long, "
              "sequence_id long, offset long")
    shared = spark.sparkContext.broadcast(plan)

    def place(batches):
        plan = shared.value
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in (3, 7))
            _, first_rank, first, fit, offset = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            turn = rank - first_rank
            columns = [*batch.columns[:7], pa.array(first + turn // fit), pa.array(offset + turn % fit * length)]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in schema.split(", ")])

    placed = ranked.mapInArrow(place, schema)
    if with_ids:
        # The ids join last, so that only the small columns pass through Python again.
        placed = placed.join(pieces.select("task", "length", "task_rank", "ids"), ["task", "length", "task_rank"])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)
