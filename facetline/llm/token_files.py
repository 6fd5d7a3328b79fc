"""Token files: a corpus as entropy-coded token ids in ascending document order.

Documents are ordered by id in ranges, encoded once and kept while their ids are counted.
The counts give one frequency table, shared by all blocks; each block holds whole documents,
codes them by itself (see ``ans``), and lists their ids and lengths.  The blocks are rows of a
Parquet table, so tasks write and read them anywhere that Spark does, and a lost task is redone.

    tokens/blocks   part, first_id, block, n_ids, doc_ids, n_tokens, payload
    tokens/table    symbol, frequency

A null or empty text is a document of just the end id.  Repeated rows are written as often as
they occur, null ids before all others; an empty table gives no blocks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetline.llm import arrays
from facetline.llm.ans import FrequencyTable, decode_block, encode_block
from facetline.llm.tokens import id_type, text_encoder, tokenizer_bytes
from facetline.session import stage_table

BLOCK_IDS = 1 << 20
# Nothing else needs memory while texts are encoded, so more of it serves the encoder here.
ENCODED_BYTES, CACHE_WORDS = 7_000_000, 900_000
BLOCKS = ("part long, first_id long, block long, n_ids long, doc_ids array<long>, n_tokens array<long>, payload binary")


def encode_documents(documents: DataFrame, tokenizer: bytes, end_id: int, kind: str) -> DataFrame:
    """Each document's ids, with the end id, as integers of numpy's type ``kind``; and the task's number."""
    def begin():
        encoder, task = text_encoder(tokenizer, CACHE_WORDS), TaskContext.get().partitionId()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, counts = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(kind)
            edges = np.concatenate(([0], np.cumsum(counts + 1))) * ids.itemsize
            data = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), task)), batch.column(0), data], ["part", "doc_id", "ids"])
        return apply

    return arrays.map_texts(documents, begin, "part long, doc_id long, ids binary", limit=ENCODED_BYTES)


def count_ids(encoded: DataFrame, kind: str) -> FrequencyTable:
    """The frequency table of all ids; only one count for each id of the vocabulary reaches the driver."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(arrays.text_bytes(batch.column(0))[1].view(kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["symbol", "n"])

    rows = encoded.select("ids").mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).collect()
    return FrequencyTable.of_counts(np.array([r.symbol for r in rows], np.int64), np.array([r.n for r in rows], np.int64))


def encode_blocks(encoded: DataFrame, kind: str, table: FrequencyTable, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Blocks of whole documents of one part, of about ``block_ids`` ids; a longer document has one of its own."""
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        table, task, count = shared.value, TaskContext.get().partitionId(), 0
        places = table.coder()
        held: list[tuple[int, int | None, np.ndarray]] = []
        size = 0

        def block():
            nonlocal count, held, size
            ids = np.concatenate([x for _, _, x in held])
            row = {"part": held[0][0], "first_id": held[0][1], "block": (task << 32) + count, "n_ids": len(ids),
                   "doc_ids": [d for _, d, _ in held], "n_tokens": [len(x) for _, _, x in held],
                   "payload": encode_block(ids, table, places)}
            count, held, size = count + 1, [], 0
            return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

        for batch in batches:
            edges, data = arrays.text_bytes(batch.column(2))
            ids = data.view(kind)
            edges = edges // ids.itemsize
            for part, name, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), edges[:-1].tolist(), edges[1:].tolist()):
                if held and (part != held[0][0] or size + b - a > block_ids):
                    yield block()
                held.append((part, name, ids[a:b]))
                size += b - a
        if held:
            yield block()

    return encoded.mapInArrow(run, BLOCKS)


BLOCK_SCHEMA = pa.schema([("part", pa.int64()), ("first_id", pa.int64()), ("block", pa.int64()), ("n_ids", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("payload", pa.binary())])


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token files of a table of documents into the folder ``path``."""
    spark = documents.sparkSession
    ordered = arrays.id_and_text(documents, id_column, text_column).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    definition = tokenizer_bytes(spark, tokenizer)
    kind = id_type(definition, end_id)
    encoded = stage_table(encode_documents(ordered, definition, end_id, kind), "token-ids")
    table = count_ids(encoded, kind)
    encode_blocks(encoded, kind, table).write.option("compression", "none").parquet(f"{path}/blocks")
    rows = list(zip(table.symbols.tolist(), table.frequencies.tolist()))
    spark.createDataFrame(rows, "symbol long, frequency long").coalesce(1).write.parquet(f"{path}/table")


def read_table(spark: SparkSession, path: str) -> FrequencyTable:
    rows = sorted((r.symbol, r.frequency) for r in spark.read.parquet(f"{path}/table").collect())
    return FrequencyTable(np.array([s for s, _ in rows], np.uint32), np.array([f for _, f in rows], np.uint64))


def block_starts(blocks: DataFrame) -> DataFrame:
    """Number of ids before each block, from the sums of the parts before its own."""
    sizes = blocks.groupBy("part").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"), F.sum("n_ids").alias("n"))
    # One row for each range of the write, however many documents it holds.
    parts = sizes.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy(F.col("first_id").asc_nulls_first(), "block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("within")).join(
        parts, "part").select("block", (F.col("before") + F.col("within")).alias("before"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: each document's id, its place in the stream, its length and its ids' checksum."""
    blocks = spark.read.parquet(f"{path}/blocks")
    shared = spark.sparkContext.broadcast(read_table(spark, path))

    def decode(batches):
        table = shared.value
        slots = table.slots()
        for batch in batches:
            for block, names, counts, payload in zip(*(batch.column(n) for n in range(4))):
                ids = decode_block(payload.as_py(), table, slots)
                sizes = counts.values.to_numpy()
                edges = np.concatenate(([0], np.cumsum(sizes)))
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), block.as_py())), names.values, pa.array(edges[:-1]), counts.values, pa.array(sums, pa.int64())],
                    ["block", "doc_id", "within", "n_tokens", "ids_crc32"])

    found = blocks.select("block", "doc_ids", "n_tokens", "payload").mapInArrow(
        decode, "block long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(block_starts(blocks.select("part", "first_id", "block", "n_ids")), "block").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
