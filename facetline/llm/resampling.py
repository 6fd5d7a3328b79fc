"""Importance resampling: draw the documents that look most like a target collection.

A document's features are its lower-cased words and pairs of neighbouring words, counted in buckets by their
CRC-32.  Each bucket gains by how much more frequent it is in the target than in the documents; a document's
weight is the mean gain of its features.  A draw without replacement, in proportion to the exponentiated
weights, takes the documents with the highest sum of weight and Gumbel noise, which a hash of the id gives.

The checksums of all features of a block of texts are computed at once.  CRC-32 is linear: the checksum of a
span is the XOR of one contribution for each byte, which depends on the byte and its distance from the span's
end, and of a constant for the length.  Contributions come from a table; spans longer than the table are taken
in blocks that are folded pairwise, each time shifting the left one by the length of the right.

A null or empty text has no features and weight 0.  Documents below the least number of words are never drawn,
but count in the statistics, as do repeated rows.  Ties go to the smaller id; a null id hashes like an empty one
and comes last.  Texts may have any length.  An empty table gives no rows, and an empty target has no counts.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetline.llm import arrays
from facetline.llm.contamination import BETWEEN_WORDS, LOWER
from facetline.operators.ranking import global_index
from facetline.session import stage_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Bytes of a span whose contributions come straight from the table.
REACH = 64


def shift(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Checksum parts followed by as many zero bytes as ``tables`` stand for."""
    out = tables[0][values & 0xFF]
    for n in range(1, 4):
        out ^= tables[n][values >> np.uint32(8 * n) & 0xFF]
    return out


@lru_cache
def contributions() -> np.ndarray:
    """What each byte adds to a span's checksum, by its distance from the span's end."""
    table = np.empty((REACH, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for n in range(1, REACH):
        table[n] = table[0][table[n - 1] & 0xFF] ^ (table[n - 1] >> np.uint32(8))
    return table


@lru_cache
def shift_tables(doublings: int) -> np.ndarray:
    """Tables for ``shift`` by the table's reach, doubled as often as given."""
    if not doublings:
        return contributions()[[REACH - 1, REACH - 2, REACH - 3, REACH - 4]]
    half = shift_tables(doublings - 1)
    return np.stack([shift(t, half) for t in half])


@lru_cache(1 << 16)
def length_constant(length: int) -> int:
    """The checksum of that many zero bytes."""
    return zlib.crc32(bytes(length))


SHORT_CONSTANTS = np.array([length_constant(n) for n in range(REACH + 1)], np.uint32)


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; spans may overlap, none is empty."""
    lengths = ends - starts
    if not len(lengths):
        return np.empty(0, np.uint32)
    # A long span's first block may be short: zero bytes before a span would add nothing.
    blocks = -(-lengths // REACH)
    span = np.repeat(np.arange(len(starts)), blocks)
    after = np.repeat(np.cumsum(blocks), blocks) - np.arange(len(span)) - 1
    block_ends = ends[span] - after * REACH
    block_lengths = np.minimum(REACH, block_ends - starts[span])
    firsts = np.cumsum(block_lengths) - block_lengths
    distance = np.repeat(firsts + block_lengths - 1, block_lengths) - np.arange(firsts[-1] + block_lengths[-1])
    places = np.repeat(block_ends - 1, block_lengths) - distance
    out = np.bitwise_xor.reduceat(contributions().ravel()[distance * 256 + data[places]], firsts)
    doublings = 0
    while len(out) > len(starts):
        odd = after & 1 == 1
        out[odd] = shift(out[odd], shift_tables(doublings))
        after = after >> 1
        new = np.concatenate(([True], (span[1:] != span[:-1]) | (after[1:] != after[:-1])))
        out, span, after, doublings = np.bitwise_xor.reduceat(out, np.flatnonzero(new)), span[new], after[new], doublings + 1
    constants = SHORT_CONSTANTS[np.minimum(lengths, REACH)]
    for n in np.flatnonzero(lengths > REACH).tolist():
        constants[n] = length_constant(int(lengths[n]))
    return out ^ constants


def feature_buckets(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, and the numbers of words and of features of each text."""
    offsets, data = arrays.text_bytes(column)
    starts, ends, bounds = arrays.find_words(data, offsets, BETWEEN_WORDS)
    lengths = ends - starts
    # All words in a row with one space between them: a pair of neighbours is one span.
    spaced = np.concatenate(([0], np.cumsum(lengths + 1)))
    words = np.full(spaced[-1], 32, np.uint8)
    words[arrays.ragged(spaced[:-1], lengths)] = LOWER[data[arrays.ragged(starts, lengths)]]
    first, last = spaced[:-1], spaced[1:] - 1
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    paired = np.flatnonzero(text[1:] == text[:-1])
    sums = span_checksums(words, np.concatenate((first, first[paired])), np.concatenate((last, last[paired + 1])))
    return sums % buckets, np.concatenate((text, text[paired])), n_words, n_words + np.maximum(n_words - 1, 0)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket; each task adds up its own texts first."""
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in arrays.slices(batch, 0):
                counts += np.bincount(feature_buckets(part.column(0), buckets)[0], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = texts.select(F.col(text_column).cast("binary")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the smoothed log ratio of a bucket's share in the target to its share in the documents."""
    all_documents, all_target, buckets = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's numbers of words and features, and the floored mean gain of its features."""
    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            bucket, text, n_words, n_features = feature_buckets(batch.column(1), len(gains))
            total = np.zeros(len(batch), np.int64)
            np.add.at(total, text, gains[bucket])
            return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                                              ["doc_id", "n_words", "n_features", "weight"])
        return apply

    return arrays.map_texts(arrays.id_and_text(documents, id_column, text_column), start, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS,
             seed: int = SEED, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text") -> DataFrame:
    """Every document with its weight and score, and its rank among those drawn; the others have none."""
    gains = bucket_gains(bucket_counts(documents, text_column, buckets), bucket_counts(target, target_column, buckets))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(lot, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weigh(documents, gains, id_column, text_column).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = stage_table(scored.withColumn("short", F.col("n_words") < least_words), "scored-documents")
    drawn = scored.where("not short").count() * percent // 100
    # Documents that are too short come after all others, so that ranks among the others have no gaps.
    ranked = global_index(scored, [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
