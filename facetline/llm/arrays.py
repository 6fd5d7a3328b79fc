"""Numpy views of Arrow text columns: bytes, words, hashes and repeated keys.

Words and lines of a whole batch are handled at once, without a Python object
for each of them.  Hashes have 64 bits; equal hashes are taken for equal texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2_000_000
HASH_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WHITE = b" \t\n\r\x0b\x0c"


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One contiguous array, whatever chunks the column came in."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], column.type)
    return column


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows, from 0) and bytes of a text column; null counts as empty."""
    column = pc.fill_null(as_array(column).cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + length`` of every row, one row after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    out = np.repeat(starts - (ends - lengths), lengths)
    out += np.arange(total)
    return out


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring offsets."""
    total = np.concatenate((np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def byte_table(characters: bytes) -> np.ndarray:
    """True at the value of each given byte."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that every bit depends on every bit (splitmix64's finish)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
POWERS: dict[str, np.ndarray] = {}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    if len(POWERS.get("up", ())) < count:
        size = max(count, HASH_BYTES + 1)
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            POWERS[name] = np.multiply.accumulate(steps)
    return POWERS["up"][:count], POWERS["down"][:count]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rolling hash of each span, the same wherever the span stands."""
    return mixed((prefixes[ends] - prefixes[starts]) * powers(len(prefixes))[1][starts] + (ends - starts).astype(np.uint64))


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans ascend.  Works through about a megabyte at a time."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + HASH_BYTES, "right")))
        prefixes = prefix_hashes(BYTE_VALUES[data[first:ends[to - 1]]])
        out[at:to] = span_hashes(prefixes, starts[at:to] - first, ends[at:to] - first)
        at = to
    return out


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text: runs of bytes outside the table ``between``.

    Returns their starts, their ends and, for every text, the number of words before it (one more than texts).
    """
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = inside & edge[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & edge[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, ordered by key and then position; and which of them are a key's first."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, bool)
    bits = max(1, int(2 * len(keys)).bit_length())
    slots = (keys >> np.uint64(64 - bits)).astype(np.int64)
    shared = np.flatnonzero((np.bincount(slots, minlength=1 << bits) > 1)[slots])
    shared = shared[np.argsort(keys[shared], kind="stable")]
    ordered = keys[shared]
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    last = np.ones(len(ordered), bool)
    last[:-1] = first[1:]
    many = ~(first & last)
    return shared[many], first[many]


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie in a window of ``length`` beginning at one of ``starts``."""
    steps = np.zeros(count + length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps)[:count] > 0


def slices(batch: pa.RecordBatch, text: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``limit`` bytes together, one text at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def map_texts(frame: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
              text: int = 1, limit: int = BLOCK_BYTES) -> DataFrame:
    """Apply a function to slices of each partition; ``start`` makes it anew in each task."""

    def run(batches):
        apply = start()
        for batch in batches:
            for part in slices(batch, text, limit):
                yield apply(part)

    return frame.mapInArrow(run, schema)


def id_and_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Just a document's id and its text as bytes."""
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))


def thinned(frame: DataFrame, key: Column, wanted: int) -> DataFrame:
    """About four times as many rows as ``wanted``, chosen by their key's hash, so that a top-k of them stays small."""
    scale = 1 << 40
    share = min(1.0, 4 * wanted / max(1, frame.count()))
    return frame.where(F.pmod(key, F.lit(scale)) < int(share * scale))
