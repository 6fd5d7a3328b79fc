"""SimHash near-duplicates: fingerprints of texts, joined with themselves in binary tries.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word shingles.  The
distinct fingerprints form a binary trie that is joined with itself: pairs of nodes are traversed together,
each differing bit on the way down is added up, and a pair goes no further once it has more differing bits
than allowed.

To spread the join, fingerprints are dealt by one of three parts of their bits: two that differ in two bits
agree in one part at least.  A group that is still large is dealt again by the bits it has not used, so that
any group ends up small without losing a pair.  Each task hands on a chain of links for each cluster that it
sees, never all pairs; the clusters are then joined by alternating star contractions.

A text without words has the fingerprint zero and links like any other.  A null text counts as empty.  Rows
are fingerprinted one by one, so repeated rows share a group; null ids join groups without naming them.  Which
row of a group stays is settled by row, not by id, so other texts without an id or under the same id stay too.
An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from facetline.llm import arrays
from facetline.session import stage_table

SHINGLE = 3
SEED = 42
MAX_BITS = 2
# A group of fingerprints above this size is dealt again by more of its bits.
GROUP_LIMIT = 50_000
HELD_PRINTS = 500_000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the hashes of the text's lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[n:] for n in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), np.uint64)
    totals = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        totals += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE, id_column: str = "doc_id", text_column: str = "text",
                 placed: bool = False) -> DataFrame:
    """Each document's id and fingerprint, the latter as a signed number; ``placed`` passes on the column ``row``."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"), *["row"] * placed)
    schema = StructType([StructField("doc_id", LongType()), StructField("print", LongType()), *texts.schema.fields[2:]])

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64)), *batch.columns[2:]],
                                              schema.names)
        return apply

    return arrays.map_texts(texts, start, schema)


def join_trie(prints: np.ndarray, group: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``prints`` that link all fingerprints of one group within ``max_bits`` of each other.

    ``prints`` ascend within each group.  A node of the trie is a range of them; the join starts from each
    group's root paired with itself.
    """
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    low, high = edges[:-1], edges[1:]
    pairs = np.stack((low, high, low, high, np.zeros(len(low), np.int64)))[:, high - low > 1]
    links = []
    for bit in range(63, -1, -1):
        if not pairs.shape[1]:
            break
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a, b, c, d, errors = pairs
        # Where each node's range turns from zeros to ones at this bit.
        ab, cd = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        own = a == c
        other = ~own
        down = [np.stack((a, ab, c, cd, errors)), np.stack((ab, b, cd, d, errors)), np.stack((a, ab, cd, d, errors + 1)),
                np.stack((ab, b, c, cd, errors + 1))[:, other]]
        pairs = np.concatenate(down, axis=1)
        a, b, c, d, errors = pairs
        alive = (b > a) & (d > c) & (errors <= max_bits) & ~((a == c) & (b - a == 1))
        pairs = pairs[:, alive]
        # Two single fingerprints are settled at once; below nodes that cannot exceed the budget all are linked.
        a, b, c, d, errors = pairs
        single = (b - a == 1) & (d - c == 1)
        if single.any():
            x, y = a[single], c[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            links.append((x[near], y[near]))
        within = ~single & (errors + bit <= max_bits)
        for first, size, to in ((a[within], (b - a)[within], a[within]), (c[within], (d - c)[within], a[within])):
            links.append((np.repeat(to, size), arrays.ragged(first, size)))
        pairs = pairs[:, ~single & ~within]
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    left, right = map(np.concatenate, zip(*links))
    return left[left != right], right[left != right]


def least_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least place that each of ``count`` places is linked to, over any number of links."""
    least = np.arange(count)
    while True:
        low = np.minimum(least[left], least[right])
        before = least.copy()
        np.minimum.at(least, least[left], low)
        np.minimum.at(least, least[right], low)
        least = least[least]
        if (least == before).all():
            return least


def split_mask(mask: int, parts: int) -> list[int]:
    """The bits that ``mask`` leaves free, in ``parts`` about equal parts, each joined to the mask."""
    free = [n for n in range(64) if not mask >> n & 1]
    return [mask | sum(1 << n for n in free[i * len(free) // parts:(i + 1) * len(free) // parts]) for i in range(parts)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def deal(prints: DataFrame, max_bits: int, limit: int) -> DataFrame:
    """Distinct fingerprints with the groups (``mask``, ``part``) in which they are compared."""
    masks, settled, left = [0], [], prints.withColumns({"mask": F.lit(0).cast("long"), "part": F.lit(0).cast("long")})
    while masks:
        finer = {m: [x for x in split_mask(m, max_bits + 1) if x != m] for m in masks}
        table = F.create_map(*[x for m, new in finer.items() for x in (F.lit(signed(m)), F.array(*(F.lit(signed(n)) for n in new)))])
        dealt = left.select("print", F.explode(table[F.col("mask")]).alias("mask"))
        dealt = dealt.withColumn("part", F.col("print").bitwiseAND(F.col("mask"))).distinct()
        crowded = stage_table(dealt.groupBy("mask", "part").count().where(F.col("count") > limit).select("mask", "part"), "crowded")
        masks = [m & (1 << 64) - 1 for m in (r.mask for r in crowded.select("mask").distinct().collect())]
        # A group whose free bits are few cannot hold more fingerprints than they allow.
        masks = [m for m in masks if 64 - m.bit_count() > max_bits + 1]
        if masks:
            settled.append(dealt.join(crowded, ["mask", "part"], "left_anti"))
            left = dealt.join(crowded, ["mask", "part"], "left_semi")
        else:
            settled.append(dealt)
    out = settled[0]
    for frame in settled[1:]:
        out = out.unionByName(frame)
    return out


def links(prints: DataFrame, max_bits: int = MAX_BITS, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other."""
    def run(batches):
        held: list[np.ndarray] = []

        def settle(columns: np.ndarray) -> pa.RecordBatch:
            mask, part, prints = columns
            prints = prints.view(np.uint64)
            new = np.ones(len(prints), bool)
            new[1:] = (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])
            group = np.cumsum(new)
            order = np.lexsort((prints, group))
            prints, group = prints[order], group[order]
            least = least_linked(len(prints), *join_trie(prints, group, max_bits))
            linked = np.flatnonzero(least != np.arange(len(least)))
            return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)), pa.array(prints[least[linked]].view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(n).to_numpy() for n in range(3)]))
            if sum(x.shape[1] for x in held) >= HELD_PRINTS:
                columns = np.concatenate(held, axis=1)
                cuts = np.flatnonzero((columns[0] != columns[0, -1]) | (columns[1] != columns[1, -1]))
                last = int(cuts[-1]) + 1 if len(cuts) else 0
                if last:
                    yield settle(columns[:, :last])
                held = [columns[:, last:]]
        if held:
            yield settle(np.concatenate(held, axis=1))

    dealt = deal(prints, max_bits, limit).select("mask", "part", "print")
    return dealt.repartition("mask", "part").sortWithinPartitions("mask", "part").mapInArrow(run, "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """``member`` and the least ``root`` of its component, for every end of a link.

    Each round links larger neighbours to the least one around (large star), then the smaller
    ones (small star), until every member hangs on its root.  Links are written after each round.
    """
    links = stage_table(links.where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").unionByName(
            low.select("a", F.col("low").alias("b"))).distinct()
        links = stage_table(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("member"), F.col("b").alias("root"))
        before = state


def with_roots(distinct: DataFrame, max_bits: int, limit: int) -> DataFrame:
    """Distinct fingerprints (``print``) with the least one that links lead to as ``root``."""
    roots = connect(links(distinct.select("print"), max_bits, limit))
    return distinct.join(roots, F.col("print") == F.col("member"), "left").select(*distinct.columns, F.coalesce("root", "print").alias("root"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text", limit: int = GROUP_LIMIT) -> DataFrame:
    """Each document's fingerprint in hexadecimal, and the least id of all documents that links lead to."""
    prints = stage_table(fingerprints(documents, shingle, id_column, text_column), "fingerprints")
    of_print = with_roots(prints.groupBy("print").agg(F.min("doc_id").alias("least")), max_bits, limit)
    of_root = of_print.groupBy("root").agg(F.min("least").alias("component_id"))
    named = of_print.join(of_root, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_column: str = "doc_id",
               text_column: str = "text", limit: int = GROUP_LIMIT, in_files: bool = False) -> DataFrame:
    """One row of each group with all its columns: that with the least id, or any if none has an id.

    Rows are told apart by a number.  With ``in_files``, for documents just read from files, their place there serves;
    other documents are written once, as a second run of their plan may number them differently.
    """
    if in_files:
        place = F.struct("_metadata.file_path", "_metadata.row_index")
        rows = documents.select(place.alias("row"), F.struct(*documents.columns).alias("document"))
    else:
        rows = stage_table(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    document = F.col("document")
    texts = rows.select("row", document[id_column].alias("doc_id"), document[text_column].alias("text"))
    prints = stage_table(fingerprints(texts, shingle, placed=True), "fingerprints")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    first = with_roots(prints.groupBy("print").agg(least), max_bits, limit).groupBy("root").agg(F.min("first").alias("first"))
    # Texts are dealt by row at every size: which rows stay is known for as many rows as there are texts.
    return rows.join(first.select("first.row").hint("shuffle_hash"), "row", "left_semi").select("document.*")
