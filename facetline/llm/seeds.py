"""Finding equal windows of a corpus through winnowed seeds.

A window is a fixed number of neighbouring symbols (bytes or words).  Its seed is the short
n-gram in it with the least hash, so equal windows have equal seeds at equal places, and
neighbouring windows mostly share theirs.  A *stretch* is a run of windows with one seed;
stretches, about one for every thirty symbols, are all that is shuffled:

1. ``stretches``: every document's stretches, with hashes of their seed and of their content.
   Of equal stretches in one task only the earliest goes on; the others are repeats for certain.
2. ``sift``: equal stretches meet at their seed.  Again all but the earliest are repeats.
   Where different stretches share a seed, some of their windows may still be equal: they are *open*.
3. ``open_pieces``: the symbols of open stretches are fetched from their documents and meet at
   their seed, where the operator compares them window by window.  Where a seed has very many open
   stretches, each of their windows goes its own way instead, as a hash without its symbols, and
   equal ones meet there.  What is sent grows with the number of stretches, not with its square.

No task gets more than one row for each block of input and different stretch at a seed, so a text
copied to a third of all documents burdens nobody.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetline.llm import arrays

PLACE_BITS = 21
PLACE = np.uint64((1 << PLACE_BITS) - 1)
CHUNK = 1 << 20
HELD_STRETCHES = 1_000_000
# Open stretches of one seed that are compared together.
OPEN_LIMIT = 50_000
NO_ID = -(1 << 63)

# What a row says: the windows are repeats; the stretch is to be compared.
REPEAT, OPEN = 0, 1
ROWS = "kind byte, doc_id long, start long, count long, seed long, content long"
NAMES = [x.split()[0] for x in ROWS.split(", ")]
TYPES = (pa.int8(), *[pa.int64()] * 5)


def with_ids(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id and text as bytes; the least number stands for a null id, and no repeats are sought there."""
    return documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                            F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))


def gram_hashes(prefixes: np.ndarray, seed: int) -> np.ndarray:
    """Hash of every run of ``seed`` symbols, by whose order seeds are chosen."""
    grams = (prefixes[seed:] - prefixes[:-seed]) * arrays.powers(len(prefixes))[1][:len(prefixes) - seed]
    grams ^= grams >> np.uint64(32)
    grams *= arrays.BASE
    return grams


def find_stretches(values: Callable[[int, int], np.ndarray], bounds: np.ndarray, window: int, seed: int):
    """Text, start, number of windows, seed hash and content hash of every stretch.

    ``values(a, b)`` are the hashes of symbols a to b; ``bounds`` holds the symbols before each text.
    """
    total, found = int(bounds[-1]), []
    for at in range(0, max(0, total - window + 1), CHUNK):
        symbols = values(at, min(total, at + CHUNK + window - 1))
        if len(symbols) < window:
            break
        prefixes = arrays.prefix_hashes(symbols)
        grams = gram_hashes(prefixes, seed)
        # The least n-gram of each window, the leftmost of equal ones.
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, span = window - seed + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & PLACE).astype(np.int64)
        starts = np.arange(at, at + len(place))
        text = np.searchsorted(bounds, [at, at + len(place)], "right") - 1
        near = bounds[max(text[0], 0):text[1] + 2]
        ends = np.repeat(near[1:], np.diff(np.clip(near, at, at + len(place))))
        whole = starts + window <= ends
        edge = np.ones(len(place) + 1, bool)
        edge[1:-1] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1]) | (ends[1:] != ends[:-1])
        cuts = np.flatnonzero(edge)
        first, count = cuts[:-1], np.diff(cuts)
        first, count = first[whole[first]], count[whole[first]]
        anchor = place[first]
        content = arrays.span_hashes(prefixes, first, first + count + window - 1)
        found.append((first + at, count, grams[anchor], arrays.mixed(content + (anchor - first).astype(np.uint64))))
    if not found:
        return [np.empty(0, np.int64)] * 5
    first, count, seeds, content = map(np.concatenate, zip(*found))
    text = np.searchsorted(bounds, first, "right") - 1
    return text, first - bounds[text], count, seeds.view(np.int64), content.view(np.int64)


def merged(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of windows of one document, joined; ordered by document and start."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + count)[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return doc[first], start[first], end[last] - start[first]


def repeat_rows(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Rows that say these windows are repeats; their seeds only spread them over tasks."""
    doc, start, count = merged(doc, start, count)
    spread = arrays.mixed(doc.astype(np.uint64) + start.astype(np.uint64)).view(np.int64)
    return rows(np.zeros(len(doc), np.int8), doc, start, count, spread, np.zeros(len(doc), np.int64))


def rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], NAMES)


def sure_repeats(new: np.ndarray, doc: np.ndarray, start: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of equal stretches, ordered by document and start: which repeat the first, and which are the first's own row again.

    ``new`` marks the first of each content.  ``within``: repeats in the same document count too.
    """
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    other, same = doc != doc[first], (doc == doc[first]) & (start == start[first])
    return (~same if within else other), same & ~new


def earliest(held: list[tuple], within: bool) -> Iterator[pa.RecordBatch]:
    """Empties ``held`` (document, start, count, seed, content): repeats for certain, then what goes on to other tasks."""
    doc, start, count, seeds, content = map(np.concatenate, zip(*held))
    held.clear()
    order = np.lexsort((start, doc, content))
    doc, start, count, seeds, content = (x[order] for x in (doc, start, count, seeds, content))
    new = np.ones(len(doc), bool)
    new[1:] = content[1:] != content[:-1]
    repeat, again = sure_repeats(new, doc, start, within)
    if repeat.any():
        yield repeat_rows(doc[repeat], start[repeat], count[repeat])
    left = ~repeat & ~again
    yield rows(np.ones(left.sum(), np.int8), doc[left], start[left], count[left], seeds[left], content[left])


def stretches(documents: DataFrame, symbols: Callable, window: int, seed: int, within: bool) -> DataFrame:
    """Step 1.  ``symbols(column)`` gives the hashes of a column's symbols, as ``find_stretches`` takes them."""
    def run(batches):
        held: list[tuple] = []

        for batch in batches:
            for part in arrays.slices(batch, 1):
                text, *found = find_stretches(*symbols(part.column(1)), window, seed)
                held.append((part.column(0).to_numpy()[text], *found))
                if sum(len(x[0]) for x in held) >= HELD_STRETCHES:
                    yield from earliest(held, within)
        if held:
            yield from earliest(held, within)

    return documents.mapInArrow(run, ROWS)


def sift(found: DataFrame, within: bool) -> DataFrame:
    """Step 2: the repeats and the open stretches, a stream of rows ordered by seed and content."""
    def run(batches):
        carried, done, several_before = None, np.zeros(0, bool), False
        for batch in batches:
            columns = [batch.column(n).to_numpy() for n in range(6)]
            settled = columns[0] == REPEAT
            if settled.any():
                yield rows(*(c[settled] for c in columns))
                columns = [c[~settled] for c in columns]
            if not len(columns[0]):
                continue
            done = np.concatenate((done, np.zeros(len(columns[0]), bool)))
            if carried is not None:
                columns = [np.concatenate(x) for x in zip(carried, columns)]
            _, doc, start, count, seeds, content = columns
            new_seed = np.ones(len(doc), bool)
            new_seed[1:] = seeds[1:] != seeds[:-1]
            new = new_seed.copy()
            new[1:] |= content[1:] != content[:-1]
            group = np.cumsum(new_seed) - 1
            several = np.bincount(group, new) > 1
            several[0] |= several_before
            repeat, again = sure_repeats(new, doc, start, within)
            if repeat.any():
                yield repeat_rows(doc[repeat], start[repeat], count[repeat])
            left = ~repeat & ~again & ~done
            ready = left & several[group]
            if ready.any():
                yield rows(*(c[ready] for c in columns))
            # The next batch may go on with the last seed: keep what it is compared with.
            several_before = bool(several[-1]) if len(several) else False
            keep = np.array([np.flatnonzero(new)[-1]]) if several_before else np.flatnonzero(left & (group == group[-1]))
            if not several_before and not len(keep):
                keep = np.array([np.flatnonzero(new)[-1]])
            carried, done = [c[keep] for c in columns], np.full(len(keep), several_before)

    placed = found.repartition("seed").sortWithinPartitions("seed", "content", "doc_id", "start")
    return placed.mapInArrow(run, ROWS)


def open_pieces(documents: DataFrame, sifted: DataFrame, flat: Callable, window: int, within: bool) -> DataFrame:
    """Step 3: the symbols of every open stretch, at the task that compares its seed's stretches.

    ``flat(column)`` gives all symbols of a column as one array and the number of symbols before each text.
    Windows of crowded seeds come without symbols, at the task of their hash; of equal ones in one task only the
    earliest goes on, and the others are repeats.
    """
    asked = sifted.where(F.col("kind") == OPEN).select("doc_id", "start", "count", "seed")
    crowded = asked.groupBy("seed").count().where(F.col("count") > OPEN_LIMIT).select("seed", F.lit(True).alias("crowded"))
    asked = asked.join(crowded, "seed", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count", "seed", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("asked"))

    def cut(batches):
        held: list[tuple] = []

        def alone() -> Iterator[pa.RecordBatch]:
            for found in earliest(held, within):
                kind, doc, start, count, seeds, _ = found.columns
                yield pa.RecordBatch.from_arrays([kind, seeds, doc, start, count, pa.nulls(len(found), pa.binary())], names)

        for batch in batches:
            for part in arrays.slices(batch, 1):
                symbols, bounds = flat(part.column(1))
                lists = part.column(2)
                row = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                start, count, seeds, crowded = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                fits = bounds[row] + start + count + window - 1 <= bounds[row + 1]
                doc = part.column(0).to_numpy()[row]
                for some in (fits & ~crowded, fits & crowded):
                    if not some.any():
                        continue
                    first, length = (bounds[row] + start)[some], (count + window - 1)[some]
                    data = symbols[arrays.ragged(first, length)]
                    edges = np.concatenate(([0], np.cumsum(length)))
                    if crowded[some][0]:
                        places = arrays.ragged(edges[:-1], count[some])
                        prefixes = arrays.prefix_hashes(arrays.BYTE_VALUES[data] if data.itemsize == 1 else data)
                        keys = arrays.span_hashes(prefixes, places, places + window).view(np.int64)
                        held.append((np.repeat(doc[some], count[some]), arrays.ragged(start[some], count[some]), np.ones(len(keys), np.int64), keys, keys))
                        continue
                    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(first), [
                        None, pa.py_buffer((edges * symbols.itemsize).astype(np.int32)), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(first), np.int8)), *map(pa.array, (
                        seeds[some], doc[some], start[some], count[some])), pieces], names)
                if sum(len(x[0]) for x in held) >= HELD_STRETCHES:
                    yield from alone()
        if held:
            yield from alone()

    schema = "kind byte, seed long, doc_id long, start long, count long, piece binary"
    names = [x.split()[0] for x in schema.split(", ")]
    pieces = documents.join(asked, "doc_id", "left").where("asked is not null").select("doc_id", "text", "asked").mapInArrow(cut, schema)
    return pieces.repartition("seed").sortWithinPartitions("seed")


def compare_pieces(pieces: DataFrame, compare: Callable, within: bool, limit: int = 4_000_000) -> DataFrame:
    """Windows of open stretches that are repeats, as (doc_id, start, count).

    ``compare(data, edges, doc)`` gets whole seeds, their pieces ordered by document and start, and returns the
    piece and the place in it of each repeated window.
    """
    def run(batches):
        held: list[pa.RecordBatch] = []
        size = 0

        def found(*columns: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, merged(*columns))), ["doc_id", "start", "count"])

        def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
            kind, seeds, doc, start, count = (table.column(n).to_numpy() for n in range(5))
            if (kind == REPEAT).any():
                yield found(*(x[kind == REPEAT] for x in (doc, start, count)))
            alone = table.column("piece").is_null().to_numpy()
            order = np.flatnonzero(alone & (kind == OPEN))
            if len(order):
                order = order[np.lexsort((start[order], doc[order], seeds[order]))]
                new = np.ones(len(order), bool)
                new[1:] = seeds[order[1:]] != seeds[order[:-1]]
                repeat = order[sure_repeats(new, doc[order], start[order], within)[0]]
                yield found(doc[repeat], start[repeat], count[repeat])
            order = np.flatnonzero(~alone)
            if not len(order):
                return
            order = order[np.lexsort((start[order], doc[order]))]
            # A document given twice is no repeat of itself.
            keys = np.stack([seeds, doc, start])[:, order]
            fresh = np.ones(len(order), bool)
            fresh[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
            order = order[fresh]
            edges, data = arrays.text_bytes(table.column("piece").take(pa.array(order)))
            doc, start = doc[order], start[order]
            piece, at = compare(data, edges, doc)
            yield found(doc[piece], start[piece] + at, np.ones(len(at), np.int64))

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > limit:
                table = pa.Table.from_batches(held)
                seeds = table.column("seed").to_numpy()
                last = int(np.flatnonzero(seeds != seeds[-1])[-1]) + 1 if seeds[0] != seeds[-1] else 0
                if last:
                    yield from settle(table.slice(0, last))
                held = table.slice(last).to_batches()
                size = sum(x.nbytes for x in held)
        if held:
            yield from settle(pa.Table.from_batches(held))

    return pieces.mapInArrow(run, "doc_id long, start long, count long")


def repeated_windows(documents: DataFrame, stage: Callable, symbols: Callable, flat: Callable, compare: Callable,
                     window: int, seed: int, within: bool) -> DataFrame:
    """All repeated windows of the documents, as one list of (start, count) for each document that has any.

    ``stage(frame, name)`` stores what several later steps read.
    """
    named = documents.where(F.col("doc_id") != NO_ID)
    sifted = stage(sift(stretches(named, symbols, window, seed, within), within), "stretches")
    compared = compare_pieces(open_pieces(documents, sifted, flat, window, within), compare, within)
    repeats = sifted.where(F.col("kind") == REPEAT).select("doc_id", "start", "count").unionByName(compared)
    return repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))


def repeated_symbols(lists: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which symbols of all texts lie in a repeated window, from a column of ``repeats``."""
    lists = arrays.as_array(lists)
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    start, count = (x.to_numpy() for x in lists.flatten().flatten()) if len(row) else (np.empty(0, np.int64),) * 2
    steps = np.zeros(int(bounds[-1]) + 1, np.int32)
    np.add.at(steps, np.minimum(bounds[row] + start, bounds[row + 1]), 1)
    np.add.at(steps, np.minimum(bounds[row] + start + count + window - 1, bounds[row + 1]), -1)
    return np.cumsum(steps)[:-1] > 0
