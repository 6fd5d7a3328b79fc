"""Benchmark decontamination with a generalised suffix automaton of the test items.

Texts are compared as lower-cased words of letters and digits.  The automaton holds every
run of words of every item.  The words of a document stream through it, and the length of
the longest run that ends at each word is tracked: where it reaches the window of 13 words,
or a whole item shorter than that, the words of the window are hit.  A document is
contaminated if hits cover a twentieth of its words or more.

Items are a benchmark, far smaller than the corpus; they are still taken in parts of bounded
size, each with an automaton of its own, and a document's hits in all parts count together.

A null or empty text has no words and no hits, a null or empty item matches nothing, items
with one id count once, a null item id counts as an empty one.  Without items every document
is clean.  Rows are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from facetline.llm import arrays

WINDOW = 13
LEAST_SHARE = 20
# Bytes of items in one automaton.
PART_BYTES = 4_000_000

BETWEEN_WORDS = arrays.byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the normalised words of all texts, and the number of words before each text."""
    offsets, data = arrays.text_bytes(column)
    starts, ends, bounds = arrays.find_words(data, offsets, BETWEEN_WORDS)
    return arrays.text_hashes(LOWER[data], starts, ends), bounds


class SuffixAutomaton:
    """All runs of words of the items; reports windows and whole short items where they end."""

    def __init__(self, names: list[str], texts: list[bytes | None], window: int = WINDOW):
        self.window = window
        hashes, bounds = word_hashes(pa.array(texts, pa.binary()))
        self.vocabulary = np.unique(hashes)
        self.near = np.zeros(1 << 20, bool)
        self.near[self.vocabulary >> np.uint64(44)] = True
        words = np.searchsorted(self.vocabulary, hashes).tolist()
        items = [words[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.shortest = min((min(window, len(x)) for x in items if x), default=window)
        self._label(names, items)

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the run that ends in state ``last``; returns the longer run's state."""
        link, length, step = self.link, self.length, self.next
        at = last
        if word in step[last]:
            target = step[last][word]
            if length[target] == length[last] + 1:
                return target
            return self._split(last, word, target)
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            target = step[at][word]
            link[new] = target if length[target] == length[at] + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        link, length, step = self.link, self.length, self.next
        copy = len(step)
        step.append(dict(step[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = copy
        while at >= 0 and step[at].get(word) == target:
            step[at][word] = copy
            at = link[at]
        return copy

    def _label(self, names: list[str], items: list[list[int]]) -> None:
        count, window, link, length = len(self.next), self.window, self.link, self.length
        by_length = sorted(range(1, count), key=length.__getitem__)
        # The state that holds the last `window` words of a state's runs.
        self.full = [-1] * count
        for state in by_length:
            if length[state] >= window:
                self.full[state] = state if length[link[state]] < window else self.full[link[state]]
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for name, item in zip(names, items):
            state = 0
            for at, word in enumerate(item, 1):
                state = self.next[state][word]
                if at >= window:
                    self.items.setdefault(self.full[state], set()).add(name)
            if 0 < len(item) < window:
                self.short.setdefault(state, (len(item), set()))[1].add(name)
        # The nearest state, from a state along its links, in which a short item ends.
        self.ends = [-1] * count
        for state in by_length:
            self.ends[state] = state if state in self.short else self.ends[link[state]]

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[set[str]]]:
        """Which words are hit, and for each text the items found in it."""
        hit, found = np.zeros(len(hashes), bool), [set() for _ in bounds[1:]]
        maybe = np.flatnonzero(self.near[hashes >> np.uint64(44)])
        if not len(self.vocabulary) or not len(maybe):
            return hit, found
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes[maybe]
        maybe, place = maybe[known], place[known]
        if not len(maybe):
            return hit, found
        # Only unbroken runs of known words, long enough for the shortest window, can match.
        text = np.searchsorted(bounds, maybe, "right") - 1
        cut = np.flatnonzero((np.diff(maybe) != 1) | (np.diff(text) != 0)) + 1
        first, last = np.concatenate(([0], cut)), np.concatenate((cut, [len(maybe)]))
        enough = last - first >= self.shortest
        for a, b in zip(first[enough].tolist(), last[enough].tolist()):
            self._stream(place[a:b].tolist(), int(maybe[a]), hit, found[text[a]])
        return hit, found

    def _stream(self, words: list[int], start: int, hit: np.ndarray, found: set[str]) -> None:
        step, link, length, full, ends, window = self.next, self.link, self.length, self.full, self.ends, self.window
        state = matched = 0
        for at, word in enumerate(words, start + 1):
            while word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state][word]
            matched += 1
            if matched >= window:
                hit[at - window:at] = True
                found |= self.items[full[state]]
            short = ends[state]
            while short >= 0:
                size, names = self.short[short]
                if size <= matched:
                    hit[at - size:at] = True
                    found |= names
                short = ends[link[short]]


BUILT: dict[str, SuffixAutomaton] = {}


def item_parts(items: DataFrame, id_column: str, text_column: str, part_bytes: int = PART_BYTES) -> list:
    """The items as broadcast lists of at most about ``part_bytes`` each, and a key for each list."""
    items = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("name"),
                         F.col(text_column).cast("binary").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    wanted, context = max(1, math.ceil(total / part_bytes)), items.sparkSession.sparkContext
    parts = []
    for n in range(wanted):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(wanted)) == n).collect()
        parts.append((uuid.uuid4().hex, context.broadcast(([r.name for r in rows], [bytes(r.text) for r in rows]))))
    return parts


def automaton(key: str, items) -> SuffixAutomaton:
    """The part's automaton, built once in each Python process."""
    if key not in BUILT:
        BUILT.clear()
        BUILT[key] = SuffixAutomaton(*items.value)
    return BUILT[key]


def verdicts(hit: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, hit words and whether it is contaminated, for each text."""
    n_words, n_hit = np.diff(bounds), arrays.sums(hit, bounds)
    return n_words, n_hit, (n_hit > 0) & (LEAST_SHARE * n_hit >= n_words)


def search_parts(documents: DataFrame, text: int, parts: list, finish, schema) -> DataFrame:
    """Search all parts, one after another, and end with ``finish(batch, hit, bounds, found)``.

    Between parts a document carries its hit words and found items in two more columns, named unlike its own.
    """
    width, taken = len(documents.columns), {c.lower() for c in documents.columns}
    hits, items_found = (next(n for n in (name + "_" * k for k in count()) if n not in taken) for name in ("hit", "found"))
    more = StructType([*documents.schema.fields, StructField(hits, ArrayType(LongType())), StructField(items_found, ArrayType(StringType()))])
    for n, (key, items) in enumerate(parts):
        last = n == len(parts) - 1

        def start(key=key, items=items, n=n, last=last):
            known = automaton(key, items)

            def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
                hashes, bounds = word_hashes(batch.column(text))
                hit, found = known.search(hashes, bounds)
                if n:
                    earlier = batch.column(width)
                    rows = np.repeat(np.arange(len(batch)), np.diff(earlier.offsets.to_numpy()))
                    hit[earlier.flatten().to_numpy() + bounds[rows]] = True
                    found = [a | set(b) for a, b in zip(found, batch.column(width + 1).to_pylist())]
                own = pa.RecordBatch.from_arrays(batch.columns[:width], batch.schema.names[:width])
                if last:
                    return finish(own, hit, bounds, found)
                at = np.flatnonzero(hit)
                places = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds), pa.int32()),
                                                  pa.array(at - bounds[np.searchsorted(bounds, at, "right") - 1], pa.int64()))
                names = pa.array([sorted(x) for x in found], pa.list_(pa.string()))
                return pa.RecordBatch.from_arrays([*own.columns, places, names], [*own.schema.names, hits, items_found])
            return apply

        documents = arrays.map_texts(documents, start, schema if last else more, text)
    return documents


def contamination_report(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_id: str = "item_id", item_text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: its words, hit words, found items with their digest, and the verdict."""
    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"

    def finish(batch, hit, bounds, found):
        digests = [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in found]
        n_words, n_hit, bad = verdicts(hit, bounds)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, (n_words, n_hit)), pa.array([len(x) for x in found], pa.int64()),
             pa.array(digests, pa.string()), pa.array(bad)], [x.split()[0] for x in schema.split(", ")])

    parts = item_parts(items, item_id, item_text, part_bytes)
    return search_parts(arrays.id_and_text(documents, id_column, text_column), 1, parts, finish, schema)


def drop_contaminated(documents: DataFrame, items: DataFrame, text_column: str = "text",
                      item_id: str = "item_id", item_text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    def finish(batch, hit, bounds, found):
        return batch.filter(pa.array(~verdicts(hit, bounds)[2]))

    return search_parts(documents, documents.columns.index(text_column), item_parts(items, item_id, item_text, part_bytes),
                        finish, documents.schema)


def cut_hits(documents: DataFrame, items: DataFrame, text_column: str = "text",
             item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """All documents; the contaminated ones without the stretches of text that their hit words span."""
    at = documents.columns.index(text_column)

    def finish(batch, hit, bounds, found):
        bad = verdicts(hit, bounds)[2]
        offsets, data = arrays.text_bytes(batch.column(at))
        starts, ends, _ = arrays.find_words(data, offsets, BETWEEN_WORDS)
        texts = batch.column(at).to_pylist()
        for row in np.flatnonzero(bad).tolist():
            a, b = bounds[row], bounds[row + 1]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
            out, done = [], offsets[row]
            for first, last in edges.reshape(-1, 2):
                out.append(data[done:starts[a + first]].tobytes())
                done = ends[a + last - 1]
            texts[row] = b"".join([*out, data[done:offsets[row + 1]].tobytes()]).decode()
        columns = list(batch.columns)
        columns[at] = pa.array(texts, batch.schema.field(at).type)
        return pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return search_parts(documents, at, item_parts(items, item_id, item_text), finish, documents.schema)
