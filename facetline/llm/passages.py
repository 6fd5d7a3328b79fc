"""Substring deduplication by seed and extend: passages of 50 words that an earlier document has.

Documents are joined on winnowed anchors, short runs of words that equal passages have in common.
From each anchor the match is extended word by word to the right and to the left, for all documents that
agree so far at once.  Where it spans 50 words they share the passage, and overlapping passages make up
one maximal repeat.  The document with the least id keeps it, the others lose its words.

A null or empty text loses nothing, and a document without an id is left alone.  An id stands for one
text: rows that repeat it are one document given again and lose what it loses.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetline.llm import arrays, seeds
from facetline.session import stage_table

WINDOW = 50
ANCHOR = 8
BETWEEN_WORDS = arrays.byte_table(arrays.WHITE)


def flat_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the number of words before each text."""
    offsets, data = arrays.text_bytes(column)
    starts, ends, bounds = arrays.find_words(data, offsets, BETWEEN_WORDS)
    return arrays.text_hashes(data, starts, ends), bounds


def word_symbols(column: pa.Array):
    """A column's words for ``seeds.find_stretches``."""
    words, bounds = flat_words(column)
    return (lambda a, b: words[a:b]), bounds


def find_anchors(words: np.ndarray, edges: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Where each piece has its anchor: of the runs that all its windows contain, the one with the least hash."""
    grams = seeds.gram_hashes(arrays.prefix_hashes(words), ANCHOR)
    width = WINDOW - ANCHOR + 2 - count
    offset = arrays.ragged(count - 1, width)
    places = arrays.ragged(edges[:-1] + count - 1, width)
    least = np.minimum.reduceat((grams[places] & ~seeds.PLACE) | offset.astype(np.uint64), np.cumsum(width) - width)
    return edges[:-1] + (least & seeds.PLACE).astype(np.int64)


def extended(words: np.ndarray, edges: np.ndarray, at: np.ndarray, alike: np.ndarray, steps: int, step: int) -> np.ndarray:
    """Extends the matches of ``alike`` pieces word by word from ``at`` on, to the right (``step`` 1) or the left (-1).

    Row n numbers the matches that still hold after n words; pieces that no other one agrees with any more have -1 and
    are not looked at again.  All pieces of a match advance together, so no pairs of documents are formed.
    """
    matches = np.full((steps + 1, len(at)), -1)
    matches[0] = alike
    live = np.flatnonzero(alike >= 0)
    for n in range(1, steps + 1):
        place = at[live] + (n - 1 if step > 0 else -n)
        inside = (place >= edges[live]) & (place < edges[live + 1])
        live, word = live[inside], words[place[inside]]
        if not len(live):
            break
        before = matches[n - 1, live]
        order = np.lexsort((word, before))
        live, word, before = live[order], word[order], before[order]
        new = np.ones(len(live), bool)
        new[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1])
        match = np.cumsum(new) - 1
        shared = (np.bincount(match) > 1)[match]
        live = live[shared]
        matches[n, live] = match[shared]
    return matches


def compare_extensions(data, edges, doc):
    """Windows that a document with a smaller id has around the same anchor, for ``seeds.compare_pieces``."""
    words, edges = data.view(np.uint64), edges // 8
    count = np.diff(edges) - WINDOW + 1
    anchor = find_anchors(words, edges, count)
    right = extended(words, edges, anchor, np.zeros(len(anchor), np.int64), WINDOW, 1)
    left = extended(words, edges, anchor, right[ANCHOR], WINDOW - ANCHOR, -1)
    # A window is shared by the pieces whose matches reach both of its ends.
    piece, start = np.repeat(np.arange(len(count)), count), arrays.ragged(np.zeros_like(count), count)
    before = anchor[piece] - edges[piece] - start
    ends = np.stack((right[WINDOW - before, piece], left[before, piece], before))
    reached = np.flatnonzero((ends >= 0).all(0))
    if not len(reached):
        return reached, reached
    reached = reached[np.lexsort(ends[:, reached])]
    ends = ends[:, reached]
    new = np.ones(len(reached), bool)
    new[1:] = (ends[:, 1:] != ends[:, :-1]).any(0)
    # Pieces ascend by document, so the first of a shared window has the smallest id.
    first = reached[new][np.cumsum(new) - 1]
    found = reached[doc[piece[reached]] > doc[piece[first]]]
    return piece[found], start[found]


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """Each document's words, those it loses, and the digest of the rest joined by spaces.

    ``with_text`` adds the remaining text itself.
    """
    documents = seeds.with_ids(documents, id_column, text_column)
    found = seeds.repeated_windows(documents, stage_table, word_symbols, flat_words, compare_extensions, WINDOW, ANCHOR, within=False)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text

    def cut(batches):
        for batch in batches:
            for part in arrays.slices(batch, 1):
                texts = [t.split() for t in part.column(1).to_pylist()]
                counts = np.fromiter(map(len, texts), np.int64, len(texts))
                bounds = np.concatenate(([0], np.cumsum(counts)))
                gone = seeds.repeated_symbols(part.column(2), bounds, WINDOW)
                removed = arrays.sums(gone, bounds)
                for row in np.flatnonzero(removed).tolist():
                    texts[row] = [w for w, x in zip(texts[row], gone[bounds[row]:bounds[row + 1]].tolist()) if not x]
                kept = [b" ".join(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.array(removed), pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()),
                     *[pa.array(kept, pa.binary()).cast(pa.string())] * with_text], [x.split()[0] for x in schema.split(", ")])

    joined = documents.join(found, "doc_id", "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(cut, schema).withColumn("doc_id", F.expr(f"nullif(doc_id, {seeds.NO_ID})"))
