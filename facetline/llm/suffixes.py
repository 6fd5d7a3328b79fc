"""Suffix-array deduplication: bytes inside strings of 100 bytes that the corpus has already had.

Texts are compared as bytes.  ``seeds`` brings the places that may hold equal strings together;
there the suffixes that begin at them are put in order by deep-shallow sorting.  The shallow part
is a multikey quicksort whose keys are eight bytes each; where suffixes still tie, blind tries finish
the order: a node compares its suffixes with one of them and sends each, by the first place and byte at
which it differs, to a child.  Suffixes equal over 100 bytes end at one leaf; the earliest of
them stays and the others are repeats.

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

WINDOW = 100
SEED = 32
SHALLOW = 16


def byte_symbols(column: pa.Array):
    """A column's bytes for ``seeds.find_stretches``."""
    offsets, data = arrays.text_bytes(column)
    return (lambda a, b: arrays.BYTE_VALUES[data[a:b]]), offsets


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = arrays.text_bytes(column)
    return data, offsets


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one big-endian number, so that numbers order as bytes do."""
    out = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        out = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out[:len(data)]


def ties(ordered: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return new


def only_tied(order: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their group with others, and each one's group."""
    group = np.cumsum(new) - 1
    many = (np.bincount(group) > 1)[group] if len(group) else new
    return order[many], np.cumsum(new[many]) - 1


def repeated_suffixes(data: np.ndarray, places: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Of the suffixes at ``places`` (ascending), those whose first ``depth`` bytes an earlier one has too."""
    words = eight_bytes(data)
    order, group = places, np.zeros(len(places), np.int64)
    for at in range(0, SHALLOW, 8):
        keys = words[order + at]
        moved = np.lexsort((keys, group)) if at else np.argsort(keys, kind="stable")
        order, keys, group = order[moved], keys[moved], group[moved]
        order, group = only_tied(order, ties(keys) | ties(group))
    found = []
    while len(order):
        # The node's first suffix, the earliest, stands for it.
        first = order[ties(group)][group]
        differs = np.full(len(order), depth)
        branch = np.zeros(len(order), np.int64)
        open_rows = np.flatnonzero(order != first)
        for at in range(SHALLOW, depth, 8):
            here, there = words[order[open_rows] + at], words[first[open_rows] + at]
            apart = here ^ there
            if depth - at < 8:
                apart &= ~np.uint64((1 << 8 * (8 - depth + at)) - 1)
            split = np.flatnonzero(apart)
            if len(split):
                # Place and value of the first byte that differs.
                away = at + sum((apart[split] < np.uint64(1 << 8 * n)).astype(np.int64) for n in range(1, 8))
                differs[open_rows[split]] = away
                branch[open_rows[split]] = data[order[open_rows[split]] + away]
                open_rows = np.delete(open_rows, split)
            if not len(open_rows):
                break
        found.append(order[open_rows])
        left = np.flatnonzero(differs < depth)
        order, child = order[left], (group[left] * depth + differs[left]) * 256 + branch[left]
        moved = np.argsort(child, kind="stable")
        order, group = only_tied(order[moved], ties(child[moved]))
    return np.concatenate(found) if found else places[:0]


def compare_suffixes(data, edges, doc):
    """Windows of the pieces that repeat an earlier one, for ``seeds.compare_pieces``."""
    count = np.diff(edges) - WINDOW + 1
    places = arrays.ragged(edges[:-1], count)
    found = repeated_suffixes(data, places)
    piece = np.searchsorted(edges, found, "right") - 1
    return piece, found - edges[piece]


def repeated_bytes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """Each document's bytes, repeated bytes and runs of them, and the digest of what remains.

    ``with_text`` adds the remaining bytes themselves; a cut may fall inside a character.
    """
    documents = seeds.with_ids(documents, id_column, text_column)
    found = seeds.repeated_windows(documents, stage_table, byte_symbols, flat_bytes, compare_suffixes, WINDOW, SEED, within=True)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text binary" * with_text

    def cut(batches):
        for batch in batches:
            for part in arrays.slices(batch, 1):
                offsets, data = arrays.text_bytes(part.column(1))
                gone = seeds.repeated_symbols(part.column(2), offsets, WINDOW)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
                removed = arrays.sums(gone, offsets)
                ends = np.cumsum(np.diff(offsets) - removed)
                kept = memoryview(data[~gone])
                texts = [kept[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, (np.diff(offsets), removed, arrays.sums(begins, offsets))),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), *[pa.array(texts, pa.binary())] * with_text],
                    [x.split()[0] for x in schema.split(", ")])

    joined = documents.join(found, "doc_id", "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(cut, schema).withColumn("doc_id", F.expr(f"nullif(doc_id, {seeds.NO_ID})"))
