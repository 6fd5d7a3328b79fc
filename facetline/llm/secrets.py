"""Secret scan: patterns of credentials, and strings whose characters look random.

The patterns find assigned secrets, cloud access keys and long hexadecimal strings.
Beside them every long string of key characters is a candidate: a window slides over
it, and the Shannon entropy of the window's hexadecimal and of its key characters is kept
up to date from the counts of the character that enters and the one that leaves.
A candidate whose entropy reaches its class's limit is a secret unless the allow list
knows its form (plain words, UUIDs, paths, numbers) or a pattern has found it already.

A null or empty text has no secrets.  Rows are scanned one by one, so repeated rows get
equal results, and an empty table gives none.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from facetline.llm import arrays
from facetline.llm.spans import Span, digest, joined, positions

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ASSIGN_NAMES = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

WINDOW = 20
HEX_DIGITS = frozenset(b"0123456789abcdefABCDEF")
# By class: its characters and the least entropy, in bits, of a window full of them.
CLASSES = {"hex": (HEX_DIGITS, 3.0),
           "key": (frozenset(b"0123456789+/_=-abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), 3.8)}
# Letters as words have them: in one case, or with capitals only where a part of two letters or more begins.
WORD = rb"(?:[a-z]+|[A-Z]+|[a-z]*(?:[A-Z]+[a-z]{2,})+[A-Z]*)"
# Forms of harmless strings.
ALLOWED = re.compile(
    rb"[0-9]+|" + WORD + rb"?[0-9]{1,4}|" + WORD + rb"(?:[-_/+=]+" + WORD + rb")*[-_/+=]*"
    rb"|[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}|/?(?:[a-z]+[0-9]{0,4}[-_/])*[a-z]+[0-9]{0,4}/?|[0-9/_=+-]+")
HEX_BYTES = arrays.byte_table(b"0123456789abcdef")
KEY_BYTES = arrays.byte_table(bytes(CLASSES["key"][0]))
TERMS = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def peak_entropy(text: bytes, members: frozenset[int], window: int = WINDOW) -> float:
    """Highest entropy of any window all of whose characters are members; 0 without such a window."""
    counts, inside, total, best = dict.fromkeys(members, 0), 0, 0.0, 0.0
    for at, character in enumerate(text):
        if character in counts:
            n = counts[character]
            total += TERMS[n + 1] - TERMS[n]
            counts[character], inside = n + 1, inside + 1
        if at >= window and (old := text[at - window]) in counts:
            n = counts[old]
            total += TERMS[n - 1] - TERMS[n]
            counts[old], inside = n - 1, inside - 1
        if inside == window:
            best = max(best, math.log2(window) - total / window)
    return best


def looks_random(text: bytes) -> bool:
    """Whether a window of the string reaches the entropy limit of its character class."""
    if ALLOWED.fullmatch(text):
        return False
    return any(peak_entropy(text, members) >= limit for members, limit in CLASSES.values())


def runs_by_text(data: np.ndarray, offsets: np.ndarray, members: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Text, start and end of each run of at least ``least`` member bytes, in order."""
    starts, ends, _ = arrays.find_words(data, offsets, ~members)
    enough = ends - starts >= least
    starts, ends = starts[enough], ends[enough]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return zip(rows.tolist(), (starts - offsets[rows]).tolist(), (ends - offsets[rows]).tolist())


def find_secrets(column: pa.Array) -> list[tuple[bytes, list[Span]]]:
    """Each text and its spans in byte offsets, those of the patterns first."""
    offsets, data = arrays.text_bytes(column)
    whole = data.tobytes()
    texts = [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    found: list[list[Span]] = [[] for _ in texts]
    for spans, text in zip(found, texts):
        low = text.lower()
        if any(name in low for name in ASSIGN_NAMES):
            spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
        if b"AKIA" in text:
            spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    for row, a, b in runs_by_text(data, offsets, HEX_BYTES, MIN_HEX):
        found[row].append(("hex", a, b))
    known = None
    for row, a, b in runs_by_text(data, offsets, KEY_BYTES, WINDOW):
        if known != row:
            # Of all spans that start before a place, the furthest end tells whether one reaches beyond it.
            known, spans = row, sorted((x, y) for _, x, y in found[row])
            starts, furthest = [x for x, _ in spans], list(accumulate((y for _, y in spans), max))
        before = bisect_left(starts, b)
        if not (before and furthest[before - 1] > a) and looks_random(texts[row][a:b]):
            found[row].append(("entropy", a, b))
    return list(zip(texts, found))


def secret_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the number of spans of each pattern, their digest, and all spans in code points."""
    schema = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long")

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text, found in find_secrets(batch.column(1)):
                found = positions(text, found)
                counts = [sum(kind == k for k, _, _ in found) for kind in KINDS]
                base = joined([x for x in found if x[0] != "entropy"], KINDS)
                rows.append((*counts[:3], digest(base), joined(found, KINDS), counts[3]))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = [x.split()[0] for x in schema.split(", ")]
            return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)
        return apply

    return arrays.map_texts(arrays.id_and_text(documents, id_column, text_column), start, schema)
