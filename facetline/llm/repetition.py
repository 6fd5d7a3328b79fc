"""Quality rules: how much of a text lies inside repeated n-grams and lines.

Rolling hashes of the words find, for several n-gram lengths, the n-grams that
occur twice or more in one text; the share of characters inside them, and inside
lines that repeat an earlier line, decides whether the text is kept.  Texts of
fewer than ten words, or with over a fifth of their words in repeated five-word
windows, always fail.

A null or empty text has no words and fails.  Rows are judged one by one, so
repeated rows and repeated ids get equal results, and an empty table gives none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from facetline.llm import arrays

MIN_WORDS = 10
WINDOW = 5
MAX_WINDOW_PERCENT = 20
# Largest share of characters inside repeated n-grams, first occurrences included, by n.
MAX_NGRAM_SHARE = {5: 0.30, 7: 0.28, 10: 0.25}
# Largest share of characters inside lines that repeat an earlier one.
MAX_LINE_SHARE = 0.30

BETWEEN_WORDS = arrays.byte_table(arrays.WHITE)
SYMBOLS = arrays.byte_table(b"#*$%&|<>")
STEP = np.uint64(0xD6E8FEB86659FD93)

REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, line_share double, " + ", ".join(f"share_{n} double" for n in MAX_NGRAM_SHARE))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``REPORT`` for each text of a column."""
    offsets, data = arrays.text_bytes(column)
    texts = np.arange(len(offsets) - 1)
    starts, ends, bounds = arrays.find_words(data, offsets, BETWEEN_WORDS)
    n_words = np.diff(bounds)
    text_of_word = np.repeat(texts, n_words)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    word_chars = characters[ends] - characters[starts]
    total = arrays.sums(word_chars, bounds)
    out = {"n_words": n_words, "word_chars": total, "n_symbols": arrays.sums(SYMBOLS[data], offsets)}

    # Lines that hold a word; equal lines of one text share a key.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((breaks, offsets[1:])))
    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text_of_line = np.searchsorted(offsets, line_starts, "right") - 1
    keys = arrays.mixed(arrays.text_hashes(data, line_starts, line_ends) + arrays.mixed(text_of_line.astype(np.uint64)))
    same, first = arrays.repeats(keys)
    later = same[~first]
    out["n_dup_lines"] = np.bincount(text_of_line[later], minlength=len(texts))
    before = np.concatenate(([0], np.cumsum(word_chars)))
    line_chars = (before[words_before[1]] - before[words_before[0]])[filled]
    in_lines = np.bincount(text_of_line[later], line_chars[later], minlength=len(texts))
    out["line_share"] = in_lines / np.maximum(total, 1)

    # The hash of n words follows from that of n - 1 and the next word.
    words = arrays.text_hashes(data, starts, ends)
    salt = arrays.mixed(text_of_word.astype(np.uint64))
    left = bounds[text_of_word + 1] - np.arange(len(words))
    rolling = words.copy()
    for n in range(2, max(MAX_NGRAM_SHARE) + 1):
        rolling = rolling[:-1] * STEP + words[n - 1:] if len(rolling) > 1 else rolling[:0]
        if n not in MAX_NGRAM_SHARE:
            continue
        at = np.flatnonzero(left[:len(rolling)] >= n)
        same, _ = arrays.repeats(arrays.mixed(rolling[at] + salt[at]))
        inside = arrays.covered(at[same], n, len(words))
        if n == WINDOW:
            out["n_repeat_words"] = arrays.sums(inside, bounds)
        out[f"share_{n}"] = arrays.sums(np.where(inside, word_chars, 0), bounds) / np.maximum(total, 1)

    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_WINDOW_PERCENT * n_words)
    within = out["line_share"] <= MAX_LINE_SHARE
    for n, share in MAX_NGRAM_SHARE.items():
        within &= out[f"share_{n}"] <= share
    out["kept"] = ~out["base_failed"] & within
    return out


def repetition_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its counts, its shares of repeated characters and the verdict."""
    names = [x.split()[0] for x in REPORT.split(", ")]

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = measure(batch.column(1))
            return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[n]) for n in names)], ["doc_id", *names])
        return apply

    return arrays.map_texts(arrays.id_and_text(documents, id_column, text_column), start, f"doc_id long, {REPORT}")


def keep_varied(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    at = documents.columns.index(text_column)

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.filter(pa.array(measure(batch.column(at))["kept"]))
        return apply

    return arrays.map_texts(documents, start, documents.schema, at)
