"""Importance resampling against a plain version of its rule."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from facetline.llm import resampling
from tests.llm.corpora import SCHEMA, odd_documents, texts


def plain_features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(documents: dict[int, str], target: list[str | None]) -> dict[int, tuple]:
    features = {d: plain_features(t) for d, t in documents.items()}
    s = Counter(x for f in features.values() for x in f)
    t = Counter(x for text in target for x in plain_features(text))
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    out = {}
    for doc, found in features.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((d for d in out if out[d][0] >= 2 * 20 - 1), key=lambda d: (-out[d][2], d))
    rank = {d: n for n, d in enumerate(able[:25 * len(able) // 100], 1)}
    return {d: (*x, rank.get(d)) for d, x in out.items()}


def test_checksums_of_spans_of_any_length():
    pick = np.random.default_rng(3)
    data = pick.integers(0, 256, 60_000).astype(np.uint8)
    lengths = np.concatenate((pick.integers(1, 140, 900), pick.integers(1, 5000, 60), [1, 63, 64, 65, 128, 129, 40_000]))
    starts = pick.integers(0, 20_000, len(lengths))
    found = resampling.span_checksums(data, starts, starts + lengths)
    assert found.tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts.tolist(), lengths.tolist())]


def test_draw_matches_plain_version(spark):
    long_text = "Ünïcode" * 3000 + " End, of THE text; " * 5000
    documents = odd_documents(spark).unionByName(spark.createDataFrame([(300, long_text, None, None), (301, "é" * 200, None, None)], SCHEMA))
    target = ["the w1 w2 w3", None, "", "W4 the-the é"]
    items = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(target)], "item_id long, text string, doc_id string")
    found = resampling.resample(documents, items)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = plain_draw(texts(documents), target)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    assert sum(x[-1] is not None for x in expected.values()) > 10


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"word{n}" for n in range(30))
    documents = spark.createDataFrame([(1, text)] * 4 + [(None, text)] * 3 + [(2, "short")], "doc_id long, text string")
    nothing = documents.limit(0)
    found = resampling.resample(documents, nothing).collect()
    assert len(found) == 8 and [r.rank for r in found if r.rank] == [1]
    assert resampling.resample(nothing, documents).count() == 0
