"""Deduplication, against comparisons of everything with everything."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from facetline.llm import passages, seeds, simhash, suffixes
from facetline.session import stage_table
from tests.llm.corpora import SCHEMA, odd_documents, texts, words_of


def plain_bytes(documents: dict[int, str], size: int = 100) -> dict:
    seen, out = set(), {}
    for doc, text in sorted(documents.items()):
        data = text.encode()
        gone = [False] * len(data)
        for n in range(len(data) - size + 1):
            if data[n:n + size] in seen:
                gone[n:n + size] = [True] * size
            seen.add(data[n:n + size])
        runs = len(re.findall("1+", "".join("01"[x] for x in gone)))
        kept = bytes(c for c, x in zip(data, gone) if not x)
        out[doc] = len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


def plain_passages(documents: dict[int, str], size: int = 50) -> dict:
    first, out = {}, {}
    for doc, text in sorted(documents.items()):
        words = words_of(text)
        gone = [False] * len(words)
        for n in range(len(words) - size + 1):
            if first.setdefault(tuple(words[n:n + size]), doc) < doc:
                gone[n:n + size] = [True] * size
        out[doc] = len(words), sum(gone), hashlib.sha256(" ".join(w for w, x in zip(words, gone) if not x).encode()).hexdigest()
    return out


@pytest.mark.parametrize("limit", [seeds.OPEN_LIMIT, 2])
def test_repeats_match_plain_search_also_when_crowded_seeds_are_shared_out(spark, monkeypatch, limit):
    monkeypatch.setattr(seeds, "OPEN_LIMIT", limit)
    documents = odd_documents(spark)
    given = texts(documents)
    found = {r.doc_id: tuple(r)[1:] for r in suffixes.repeated_bytes(documents).collect()}
    assert found == plain_bytes(given)
    found = {r.doc_id: tuple(r)[1:] for r in passages.repeated_passages(documents).collect()}
    assert found == plain_passages(given)


def test_what_is_sent_for_a_common_phrase_grows_with_its_documents(spark, monkeypatch):
    monkeypatch.setattr(seeds, "OPEN_LIMIT", 10)
    sent, compare = [], seeds.compare_pieces
    monkeypatch.setattr(seeds, "compare_pieces", lambda pieces, *rest: sent.append(pieces.count()) or compare(pieces, *rest))
    phrase = " ".join(f"common{n}" for n in range(52))
    for count in (100, 400):
        given = {n: " ".join([*(f"a{n}x{k}" for k in range(20)), phrase, *(f"b{n}x{k}" for k in range(20))]) for n in range(count)}
        documents = spark.createDataFrame(list(given.items()), "doc_id long, text string")
        assert {r.doc_id: tuple(r)[1:] for r in passages.repeated_passages(documents).collect()} == plain_passages(given)
    assert sent[1] < 5 * sent[0]


def test_repeated_rows_and_missing_ids_lose_nothing(spark):
    text = " ".join(f"word{n}" for n in range(120))
    documents = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    for operator in (suffixes.repeated_bytes, passages.repeated_passages):
        found = sorted((r.doc_id or 0, r.n_removed > 0) for r in operator(documents, with_text=True).collect())
        assert found == [(0, False), (0, False), (1, False), (1, False), (2, True)]
        assert operator(documents.limit(0)).count() == 0


def plain_print(text: str) -> int:
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= bits)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    return group


@pytest.mark.parametrize("limit", [simhash.GROUP_LIMIT, 2])
def test_near_duplicates_match_all_pairs(spark, limit):
    documents = odd_documents(spark)
    prints = {d: plain_print(t) for d, t in texts(documents).items()}
    groups = plain_groups(prints)
    found = simhash.near_duplicates(documents, limit=limit).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {d: (p, groups[d]) for d, p in prints.items()}


def test_trie_join_links_clusters_of_random_prints():
    pick = np.random.default_rng(1)
    for _ in range(20):
        prints = set()
        for base in pick.integers(0, 2**63, 10).tolist():
            for _ in range(20):
                flips = [1 << int(b) for b in pick.integers(0, 64, pick.integers(0, 4))]
                prints.add(base ^ int(np.bitwise_xor.reduce(np.array(flips or [0], np.uint64))))
        ordered = np.array(sorted(prints), np.uint64)
        least = simhash.least_linked(len(ordered), *simhash.join_trie(ordered, np.zeros(len(ordered), np.int64)))
        assert dict(enumerate(least.tolist())) == plain_groups(dict(enumerate(ordered.tolist())))


def test_first_of_each_group_stays_once(spark):
    rows = [(3, "A b c d", None, "x"), (5, "a B c d", None, "y"), (3, "A b c d", None, "x"), (7, None, None, None), (8, "", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7]
    assert simhash.keep_first(documents.limit(0)).count() == 0


def test_different_texts_stay_without_an_id_and_under_one_id(spark):
    # Texts made up for the test: "far" ones are near-duplicates of nothing else.
    far = [" ".join(f"{name}{n}" for n in range(40)) for name in ("oak", "elm", "fir", "ash", "yew")]
    rows = [(None, far[0]), (None, far[1]), (None, far[1]), (None, far[2]), (4, far[2]), (6, far[3]), (6, far[4]), (6, far[4]), (None, None), (None, "")]
    documents = spark.createDataFrame([(i, t, None, "clash") for i, t in rows], SCHEMA).repartition(3)
    kept = [(r.doc_id, r.text or "") for r in simhash.keep_first(documents).collect()]
    assert sorted(kept, key=str) == sorted([(None, far[0]), (None, far[1]), (4, far[2]), (6, far[3]), (6, far[4]), (None, "")], key=str)


def test_rows_known_by_their_place_in_files_give_the_same_texts(spark):
    documents = odd_documents(spark).unionByName(odd_documents(spark))
    stored = stage_table(documents, "documents")
    kept = simhash.keep_first(stored, in_files=True)
    assert kept.columns == documents.columns
    assert sorted(kept.collect(), key=str) == sorted(simhash.keep_first(documents).collect(), key=str)
