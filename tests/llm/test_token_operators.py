"""Token ids, their files and packing."""

from __future__ import annotations

import bisect
import collections
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from facetline.llm import ans, packing, token_files, tokens
from tests.llm.corpora import SCHEMA, odd_documents, texts

STRINGS = ["a  b", "  x ", "", "a\n\nb c", None, " lead", "trail ", "x <|endoftext|> y", "it's 'twas 12 3  b", "né. Où,\nBon!! a\x00b", "word." * 50]


def plain_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = tokens.TextEncoder(tokens.tokenizer_bytes(None)).tokenizer
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_cache_gives_the_ids_of_whole_texts():
    encoder = tokens.TextEncoder(tokens.tokenizer_bytes(None), cache_words=20)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(STRINGS))
        expected = plain_ids(STRINGS)
        assert counts.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [i for x in expected for i in x]


@pytest.mark.parametrize("size", [0, 1, 5, 1025, 700_000])
def test_blocks_decode_whole_and_from_each_checkpoint(size):
    ids = (np.random.default_rng(1).zipf(1.3, size) % 50257).astype(np.uint32)
    table = ans.FrequencyTable.of_counts(*np.unique(ids, return_counts=True))
    block = ans.encode_block(ids, table, table.coder(), lanes=64, every=100)
    assert (ans.decode_block(block, table, table.slots()) == ids).all()
    if size > 20_000:
        assert (ans.decode_block(block, table, table.slots(), 2) == ids[12_800:19_200]).all()
        broken = bytearray(block)
        broken[-9] ^= 1
        with pytest.raises(ValueError):
            ans.decode_block(bytes(broken), table, table.slots())


def test_token_files_round_trip(spark, tmp_path):
    documents = odd_documents(spark)
    token_files.write_tokens(documents, f"{tmp_path}/tokens")
    found = {r.doc_id: tuple(r)[1:] for r in token_files.read_tokens(spark, f"{tmp_path}/tokens").collect()}
    given, before = sorted(texts(documents).items()), 0
    for (doc, _), ids in zip(given, plain_ids([t for _, t in given])):
        data = np.array([*ids, 2], "<u4")
        assert found[doc] == (before, len(data), zlib.crc32(data.tobytes()))
        before += len(data)


def test_empty_token_files(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), f"{tmp_path}/tokens")
    assert token_files.read_tokens(spark, f"{tmp_path}/tokens").count() == 0


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Remaining places of each sequence, one piece at a time."""
    open_places: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(open_places, length)
        left = open_places.pop(at) if at < len(open_places) else capacity
        bisect.insort(open_places, left - length)
    return open_places


def test_plan_equals_packing_piece_by_piece():
    pick = random.Random(2)
    for _ in range(100):
        capacity = pick.choice([7, 10, 64, 100])
        lengths = [pick.randint(1, capacity) for _ in range(pick.randint(0, 200))]
        counts = collections.Counter(lengths)
        plan, filled = packing.plan_packing(counts, capacity), collections.defaultdict(list)
        for length, count in counts.items():
            rows = plan[plan[:, 0] == length]
            for rank in range(count):
                _, first_rank, first, fit, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
                turn = rank - first_rank
                filled[int(first + turn // fit)].append((int(offset + turn % fit * length), length))
        for pieces in filled.values():
            ends = [0, *(o + n for o, n in sorted(pieces))]
            assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
        assert sorted(capacity - sum(n for _, n in p) for p in filled.values()) == best_fit_decreasing(lengths, capacity)


def test_packed_pieces_make_up_their_documents(spark):
    documents = odd_documents(spark)
    rows = packing.pack_documents(documents, capacity=64, with_ids=True).collect()
    given = sorted(texts(documents).items())
    for (doc, _), ids in zip(given, plain_ids([t for _, t in given])):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u2").tolist() == [*ids, 0]
        assert all(p.length == 64 for p in pieces[1:])
        assert all(p.ids_crc32 == zlib.crc32(np.frombuffer(p.ids, "<u2").astype("<u4").tobytes()) for p in pieces)
    lengths = [r.length for r in rows]
    assert len({r.sequence_id for r in rows}) == len(best_fit_decreasing(lengths, 64))
    assert packing.pack_documents(documents.limit(0)).count() == 0
