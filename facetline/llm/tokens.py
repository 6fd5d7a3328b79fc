"""Token ids of whole texts, encoded word by word with a cache.

A byte-level BPE never merges across the space that starts a word, so a text
without two white-space characters in a row has the ids of its space-separated
parts, one after another.  Each distinct part of a batch is encoded once and
remembered; texts with runs of white space are encoded whole.
"""

from __future__ import annotations

import array
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from facetline.llm.arrays import as_array, ragged, text_bytes

WHITE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}][\s\x0b\x1c-\x1f\x{85}\p{Z}]|\x00"
LETTERS = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
CLOSING = ".,;:!?*#$%&|)]"
# Text encoded at once: more of it repeats more words, but takes more memory.
ENCODED_BYTES = 3_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_bytes(spark, path: str | None = None) -> bytes:
    """The tokenizer's definition file, to be sent to the tasks with the job.

    ``path`` is a file path; by default ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  A path with a scheme is read by Spark.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def id_type(definition: bytes, end_id: int = 0) -> str:
    """Numpy's name of the smallest little-endian integer that holds every id."""
    from tokenizers import Tokenizer

    size = Tokenizer.from_str(definition.decode("utf-8")).get_vocab_size()
    return "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"


def as_strings(words: pa.Array) -> list[str]:
    """Python strings of words that hold no null character; much faster than one by one."""
    empty, end = pa.scalar("", words.type), pa.scalar("\x00", words.type)
    return text_bytes(pc.binary_join_element_wise(words, empty, end))[1].tobytes().decode().split("\x00")[:-1]


ENCODERS: dict[bytes, TextEncoder] = {}


def text_encoder(definition: bytes, cache_words: int = 400_000) -> TextEncoder:
    """The process's encoder for a tokenizer; its cache serves all tasks that run there."""
    if definition not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[definition] = TextEncoder(definition)
    ENCODERS[definition].cache_words = cache_words
    return ENCODERS[definition]


class TextEncoder:
    """Encodes batches of texts; equals the tokenizer's own ids of each whole text.

    ``cache_words`` bounds the words remembered between batches, which only saves
    time: frequent words come early, and later ones are encoded in each batch.
    """

    def __init__(self, definition: bytes, cache_words: int = 400_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array.array("I", x.ids).tobytes() for x in found]

    def _lookup(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the parts, one after another, and each part's number of ids."""
        coded = parts.dictionary_encode()
        texts, known = as_strings(coded.dictionary), self.known
        found = list(map(known.get, texts))
        new = [n for n, ids in enumerate(found) if ids is None]
        for at in range(0, len(new), 20_000):
            places = new[at:at + 20_000]
            words = [texts[n] for n in places]
            encoded = self._encode(words)
            if len(known) < self.cache_words:
                known.update(zip(words, encoded))
            for n, ids in zip(places, encoded):
                found[n] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = coded.indices.to_numpy()
        return np.frombuffer(b"".join(found), np.uint32)[ragged((np.cumsum(sizes) - sizes)[which], sizes[which])], sizes[which]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_lookup``; punctuation that ends a word of letters is encoded on its own."""
        stems = pc.utf8_rtrim(words, characters=CLOSING)
        stems = pc.if_else(pc.match_substring_regex(stems, LETTERS), stems, words)
        cut = pc.binary_length(stems).to_numpy()
        starts, data = text_bytes(words)
        rest = np.diff(starts) - cut
        tails = data[ragged(starts[:-1] + cut, rest)]
        ends = np.concatenate(([0], np.cumsum(rest)))
        tails = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(tails))
        # Stem and tail of every word alternate.
        count = len(words)
        both = pa.concat_arrays([stems, tails])
        ids, sizes = self._lookup(both)
        starts = np.cumsum(sizes) - sizes
        order = np.arange(2 * count).reshape(2, count).T.ravel()
        return ids[ragged(starts[order], sizes[order])], sizes[:count] + sizes[count:]

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one uint32 array, and the number of ids of each text (null: none)."""
        texts = pc.fill_null(as_array(texts).cast(pa.large_string()), "")
        counts = np.zeros(len(texts), np.int64)
        whole = pc.match_substring_regex(texts, WHITE_RUN).to_numpy(zero_copy_only=False).astype(bool)
        if whole.any():
            ids, sizes = self.encode(texts.filter(pa.array(~whole)))
            odd = self._encode(texts.filter(pa.array(whole)).to_pylist())
            counts[~whole] = sizes
            counts[whole] = [len(x) // 4 for x in odd]
            out = np.empty(int(counts.sum()), np.uint32)
            starts = np.cumsum(counts) - counts
            out[ragged(starts[~whole], counts[~whole])] = ids
            out[ragged(starts[whole], counts[whole])] = np.frombuffer(b"".join(odd), np.uint32)
            return out, counts
        if not len(texts):
            return np.empty(0, np.uint32), counts
        # Every part but a text's first keeps the white space before it.  "\x00" marks
        # where to cut; a text that has one of its own is encoded whole.
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n")
        split = pc.split_pattern(marked, "\x00")
        offsets = split.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        coded = as_array(split.flatten()).dictionary_encode()
        word = coded.indices.to_numpy()
        flat, sizes = self._words(coded.dictionary)
        lengths = sizes[word]
        ids = flat[ragged((np.cumsum(sizes) - sizes)[word], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return ids, ends[offsets[1:]] - ends[offsets[:-1]]
