"""Range asymmetric numeral system with a static table and many interleaved lanes.

Symbol ``i`` of a block belongs to lane ``i % lanes``; all lanes take a step together, so numpy
codes a whole row of symbols at once.  States lie in [2**31, 2**63) and shed 32-bit words.
Every few steps the encoder notes the lanes' states and its place in the stream: a decoder can
begin at any such checkpoint, and each stretch between two has a checksum of its own.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 18
LOWEST = np.uint64(1 << 31)
WORD_BITS, SCALE = np.uint64(32), np.uint64(SCALE_BITS)
WORD_MASK, SLOT_MASK = np.uint64((1 << 32) - 1), np.uint64((1 << SCALE_BITS) - 1)
HEADER = np.dtype([("count", "<u4"), ("lanes", "<u4"), ("steps", "<u4"), ("checkpoints", "<u4"), ("words", "<u4")])


@dataclass
class FrequencyTable:
    """Scaled frequencies of the symbols that occur; they add up to 2**SCALE_BITS."""

    symbols: np.ndarray
    frequencies: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def of_counts(cls, symbols: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        """Every symbol counted gets a share of at least one, the rest by its count."""
        order = np.argsort(symbols)
        symbols, counts = symbols[order].astype(np.uint32), counts[order].astype(np.float64)
        if not len(symbols):
            return cls(np.zeros(1, np.uint32), np.array([1 << SCALE_BITS], np.uint64))
        free = (1 << SCALE_BITS) - len(symbols)
        shares = 1 + np.floor(counts / counts.sum() * free).astype(np.int64)
        shares[np.argmax(shares)] += (1 << SCALE_BITS) - shares.sum()
        return cls(symbols, shares.astype(np.uint64))

    def coder(self) -> np.ndarray:
        """Place of each symbol in the table, by its value."""
        places = np.zeros(int(self.symbols[-1]) + 1, np.int64)
        places[self.symbols] = np.arange(len(self.symbols))
        return places

    def slots(self) -> np.ndarray:
        """Place in the table of the symbol that owns each slot of the scale."""
        return np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.frequencies.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable, places: np.ndarray, lanes: int = 2048, every: int = 256) -> bytes:
    """One self-contained block; ``every`` is the number of steps between checkpoints."""
    lanes = max(1, min(lanes, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    rows = np.full(steps * lanes, np.argmax(table.frequencies), np.int64)
    rows[:len(ids)] = places[ids]
    rows = rows.reshape(steps, lanes)
    states = np.full(lanes, LOWEST)
    chunks, words, marks = [], 0, []
    for step in range(steps - 1, -1, -1):
        frequency, start = table.frequencies[rows[step]], table.starts[rows[step]]
        # Without this the state would leave its range when the symbol is put on it.
        full = states >= (frequency << np.uint64(63 - SCALE_BITS))
        if full.any():
            chunks.append((states[full] & WORD_MASK).astype("<u4"))
            words += len(chunks[-1])
            states[full] >>= WORD_BITS
        whole = states // frequency
        states = (whole << SCALE) + (states - whole * frequency) + start
        if step % every == 0:
            marks.append((words, states.copy()))
    marks.reverse()
    stream = np.concatenate(chunks[::-1]) if chunks else np.empty(0, "<u4")
    sums = [zlib.crc32(ids[n * every * lanes:(n + 1) * every * lanes].astype("<u4").tobytes()) for n in range(len(marks))]
    header = np.array([(len(ids), lanes, steps, every, len(stream))], HEADER)
    return b"".join([header.tobytes(), np.array([words - w for w, _ in marks], "<u4").tobytes(), np.array(sums, "<u4").tobytes(),
                     *(s.astype("<u8").tobytes() for _, s in marks), stream.tobytes()])


def decode_block(block: bytes, table: FrequencyTable, slots: np.ndarray, stretch: int | None = None) -> np.ndarray:
    """The ids of a block, or only those of one stretch between checkpoints; raises ValueError if a checksum differs."""
    count, lanes, steps, every, words = (int(x) for x in np.frombuffer(block, HEADER, 1)[0])
    marks, at = -(-steps // every), HEADER.itemsize
    from_word = np.frombuffer(block, "<u4", marks, at)
    sums = np.frombuffer(block, "<u4", marks, at + 4 * marks)
    states_at = np.frombuffer(block, "<u8", marks * lanes, at + 8 * marks).reshape(marks, lanes)
    stream = np.frombuffer(block, "<u4", words, at + 8 * marks * (1 + lanes)).astype(np.uint64)
    out = []
    for mark in range(marks) if stretch is None else [stretch]:
        states, word = states_at[mark].astype(np.uint64), int(from_word[mark])
        first, last = mark * every, min(steps, (mark + 1) * every)
        rows = np.empty((last - first, lanes), np.int32)
        for row in rows:
            slot = states & SLOT_MASK
            row[:] = slots[slot]
            states = table.frequencies[row] * (states >> SCALE) + slot - table.starts[row]
            low = np.flatnonzero(states < LOWEST)
            if len(low):
                states[low] = (states[low] << WORD_BITS) | stream[word:word + len(low)]
                word += len(low)
        ids = table.symbols[rows.ravel()][:count - first * lanes]
        if zlib.crc32(ids.astype("<u4").tobytes()) != sums[mark]:
            raise ValueError(f"checksum of stretch {mark} differs")
        out.append(ids)
    return np.concatenate(out) if out else np.empty(0, np.uint32)
