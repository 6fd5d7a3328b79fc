"""Spans found in texts: digests, joined lists and cutting them out."""

from __future__ import annotations

import hashlib

import numpy as np

Span = tuple[str, int, int]


def positions(text: bytes, found: list[Span]) -> list[Span]:
    """The spans with code points in place of byte offsets."""
    if not found or text.isascii():
        return found
    before = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    count = lambda at: int(before[at - 1]) if at else 0
    return [(kind, count(a), count(b)) for kind, a, b in found]


def joined(found: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, joined by commas."""
    order = {kind: n for n, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(found, key=lambda x: (x[1], order[x[0]], x[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def replaced(text: bytes, found: list[Span]) -> bytes:
    """The text with each span, in byte offsets, replaced by its kind in capitals; overlapping spans count as one."""
    out, at = [], 0
    for kind, start, end in sorted(found, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>".encode()]
        at = max(at, end)
    return b"".join([*out, text[at:]])
