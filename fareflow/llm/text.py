"""Vectorised text helpers for use inside Arrow UDFs.

Columns of text arrive as Arrow arrays. The helpers look at their UTF-8 bytes
in slices of about a megabyte, so working memory is bounded by the slice size
or, where one text is longer than that, by that text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_powers: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    """Some consecutive texts: their bytes, joined, and the ends of each text."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of at most ``limit`` bytes or one text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, every[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(size: int, base: int = _BASE) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]`` that depends on its bytes alone."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    inverse = powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the words of joined texts.

    A word is a longest run of bytes that ``is_word`` (256 flags) accepts and
    never crosses from one text into the next.
    """
    inside = np.zeros(len(data) + 1, np.bool_)
    inside[1:] = is_word[data]
    begins = inside[1:] & ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[1:][cuts]
    starts = np.flatnonzero(begins)
    finishes = inside[1:].copy()
    finishes[:-1] &= ~inside[2:] | begins[1:]
    ends = np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(words: np.ndarray, owner: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and their text numbers."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + count]
    whole = owner[:count] == owner[size - 1:size - 1 + count]
    return mix(total[whole]), owner[:count][whole]
