"""Hashes of words and word sequences for many texts at once, in numpy.

The UTF-8 bytes of a chunk of texts are one array. A prefix sum of the bytes,
each times a power of an odd base, gives the hash of any byte range in
constant time, so the hashes of all words of all texts take a few passes over
the array. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes; a longer text is taken alone and whole.
CHUNK = 1 << 21

BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all bytes that is true in the given ranges, ends included."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


#: Bytes of words parted by ASCII white space.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and all other characters beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Each byte's value with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint64)
LOWER[0x41:0x5B] += np.uint64(0x20)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * STEP
    values = (values ^ (values >> np.uint64(29))) * np.uint64(BASE)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    tables = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors, dtype=np.uint64))
    return tables[0], tables[1]


class ByteRanges:
    """Hashes of any ranges of one array of byte values."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(CHUNK, 1 << int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each range [begin, end), its bits not yet spread."""
        return (self.sums[end] - self.sums[begin]) * self.inverse[begin]

    def grams(self, n: int) -> np.ndarray:
        """The hashes of all ranges of ``n`` bytes."""
        found = self.sums[n:] - self.sums[:-n]
        return found * self.inverse[: len(found)]


@dataclass
class Words:
    """The words of some texts: hashes in order, and where each text's words begin (one entry more than texts).

    ``last_bytes`` is a number for each word that stands for its last two bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    last_bytes: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all sequences of ``n`` words, also those that run over a text's end."""
        if len(self.hashes) < n:
            return np.empty(0, np.uint64)
        size = len(self.hashes) - n + 1
        total = self.hashes[:size].copy()
        for k in range(1, n):
            total *= STEP
            total += self.hashes[k : k + size]
        return mixed(total)

    def room(self, n: int) -> np.ndarray:
        """For each word, whether ``n`` words from it on are in the same text; as long as ``grams(n)``."""
        size = max(0, len(self.hashes) - n + 1)
        inside = np.ones(len(self.hashes), bool)
        counts = self.counts
        for k in range(1, n):
            inside[self.first[1:][counts >= k] - k] = False
        return inside[:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts without nulls, and where each text begins (one entry more than texts)."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are worked on together."""
    starts = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK, side="right")) - 1)
        yield at, end
        at = end


def word_spans(data: np.ndarray, starts: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of the bytes in ``letters`` begins and ends; no run goes on over a text's end."""
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(texts: pa.Array, letters: np.ndarray) -> Words:
    """The words of ``texts``, runs of the bytes in ``letters``, with A-Z in lower case."""
    data, starts = text_bytes(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64))
    begin, end = word_spans(data, starts, letters)
    last = LOWER[data[end - 1]].astype(np.int64) + 256 * LOWER[data[np.maximum(end - 2, begin)]].astype(np.int64)
    return Words(mixed(ByteRanges(LOWER[data]).hashes(begin, end)), np.searchsorted(begin, starts), last)
