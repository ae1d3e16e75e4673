"""Vectorised word tables: where each word of a batch of texts lies, and a 64-bit hash of it.

Words are runs of bytes that are no separators, compared without regard to
ASCII case.  Hashes are polynomials modulo 2**64, so the hash of any run of
words, or of a run without one of its words, follows from prefix sums
without touching the text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_BASE, BLOCK + 1), powers(_INVERSE, BLOCK + 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class WordTable:
    """Words of several texts in order: byte spans within their text, hashes, lines (numbered through), and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    line: np.ndarray
    first: np.ndarray  # one more entry than texts

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_table(texts: list[bytes], separators: bytes = WHITE_SPACE) -> WordTable:
    """The words of ``texts``; memory beyond the result is bounded by blocks of half a megabyte."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    splits = np.zeros(256, dtype=bool)
    splits[list(separators)] = True
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + BLOCK, len(data))
        block = data[at:stop]
        if stop < len(data):  # end the block at a separator, unless one word fills it
            last = np.flatnonzero(splits[block])
            if len(last):
                stop = at + int(last[-1]) + 1
                block = data[at:stop]
        solid = np.concatenate([[False], ~splits[block], [False]])
        edge = np.flatnonzero(solid[1:] != solid[:-1])
        s, e = edge[::2], edge[1::2]
        total = np.concatenate([[np.uint64(0)], np.cumsum((_LOWER[block].astype(np.uint64) + np.uint64(1)) * _UP[:len(block)])])
        hashes.append(mixed((total[e] - total[s]) * _DOWN[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    start, end, word = np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)
    first = np.searchsorted(start, text_start)
    offset = np.repeat(text_start[:-1], np.diff(first))
    return WordTable(start - offset, end - offset, word, np.searchsorted(np.flatnonzero(data == 10), start), first)


class RunHashes:
    """Hashes of runs of words, in constant time each."""

    def __init__(self, word_hashes: np.ndarray):
        n = len(word_hashes)
        self._down = powers(_INVERSE, n + 1)
        self._sum = np.concatenate([[np.uint64(0)], np.cumsum(word_hashes * powers(_BASE, n))])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of words start..end-1, the same wherever the run lies."""
        return mixed((self._sum[end] - self._sum[start]) * self._down[start] + (end - start).astype(np.uint64))

    def without(self, start: np.ndarray, end: np.ndarray, dropped: np.ndarray) -> np.ndarray:
        """Hash of words start..end-1 without the word at ``dropped``; equals run() of the shorter sequence."""
        before = (self._sum[dropped] - self._sum[start]) * self._down[start]
        after = (self._sum[end] - self._sum[dropped + 1]) * self._down[start] * np.uint64(_INVERSE)
        return mixed(before + after + (end - start - 1).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches so that the texts of a piece hold about ``max_bytes`` (one text at least); nulls are empty."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            base = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            piece = batch.slice(at, stop - at)
            texts = piece.column(column)
            binary = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
            yield piece, [t or b"" for t in texts.cast(binary).to_pylist()]
            at = stop
