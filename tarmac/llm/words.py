"""Word and shingle fingerprints of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the controls 0x09-0x0D. Texts are hashed
straight from the Arrow buffers, half a megabyte at a time, so memory stays bounded whatever
the batch size. Every fingerprint has 64 bits: two different sequences collide with
probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE[_SEPARATOR] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each text's bounds; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together take about ``limit`` bytes; a longer text is alone in its range."""
    _, bounds = text_buffer(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


@dataclass
class Words:
    """The words of several texts: fingerprint, byte range in ``raw``, and each text's word range."""

    raw: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; ``lower`` fingerprints A-Z as a-z."""
    raw, text_bounds = text_buffer(texts)
    inside = ~_SEPARATOR[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    breaks = text_bounds[:-1][text_bounds[:-1] < len(raw)]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(raw, none.astype(np.uint64), none, none, np.zeros(len(text_bounds), np.int64))
    word_of = np.cumsum(first) - 1
    counted = np.bincount(word_of[inside], minlength=len(starts))
    place = np.arange(len(raw)) - starts[np.maximum(word_of, 0)]
    powers = np.cumprod(np.full(int(counted.max()) + 1, _STEP))
    values = (_BYTE_LOWER if lower else _BYTE)[raw]
    values[inside] *= powers[place[inside]]
    hashes = mix(np.add.reduceat(values, starts))
    return Words(raw, hashes, starts, starts + counted, np.searchsorted(starts, text_bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words of one text, and each text's range in them."""
    counts = np.maximum(words.counts - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    begin = np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    total = np.zeros(len(begin), np.uint64)
    for k in range(size):
        total = total * _STEP + words.hashes[begin + k]
    return mix(total), bounds
