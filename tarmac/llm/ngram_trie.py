"""A two-level n-gram trie in compact, memory-mapped arrays.

The first level holds contexts in ascending order, the second all their successors, context by
context. Where a context's successors begin is a monotone sequence, kept in Elias-Fano form:
low bytes as they are, high parts as the gaps between the ones of a bit vector. Each successor
has one byte for its count on a logarithmic scale, from which its probability follows.
"""

from __future__ import annotations

import tempfile

import numpy as np

LEVELS_PER_DOUBLING = 8
WORD_BITS = 64


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte each, rounded down so that probabilities never sum to more than 1; 0 stays 0."""
    level = np.floor(np.log2(np.maximum(counts, 1)) * LEVELS_PER_DOUBLING + 1e-9) + 1
    return np.where(counts > 0, np.minimum(level, 255), 0).astype(np.uint8)


def restore(levels: np.ndarray) -> np.ndarray:
    """The smallest count that has each level."""
    return np.where(levels > 0, 2.0 ** ((levels.astype(np.float64) - 1) / LEVELS_PER_DOUBLING), 0.0)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file, which is gone once nothing refers to them."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        level = np.memmap(file, dtype=values.dtype, shape=values.shape, mode="w+")
        level[:] = values
        return level


class EliasFano:
    """An ascending sequence of whole numbers in little more space than their gaps need."""

    def __init__(self, values: np.ndarray):
        spread = max(int(values[-1]), 1) / len(values) if len(values) else 1
        self.low_bytes = int(np.ceil(max(np.log2(spread), 0) / 8))
        low = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)
        self.low = mapped(np.ascontiguousarray(low[:, : self.low_bytes]))
        ones = (values.astype(np.int64) >> (8 * self.low_bytes)) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // WORD_BITS + 1) * WORD_BITS if len(ones) else 0, dtype=np.uint8)
        bits[ones] = 1
        self.before = mapped(np.cumsum(np.append(0, bits.reshape(-1, WORD_BITS).sum(axis=1)))[:-1].astype(np.int64))
        self.bits = mapped(np.packbits(bits))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``."""
        out = np.empty(len(places), dtype=np.int64)
        for start in range(0, len(places), 1 << 15):
            at = places[start : start + (1 << 15)]
            word = np.searchsorted(self.before, at, side="right") - 1
            bits = np.unpackbits(self.bits.reshape(-1, WORD_BITS // 8)[word], axis=1)
            nth = (at - self.before[word] + 1).astype(np.uint8)
            one = word * WORD_BITS + (np.cumsum(bits, axis=1, dtype=np.uint8) == nth[:, None]).argmax(axis=1)
            value = (one - at) << (8 * self.low_bytes)
            for byte in range(self.low_bytes):
                value |= self.low[at, byte].astype(np.int64) << (8 * byte)
            out[start : start + len(at)] = value
        return out


class Trie:
    """Counts of successors by context, from ascending keys: context in the high half, successor in the low."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        context = (keys >> np.uint64(32)).astype(np.uint32)
        new = np.ones(len(keys), dtype=bool)
        new[1:] = context[1:] != context[:-1]
        self.contexts = mapped(context[new])
        self.pointers = EliasFano(np.append(np.flatnonzero(new), len(keys)))
        self.successors = mapped(keys.astype(np.uint32))
        self.levels = mapped(quantise(counts))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For each key its successor's level, 0 where the trie lacks it."""
        levels = np.zeros(len(keys), np.uint8)
        if not len(self.contexts):
            return levels
        context, wanted = (keys >> np.uint64(32)).astype(np.uint32), keys.astype(np.uint32)
        place = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        known = self.contexts[place] == context
        distinct, back = np.unique(place, return_inverse=True)
        low, end = self.pointers[distinct][back], self.pointers[distinct + 1][back]
        high = np.where(known, end, low)
        active = np.flatnonzero(low < high)
        while len(active):  # halves each context's own range of successors
            middle = (low[active] + high[active]) >> 1
            less = self.successors[middle] < wanted[active]
            low[active] = np.where(less, middle + 1, low[active])
            high[active] = np.where(less, high[active], middle)
            active = active[low[active] < high[active]]
        hit = known & (low < end)
        hit[hit] = self.successors[low[hit]] == wanted[hit]
        levels[hit] = self.levels[low[hit]]
        return levels
