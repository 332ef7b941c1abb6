"""A compact n-gram trie: Elias-Fano coded levels with quantised probabilities.

An n-gram is a node under the node of its context (its words but the last).
Each level lists its nodes by context, and within a context by the last word,
as one increasing sequence ``context * words + word``.  Elias-Fano coding keeps
the low bits of each element as they are and the high bits as unary pointers
into the level, so the successors of a context are found without storing
their context.  All levels are plain arrays; :func:`save` and :func:`load` keep
them in files that are mapped into memory.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np

ONE = np.uint64(1)


class EliasFano:
    """An increasing sequence of integers below ``universe``."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, shape: np.ndarray):
        self.low, self.high, self.zeros, self.shape = low, high, zeros, shape

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        values = np.asarray(values, np.uint64)
        width = max(0, (universe // max(1, len(values))).bit_length() - 1)
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if width <= np.iinfo(k).bits)
        low = (values & np.uint64((1 << width) - 1)).astype(kind)
        buckets = (universe >> width) + 1
        bits = np.zeros(-(-(len(values) + buckets) // 64) * 64, np.uint8)
        bits[(values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))
        return cls(low, high, zeros, np.array([width, len(values), universe], np.int64))

    def _bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """How many elements have high bits up to ``bucket``: the ones before its zero."""
        word = np.searchsorted(self.zeros, bucket, "right") - 1
        rest, left = bucket - self.zeros[word], ~self.high[word]
        place = word * 64
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(left & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = rest >= count
            rest = np.where(beyond, rest - count, rest)
            left = np.where(beyond, left >> np.uint64(step), left)
            place = place + beyond * step
        return place - bucket

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1."""
        width, size, universe = self.shape.tolist()
        values = np.asarray(values, np.int64)
        found = np.full(len(values), -1)
        rows = np.flatnonzero((values >= 0) & (values < universe))
        if not size or not len(rows):
            return found
        bucket = values[rows] >> width
        wanted = (values[rows] & ((1 << width) - 1)).astype(self.low.dtype)
        low = np.where(bucket > 0, self._bucket_end(np.maximum(bucket - 1, 0)), 0)
        high = end = self._bucket_end(bucket)
        while (low < high).any():
            middle = (low + high) >> 1
            less = self.low[np.minimum(middle, size - 1)] < wanted
            open_ = low < high
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        hit = (low < end) & (self.low[np.minimum(low, size - 1)] == wanted)
        found[rows[hit]] = low[hit]
        return found


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte per value and the 256 values that they stand for, with as many values each."""
    book = np.quantile(values, (np.arange(256) + 0.5) / 256) if len(values) else np.zeros(256)
    middle = (book[1:] + book[:-1]) / 2
    return np.searchsorted(middle, values).astype(np.uint8), book


def exact(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values as they are, coded by their places."""
    return np.arange(len(values), dtype=np.uint32), values


@dataclass
class Level:
    """The n-grams of one length."""

    nodes: EliasFano
    probability: np.ndarray
    probabilities: np.ndarray
    backoff: np.ndarray
    backoffs: np.ndarray


class NgramTrie:
    """Probabilities of words after up to two words, interpolated with those after fewer.

    ``unigrams`` holds the log10 probability of each word, words being numbers.
    """

    def __init__(self, unigrams: np.ndarray, backoff: np.ndarray, levels: list[Level]):
        self.unigrams, self.backoff, self.levels = unigrams, backoff, levels

    @classmethod
    def build(cls, unigrams: np.ndarray, counts: np.ndarray, ngrams: list[tuple[np.ndarray, np.ndarray]],
              discount: float = 0.5, coded=quantised) -> NgramTrie:
        """From word counts and, for each length from 2 on, the n-grams (one row each,
        sorted) with their counts.  Every context must be among the shorter n-grams.

        An n-gram's own share is its count less ``discount`` over its context's count;
        what this frees goes to all words, in proportion to their probabilities after
        the shorter context.  ``coded`` stores the values: :func:`quantised` or :func:`exact`.
        """
        trie = cls(unigrams, np.ones(len(unigrams)), [])
        contexts = counts
        for words, times in ngrams:
            size = len(unigrams)
            context = trie.node(words[:, :-1])
            share = (times - discount) / contexts[context]
            backoff = np.clip(1 - np.bincount(context, share, len(contexts)), 1e-9, 1)
            if trie.levels:
                trie.levels[-1].backoff, trie.levels[-1].backoffs = coded(backoff)
            else:
                trie.backoff = backoff
            nodes = EliasFano.of(context * size + words[:, -1], len(contexts) * size)
            none = np.zeros(len(times), np.uint8)
            trie.levels.append(Level(nodes, *coded(share), none, np.ones(256)))
            contexts = times
        return trie

    def node(self, words: np.ndarray) -> np.ndarray:
        """The place of n-grams (rows of word numbers) in their level; -1 for unknown ones."""
        at = words[:, 0]
        for level, word in zip(self.levels, words.T[1:], strict=False):
            known = (at >= 0) & (word >= 0)
            at = np.where(known, level.nodes.find(np.where(known, at * len(self.unigrams) + word, -1)), -1)
        return at

    def scores(self, words: np.ndarray) -> np.ndarray:
        """Log10 probability of the last word of each row after the others; all are known."""
        seen, left = self.shares(words)
        return np.log10(seen + left * 10 ** self.unigrams[words[:, -1]])

    def shares(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``seen`` and ``left`` of each row: its last word has the probability
        ``seen + left * p`` after the others, ``p`` being its probability alone.

        Negative numbers are words that the trie doesn't hold.
        """
        seen, left = np.zeros(len(words)), np.ones(len(words))
        for start in range(words.shape[1] - 1):
            depth = words.shape[1] - start - 2
            if depth >= len(self.levels):
                continue
            context, last, level = self.node(words[:, start:-1]), words[:, -1], self.levels[depth]
            known = np.flatnonzero(context >= 0)
            context, last = context[known], last[known]
            at = level.nodes.find(np.where(last >= 0, context * len(self.unigrams) + last, -1))
            hit = at >= 0
            seen[known[hit]] += left[known[hit]] * level.probabilities[level.probability[at[hit]]]
            above = self.levels[depth - 1] if depth else None
            left[known] *= above.backoffs[above.backoff[context]] if above else self.backoff[context]
        return seen, left


def _arrays(trie: NgramTrie) -> dict[str, np.ndarray]:
    out = {"unigrams": trie.unigrams, "backoff": trie.backoff}
    for k, level in enumerate(trie.levels):
        nodes = {f"{k}-{name}": getattr(level.nodes, name) for name in ("low", "high", "zeros", "shape")}
        out |= nodes | {f"{k}-{name}": getattr(level, name) for name in (
            "probability", "probabilities", "backoff", "backoffs")}
    return out


def save(trie: NgramTrie, folder: str) -> None:
    """Write each array of the trie to a file of its own in ``folder``."""
    for name, values in _arrays(trie).items():
        np.save(os.path.join(folder, f"{name}.npy"), values)


def load(folder: str) -> NgramTrie:
    """The trie in ``folder``, its arrays mapped into memory rather than read."""
    def array(name: str) -> np.ndarray:
        return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")
    levels = []
    while os.path.exists(os.path.join(folder, f"{len(levels)}-low.npy")):
        k = len(levels)
        nodes = EliasFano(*(array(f"{k}-{name}") for name in ("low", "high", "zeros", "shape")))
        levels.append(Level(nodes, *(array(f"{k}-{name}") for name in (
            "probability", "probabilities", "backoff", "backoffs"))))
    return NgramTrie(array("unigrams"), array("backoff"), levels)
