"""Lossless counters of packed n-grams: counting quotient filters in numpy.

A word id is a number of ``width`` bytes, and an n-gram's key is its ids side by
side.  The key is permuted invertibly: a hash of the later ids is added to the
first one by exclusive or, so that keys spread evenly however frequent a word
is.  The top bytes of the permuted key are the quotient, the others the remainder.

The first bytes of the quotient name a shard, and a filter holds keys of one
shard in order.  If it is large, one more byte of the quotient is kept as the
lengths of the runs of equal quotients.  A key then costs its remainder and a
counter of one byte; larger counts overflow into a list.  Nothing is rounded or
merged by chance: every n-gram and its count can be read back.  Filters of one
shard from any number of tasks merge by adding up the counters of equal keys.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from .arrays import mix

FULL = 255  # a counter with this value continues in the list of large counts
MANY = 1024  # keys from which a filter keeps run lengths


def permuted(ids: list[np.ndarray], width: int) -> np.ndarray:
    """The first id mixed with the others; applied to the result it gives the first id back."""
    rest = np.zeros(len(ids[0]), np.uint64)
    for column in ids[1:]:
        rest = mix(rest + column)
    return ids[0] ^ (rest >> np.uint64(64 - 8 * width))


def counted(columns: list[np.ndarray], counts: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows of ``columns`` in order, each once, with the sum of their counts (None: one each)."""
    order = np.argsort(columns[0])
    rows = [column[order] for column in columns]
    same = rows[0][1:] == rows[0][:-1]
    differs = np.zeros(len(same), bool)
    for column in rows[1:]:
        differs |= column[1:] != column[:-1]
    if (same & differs).any():  # different keys share a first part: order by all parts
        order = np.lexsort(columns[::-1])
        rows = [column[order] for column in columns]
        same = rows[0][1:] == rows[0][:-1]
        for column in rows[1:]:
            same &= column[1:] == column[:-1]
    first = np.flatnonzero(np.append(True, ~same))[:len(order)]
    if counts is None:
        total = np.diff(np.append(first, len(order)))
    else:
        total = np.add.reduceat(counts[order], first) if len(order) else counts
    return [column[first] for column in rows], total


@dataclass
class QuotientFilter:
    """Keys in order.  ``runs`` has the length of each quotient's run, ``remainders`` the
    rest of each key, ``counters`` and ``large`` the counts."""

    runs: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray
    large: np.ndarray

    @classmethod
    def of(cls, columns: list[np.ndarray], counts: np.ndarray, width: int, dealt: int) -> QuotientFilter:
        """From the parts of permuted keys in order, all of one shard of ``dealt`` bytes."""
        runs = np.array([len(counts)], np.uint32)
        gone = dealt
        if len(counts) >= MANY:
            quotient = (columns[0] >> np.uint64(8 * (width - dealt - 1))) & np.uint64(255)
            runs = np.bincount(quotient.astype(np.int64), minlength=256).astype(np.uint32)
            gone += 1
        parts = [column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width - gone * (k == 0)]
                 for k, column in enumerate(columns)]
        return cls(runs, np.concatenate(parts, 1), np.minimum(counts, FULL).astype(np.uint8),
                   counts[counts >= FULL].astype(np.int64))

    def items(self, shard: int, words: int, width: int, dealt: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The parts of the permuted keys, and their counts."""
        gone = dealt + (len(self.runs) > 1)
        columns, at = [], 0
        for k in range(words):
            size = width - gone * (k == 0)
            column = np.zeros((len(self.counters), 8), np.uint8)
            column[:, :size] = self.remainders[:, at:at + size]
            columns.append(column.view("<u8").ravel().astype(np.uint64))
            at += size
        quotient = np.repeat(np.arange(len(self.runs)) + len(self.runs) * shard, self.runs).astype(np.uint64)
        columns[0] |= quotient << np.uint64(8 * (width - gone))
        counts = self.counters.astype(np.int64)
        counts[self.counters == FULL] = self.large
        return columns, counts

    def packed(self) -> bytes:
        """The filter as bytes."""
        sizes = np.array([len(self.counters), len(self.large), len(self.runs)], np.int64)
        return b"".join(part.tobytes() for part in (sizes, self.large, self.runs, self.counters, self.remainders))

    @classmethod
    def unpacked(cls, data: bytes) -> QuotientFilter:
        """The filter that :meth:`packed` wrote."""
        size, large, runs = np.frombuffer(data, np.int64, 3).tolist()
        at = 24 + 8 * large
        counters = at + 4 * runs
        rest = np.frombuffer(data, np.uint8, offset=counters + size) if size else np.zeros(0, np.uint8)
        return cls(np.frombuffer(data, np.uint32, runs, at), rest.reshape(size, len(rest) // max(1, size)),
                   np.frombuffer(data, np.uint8, size, counters), np.frombuffer(data, np.int64, large, 24))


def filters(columns: list[np.ndarray], counts: np.ndarray, width: int, dealt: int) -> Iterator[tuple[int, bytes]]:
    """Permuted keys in order as one packed filter per shard."""
    shard = (columns[0] >> np.uint64(8 * (width - dealt))).astype(np.int64)
    bounds = [*np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))[:len(shard)].tolist(), len(shard)]
    for at, end in itertools.pairwise(bounds):
        own = QuotientFilter.of([column[at:end] for column in columns], counts[at:end], width, dealt)
        yield int(shard[at]), own.packed()


def merged(packed: Iterable[bytes], shard: int, words: int, width: int, dealt: int, block: int = 1 << 21
           ) -> tuple[list[np.ndarray], np.ndarray]:
    """Permuted keys of one shard's filters with the sums of their counters.

    Filters are read one after another and added up whenever ``block`` keys have come together.
    """
    columns, counts = [np.zeros(0, np.uint64)] * words, np.zeros(0, np.int64)
    held, size = [], 0

    def added():
        parts, totals = zip(*[(columns, counts), *held], strict=True)
        return counted([np.concatenate(part) for part in zip(*parts, strict=True)], np.concatenate(totals))
    for data in packed:
        held.append(QuotientFilter.unpacked(data).items(shard, words, width, dealt))
        size += len(held[-1][1])
        if size >= max(block, len(counts)):
            columns, counts = added()
            held, size = [], 0
    return added() if held else (columns, counts)
