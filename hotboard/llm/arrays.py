"""Columns of text as flat numpy arrays: words, hashes, ragged rows.

A batch of texts is one array of UTF-8 bytes and the offsets at which the
texts start, so splitting and hashing cost a few array passes per batch
instead of a Python call per word.  Words are maximal runs of bytes other
than space and \\t \\n \\v \\f \\r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    z = np.asarray(values, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257))


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(kind).fill_null(b"" if kind == pa.large_binary() else "")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes, one row at least."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def lowered(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; other bytes as they are."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def words(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = WHITE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word
    (with the total at the end).  ``white`` tells of each byte whether it parts words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~white[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = WHITE, size: int = 1 << 22
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of a batch by ranges of about ``size`` bytes, which cut long texts but no word.

    Each range comes as its first place in ``data``, its bytes, and where the
    words in it start and end, counted from that place.
    """
    at = 0
    while at < len(data):
        end = at + size
        while end < len(data):
            text = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            gaps = np.flatnonzero(white[data[max(at, end - size):end]])
            cut = max(text, max(at, end - size) + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut > at:
                end = cut
                break
            end += size
        end = min(end, len(data))
        edges = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")]
        piece = data[at:end]
        starts, ends, _ = words(piece, edges - at, white)
        yield at, piece, starts, ends
        at = end


class PrefixHash:
    """Polynomial hashes of all prefixes of some bytes; any substring's hash in O(1)."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        size = len(data) + 1
        powers = np.full(size, BASE, np.uint64)
        self._inverse = np.full(size, BASE_INVERSE, np.uint64)
        powers[0] = self._inverse[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self._inverse, out=self._inverse)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(codes[data] * powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and for each text the index of its first word."""
    parts, firsts, total = [], [np.zeros(1, np.int64)], 0
    for row, end in slices(offsets):
        piece = data[offsets[row]:offsets[end]]
        starts, ends, first = words(piece, offsets[row:end + 1] - offsets[row])
        parts.append(mix(PrefixHash(piece).of(starts, ends) + (ends - starts).astype(np.uint64)))
        firsts.append(first[1:] + total)
        total += len(starts)
    return np.concatenate(parts or [np.zeros(0, np.uint64)]), np.concatenate(firsts)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all elements of the ranges ``start .. start + length``, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words of each text, and each text's first run.

    A text of fewer words has one run, of all its words (none: the empty run).
    """
    counts = np.diff(first)
    runs = np.maximum(counts - size + 1, 1)
    starts = np.cumsum(runs) - runs
    at = ragged(first[:-1], runs)
    end = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.append(hashes, np.uint64(0))
    for k in range(size):
        there = at + k < end
        out = mix(out + np.where(there, padded[np.minimum(at + k, len(hashes))], np.uint64(k)))
    return out, np.append(starts, len(at))


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows of a flat array as a binary column; ``offsets`` count elements."""
    at = np.asarray(offsets, np.int64) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at) - 1,
        [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def distinct_words(data: np.ndarray, offsets: np.ndarray
                   ) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The different words of a batch, each word's number among them, each word's
    hash, and for each text the index of its first word."""
    hashes, first = word_hashes(data, offsets)
    starts, ends, _ = words(data, offsets)
    _, index, number = np.unique(hashes, return_index=True, return_inverse=True)
    size = (ends - starts)[index]
    column = binaries(data[ragged(starts[index], size)], np.append(0, np.cumsum(size)))
    return column.cast(pa.string()).to_pylist(), number, hashes, first
