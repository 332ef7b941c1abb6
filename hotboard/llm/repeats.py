"""Removing long passages that occur more than once anywhere in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts at
another place, in the same text or in another one.

*Finding candidates.*  Each string of ``length`` bytes names the substring of
``ANCHOR`` bytes in it with the smallest hash, so equal strings name equal
anchors.  A run of neighbouring strings with the same anchor is a *piece*.
Anchors that occur once are out; pieces that occur twice go as a whole.

*Suffix sort.*  What is left are different pieces around the same anchor.
They are sorted twice by a mergesort, once by the suffix that begins at the
anchor and once by the reversed prefix that ends there.  Two suffixes are
compared through hashes of their prefixes: a binary search finds the common
extension in a logarithmic number of steps, and neighbours in the sorted
order are verified byte by byte.  The common extensions of neighbours then
tell which pieces agree ``a`` bytes to the left and ``length - a`` bytes to
the right of the anchor, for every ``a``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import PrefixHash, binaries, flat, mix, ragged, slices
from .grouping import in_blocks, whole_groups
from .near_duplicates import text_key
from .shared import stored

LENGTH = 200
ANCHOR = 64
PART = 1 << 16  # different pieces around one anchor that are sorted together


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span, least = 1, values
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _pieces(length: int):
    """Rows (anchor, piece, key, at): ``at`` packs the piece's first byte, its number
    of strings and the anchor's distance from the first byte."""
    width = length - ANCHOR + 1

    def cut(data, offsets, keys):
        if len(data) < length:
            return [np.zeros(0, np.int64)] * 4
        hashes = PrefixHash(data)
        at = np.arange(len(data) - ANCHOR + 1)
        grams = mix(hashes.of(at, at + ANCHOR))
        bits = np.uint64(max(1, int(len(data)).bit_length()))
        ranked = (grams >> bits << bits) | at.astype(np.uint64)
        chosen = (_smallest(ranked, width) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        row = np.searchsorted(offsets, np.arange(len(chosen)), "right") - 1
        inside = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[row + 1])
        chosen = chosen[inside]
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        count = np.diff(np.append(first, len(chosen)))
        start, chosen = inside[first], chosen[first]
        piece = mix(hashes.of(start, start + count + length - 1)
                    + mix((chosen - start) * 256 + count))
        at = ((start - offsets[row[start]]) << 16) | (count << 8) | (chosen - start)
        return grams[chosen].view(np.int64), piece.view(np.int64), keys[row[start]], at

    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for row, end in slices(offsets):
                columns = cut(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row],
                              keys[row:end])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns],
                                                 ["anchor", "piece", "key", "at"])
    return run


def _texts_of_pieces(length: int):
    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            wanted = batch.column("wanted")
            count = np.diff(wanted.offsets.to_numpy())
            rows = wanted.flatten()
            at = rows.field("at").to_numpy()
            start = np.repeat(offsets[:-1], count) + (at >> 16)
            size = ((at >> 8) & 255) + length - 1
            for low in range(0, len(at), 1 << 16):
                part = slice(low, low + (1 << 16))
                bounds = np.append(0, np.cumsum(size[part]))
                yield pa.RecordBatch.from_arrays(
                    [rows.field("anchor")[part], pa.array(np.repeat(batch.column("key").to_numpy(), count)[part]),
                     rows.field("at")[part], rows.field("different")[part],
                     binaries(data[ragged(start[part], size[part])], bounds)],
                    ["anchor", "key", "at", "different", "bytes"])
    return run


class Suffixes:
    """Suffixes of pieces of text, sorted within groups by comparing prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray):
        self.data, self.starts, self.sizes = np.append(data, np.uint8(0)), starts, ends - starts
        self.group, self.hashes = group, PrefixHash(data)
        self.order = self._sorted()
        self.common = self._verified()

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The length of the common prefix, by binary search over hashed prefixes."""
        low, high = np.zeros(len(i), np.int64), np.minimum(self.sizes[i], self.sizes[j])
        a, b = self.starts[i], self.starts[j]
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix i comes before j, equals it or comes after it."""
        common = self.extension(i, j)
        ended_i, ended_j = common == self.sizes[i], common == self.sizes[j]
        end = len(self.data) - 1
        a = self.data[np.where(ended_i, end, self.starts[i] + common)].astype(np.int64)
        b = self.data[np.where(ended_j, end, self.starts[j] + common)].astype(np.int64)
        return np.sign(np.where(ended_i, -1, a) - np.where(ended_j, -1, b))

    def _sorted(self) -> np.ndarray:
        """A mergesort of all groups at once.  Each element's place in a merged run is
        its place in its own run plus its rank in the other one."""
        total = len(self.group)
        order = np.arange(total)
        first = np.searchsorted(self.group, self.group, "left")
        end = np.searchsorted(self.group, self.group, "right")
        width = 1
        while True:
            place = np.flatnonzero(end - first > width)
            if not len(place):
                return order
            base = first[place]
            run = (place - base) // width
            left = run % 2 == 0
            own = base + run * width
            other = np.where(left, own + width, own - width)
            low = np.minimum(other, end[place])
            high = np.minimum(other + width, end[place])
            other = low.copy()
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                sign = self.before(order[middle], order[place[open_]])
                smaller = (sign < 0) | ((sign == 0) & ~left[open_])
                low[open_] = np.where(smaller, middle + 1, low[open_])
                high[open_] = np.where(smaller, high[open_], middle)
            merged = order.copy()
            merged[np.where(left, own, own - width) + (place - own) + (low - other)] = order[place]
            order = merged
            width *= 2

    def _verified(self) -> np.ndarray:
        """The common prefix of each suffix and the one sorted before it (-1 for the
        first of a group), after a look at the bytes themselves."""
        i, j = self.order[:-1], self.order[1:]
        near = np.flatnonzero(self.group[i] == self.group[j])
        common = np.full(len(self.order), -1)
        found = self.extension(i[near], j[near])
        common[near + 1] = found
        a, b = (self.data[ragged(self.starts[x[near]], found)] for x in (i, j))
        if (a != b).any():
            raise ValueError("two different strings of a corpus have the same 64-bit hash")
        return common

    def classes(self, size: int) -> np.ndarray:
        """A number per suffix, equal for those that share their first ``size`` bytes."""
        number = np.empty(len(self.order), np.int64)
        number[self.order] = np.cumsum(self.common < size)
        return number


def _repeated(length: int):
    """Spans (key, start, end) of the strings that two pieces around one anchor share."""
    def run(batches):
        for table, end in whole_groups(batches, ["anchor", "low", "high"]):
            data, offsets = flat(table.column("bytes"))
            at = table.column("at").to_numpy()
            left, count = at & 255, (at >> 8) & 255
            anchor = offsets[:-1] + left
            right = Suffixes(data, anchor, offsets[1:], end)
            back = Suffixes(data[::-1], len(data) - anchor, len(data) - offsets[:-1], end)
            keys, spans = table.column("key").to_numpy(), []
            for distance in range(length - ANCHOR + 1):
                rows = np.flatnonzero((left - distance >= 0) & (left - distance < count))
                both = (right.classes(length - distance)[rows] * (len(at) + 1)
                        + back.classes(distance)[rows])
                _, number, times = np.unique(both, return_inverse=True, return_counts=True)
                again = rows[times[number] > 1]
                spans.append(np.stack([again, (at[again] >> 16) + left[again] - distance]))
            row, start = np.concatenate(spans, axis=1)
            order = np.lexsort((start, row))
            row, start = row[order], start[order]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-9) != 1))
            last = np.append(first[1:], len(row)) - 1 if len(row) else first
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row[first]]), pa.array(start[first]), pa.array(start[last] + length)],
                ["key", "start", "end"])
    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans ``(key, start, end)`` to remove from the texts with that
    :func:`.near_duplicates.text_key`; spans may overlap."""
    texts = docs.select(text_key().alias("key"), "text")
    pieces = texts.mapInArrow(_pieces(length), "anchor long, piece long, key long, at long")
    often = pieces.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1")
    found = stored(pieces.join(often.select("anchor"), "anchor"))
    kinds = stored(found.groupBy("anchor", "piece").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "at")).alias("one")))
    span = [F.shiftright("at", 16).alias("start"),
            (F.shiftright("at", 16) + F.shiftright("at", 8).bitwiseAND(F.lit(255)) + (length - 1)).alias("end")]
    whole = (found.join(kinds.where("times > 1").select("anchor", "piece"), ["anchor", "piece"])
             .select("key", *span).distinct())
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    wanted = (kinds.join(mixed, "anchor").select("one.key", F.struct("anchor", "one.at", "different").alias("piece"))
              .groupBy("key").agg(F.collect_list("piece").alias("wanted")))
    cut = (texts.join(wanted, "key").dropDuplicates(["key"]).select("key", "text", "wanted")
           .mapInArrow(_texts_of_pieces(length),
                       "anchor long, key long, at long, different long, bytes binary"))
    blocks = in_blocks(cut, "anchor", "key", F.ceil(F.col("different") / PART))
    shared = (blocks.select("anchor", "low", "high", "key", "at", "bytes")
              .mapInArrow(_repeated(length), "key long, start long, end long"))
    return whole.unionByName(shared)


def _cut(text: np.ndarray, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What stays of a text's bytes, how many go and in how many runs."""
    parts, reached, removed, runs = [], 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if start > reached or not runs:
            parts.append(text[reached:start])
            runs += 1
            reached = start
        removed += max(0, end - reached)
        reached = max(reached, end)
    return b"".join(p.tobytes() for p in [*parts, text[reached:]]), removed, runs


def _kept(batches):
    for batch in batches:
        data, offsets = flat(batch.column("text"))
        out = []
        for start, end, spans in zip(offsets[:-1], offsets[1:], batch.column("spans").to_pylist(), strict=True):
            kept, removed, runs = _cut(data[start:end], spans)
            out.append((end - start, removed, runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _spans_by_text(docs: DataFrame, length: int) -> DataFrame:
    return (repeated_spans(docs, length).groupBy("key")
            .agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """One row per document: its id, ``n_bytes`` of its UTF-8 text, ``n_removed`` of
    them in ``n_spans`` maximal runs, ``kept_sha256`` and the ``kept`` bytes.

    Null and empty texts have no bytes; texts shorter than ``length`` keep all.
    Of repeated rows with ``length`` bytes or more nothing stays, as each
    repeats the other.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(text_key().alias("key"), F.col(id_column).alias("id"), "text")
            .join(_spans_by_text(docs, length), "key", "left").select("id", "text", "spans")
            .mapInArrow(_kept, f"id {kind}, n_bytes long, n_removed long, n_spans long, "
                               "kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_column))


def trimmed(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows and columns stay.

    Bytes of characters that a cut splits go with it.  Null texts stay null.
    """
    columns = docs.columns

    def run(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            column, spans = batch.column(place), batch.column("__spans").to_pylist()
            texts = column.to_pylist()
            for row, own in enumerate(spans):
                if own and texts[row]:
                    kept = _cut(np.frombuffer(texts[row].encode(), np.uint8), own)[0]
                    texts[row] = kept.decode(errors="ignore")
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).select(columns)
    spans = _spans_by_text(docs, length).select(F.col("key").alias("__key"), F.col("spans").alias("__spans"))
    return (docs.join(spans, text_key() == F.col("__key"), "left").drop("__key")
            .mapInArrow(run, docs.schema))
