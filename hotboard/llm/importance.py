"""Drawing documents that resemble a target text, by importance resampling.

Every run of one to three words is hashed into a bucket.  A bucket's gain is
the log-ratio of its share in the target texts to its share in the corpus, and a
document's weight is the sum of its features' gains.  Weight plus Gumbel noise,
taken from a hash of the document's id, makes the highest scores a random draw
without replacement in proportion to the weights.

The cutoff of the draw is found without sorting the corpus: a quantile sketch
brackets it, exact counts outside the bracket confirm or widen it, and only the
rows inside are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotboard.operators.ordering import with_global_position

from .arrays import flat, lowered, word_spans
from .shared import stored

BUCKETS = 10_000
LENGTHS = 3  # words in the longest feature
OTHER = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
SHORT = 64  # bytes of words whose checksums are worked out together
BLOCK = 1 << 20  # words


def _byte_table() -> np.ndarray:
    """What each byte does to a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


BYTES = _byte_table()


def _zero_byte(crc: np.ndarray) -> np.ndarray:
    """A register after one more zero byte."""
    return BYTES[crc & np.uint32(255)] ^ (crc >> np.uint32(8))


def _moved(tables: np.ndarray, row: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """``crc`` after the zero bytes that row ``row`` of ``tables`` stands for."""
    return np.bitwise_xor.reduce([tables[row, k, (crc >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)])


def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """Registers after 0 to ``SHORT`` - 1 zero bytes, and after ``SHORT`` times each power of two."""
    tables = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(SHORT):
        tables.append(_zero_byte(tables[-1]))
    powers = [tables.pop()]
    for _ in range(32):
        powers.append(np.stack([_moved(powers[-1][None], 0, row) for row in powers[-1]]))
    return np.stack(tables), np.stack(powers)


SHIFTS, LONG_SHIFTS = _shift_tables()


def extended(crc: np.ndarray, length: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Checksums of joined strings: ``more`` is the checksum of what follows, ``length`` its bytes."""
    moved = _moved(SHIFTS, length % SHORT, crc)
    rest, power = length // SHORT, 0
    while rest.any():
        odd = np.flatnonzero(rest & 1)
        moved[odd] = _moved(LONG_SHIFTS, power, moved[odd])
        rest, power = rest >> 1, power + 1
    return moved ^ more


def word_checksums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32, length and text number of every word."""
    parts = [(np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for at, piece, starts, ends in word_spans(data, offsets, OTHER):
        length = ends - starts
        crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
        open_ = np.flatnonzero(length <= SHORT)
        for k in range(SHORT):
            open_ = open_[length[open_] > k]
            if not len(open_):
                break
            crc[open_] = _zero_byte(crc[open_] ^ piece[starts[open_] + k])
        crc ^= np.uint32(0xFFFFFFFF)
        for k in np.flatnonzero(length > SHORT).tolist():
            crc[k] = zlib.crc32(piece[starts[k]:ends[k]])
        text = np.searchsorted(offsets, starts + at, "right") - 1
        parts.append((crc, length.astype(np.int32), text.astype(np.int32)))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def features(crc: np.ndarray, length: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all features and the text that each is in, some at a time."""
    space = np.uint32(zlib.crc32(b" "))
    for at in range(0, len(crc), BLOCK):
        run = crc[at:at + BLOCK]
        yield run % np.uint32(BUCKETS), text[at:at + BLOCK]
        for k in range(1, LENGTHS):
            last = slice(at + k, at + k + BLOCK)
            size = len(crc[last])
            run = extended(_zero_byte(run[:size]) ^ space, length[last], crc[last])
            inside = text[at:at + size] == text[last]
            yield (run % np.uint32(BUCKETS))[inside], text[at:at + size][inside]


def _counted(batches):
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        data, offsets = flat(batch.column("text"))
        for bucket, _ in features(*word_checksums(lowered(data), offsets)):
            counts += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    found = (texts.select("text").mapInArrow(_counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for every document."""
    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            rows = len(offsets) - 1
            crc, length, text = word_checksums(lowered(data), offsets)
            weight, count = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            for bucket, owner in features(crc, length, text):
                sums = np.append(0, np.cumsum(gain[bucket]))
                bounds = np.searchsorted(owner, np.arange(rows + 1))
                weight += np.diff(sums[bounds])
                count += np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(text, minlength=rows)), pa.array(count), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long")


def cutoff(rows: DataFrame, wanted: int, total: int, accuracy: int = 10_000):
    """The last of the ``wanted`` first rows by score descending and doc_id, of ``total`` in all."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    margin = 2 / accuracy
    while True:
        share = 1 - wanted / total
        bounds = [max(0.0, share - margin), min(1.0, share + margin)]
        low, high = rows.agg(F.percentile_approx("score", bounds, accuracy).alias("bounds")).first()["bounds"]
        counts = rows.agg(F.count_if(F.col("score") > high).alias("above"),
                          F.count_if(F.col("score") >= low).alias("reached")).first()
        if counts["above"] < wanted <= counts["reached"]:
            inside = rows.where(F.col("score").between(low, high)).select("score", "doc_id")
            return with_global_position(inside, order).where(F.col("pos") == wanted - counts["above"]).first()
        margin *= 8


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts the drawn documents from the highest score (ties: the
    smaller id first) and is null for the others.  Words are runs of digits,
    letters and non-ASCII characters, A to Z in lower case.  Null and empty
    texts have no feature and weigh 0.  Repeated rows each take part and each
    give a row; a null id counts as an empty one and comes last in ties.  Other
    columns are ignored.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = stored(weighted(docs, gain).withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("n_words") >= least_words)
    total = able.count()
    wanted = total * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = cutoff(able, wanted, total)
    before = F.col("doc_id") <= F.lit(last["doc_id"]) if last["doc_id"] is not None else F.lit(True)
    first = F.coalesce((F.col("n_words") >= least_words) & (
        (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & before)), F.lit(False))
    ranked = with_global_position(
        scored.where(first).select(*columns),
        [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight"), F.asc("n_features")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~first).select(*columns, F.lit(None).cast("long").alias("rank")))
