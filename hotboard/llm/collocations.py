"""Mining collocations: words that occur together more often than their parts suggest.

Words, pairs and triples are counted exactly, per language.  A word's id is a
hash of language and word that is verified to differ for all words of the corpus,
cut to as few bytes as that allows.  Pairs and triples are packed from these ids
and counted in quotient filters (:mod:`.quotient_filter`), which tasks send out by
shard and which merge there.

No phrase is more frequent than its parts.  Pairs are therefore counted among
frequent words and triples among frequent pairs, as far as a bitmap of fixed
size tells them: it knows every frequent part and lets some others pass, whose
phrases drop out once they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrays import PrefixHash, binaries, flat, lowered, mix, ragged, word_spans
from .quotient_filter import counted, filters, merged, permuted
from .shared import stored

LEAST = 10  # occurrences of a phrase
BITS = 26  # the bitmap of frequent parts has 2**BITS bits
STOPS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))  # end a piece of text; no phrase crosses them
GAPS = STOPS | np.isin(np.arange(256), list(b" \t"))
LONG = 64  # bytes of words whose ids are worked out together
HELD = 1 << 21  # n-grams that a task counts before it sends them out
PARTS = 64  # parts of a language whose phrases are ranked apart first
WIDTHS = (6, 7, 8)  # bytes of a word id


def _digest(word: bytes, seed: int) -> int:
    return int.from_bytes(blake2b(word, digest_size=8, key=seed.to_bytes(8, "little")).digest(), "little")


def _languages(column: pa.Array, seed: int) -> np.ndarray:
    """A hash of each row's language."""
    coded = column.dictionary_encode()
    names = [_digest(name.encode(), seed) for name in coded.dictionary.to_pylist()]
    return np.array(names, np.uint64)[coded.indices.to_numpy()]


def _words(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per range of a batch's bytes: the bytes, words' starts and ends, their ids, texts and pieces."""
    data, offsets = flat(batch.column("text"))
    data, language = lowered(data), _languages(batch.column("lang"), seed)
    codes = mix(np.arange(256) + (seed << 8))
    stops = 0
    for at, piece, starts, ends in word_spans(data, offsets, GAPS):
        ids = PrefixHash(piece, codes).of(starts, ends) + (ends - starts).astype(np.uint64)
        for k in np.flatnonzero(ends - starts > LONG).tolist():
            ids[k] = _digest(piece[starts[k]:ends[k]].tobytes(), seed)
        text = np.searchsorted(offsets, starts + at, "right") - 1
        places = np.flatnonzero(STOPS[piece])
        yield piece, starts, ends, mix(ids + language[text]), text, stops + np.searchsorted(places, starts)
        stops += len(places)


def _word_counts(seed: int):
    def run(batches):
        for batch in batches:
            for piece, starts, ends, ids, text, _ in _words(batch, seed):
                different, index, times = np.unique(ids, return_index=True, return_counts=True)
                size = (ends - starts)[index]
                word = binaries(piece[ragged(starts[index], size)], np.append(0, np.cumsum(size)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(text[index])), word.cast(pa.string()),
                     pa.array(different.view(np.int64)), pa.array(times)], ["lang", "word", "id", "n"])
    return run


def word_table(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """``(lang, word, id, n)`` for every word, the seed of the ids and their width in bytes.

    Ids are unique: where two words share one, the next width or seed is taken.
    """
    seed = 0
    while True:
        words = stored(docs.mapInArrow(_word_counts(seed), "lang string, word string, id long, n long")
                       .groupBy("lang", "word").agg(F.first("id").alias("id"), F.sum("n").alias("n")))
        total = words.count()
        for width in WIDTHS:
            own = F.shiftrightunsigned("id", 64 - 8 * width)
            if total**2 < 2**(8 * width) and words.select(own.alias("id")).distinct().count() == total:
                return words.withColumn("id", own), seed, width
        seed += 1


def _bitmap(ids: DataFrame) -> np.ndarray:
    """Bits that are set at the places in column ``slot``: 2**BITS of them, whatever the number of rows."""
    rows = (ids.groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def _slots(first: np.ndarray, width: int) -> np.ndarray:
    """Places in the bitmap by the first part of permuted keys."""
    return first >> np.uint64(8 * width - BITS)


def _set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _ngram_filters(size: int, seed: int, width: int, dealt: int, frequent):
    """Filters of the runs of ``size`` words whose parts of one word less may be frequent."""
    def run(batches):
        held, total, bits = [], 0, frequent.value

        def sent():
            columns = [np.concatenate(column) for column in zip(*held, strict=True)]
            shards, packed = zip(*filters(*counted(columns, None), width, dealt), strict=True)
            for at in range(0, len(shards), 64):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards[at:at + 64]), pa.array(packed[at:at + 64], pa.binary())], ["shard", "filter"])
        for batch in batches:
            last = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
            for _, _, _, ids, text, piece in _words(batch, seed):
                # the words before this range may begin phrases that end in it
                ids, text, piece = (np.concatenate(pair) for pair in zip(
                    last, (ids >> np.uint64(64 - 8 * width), text, piece), strict=True))
                last = [column[len(column) - min(size - 1, len(column)):] for column in (ids, text, piece)]
                count = max(0, len(ids) - size + 1)
                whole = (text[:count] == text[size - 1:]) & (piece[:count] == piece[size - 1:])
                part = _set(bits, _slots(permuted([ids[k:k + count + 1] for k in range(size - 1)], width), width))
                at = np.flatnonzero(whole & part[:-1] & part[1:]) if count else np.zeros(0, np.int64)
                columns = [ids[at + k] for k in range(size)]
                held.append([permuted(columns, width), *columns[1:]])
                total += len(at)
                if total >= HELD:
                    yield from sent()
                    held, total = [], 0
        if total:
            yield from sent()
    return run


def _merged(size: int, width: int, dealt: int, least: int):
    def run(table: pa.Table) -> pa.Table:
        columns, counts = merged((data.as_py() for data in table.column("filter")),
                                 table.column("shard")[0].as_py(), size, width, dealt)
        keep = counts >= least
        columns = [column[keep] for column in columns]
        ids = [permuted(columns, width), *columns[1:]]
        return pa.table([*(pa.array(column.view(np.int64)) for column in ids), pa.array(counts[keep]),
                         pa.array(_slots(columns[0], width).view(np.int64))],
                        [*(f"w{k + 1}" for k in range(size)), "n", "slot"])
    return run


def _phrases(docs: DataFrame, size: int, seed: int, width: int, dealt: int, parts: DataFrame, least: int) -> DataFrame:
    """``(w1, .., n, slot)`` for the runs of ``size`` words that occur ``least`` times."""
    frequent = docs.sparkSession.sparkContext.broadcast(_bitmap(parts))
    schema = ", ".join(f"w{k + 1} long" for k in range(size)) + ", n long, slot long"
    return stored(docs.mapInArrow(_ngram_filters(size, seed, width, dealt, frequent), "shard long, filter binary")
                  .groupBy("shard").applyInArrow(_merged(size, width, dealt, least), schema))


def _score(whole: Column, left: Column, right: Column) -> Column:
    """A million times ``whole`` squared over ``left`` times ``right``, rounded down, exactly."""
    million, whole, left, right = (x.cast(f"decimal({size},0)") for x, size in (
        (F.lit(1000000), 7), (whole, 15), (left, 18), (right, 18)))
    return F.call_function("div", million * whole * whole, left * right)


def collocations(docs: DataFrame, least: int = LEAST, top: int = 2000, within: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how much their parts belong together.

    One row per phrase: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the parts left and right of the cut that gives the lowest score,
    ``n`` words in the language, and ``score``, a million times a*a / (l*r) rounded
    down.  Phrases occur at least ``least`` times, do not cross ``. , ; : ! ?`` or
    the end of a line, and are not part of a longer one that makes up ``within``
    percent of their occurrences.  Ties go to the higher count, then to the
    phrase in byte order.

    A to Z count in lower case.  Null texts count as empty; a null language is
    ``und``.  Repeated rows count each time; other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, seed, width = word_table(docs)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    dealt = next(k for k in (1, 2, 3) if k == 3 or size <= 2**(21 + 8 * k))
    frequent = words.where(F.col("n") >= least)
    slots = frequent.select(F.shiftrightunsigned("id", 8 * width - BITS).alias("slot"))
    pairs = _phrases(docs, 2, seed, width, dealt, slots, least)
    triples = _phrases(docs, 3, seed, width, dealt, pairs.select("slot"), least)

    first, second = (frequent.select(F.col("id").alias(f"w{k}"), "lang", F.col("word").alias(f"word{k}"),
                                     F.col("n").alias(f"n{k}")) for k in (1, 2))
    pairs = stored(pairs.drop("slot").join(first, "w1").join(second.drop("lang"), "w2"))
    longer = (triples.select("w1", "w2", "n").unionAll(triples.select("w2", "w3", "n"))
              .groupBy("w1", "w2").agg(F.max("n").alias("longer")))
    two = (pairs.join(longer, ["w1", "w2"], "left")
           .where(100 * F.coalesce("longer", F.lit(0)) < within * F.col("n"))
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"),
                   F.col("n1").alias("l"), F.col("n2").alias("r"), _score(F.col("n"), F.col("n1"), F.col("n2")).alias("score")))
    left = pairs.select("w1", "w2", "lang", F.concat_ws(" ", "word1", "word2").alias("begin"), "n1", F.col("n").alias("n12"))
    right = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"),
                         F.col("n").alias("n23"), F.col("n2").alias("n3"))
    early, late = _score(F.col("n"), F.col("n1"), F.col("n23")), _score(F.col("n"), F.col("n12"), F.col("n3"))
    three = (triples.join(left, ["w1", "w2"]).join(right, ["w2", "w3"])
             .withColumn("early", early).withColumn("late", late)
             .select("lang", F.concat_ws(" ", "begin", "word3").alias("phrase"), F.col("n").alias("a"),
                     F.when(F.col("early") <= F.col("late"), F.col("n1")).otherwise(F.col("n12")).alias("l"),
                     F.when(F.col("early") <= F.col("late"), F.col("n23")).otherwise(F.col("n3")).alias("r"),
                     F.least("early", "late").alias("score")))
    best = two.unionAll(three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):  # the best of each part first, so that no task ranks a whole language
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("total").alias("n"), "score")
