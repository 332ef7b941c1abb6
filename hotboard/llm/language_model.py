"""Scoring texts with a language model learnt from the corpus.

Every word and every run of two or three words of the training documents is
counted, however rare.  A word in a text is predicted from the two before it,
and all that this needs is found by the middle one of the three.  So the texts
are taken apart into runs of three words, dealt into shards by middle word;
each shard learns an :class:`.NgramTrie` from its training runs and scores all
its runs with it; and the scores are put together again by document.  A word so frequent
that its runs would overfill a shard is dealt over several, by the word before
it, and each of these gets the counts of all pairs that the word begins.

Common words travel as numbers.  Rare ones travel as hashes, and their counts stay
distributed and are joined to the texts that hold them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import binaries, flat, lowered, mix, ragged, slices, word_hashes
from .ngram_trie import NgramTrie, exact
from .shared import stored

COMMON = 1 << 20  # how many of the most frequent words travel as numbers, at most
SHARD = 1 << 22  # bytes of text whose words are scored together, on average
CROWDED = 1 << 18  # a word with more occurrences, or a 320th of all, is dealt over several shards
SMOOTHING = 0.1
END = int(mix(np.array([2**63]))[0])  # the token after each text
RARE, NONE = 2**24 - 1, 2**24 - 2  # instead of a common word's number: another word, no word


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per token, the end of each text included, and each text's first token."""
    hashes, first = word_hashes(lowered(data), offsets)
    return np.insert(hashes, first[1:], np.uint64(END)), first + np.arange(len(first))


def _words(batches):
    for batch in batches:
        values, times = np.unique(tokens(*flat(batch.column("text")))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], ["word", "n"])


class Lexicon:
    """Common words, numbered from the most frequent on, and the shards of their runs."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, shards: int, crowded: int):
        words = words.view(np.uint64)
        rank = np.lexsort([words, -counts])
        self.hashes, self.counts, self.shards = words[rank], counts[rank], shards
        order = np.argsort(self.hashes)
        self.words, self.number = self.hashes[order], order.astype(np.int32)
        self.parts = -(-self.counts[self.counts > crowded] // crowded)  # of the crowded words, which come first

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers, or ``RARE``."""
        if not len(self.words):
            return np.full(len(hashes), RARE, np.int32)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.number[at], np.int32(RARE))

    def shard(self, middle: np.ndarray, part: np.ndarray | int = 0) -> np.ndarray:
        """Where a part of the runs around a word (given by its hash) is scored."""
        return (mix(middle + np.asarray(part, np.uint64)) % np.uint64(self.shards)).astype(np.int64)


def _packed(shard, numbers, hashes, values, shards: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Rows of words, one packed record for each shard that has any: the shards, and
    the words' numbers in three bytes, the rare words' hashes and the values."""
    order = np.argsort(shard.astype(np.uint16 if shards < 2**16 else np.int64), kind="stable")
    numbers, hashes = numbers[order], hashes[order]
    found = np.flatnonzero(np.bincount(shard, minlength=shards))
    ends = np.append(0, np.cumsum(np.bincount(shard, minlength=shards))[found])
    rare = numbers == RARE
    width = numbers.shape[1]
    return found, [binaries(numbers.astype(np.uint16).ravel(), ends * width),
                   binaries((numbers >> 16).astype(np.uint8).ravel(), ends * width),
                   binaries(hashes[rare], np.append(0, np.cumsum(rare.sum(1)))[ends]),
                   binaries(values[order], ends)]


def _unpacked(table, width: int) -> np.ndarray:
    """The words of packed records: numbers of common ones, negative hashes of the others, ``NONE``."""
    words = flat(table.column("low"))[0].view(np.uint16) + (flat(table.column("high"))[0].astype(np.int64) << 16)
    words[words == RARE] = flat(table.column("rare"))[0].view(np.int64) | np.int64(-2**63)
    return words.reshape(-1, width)


RUNS = "shard int, slice long, held_out boolean, low binary, high binary, rare binary, value binary"


def _runs(lexicon, total: float):
    """Each token with the two before it, by shard, and a row per text with what its words say alone."""
    def run(batches):
        known = lexicon.value
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for begin, stop in slices(offsets):
                for row in range(begin, stop, 2**16):
                    end = min(stop, row + 2**16)
                    hashes, first = tokens(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
                    number = known.find(hashes)
                    text = np.repeat(np.arange(end - row), np.diff(first))
                    place = np.arange(len(text)) - first[text]
                    before = [np.where(place >= k, np.roll(number, k), NONE) for k in (2, 1)]
                    one, two = np.roll(hashes, 2), np.roll(hashes, 1)
                    # Without a word before it, a run may lie in any part of its middle word.
                    part = np.where(place >= 2, one, hashes)
                    crowded = np.flatnonzero(before[1] < len(known.parts))
                    parts = np.zeros(len(text), np.uint64)
                    parts[crowded] = mix(part[crowded]) % known.parts[before[1][crowded]].astype(np.uint64)
                    shard = known.shard(np.where(place >= 1, two, hashes), parts)
                    for fold in (False, True):
                        own = np.flatnonzero(held[row:end][text] == fold)
                        found, columns = _packed(
                            shard[own], np.stack([*before, number], 1)[own], np.stack([one, two, hashes], 1)[own],
                            text[own].astype(np.uint16), known.shards)
                        size = len(found)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found.astype(np.int32)), pa.array(np.full(size, row_id)),
                             pa.array(np.full(size, fold)), *columns,
                             pa.nulls(size, batch.column("doc_id").type),
                             *[pa.nulls(size, kind) for kind in (pa.int64(), pa.int64(), pa.float64())]], NAMES)
                    common = number != RARE
                    alone = np.zeros(len(text))
                    alone[common] = np.log10((known.counts[number[common]] + SMOOTHING) / total)
                    size = end - row
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((row_id + np.arange(size)) % known.shards, pa.int32()),
                         pa.array(row_id + np.arange(size)), batch.column("held_out").slice(row, size),
                         *[pa.nulls(size, pa.binary())] * 4, batch.column("doc_id").slice(row, size),
                         pa.array(np.diff(first)), pa.array(np.bincount(text, common, size).astype(np.int64)),
                         pa.array(np.bincount(text, alone, size))], NAMES)
                    row_id += 2**16  # so that a slice's rows share their higher bits
    return run


NAMES = ["shard", "slice", "held_out", "low", "high", "rare", "value", "doc_id", "n_tokens", "common", "common_score"]


def _pairs(lexicon):
    """Counts of the pairs that crowded words begin, per batch."""
    def run(batches):
        known = lexicon.value
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for row, end in slices(offsets):
                hashes, first = tokens(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
                number = known.find(hashes)
                starts = np.flatnonzero((number[:-1] < len(known.parts)) & (hashes[:-1] != np.uint64(END)))
                second, back = np.unique(hashes[starts + 1], return_inverse=True)
                pairs, times = np.unique(number[starts] * np.int64(len(second) + 1) + back, return_counts=True)
                before, after = np.divmod(pairs, len(second) + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before), pa.array(second[after].view(np.int64)), pa.array(times)], ["a", "b", "n"])
    return run


def _dealt(lexicon):
    """The counted pairs, for every shard that has a part of their first word."""
    def run(batches):
        known = lexicon.value
        homes = [np.unique(known.shard(known.hashes[k], np.arange(n))) for k, n in enumerate(known.parts)]
        sizes = np.array([len(own) for own in homes])
        starts, homes = np.cumsum(sizes) - sizes, np.concatenate(homes)
        for batch in batches:
            first, second, times = (batch.column(name).to_numpy() for name in ("a", "b", "n"))
            copies = np.repeat(np.arange(len(first)), sizes[first])
            hashes = np.stack([known.hashes[first], second.view(np.uint64)], 1)
            numbers = np.stack([first.astype(np.int32), known.find(hashes[:, 1])], 1)
            found, columns = _packed(homes[ragged(starts[first], sizes[first])], numbers[copies], hashes[copies],
                                     times[copies], known.shards)
            size = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.nulls(size, pa.int64()), pa.nulls(size, pa.bool_()), *columns],
                NAMES[:7])
    return run


def _placed(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different words among ``values``, ``size`` standing for no word, and each value's place among them."""
    numbers, rare = np.clip(values, 0, size), values < 0
    there = np.zeros(size + 1, bool)
    there[numbers] = True
    place = np.cumsum(there, dtype=np.int32)[numbers].astype(np.int64) - 1
    others, back = np.unique(values[rare], return_inverse=True)
    words = np.flatnonzero(there)
    place[rare] = len(words) + back
    return np.append(words, others), place


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's counts."""
    found, back = np.unique(keys, return_inverse=True)
    return found, np.bincount(back, times, len(found)).astype(np.int64)


def _learnt(runs: np.ndarray, times: np.ndarray, size: int, pairs: np.ndarray, n_pairs: np.ndarray,
            crowded: np.ndarray) -> NgramTrie:
    """The trie of a shard, from its different training runs (in order) with their counts
    and from the pairs that its crowded words begin."""
    own = (runs[:, 1] >= 0) & ~crowded[runs[:, 1]]
    two, n_two = _counted(runs[own, 1] * size + runs[own, 2], times[own])
    two, n_two = np.append(two, pairs[:, 0] * size + pairs[:, 1]), np.append(n_two, n_pairs)
    order = np.argsort(two)
    full = runs[:, 0] >= 0
    context, n_context = _counted(runs[full, 0] * size + runs[full, 1], times[full])
    grams = np.stack(np.divmod(np.append(two[order], context), size), 1)
    n_grams = np.append(n_two[order], n_context)
    return NgramTrie.build(np.zeros(size), np.bincount(grams[:, 0], n_grams, size),
                           [(grams, n_grams), (runs[full], times[full])], coded=exact)


def _scored(lexicon, total: float):
    """The runs of one shard, scored; rare words are left to be completed with their counts."""
    def run(table):
        known = lexicon.value
        texts = table.filter(pc.is_valid(table["n_tokens"])).select(
            ["slice", "held_out", "doc_id", "n_tokens", "common", "common_score"])
        for name in SCORES:
            texts = texts.append_column(name, pa.nulls(len(texts), pa.binary()))
        given = table.filter(pc.is_null(table["slice"]))
        packed = table.filter(pc.and_(pc.is_valid(table["slice"]), pc.is_null(table["n_tokens"])))
        if not len(packed):
            return texts
        value, ends = flat(packed["value"])
        text, ends = value.view(np.uint16), ends // 2
        words, place = _placed(np.append(_unpacked(packed, 3), _unpacked(given, 2)), len(known.counts))
        # The first of three words gets a number of its own: the shard knows only what follows it and the middle word.
        size = 2 * len(words)
        pairs, place = place[3 * len(text):].reshape(-1, 2), place[:3 * len(text)].reshape(-1, 3)
        context, back = np.unique((place[:, 0] + len(words)) * size + place[:, 1], return_inverse=True)
        runs, back = np.unique(back * size + place[:, 2], return_inverse=True)
        before, last = np.divmod(runs, size)
        runs = np.column_stack([*np.divmod(context[before], size), last])
        for k, shift in ((0, len(words)), (1, 0)):
            runs[words[runs[:, k] - shift] == len(known.counts), k] = -1
        training = np.repeat(~packed["held_out"].to_numpy(), np.diff(ends))
        times = np.bincount(back, training, len(runs)).astype(np.int64)
        trie = _learnt(runs[times > 0], times[times > 0], size, pairs, flat(given["value"])[0].view(np.int64),
                       (words >= 0) & (words < len(known.parts)))
        seen, left = trie.shares(runs)
        last = words[last]
        common = last >= 0
        score = np.zeros(len(last))
        score[common] = np.log10(seen[common] + left[common] * (known.counts[last[common]] + SMOOTHING) / total)
        record = np.repeat(np.arange(len(packed)), np.diff(ends))
        start = np.flatnonzero(np.diff(record * 2**16 + text, prepend=-1))
        bounds = np.searchsorted(start, ends)
        rare = np.flatnonzero(~common[back])
        rare_ends = np.searchsorted(rare, ends)
        # Whole hashes: those of ``words`` gave up a bit to be told from numbers.
        hashes = flat(packed["rare"])[0].view(np.int64)[np.flatnonzero(words[place.ravel()] < 0) % 3 == 2]
        columns = {"slice": packed["slice"], "value": binaries(text[start], bounds),
                   "score": binaries(np.add.reduceat(score[back], start).astype(np.float32), bounds),
                   "rare_text": binaries(text[rare], rare_ends), "rare": binaries(hashes, rare_ends),
                   "seen": binaries(seen[back[rare]].astype(np.float32), rare_ends),
                   "left": binaries(left[back[rare]].astype(np.float32), rare_ends)}
        return pa.concat_tables([texts, pa.table(
            [columns.get(field.name, pa.nulls(len(packed), field.type)) for field in texts.schema], texts.column_names)])
    return run


SCORES = ["value", "score", "rare_text", "rare", "seen", "left"]


def _gathered(table):
    """The texts of one slice with the sums of their scores, and their rare words."""
    texts = table.filter(pc.is_valid(table["n_tokens"]))
    row = texts["slice"].to_numpy() % 2**16
    score = np.bincount(flat(table["value"])[0].view(np.uint16), flat(table["score"])[0].view(np.float32), 2**16)
    text = flat(table["rare_text"])[0].view(np.uint16)
    order = np.argsort(text, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(text, minlength=2**16)))
    columns = [binaries(flat(table[name])[0].view(kind)[order], ends).take(pa.array(row))
               for name, kind in (("rare", np.int64), ("seen", np.float32), ("left", np.float32))]
    kept = texts.select(["doc_id", "held_out", "slice", "n_tokens", "common", "common_score"])
    return pa.table([*kept.columns, pa.array(score[row]), *columns],
                    ["doc_id", "held_out", "row_id", "n_tokens", "common", "common_score", "score", "rare", "seen", "left"])


def _rare(batches):
    for batch in batches:
        words, ends = flat(batch.column("rare"))
        seen, left = (flat(batch.column(name))[0].view(np.float32) for name in ("seen", "left"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("row_id").to_numpy(), np.diff(ends) // 8)), pa.array(words.view(np.int64)),
             pa.array(seen), pa.array(left)], ["row_id", "word", "seen", "left"])


def scored_texts(docs: DataFrame, held_out: Column, shard: int = SHARD, crowded: int = CROWDED,
                 common: int = COMMON) -> DataFrame:
    """Learn from the documents that are not ``held_out``, and score all of them.

    Words count in lower case (A to Z), and every text ends with one more
    token.  One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    tokens that occur in training, ``train_tokens``, ``base_score`` (log10
    probability from word counts alone) and ``score`` (with context).  Null and
    empty texts are an end alone.  A document whose ``held_out`` is null counts
    as held out.  Repeated rows each count and each give a row; other columns
    are ignored.  ``shard``, ``crowded`` and ``common`` say how the work is dealt; the scores don't
    depend on them.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    training = texts.where("not held_out").select("text")
    counts = stored(training.mapInArrow(_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    often = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    times, alike = often.column("n").to_numpy(), often.column("words").to_numpy()
    train_tokens = int(times @ alike)
    total = train_tokens + SMOOTHING * (int(alike.sum()) + 1)
    least = min(times[np.cumsum(alike) <= common], default=2**62)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = counts.where(F.col("n") >= int(least)).toArrow()
    words = Lexicon(found.column("word").to_numpy(), found.column("n").to_numpy(), max(32, size // shard),
                    min(crowded, train_tokens // 320 + 1000))
    lexicon = spark.sparkContext.broadcast(words)
    about = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, common long, common_score double"
    runs = texts.mapInArrow(_runs(lexicon, total), f"{RUNS}, {about}")
    if len(words.parts):
        pairs = training.mapInArrow(_pairs(lexicon), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
        runs = runs.unionByName(pairs.mapInArrow(_dealt(lexicon), RUNS), allowMissingColumns=True)
    scored = runs.groupBy("shard").applyInArrow(
        _scored(lexicon, total), f"slice long, held_out boolean, {about}, " + ", ".join(f"{name} binary" for name in SCORES))
    partial = stored(scored.groupBy(F.shiftright("slice", 16)).applyInArrow(
        _gathered, f"held_out boolean, row_id long, {about}, score double, rare binary, seen binary, left binary"))
    alone = (F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(total)
    rare = (partial.select("row_id", "rare", "seen", "left")
            .mapInArrow(_rare, "row_id long, word long, seen float, left float").join(counts, "word", "left")
            .groupBy("row_id").agg(F.count("n").alias("known"), F.sum(F.log10(alone)).alias("rare_alone"),
                                   F.sum(F.log10(F.col("seen") + F.col("left") * alone)).alias("rare_score")))
    return (partial.drop("rare", "seen", "left").join(rare, "row_id", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (F.col("common_score") + F.coalesce("rare_alone", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
