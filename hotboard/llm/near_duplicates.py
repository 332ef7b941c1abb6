"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian pruning.

Two texts are linked if their sets of five-word runs have a Jaccard
similarity of at least 0.8.  MinHash bands propose candidates.  Candidates
are then compared value by value: after every 32 MinHash values, a pair is
dropped once the probability, given the agreement seen so far, that its
similarity reaches the threshold is below a tolerance.  What is left is
verified on the sets themselves.

No list of all pairs is ever made.  A bucket's survivors leave a task as a
spanning forest; its trees, joined over all buckets, are the groups within
which pairs are verified, and verified links leave as counts and another
forest.  Groups of any size are cut into blocks (:mod:`.grouping`).
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotboard.operators.components import components

from .arrays import binaries, flat, mix, ragged, shingles, slices, word_hashes
from .grouping import in_blocks, pairs, unite, whole_groups
from .shared import stored

HASHES = 128
ROWS = 4  # values in a band: at similarity 0.8, all 32 bands miss a pair with probability 5e-8
STEP = 32  # values compared between two looks at the posterior
TOLERANCE = 1e-6
BUCKET = 2048  # members in a part of a bucket
PART_CHARS = 1 << 22  # text in a part of a group that is verified
_FACTORS = mix(np.arange(1, HASHES + 1)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, HASHES + 1001)).astype(np.uint32)


def minhash(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures of sets given one after another, none of them empty."""
    out = np.empty((len(first) - 1, HASHES), np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for row, end in slices(first, 1 << 15):
        piece = short[first[row]:first[end]]
        at = first[row:end] - first[row]
        for k in range(HASHES):
            out[row:end, k] = np.minimum.reduceat(piece * _FACTORS[k] + _SHIFTS[k], at)
    return out


def least_agreement(threshold: float, tolerance: float) -> dict[int, int]:
    """After so many compared values, the fewest equal ones with which a pair goes on.

    With a uniform prior, the posterior probability that the similarity
    reaches the threshold after m equal values of n is the probability of at
    most m successes in n + 1 trials that succeed with the threshold.
    """
    out = {}
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        out[n] = m
    return out


def plausible(signatures: np.ndarray, i: np.ndarray, j: np.ndarray, least: dict[int, int]
              ) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that survive the incremental comparison."""
    same = np.zeros(len(i), np.int64)
    for n, fewest in least.items():
        part = slice(n - STEP, n)
        same = same + (signatures[i, part] == signatures[j, part]).sum(1)
        keep = same >= fewest
        i, j, same = i[keep], j[keep], same[keep]
    return i, j


def _signatures(batches):
    for batch in batches:
        hashes, first = word_hashes(*flat(batch.column("text")))
        for row, end in slices(first, 1 << 20):
            runs = shingles(hashes[first[row]:first[end]], first[row:end + 1] - first[row], 5)
            signed = minhash(*runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(row, end - row),
                 binaries(signed.ravel(), np.arange(end - row + 1) * HASHES)], ["key", "signature"])


def _bands(batches):
    for batch in batches:
        signed = flat(batch.column("signature"))[0].view(np.uint32).reshape(-1, HASHES)
        bucket = np.repeat(np.arange(HASHES // ROWS, dtype=np.uint64)[None], len(signed), 0)
        for k in range(ROWS):
            bucket = mix(bucket + signed[:, k::ROWS])
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket.ravel().view(np.int64)),
             pa.array(np.repeat(batch.column("key").to_numpy(), HASHES // ROWS))],
            ["bucket", "key"])


def _survivors(threshold: float, tolerance: float):
    least = least_agreement(threshold, tolerance)

    def run(batches):
        for table, end in whole_groups(batches, ["bucket", "low", "high"]):
            signed = flat(table.column("signature"))[0].view(np.uint32).reshape(-1, HASHES)
            labels = np.arange(table.num_rows)
            alone = table.column("low").to_numpy() == table.column("high").to_numpy()
            for i, j in pairs(end, table.column("part").to_numpy(), alone):
                labels = unite(labels, *plausible(signed, i, j, least))
            key = table.column("key").to_numpy()
            linked = labels != np.arange(len(labels))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[linked]), pa.array(key[labels[linked]])], ["a", "b"])
    return run


def _distinct(runs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Small numbers for the distinct runs of each text, the texts' bounds, how many numbers."""
    values, number = np.unique(runs, return_inverse=True)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = np.unique(owner * len(values) + number)
    return own % len(values), np.searchsorted(own, np.arange(len(first)) * len(values)), len(values)


def _verified(threshold: float, tolerance: float):
    least = least_agreement(threshold, tolerance)

    def run(batches):
        for table, end in whole_groups(batches, ["root", "low", "high"]):
            hashes, first = word_hashes(*flat(table.column("text")))
            runs, first = shingles(hashes, first, 5)
            signed = minhash(runs, first)
            number, first, size = _distinct(runs, first)
            sizes, present = np.diff(first), np.zeros(size, bool)
            copies, key = table.column("copies").to_numpy(), table.column("key").to_numpy()
            links, labels = np.zeros(len(key), np.int64), np.arange(len(key))
            alone = table.column("low").to_numpy() == table.column("high").to_numpy()
            for i, j in pairs(end, table.column("part").to_numpy(), alone):
                i, j = plausible(signed, i, j, least)
                bounds = np.flatnonzero(np.diff(i, prepend=-1, append=-1))
                for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                    one, others = i[start], j[start:stop]
                    own = number[first[one]:first[one + 1]]
                    present[own] = True
                    shared = np.add.reduceat(
                        present[number[ragged(first[others], sizes[others])]],
                        np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                    present[own] = False
                    true = others[shared >= threshold * (sizes[one] + sizes[others] - shared) - 1e-9]
                    links[one] += copies[true].sum()
                    links[true] += copies[one]
                    labels = unite(labels, np.full(len(true), one), true)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(key[labels]), pa.array(links)], ["a", "b", "links"])
    return run


def text_key(text: str = "text"):
    """The id under which equal texts are one: a 64-bit hash; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def linked_texts(docs: DataFrame, threshold: float = 0.8, tolerance: float = TOLERANCE) -> DataFrame:
    """Every text that is repeated or linked to another one: ``(key, root, copies, links)``.

    ``key`` is :func:`text_key`, ``root`` is the same for all texts connected by
    links, ``copies`` counts the documents with this text and ``links`` the
    documents with other texts that are similar enough.
    """
    texts = docs.select(text_key().alias("key"), "text")
    signed = stored(texts.mapInArrow(_signatures, "key long, signature binary")
                    .groupBy("key").agg(F.count("*").alias("copies"),
                                        F.first("signature").alias("signature")))
    bands = signed.select("key", "signature").mapInArrow(_bands, "bucket long, key long")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = (bands.join(shared, "bucket").join(signed.select("key", "signature"), "key"))
    blocks = in_blocks(members, "bucket", "key", F.ceil(F.col("members") / BUCKET))
    candidates = components(stored(blocks.select("bucket", "low", "high", "part", "key", "signature")
                                   .mapInArrow(_survivors(threshold, tolerance), "a long, b long")
                                   .distinct()))
    group = candidates.withColumnRenamed("id", "key").join(signed.select("key", "copies"), "key")
    found = stored(texts.join(group, "key").dropDuplicates(["key"]))
    sizes = found.groupBy("root").agg(F.sum(F.length("text") + 100).alias("chars"))
    blocks = in_blocks(found.join(sizes, "root"), "root", "key", F.ceil(F.col("chars") / PART_CHARS))
    links = stored(blocks.select("root", "low", "high", "part", "key", "copies", "text")
                   .mapInArrow(_verified(threshold, tolerance), "a long, b long, links long"))
    roots = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    return (signed.select("key", "copies")
            .join(counts, "key", "left").join(roots.withColumnRenamed("id", "key"), "key", "left")
            .where("copies > 1 or links > 0")
            .select("key", F.coalesce("root", "key").alias("root"), "copies",
                    F.coalesce("links", F.lit(0)).alias("links")))


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links``.

    Documents connected by links share the ``class_id``, the smallest doc_id
    among them; a document without links is its own class.  ``n_links`` counts
    the other documents that are at least ``threshold`` similar, copies
    included.  Texts of fewer than five words are compared as one run of all
    their words, so they match only the same words; texts without words
    (null, empty, blank) match each other.  Repeated rows are documents of
    their own; rows without a doc_id get their class from the others in it.
    Other columns are ignored.
    """
    linked = stored(linked_texts(docs, threshold))
    ids = docs.select("doc_id", text_key().alias("key")).join(linked, "key", "left")
    first = (ids.where("root is not null").groupBy("root")
             .agg(F.min("doc_id").alias("class_id")))
    return (ids.join(first, "root", "left")
            .select("doc_id", F.when(F.col("root").isNull(), F.col("doc_id"))
                    .otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).alias("n_links")))


def without_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, its smallest doc_id (rows without
    one go first); all columns stay."""
    linked = stored(linked_texts(docs, threshold))
    keyed = docs.withColumn("__key", text_key())
    ids = keyed.select("doc_id", F.col("__key").alias("key")).join(linked, "key")
    chosen = (ids.groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("kept")))
    rule = (linked.join(chosen, "root")
            .select(F.col("key").alias("__key"), F.col("kept.doc_id").alias("__id"),
                    (F.col("kept.key") == F.col("key")).alias("__kept")))
    return (keyed.join(rule, "__key", "left")
            .where(F.col("__kept").isNull() | (F.col("__kept") & docs["doc_id"].eqNullSafe(F.col("__id"))))
            .dropDuplicates(["__key"]).drop("__key", "__id", "__kept"))
