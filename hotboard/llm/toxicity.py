"""Scoring texts for toxicity with subword embeddings and a linear softmax.

A word is the bag of its character n-grams (with marks at its edges), so a
misspelt insult shares most of its vectors with the known one.  Embeddings
and the softmax over their average are trained jointly, by full gradients in
numpy.  A few insults decide about a long text, so texts are averaged by
windows and a text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import WHITE, flat, lowered, mix, ragged, slices
from .shared import labelled_texts

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
WINDOW = 32  # words
SAMPLE = 2000  # training texts of each label, at most
ROUNDS = 40
WARM_UP = 10  # rounds that train on all windows of a text before its most toxic one alone
RATE = 0.5
DECAY = 1e-6


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a batch's words, the window of each, each text's first window.

    Texts without words have one empty window.
    """
    joined = np.insert(lowered(data), offsets, 32)  # a mark around every text
    offsets = offsets + np.arange(len(offsets))
    white = WHITE[joined]
    codes = np.where(white, 32, joined).astype(np.uint64)
    begun = np.cumsum(white[:-1] & ~white[1:])  # words begun up to each place
    begun = np.append(0, begun)
    before = begun[offsets]
    windows = np.maximum(-(-np.diff(before) // WINDOW), 1)
    first = np.append(0, np.cumsum(windows))
    text = np.repeat(np.arange(len(windows)), np.diff(offsets))
    inner = np.append(0, np.cumsum(white))
    grams, places = [], []
    hashed = codes
    for size in range(2, SIZES[-1] + 1):
        hashed = mix(hashed[:-1] * np.uint64(257) + codes[size - 1:])
        if size not in SIZES:
            continue
        at = np.flatnonzero(inner[size - 1:len(hashed) + size - 1] - inner[1:len(hashed) + 1] == 0)
        at = at[~white[at + 1]]
        word = begun[np.minimum(at + 1, len(begun) - 1)] - 1
        owner = text[np.minimum(at + 1, len(text) - 1)]
        grams.append((hashed[at] & np.uint64(BUCKETS - 1)).astype(np.int32))
        places.append((first[owner] + (word - before[owner]) // WINDOW).astype(np.int32))
    return np.concatenate(grams), np.concatenate(places), first


@dataclass
class ToxicityModel:
    """What remains of embeddings and softmax for scoring: a weight per bucket and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text's most toxic window."""
        grams, window, first = subwords(data, offsets)
        total = np.bincount(window, self.weights[grams], first[-1])
        logits = self.bias + total / np.maximum(np.bincount(window, minlength=first[-1]), 1)
        return 1 / (1 + np.exp(-np.maximum.reduceat(logits, first[:-1])))


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all windows one after another, each window's first, each text's first window."""
    data, offsets = flat(texts)
    grams, starts, firsts, windows, total = [], [], [np.zeros(1, np.int64)], 0, 0
    for row, end in slices(offsets, 1 << 19):
        found, window, first = subwords(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        grams.append(found[np.argsort(window, kind="stable")])
        counts = np.bincount(window, minlength=first[-1])
        starts.append(total + np.cumsum(counts) - counts)
        firsts.append(first[1:] + windows)
        windows, total = windows + first[-1], total + len(found)
    return np.concatenate(grams), np.append(np.concatenate(starts), total), np.concatenate(firsts)


def _blocks(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Ranges taken a million elements at a time, to bound the memory."""
    for row, end in slices(np.append(0, np.cumsum(ends - starts)), 1 << 20):
        yield slice(row, end), ragged(starts[row:end], (ends - starts)[row:end])


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = ROUNDS) -> ToxicityModel:
    """Train embeddings and softmax weights together on labelled texts.

    Both classes weigh the same.  Without texts of both classes every score is 0.
    """
    toxic = np.asarray(toxic, float)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(BUCKETS), -50.0)
    grams, start, first = _bags(texts)
    size = np.maximum(np.diff(start), 1)
    owner = np.repeat(np.arange(len(toxic)), np.diff(first))
    weight = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    across = np.array([-1.0, 1.0])
    state = [np.zeros_like(x) for x in (embeddings, softmax, bias)]
    for step in range(rounds):
        value = embeddings @ (softmax[:, 1] - softmax[:, 0])
        logits = np.empty(len(size))
        for rows, used in _blocks(start[:-1], start[1:]):
            sums = np.append(0, np.cumsum(value[grams[used]]))
            logits[rows] = sums[start[1:][rows] - start[rows.start]] - sums[start[:-1][rows] - start[rows.start]]
        logits = logits / size + bias[1] - bias[0]
        chosen = np.arange(len(size))
        if step >= WARM_UP:
            chosen = np.flatnonzero(logits == np.maximum.reduceat(logits, first[:-1])[owner])
        text = owner[chosen]
        share = weight[text] / np.bincount(text, minlength=len(toxic))[text]
        error = (1 / (1 + np.exp(-logits[chosen])) - toxic[text]) * share
        pull = np.zeros(BUCKETS)
        for rows, used in _blocks(start[chosen], start[chosen + 1]):
            own = chosen[rows]
            pull += np.bincount(grams[used], np.repeat(error[rows] / size[own], start[own + 1] - start[own]), BUCKETS)
        gradients = (np.outer(pull, softmax[:, 1] - softmax[:, 0]) + DECAY * embeddings,
                     np.outer(pull @ embeddings, across), error.sum() * across)
        for part, gradient, seen in zip((embeddings, softmax, bias), gradients, state, strict=True):
            seen += gradient**2
            part -= RATE * gradient / (np.sqrt(seen) + 1e-12)
    return ToxicityModel(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each class, chosen by a hash."""
    table = labelled_texts(docs, labels, "toxic", sample).orderBy(F.xxhash64("text")).toArrow()
    return fit(table.column("text"), table.column("label").to_numpy())


def scored(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document, from its text alone.

    Null and empty texts get the score of a text without any subword.
    Repeated rows each give a row; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for row, end in slices(offsets):
                score = model.scores(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(score),
                     pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
