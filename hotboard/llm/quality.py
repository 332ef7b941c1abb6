"""Judging the quality of documents with boosted trees over simple statistics.

A text is described by shares of kinds of characters and words and by how much
of it repeats.  :mod:`.boosting` learns from labelled documents which values
tell poor text from good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import boosting
from .arrays import PrefixHash, flat, lowered, mix, slices, word_spans
from .boosting import Trees
from .shared import labelled_texts

SAMPLE = 10_000  # training documents of each label, at most
RUN = 5  # words in the runs whose repetition counts

# Kinds of bytes: 1 capitals, 2 small letters, 3 digits, 4 stops, 5 exclamation and question
# marks, 6 symbols, 7 line breaks, 8 other characters below U+0080, 9 bytes of characters beyond.
KINDS = 10
KIND = np.full(256, 8)
for _number, _bytes in enumerate((b" ", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                  b".,;:'\"()-", b"!?", b"#$%&*+/<=>@\\^_`{|}~[]", b"\n")):
    KIND[list(_bytes)] = _number
KIND[128:] = 9


def _distinct(text: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different hashes each text holds, and how often its most frequent one occurs."""
    _, index, times = np.unique(mix(hashes + mix(text)), return_index=True, return_counts=True)
    most = np.zeros(rows, np.int64)
    np.maximum.at(most, text[index], times)
    return np.bincount(text[index], minlength=rows), most


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; texts may be of any length, empty ones give zeros."""
    rows = len(offsets) - 1
    kinds = np.zeros((rows, KINDS))
    marked, short, long_, bare = (np.zeros(rows) for _ in range(4))
    texts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, piece, starts, ends in word_spans(data, offsets):
        first = int(np.searchsorted(offsets, at, "right")) - 1
        bounds = np.clip(offsets[first:] - at, 0, len(piece))
        bounds = bounds[:int(np.searchsorted(bounds, len(piece))) + 1]
        kind, here = KIND[piece], len(bounds) - 1
        owner = np.repeat(np.arange(here), np.diff(bounds))
        kinds[first:first + here] += np.bincount(owner * KINDS + kind, minlength=here * KINDS).reshape(here, KINDS)
        text = first + owner[starts]
        letters = np.append(0, np.cumsum((kind == 1) | (kind == 2) | (kind == 9), dtype=np.int32))
        size = ends - starts
        marked += np.bincount(text, np.isin(kind[ends - 1], (5, 6)), rows)
        short += np.bincount(text, size <= 3, rows)
        long_ += np.bincount(text, size > 15, rows)
        bare += np.bincount(text, letters[ends] == letters[starts], rows)
        texts.append(text)
        hashes.append(mix(PrefixHash(lowered(piece)).of(starts, ends)))
    text, word = np.concatenate(texts), np.concatenate(hashes)
    count = np.bincount(text, minlength=rows)
    different, most = _distinct(text, word, rows)
    run = word[:max(0, len(word) - RUN + 1)].copy()
    for k in range(1, RUN):
        run = mix(run + word[k:len(run) + k])
    inside = text[:len(run)] == text[RUN - 1:]
    runs = np.bincount(text[:len(run)][inside], minlength=rows)
    new_runs, _ = _distinct(text[:len(run)][inside], run[inside], rows)
    size = np.maximum(np.diff(offsets), 1)
    words = np.maximum(count, 1)
    spaces = kinds[:, 0] + kinds[:, 7]
    return np.column_stack([
        np.log1p(count), (size - spaces) / words, kinds[:, 1] / np.maximum(kinds[:, 1] + kinds[:, 2], 1),
        (kinds / size[:, None])[:, 3:], spaces / size, kinds[:, 7] / words, different / words, most / words,
        new_runs / np.maximum(runs, 1), marked / words, short / words, long_ / words, bare / words])


def _described(batches, kept: list[str]):
    for batch in batches:
        data, offsets = flat(batch.column("text"))
        for row, end in slices(offsets):
            values = statistics(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
            yield [batch.column(name).slice(row, end - row) for name in kept], values


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit on at most ``sample`` labelled documents of each class, weighted to their numbers in ``labels``."""
    def run(batches):
        for (label,), values in _described(batches, ["label"]):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
            yield pa.RecordBatch.from_arrays([label, rows.cast(pa.list_(pa.float64()))], ["label", "values"])
    found = labelled_texts(docs, labels, "quality", sample).mapInArrow(run, "label int, values array<double>").toArrow()
    label = found.column("label").to_numpy()
    width = statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    values = found.column("values").combine_chunks().flatten().to_numpy().reshape(len(label), width)
    order = np.lexsort(values.T)  # the same trees whatever the order of rows
    values, label = values[order], label[order]
    counts = dict(labels.groupBy("quality").count().where("quality in (0, 1)").collect())
    weight = np.array([counts.get(k, 0) / max(1, (label == k).sum()) for k in (0, 1)])
    return boosting.fit(values, label, (weight / max(1e-9, weight.max()))[label])


def scored(docs: DataFrame, trees: Trees, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document, from its text alone.

    ``score`` is the probability of good quality.  Null texts count as empty and
    get the score of a text without words.  Repeated rows each give a row; other
    columns are ignored.
    """
    def run(batches):
        for (ids,), values in _described(batches, ["doc_id"]):
            score = trees.scores(values)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
