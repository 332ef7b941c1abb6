"""Packing documents into training windows with lexically similar neighbours.

Documents are put in an order in which similar ones of the whole corpus lie
together, and cut into shards of a bounded number of windows.  The order is that
of clusters of their weightiest terms, learnt from a sample of the documents.
In a shard, every rest of a document that is shorter than a window is indexed by its
token ids with BM25 weights.  The next unused document seeds a window; the
index returns the unused documents most similar to it, and these fill the
window greedily.  The last one is cut, its other part stays in the pool.
Only the last window of a shard can stay open; it is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import binaries, flat, slices
from .shared import sampled, stored
from .word_bpe import tokenizer

WINDOW = 2048
END = 1  # the id after each document
SHARD = 1 << 20  # tokens, about
QUERY = 16  # terms of a seed that search the index
PART = 4 * SHARD  # tokens of a task, about
CLUSTERS = 16  # for each shard, up to 2,048 in all
SAMPLE = 16  # documents for each cluster to learn from
K1, B = 1.2, 0.75


def tokenized(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, ids)``: each text's ids, then :data:`END`, as little-endian 16-bit numbers."""
    def run(batches):
        model = tokenizer(path)
        if model.size > 1 << 16:
            raise ValueError("token ids of this vocabulary do not fit into 16 bits")
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for row, end in slices(offsets, 1 << 25):
                ids, first = model.texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
                ids = np.insert(ids.astype("<u2"), first[1:], END)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row),
                     binaries(ids, first + np.arange(len(first)))], ["doc_id", "ids"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def _frequencies(batches):
    """In how many documents each token occurs, per task."""
    seen, documents, tokens = np.zeros(1 << 16, np.int64), 0, 0
    for batch in batches:
        data, offsets = flat(batch.column("ids"))
        ids, first = data.view("<u2"), offsets // 2
        for a, b in zip(first[:-1], first[1:], strict=True):
            own = np.sort(ids[a:b])
            seen[own[np.diff(own, prepend=0 if own[0] else 1) != 0]] += 1
        documents, tokens = documents + len(first) - 1, tokens + len(ids)
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, [-1, -2])), pa.array(np.append(seen[used], [documents, tokens]))],
        ["token", "n"])


def bm25(idf: np.ndarray, times: np.ndarray, lengths: np.ndarray, mean_length: float) -> np.ndarray:
    """Weights of terms that occur ``times`` in documents of these ``lengths``."""
    return idf * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths / mean_length))


@functools.cache
def _directions() -> np.ndarray:
    """A random direction for each token."""
    return np.random.default_rng(0).standard_normal((1 << 16, 128), np.float32)


def vectors(documents: list[np.ndarray], idf: np.ndarray, mean_length: float) -> np.ndarray:
    """Unit vectors, close for documents whose :data:`QUERY` weightiest terms are alike; zero for empty ones."""
    lengths = np.array([len(d) for d in documents], np.int64)
    owner = np.repeat(np.arange(len(documents)), lengths)
    pairs, times = np.unique(owner << 16 | np.concatenate(documents), return_counts=True)
    owner, token = pairs >> 16, pairs & 0xFFFF
    weight = bm25(idf[token], times, lengths[owner], mean_length)
    order = np.lexsort((-weight, owner))
    place = np.arange(len(pairs)) - np.searchsorted(owner, owner)
    out = np.zeros((len(documents), 128), np.float32)
    for k in range(QUERY):
        top = order[place == k]
        out[owner[top]] += _directions()[token[top]] * weight[top, None].astype(np.float32)
    return _unit(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def clusters(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``count`` clusters of unit vectors, each followed by the closest one left."""
    centres = sample[:count]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        for part in np.array_split(sample, len(sample) // 4096 + 1):
            np.add.at(sums, (part @ centres.T).argmax(1), part)
        centres = _unit(sums)
    order, left = [0], np.arange(len(centres)) > 0
    while left.any():
        order.append(int(np.where(left, centres @ centres[order[-1]], -np.inf).argmax()))
        left[order[-1]] = False
    return centres[order]


def _vectors(idf: np.ndarray, mean_length: float, centres: np.ndarray | None = None):
    """Each document's vector, or with ``centres`` the document and its cluster.

    What full windows leave of a document counts.
    """
    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column("ids"))
            for row, end in slices(offsets):
                rests = [data[b - (b - a) % (2 * WINDOW):b].view("<u2")
                         for a, b in zip(offsets[row:end], offsets[row + 1:end + 1], strict=True)]
                found = vectors(rests, idf, mean_length)
                if centres is None:
                    yield pa.RecordBatch.from_arrays(
                        [binaries(found.ravel(), np.arange(len(found) + 1) * found.shape[1])], ["vector"])
                else:
                    near = found @ centres.T
                    first = near.argmax(1)
                    near[np.arange(len(near)), first] = -np.inf  # the second closest orders large clusters
                    yield batch.slice(row, end - row).append_column(
                        "cluster", pa.array(first * len(centres) + near.argmax(1)))
    return run


def _similar_together(ids: DataFrame, tokens: int, idf: np.ndarray, mean_length: float) -> DataFrame:
    """The documents in partitions of about :data:`PART` tokens, similar ones in a row."""
    count = min(2048, CLUSTERS * (tokens // SHARD + 1))
    sample = (sampled(ids, F.xxhash64("doc_id"), SAMPLE * count)
              .mapInArrow(_vectors(idf, mean_length), "vector binary").toArrow())
    if not len(sample):
        return ids
    centres = clusters(flat(sample.column("vector"))[0].view(np.float32).reshape(-1, 128), count)
    kind = ids.schema["doc_id"].dataType.simpleString()
    order = ["cluster", F.xxhash64("doc_id"), "ids"]
    return (ids.mapInArrow(_vectors(idf, mean_length, centres), f"doc_id {kind}, ids binary, cluster long")
            .repartitionByRange(-(-tokens // PART), *order[:2]).sortWithinPartitions(*order)
            .select("doc_id", "ids"))


class Bm25Shard:
    """An inverted index over the documents of a shard."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        pairs, times = np.unique(np.concatenate(documents).astype(np.int64) * len(documents) + owner,
                                 return_counts=True)
        self.token, self.owner = np.divmod(pairs, len(documents))
        lengths = np.bincount(owner, minlength=len(documents))
        self.weight = bm25(idf[self.token], times, lengths[self.owner], mean_length)
        by_document = np.lexsort((-self.weight, self.owner))
        place = np.arange(len(pairs)) - np.searchsorted(self.owner[by_document], self.owner[by_document])
        top = by_document[place < QUERY]
        self.terms = np.split(self.token[top], np.searchsorted(self.owner[top], np.arange(1, len(documents))))
        self.bounds = np.searchsorted(self.token, np.arange(len(idf) + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents, most similar to the seed first, ties in their order."""
        score = np.zeros(len(unused))
        for term in self.terms[seed]:
            part = slice(self.bounds[term], self.bounds[term + 1])
            score[self.owner[part]] += self.weight[part]
        rest = np.flatnonzero(unused)
        return rest[np.argsort(-score[rest], kind="stable")]


Piece = tuple[int, int, int]  # number of the document, first id, number of ids


def pack_shard(documents: list[np.ndarray], idf: np.ndarray, mean_length: float,
               window: int = WINDOW) -> list[list[Piece]]:
    """Sequences of pieces.  Each id of each document lies in exactly one piece."""
    sequences, start = [], np.zeros(len(documents), np.int64)
    size = np.array([len(d) for d in documents])
    for k in np.flatnonzero(size >= window):
        for _ in range(size[k] // window):
            sequences.append([(int(k), int(start[k]), window)])
            start[k] += window
    unused = start < size
    if not unused.any():
        return sequences
    index = Bm25Shard([d[s:] for d, s in zip(documents, start, strict=True)], idf, mean_length)
    while unused.any():
        seed, pieces, free = int(unused.argmax()), [], window
        take = [seed]
        while True:
            for k in take:
                count = int(min(free, size[k] - start[k]))
                pieces.append((int(k), int(start[k]), count))
                start[k] += count
                free -= count
                unused[k] = start[k] < size[k]
                if not free:
                    break
            if not free or not unused.any():
                break
            take = index.neighbours(seed, unused)
        sequences += [pieces] if not free else powers_of_two(pieces, window - free)
    return sequences


def powers_of_two(pieces: list[Piece], total: int) -> list[list[Piece]]:
    """An open window cut into sequences whose lengths are powers of two."""
    sequences, rest = [], list(reversed(pieces))
    for bit in range(total.bit_length() - 1, -1, -1):
        free = total & (1 << bit)
        own = []
        while free:
            document, start, count = rest.pop()
            used = min(free, count)
            own.append((document, start, used))
            if used < count:
                rest.append((document, start + used, count - used))
            free -= used
        if own:
            sequences.append(own)
    return sequences


def _packed(idf: np.ndarray, mean_length: float):
    def rows(shard: int, ids: list, documents: list[np.ndarray]) -> pa.RecordBatch:
        out = []
        for number, pieces in enumerate(pack_shard(documents, idf, mean_length)):
            offset = 0
            for document, start, count in pieces:
                own = documents[document][start:start + count].astype("<u4")
                out.append((ids[document], start, count, zlib.crc32(own.tobytes()), len(documents[document]),
                            (shard << 24) + number, offset))
                offset += count
        columns = list(zip(*out, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], ids[0].type if ids else pa.int64()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    def run(batches):
        shard, ids, documents, held = TaskContext.get().partitionId() << 16, [], [], 0
        for batch in batches:
            data, offsets = flat(batch.column("ids"))
            for k, one in enumerate(batch.column("doc_id")):
                ids.append(one)
                documents.append(data[offsets[k]:offsets[k + 1]].view("<u2"))
                held += len(documents[-1])
                if held >= SHARD:
                    yield rows(shard, ids, documents)
                    shard, ids, documents, held = shard + 1, [], [], 0
        if ids:
            yield rows(shard, ids, documents)
    return run


def packed(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The pieces of documents that fill the sequences, one row each.

    ``start`` and ``length`` are the piece's place among the ``doc_tokens`` ids of
    its document, ``ids_crc32`` is the checksum of its ids as little-endian
    32-bit numbers, and ``offset`` its place in sequence ``sequence_id``.  Null and
    empty texts have one id, :data:`END`.  Repeated rows are packed each;
    other columns are ignored.  BM25 uses document frequencies of the whole
    corpus; their number is bounded by the vocabulary.
    """
    ids = stored(tokenized(docs, path))
    counts = {r["token"]: r["n"] for r in ids.select("ids").mapInArrow(_frequencies, "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).toLocalIterator()}
    documents, tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    found = np.zeros(1 << 16)
    found[list(counts)] = list(counts.values())
    idf = np.log1p((documents - found + 0.5) / (found + 0.5))
    kind = docs.schema["doc_id"].dataType.simpleString()
    mean_length = tokens / max(documents, 1)
    return _similar_together(ids, tokens, idf, mean_length).mapInArrow(
        _packed(idf, mean_length),
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
