"""Exact top-k search by inner product with a pivot-distance index.

Vectors are dealt into shards of bounded size.  In a shard every vector is
keyed by its nearest pivot and its distance from it, and vectors of similar
key form an annulus around the pivot.  For a query q and a vector x around
pivot p, the triangle inequality gives |q - x| >= | |q - p| - |x - p| |, so

    q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2

is bounded for a whole annulus.  A query expands annuli from the highest
bound down and stops when the bound falls below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .grouping import whole_groups

SHARD = 8192  # vectors, about
PIVOTS = 64
ANNULUS = 128
QUERIES = 512  # that are scored together
NONE = -2**62  # below every score


def quantised(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
              scale: int = 64) -> DataFrame:
    """``(id, codes)``: each component x as floor(scale * x), computed in double precision.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    codes = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(vector).isNotNull()).where(~F.coalesce(bad, F.lit(True)))
            .select(F.col(id_column).alias("id"), codes.alias("codes")))


def _matrix(column) -> np.ndarray:
    """The vectors as rows; shorter ones are padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1])[None] < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where no sum can pass 2**53."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class PivotIndex:
    """The vectors of one shard, sorted by nearest pivot and distance from it."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.pivots = codes[np.linspace(0, len(codes) - 1, min(PIVOTS, len(codes))).astype(int)]
        distance = self._distances(codes)
        cell = distance.argmin(1)
        own = distance[np.arange(len(codes)), cell]
        order = np.lexsort((ids, own, cell))
        self.ids, self.codes, own, cell = ids[order], codes[order], own[order], cell[order]
        place = np.arange(len(cell)) - np.searchsorted(cell, cell)
        self.first = np.flatnonzero(place % ANNULUS == 0)
        self.end = np.append(self.first[1:], len(cell))
        self.cell, self.near, self.far = cell[self.first], own[self.first], own[self.end - 1]
        squares = (self.codes.astype(np.float64)**2).sum(1)
        self.square = np.maximum.reduceat(squares, self.first)

    def _distances(self, codes: np.ndarray) -> np.ndarray:
        a, b = codes.astype(np.float64), self.pivots[:, :codes.shape[1]].astype(np.float64)
        rest = (self.pivots[:, codes.shape[1]:].astype(np.float64)**2).sum(1)
        a = a[:, :b.shape[1]] if a.shape[1] > b.shape[1] else a
        more = (codes[:, b.shape[1]:].astype(np.float64)**2).sum(1)
        squares = (a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T
        return np.sqrt(np.maximum(squares + rest[None] + more[:, None], 0))

    def search(self, ids: np.ndarray, codes: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector id and score of each query's k best other vectors."""
        distance = self._distances(codes)[:, self.cell]
        gap = np.maximum(np.maximum(self.near - distance, distance - self.far), 0)
        square = (codes.astype(np.float64)**2).sum(1)
        bound = (square[:, None] + self.square[None] - gap**2) / 2
        bound += 1 + 1e-9 * (square[:, None] + self.square[None])  # more than rounding can take
        best = np.full((len(ids), k), NONE)
        found = np.zeros((len(ids), k), np.int64)
        for annulus in np.argsort(-bound.max(0)):
            open_ = np.flatnonzero(bound[:, annulus] >= best[:, -1])
            if not len(open_):
                if bound[:, annulus].max() < best[:, -1].min():
                    break
                continue
            part = slice(self.first[annulus], self.end[annulus])
            score = _products(codes[open_], self.codes[part])
            score[ids[open_][:, None] == self.ids[part][None]] = NONE
            score = np.concatenate([best[open_], score], 1)
            others = np.concatenate([found[open_], np.broadcast_to(
                self.ids[part], (len(open_), self.end[annulus] - self.first[annulus]))], 1)
            order = np.lexsort((others, -score), axis=1)[:, :k]
            best[open_] = np.take_along_axis(score, order, 1)
            found[open_] = np.take_along_axis(others, order, 1)
        query, rank = np.nonzero(best > NONE)
        return query, found[query, rank], best[query, rank]


def _searched(k: int):
    def run(batches):
        index = None
        for table, end in whole_groups(batches, ["shard", "block"]):
            for first in np.unique(np.append(0, end))[:-1]:
                group = table.slice(first, end[first] - first)
                ids, codes = group.column("id").to_numpy(), _matrix(group.column("codes"))
                if group.column("block")[0].as_py() < 0:
                    index = (group.column("shard")[0], PivotIndex(ids, codes))
                elif index and index[0] == group.column("shard")[0]:
                    query, found, score = index[1].search(ids, codes, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[query]), pa.array(found), pa.array(score)],
                        ["query_id", "vec_id", "score"])
    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the k other vectors with the highest inner products:
    ``(query_id, rank, vec_id, score)``, ties to the smaller id.

    Both tables hold ``(id, codes)`` with integer components.  Every shard
    sees every query, in blocks, and returns at most k rows for it.  Vectors
    without an id take no part; with fewer than k others, all are returned.
    A repeated query is asked once, with one of its vectors; a repeated vector is
    a match in each of its rows.
    """
    shards = max(1, -(-vectors.count() // SHARD))
    queries = queries.where("id is not null").dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // QUERIES))
    dealt = vectors.where("id is not null").select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(-1).alias("block"), "id", "codes")
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "codes")
    found = (dealt.unionByName(asked).repartitionByRange(shards, "shard")
             .sortWithinPartitions("shard", "block", "id")
             .mapInArrow(_searched(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
