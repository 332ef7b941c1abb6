"""Comparing the members of groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import ragged


def in_blocks(members: DataFrame, group: str, member: str, parts: Column) -> DataFrame:
    """Deal the members of each group into blocks in which every two of them meet.

    A group is cut into ``parts`` parts by a hash of ``member``.  Each block
    holds two parts (or one), so its size is bounded whatever the size of the
    group.  Rows gain ``part`` and the block's parts ``low`` and ``high``, and
    come sorted by block within their partition.
    """
    own = F.pmod(F.xxhash64(member), parts).cast("int")
    return (members.withColumn("part", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
            .withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other")).drop("other")
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of sorted batches that never cut a group, each with the end row of
    every row's group."""
    def ends(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        bounds = np.append(np.flatnonzero(new), table.num_rows)
        return bounds[np.searchsorted(bounds, np.arange(table.num_rows), "right")]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
            held.append(batch)  # one group so far, or its continuation
            continue
        table = pa.Table.from_batches([*held, batch])
        end = ends(table)
        cut = int(np.searchsorted(end, table.num_rows))
        if cut:
            yield table.slice(0, cut), end[:cut]
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, ends(table)


def pairs(end: np.ndarray, part: np.ndarray, alone: np.ndarray, size: int = 1 << 16
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that meet in a block, some ``size`` at a time.

    ``end`` is the end row of each row's group; rows of one part are paired
    only in the block that holds this part alone.
    """
    rows = np.arange(len(end))
    counts = end - rows - 1
    total = np.cumsum(counts)
    row = 0
    while row < len(rows):
        before = total[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(total, before + size, "right")))
        i = np.repeat(rows[row:stop], counts[row:stop])
        j = ragged(rows[row:stop] + 1, counts[row:stop])
        keep = alone[i] | (part[i] != part[j])
        yield i[keep], j[keep]
        row = stop


def unite(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``i`` and ``j``; a group's label is its first row."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j = i[apart], j[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels != labels[labels]).any():
            labels = labels[labels]
