"""Cutting lineage and choosing output folders in the cluster's shared storage.

The checkpoint folder comes from the session: ``SparkContext``'s checkpoint
directory, or else the ``spark.checkpoint.dir`` setting.  Nothing here picks
a machine-local folder.
"""

import threading
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a reliable checkpoint.

    The rows lie in the session's checkpoint folder, or else in one beside its
    warehouse tables, and keep ``df``'s partitioning.  Nothing stays persisted.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/checkpoints")
    return df.checkpoint(eager=True)


_held = threading.local()


def _held_list() -> list:
    if not hasattr(_held, "frames"):
        _held.frames, _held.blocks = [], 0
    return _held.frames


def held(df: DataFrame) -> DataFrame:
    """``df``, persisted when it is first computed, until the enclosing :func:`released` block ends."""
    frames = _held_list()
    if not _held.blocks:
        raise RuntimeError("held() needs an enclosing released() block")
    frames.append(df.persist(StorageLevel.MEMORY_AND_DISK))
    return frames[-1]


def reuse(df: DataFrame, gather_below: int = 0) -> DataFrame:
    """Compute ``df`` once, for a plan that reads it several times.

    Inside a :func:`released` block the rows are persisted until the block
    ends.  Outside of one, the result may outlive the call and the tables it
    was read from may change, so the rows go to a checkpoint instead: a cache
    left behind would answer later queries with the old rows.

    Persisted rows keep the partitions of their last shuffle, however few they
    are.  Fewer than ``gather_below`` are read as a single one, so that a small
    table doesn't cost hundreds of empty tasks each time.
    """
    _held_list()
    if not _held.blocks:
        return cut_lineage(df)
    kept = held(df)
    rows = kept.count()
    return kept.coalesce(1) if rows < gather_below else kept


@contextmanager
def released():
    """Unpersist, on leaving the block, every frame that :func:`held` or :func:`reuse` kept inside it.

    Jobs wrap each unit of work (a replay, a micro-batch) in it once their
    outputs are written, so a long-running stream holds no stale caches.
    """
    frames = _held_list()
    mark = len(frames)
    _held.blocks += 1
    try:
        yield
    finally:
        _held.blocks -= 1
        for df in frames[mark:]:
            df.unpersist()
        del frames[mark:]


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder for one run's output tables.

    It lies in the checkpoint folder, or else in the session's warehouse
    folder; both are cluster-wide settings.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
