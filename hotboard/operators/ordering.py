"""Total orders over a whole table without a single-partition window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotboard.lineage import reuse


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position over the whole table in ``order``.

    A global sort range-partitions the rows; each partition numbers its rows
    locally (``monotonically_increasing_id`` counts within a partition) and a
    table with one row per partition supplies the offsets.  That table is as
    small as the partition count, which bounds the broadcast.  The sorted rows
    are kept once so both uses read the same rows (``order`` must be a total
    order, e.g. end with a unique column).  Positions are bigint.
    """
    tagged = reuse(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")))
    offsets = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + local + 1).alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rnk") -> DataFrame:
    """The first k rows of ``df`` in ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows),
    so only k rows per task reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
