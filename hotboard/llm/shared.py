"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotboard.lineage import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a reliable checkpoint, so that several
    readers share it and the loss of an executor costs no recomputation.

    The folder is the session's ``spark.checkpoint.dir``; only where that is
    unset, a folder beside the session's warehouse tables.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/checkpoints")
    return df.checkpoint()


def sampled(df: DataFrame, order: Column, size: int) -> DataFrame:
    """At most ``size`` rows, those with the smallest values of a hash.

    The values alone are ranked first, so the rows themselves, which may be
    long, never meet in one task beyond the sample.
    """
    ranked = df.select(order.alias("order")).orderBy("order").limit(size)
    bound = ranked.agg(F.max("order").alias("order")).first()["order"]
    return df.where(order <= F.lit(bound)).limit(size)


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, size: int) -> DataFrame:
    """``(label, text)`` of at most ``size`` documents of each label, 0 and 1.

    They are chosen by a hash of their ids, from ``labels`` and the ids of ``docs``
    alone, so that no text moves but the chosen ones.  Where ``labels`` repeats an
    id the higher label counts; where ``docs`` does, one of its texts.
    """
    known = (labels.where(F.col(column).isin(0, 1)).groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
              for label in (0, 1)]
    return (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
            .groupBy("doc_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
            .select("label", "text"))
