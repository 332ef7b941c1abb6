"""Fixed-iteration PageRank over DataFrames.

For N vertices and reset probability p::

    r0(v)   = 1
    r+1(v)  = p + (1 - p) * sum over edges u->v of r(u) / out(u)
    rank(v) = r_last(v) * N / sum of r_last

Parallel edges count separately in the sum and in out(u); rank reaching a
vertex without out-edges is lost, and the final rescale makes ranks sum to N.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotboard.lineage import cut_lineage, reuse

DEFAULT_ITERATIONS = 3
DEFAULT_RESET_PROB = 0.001


def exact_sum(values: Column) -> Column:
    """A sum that doesn't depend on the order of its rows, so that ranks are the
    same for any partitioning: it adds decimals with 20 places."""
    return F.sum(values.cast("decimal(38,20)")).cast("double")


def edge_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)``: parallel edges merged, ``w = count / out(src)``."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    out = pairs.groupBy("src").agg(F.sum("c").alias("out"))
    return pairs.join(out, "src").select("src", "dst", (F.col("c") / F.col("out")).alias("w"))


def pagerank_step(ids: DataFrame, weights: DataFrame, ranks: DataFrame,
                  reset_prob: float = DEFAULT_RESET_PROB) -> DataFrame:
    """One iteration: ``(id, rank)`` from the previous ranks.

    Contributions ``rank(u) * w(u, v)`` are summed per destination (partial
    sums on the map side); a vertex without in-edges gets ``reset_prob``.
    """
    contrib = weights.join(ranks.withColumnRenamed("id", "src"), "src") \
        .groupBy(F.col("dst").alias("id")) \
        .agg(exact_sum(F.col("rank") * F.col("w")).alias("s"))
    return ids.join(contrib, "id", "left").select(
        "id", (F.lit(reset_prob) + F.lit(1.0 - reset_prob) * F.coalesce(F.col("s"), F.lit(0.0)))
        .alias("rank"))


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = DEFAULT_ITERATIONS,
             reset_prob: float = DEFAULT_RESET_PROB, checkpoint_interval: int = 5) -> DataFrame:
    """``(id, rank)`` for every vertex.

    The vertex ids (hash-partitioned by id) and the weighted edges
    (hash-partitioned by source) are computed once and kept.  Each iteration then
    joins co-partitioned ranks and edges without moving the edges, and
    shuffles only the partial sums of contributions per destination (combined
    on the map side, so a famous destination is no hot spot).  The ranks are
    checkpointed every ``checkpoint_interval`` iterations, which bounds the
    lineage, and kept after the last, so the final rescale (a scalar
    subquery for N / sum) reads them instead of recomputing them.
    """
    # Both are hashed into spark.sql.shuffle.partitions partitions, the count
    # every later shuffle uses, so the iterations' joins find them already
    # co-partitioned; a different count would make Spark reshuffle the edges
    # in every iteration.
    ids = reuse(vertices.select("id").repartition("id"))
    weights = reuse(edge_weights(edges).repartition("src"))
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    for i in range(iterations):
        ranks = pagerank_step(ids, weights, ranks, reset_prob)
        if (i + 1) % checkpoint_interval == 0:
            ranks = cut_lineage(ranks)
        elif i + 1 == iterations:
            ranks = reuse(ranks)
    scale = ranks.agg((F.count(F.lit(1)) / exact_sum(F.col("rank"))).alias("scale")).scalar()
    return ranks.select("id", (F.col("rank") * scale).alias("rank"))
