"""Connected components of a graph of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotboard.lineage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)`` between 64-bit ids: ``(id, root)``,
    root being the smallest id of the component.

    Alternates the large-star and small-star steps, which rewire every node to
    the smallest neighbour it knows, until nothing changes; the links never
    leave the executors and each round starts from a stored table.  Ids whose
    only links are to themselves are left out.
    """
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(nearest, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(nearest.where("least < a").select("a", F.col("least").alias("b"))))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(lowest, "a").where("b > least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(lowest.select("a", F.col("least").alias("b"))))
        edges = cut_lineage(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct())
        state = now
