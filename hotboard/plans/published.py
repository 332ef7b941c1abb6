"""Queries that store their results, then return what they read back.

Each run writes under a fresh folder inside the session's checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from hotboard import sinks
from hotboard.plans import heat
from hotboard.plans import jobs
from hotboard.sources import read_heat_lines, read_landing_files, read_room_docs


def category_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one category leaderboard document per batch; read them back."""
    out = jobs.run_dir(spark, "category-docs")
    sinks.write_category_docs(heat.category_docs_frame(spark, data_dir), out)
    return sinks.read_category_docs(spark, out)


def host_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each category's host leaderboard per batch under the category; read back."""
    out = jobs.run_dir(spark, "host-docs")
    sinks.write_host_docs(heat.host_docs_frame(spark, data_dir), out)
    return sinks.read_host_docs(spark, out)


def heat_leaderboard_replay(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Recompute and store both boards for every batch; return the stored rows."""
    out = jobs.run_dir(spark, "replay")
    return jobs.replay_leaderboards(read_heat_lines(spark, data_dir),
                                    read_landing_files(spark, data_dir), out, since)


def influence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the friend graph and store the report; return the stored report."""
    out = jobs.run_dir(spark, "influence")
    return jobs.rank_influence(read_room_docs(spark, data_dir), out)
