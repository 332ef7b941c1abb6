"""Batch jobs that publish their results as tables.

* ``replay_leaderboards``: recompute both leaderboards for every past batch
  from the landed lines, replacing each batch's stored documents.
* ``rank_influence``: build the friend graph, rank it and store the report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotboard import sinks
from hotboard.functions.time import instant
from hotboard.lineage import new_run_dir, released, reuse
from hotboard.operators import boards, collapse, graph, ordering, pagerank
from hotboard.operators import heat as ops
from hotboard.sinks import boards as boards_sink


def board_rows_from_docs(category_docs: DataFrame, host_docs: DataFrame) -> DataFrame:
    """Flatten stored documents to ``(board, batch_ts, label, cate, rnk, name, hot)``."""
    cats = category_docs.select("batch_ts", F.col("timeStamp").alias("label"),
                                F.posexplode("list").alias("p", "e")).select(
        F.lit("category").alias("board"), "batch_ts", "label", F.col("e.name").alias("cate"),
        (F.col("p") + 1).cast("int").alias("rnk"), F.lit(None).cast("string").alias("name"),
        F.col("e.hot").alias("hot"))
    hosts = host_docs.select("batch_ts", "cate", F.col("time").alias("label"),
                             F.posexplode("list").alias("p", "e")).select(
        F.lit("host").alias("board"), "batch_ts", "label", "cate",
        (F.col("p") + 1).cast("int").alias("rnk"), F.col("e.host").alias("name"),
        F.col("e.hot").alias("hot"))
    return cats.unionByName(hosts)


def publish_boards(records: DataFrame, minutes: DataFrame, out_dir: str, k: int = 10) -> None:
    """Rank batched records and publish both boards of the given minutes in ``out_dir``.

    ``records`` needs ``batch_ts, cate, name, hot``.  What the store held for a
    ``batch_ts`` of ``minutes`` is replaced, also where nothing takes its place;
    other minutes stay as they are.

    The records are worked out once for both boards.  Few of them, as in most
    micro-batches, lie in one partition, so that ranking them needs no shuffle.
    """
    version = boards_sink.next_version(records.sparkSession, out_dir)
    with released():
        kept = reuse(records, gather_below=collapse.FEW)
        records, minutes = kept, kept if minutes is records else minutes
        top_cats = ops.top_categories(ops.category_totals(records), k)
        sinks.write_category_docs(boards.category_docs(top_cats), f"{out_dir}/category_docs",
                                  version)
        sinks.write_host_docs(boards.host_docs(collapse.top_hosts(records, k)),
                              f"{out_dir}/host_docs", version)
        boards_sink.record_minutes(minutes, f"{out_dir}/minutes", version)


def read_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published documents of both boards as flat rows; none as long as nothing is published."""
    current = boards_sink.current_versions(spark, f"{out_dir}/minutes")
    return board_rows_from_docs(
        sinks.read_category_docs(spark, f"{out_dir}/category_docs", current),
        sinks.read_host_docs(spark, f"{out_dir}/host_docs", current))


def compact_boards(spark: SparkSession, out_dir: str, new_dir: str) -> None:
    """Copy what readers of the store in ``out_dir`` see into a new store, in one version and few files.

    Every publication adds a version, and the old store keeps them all: the live
    job and any reader may go on with it during the copy.  Once they use the new
    store, the old folder can go.
    """
    current = boards_sink.current_versions(spark, f"{out_dir}/minutes")
    version = boards_sink.next_version(spark, out_dir)
    sinks.write_category_docs(sinks.read_category_docs(spark, f"{out_dir}/category_docs", current),
                              f"{new_dir}/category_docs", version)
    sinks.write_host_docs(sinks.read_host_docs(spark, f"{out_dir}/host_docs", current), f"{new_dir}/host_docs", version)
    boards_sink.record_minutes(current, f"{new_dir}/minutes", version)


def replay_leaderboards(lines: DataFrame, files: DataFrame, out_dir: str,
                        since=None, k: int = 10) -> DataFrame:
    """Recompute and publish both boards of every batch that has files; return the stored rows.

    With ``since``, only files that landed from then on are read, and earlier
    minutes of the store stay as they are.  ``out_dir`` may hold a live job's boards.

    """
    files = ops.since_filter(files, since)
    records = ops.assign_batches(ops.heat_records(lines), files).select("batch_ts", "cate", "name", "hot")
    publish_boards(records, ops.file_batches(files), out_dir, k)
    return read_boards(lines.sparkSession, out_dir)


def repair_boards(lines: DataFrame, files: DataFrame, out_dir: str, since, k: int = 10) -> DataFrame:
    """Take re-delivered files out of the published boards of ``since`` and later minutes.

    Those minutes are recomputed from the other files and replaced as a whole, so
    a board that rested on re-deliveries alone disappears; earlier minutes stay
    as they are.  Returns the rows of the whole store.
    """
    minutes = ops.file_batches(files).where(F.col("batch_ts") >= instant(since))
    first = ops.file_origin(files).where(~F.col("retry")).select("file_id").join(minutes, "file_id")
    records = ops.heat_records(lines).join(first, "file_id").select("batch_ts", "cate", "name", "hot")
    publish_boards(records, minutes, out_dir, k)
    return read_boards(lines.sparkSession, out_dir)


def influence_report(docs: DataFrame, iterations: int = pagerank.DEFAULT_ITERATIONS,
                     reset_prob: float = pagerank.DEFAULT_RESET_PROB) -> tuple[DataFrame, DataFrame]:
    """``(report, counts)`` of the friend graph built from raw room documents.

    ``report`` is ``(pos, id, rank, name)``, least influential first: pos runs
    over rank rounded to 6 places, then id.  ``counts`` is ``graph_counts``.
    """
    rooms = graph.normalize_rooms(docs)
    edges = graph.friend_edges(rooms)
    names = graph.first_seen_names(edges)
    vertices = graph.graph_vertices(rooms, edges, names)
    ranks = pagerank.pagerank(vertices, edges, iterations, reset_prob)
    labelled = graph.rank_labels(ranks, names)
    report = ordering.with_global_position(
        labelled, [F.round("rank", 6).asc(), F.col("id").asc()], "pos") \
        .select(F.col("pos").cast("int"), "id", "rank", "name")
    return report, graph.graph_counts(rooms)


def rank_influence(docs: DataFrame, out_dir: str, **params) -> DataFrame:
    """Store the rank report and the graph counts under ``out_dir``; return the report."""
    with released():
        report, counts = influence_report(docs, **params)
        report.write.mode("overwrite").parquet(f"{out_dir}/rank_report")
        counts.write.mode("overwrite").parquet(f"{out_dir}/graph_counts")
    return docs.sparkSession.read.parquet(f"{out_dir}/rank_report")


def run_dir(spark: SparkSession, prefix: str) -> str:
    return new_run_dir(spark, prefix)


def replay_landed(lines: DataFrame, out_dir: str, k: int = 10,
                  interval: str = "1 minute") -> DataFrame:
    """Replay from landed files read directly (see ``sources.read_landed_lines``).

    Each line already carries its file's landing time, so batches need no join
    with a file listing: the batch is computed per line.
    """
    from hotboard.functions import batch_end
    records = ops.heat_records(lines, keep=("modified_ts",)).select(
        batch_end(F.col("modified_ts"), interval).alias("batch_ts"), "cate", "name", "hot")
    publish_boards(records, records, out_dir, k)
    return read_boards(lines.sparkSession, out_dir)
