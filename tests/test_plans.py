"""Plan shapes: no Python in the hot path, pruned scans, bounded shuffles."""

import pytest

from conftest import data_dir
from hotboard.plans import graph, heat

QUERIES = [heat.heat_parse, heat.heat_batches, heat.category_totals, heat.top_categories,
           heat.category_host_lists, heat.batch_intake_counts, graph.friend_edges,
           graph.first_seen_names, graph.room_doc_quality, graph.pagerank]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    text = plan(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_batch_assignment_reads_only_the_needed_columns(spark):
    text = plan(heat.heat_batches(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,file_id:bigint>" in text
    assert "ReadSchema: struct<file_id:bigint,modified_ts:timestamp>" in text


def test_top_categories_limit_each_batch_before_the_shuffle(spark):
    text = plan(heat.top_categories(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text
    assert "partial_sum" in text


@pytest.mark.parametrize("query", [heat.top_hosts, heat.host_repeat_collapse,
                                   heat.top_categories, graph.rank_order],
                         ids=lambda q: q.__name__)
def test_results_ignore_partition_count(spark, query):
    results = []
    for partitions in ("1", "3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(map(tuple, query(spark, data_dir("sf0.001")).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]


def test_pagerank_iterations_do_not_move_the_edges(spark):
    from pyspark.sql import functions as F

    from hotboard.lineage import released, reuse
    from hotboard.operators import pagerank as pr

    vertices = spark.range(200).select(F.col("id"))
    weights = spark.range(1000).select((F.col("id") % 200).alias("src"),
                                       ((F.col("id") * 7) % 200).alias("dst"),
                                       F.lit(0.2).alias("w"))
    with released():
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            ids = reuse(vertices.repartition("id"))
            edges = reuse(weights.repartition("src"))
            step = pr.pagerank_step(ids, edges, ids.select("id", F.lit(1.0).alias("rank")))
            text = plan(step)
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in text.splitlines() if "ENSURE_REQUIREMENTS" in line]
    assert shuffles and all("hashpartitioning(dst" in line for line in shuffles)


def estimated_bytes(df):
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def test_parsed_lines_are_not_taken_for_a_small_table(spark):
    from hotboard.operators.hosts import room_readings
    from hotboard.sources import read_heat_lines

    lines = read_heat_lines(spark, data_dir("sf0.001"))
    assert estimated_bytes(room_readings(lines)) > estimated_bytes(lines) / 2


def test_broadcast_sessions_are_not_taken_for_a_small_table(spark):
    from hotboard.plans import hosts
    from hotboard.sources import read_heat_lines

    lines = read_heat_lines(spark, data_dir("sf0.001"))
    assert estimated_bytes(hosts.broadcast_sessions(spark, data_dir("sf0.001"))) > estimated_bytes(lines) / 2
