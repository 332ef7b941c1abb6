import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hotboard import schemas
from hotboard.operators import graph, pagerank
from hotboard.plans import jobs

# Made-up room documents: a parallel edge, a self-loop, an isolated room (4),
# a room nobody lists (5), a friend-only id (9) and conflicting names.
SMALL_GRAPH = [
    (1, "o1", 1, "r1", [(2, "bo", None, False), (3, "cy", None, True), (2, "bo2", None, False)]),
    (2, "o2", 2, "r2", [(3, "cy2", None, False), (9, "zed", "z.png", True)]),
    (3, "o3", 3, "r3", [(1, "al", None, True), (3, "cy", None, True)]),
    (4, "o4", 4, "r4", []),
    (5, "o5", 5, "r5", [(1, "al2", None, False)]),
]

SMALL_GRAPH_REPORT = [(4, 0.001892347, None), (5, 0.001892347, None), (2, 0.843563899, "bo"),
             (9, 0.946805115, "zed"), (1, 1.420994101, "al"), (3, 2.784852190, "cy")]


def docs(spark, rows):
    return spark.createDataFrame(rows, schemas.ROOM_DOCS)


def test_small_graph_report_matches_known_ranks(spark):
    report, counts = jobs.influence_report(docs(spark, SMALL_GRAPH))
    got = [(r.id, r.rank, r.name) for r in report.orderBy("pos").collect()]
    assert [(i, n) for i, _, n in got] == [(i, n) for i, _, n in SMALL_GRAPH_REPORT]
    for (_, rank, _), (_, expect, _) in zip(got, SMALL_GRAPH_REPORT):
        assert rank == pytest.approx(expect, abs=1e-8)
    assert sum(r for _, r, _ in got) == pytest.approx(6.0)
    c = counts.collect()[0]
    assert (c.edge_num, c.vertex_num) == (8, 5)


def test_missing_friend_list_changes_nothing(spark):
    rows = [r if r[0] != 4 else (4, "o4", 4, "r4", None) for r in SMALL_GRAPH]
    report, _ = jobs.influence_report(docs(spark, rows))
    assert [(r.id, r.name) for r in report.orderBy("pos").collect()] == \
        [(i, n) for i, _, n in SMALL_GRAPH_REPORT]


def test_vertices_and_names(spark):
    rooms = graph.normalize_rooms(docs(spark, SMALL_GRAPH))
    edges = graph.friend_edges(rooms)
    names = graph.first_seen_names(edges)
    vertices = {r.id: r.name for r in graph.graph_vertices(rooms, edges, names).collect()}
    assert vertices == {1: "al", 2: "bo", 3: "cy", 4: None, 5: None, 9: ""}
    conflicts = {r.id: (r.names, r.first_name)
                 for r in graph.friend_name_conflicts(edges).collect()}
    assert conflicts == {1: (["al", "al2"], "al"), 2: (["bo", "bo2"], "bo"),
                         3: (["cy", "cy2"], "cy")}


def test_unsigned_ids_null_ids_and_null_first_names(spark):
    rows = [
        (1, "o1", -1, None, [(-1, None, None, None), (7, None, None, True), (None, "x", None, False)]),
        (2, "o2", None, None, [(8, "lost", None, False)]),
        (3, "o3", 7, None, [(7, "seven", None, False), (4294967295, "max", None, False)]),
        (4, "o4", 7, None, None),
    ]
    rooms = graph.normalize_rooms(docs(spark, rows))
    got = {r.doc_seq: (r.rid, [(f.rid, f.name) for f in r.anchorFriends])
           for r in rooms.collect()}
    assert got == {1: (4294967295, [(4294967295, None), (7, None)]),
                   3: (7, [(7, "seven"), (4294967295, "max")]), 4: (7, [])}
    edges = graph.friend_edges(rooms)
    assert [(r.doc_seq, r.pos) for r in edges.orderBy("doc_seq", "pos").collect()] == \
        [(1, 0), (1, 1), (3, 0), (3, 1)]
    names = {r.id: r.name for r in graph.first_seen_names(edges).collect()}
    assert names == {4294967295: None, 7: None}
    counts = graph.graph_counts(rooms).collect()[0]
    assert (counts.edge_num, counts.vertex_num) == (4, 3)
    vertices = graph.graph_vertices(rooms, edges, graph.first_seen_names(edges))
    assert vertices.count() == 2


def test_quality_report(spark):
    rows = SMALL_GRAPH + [(6, "o6", None, None, [(1, "a", None, None)]),
                 (7, "o7", -5, None, [(None, "n", None, None), (2, "bo", None, None)]),
                 (8, "o8", 1, None, None)]
    q = graph.room_doc_quality(docs(spark, rows)).collect()[0].asDict()
    assert q == {"docs": 8, "null_rid_docs": 1, "negative_rid_docs": 1, "repeat_docs": 1,
                 "friendless_docs": 2, "edges": 9, "null_rid_entries": 1, "self_loops": 1,
                 "extra_parallel_edges": 1, "friend_only_ids": 1, "unlisted_rooms": 3,
                 "name_conflict_ids": 3}


def test_empty_graph_gives_no_ranks(spark):
    empty = docs(spark, [])
    rooms = graph.normalize_rooms(empty)
    edges = graph.friend_edges(rooms)
    vertices = graph.graph_vertices(rooms, edges, graph.first_seen_names(edges))
    assert pagerank.pagerank(vertices, edges).count() == 0


def test_more_iterations_cut_lineage(spark):
    rooms = graph.normalize_rooms(docs(spark, SMALL_GRAPH))
    edges = graph.friend_edges(rooms)
    vertices = graph.graph_vertices(rooms, edges, graph.first_seen_names(edges))
    ranks = pagerank.pagerank(vertices, edges, iterations=12, checkpoint_interval=4)
    total = ranks.agg(F.sum("rank")).collect()[0][0]
    assert total == pytest.approx(6.0)


def brute_force_pagerank(room_ids, entries, iterations=3, p=0.001):
    """Direct transcription of the formula over Python dicts."""
    vertices = set(room_ids) | {d for _, d in entries}
    out = {}
    for s, _ in entries:
        out[s] = out.get(s, 0) + 1
    r = {v: 1.0 for v in vertices}
    for _ in range(iterations):
        nxt = {v: 0.0 for v in vertices}
        for s, d in entries:
            nxt[d] += r[s] / out[s]
        r = {v: p + (1 - p) * nxt[v] for v in vertices}
    total = sum(r.values())
    return {v: x * len(vertices) / total for v, x in r.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lists=st.lists(st.lists(st.integers(min_value=1, max_value=12), max_size=6),
                      min_size=1, max_size=8),
       iterations=st.integers(min_value=0, max_value=4))
def test_pagerank_matches_brute_force(spark, lists, iterations):
    rows = [(i, f"o{i}", i + 1, None, [(f, None, None, None) for f in friends])
            for i, friends in enumerate(lists)]
    rooms = graph.normalize_rooms(docs(spark, rows))
    edges = graph.friend_edges(rooms)
    vertices = graph.graph_vertices(rooms, edges, graph.first_seen_names(edges))
    got = {r.id: r.rank for r in pagerank.pagerank(vertices, edges, iterations).collect()}
    entries = [(i + 1, f) for i, friends in enumerate(lists) for f in friends]
    expect = brute_force_pagerank([i + 1 for i in range(len(lists))], entries, iterations)
    assert got.keys() == expect.keys()
    for v in expect:
        assert got[v] == pytest.approx(expect[v], rel=1e-9, abs=1e-12)


def test_the_paths_through_a_famous_room_are_dealt_over_tasks(spark):
    # 400 hosts list room 0, which lists 50 others: 20,000 paths through one room
    edges = [(host, 0) for host in range(1000, 1400)] + [(0, friend) for friend in range(1, 51)]
    lists = spark.createDataFrame(edges, "src long, dst long")
    paths = graph.friend_paths(lists, graph.path_counts(lists), 40, most=500)
    assert sorted(map(tuple, paths.collect())) == [(a, b) for a in range(1000, 1400) for b in range(1, 51)]
    per_task = paths.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task <= 5000
