"""Friend-graph queries over the room documents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotboard.operators import graph as ops
from hotboard.operators import ordering
from hotboard.operators import pagerank as pr
from hotboard.sources import read_room_docs


def rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room documents with unsigned ids and clean friend lists."""
    return ops.normalize_rooms(read_room_docs(spark, data_dir))


def room_docs_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms(spark, data_dir)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per friend entry."""
    return ops.friend_edges(rooms(spark, data_dir))


def first_seen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed id with the name of its earliest entry."""
    return ops.first_seen_names(friend_edges(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend edges and room documents the graph is built from."""
    return ops.graph_counts(rooms(spark, data_dir))


def room_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room document with the name its host is first listed under."""
    r = rooms(spark, data_dir)
    return ops.room_labels(r, ops.first_seen_names(ops.friend_edges(r)))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room and listed id once, with its label."""
    r = rooms(spark, data_dir)
    edges = ops.friend_edges(r)
    return ops.graph_vertices(r, edges, ops.first_seen_names(edges))


def ranks(spark: SparkSession, data_dir: str, iterations: int = pr.DEFAULT_ITERATIONS,
          reset_prob: float = pr.DEFAULT_RESET_PROB) -> tuple[DataFrame, DataFrame]:
    """``(ranks, names)`` of the friend graph."""
    r = rooms(spark, data_dir)
    edges = ops.friend_edges(r)
    names = ops.first_seen_names(edges)
    vertices = ops.graph_vertices(r, edges, names)
    return pr.pagerank(vertices, edges, iterations, reset_prob), names


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-iteration PageRank of every vertex."""
    return ranks(spark, data_dir)[0]


def rank_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex with its rank and first-seen name."""
    rk, names = ranks(spark, data_dir)
    return ops.rank_labels(rk, names)


def rank_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vertices by rank ascending (rounded to 6 places), then id."""
    rk, _ = ranks(spark, data_dir)
    return ordering.with_global_position(
        rk, [F.round("rank", 6).asc(), F.col("id").asc()], "pos") \
        .select(F.col("pos").cast("int"), "id", "rank")


def top_influencers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most influential hosts with their names."""
    labelled = rank_labels(spark, data_dir)
    return ordering.top_k(labelled, [F.round("rank", 6).desc(), F.col("id").asc()], k) \
        .select("rnk", "id", "rank", "name")


def room_doc_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality report on the room documents."""
    return ops.room_doc_quality(read_room_docs(spark, data_dir))


def friend_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts listed under more than one name, with the name the report uses."""
    return ops.friend_name_conflicts(friend_edges(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """New friends for each host: whom most of its friends list but the host doesn't."""
    edges = friend_edges(spark, data_dir)
    return ops.friend_suggestions(edges, ops.first_seen_names(edges), k)


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of hosts connected by mutual friendships."""
    return ops.friend_circles(rooms(spark, data_dir), graph_vertices(spark, data_dir))


# Reference SQL (DuckDB dialect) over a view named room_docs.  The tests run
# it with DuckDB and compare its rows with the DataFrame queries above.  The
# three PageRank iterations are unrolled; ranks agree to floating-point
# noise, and orders use ranks rounded to 6 decimal places.

GRAPH_SQL = """
rooms AS (
    SELECT doc_seq,
           CASE WHEN rid < 0 THEN rid + 4294967296 ELSE rid END AS rid,
           list_transform(
               list_filter(coalesce("anchorFriends", []), lambda e: e.rid IS NOT NULL),
               lambda e: {'rid': CASE WHEN e.rid < 0 THEN e.rid + 4294967296 ELSE e.rid END,
                     'name': e.name, 'avatar': e.avatar, 'isMutual': e."isMutual"})
               AS "anchorFriends"
    FROM room_docs WHERE rid IS NOT NULL
),
edges AS (
    SELECT doc_seq, CAST(pos AS INTEGER) AS pos, rid AS src, f.rid AS dst, f.name AS name
    FROM (SELECT doc_seq, rid, unnest("anchorFriends") AS f,
                 unnest(range(len("anchorFriends"))) AS pos FROM rooms)
),
names AS (
    SELECT dst AS id, arg_min_null(name, [doc_seq, pos]) AS name
    FROM edges GROUP BY dst
),
vertices AS (
    SELECT ids.id, CASE WHEN ids.room THEN n.name ELSE '' END AS name
    FROM (SELECT id, bool_or(room) AS room FROM (
              SELECT rid AS id, true AS room FROM rooms
              UNION ALL SELECT dst AS id, false AS room FROM edges) GROUP BY id) ids
    LEFT JOIN names n USING (id)
),
weights AS (
    SELECT e.src, e.dst, count(*) / any_value(o.out) AS w
    FROM edges e JOIN (SELECT src, count(*) AS out FROM edges GROUP BY src) o USING (src)
    GROUP BY e.src, e.dst
),
r1 AS (
    SELECT v.id, 0.001 + 0.999 * coalesce(s.s, 0) AS rank FROM vertices v
    LEFT JOIN (SELECT dst, sum(w) AS s FROM weights GROUP BY dst) s ON v.id = s.dst
),
r2 AS (
    SELECT v.id, 0.001 + 0.999 * coalesce(s.s, 0) AS rank FROM vertices v
    LEFT JOIN (SELECT w.dst, sum(r.rank * w.w) AS s FROM weights w JOIN r1 r ON r.id = w.src
               GROUP BY w.dst) s ON v.id = s.dst
),
r3 AS (
    SELECT v.id, 0.001 + 0.999 * coalesce(s.s, 0) AS rank FROM vertices v
    LEFT JOIN (SELECT w.dst, sum(r.rank * w.w) AS s FROM weights w JOIN r2 r ON r.id = w.src
               GROUP BY w.dst) s ON v.id = s.dst
),
ranks AS (
    SELECT id, rank * (SELECT count(*) FROM r3) / (SELECT sum(rank) FROM r3) AS rank FROM r3
),
labelled AS (
    SELECT r.id, r.rank, n.name FROM ranks r LEFT JOIN names n USING (id)
)
"""


def _with_graph(select: str) -> str:
    return "WITH " + GRAPH_SQL.strip() + "\n" + select.strip() + "\n"


ROOM_DOCS_NORMALIZED_SQL = _with_graph('SELECT doc_seq, rid, "anchorFriends" FROM rooms')

FRIEND_EDGES_SQL = _with_graph("SELECT doc_seq, pos, src, dst, name FROM edges")

FIRST_SEEN_NAMES_SQL = _with_graph("SELECT id, name FROM names")

GRAPH_COUNTS_SQL = _with_graph("""
SELECT (SELECT count(*) FROM edges) AS edge_num, (SELECT count(*) FROM rooms) AS vertex_num
""")

ROOM_LABELS_SQL = _with_graph("""
SELECT r.doc_seq, r.rid AS id, n.name FROM rooms r LEFT JOIN names n ON n.id = r.rid
""")

GRAPH_VERTICES_SQL = _with_graph("SELECT id, name FROM vertices")

PAGERANK_SQL = _with_graph("SELECT id, rank FROM ranks")

RANK_LABELS_SQL = _with_graph("SELECT id, rank, name FROM labelled")

RANK_ORDER_SQL = _with_graph("""
SELECT CAST(row_number() OVER (ORDER BY round(rank, 6), id) AS INTEGER) AS pos, id, rank
FROM ranks
""")

INFLUENCE_RANKING_SQL = _with_graph("""
SELECT CAST(row_number() OVER (ORDER BY round(rank, 6), id) AS INTEGER) AS pos, id, rank,
       name
FROM labelled
""")

TOP_INFLUENCERS_SQL = _with_graph("""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY round(rank, 6) DESC, id) AS INTEGER) AS rnk, id,
           rank, name
    FROM labelled) WHERE rnk <= 10
""")

FRIEND_NAME_CONFLICTS_SQL = _with_graph("""
SELECT e.id, e.names, n.name AS first_name FROM (
    SELECT dst AS id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
    FROM edges GROUP BY dst) e
JOIN names n USING (id)
WHERE len(e.names) >= 2
""")

ROOM_DOC_QUALITY_SQL = _with_graph("""
SELECT
    (SELECT count(*) FROM room_docs) AS docs,
    (SELECT count(*) FROM room_docs WHERE rid IS NULL) AS null_rid_docs,
    (SELECT count(*) FROM room_docs WHERE rid < 0) AS negative_rid_docs,
    (SELECT count(rid) - count(DISTINCT rid) FROM room_docs) AS repeat_docs,
    (SELECT count(*) FROM rooms WHERE len("anchorFriends") = 0) AS friendless_docs,
    (SELECT count(*) FROM edges) AS edges,
    (SELECT coalesce(sum(len(list_filter(coalesce("anchorFriends", []), lambda e: e.rid IS NULL))), 0)
     FROM room_docs WHERE rid IS NOT NULL) AS null_rid_entries,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
    (SELECT count(*) - count(DISTINCT (src, dst)) FROM edges) AS extra_parallel_edges,
    (SELECT count(DISTINCT dst) FROM edges WHERE dst NOT IN (SELECT rid FROM rooms))
        AS friend_only_ids,
    (SELECT count(DISTINCT rid) FROM rooms WHERE rid NOT IN (SELECT dst FROM edges))
        AS unlisted_rooms,
    (SELECT count(*) FROM (SELECT dst FROM edges WHERE name IS NOT NULL GROUP BY dst
                           HAVING count(DISTINCT name) >= 2)) AS name_conflict_ids
""")

FRIEND_SUGGESTIONS_SQL = _with_graph("""
, lists AS (SELECT DISTINCT src, dst FROM edges)
SELECT s.id, rnk, suggested_id, common, n.name FROM (
    SELECT id, suggested_id, common, CAST(row_number() OVER (
               PARTITION BY id ORDER BY common DESC, suggested_id) AS INTEGER) AS rnk
    FROM (SELECT a.src AS id, b.dst AS suggested_id, count(*) AS common
          FROM lists a JOIN lists b ON a.dst = b.src
          WHERE a.src <> b.dst AND (a.src, b.dst) NOT IN (SELECT (src, dst) FROM lists)
          GROUP BY ALL)) s
LEFT JOIN names n ON n.id = suggested_id
WHERE rnk <= 10
""")

# Every id with every id that it reaches.
FRIEND_CIRCLES_SQL = _with_graph("""
, ties AS (
    SELECT rid AS a, f.rid AS b FROM (SELECT rid, unnest("anchorFriends") AS f FROM rooms)
    WHERE f."isMutual"
),
reached AS (
    SELECT id, id AS other FROM vertices
    UNION
    SELECT r.id, t.b FROM reached r JOIN (
        SELECT a, b FROM ties UNION SELECT b, a FROM ties) t ON t.a = r.other
)
SELECT id, min(other) AS circle, count(*) AS size FROM reached GROUP BY id
""").replace("WITH", "WITH RECURSIVE", 1)
