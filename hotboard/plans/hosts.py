"""Queries about single hosts, over heat lines and room documents."""

from pyspark.sql import DataFrame, SparkSession

from hotboard.lineage import reuse
from hotboard.operators import collapse, readings
from hotboard.operators import hosts as ops
from hotboard.operators.graph import friend_ties
from hotboard.operators.heat import assign_batches, file_batches
from hotboard.plans import graph
from hotboard.plans.graph import GRAPH_SQL
from hotboard.plans.heat import PARSED_LINES_SQL, landed
from hotboard.sources import read_heat_lines


def broadcast_sessions(spark: SparkSession, data_dir: str, gap: int = 600) -> DataFrame:
    """When each room was on air, in which categories and how hot it got."""
    return ops.broadcast_sessions(read_heat_lines(spark, data_dir), gap)


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's influence in the friend graph beside the heat it draws."""
    ranks, names = graph.ranks(spark, data_dir)
    return ops.host_profiles(read_heat_lines(spark, data_dir), ranks, names)


def shared_airtime(spark: SparkSession, data_dir: str, gap: int = 600) -> DataFrame:
    """How long befriended hosts are on air at the same time."""
    ties = friend_ties(graph.rooms(spark, data_dir))
    return ops.shared_airtime(reuse(broadcast_sessions(spark, data_dir, gap)), ties)


def misread_heat(spark: SparkSession, data_dir: str, factor: float = 10, min_lines: int = 5) -> DataFrame:
    """Heat readings far from what is usual for their room, and the board places that rest on them."""
    lines, files = landed(spark, data_dir)
    records = reuse(ops.room_readings(lines))
    boards = collapse.top_hosts(assign_batches(records, files))
    return readings.misread_heat(records.where("id is not null"), file_batches(files), boards, factor, min_lines)


# Reference SQL (DuckDB dialect) for the queries above.

_SEEN_SQL = PARSED_LINES_SQL.strip() + """,
fields AS (
    SELECT line_id,
           CASE WHEN json_type(doc, '$.rid') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(doc, '$.rid') AS BIGINT) END AS rid,
           CASE WHEN json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(doc, '$.ts') AS BIGINT) END AS ts
    FROM (SELECT line_id, CASE WHEN json_valid(value) THEN value END AS doc FROM heat_lines)
),
seen AS (
    SELECT CASE WHEN rid < 0 THEN rid + 4294967296 ELSE rid END AS id, ts, line_id, file_id, cate, name, hot
    FROM records JOIN fields USING (line_id) WHERE rid IS NOT NULL
)
"""

_SESSIONS_SQL = """
SELECT id, make_timestamp(min(ts) * 1000000) AS start_ts, make_timestamp(max(ts) * 1000000) AS end_ts,
       count(DISTINCT ts) AS sightings, max(hot) AS peak_hot, list_sort(list(DISTINCT cate)) AS cates
FROM (SELECT *, sum(CASE WHEN ts - before <= 600 THEN 0 ELSE 1 END)
                OVER (PARTITION BY id ORDER BY ts) AS session
      FROM (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS before
            FROM seen WHERE ts IS NOT NULL))
GROUP BY id, session
"""

BROADCAST_SESSIONS_SQL = "WITH " + _SEEN_SQL + _SESSIONS_SQL

SHARED_AIRTIME_SQL = "WITH " + GRAPH_SQL.strip() + ",\n" + _SEEN_SQL + ", sessions AS (" + _SESSIONS_SQL + """),
pairs AS (
    SELECT DISTINCT least(rid, f.rid) AS id_a, greatest(rid, f.rid) AS id_b
    FROM (SELECT rid, unnest("anchorFriends") AS f FROM rooms) WHERE f."isMutual" AND rid != f.rid
),
shared AS (
    SELECT id_a, id_b, list_intersect(a.cates, b.cates) AS cates,
           CAST(epoch(least(a.end_ts, b.end_ts)) - epoch(greatest(a.start_ts, b.start_ts)) AS BIGINT) AS length
    FROM pairs JOIN sessions a ON a.id = id_a JOIN sessions b ON b.id = id_b
    WHERE greatest(a.start_ts, b.start_ts) < least(a.end_ts, b.end_ts)
)
SELECT id_a, id_b, count(*) AS overlaps, CAST(sum(length) AS BIGINT) AS seconds, max(length) AS longest_s,
       list_sort(list_distinct(flatten(list(cates)))) AS cates
FROM shared GROUP BY id_a, id_b
"""

HOST_PROFILES_SQL = "WITH " + GRAPH_SQL.strip() + ",\n" + _SEEN_SQL + """,
per_cate AS (SELECT id, cate, count(*) AS lines, max(hot) AS hot FROM seen GROUP BY id, cate)
SELECT id, n.name, r.rank, CAST(coalesce(h.lines, 0) AS BIGINT) AS lines, h.peak_hot, h.main_cate
FROM ranks r
FULL JOIN (SELECT id, sum(lines) AS lines, max(hot) AS peak_hot,
                  first(cate ORDER BY lines DESC, cate) AS main_cate
           FROM per_cate GROUP BY id) h USING (id)
LEFT JOIN names n USING (id)
"""

MISREAD_HEAT_SQL = "WITH " + _SEEN_SQL + """,
usual AS (SELECT id, median(hot) AS usual_hot FROM seen GROUP BY id HAVING count(*) >= 5 AND median(hot) > 0),
places AS (SELECT batch_ts, cate, name, hot, min(rnk) AS board_rnk FROM top_host_rows GROUP BY ALL)
SELECT line_id, id, batch_ts, cate, name, hot, usual_hot, board_rnk
FROM seen JOIN usual USING (id) LEFT JOIN file_batches USING (file_id)
LEFT JOIN places USING (batch_ts, cate, name, hot)
WHERE hot >= 10 * usual_hot OR hot <= usual_hot / 10
"""
