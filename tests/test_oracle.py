"""Every batch query against its reference SQL, run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from conftest import data_dir
from hotboard.plans import graph, heat, hosts, published
from support import norm, rows_of, sort_key

TABLES = ("heat_lines", "landing_files", "room_docs", "live_files", "live_reports")

CASES = {
    "heat_parse": (heat.heat_parse, heat.HEAT_PARSE_SQL),
    "heat_rejects": (heat.heat_rejects, heat.HEAT_REJECTS_SQL),
    "heat_batches": (heat.heat_batches, heat.HEAT_BATCHES_SQL),
    "batch_labels": (heat.batch_labels, heat.BATCH_LABELS_SQL),
    "batch_intake_counts": (heat.batch_intake_counts, heat.BATCH_INTAKE_COUNTS_SQL),
    "category_totals": (heat.category_totals, heat.CATEGORY_TOTALS_SQL),
    "top_categories": (heat.top_categories, heat.TOP_CATEGORIES_SQL),
    "category_share": (heat.category_share, heat.CATEGORY_SHARE_SQL),
    "category_preview": (heat.category_preview, heat.CATEGORY_PREVIEW_SQL),
    "category_docs": (published.category_docs, heat.CATEGORY_DOCS_SQL),
    "category_host_lists": (heat.category_host_lists, heat.CATEGORY_HOST_LISTS_SQL),
    "host_repeat_collapse": (heat.host_repeat_collapse, heat.HOST_REPEAT_COLLAPSE_SQL),
    "top_hosts": (heat.top_hosts, heat.TOP_HOSTS_SQL),
    "host_docs": (published.host_docs, heat.HOST_DOCS_SQL),
    "category_board_history": (heat.category_board_history, heat.CATEGORY_BOARD_HISTORY_SQL),
    "host_board_history": (heat.host_board_history, heat.HOST_BOARD_HISTORY_SQL),
    "heat_leaderboard_replay": (published.heat_leaderboard_replay, heat.BOARD_ROWS_SQL),
    "board_gaps": (heat.board_gaps, heat.BOARD_GAPS_SQL),
    "host_rank_changes": (heat.host_rank_changes, heat.HOST_RANK_CHANGES_SQL),
    "host_streaks": (heat.host_streaks, heat.HOST_STREAKS_SQL),
    "landing_delays": (heat.landing_delays, heat.LANDING_DELAYS_SQL),
    "crawler_quality": (heat.crawler_quality, heat.CRAWLER_QUALITY_SQL),
    "room_docs_normalized": (graph.room_docs_normalized, graph.ROOM_DOCS_NORMALIZED_SQL),
    "friend_edges": (graph.friend_edges, graph.FRIEND_EDGES_SQL),
    "first_seen_names": (graph.first_seen_names, graph.FIRST_SEEN_NAMES_SQL),
    "graph_counts": (graph.graph_counts, graph.GRAPH_COUNTS_SQL),
    "room_labels": (graph.room_labels, graph.ROOM_LABELS_SQL),
    "graph_vertices": (graph.graph_vertices, graph.GRAPH_VERTICES_SQL),
    "pagerank": (graph.pagerank, graph.PAGERANK_SQL),
    "rank_labels": (graph.rank_labels, graph.RANK_LABELS_SQL),
    "rank_order": (graph.rank_order, graph.RANK_ORDER_SQL),
    "top_influencers": (graph.top_influencers, graph.TOP_INFLUENCERS_SQL),
    "room_doc_quality": (graph.room_doc_quality, graph.ROOM_DOC_QUALITY_SQL),
    "friend_name_conflicts": (graph.friend_name_conflicts, graph.FRIEND_NAME_CONFLICTS_SQL),
    "friend_suggestions": (graph.friend_suggestions, graph.FRIEND_SUGGESTIONS_SQL),
    "friend_circles": (graph.friend_circles, graph.FRIEND_CIRCLES_SQL),
    "broadcast_sessions": (hosts.broadcast_sessions, hosts.BROADCAST_SESSIONS_SQL),
    "shared_airtime": (hosts.shared_airtime, hosts.SHARED_AIRTIME_SQL),
    "span_boards": (heat.span_boards, heat.SPAN_BOARDS_SQL),
    "misread_heat": (hosts.misread_heat, hosts.MISREAD_HEAT_SQL),
    "host_profiles": (hosts.host_profiles, hosts.HOST_PROFILES_SQL),
    "live_board_latency": (heat.live_board_latency, heat.LIVE_BOARD_LATENCY_SQL),
    "influence_ranking": (published.influence_ranking, graph.INFLUENCE_RANKING_SQL),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=sort_key)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    got = rows_of(query(spark, data_dir(folder)))
    expect = duckdb_rows(data_dir(folder), sql)
    assert len(got) == len(expect)
    assert got == expect


def test_replay_since_skips_earlier_files(spark):
    folder = data_dir("sf0.01")
    since = "2026-05-16 20:00:00"
    got = rows_of(published.heat_leaderboard_replay(spark, folder, since=since))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW heat_lines AS SELECT * FROM read_parquet('{folder}/heat_lines.parquet')")
    con.execute(f"CREATE VIEW landing_files AS SELECT * FROM read_parquet('{folder}/landing_files.parquet') "
                f"WHERE modified_ts >= TIMESTAMPTZ '{since}+00'")
    expect = sorted((norm(r) for r in con.execute(heat.BOARD_ROWS_SQL).fetchall()), key=sort_key)
    assert got == expect
    assert got and min(r[1] for r in got).hour >= 20
