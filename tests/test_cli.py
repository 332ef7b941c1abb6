"""The command-line jobs, run in-process against small files written here."""

import datetime as dt
import json
import os

from hotboard.__main__ import main
from test_streaming import FILES, land


def test_replay_job_writes_both_boards(spark, scratch_dir):
    glob = land(f"{scratch_dir}/in", FILES)
    main(["replay", "--landing", glob, "--out", f"{scratch_dir}/out", "--format", "json"])
    from hotboard.plans import jobs
    rows = jobs.read_boards(spark, f"{scratch_dir}/out").collect()
    assert {r.board for r in rows} == {"category", "host"}
    assert any(r.cate == "tv/film" and r.hot == 1000 for r in rows)


def test_influence_job_reads_json_documents(spark, scratch_dir):
    # Made-up room export: three rooms listing each other.
    docs = [
        {"doc_seq": 1, "oid": "a" * 24, "rid": 1, "name": "one",
         "anchorFriends": [{"rid": 2, "name": "two", "avatar": None, "isMutual": True}]},
        {"doc_seq": 2, "oid": "b" * 24, "rid": 2, "name": "two",
         "anchorFriends": [{"rid": 1, "name": "uno", "avatar": None, "isMutual": True},
                           {"rid": 3, "name": "three", "avatar": None, "isMutual": False}]},
        {"doc_seq": 3, "oid": "c" * 24, "rid": 3, "name": None, "anchorFriends": None},
    ]
    path = os.path.join(scratch_dir, "rooms.json")
    with open(path, "w") as out:
        for d in docs:
            out.write(json.dumps(d) + "\n")
    main(["influence", "--rooms", path, "--format", "json", "--out", f"{scratch_dir}/out"])
    report = spark.read.parquet(f"{scratch_dir}/out/rank_report").orderBy("pos").collect()
    assert [r.pos for r in report] == [1, 2, 3]
    assert {r.id: r.name for r in report} == {1: "uno", 2: "two", 3: "three"}
    assert abs(sum(r.rank for r in report) - 3.0) < 1e-9
    counts = spark.read.parquet(f"{scratch_dir}/out/graph_counts").collect()[0]
    assert (counts.edge_num, counts.vertex_num) == (3, 3)
