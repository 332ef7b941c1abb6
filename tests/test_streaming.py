"""Streaming jobs over a small landing folder written by the test."""

import datetime as dt
import json
import os

from hotboard import schemas
from hotboard.plans import jobs
from support import norm, sort_key

# Made-up crawler deliveries: (file_id, landing time, lines).  Minute 19:03
# spreads over three files, one file is empty, one lands late, one repeats.
FILES = [
    (1, "2026-05-16 19:03:05", ['{"cate":"games","name":"A","hot":100}',
                                '{"cate":"games","name":"A","hot":90}',
                                '{"cate":"music","name":"D","hot":50}']),
    (2, "2026-05-16 19:03:40", ['{"cate":"games","name":"B","hot":80}', "<html>busy</html>",
                                '{"cate":"games","name":"A","hot":70}']),
    (3, "2026-05-16 19:03:59", []),
    (4, "2026-05-16 19:03:59", ['{"cate":"music","name":"E","hot":50}', '{"cate":"music","hot":9}']),
    (5, "2026-05-16 19:05:01", ['{"cate":"games","name":"A","hot":1}', '{"cate":"tv/film","name":"Z","hot":"1,000"}']),
    (6, "2026-05-16 19:05:30", ['{"cate":"games","name":"A","hot":1}']),
    (7, "2026-05-16 19:20:00", ['{"cate":"007","name":"Q","hot":3}', '']),
]


def land(folder, files):
    line_id = sum(len(f[2]) for f in FILES[:FILES.index(files[0])]) if files and files[0] in FILES else 99
    for file_id, ts, lines in files:
        path = os.path.join(folder, "landing", f"crawler-{file_id:03d}.json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            for no, value in enumerate(lines):
                line_id += 1
                out.write(json.dumps({"line_id": line_id, "file_id": file_id, "line_no": no,
                                      "value": value}) + "\n")
        stamp = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
    return os.path.join(folder, "landing", "*.json")


def tables(spark):
    lines, files, line_id = [], [], 0
    for file_id, ts, values in FILES:
        files.append((file_id, f"crawler-{file_id:03d}.json", dt.datetime.fromisoformat(ts), 0))
        for no, value in enumerate(values):
            line_id += 1
            lines.append((line_id, file_id, no, value))
    return (spark.createDataFrame(lines, schemas.HEAT_LINES),
            spark.createDataFrame(files, schemas.LANDING_FILES))


def run(start, spark, glob, out, ckpt, **kw):
    query = start(spark, glob, out, ckpt, fmt="json", trigger={"availableNow": True},
                  max_files_per_trigger=1, **kw)
    query.awaitTermination()


def sorted_rows(df):
    return sorted((norm(r) for r in df.collect()), key=sort_key)


def test_queries_see_changed_tables_and_leave_no_cache(spark, scratch_dir):
    from hotboard.plans import graph, heat

    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for copies, folder in ((1, "a"), (2, "b")):
        lines, files = tables(spark)
        for _ in range(copies - 1):
            lines = lines.where("file_id < 5")
        for name, table in (("heat_lines", lines), ("landing_files", files)):
            table.write.mode("overwrite").parquet(f"{scratch_dir}/t/{name}.parquet")
        spark.createDataFrame([(k, str(k), k, None, []) for k in range(copies)], schemas.ROOM_DOCS) \
            .write.mode("overwrite").parquet(f"{scratch_dir}/t/room_docs.parquet")
        minutes = {r.batch_ts for r in heat.top_hosts(spark, f"{scratch_dir}/t").collect()}
        assert len(minutes) == (3 if copies == 1 else 1)
        assert graph.rank_order(spark, f"{scratch_dir}/t").count() == copies
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_new_boards_win_over_those_of_a_machine_whose_clock_is_ahead(spark, scratch_dir, monkeypatch):
    records = spark.createDataFrame([(dt.datetime(2026, 5, 16, 19, 4), "games", "A", 1)],
                                    "batch_ts timestamp, cate string, name string, hot long")
    for now, factor in ((2 * 10**18, 1), (10**18, 5)):
        monkeypatch.setattr("time.time_ns", lambda now=now: now)
        changed = records.withColumn("hot", records.hot * factor)
        jobs.publish_boards(changed, changed, scratch_dir)
    assert {row.hot for row in jobs.read_boards(spark, scratch_dir).collect()} == {5}
