import datetime as dt
from hotboard.operators import heat as ops
from support import files_frame, lines_frame, records_frame

B = dt.datetime(2026, 5, 16, 19, 4)

GAMES_AND_MUSIC = [("games", "A", 100), ("games", "A", 90), ("games", "B", 80), ("games", "A", 70),
      ("games", "C", 60), ("music", "D", 50), ("music", "E", 50), ("music", "D", 50)]


def test_category_totals_count_every_record(spark):
    got = ops.category_totals(records_frame(spark, GAMES_AND_MUSIC)).collect()
    assert sorted((r.cate, r.hot) for r in got) == [("games", 400), ("music", 150)]


def test_top_categories_cut_and_ties(spark):
    rows = [(f"c{i:02d}", "x", i) for i in range(1, 13)] + [("b", "x", 12)]
    top = ops.top_categories(ops.category_totals(records_frame(spark, rows)))
    got = [(r.rnk, r.cate, r.hot) for r in top.orderBy("rnk").collect()]
    assert got[:3] == [(1, "b", 12), (2, "c12", 12), (3, "c11", 11)]
    assert len(got) == 10


def test_sums_do_not_wrap_at_32_bits(spark):
    rows = [("big", "x", 2_000_000_000), ("big", "y", 2_000_000_000)]
    got = ops.category_totals(records_frame(spark, rows)).collect()
    assert got[0].hot == 4_000_000_000


def test_categories_compare_as_exact_text(spark):
    rows = [("Music", "x", 1), ("music", "x", 2), (" music", "x", 3)]
    got = ops.category_totals(records_frame(spark, rows)).collect()
    assert sorted(r.cate for r in got) == [" music", "Music", "music"]


def test_batches_follow_arrival_and_nothing_carries_over(spark):
    lines = lines_frame(spark, [
        '{"cate":"games","name":"A","hot":100}', '{"cate":"games","name":"A","hot":1}'],
        file_ids=[1, 3])
    files = files_frame(spark, [(1, "2026-05-16 19:03:00"), (2, "2026-05-16 19:03:59"),
                                (3, "2026-05-16 19:05:10")])
    records = ops.assign_batches(ops.heat_records(lines), files)
    got = sorted((r.batch_ts, r.hot) for r in ops.category_totals(records).collect())
    assert got == [(B, 100), (dt.datetime(2026, 5, 16, 19, 6), 1)]
    labels = sorted((r.batch_ts, r.label) for r in ops.batch_labels(files).collect())
    assert labels == [(B, "19:04"), (dt.datetime(2026, 5, 16, 19, 6), "19:06")]


def test_intake_counts_include_empty_files(spark):
    lines = lines_frame(spark, ['{"cate":"a","hot":1}', "junk", '{"cate":"a","hot":2}'],
                        file_ids=[1, 1, 2])
    files = files_frame(spark, [(1, "2026-05-16 19:03:10"), (2, "2026-05-16 19:03:20"),
                                (3, "2026-05-16 19:03:30"), (4, "2026-05-16 19:09:00")])
    got = {r.batch_ts: r for r in ops.batch_intake_counts(lines, files).collect()}
    first = got[B]
    assert (first.files, first.empty_files, first.lines, first.accepted, first.rejected,
            first.hot_total) == (3, 1, 3, 2, 1, 3)
    empty = got[dt.datetime(2026, 5, 16, 19, 10)]
    assert (empty.files, empty.empty_files, empty.lines, empty.hot_total) == (1, 1, 0, None)


def test_preview_is_the_smallest_category_not_the_largest(spark):
    totals = ops.category_totals(records_frame(spark, GAMES_AND_MUSIC))
    assert [(r.cate, r.hot) for r in ops.category_preview(totals).collect()] == [("games", 400)]
    assert ops.category_preview(totals, 5).count() == 2


def test_host_lists_keep_every_named_observation(spark):
    rows = GAMES_AND_MUSIC + [("games", None, 500)]
    lists = {r.cate: r.list for r in ops.category_host_lists(records_frame(spark, rows)).collect()}
    assert [(e.name, e.hot) for e in lists["games"]] == \
        [("A", 100), ("A", 90), ("B", 80), ("A", 70), ("C", 60)]
    assert [(e.name, e.hot) for e in lists["music"]] == [("D", 50), ("D", 50), ("E", 50)]


def test_totals_summed_per_file_equal_totals_of_batched_lines(spark):
    values = ['{"cate":"a","hot":1}', '{"cate":"a","hot":2}', '{"cate":"b","hot":4}',
              '{"cate":"a","hot":8}', "bad", '{"cate":"b","hot":16}']
    lines = lines_frame(spark, values, file_ids=[1, 1, 2, 3, 3, 4])
    files = files_frame(spark, [(1, "2026-05-16 19:03:01"), (2, "2026-05-16 19:03:50"),
                                (3, "2026-05-16 19:04:10"), (4, "2026-05-16 19:30:00")])
    records = ops.heat_records(lines)
    direct = sorted(map(tuple, ops.category_totals(ops.assign_batches(records, files)).collect()))
    by_file = sorted(map(tuple, ops.category_totals_by_file(records, files).collect()))
    assert by_file == direct
    assert len(direct) == 4
