"""Boards over any span and shared airtime against brute force, on made-up rows."""

import datetime as dt
import random
from collections import defaultdict

from hotboard.operators import hosts, spans
from support import rows_of

START = dt.datetime(2026, 5, 16, 18, 57)


def minute(k):
    return START + dt.timedelta(minutes=k)


def test_any_span_equals_the_sum_of_its_minutes(spark):
    rng = random.Random(2)
    totals = [(minute(k), cate, rng.randint(-3, 9)) for k in range(70) for cate in "abcd" if rng.random() < 0.6]
    chosen = [(a, a + rng.randint(1, 50)) for a in (rng.randint(-9, 75) for _ in range(80))] + [(3, 4), (3, 4)]
    expected = set()
    for a, b in chosen:
        sums = defaultdict(lambda: [0, 0])
        for ts, cate, hot in totals:
            if minute(a) < ts <= minute(b):
                sums[cate][0] += hot
                sums[cate][1] += 1
        ranked = sorted(sums.items(), key=lambda item: (-item[1][0], item[0]))[:3]
        expected |= {(minute(a), minute(b), k, cate, hot, n) for k, (cate, (hot, n)) in enumerate(ranked, 1)}
    found = rows_of(spans.span_boards(
        spark.createDataFrame(totals, "batch_ts timestamp, cate string, hot long"),
        spark.createDataFrame([(minute(a), minute(b)) for a, b in chosen], "from_ts timestamp, to_ts timestamp"), 3))
    assert len(found) == len(expected) and set(found) == expected


def test_overlaps_across_bins_count_once(spark):
    rng = random.Random(3)
    sessions = [(host, minute(a), minute(a + rng.randint(0, 90)), sorted(rng.sample("xyz", 2)))
                for host in (1, 2, 3) for a in range(0, 600, 100)]
    expected = {}
    for a in sessions:
        for b in sessions:
            length = (min(a[2], b[2]) - max(a[1], b[1])).total_seconds()
            if a[0] < b[0] and length > 0 and (a[0], b[0]) != (1, 3):
                count, total, longest, cates = expected.get((a[0], b[0]), (0, 0, 0, set()))
                expected[a[0], b[0]] = count + 1, total + length, max(longest, length), cates | set(a[3]) & set(b[3])
    frame = spark.createDataFrame(sessions, "id long, start_ts timestamp, end_ts timestamp, cates array<string>")
    ties = spark.createDataFrame([(1, 2), (2, 1), (3, 2), (2, 2), (None, 1)], "a long, b long")
    found = {row[:2]: row[2:] for row in map(tuple, hosts.shared_airtime(frame, ties, 1800).collect())}
    assert found == {pair: (*numbers, sorted(cates)) for pair, (*numbers, cates) in expected.items()}
