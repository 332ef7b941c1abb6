"""Medians per room and misread heat on rows that the tests make up."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hotboard.operators.readings import misread_heat, usual_heat

FIELDS = "line_id long, file_id long, id long, cate string, name string, hot long"
BATCHES = "file_id long, batch_ts timestamp"
BOARDS = "batch_ts timestamp, cate string, name string, hot long, rnk int"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-20, 20)), max_size=40))
def test_usual_heat_is_the_median(spark, rows):
    rooms = {room: [hot for other, hot in rows if other == room] for room, _ in rows}
    found = usual_heat(spark.createDataFrame(rows, "id long, hot long"), bucket_bits=3).collect()
    assert {r.id: (r.lines, r.usual_hot) for r in found} == {
        room: (len(values), statistics.median(values)) for room, values in rooms.items()}
    assert len(found) == len(rooms)


def test_only_rooms_with_enough_readings_are_judged(spark):
    heat = [(1, 100), (1, 100), (1, 100), (1, 1000), (1, 10), (1, 11), (2, 1), (2, 500), (3, 0), (3, 0), (3, 0),
            (3, 0), (3, 9)]
    readings = spark.createDataFrame([(k, 0, room, "a", None, hot) for k, (room, hot) in enumerate(heat)], FIELDS)
    none = spark.createDataFrame([], BATCHES), spark.createDataFrame([], BOARDS)
    found = misread_heat(readings, *none).collect()
    assert {(r.line_id, r.usual_hot, r.batch_ts, r.board_rnk) for r in found} == {(3, 100, None, None), (4, 100, None, None)}
    assert misread_heat(readings.limit(0), *none).count() == 0
