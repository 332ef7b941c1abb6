import pytest

from hotboard.operators import heat as ops
from support import lines_frame

# Made-up crawler lines: the accepted forms and the ways a line can be broken.
ACCEPTED = [
    ('{"cate":"a","name":"x","hot":5}', ("a", "x", 5)),
    ('{"cate":"a","name":"x","hot":"7"}', ("a", "x", 7)),
    ('{"cate":"a","name":"x","hot":"1,234"}', ("a", "x", 1234)),
    ('{"cate":"a","name":"x","hot":"1,234,567"}', ("a", "x", 1234567)),
    ('{"cate":"a","name":"x","hot":7.9}', ("a", "x", 7)),
    ('{"cate":"a","name":"x","hot":-7.9}', ("a", "x", -7)),
    ('{"cate":"a","name":"x","hot":"-5"}', ("a", "x", -5)),
    ('{"cate":12,"name":"x","hot":1}', ("12", "x", 1)),
    ('{"cate":"a","hot":3}', ("a", None, 3)),
    ('{"cate":"a","name":null,"hot":3}', ("a", None, 3)),
    ('{"cate":"a","name":13,"hot":3}', ("a", "13", 3)),
    ('  {"cate":" music","name":"x ","hot":1}   ', (" music", "x ", 1)),
    ('{ "hot": 2, "name": "y", "cate": "Music" }', ("Music", "y", 2)),
    ('{"cate":"\\u821e\\u8e48","name":"\\u00e9","hot":1}', ("舞蹈", "é", 1)),
    ('{"cate":"tv/film","name":"x","hot":2147483647,"title":"' + "t" * 5000 + '"}',
     ("tv/film", "x", 2147483647)),
    ('{"cate":"007","name":"x","hot":1,"extra":[1,{"a":null}]}', ("007", "x", 1)),
    ('{"cate":12.0,"name":"x","hot":1}', ("12.0", "x", 1)),
    ('{"cate": 12.50,"name":"x","hot":1}', ("12.50", "x", 1)),
    ('{"cate":1e2,"name":"x","hot":1e2}', ("1e2", "x", 100)),
    ('{"cate":"a","name":"x","hot":1,"title":"t","title":"u"}', ("a", "x", 1)),
    ('{"cate":"a","name":"x","hot":0.99999999999999999999}', ("a", "x", 0)),
    ('{"cate":"a","name":"x","hot":"0.99999999999999999999"}', ("a", "x", 0)),
    ('{"extra":{"cate":5},"cate":12,"hot":1}', ("12", None, 1)),
    ('{"cate":"a","extra":{"cate":5,"hot":7,"name":"y"},"hot":1}', ("a", None, 1)),
    ('{"c\\u0061te":3.0,"hot":1}', ("3.0", None, 1)),
    ('{"title":"\\"cate\\": 9, [","cate":"a","name":1.50,"hot":1}', ("a", "1.50", 1)),
    ('{"cate":"a","hot":"2.9999999999999999999999e0"}', ("a", None, 2)),
    ('{"cate":"a","hot":-2.9999999999999999999999e0}', ("a", None, -2)),
    ('{"cate":"a","hot":"9223372036854775807.9"}', ("a", None, 2**63 - 1)),
    ('{"cate":"a","hot":"0.00012e5"}', ("a", None, 12)),
    ('{"cate":"a","hot":"1.5E3"}', ("a", None, 1500)),
    ('{"cate":"a","hot":"1250e-2"}', ("a", None, 12)),
    ('{"cate":"a","hot":0e99}', ("a", None, 0)),
    ('{"cate":"a","hot":" .5 "}', ("a", None, 0)),
    ('{"cate":"a","hot":1,"hot":2,"ids":[-1,2.5,"7"],"title":"' + "\\u821e" * 20000 + '"}', ("a", None, 2)),
]

REJECTED = [
    '{"cate":"a","name":"x"}',
    '{"name":"x","hot":2}',
    '{"cate":"a","name":"x","hot":"1.2万"}',
    '{"cate":"a","name":"x","hot":""}',
    '{"cate":"a","name":"x","hot":null}',
    '{"cate":"","name":"x","hot":1}',
    '{"cate":null,"name":"x","hot":1}',
    '{"cate":true,"name":"x","hot":1}',
    '{"cate":["a"],"name":"x","hot":1}',
    '{"cate":"a","name":"x","Hot":1}',
    '{"cate":"a","name":"x","hot":1}}',
    '{"cate":"a","name":"x","hot":"１２"}',
    '{"cate":"a","name":"x","hot":true}',
    '{"cate":"a","name":"x","hot":{"hot":1}}',
    '{"cate":"a","name":"x","hot":9223372036854775808}',
    '{"cate":"a","name":"x","hot":"1e"}',
    '{"cate":"a","name":"x","hot":"."}',
    '{"cate":"a","name":"x","hot":1e40}',
    '{"cate":"a","name":"x","hot":007}',
    '{"cate":"a","name":"x","hot":1,"rid":01}',
    '{"cate":"a","name":"x","hot":1,"rid":1-2}',
    '{"cate":"a","name":"x","hot":1,"rid":NaN}',
    "{'cate':'a','name':'x','hot':1}",
    '{"cate":"a","name":"x","hot":1},{"last":""}',
    '{"cate":"a","name":"x","hot":1} trailing',
    '{"cate":"a","name":"x","hot":1}]',
    '{"cate":"a","hot":1},"\\u0000"]junk',
    '{"cate":"a","name":"x","hot":1},{"cate":"b","hot":2}',
    '{"cate":"a","name":"x","hot":1',
    '{oops',
    '',
    '   ',
    'null',
    '[1,2,3]',
    '﻿',
    'HTTP/1.1 502 Bad Gateway',
    '<html><body>rate limited</body></html>',
]


def test_accepted_lines_give_typed_records(spark):
    values = [v for v, _ in ACCEPTED]
    got = ops.heat_records(lines_frame(spark, values)).orderBy("line_id").collect()
    assert [(r.cate, r.name, r.hot) for r in got] == [e for _, e in ACCEPTED]


def test_rejected_lines(spark):
    lines = lines_frame(spark, REJECTED)
    assert [r.asDict() for r in ops.heat_records(lines).collect()] == []
    assert [r.value for r in ops.heat_rejects(lines).orderBy("line_id").collect()] == REJECTED


def test_records_and_rejects_split_the_lines(spark):
    values = [v for v, _ in ACCEPTED] + REJECTED + [ACCEPTED[0][0]] * 3
    lines = lines_frame(spark, values)
    good = {r.line_id for r in ops.heat_records(lines).collect()}
    bad = {r.line_id for r in ops.heat_rejects(lines).collect()}
    assert not good & bad
    assert good | bad == set(range(1, len(values) + 1))
    assert len(good) == len(ACCEPTED) + 3


def test_each_line_is_parsed_once(spark):
    records = ops.heat_records(lines_frame(spark, ["{}"])).where("hot > 1 and cate != name").groupBy("cate").agg(
        {"hot": "max", "name": "min"})
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(") == 1 and plan.count("from_json(") == 1


def test_parsing_leaves_the_session_s_settings_alone(spark):
    before = {row["key"]: row["value"] for row in spark.sql("SET").collect()}
    ops.heat_records(lines_frame(spark, ["{}"])).collect()
    assert {row["key"]: row["value"] for row in spark.sql("SET").collect()} == before


def test_strict_parsing_raises_on_a_reject(spark):
    lines = lines_frame(spark, [ACCEPTED[0][0], REJECTED[0]])
    with pytest.raises(ValueError):
        ops.heat_records(lines, strict=True)
    assert ops.heat_records(lines_frame(spark, [ACCEPTED[0][0]]), strict=True).count() == 1
