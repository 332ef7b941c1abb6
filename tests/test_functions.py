import datetime as dt

from pyspark.sql import functions as F

from hotboard.functions import batch_end, minute_label, unsigned32
from hotboard.functions.time import batch_key


def test_batch_is_the_window_end_of_the_landing_time(spark):
    rows = [(dt.datetime(2026, 5, 16, 19, 3, 0),), (dt.datetime(2026, 5, 16, 19, 3, 59, 999999),),
            (dt.datetime(2026, 5, 16, 23, 59, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r.b for r in df.select(batch_end(F.col("ts")).alias("b")).collect()]
    assert got == [dt.datetime(2026, 5, 16, 19, 4), dt.datetime(2026, 5, 16, 19, 4),
                   dt.datetime(2026, 5, 17, 0, 0)]


def test_labels_and_keys_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 16, 19, 4),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        row = df.select(minute_label(F.col("ts")).alias("label"),
                        batch_key(F.col("ts")).alias("key")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.label, row.key) == ("19:04", "20260516T1904")


def test_signed_ids_read_unsigned(spark):
    df = spark.createDataFrame([(-1,), (-2147483648,), (0,), (2147483647,), (None,)], "rid bigint")
    got = [r.u for r in df.select(unsigned32(F.col("rid")).alias("u")).collect()]
    assert got == [4294967295, 2147483648, 0, 2147483647, None]
