"""Helpers shared by the tests: building inputs and comparing rows."""

import datetime as dt
import decimal
import math

from pyspark.sql import Row

from hotboard import schemas


def norm(value, digits=6):
    """Comparable form of a collected value (Spark Row, DuckDB dict, list, float)."""
    if isinstance(value, Row):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, float):
        return round(value, digits) if math.isfinite(value) else value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of(df):
    return sorted((norm(r) for r in df.collect()), key=sort_key)


def lines_frame(spark, values, file_ids=None):
    """A heat_lines frame from raw line texts (one file unless file_ids given)."""
    file_ids = file_ids or [1] * len(values)
    rows = [(i + 1, f, i, v) for i, (v, f) in enumerate(zip(values, file_ids))]
    return spark.createDataFrame(rows, schemas.HEAT_LINES)


def files_frame(spark, files):
    """A landing_files frame from (file_id, 'YYYY-mm-dd HH:MM:SS') pairs."""
    rows = [(fid, f"landing/heat/x/{fid}.json", dt.datetime.fromisoformat(ts), 0)
            for fid, ts in files]
    return spark.createDataFrame(rows, schemas.LANDING_FILES)


def records_frame(spark, rows, batch="2026-05-16 19:04:00"):
    """Batched records (batch_ts, cate, name, hot) from (cate, name, hot) triples."""
    ts = dt.datetime.fromisoformat(batch)
    return spark.createDataFrame(
        [(ts, c, n, h) for c, n, h in rows],
        "batch_ts timestamp, cate string, name string, hot bigint")
