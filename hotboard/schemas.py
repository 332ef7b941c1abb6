"""Declared schemas of the inputs and outputs."""

from pyspark.sql import types as T

# One row per line of a landed heat file.
HEAT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# A line of one of the crawler's own files.
TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])

# One row per file in the landing directory.
LANDING_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_ts", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

FRIEND = T.StructType([
    T.StructField("rid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("avatar", T.StringType()),
    T.StructField("isMutual", T.BooleanType()),
])

# Which trigger of the live job took a landed file.
LIVE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

# Progress reports of the live job.
LIVE_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("trigger_ts", T.TimestampType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("add_batch_ms", T.LongType()),
    T.StructField("trigger_ms", T.LongType()),
])

# One row per exported room document.
ROOM_DOCS = T.StructType([
    T.StructField("doc_seq", T.LongType()),
    T.StructField("oid", T.StringType()),
    T.StructField("rid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("anchorFriends", T.ArrayType(FRIEND)),
])

# Entries of the published leaderboard documents.
CATEGORY_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("hot", T.LongType()),
])
HOST_ENTRY = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("hot", T.LongType()),
])

CATEGORY_DOC = T.StructType([
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("timeStamp", T.StringType()),
    T.StructField("list", T.ArrayType(CATEGORY_ENTRY)),
])
HOST_DOC = T.StructType([
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("cate", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("list", T.ArrayType(HOST_ENTRY)),
])

# Flat rows of both boards, as the live and replay jobs publish them.
BOARD_ROWS = T.StructType([
    T.StructField("board", T.StringType()),
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("cate", T.StringType()),
    T.StructField("rnk", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("hot", T.LongType()),
])
