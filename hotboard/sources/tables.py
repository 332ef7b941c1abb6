"""Batch readers over a directory holding the site's tables as Parquet.

Each reader declares its schema, so Spark never infers one, prunes unread
columns at the scan and pushes filters into the Parquet reader.
"""

from pyspark.sql import DataFrame, SparkSession

from hotboard import schemas


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_heat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``heat_lines``: one row per landed line (line_id, file_id, line_no, value)."""
    return spark.read.schema(schemas.HEAT_LINES).parquet(_table_path(data_dir, "heat_lines"))


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``landing_files``: one row per landed file, empty files included."""
    return spark.read.schema(schemas.LANDING_FILES).parquet(_table_path(data_dir, "landing_files"))


def read_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``live_files``: the live job's trigger that took each file."""
    return spark.read.schema(schemas.LIVE_FILES).parquet(_table_path(data_dir, "live_files"))


def read_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """``live_reports``: one row per progress report of the live job."""
    return spark.read.schema(schemas.LIVE_REPORTS).parquet(_table_path(data_dir, "live_reports"))


def read_room_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``room_docs``: one row per exported room document, from a data directory."""
    return load_room_docs(spark, _table_path(data_dir, "room_docs"), "parquet")


def load_room_docs(spark: SparkSession, path: str, fmt: str = "json",
                   **options: str) -> DataFrame:
    """Room documents stored at ``path`` in ``fmt``.

    ``json`` reads JSON lines as exported from a document store; ``parquet``
    or any other Spark file format works too.  Fields beyond the declared
    schema are ignored.
    """
    return spark.read.schema(schemas.ROOM_DOCS).options(**options).format(fmt).load(path)
