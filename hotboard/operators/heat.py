"""Heat records: parsing, batching, per-batch category totals and feed monitoring.

All operators take and return DataFrames and group by ``batch_ts``, so the same
code ranks one live micro-batch or a month of history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotboard.functions import batch_end, minute_label
from hotboard.functions import heat as fn
from hotboard.functions.time import DEFAULT_INTERVAL, instant


def _worked_out(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with ``columns`` added, each worked out once per row.

    They are plain columns before the generator hands them on: Spark adds a plain
    column to its estimate of the table's size, but not what a generator makes.
    It would take the table for far too small once the column is dropped, and
    broadcast it in joins.
    """
    plain = rows.select("*", *[column.alias(f"_plain{name}") for name, column in columns.items()])
    return plain.select(*rows.columns, fn.materialized(**{name: F.col(f"_plain{name}") for name in columns}))


def parse_heat(lines: DataFrame, value_col: str = "value",
               integers: tuple[str, ...] = ()) -> DataFrame:
    """Add ``accepted, cate, name, hot`` parsed from ``value_col``.

    Fields named in ``integers`` are added too, null unless written as JSON integers.

    Every input row stays; ``accepted`` tells records from rejects.  Each line
    is parsed once and each field worked out once, in a narrow stage right after
    the scan.  Of a key that occurs twice in a line the last value counts.
    """
    value, quick, own = F.col(value_col), F.col("_quick"), lines.columns
    keys = ("cate", "name", "hot", *integers)
    kind = {key: F.col(f"_{key}_kind") for key in keys}
    hot = F.coalesce(fn.quick_integer(quick, "hot", kind["hot"]),
                     fn.without_commas(fn.quick_text(quick, "hot", kind["hot"])).try_cast("bigint"))
    # Left open by the quick way: numbers where their text counts, odd forms of hot, keys that occur twice.
    plain = kind["cate"].isin("STRING", "VOID") & kind["name"].isin("STRING", "VOID") & (
        F.col("_hot").isNotNull() | (kind["hot"] == "VOID"))
    single, rare = F.col("_single"), F.col("_rare")
    found = {key: F.when(rare, F.col("_exact")[key]).otherwise(F.col(f"_{key}")) for key in keys}
    accepted = F.coalesce((rare | single) & (found["cate"] != "") & found["hot"].isNotNull(), F.lit(False))

    return _worked_out(lines, _quick=fn.quick_line(value)) \
        .select("*", fn.is_single(value, quick).alias("_single"),
                *[fn.quick_kind(quick, key).alias(f"_{key}_kind") for key in keys]) \
        .select("*", *[fn.quick_text(quick, key, kind[key]).alias(f"_{key}") for key in ("cate", "name")],
                hot.alias("_hot"), *[fn.quick_integer(quick, key, kind[key]).alias(f"_{key}") for key in integers]) \
        .select(*own, *[f"_{key}" for key in keys], "_single", (single.isNull() | (single & ~plain)).alias("_rare")) \
        .transform(_worked_out, _parsed=F.when(rare, fn.rewritten_line(value, keys))) \
        .transform(_worked_out, _exact=F.when(rare, fn.rewritten_fields(F.col("_parsed"), integers))) \
        .select(*own, *[text.alias(f"_{key}") for key, text in found.items()], accepted.alias("_accepted")) \
        .select(*own, fn.materialized(accepted=F.col("_accepted"), **{
            key: F.col(f"_{key}") if key in integers else F.when(F.col("_accepted"), F.col(f"_{key}"))
            for key in keys}))


def heat_records(lines: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] = ("line_id", "file_id"),
                 strict: bool = False) -> DataFrame:
    """Accepted lines as typed records ``keep + (cate, name, hot)``.

    Rejected lines are left out (see :func:`heat_rejects`); with ``strict``
    any rejected line raises instead, after a check that stops at the first.
    """
    parsed = parse_heat(lines, value_col)
    if strict and not parsed.where(~F.col("accepted")).isEmpty():
        raise ValueError("heat lines that are not records were found; see heat_rejects")
    return parsed.where("accepted").select(*keep, "cate", "name", "hot")


def heat_rejects(lines: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] = ("line_id", "file_id")) -> DataFrame:
    """Lines that cannot become a record, with ``value`` unchanged."""
    parsed = parse_heat(lines, value_col)
    return parsed.where(~F.col("accepted")).select(*keep, value_col)


def file_batches(files: DataFrame, interval: str = DEFAULT_INTERVAL,
                 ts_col: str = "modified_ts") -> DataFrame:
    """``(file_id, batch_ts)``: the batch a file joins is the one it arrives in."""
    return files.select("file_id", batch_end(F.col(ts_col), interval).alias("batch_ts"))


def assign_batches(lines: DataFrame, files: DataFrame,
                   interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Attach to every line the ``batch_ts`` of its file's arrival.

    An equi-join on ``file_id``.  The listing is far smaller than the lines, so
    Spark broadcasts it while it stays under the broadcast threshold and
    otherwise shuffles both sides on ``file_id``.
    """
    return lines.join(file_batches(files, interval), "file_id")


def since_filter(files: DataFrame, since=None, ts_col: str = "modified_ts") -> DataFrame:
    """Files that landed at or after ``since`` (all files when ``since`` is None)."""
    if since is None:
        return files
    return files.where(F.col(ts_col) >= instant(since))


def batch_labels(files: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """One row per batch of ``files`` (empty files count) with its ``HH:mm`` label."""
    return file_batches(files, interval).select("batch_ts").distinct() \
        .select("batch_ts", minute_label(F.col("batch_ts")).alias("label"))


def batch_intake_counts(lines: DataFrame, files: DataFrame,
                        interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Per batch: files, empty files, lines, accepted, rejected and accepted heat.

    Lines are first reduced to one row per file (a map-side combinable
    aggregate), so only per-file counts meet the listing in the join.
    """
    per_file = parse_heat(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("accepted").alias("accepted"),
        F.sum(F.when(F.col("accepted"), F.col("hot"))).alias("hot_total"),
    )
    return file_batches(files, interval).join(per_file, "file_id", "left") \
        .groupBy("batch_ts").agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("lines").isNull()).alias("empty_files"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
            F.sum("hot_total").cast("bigint").alias("hot_total"),
        ).select("batch_ts", "files", "empty_files", "lines", "accepted",
                 (F.col("lines") - F.col("accepted")).alias("rejected"), "hot_total")


def category_totals(records: DataFrame) -> DataFrame:
    """``(batch_ts, cate, hot)``: 64-bit heat total per category and batch.

    Every record counts, repeats included.  The sum is partial-aggregated on
    the map side, so a category holding most lines costs no more than others.
    """
    return records.groupBy("batch_ts", "cate").agg(F.sum("hot").cast("bigint").alias("hot"))


def category_totals_by_file(records: DataFrame, files: DataFrame,
                            interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """``(batch_ts, cate, hot)`` from unbatched records and the file listing.

    Heat is summed per (file, category) before the join: a landed file lies
    in one batch, so per-file sums add up to the batch totals, and the join
    moves one row per file and category instead of one per line.  Lines of a
    file sit together in the input, so the map-side partial sums already cut
    the rows to about one per file and category.
    """
    per_file = records.groupBy("file_id", "cate").agg(F.sum("hot").alias("hot"))
    return per_file.join(file_batches(files, interval), "file_id") \
        .groupBy("batch_ts", "cate").agg(F.sum("hot").cast("bigint").alias("hot"))


def category_share(totals: DataFrame) -> DataFrame:
    """``(batch_ts, cate, hot, share)``: each category's share of its batch's heat.

    The batch total is a window sum over the batch's category totals (one row
    per category, so no large group); ``share`` is null when it is zero.
    """
    total = F.sum("hot").over(Window.partitionBy("batch_ts"))
    return totals.select("batch_ts", "cate", "hot",
                         F.try_divide(F.col("hot").cast("double"), total.cast("double"))
                         .alias("share"))


def top_categories(totals: DataFrame, k: int = 10) -> DataFrame:
    """``(batch_ts, rnk, cate, hot)``: the k largest totals of each batch.

    Ties go to the smaller category text.  Catalyst plans the row_number filter
    as a group limit on both sides of the shuffle, so each task ships at most
    k rows per batch.
    """
    w = Window.partitionBy("batch_ts").orderBy(F.desc("hot"), F.asc("cate"))
    return totals.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k) \
        .select("batch_ts", "rnk", "cate", "hot")


def category_preview(totals: DataFrame, n: int = 1) -> DataFrame:
    """The n categories of each batch with the smallest text, for monitoring."""
    w = Window.partitionBy("batch_ts").orderBy(F.asc("cate"))
    return totals.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n) \
        .select("batch_ts", "cate", "hot")


def category_host_lists(records: DataFrame) -> DataFrame:
    """``(batch_ts, cate, list)``: every named observation, hottest first.

    The list is the full group, ordered by heat descending, then name.  It is
    one value per group by definition; the leaderboards do not build on it.
    ``~hot`` (bitwise not) reverses the heat order without overflow.
    """
    return records.where(F.col("name").isNotNull()) \
        .groupBy("batch_ts", "cate") \
        .agg(F.sort_array(F.collect_list(
            F.struct(F.bitwise_not("hot").alias("k"), F.col("name")))).alias("_l")) \
        .select("batch_ts", "cate", F.transform(
            "_l", lambda e: F.struct(e["name"].alias("name"),
                                     F.bitwise_not(e["k"]).alias("hot"))).alias("list"))


# Landed paths look like landing/heat/2026-05-16/1903/crawler-007-0000123.json
# (a .retry.json suffix marks a re-delivery): written minute, crawler, sequence.
_PATH_MINUTE = r"/(\d{4}-\d{2}-\d{2})/(\d{4})/"
_PATH_CRAWLER = r"crawler-(\d+)-"
_RETRY_SUFFIX = ".retry.json"


def file_origin(files: DataFrame) -> DataFrame:
    """Listing plus ``written_ts`` (minute in the path), ``crawler`` and ``retry``."""
    day = F.regexp_extract("path", _PATH_MINUTE, 1)
    hhmm = F.regexp_extract("path", _PATH_MINUTE, 2)
    written = F.when(day != "", F.try_to_timestamp(F.concat(day, F.lit(" "), hhmm, F.lit("Z")),
                                                   F.lit("yyyy-MM-dd HHmmX")))
    crawler = F.regexp_extract("path", _PATH_CRAWLER, 1)
    return files.select(
        "*", written.alias("written_ts"),
        F.when(crawler != "", crawler).alias("crawler"),
        F.col("path").endswith(_RETRY_SUFFIX).alias("retry"))


def landing_delays(files: DataFrame, late_after_minutes: int = 2,
                   interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Per batch: files, re-deliveries, late files and the worst delay in minutes.

    A file's delay is its landing minute minus the minute written in its path;
    it is late from ``late_after_minutes`` on.  Re-deliveries count like other
    files.  Files whose path carries no minute have no delay.
    """
    delay = F.floor(F.unix_seconds("modified_ts") / 60) - F.floor(F.unix_seconds("written_ts") / 60)
    return file_origin(files).select(
        batch_end(F.col("modified_ts"), interval).alias("batch_ts"), "retry",
        delay.cast("bigint").alias("delay")) \
        .groupBy("batch_ts").agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if("retry").alias("retry_files"),
            F.count_if(F.col("delay") >= late_after_minutes).alias("late_files"),
            F.max("delay").alias("max_delay_minutes"))


def crawler_quality(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per crawler: files, empty files, re-deliveries, lines, rejected lines.

    Lines are reduced to per-file counts first (map-side), then joined to the
    listing; crawlers come from the file paths.
    """
    per_file = parse_heat(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("accepted")).alias("rejected"))
    return file_origin(files).join(per_file, "file_id", "left").groupBy("crawler").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("lines").isNull()).alias("empty_files"),
        F.count_if("retry").alias("retry_files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"))
