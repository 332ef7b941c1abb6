"""Heat leaderboard queries over the landed-lines table and its file listing."""

from pyspark.sql import DataFrame, SparkSession

from hotboard.lineage import reuse
from hotboard.operators import boards, collapse, spans
from hotboard.operators import heat as ops
from hotboard.sources import (
    read_heat_lines, read_landing_files, read_live_files, read_live_reports,
)


def landed(spark: SparkSession, data_dir: str, since=None) -> tuple[DataFrame, DataFrame]:
    """Lines and the listing of their files, keeping files landed at/after ``since``."""
    files = ops.since_filter(read_landing_files(spark, data_dir), since)
    return read_heat_lines(spark, data_dir), files


def batched_records(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Accepted records ``(line_id, file_id, cate, name, hot, batch_ts)``.

    Lines are parsed before the join, so rejected lines never reach it.
    """
    lines, files = landed(spark, data_dir, since)
    return ops.assign_batches(ops.heat_records(lines), files)


def heat_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (category, host, heat) records of the lines that parse."""
    return ops.heat_records(read_heat_lines(spark, data_dir))


def heat_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become a record, verbatim."""
    return ops.heat_rejects(read_heat_lines(spark, data_dir))


def heat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the one-minute batch its file arrived in."""
    lines, files = landed(spark, data_dir)
    return lines.select("line_id", "file_id") \
        .join(ops.file_batches(files), "file_id", "left") \
        .select("line_id", "file_id", "batch_ts")


def batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch with its ``HH:mm`` label."""
    return ops.batch_labels(read_landing_files(spark, data_dir))


def batch_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines, accepted and quarantined lines per batch."""
    lines, files = landed(spark, data_dir)
    return ops.batch_intake_counts(lines, files)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total heat per category and batch (summed per file before the join)."""
    lines, files = landed(spark, data_dir)
    return ops.category_totals_by_file(ops.heat_records(lines), files)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its batch's total heat."""
    return ops.category_share(category_totals(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hottest categories of each batch."""
    return ops.top_categories(category_totals(spark, data_dir), k)


def span_boards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hottest categories of the 5, 15 and 60 minutes up to every minute."""
    totals = reuse(category_totals(spark, data_dir))
    return spans.span_boards(totals, spans.recent_spans(totals), k)


def category_preview(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The first n categories by name of each batch, with totals."""
    return ops.category_preview(category_totals(spark, data_dir), n)


def category_host_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named observation of a category and batch, hottest first."""
    return ops.category_host_lists(batched_records(spark, data_dir))


def host_repeat_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations left after collapsing consecutive repeats of a host."""
    return collapse.collapse_repeats(batched_records(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hottest host observations per category and batch, repeats collapsed."""
    return collapse.top_hosts(batched_records(spark, data_dir), k)


def category_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how high each category reached the category board."""
    return boards.category_board_history(top_categories(spark, data_dir))


def host_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how high each host reached its category's board."""
    return boards.host_board_history(top_hosts(spark, data_dir))


def host_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and category, how each board host moved since the previous board."""
    return boards.host_rank_changes(top_hosts(spark, data_dir))


def host_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive boards of its category on which each host appears."""
    return boards.host_streaks(top_hosts(spark, data_dir))


def board_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute of the landing span with the size of its category board."""
    return boards.board_gaps(top_categories(spark, data_dir),
                             ops.file_batches(read_landing_files(spark, data_dir)))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: deliveries, re-deliveries and how late files land."""
    return ops.landing_delays(read_landing_files(spark, data_dir))


def crawler_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawler: files, empty files, re-deliveries, lines and rejected lines."""
    lines, files = landed(spark, data_dir)
    return ops.crawler_quality(lines, files)


def live_board_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the time from its last file's landing to the live job's boards."""
    lines, files = landed(spark, data_dir)
    return boards.board_latency(files, ops.heat_records(lines), read_live_files(spark, data_dir),
                                read_live_reports(spark, data_dir))


def category_docs_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category documents, computed but not stored."""
    return boards.category_docs(top_categories(spark, data_dir))


def host_docs_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host documents, computed but not stored."""
    return boards.host_docs(top_hosts(spark, data_dir))


def board_rows(spark: SparkSession, data_dir: str, since=None, k: int = 10) -> DataFrame:
    """Both boards of every batch as flat rows, computed but not stored."""
    records = batched_records(spark, data_dir, since)
    return boards.board_rows(ops.top_categories(ops.category_totals(records), k),
                             collapse.top_hosts(records, k))


# Reference SQL (DuckDB dialect) over views named heat_lines and
# landing_files.  The tests run it with DuckDB and compare its rows with the
# DataFrame queries above: an independent statement of the same results.

PARSED_LINES_SQL = """
parsed AS (
    SELECT line_id, file_id, value,
           json_type(doc) AS doc_type,
           json_type(doc, '$.cate') AS cate_type,
           json_extract_string(doc, '$.cate') AS cate,
           json_extract_string(doc, '$.name') AS name,
           trunc(TRY_CAST(replace(json_extract_string(doc, '$.hot'), ',', '') AS DECIMAL(38, 18)))
               AS hot_value
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM heat_lines)
),
checked AS (
    SELECT *, coalesce(doc_type = 'OBJECT'
                       AND cate_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                       AND cate <> ''
                       AND hot_value BETWEEN -9223372036854775808 AND 9223372036854775807,
                       false) AS accepted
    FROM parsed
),
records AS (
    SELECT line_id, file_id, cate, name, CAST(hot_value AS BIGINT) AS hot
    FROM checked WHERE accepted
),
file_batches AS (
    SELECT file_id,
           date_trunc('minute', timezone('UTC', modified_ts)) + INTERVAL 1 MINUTE AS batch_ts
    FROM landing_files
),
batched AS (
    SELECT r.*, f.batch_ts FROM records r JOIN file_batches f USING (file_id)
),
totals AS (
    SELECT batch_ts, cate, CAST(sum(hot) AS BIGINT) AS hot FROM batched GROUP BY batch_ts, cate
),
top_cats AS (
    SELECT * FROM (
        SELECT batch_ts, CAST(row_number() OVER (PARTITION BY batch_ts ORDER BY hot DESC, cate)
                              AS INTEGER) AS rnk, cate, hot
        FROM totals) WHERE rnk <= 10
),
named AS (
    SELECT batch_ts, cate, name, hot,
           lag(name) OVER (PARTITION BY batch_ts, cate ORDER BY hot DESC, name) AS prev_name
    FROM batched WHERE name IS NOT NULL
),
collapsed AS (
    SELECT batch_ts, cate,
           CAST(row_number() OVER (PARTITION BY batch_ts, cate ORDER BY hot DESC, name) AS INTEGER)
               AS pos,
           name, hot
    FROM named WHERE prev_name IS NULL OR prev_name <> name
),
top_host_rows AS (
    SELECT batch_ts, cate, pos AS rnk, name, hot FROM collapsed WHERE pos <= 10
)
"""


def _with_parsed(select: str) -> str:
    return "WITH " + PARSED_LINES_SQL.strip() + "\n" + select.strip() + "\n"


HEAT_PARSE_SQL = _with_parsed("SELECT line_id, file_id, cate, name, hot FROM records")

HEAT_REJECTS_SQL = _with_parsed(
    "SELECT line_id, file_id, value FROM checked WHERE NOT accepted")

HEAT_BATCHES_SQL = _with_parsed("""
SELECT l.line_id, l.file_id, f.batch_ts FROM heat_lines l LEFT JOIN file_batches f USING (file_id)
""")

BATCH_LABELS_SQL = _with_parsed("""
SELECT DISTINCT batch_ts, strftime(batch_ts, '%H:%M') AS label FROM file_batches
""")

BATCH_INTAKE_COUNTS_SQL = _with_parsed("""
SELECT f.batch_ts,
       count(*) AS files,
       count(*) FILTER (WHERE coalesce(c.lines, 0) = 0) AS empty_files,
       CAST(coalesce(sum(c.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(c.accepted), 0) AS BIGINT) AS accepted,
       CAST(coalesce(sum(c.lines), 0) - coalesce(sum(c.accepted), 0) AS BIGINT) AS rejected,
       CAST(sum(c.hot_total) AS BIGINT) AS hot_total
FROM file_batches f
LEFT JOIN (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE accepted) AS accepted,
                  sum(CASE WHEN accepted THEN hot_value END) AS hot_total
           FROM checked GROUP BY file_id) c USING (file_id)
GROUP BY f.batch_ts
""")

CATEGORY_TOTALS_SQL = _with_parsed("SELECT batch_ts, cate, hot FROM totals")

TOP_CATEGORIES_SQL = _with_parsed("SELECT batch_ts, rnk, cate, hot FROM top_cats")

SPAN_BOARDS_SQL = _with_parsed("""
SELECT from_ts, to_ts, CAST(rnk AS INTEGER) AS rnk, cate, hot, minutes FROM (
    SELECT from_ts, to_ts, cate, CAST(sum(hot) AS BIGINT) AS hot, count(*) AS minutes,
           row_number() OVER (PARTITION BY from_ts, to_ts ORDER BY sum(hot) DESC, cate) AS rnk
    FROM (SELECT DISTINCT batch_ts - n * INTERVAL 1 MINUTE AS from_ts, batch_ts AS to_ts
          FROM totals, (VALUES (5), (15), (60)) AS lengths(n))
    JOIN totals ON batch_ts > from_ts AND batch_ts <= to_ts
    GROUP BY from_ts, to_ts, cate)
WHERE rnk <= 10
""")

CATEGORY_PREVIEW_SQL = _with_parsed("""
SELECT batch_ts, cate, hot FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_ts ORDER BY cate) AS n FROM totals)
WHERE n <= 1
""")

CATEGORY_DOCS_SQL = _with_parsed("""
SELECT batch_ts, strftime(batch_ts, '%H:%M') AS "timeStamp",
       list({'name': cate, 'hot': hot} ORDER BY rnk) AS list
FROM top_cats GROUP BY batch_ts
""")

CATEGORY_HOST_LISTS_SQL = _with_parsed("""
SELECT batch_ts, cate, list({'name': name, 'hot': hot} ORDER BY hot DESC, name) AS list
FROM batched WHERE name IS NOT NULL GROUP BY batch_ts, cate
""")

HOST_REPEAT_COLLAPSE_SQL = _with_parsed("SELECT batch_ts, cate, pos, name, hot FROM collapsed")

TOP_HOSTS_SQL = _with_parsed("SELECT batch_ts, cate, rnk, name, hot FROM top_host_rows")

HOST_DOCS_SQL = _with_parsed("""
SELECT batch_ts, cate, strftime(batch_ts, '%H:%M') AS time,
       list({'host': name, 'hot': hot} ORDER BY rnk) AS list
FROM top_host_rows GROUP BY batch_ts, cate
""")

CATEGORY_BOARD_HISTORY_SQL = _with_parsed("""
SELECT cate, count(*) AS batches, min(rnk) AS best_rnk,
       min(batch_ts) AS first_batch, max(batch_ts) AS last_batch
FROM top_cats GROUP BY cate
""")

HOST_BOARD_HISTORY_SQL = _with_parsed("""
SELECT cate, name, count(*) AS entries, count(DISTINCT batch_ts) AS batches,
       min(rnk) AS best_rnk, max(hot) AS best_hot
FROM top_host_rows GROUP BY cate, name
""")

BOARD_ROWS_SQL = _with_parsed("""
SELECT 'category' AS board, batch_ts, strftime(batch_ts, '%H:%M') AS label, cate, rnk,
       CAST(NULL AS VARCHAR) AS name, hot
FROM top_cats
UNION ALL
SELECT 'host' AS board, batch_ts, strftime(batch_ts, '%H:%M') AS label, cate, rnk, name, hot
FROM top_host_rows
""")

BATCHED_RECORDS_SQL = _with_parsed(
    "SELECT line_id, file_id, batch_ts, cate, name, hot FROM batched")

LANDING_DELAYS_SQL = _with_parsed("""
SELECT batch_ts, count(*) AS files,
       count(*) FILTER (WHERE path LIKE '%.retry.json') AS retry_files,
       count(*) FILTER (WHERE delay >= 2) AS late_files,
       max(delay) AS max_delay_minutes
FROM (
    SELECT f.path, b.batch_ts,
           CAST((epoch(date_trunc('minute', timezone('UTC', f.modified_ts)))
                 - epoch(strptime(regexp_extract(f.path, '/(\\d{4}-\\d{2}-\\d{2})/(\\d{4})/', 1)
                                  || ' ' ||
                                  regexp_extract(f.path, '/(\\d{4}-\\d{2}-\\d{2})/(\\d{4})/', 2),
                                  '%Y-%m-%d %H%M'))) / 60 AS BIGINT) AS delay
    FROM landing_files f JOIN file_batches b USING (file_id))
GROUP BY batch_ts
""")

CRAWLER_QUALITY_SQL = _with_parsed("""
SELECT nullif(regexp_extract(f.path, 'crawler-(\\d+)-', 1), '') AS crawler,
       count(*) AS files,
       count(*) FILTER (WHERE c.lines IS NULL) AS empty_files,
       count(*) FILTER (WHERE f.path LIKE '%.retry.json') AS retry_files,
       CAST(coalesce(sum(c.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(c.rejected), 0) AS BIGINT) AS rejected
FROM landing_files f
LEFT JOIN (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE NOT accepted) AS rejected
           FROM checked GROUP BY file_id) c USING (file_id)
GROUP BY 1
""")

BOARD_GAPS_SQL = _with_parsed("""
SELECT m.batch_ts, coalesce(t.entries, 0) AS entries, coalesce(t.entries, 0) < 10 AS short
FROM (SELECT unnest(generate_series(min(batch_ts), max(batch_ts), INTERVAL 1 MINUTE)) AS batch_ts
      FROM file_batches) m
LEFT JOIN (SELECT batch_ts, count(*) AS entries FROM top_cats GROUP BY batch_ts) t USING (batch_ts)
""")

HOST_RANK_CHANGES_SQL = _with_parsed("""
SELECT b.batch_ts, b.cate, b.name, b.rnk, p.prev_batch, o.rnk AS prev_rnk, o.rnk - b.rnk AS change
FROM (SELECT batch_ts, cate, name, min(rnk) AS rnk FROM top_host_rows GROUP BY ALL) b
JOIN (SELECT cate, batch_ts, lag(batch_ts) OVER (PARTITION BY cate ORDER BY batch_ts) AS prev_batch
      FROM (SELECT DISTINCT cate, batch_ts FROM top_host_rows)) p USING (cate, batch_ts)
LEFT JOIN (SELECT batch_ts, cate, name, min(rnk) AS rnk FROM top_host_rows GROUP BY ALL) o
       ON o.cate = b.cate AND o.batch_ts = p.prev_batch AND o.name = b.name
""")

CATEGORY_SHARE_SQL = _with_parsed("""
SELECT batch_ts, cate, hot,
       CAST(hot AS DOUBLE) / NULLIF(CAST(sum(hot) OVER (PARTITION BY batch_ts) AS DOUBLE), 0)
           AS share
FROM totals
""")

HOST_STREAKS_SQL = _with_parsed("""
SELECT cate, name, min(batch_ts) AS start_batch, max(batch_ts) AS end_batch,
       count(*) AS boards, min(rnk) AS best_rnk
FROM (
    SELECT a.*, n.board_no - row_number() OVER (PARTITION BY a.cate, a.name ORDER BY n.board_no) AS run
    FROM (SELECT cate, name, batch_ts, min(rnk) AS rnk FROM top_host_rows GROUP BY ALL) a
    JOIN (SELECT cate, batch_ts, row_number() OVER (PARTITION BY cate ORDER BY batch_ts) AS board_no
          FROM (SELECT DISTINCT cate, batch_ts FROM top_host_rows)) n USING (cate, batch_ts))
GROUP BY cate, name, run
""")

LIVE_BOARD_LATENCY_SQL = _with_parsed("""
, ends AS (
    SELECT batch_id, max(timezone('UTC', trigger_ts) + to_milliseconds(trigger_ms)) AS end_ts
    FROM live_reports WHERE add_batch_ms IS NOT NULL GROUP BY batch_id
)
SELECT batch_ts, last_landed_ts, published_ts,
       (epoch_us(published_ts) - epoch_us(last_landed_ts)) / 1e6 AS latency_s
FROM (SELECT b.batch_ts, max(timezone('UTC', f.modified_ts)) AS last_landed_ts,
             CASE WHEN bool_and(e.end_ts IS NOT NULL) THEN max(e.end_ts) END AS published_ts
      FROM landing_files f JOIN file_batches b USING (file_id)
      LEFT JOIN live_files t USING (file_id) LEFT JOIN ends e USING (batch_id)
      GROUP BY b.batch_ts)
WHERE batch_ts IN (SELECT batch_ts FROM batched)
""")
