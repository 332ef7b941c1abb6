"""Category boards over any stretch of time.

Totals of single minutes are rolled up into blocks of 2, 4, 8, ... minutes.  A span
is put together from the largest blocks that fit, at most two of each length,
so it reads a few rows per category however long it is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _minute(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 60)


def recent_spans(totals: DataFrame, lengths: tuple[int, ...] = (5, 15, 60)) -> DataFrame:
    """``(from_ts, to_ts)``: for every minute with a total, the spans of so many minutes that end with it."""
    minutes = F.explode(F.array(*[F.lit(length) for length in lengths]))
    return totals.select(F.col("batch_ts").alias("to_ts")).distinct().select("to_ts", minutes.alias("n")) \
        .select(F.timestamp_seconds(F.unix_seconds("to_ts") - 60 * F.col("n")).alias("from_ts"), "to_ts")


def rolled_up(totals: DataFrame, levels: int) -> DataFrame:
    """``(level, block, cate, hot, minutes)``: totals of blocks of 2**level minutes."""
    level = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    return totals.select(_minute(F.col("batch_ts")).alias("minute"), "cate", "hot", level.alias("level")) \
        .groupBy("level", F.expr("shiftright(minute, level)").alias("block"), "cate") \
        .agg(F.sum("hot").alias("hot"), F.count(F.lit(1)).alias("minutes"))


def span_blocks(spans: DataFrame, levels: int) -> DataFrame:
    """``(from_ts, to_ts, level, block)``: the blocks that make up each span."""
    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        first, end = F.ceil(F.col("first") / size), F.floor(F.col("end") / size)
        odd = [F.when((first < end) & (F.pmod(edge, F.lit(2)) == 1), block)
               for edge, block in ((first, first), (end, end - 1))]
        return F.array(*[F.when(block.isNotNull(), F.struct(level.alias("level"), block.alias("block"))) for block in odd])
    bounds = spans.distinct().select("*", (_minute(F.col("from_ts")) + 1).alias("first"),
                                     (_minute(F.col("to_ts")) + 1).alias("end"))
    blocks = F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at)))
    return bounds.select("from_ts", "to_ts", F.inline(blocks))


def span_boards(totals: DataFrame, spans: DataFrame, k: int = 10) -> DataFrame:
    """``(from_ts, to_ts, rnk, cate, hot, minutes)``: the k hottest categories of each span.

    ``totals`` is ``(batch_ts, cate, hot)`` per minute.  A span ``(from_ts, to_ts)`` in
    whole minutes covers the minutes after ``from_ts`` up to ``to_ts``; ``minutes``
    counts those in which the category has a total.  Ties go to the smaller
    text; a repeated span counts once, a span without totals gives no row.
    """
    longest = spans.agg(F.max(_minute(F.col("to_ts")) - _minute(F.col("from_ts")))).first()[0] or 1
    levels = int(longest).bit_length()
    order = Window.partitionBy("from_ts", "to_ts").orderBy(F.desc("hot"), "cate")
    return span_blocks(spans, levels).join(rolled_up(totals, levels), ["level", "block"]) \
        .groupBy("from_ts", "to_ts", "cate").agg(F.sum("hot").alias("hot"), F.sum("minutes").alias("minutes")) \
        .withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k) \
        .select("from_ts", "to_ts", "rnk", "cate", "hot", "minutes")
