"""Heat readings that can't be right for their room."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usual_heat(readings: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """``(id, lines, usual_hot)``: the exact median of ``hot`` per ``id``.

    Equal readings are counted on the map side.  Ranges of 2^``bucket_bits`` heat
    values then tell in which of them the middle lies, and only that range is
    sorted, so a room with a third of all lines never meets in one task.
    """
    counts = readings.groupBy("id", "hot").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("bucket", F.shiftright("hot", bucket_bits))
    room = Window.partitionBy("id")
    upto = F.sum("n").over(room.orderBy("bucket"))
    middle = counts.groupBy("id", "bucket").agg(F.sum("n").alias("n")) \
        .select("id", "bucket", "n", upto.alias("upto"), F.sum("n").over(room).alias("lines")) \
        .select("id", "bucket", "lines", (F.col("upto") - F.col("n")).alias("before"), "upto",
                F.expr("(lines - 1) div 2").alias("low"), F.expr("lines div 2").alias("high")) \
        .where("before <= high and upto > low").drop("upto")
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("id", "bucket").orderBy("hot"))
    return counts.join(middle, ["id", "bucket"]).withColumn("reached", reached) \
        .where("reached > low and reached - n <= high") \
        .groupBy("id", "lines") \
        .agg(((F.min("hot").cast("double") + F.max("hot").cast("double")) / 2).alias("usual_hot"))


def misread_heat(readings: DataFrame, batches: DataFrame, boards: DataFrame,
                 factor: float = 10, min_lines: int = 5) -> DataFrame:
    """``(line_id, id, batch_ts, cate, name, hot, usual_hot, board_rnk)`` of each reading that is
    ``factor`` times its room's median or more, or a ``factor``-th of it or less.

    ``readings`` holds ``line_id, file_id, id, cate, name, hot``, ``batches`` the batch of
    each file and ``boards`` the host boards; ``board_rnk`` is the best place that
    the reading took there, null for none.  Rooms with fewer than ``min_lines``
    readings or a median of 0 or less are not judged.
    """
    usual = usual_heat(readings).where((F.col("lines") >= min_lines) & (F.col("usual_hot") > 0)).drop("lines")
    wrong = (F.col("hot") >= factor * F.col("usual_hot")) | (F.col("hot") <= F.col("usual_hot") / factor)
    places = boards.groupBy("batch_ts", "cate", "name", "hot").agg(F.min("rnk").alias("board_rnk"))
    return readings.join(usual, "id").where(wrong).join(batches, "file_id", "left") \
        .join(places, ["batch_ts", "cate", "name", "hot"], "left") \
        .select("line_id", "id", "batch_ts", "cate", "name", "hot", "usual_hot", "board_rnk")
