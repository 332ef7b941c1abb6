"""What the crawler's lines tell about single hosts, matched by room id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotboard.functions import unsigned32
from hotboard.operators.heat import parse_heat

# Seconds whose microseconds still fit a timestamp.
_LAST_SECOND = (2**63 - 1) // 1_000_000


def broadcast_sessions(lines: DataFrame, gap: int = 600) -> DataFrame:
    """When each room was on air: ``(id, start_ts, end_ts, sightings, peak_hot, cates)``.

    A sighting is an accepted line with a room id and a crawl time.  Sightings
    at most ``gap`` seconds apart belong to one broadcast, whatever its category.
    Repeated lines fall together before the only sort, which holds a row per
    room, second and category.
    """
    seen = parse_heat(lines.select("value"), integers=("rid", "ts")) \
        .where(F.col("accepted") & F.col("rid").isNotNull() & F.col("ts").between(-_LAST_SECOND, _LAST_SECOND)) \
        .groupBy(unsigned32(F.col("rid")).alias("id"), "ts", "cate").agg(F.max("hot").alias("hot"))
    in_time = Window.partitionBy("id").orderBy("ts", "cate")
    pause = F.col("ts") - F.lag("ts").over(in_time)
    return seen.withColumn("pause", pause) \
        .withColumn("session", F.count_if(F.col("pause").isNull() | (F.col("pause") > gap)).over(in_time)) \
        .groupBy("id", "session").agg(
            F.timestamp_seconds(F.min("ts")).alias("start_ts"),
            F.timestamp_seconds(F.max("ts")).alias("end_ts"),
            F.count_if(F.col("pause").isNull() | (F.col("pause") > 0)).alias("sightings"),
            F.max("hot").alias("peak_hot"), F.sort_array(F.collect_set("cate")).alias("cates")) \
        .drop("session")


def room_readings(lines: DataFrame) -> DataFrame:
    """``(line_id, file_id, id, cate, name, hot)`` of each accepted line; ``id`` is null without a room id."""
    return parse_heat(lines, integers=("rid",)).where("accepted") \
        .select("line_id", "file_id", unsigned32(F.col("rid")).alias("id"), "cate", "name", "hot")


def host_profiles(lines: DataFrame, ranks: DataFrame, names: DataFrame) -> DataFrame:
    """``(id, name, rank, lines, peak_hot, main_cate)``: influence beside heat for every host.

    Hosts outside the friend graph have no rank, hosts that the crawler never
    saw have no heat.  Lines are counted per host and category on the map side,
    so a host seen in a third of all lines costs no more than others.
    """
    per_cate = parse_heat(lines.select("value"), integers=("rid",)) \
        .where(F.col("accepted") & F.col("rid").isNotNull()) \
        .groupBy(unsigned32(F.col("rid")).alias("id"), "cate") \
        .agg(F.count(F.lit(1)).alias("lines"), F.max("hot").alias("hot"))
    heat = per_cate.groupBy("id").agg(
        F.sum("lines").alias("lines"), F.max("hot").alias("peak_hot"),
        F.min_by("cate", F.struct(F.negative("lines"), "cate")).alias("main_cate"))
    return ranks.join(heat, "id", "full").join(names, "id", "left").select(
        "id", "name", "rank", F.coalesce("lines", F.lit(0)).alias("lines"), "peak_hot", "main_cate")


def shared_airtime(sessions: DataFrame, ties: DataFrame, bin_seconds: int = 3600) -> DataFrame:
    """``(id_a, id_b, overlaps, seconds, longest_s, cates)``: how long befriended hosts are on air together.

    ``sessions`` comes from :func:`broadcast_sessions`, ``ties`` holds pairs
    ``(a, b)`` in any order.  Broadcasts are dealt into bins of time, and only those of one
    bin are compared, so a pair costs its neighbouring broadcasts and not all
    combinations.  An overlap counts in the bin in which it begins.
    """
    times = sessions.where("start_ts < end_ts").select(
        "id", F.unix_seconds("start_ts").alias("start"), F.unix_seconds("end_ts").alias("end"), "cates")
    binned = times.withColumn("bin", F.explode(F.sequence(
        F.floor(F.col("start") / bin_seconds), F.floor((F.col("end") - 1) / bin_seconds))))
    first, second = (binned.select(F.col("id").alias(f"id_{side}"), "bin", *[
        F.col(name).alias(f"{name}_{side}") for name in ("start", "end", "cates")]) for side in "ab")
    pairs = ties.where("a != b").select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b")).distinct()
    begin, length = F.greatest("start_a", "start_b"), F.least("end_a", "end_b") - F.greatest("start_a", "start_b")
    return pairs.join(first, "id_a").join(second, ["id_b", "bin"]) \
        .where((length > 0) & (F.floor(begin / bin_seconds) == F.col("bin"))) \
        .groupBy("id_a", "id_b").agg(
            F.count(F.lit(1)).alias("overlaps"), F.sum(length).alias("seconds"), F.max(length).alias("longest_s"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.array_intersect("cates_a", "cates_b")))))
            .alias("cates"))
