"""The friend graph: room documents, friend edges, names and vertices.

Room and friend ids are stored as signed 32-bit values and read unsigned.
Documents and entries without an id are dropped; everything else stays,
including self-loops, parallel edges and rooms with two documents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotboard.functions import unsigned32
from hotboard.operators.components import components

PATHS = 1_000_000  # paths over two edges that one task joins and counts


def normalize_rooms(docs: DataFrame) -> DataFrame:
    """``(doc_seq, rid, anchorFriends)`` with unsigned ids and a clean list.

    A missing list becomes empty; entries without a rid are removed; name,
    avatar and isMutual are kept as they are.  An export without sequence
    numbers is ordered by room id.
    """
    friends = F.transform(
        F.filter(F.coalesce(F.col("anchorFriends"), F.array()), lambda e: e["rid"].isNotNull()),
        lambda e: F.struct(
            unsigned32(e["rid"]).alias("rid"), e["name"].alias("name"),
            e["avatar"].alias("avatar"), e["isMutual"].alias("isMutual")))
    return docs.where(F.col("rid").isNotNull()).select(
        F.coalesce("doc_seq", unsigned32(F.col("rid"))).alias("doc_seq"),
        unsigned32(F.col("rid")).alias("rid"), friends.alias("anchorFriends"))


def friend_edges(rooms: DataFrame) -> DataFrame:
    """``(doc_seq, pos, src, dst, name)``: one directed edge per friend entry."""
    return rooms.select("doc_seq", F.col("rid").alias("src"),
                        F.posexplode("anchorFriends").alias("pos", "f")) \
        .select("doc_seq", F.col("pos").cast("int").alias("pos"), "src",
                F.col("f.rid").alias("dst"), F.col("f.name").alias("name"))


def first_seen_names(edges: DataFrame) -> DataFrame:
    """``(id, name)``: each listed id named by its earliest entry (doc_seq, pos, then name).

    A null first name stays null.  ``min_by`` combines partially on the map
    side, so a famous id listed by millions of rooms is no hot spot.
    """
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.min_by("name", F.struct("doc_seq", "pos", "name")).alias("name"))


def graph_counts(rooms: DataFrame) -> DataFrame:
    """One row: ``edge_num`` friend entries and ``vertex_num`` room documents."""
    return rooms.agg(
        F.coalesce(F.sum(F.size("anchorFriends")), F.lit(0)).cast("bigint").alias("edge_num"),
        F.count(F.lit(1)).alias("vertex_num"))


def room_labels(rooms: DataFrame, names: DataFrame) -> DataFrame:
    """``(doc_seq, id, name)``: each document's room with its first-seen name."""
    return rooms.select("doc_seq", F.col("rid").alias("id")).join(names, "id", "left") \
        .select("doc_seq", "id", "name")


def graph_vertices(rooms: DataFrame, edges: DataFrame, names: DataFrame) -> DataFrame:
    """``(id, name)``: rooms and listed ids once each.

    A room is labelled with its first-seen name (null if nobody lists it); an
    id with no room document gets ``''``.  One aggregation over both id
    sources replaces a distinct, an anti-join and a union.
    """
    ids = rooms.select(F.col("rid").alias("id"), F.lit(True).alias("room")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(False).alias("room")))
    roles = ids.groupBy("id").agg(F.max("room").alias("room"))
    return roles.join(names, "id", "left").select(
        "id", F.when(F.col("room"), F.col("name")).otherwise(F.lit("")).alias("name"))


def rank_labels(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """``(id, rank, name)``: the influence report with first-seen names."""
    return ranks.join(names, "id", "left").select("id", "rank", "name")


def path_counts(lists: DataFrame) -> DataFrame:
    """``(via, paths)``: how many paths over two edges ``(src, dst)`` lead through each room."""
    fans = lists.groupBy(F.col("dst").alias("via")).agg(F.count(F.lit(1)).alias("fans"))
    friends = lists.groupBy(F.col("src").alias("via")).agg(F.count(F.lit(1)).alias("friends"))
    return fans.join(friends, "via").select("via", (F.col("fans") * F.col("friends")).alias("paths"))


def friend_paths(lists: DataFrame, counts: DataFrame, tasks: int, most: int = PATHS) -> DataFrame:
    """``(id, suggested_id)`` for every path over two edges, also for those that lead back.

    A famous room joins all its followers with all its friends.  The followers of
    a room with more than ``most`` paths are split into parts, so no task gets them all.
    """
    # Few rooms are that famous: there are at most as many as ``most`` fits into all paths.
    famous = F.broadcast(counts.where(F.col("paths") > most)
                         .select("via", F.ceil(F.col("paths") / most).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    near = lists.select(F.col("src").alias("id"), F.col("dst").alias("via")).join(famous, "via", "left") \
        .select("id", "via", F.pmod(F.xxhash64("id"), parts).alias("part"))
    far = lists.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id")).join(famous, "via", "left") \
        .select("via", "suggested_id", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    return near.repartition(tasks, "via", "part").join(far.repartition(tasks, "via", "part"), ["via", "part"]) \
        .select("id", "suggested_id")


def friend_suggestions(edges: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rnk, suggested_id, common, name)``: whom most of a host's friends list,
    though the host itself doesn't yet.

    ``common`` counts those friends.  There are far more paths over two edges than
    edges, so the number of tasks follows that of the paths.
    """
    lists = edges.where("src != dst").select("src", "dst").distinct()
    known = lists.select(F.col("src").alias("id"), F.col("dst").alias("suggested_id"))
    counts = path_counts(lists)
    tasks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                (counts.agg(F.sum("paths")).first()[0] or 0) // PATHS + 1)
    common = friend_paths(lists, counts, tasks).where("id != suggested_id") \
        .repartition(tasks, "id", "suggested_id") \
        .groupBy("id", "suggested_id").agg(F.count(F.lit(1)).alias("common")) \
        .join(known, ["id", "suggested_id"], "left_anti")
    best = Window.partitionBy("id").orderBy(F.desc("common"), "suggested_id")
    return common.withColumn("rnk", F.row_number().over(best)).where(F.col("rnk") <= k) \
        .join(names.withColumnRenamed("id", "suggested_id"), "suggested_id", "left") \
        .select("id", "rnk", "suggested_id", "common", "name")


def friend_ties(rooms: DataFrame) -> DataFrame:
    """``(a, b)`` for every entry that lists a mutual friend."""
    return rooms.select(F.col("rid").alias("a"), F.explode("anchorFriends").alias("f")) \
        .where("f.isMutual").select("a", F.col("f.rid").alias("b"))


def friend_circles(rooms: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, circle, size)``: hosts connected by mutual friendships, over any number of steps.

    A circle is named by its smallest id.  A host without a mutual friend is a
    circle of its own.
    """
    members = components(friend_ties(rooms))
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return vertices.select("id").join(members.join(sizes, "root"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("circle"), F.coalesce("size", F.lit(1)).alias("size"))


def friend_name_conflicts(edges: DataFrame) -> DataFrame:
    """Ids listed under two or more distinct non-null names.

    ``names`` are sorted in code-point order; ``first_name`` is the name the
    report uses (the first-seen one, which may be null).
    """
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.min_by("name", F.struct("doc_seq", "pos", "name")).alias("first_name"),
    ).where(F.size("names") >= 2).select("id", "names", "first_name")


def room_doc_quality(docs: DataFrame) -> DataFrame:
    """One-row data-quality report over raw documents and the graph they yield.

    Four independent aggregations, each reduced to one row, are unioned and
    folded into the final row; no join is needed.
    """
    rooms = normalize_rooms(docs)
    edges = friend_edges(rooms)
    metrics = ["docs", "null_rid_docs", "negative_rid_docs", "repeat_docs", "friendless_docs",
               "edges", "null_rid_entries", "self_loops", "extra_parallel_edges",
               "friend_only_ids", "unlisted_rooms", "name_conflict_ids"]

    def row(**values):
        return [F.lit(None).cast("bigint").alias(m) if m not in values
                else values[m].cast("bigint").alias(m) for m in metrics]

    raw_list = F.coalesce(F.col("anchorFriends"), F.array())
    doc_part = docs.agg(*row(
        docs=F.count(F.lit(1)),
        null_rid_docs=F.count_if(F.col("rid").isNull()),
        negative_rid_docs=F.count_if(F.col("rid") < 0),
        repeat_docs=F.count("rid") - F.count_distinct("rid"),
        friendless_docs=F.count_if(
            F.col("rid").isNotNull()
            & (F.size(F.filter(raw_list, lambda e: e["rid"].isNotNull())) == 0)),
        null_rid_entries=F.sum(F.when(
            F.col("rid").isNotNull(),
            F.size(F.filter(raw_list, lambda e: e["rid"].isNull())))),
    ))
    edge_part = edges.agg(*row(
        edges=F.count(F.lit(1)),
        self_loops=F.count_if(F.col("src") == F.col("dst")),
        extra_parallel_edges=F.count(F.lit(1)) - F.count_distinct("src", "dst"),
    ))
    ids = rooms.select(F.col("rid").alias("id"), F.lit(True).alias("room"),
                       F.lit(False).alias("listed")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(False).alias("room"),
                     F.lit(True).alias("listed")))
    id_part = ids.groupBy("id").agg(F.max("room").alias("room"), F.max("listed").alias("listed")) \
        .agg(*row(friend_only_ids=F.count_if(~F.col("room")),
                  unlisted_rooms=F.count_if(~F.col("listed"))))
    name_part = edges.where(F.col("name").isNotNull()).groupBy("dst") \
        .agg(F.count_distinct("name").alias("k")) \
        .agg(*row(name_conflict_ids=F.count_if(F.col("k") >= 2)))
    parts = doc_part.unionByName(edge_part).unionByName(id_part).unionByName(name_part)
    return parts.agg(*[F.coalesce(F.max(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])
