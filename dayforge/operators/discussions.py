"""Forum comments put back into their discussions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.functions.time import epoch_to_iso
from dayforge.operators.common import checkpointed
from dayforge.operators.normalize import dedup_keep_first


def reply_roots(replies: DataFrame) -> DataFrame:
    """``root_id`` and ``depth`` of every reply (``id``, ``parent``), whatever its depth.

    Every reply points at an item above it. In each round, a reply whose target is a reply too takes over
    that one's target, so the distance doubles and a discussion of depth d needs log2(d) rounds. A round
    in which no reply arrives at a root leaves only replies whose parents form a circle; they are left out.
    """
    known = replies.select(F.col("id").alias("parent"), F.lit(True).alias("goes_on"))
    links = checkpointed(
        replies.select("id", "parent").join(known, "parent", "left").select(
            "id", F.col("parent").alias("above"), F.lit(1).cast("long").alias("steps"),
            F.coalesce("goes_on", F.lit(False)).alias("goes_on"),
        )
    )
    left = links.where("goes_on").count()
    while left:
        targets = links.select(
            F.col("id").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"), F.col("goes_on").alias("on")
        )
        moved = links.where("goes_on").join(targets, "above").select(
            "id", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps"), F.col("on").alias("goes_on")
        )
        links = checkpointed(links.where("not goes_on").unionByName(moved))
        before, left = left, links.where("goes_on").count()
        if left == before:
            break
    return links.where("not goes_on").select("id", F.col("above").alias("root_id"), F.col("steps").cast("int").alias("depth"))


def forum_discussions(items: DataFrame) -> DataFrame:
    """One row per item that has replies and is none itself: replies at every level, distinct authors, depth, last activity.

    Of repeated items the first fetched counts. The root may be an id without an item; type and title are then null.
    """
    first = dedup_keep_first(items.select("id", "seq", "parent", "type", "title", "by", "time"))
    replies = checkpointed(first.where(F.col("parent").isNotNull()).select("id", "parent", "by", "time"))
    placed = replies.join(reply_roots(replies), "id")
    # Per author first, so that the largest discussion is added up from partial counts.
    by_author = placed.groupBy("root_id", "by").agg(
        F.count(F.lit(1)).alias("replies"), F.max("depth").alias("depth"), F.max("time").alias("time")
    )
    found = by_author.groupBy("root_id").agg(
        F.sum("replies").alias("replies"), F.count("by").alias("authors"), F.max("depth").alias("depth"), F.max("time").alias("time")
    )
    roots = first.where(F.col("parent").isNull()).select(F.col("id").alias("root_id"), "type", "title")
    return found.join(roots, "root_id", "left").select(
        "root_id", "type", "title", "replies", "authors", "depth",
        F.when(F.col("time").isNotNull(), epoch_to_iso(F.col("time"))).alias("last_reply_at"),
    )
