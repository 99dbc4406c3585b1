"""Hashtags of the microblog by day: posts, authors, change and place."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayforge.functions.ids import content_hash_id
from dayforge.functions.time import parse_datetime
from dayforge.operators.common import dense_positions, first_per_key


def listed_tags(text: Column) -> Column:
    """The distinct tags of list text such as ``['a', 'B']``, A-Z in lower case.

    A tag is what stands between two single quotes, paired from the left. Empty texts and a quote
    without a partner give none.
    """
    pieces = F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), "'")
    # Every second piece stands between quotes; the last piece has no closing quote.
    quoted = F.filter(pieces, lambda piece, i: (i % 2 == 1) & (i < F.size(pieces) - 1) & (piece != ""))
    return F.array_distinct(quoted)


def hashtag_trends(tweets: DataFrame) -> DataFrame:
    """One row per day and hashtag: posts, distinct authors, change from the calendar day before, place in the day.

    Export rows with the same content are one post (smallest ``seq``); rows whose date does not parse are
    left out. Places are counted across tasks, so a day may have any number of hashtags.
    """
    rows = tweets.select(
        "seq",
        content_hash_id(F.col("user_name"), F.col("date"), F.col("text")).alias("post_id"),
        F.substring(parse_datetime(F.col("date")), 1, 10).alias("date"),
        F.nullif("user_name", F.lit("")).alias("author"),
        "hashtags",
    ).where(F.col("date").isNotNull())
    posts = first_per_key(rows, ["post_id"], ["seq"])
    tagged = posts.select("date", "author", F.explode(listed_tags(F.col("hashtags"))).alias("hashtag"))
    # Per author first: a hot hashtag is added up from small counts instead of being gathered in one task.
    by_author = tagged.groupBy("date", "hashtag", "author").agg(F.count(F.lit(1)).alias("posts"))
    counts = by_author.groupBy("date", "hashtag").agg(F.sum("posts").alias("posts"), F.count("author").alias("authors"))

    earlier = Window.partitionBy("hashtag").orderBy("date")
    follows = F.date_add(F.lag("date").over(earlier).cast("date"), 1) == F.col("date").cast("date")
    before = F.when(follows, F.lag("posts").over(earlier)).otherwise(0)
    changed = counts.withColumn("change", F.col("posts") - before).withColumn("_fewest", -F.col("posts"))
    placed = dense_positions(changed, ["_fewest", "hashtag"], group=["date"])
    return placed.select(
        "date", "hashtag", "posts", "authors", "change", (F.col("position") + 1).cast("int").alias("rank_position")
    )
