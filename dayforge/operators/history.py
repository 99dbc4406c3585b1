"""The versions of a user's karma, followers and verified flag, which the users table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayforge.functions.time import parse_datetime
from dayforge.operators.normalize import best_user_row, extract_x_users
from dayforge.schemas import PLATFORM_HN, PLATFORM_X

WATCHED = ["karma_score", "is_verified", "followers_count"]


def daily_observations(profiles: DataFrame, tweets: DataFrame) -> DataFrame:
    """What was seen of each user, one row per platform, username and day.

    Forum users: the day's latest profile lookup (of lookups at the same moment, the one with the most
    karma). Microblog users: the best of the day's export rows, by the rule of the users table.
    """
    forum = (
        profiles.groupBy("username", F.date_format("fetched_at", "yyyy-MM-dd").alias("day"))
        .agg(F.max_by("karma", F.struct("fetched_at", "karma")).alias("karma"))
        .select(
            F.lit(PLATFORM_HN).alias("platform"),
            "username",
            "day",
            F.col("karma").cast("long").alias("karma_score"),
            F.lit(None).cast("boolean").alias("is_verified"),
            F.lit(None).cast("long").alias("followers_count"),
        )
    )
    dated = tweets.withColumn("day", F.substring(parse_datetime(F.col("date")), 1, 10)).where(F.col("day").isNotNull())
    best = best_user_row(extract_x_users(dated, keep=("day",)), keys=("username", "day"))
    micro = best.select(
        F.lit(PLATFORM_X).alias("platform"),
        "username",
        "day",
        F.lit(None).cast("long").alias("karma_score"),
        "is_verified",
        "followers_count",
    )
    return forum.unionByName(micro)


def user_versions(observations: DataFrame) -> DataFrame:
    """One row per run of equal observations: the day it starts, the day the next one starts (null for the last).

    A user has one observation a day at most, so even the busiest account is a short window.
    """
    by_day = Window.partitionBy("platform", "username").orderBy("day")
    values = F.struct(*WATCHED)
    # The first observation has none before it; a struct of nulls is still a struct.
    starts = F.lag(values).over(by_day).isNull() | ~F.lag(values).over(by_day).eqNullSafe(values)
    versions = observations.withColumn("_starts", starts).where("_starts")
    return versions.select(
        "platform", "username", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), *WATCHED
    )
