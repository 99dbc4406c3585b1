"""Raw rows to the shared ``posts`` and ``users`` shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.functions.ids import content_hash_id, surrogate_user_id
from dayforge.functions.parse import classify_retweet, parse_count, parse_flag
from dayforge.functions.text import classify_hn_type, pick_content_text
from dayforge.functions.time import epoch_to_iso, parse_datetime
from dayforge.operators.common import first_per_key, last_per_key
from dayforge.schemas import PLATFORM_HN, PLATFORM_X, POST_COLUMNS, USER_COLUMNS


def normalize_hn_posts(items: DataFrame, keep: tuple = ()) -> DataFrame:
    """Forum items with an id and a time as posts (``seq`` and any ``keep`` columns carried;
    repeats kept; no day filter)."""
    return items.where(F.col("id").isNotNull() & F.col("time").isNotNull()).select(
        *keep,
        "seq",
        F.col("id").cast("string").alias("post_id"),
        F.col("by").alias("author_username"),
        pick_content_text(F.col("text"), F.col("title")).alias("content_text"),
        epoch_to_iso(F.col("time")).alias("created_at"),
        classify_hn_type(F.col("type"), F.col("title")).alias("post_type"),
        F.col("score").cast("long").alias("score"),
    )


def first_post_per_id(posts: DataFrame, keys: tuple = ("post_id",)) -> DataFrame:
    """One post per ``post_id`` (and any extra keys): the row with the smallest ``seq``."""
    return first_per_key(posts, list(keys), ["seq"])


def normalize_hn_users(profiles: DataFrame) -> DataFrame:
    """Forum profile lookups as users: the latest lookup per username, platform HackerNews."""
    latest = last_per_key(profiles.select("username", "karma", "created", "fetched_at"), ["username"], ["fetched_at"])
    return latest.select(
        surrogate_user_id(F.lit(PLATFORM_HN), F.col("username")).alias("user_id"),
        "username",
        F.lit(PLATFORM_HN).alias("platform"),
        F.col("karma").cast("long").alias("karma_score"),
        F.lit(None).cast("boolean").alias("is_verified"),
        F.when(F.col("created").isNotNull(), epoch_to_iso(F.col("created"))).alias("created_at"),
        F.lit(None).cast("long").alias("followers_count"),
    )


def normalize_x_posts(tweets: DataFrame) -> DataFrame:
    """Export rows whose date parses, as posts: content-hash id, parsed time, tweet or retweet."""
    parsed = tweets.select(
        "seq",
        content_hash_id(F.col("user_name"), F.col("date"), F.col("text")).alias("post_id"),
        F.col("user_name").alias("author_username"),
        F.nullif(F.col("text"), F.lit("")).alias("content_text"),
        parse_datetime(F.col("date")).alias("created_at"),
        classify_retweet(F.col("is_retweet")).alias("post_type"),
        F.lit(None).cast("long").alias("score"),
    )
    return parsed.where(F.col("created_at").isNotNull())


def extract_x_users(tweets: DataFrame, keep: tuple = ()) -> DataFrame:
    """One user candidate per export row that names its author (even when its date is bad); ``keep`` columns carried."""
    return tweets.where(F.col("user_name").isNotNull() & (F.col("user_name") != "")).select(
        *keep,
        "seq",
        F.col("user_name").alias("username"),
        F.lit(PLATFORM_X).alias("platform"),
        F.lit(None).cast("long").alias("karma_score"),
        parse_flag(F.col("user_verified")).alias("is_verified"),
        parse_datetime(F.col("user_created")).alias("created_at"),
        parse_count(F.col("user_followers")).alias("followers_count"),
    )


def best_user_row(candidates: DataFrame, keys: tuple = ("username",)) -> DataFrame:
    """Per username (or other ``keys``), the whole candidate row with the most followers (null and 0 both rank
    as -1); on equal rank the smallest ``seq`` wins. An aggregation, so a prolific account
    is reduced map-side."""
    rank = F.when(F.col("followers_count").isNull() | (F.col("followers_count") == 0), F.lit(-1)).otherwise(
        F.col("followers_count")
    )
    best = candidates.groupBy(*keys).agg(
        F.max_by(
            F.struct("seq", "is_verified", "created_at", "followers_count"), F.struct(rank, -F.col("seq"))
        ).alias("_best")
    )
    return best.select(*keys, "_best.seq", "_best.is_verified", "_best.created_at", "_best.followers_count")


def x_users_from_best(best: DataFrame) -> DataFrame:
    """Best rows as users with a stable id."""
    return best.select(
        surrogate_user_id(F.lit(PLATFORM_X), F.col("username")).alias("user_id"),
        "username",
        F.lit(PLATFORM_X).alias("platform"),
        F.lit(None).cast("long").alias("karma_score"),
        "is_verified",
        "created_at",
        "followers_count",
    )


def dedup_keep_first(items: DataFrame) -> DataFrame:
    """One row per item id: the first fetched (smallest ``seq``); a later, fresher fetch loses."""
    return first_per_key(items, ["id"], ["seq"])
