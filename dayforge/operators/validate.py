"""Quarantine reports: every raw row a landing drops or repeats, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.functions.ids import content_hash_id
from dayforge.functions.time import epoch_to_date, parse_datetime
from dayforge.operators.common import current_manifests
from dayforge.schemas import HN_POST_TYPES


def _explode_reasons(df: DataFrame, keys: list[str], reasons: dict) -> DataFrame:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()])
    return (
        df.select(*keys, F.explode(F.array_compact(flagged)).alias("reason"))
    )


def hn_item_reasons(rows: DataFrame) -> DataFrame:
    """Reasons per fetched forum row that carries its ``landing_date``: 'no_time',
    'other_day' (not created on its landing's day), 'bad_type', and 'repeat_id' (the same
    landing already has the id at a smaller seq). One row per (seq, reason).

    Copies share a seq, so they are collapsed first; that also defuses a large group of
    copies before the join on (manifest_id, id).
    """
    distinct = rows.groupBy("seq").agg(
        *[F.any_value(c).alias(c) for c in ("id", "manifest_id", "time", "type", "landing_date")]
    )
    first_seen = distinct.groupBy("manifest_id", "id").agg(F.min("seq").alias("_first_seq"))
    joined = distinct.join(first_seen, ["manifest_id", "id"], "left")
    reasons = {
        "no_time": F.col("time").isNull(),
        "other_day": F.col("time").isNotNull() & (epoch_to_date(F.col("time")) != F.col("landing_date")),
        "bad_type": F.col("type").isNull() | ~F.col("type").isin(*HN_POST_TYPES),
        "repeat_id": F.col("seq") > F.col("_first_seq"),
    }
    return _explode_reasons(joined, ["seq", "id", "manifest_id"], reasons)


def validate_hn_items(items: DataFrame, manifests: DataFrame) -> DataFrame:
    """Quarantine report of every fetched forum row, its landing day taken from its
    current manifest."""
    landing = current_manifests(manifests).select("manifest_id", F.col("date").alias("landing_date"))
    return hn_item_reasons(items.join(landing, "manifest_id", "left"))


def validate_x_tweets(tweets: DataFrame) -> DataFrame:
    """Export rows that give no post ('bad_date'), no user ('no_user'), or repeat an earlier
    post with a parseable date ('repeat_post'), one row per (seq, reason)."""
    rows = tweets.select(
        "seq",
        "user_name",
        parse_datetime(F.col("date")).alias("created_at"),
        content_hash_id(F.col("user_name"), F.col("date"), F.col("text")).alias("post_id"),
    )
    first_seen = (
        rows.where(F.col("created_at").isNotNull()).groupBy("post_id").agg(F.min("seq").alias("_first_seq"))
    )
    joined = rows.join(first_seen, "post_id", "left")
    reasons = {
        "bad_date": F.col("created_at").isNull(),
        "no_user": F.col("user_name").isNull() | (F.col("user_name") == ""),
        "repeat_post": F.col("created_at").isNotNull() & (F.col("seq") > F.col("_first_seq")),
    }
    return _explode_reasons(joined, ["seq"], reasons)
