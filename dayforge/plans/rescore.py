"""Stored forum posts brought up to their latest scores, and the rankings that follow from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.functions.time import day_range
from dayforge.operators.common import checkpointed
from dayforge.operators.metrics import select_span_hn_posts, top_posts_by_score
from dayforge.plans.daily import write_gold_span
from dayforge.plans.lake import Lake
from dayforge.schemas import DATE_PARTS, HN_POST_TYPES, STORED_POST
from dayforge.sources.files import overwrite_partitions

RANKED_TYPES = {"top_hn_posts_by_score": "story", "top_hn_jobs_by_score": "job"}


def latest_scores(items: DataFrame) -> DataFrame:
    """Per fetched item, the score of its latest fetch that has one: ``post_id``, ``latest``."""
    newest = F.max_by("score", F.struct("fetched_at", "seq")).cast("long").alias("latest")
    return items.where(F.col("score").isNotNull()).groupBy(F.col("id").cast("string").alias("post_id")).agg(newest)


def refresh_scores(lake: Lake, items: DataFrame, start: str, end: str) -> DataFrame:
    """Write the latest scores into the posts table, then both score rankings of every day of [start, end].

    Only day partitions in which a score changes are rewritten. Returns the rankings tagged by ``table_name``,
    with each post's ``old_score``. A post stored in several partitions ranks once for each, the earlier first.
    """
    scores = latest_scores(items)
    is_forum = F.col("post_type").isin(*HN_POST_TYPES)
    posts = lake.read_posts()
    joined = posts.where(is_forum).join(scores, "post_id", "left")
    forum = joined.withColumn("old_score", F.col("score")).withColumn("score", F.coalesce("latest", "score")).drop("latest")
    # Fixed in the shared folder before the partitions it was read from are replaced.
    forum = checkpointed(forum)
    changed = forum.where(~F.col("score").eqNullSafe(F.col("old_score"))).select(*DATE_PARTS).distinct()
    rest = posts.where(~is_forum).unionByName(forum.drop("old_score"))
    # One row per day in ``changed``.
    rewritten = checkpointed(rest.join(F.broadcast(changed), DATE_PARTS, "left_semi").select(*STORED_POST.fieldNames()))
    overwrite_partitions(rewritten, lake.posts, DATE_PARTS)

    selected = select_span_hn_posts(forum, start, end, keep=("old_score",))
    rankings = None
    for name, post_type in RANKED_TYPES.items():
        ranked = checkpointed(top_posts_by_score(selected, post_type, ties=DATE_PARTS, keep=("old_score",)))
        write_gold_span(lake, name, ranked, day_range(start, end))
        tagged = ranked.select(
            F.lit(name).alias("table_name"), "date", "rank_position", "post_id", "content_text", "old_score", "score", "dq_score"
        )
        rankings = tagged if rankings is None else rankings.unionByName(tagged)
    return rankings
