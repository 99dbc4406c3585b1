"""Reporting tables: daily counts, user metrics and rankings, each with its quality score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayforge.functions.quality import dq_score_from_counts, non_null_cells
from dayforge.functions.time import day_range, next_day
from dayforge.operators.standings import metric_from_totals, user_totals
from dayforge.schemas import (
    DATE_PARTS,
    HN_POST_TYPES,
    PLATFORM_HN,
    PLATFORM_X,
    POST_COLUMNS,
    RANKING_SIZE,
)

# Columns each score covers: the day's forum posts as loaded (six post columns, the
# three partition columns and the derived date).
CONTENT_SCORE_COLUMNS = [*POST_COLUMNS, *DATE_PARTS, "date_only"]
POSTS_PARTITION_SCORE_COLUMNS = [*POST_COLUMNS, *DATE_PARTS]


def select_day_hn_posts(posts: DataFrame, day: str) -> DataFrame:
    """Stored forum posts created on ``day``, from every partition, with ``date_only``."""
    return select_span_hn_posts(posts, day, day)


def select_span_hn_posts(posts: DataFrame, start: str, end: str, keep: tuple = ()) -> DataFrame:
    """Stored forum posts created on any day of [start, end], with ``date_only`` and any ``keep`` columns.

    The text range on ``created_at`` is pushed into the file scan; the exact day test
    follows it. No deduplication: a post stored in two partitions counts twice.
    """
    date_only = F.substring("created_at", 1, 10)
    days = day_range(start, end)
    return (
        posts.where(
            (F.col("created_at") >= start)
            & (F.col("created_at") < next_day(end))
            & F.col("post_type").isin(*HN_POST_TYPES)
        )
        .where(date_only.isin(*days))
        .select(*POST_COLUMNS, *DATE_PARTS, date_only.alias("date_only"), *keep)
    )


def content_counts(selected: DataFrame) -> DataFrame:
    """Posts per (day, post_type), each row scored over all of that day's posts.

    One aggregation per (day, type) carries both the count and the day's non-null cells;
    the day totals then come from a window over that tiny result, not a second scan.
    """
    per_type = selected.groupBy("date_only", "post_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(non_null_cells(CONTENT_SCORE_COLUMNS)).alias("_cells"),
    )
    day = Window.partitionBy("date_only")
    score = dq_score_from_counts(F.sum("_cells").over(day), len(CONTENT_SCORE_COLUMNS), F.sum("count").over(day))
    return per_type.select(
        F.col("date_only").alias("date"), "post_type", F.col("count").cast("long").alias("count"), score.alias("dq_score")
    )


def daily_content_counts(posts: DataFrame, day: str) -> DataFrame:
    return content_counts(select_day_hn_posts(posts, day))


def backfill_content_counts(posts: DataFrame, start: str, end: str) -> DataFrame:
    return content_counts(select_span_hn_posts(posts, start, end))


def partition_dq_scores(posts: DataFrame) -> DataFrame:
    """Rows and quality score of every (year, month, day) partition of the posts table."""
    agg = posts.groupBy(*DATE_PARTS).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(non_null_cells(POSTS_PARTITION_SCORE_COLUMNS)).alias("_cells")
    )
    return agg.select(
        *DATE_PARTS,
        F.col("rows").cast("long").alias("rows"),
        dq_score_from_counts(F.col("_cells"), len(POSTS_PARTITION_SCORE_COLUMNS), F.col("rows")).alias("dq_score"),
    )


def daily_users_metric(users: DataFrame, day: str) -> DataFrame:
    """Per platform: every stored user, the accounts created on ``day``, and one score over all users."""
    return daily_users_metric_range(users, day, day)


def daily_users_metric_range(users: DataFrame, start: str, end: str) -> DataFrame:
    """``daily_users_metric`` for every day of [start, end], from one pass over the users."""
    return metric_from_totals(user_totals(users), start, end)


def _score_over(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> Column:
    window = Window.partitionBy(*group)
    cells = F.sum(non_null_cells(columns)).over(window)
    rows = F.count(F.lit(1)).over(window)
    return dq_score_from_counts(cells, len(columns), rows)


def top_rows(df: DataFrame, order: Sequence[Column], n: int = RANKING_SIZE) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank_position`` 1..n (no ties).

    ``orderBy().limit()`` plans as a per-partition top-n merge; numbering runs on the
    ``n`` survivors only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank_position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_x_users_by_followers(users: DataFrame, day: str, n: int = RANKING_SIZE) -> DataFrame:
    """The ``n`` stored X users with most followers (ties by username), scored and dated."""
    candidates = users.where((F.col("platform") == PLATFORM_X) & F.col("followers_count").isNotNull()).select(
        "username", "followers_count"
    )
    top = top_rows(candidates, [F.desc("followers_count"), F.asc("username")], n)
    scored = top.withColumn("dq_score", _score_over(top, ["username", "followers_count", "rank_position"]))
    return scored.select("username", "followers_count", "rank_position", "dq_score", F.lit(day).alias("date"))


def top_hn_users_by_karma(users: DataFrame, day: str, n: int = RANKING_SIZE) -> DataFrame:
    """The ``n`` highest- and ``n`` lowest-karma forum users, numbered separately, scored together."""
    candidates = users.where((F.col("platform") == PLATFORM_HN) & F.col("karma_score").isNotNull()).select(
        "username", "karma_score"
    )
    high = top_rows(candidates, [F.desc("karma_score"), F.asc("username")], n).withColumn("rank_type", F.lit("highest"))
    low = top_rows(candidates, [F.asc("karma_score"), F.asc("username")], n).withColumn("rank_type", F.lit("lowest"))
    both = high.unionByName(low)
    scored = both.withColumn("dq_score", _score_over(both, ["username", "karma_score", "rank_type", "rank_position"]))
    return scored.select(
        "username", "karma_score", "rank_type", "rank_position", "dq_score", F.lit(day).alias("date")
    )


POST_RANK_COLUMNS = ["post_id", "content_text", "score", "rank_position"]


def top_posts_by_score(
    selected: DataFrame, post_type: str, n: int = RANKING_SIZE, ties: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Per day, the ``n`` highest-scored posts of one type (ties by post_id, then ``ties``), each day scored.

    Works for one day or a span: the per-day limit plans as a window group limit that
    trims every day to ``n`` rows before and after the shuffle, so a busy day never
    reaches one task whole.
    """
    candidates = selected.where((F.col("post_type") == post_type) & F.col("score").isNotNull()).select(
        F.col("date_only").alias("date"), "post_id", "content_text", "score", *ties, *keep
    )
    by_day = Window.partitionBy("date").orderBy(F.desc("score"), F.asc("post_id"), *ties)
    ranked = candidates.withColumn("rank_position", F.row_number().over(by_day).cast("int")).where(
        F.col("rank_position") <= n
    )
    scored = ranked.withColumn("dq_score", _score_over(ranked, POST_RANK_COLUMNS, ["date"]))
    return scored.select("post_id", "content_text", "score", "rank_position", "dq_score", "date", *keep)


def top_hn_posts_by_score(posts: DataFrame, day: str, n: int = RANKING_SIZE) -> DataFrame:
    return top_posts_by_score(select_day_hn_posts(posts, day), "story", n)


def top_hn_jobs_by_score(posts: DataFrame, day: str, n: int = RANKING_SIZE) -> DataFrame:
    return top_posts_by_score(select_day_hn_posts(posts, day), "job", n)
