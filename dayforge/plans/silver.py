"""Silver: normalise landed days into staged posts, refresh users, merge a day's posts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dayforge.functions.time import day_parts
from dayforge.operators.common import checkpointed, run_together
from dayforge.operators.merge import (
    distinct_authors,
    enrich_profiles,
    merge_by_precedence,
    merge_once,
    merge_users_replace,
    posts_of_day,
    unseen_authors,
)
from dayforge.operators.normalize import (
    best_user_row,
    extract_x_users,
    first_post_per_id,
    normalize_hn_posts,
    normalize_hn_users,
    normalize_x_posts,
    x_users_from_best,
)
from dayforge.plans.bronze import read_arrived_day
from dayforge.plans.lake import Lake
from dayforge.schemas import PLATFORM_HN, PLATFORM_X, POST, POST_COLUMNS, SOURCE_HN, SOURCE_X, USER
from dayforge.sources.files import (
    PARQUET_CODEC,
    append_partitions,
    overwrite_partitions,
    partition_path,
    path_exists,
    remove_path,
    replace_partition,
    write_counted,
)


@dataclass
class Normalized:
    source: str
    date: str
    posts: int
    new_users: int
    users: int


def _day_filter(day: str):
    year, month, dd = day_parts(day)
    return (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == dd)


def _parts(day: str) -> dict:
    year, month, dd = day_parts(day)
    return {"year": year, "month": month, "day": dd}


def staged_posts(lake: Lake, source: str, day: str) -> DataFrame | None:
    """A source's staged posts for the day, or None when that source staged nothing."""
    path = partition_path(lake.staged(source), _parts(day))
    if not path_exists(lake.spark, path):
        return None
    return lake.spark.read.schema(POST).parquet(path)


def _stage(lake: Lake, source: str, day: str, posts: DataFrame) -> int:
    lake.mark_created(partition_path(lake.staged(source), _parts(day)))
    return replace_partition(lake.spark, posts.select(*POST_COLUMNS), lake.staged(source), _parts(day))


def _rewrite_platform(lake: Lake, platform: str, users: DataFrame) -> int:
    """Replace one platform partition of the users table. The new rows are checkpointed
    first, because they are computed from the partition being replaced."""
    fixed = checkpointed(users.select(*USER.fieldNames()))
    return write_counted(fixed, lambda d: overwrite_partitions(d, lake.users, ["platform"]))


def normalize_hn_day(lake: Lake, profiles: DataFrame, day: str) -> Normalized:
    """Stage the day's forum posts (first row per post_id by seq) and add the day's
    unseen authors that have a profile to the HackerNews users; X users are untouched.

    The HackerNews partition becomes its stored rows plus the new users. Stored rows never
    change, so the new users are appended instead of rewriting the partition: the work is
    proportional to the day's new users, not to all users. A rerun finds them stored and
    appends nothing.
    """
    landed = read_arrived_day(lake, SOURCE_HN, day)
    posts = first_post_per_id(normalize_hn_posts(landed))
    n_posts = _stage(lake, SOURCE_HN, day, posts)
    authors = checkpointed(distinct_authors(landed))
    if authors.isEmpty():
        return Normalized(SOURCE_HN, day, n_posts, 0, _count_forum_users(lake))
    # Stored users are counted while they are searched for the day's authors.
    seen = Observation()
    stored = lake.read_users().observe(seen, F.count_if(F.col("platform") == PLATFORM_HN).alias("users"))
    new = enrich_profiles(unseen_authors(authors, stored), normalize_hn_users(profiles))
    new = checkpointed(new.select(*USER.fieldNames()))
    n_new = write_counted(new, lambda d: append_partitions(d, lake.users, ["platform"]))
    try:
        n_users = int(seen.get["users"]) + n_new
    except Py4JJavaError:
        # Adaptive execution drops the observed side of a join, with its count, once a side turns out to be empty.
        n_users = _count_forum_users(lake)
    return Normalized(SOURCE_HN, day, n_posts, n_new, n_users)


def _count_forum_users(lake: Lake) -> int:
    return lake.read_users().where(F.col("platform") == PLATFORM_HN).count()


def normalize_x_day(lake: Lake, day: str) -> Normalized:
    """Stage the export's posts (first row per post_id by seq; bad dates dropped) and
    replace X users by today's best row per name."""
    landed = read_arrived_day(lake, SOURCE_X, day)
    posts = first_post_per_id(normalize_x_posts(landed))
    n_posts = _stage(lake, SOURCE_X, day, posts)
    n_users = refresh_x_users(lake, x_users_from_best(best_user_row(extract_x_users(landed))))
    return Normalized(SOURCE_X, day, n_posts, 0, n_users)


def refresh_x_users(lake: Lake, today: DataFrame) -> int:
    """Replace X users by today's row of the same name; returns how many X users there are."""
    stored = lake.read_users().where(F.col("platform") == PLATFORM_X)
    return _rewrite_platform(lake, PLATFORM_X, merge_users_replace(stored, today))


def snapshot_stored_day(lake: Lake, day: str) -> str:
    """Copy partition D of the posts table to the merge snapshot, unless a complete
    snapshot is already there (left by a merge that stopped)."""
    snapshot = partition_path(lake.merge_snapshot(), _parts(day))
    if not path_exists(lake.spark, snapshot + "/_SUCCESS"):
        current = lake.read_posts(_day_filter(day)).select(*POST_COLUMNS)
        current.write.mode("overwrite").parquet(snapshot)
    lake.mark_created(snapshot)
    return snapshot


def merge_day_posts(lake: Lake, day: str, sources: dict[str, DataFrame] | None = None) -> int | None:
    """Merge the day's stored posts with both staged sources; stored rows win, then
    microblog, then forum. Returns the merged row count, or None when no source exists.

    Restartable: the stored partition is first copied to a snapshot (once), and the merge
    reads the snapshot, so a stop after partition D was partly rewritten loses nothing.
    The partition is replaced as one unit, then the snapshot and the staged posts are
    removed, snapshot first, so a rerun at any point ends with the same table.

    ``sources`` gives each source's posts of the day where they were not staged.
    """
    spark = lake.spark
    parts = _parts(day)
    snapshot = snapshot_stored_day(lake, day)
    stored = spark.read.schema(POST).parquet(snapshot)
    given = sources or {source: staged_posts(lake, source, day) for source in (SOURCE_X, SOURCE_HN)}
    merged = merge_by_precedence([stored if not stored.isEmpty() else None, given[SOURCE_X], given[SOURCE_HN]], ["post_id"])
    if merged is None:
        rows = None
    else:
        merged = merged.select(*POST_COLUMNS)
        rows = replace_partition(spark, merged, lake.posts, parts)
    remove_path(spark, snapshot)
    for source in (SOURCE_X, SOURCE_HN):
        folder = partition_path(lake.staged(source), parts)
        if folder in lake.created:
            remove_path(spark, folder)
    return rows


def ordered_posts(merged: DataFrame) -> DataFrame:
    """Lay posts of one day and of one type together, so that readers can skip the others."""
    return merged.sortWithinPartitions("date", "post_type", "created_at")


def write_merged(merged: DataFrame, path: str) -> DataFrame:
    """Write posts merged for many days, each once, and read them back."""
    ordered_posts(merged).write.mode("overwrite").option("compression", PARQUET_CODEC).parquet(path)
    return merged.sparkSession.read.schema(merged.schema).parquet(path)


def replace_day_posts(lake: Lake, merged: DataFrame, day: str) -> int:
    """Replace partition D of the posts table by the day's posts from those merged for many days."""
    return replace_partition(lake.spark, posts_of_day(merged, day).select(*POST_COLUMNS), lake.posts, _parts(day))


def merge_posts_of_days(lake: Lake, stored: DataFrame, every_day: DataFrame, dated: DataFrame, days: list[str]) -> None:
    """Merge the posts of many days and replace their partitions.

    Posts are shuffled and merged once. A post of every day is copied only while each day's partition is
    written from the merged posts, which takes neither a shuffle nor a sort.
    """
    folder = lake.mark_created(lake.path("silver", "staging", f"merged-{uuid.uuid4().hex[:12]}"))
    merged = write_merged(merge_once(stored, every_day, dated, days), folder)
    written = run_together({day: lambda day=day: replace_day_posts(lake, merged, day) for day in days})
    remove_path(lake.spark, folder)
    for outcome in written.values():
        if isinstance(outcome, Exception):
            raise outcome


def read_day_posts(lake: Lake, day: str) -> DataFrame:
    """Partition D of the stored posts table."""
    return lake.read_posts(_day_filter(day))
