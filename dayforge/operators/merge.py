"""Keyed merges: precedence unions, author lookups, user merges and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayforge.operators.common import BROADCAST_ROWS, checkpointed, first_per_key
from dayforge.schemas import PLATFORM_HN, PLATFORM_X, SOURCE_HN, SOURCE_X


def union_sources(hn_posts: DataFrame, x_posts: DataFrame) -> DataFrame:
    """Both sources' staged posts in one table, tagged with their source, columns matched by name."""
    return hn_posts.withColumn("source", F.lit(SOURCE_HN)).unionByName(
        x_posts.withColumn("source", F.lit(SOURCE_X)), allowMissingColumns=True
    )


def merge_by_precedence(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the sources by name and keep, per key, the row of the earliest source in the list.

    Sources may be None (missing) and are then skipped; with none the result is None.
    """
    present = [(rank, df) for rank, df in enumerate(sources) if df is not None]
    if not present:
        return None
    columns = present[0][1].columns
    tagged = None
    for rank, df in present:
        df = df.select(*columns).withColumn("_priority", F.lit(rank))
        tagged = df if tagged is None else tagged.unionByName(df)
    return first_per_key(tagged, list(keys), ["_priority"]).drop("_priority")


def merge_once(stored: DataFrame, every_day: DataFrame, dated: DataFrame, days: Sequence[str]) -> DataFrame:
    """Merge the posts of many days at once, each day by precedence: ``stored``, then ``every_day``, then ``dated``.

    ``stored`` and ``dated`` have a ``date`` and at most one row per ``date`` and ``post_id``; posts of
    ``every_day`` belong to all ``days``; where they have a ``seq``, the smallest one of a ``post_id`` counts. The
    days that already hold a post are gathered per ``post_id``. A post of one day has this ``date``. A post of
    every day stays one row, without a ``date``, and lists in ``free`` the days that don't hold it yet;
    ``posts_of_day`` takes a day's posts from both.
    """
    columns = [c for c in every_day.columns if c not in ("post_id", "seq")]
    post = F.struct(*columns)
    none = F.lit(None)
    seq = F.col("seq") if "seq" in every_day.columns else F.lit(0)
    day_post = F.struct("date", post.alias("post"))
    rows = (
        stored.select("post_id", day_post.alias("own"), none.alias("all"), none.alias("seq"), none.alias("late"))
        .unionByName(every_day.select("post_id", none.alias("own"), post.alias("all"), seq.alias("seq"), none.alias("late")))
        .unionByName(dated.select("post_id", none.alias("own"), none.alias("all"), none.alias("seq"), day_post.alias("late")))
    )
    # At most one entry per day in each list.
    per_post = rows.groupBy("post_id").agg(
        F.collect_set("own").alias("own"), F.min_by("all", "seq").alias("all"), F.collect_list("late").alias("late")
    )
    held = F.transform("own", lambda p: p["date"])
    free = F.array_except(F.array(*[F.lit(d) for d in days]), held)
    no_days = F.lit(None).cast("array<string>")
    single = lambda p: F.struct(p["date"].alias("date"), no_days.alias("free"), p["post"].alias("post"))
    shared = F.array(F.struct(F.lit(None).cast("string").alias("date"), free.alias("free"), F.col("all").alias("post")))
    rest = F.transform(F.filter("late", lambda p: ~F.array_contains(held, p["date"])), single)
    merged = F.concat(F.transform("own", single), F.when(F.col("all").isNotNull(), shared).otherwise(rest))
    return per_post.select("post_id", F.explode(merged).alias("day")).select("day.date", "day.free", "post_id", "day.post.*")


def posts_of_day(merged: DataFrame, day: str) -> DataFrame:
    """The posts of one day from those merged by ``merge_once``. Files sorted by ``date`` are read only where they hold some."""
    near = merged.where((F.col("date") == day) | F.col("date").isNull())
    return near.where(F.col("date").isNotNull() | F.array_contains("free", day)).drop("date", "free")


def merge_days(stored: DataFrame, every_day: DataFrame, dated: DataFrame, days: Sequence[str]) -> DataFrame:
    """The posts of every day, merged by ``merge_once``, with a row for each ``date`` that a post belongs to."""
    merged = merge_once(stored, every_day, dated, days)
    dates = F.when(F.col("date").isNull(), F.col("free")).otherwise(F.array("date"))
    return merged.withColumn("date", F.explode(dates)).drop("free")


def distinct_authors(landed: DataFrame) -> DataFrame:
    """Distinct non-null authors (exact text) of landed forum rows."""
    return landed.where(F.col("by").isNotNull()).select(F.col("by").alias("username")).distinct()


def unseen_authors(authors: DataFrame, users: DataFrame) -> DataFrame:
    """Authors with no stored HackerNews user (a same-named X user does not count).

    A day's authors are few next to all stored users. They are counted, and unless they are too many they
    go to the stored users, of which only those with such a name are kept; stored users are not shuffled.
    """
    stored = users.where(F.col("platform") == PLATFORM_HN).select("username")
    authors = checkpointed(authors)
    if authors.count() > BROADCAST_ROWS:
        return authors.join(stored, "username", "left_anti")
    # At most as many names as there are authors.
    known = checkpointed(stored.join(F.broadcast(authors.select("username")), "username", "left_semi").distinct())
    return authors.join(F.broadcast(known), "username", "left_anti")


def enrich_profiles(unseen: DataFrame, hn_users: DataFrame) -> DataFrame:
    """New HackerNews users for the unseen authors that have a profile; names without one are skipped."""
    return hn_users.join(unseen.select("username"), "username", "left_semi").select(*hn_users.columns)


def merge_users_insert_only(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored users unchanged, plus new users whose name is not stored yet."""
    fresh = new.join(stored.select("username"), "username", "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def merge_users_replace(stored: DataFrame, today: DataFrame) -> DataFrame:
    """Today's row replaces a stored row of the same name whole; stored users not seen today stay."""
    kept = stored.join(today.select("username"), "username", "left_anti").select(*stored.columns)
    return kept.unionByName(today.select(*stored.columns))


def refresh_users(stored: DataFrame, new_hn: DataFrame, x_today: DataFrame) -> DataFrame:
    """The users table after both normalisers: forum users insert-only, X users replaced."""
    hn = merge_users_insert_only(stored.where(F.col("platform") == PLATFORM_HN), new_hn)
    x = merge_users_replace(stored.where(F.col("platform") == PLATFORM_X), x_today)
    return hn.unionByName(x)


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """Fail the job when two rows share a key, inside the plan (no extra pass).

    The check is folded into the first key column, so every later use of the key
    evaluates it and the optimizer cannot prune it away.
    """
    per_key = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(per_key)
    message = F.concat(F.lit(f"duplicate {what} key: "), F.to_json(F.struct(*keys)))
    first = keys[0]
    return source.withColumn(first, F.when(n > 1, F.raise_error(message)).otherwise(F.col(first)))


def upsert_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows win on the key; target rows with no source row stay. Duplicate source keys fail."""
    checked = reject_duplicate_keys(source, keys)
    kept = target.join(checked.select(*keys), list(keys), "left_anti")
    return kept.unionByName(checked.select(*target.columns))


def export_changes(target: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Source rows an upsert would insert (key absent) or change (some value differs)."""
    old = target.select(*keys, *[F.col(v).alias(f"old_{v}") for v in values], F.lit(True).alias("_in_target"))
    joined = source.select(*keys, *[F.col(v).alias(f"new_{v}") for v in values]).join(old, list(keys), "left")
    changed = None
    for v in values:
        diff = ~F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
        changed = diff if changed is None else (changed | diff)
    action = F.when(F.col("_in_target").isNull(), F.lit("insert")).when(changed, F.lit("update"))
    out = joined.withColumn("action", action).where(F.col("action").isNotNull())
    return out.select(*keys, "action", *[c for v in values for c in (f"old_{v}", f"new_{v}")])
