"""Erasing an account: its posts, its user and its raw rows go, and every report it counted in is corrected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayforge.functions.time import day_range
from dayforge.operators.common import checkpointed
from dayforge.plans.bronze import HN_CHUNK_READ, HN_DAILY, X_CHUNK_READ, X_DAILY
from dayforge.plans.daily import backfill_gold
from dayforge.plans.lake import ERASED, Lake, read_gold
from dayforge.schemas import (
    DATE_PARTS,
    GOLD_TABLES,
    HN_POST_TYPES,
    PLATFORM_HN,
    PLATFORM_X,
    SOURCE_HN,
    SOURCE_X,
    STORED_POST,
    USER,
    X_POST_TYPES,
)
from dayforge.sources.files import empty_partition, has_partitions, overwrite_partitions
from dayforge.streaming.chunks import BATCH_ROW


@dataclass(frozen=True)
class NamedRows:
    """A partitioned table whose rows name an account in ``column``."""

    path: str
    column: str
    schema: T.StructType
    parts: tuple[str, ...] = tuple(DATE_PARTS)
    form: str = "json"


def _with_parts(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(name, T.StringType()) for name in DATE_PARTS)])


def raw_tables(lake: Lake, platform: str) -> list[NamedRows]:
    """Where the lake keeps a platform's rows as they were fetched, in chunks, compacted days and staged posts."""
    if platform == PLATFORM_X:
        return [
            NamedRows(lake.landed(SOURCE_X), "user_name", _with_parts(X_DAILY)),
            NamedRows(lake.chunks(SOURCE_X), "user_name", X_CHUNK_READ),
            NamedRows(lake.staged(SOURCE_X), "author_username", STORED_POST, form="parquet"),
        ]
    return [
        NamedRows(lake.landed(SOURCE_HN), "by", _with_parts(HN_DAILY)),
        NamedRows(lake.chunks(SOURCE_HN), "by", HN_CHUNK_READ),
        NamedRows(lake.chunks(SOURCE_HN), "by", BATCH_ROW, ("date", "batch")),
        NamedRows(lake.staged(SOURCE_HN), "author_username", STORED_POST, form="parquet"),
        NamedRows(lake.profiles, "username", T.StructType.fromDDL("username string, karma long, created long, about string, fetched_at timestamp, date string"), ("date",), "parquet"),
    ]


def _is(condition: Column) -> Column:
    """A condition that is false where it would be null."""
    return F.coalesce(condition, F.lit(False))


def erase_rows(lake: Lake, table: NamedRows, erased: Column) -> None:
    """Rewrite the partitions that hold ``erased`` rows without them; all other partitions stay as they are."""
    spark = lake.spark
    if not has_partitions(spark, table.path, table.parts[0]):
        return
    rows = spark.read.schema(table.schema).format(table.form).load(table.path)
    # One row per partition.
    touched = [tuple(row) for row in rows.where(_is(erased)).select(*table.parts).distinct().collect()]
    if not touched:
        return
    key = F.concat_ws("/", *table.parts)
    left = checkpointed(rows.where(key.isin(["/".join(map(str, values)) for values in touched]) & ~_is(erased)))
    overwrite_partitions(left, table.path, table.parts, table.form)
    kept = {tuple(row) for row in left.select(*table.parts).distinct().collect()}
    for values in touched:
        if values not in kept:
            empty_partition(spark, table.schema, table.path, dict(zip(table.parts, values)), table.form)


def correct_serving(lake: Lake, days: list[str]) -> None:
    """Make the serving tables hold exactly the reports of ``days``; rows of other days stay."""
    in_span = _is(F.col("date").isin(days))
    for name, spec in GOLD_TABLES.items():
        served, reports = lake.read_serving(name), read_gold(lake, name)
        if served is not None and reports is not None:
            lake.write_serving(name, served.select(*spec.columns).where(~in_span).unionByName(reports.where(in_span)))


def erase_account(lake: Lake, platform: str, username: str, first: str, last: str) -> None:
    """Erase an account and redo the reports of every day from ``first`` to ``last`` without it.

    Names match exactly. The same name on the other platform stays, and so do posts that only mention it.
    The account is first put on a list that all later landings leave out, then its raw rows go. Posts and the
    user go last, after the reports: a stopped erasure still finds them when it runs again, and does the
    rest. Without any of them stored, no report changes.

    The posts and users tables must lie in the lake, as tables stored elsewhere are never written. The version
    of a serving table that is replaced here stays for its readers until later exports remove it. Inputs prepared
    by a catch-up are not searched, so let a catch-up end first.
    """
    if lake.stored_posts is not None or lake.stored_users is not None:
        raise ValueError("accounts can only be erased from tables that lie in the lake")
    spark = lake.spark
    spark.createDataFrame([(username, platform)], ERASED).write.mode("append").parquet(lake.erased)
    for table in raw_tables(lake, platform):
        erase_rows(lake, table, F.col(table.column) == username)

    types = HN_POST_TYPES if platform == PLATFORM_HN else X_POST_TYPES
    own_post = _is((F.col("author_username") == username) & F.col("post_type").isin(*types))
    own_user = _is((F.col("platform") == platform) & (F.col("username") == username))
    posts, users = lake.read_posts(), lake.read_users()
    if posts.where(own_post).isEmpty() and users.where(own_user).isEmpty():
        return
    backfill_gold(lake, first, last, posts.where(~own_post), users.where(~own_user))
    correct_serving(lake, day_range(first, last))
    erase_rows(lake, NamedRows(lake.posts, "author_username", STORED_POST, form="parquet"), own_post)
    erase_rows(lake, NamedRows(lake.users, "username", USER, ("platform",), "parquet"), own_user)


def most_active_author(posts: DataFrame) -> str | None:
    """The author with the most forum posts; ties go to the smaller name."""
    forum = posts.where(F.col("post_type").isin(*HN_POST_TYPES) & F.col("author_username").isNotNull())
    top = forum.groupBy("author_username").count().orderBy(F.desc("count"), "author_username").first()
    return top and top["author_username"]
