"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables (one Parquet
dataset per table name) and returns a DataFrame. Jobs that write run against a fresh
lake under the session's shared folder, over the stored tables of the folder.
Day jobs default to the example run day below; span jobs cover the example month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayforge.functions import (
    classify_hn_type as classify_hn_type_col,
    classify_retweet as classify_retweet_col,
    clean_html as clean_html_col,
    content_hash_id as content_hash_id_col,
    epoch_to_date,
    epoch_to_iso as epoch_to_iso_col,
    parse_count as parse_count_col,
    parse_datetime as parse_datetime_col,
    parse_flag as parse_flag_col,
    pick_content_text as pick_content_text_col,
    surrogate_user_id as surrogate_user_id_col,
)
from dayforge.functions.time import day_parts, day_range
from dayforge.operators import audit, discussions, history, ingest, merge, metrics, normalize, trends, validate
from dayforge.operators.common import current_manifests
from dayforge.plans import bronze, silver
from dayforge.plans.catch_up import catch_up
from dayforge.plans.daily import DayInputs, backfill_gold, land_hn_from_manifests, run_day, write_gold_span
from dayforge.plans.erasure import erase_account as erase_account_plan
from dayforge.plans.erasure import most_active_author
from dayforge.plans.export import export_gold as export_gold_plan
from dayforge.plans.export import lake_serving_sink
from dayforge.plans.gold import run_gold_day
from dayforge.plans.lake import Lake, read_gold, seed_lake
from dayforge.plans.rescore import refresh_scores as refresh_scores_plan
from dayforge.schemas import (
    DATE_PARTS,
    GOLD_TABLES,
    LANDED_HN_ITEM,
    PLATFORM_HN,
    PLATFORM_X,
    POST_COLUMNS,
    SOURCE_HN,
    SOURCE_X,
    STORED_POST,
    X_RAW_COLUMNS,
)
from dayforge.session import apply_defaults, new_work_dir
from dayforge.sources.files import append_partitions as append_partitions_sink
from dayforge.sources.files import overwrite_partitions, read_json_records
from dayforge.sources.files import read_dataset as read_dataset_source
from dayforge.sources.tables import Tables
from dayforge.streaming import chunks

RUN_DATE = "2024-01-15"
SPAN_START = "2024-01-01"
SPAN_END = "2024-01-31"
CATCH_UP_START = "2024-01-19"
SOURCE_KEY = "raw/twitter/export.csv"


def _tables(spark: SparkSession, folder: str) -> Tables:
    apply_defaults(spark)
    return Tables(spark, folder)


def _lake(spark: SparkSession, label: str, stored: Tables | None = None) -> Lake:
    """A fresh lake, over the stored posts and users of a folder if given."""
    lake = Lake(spark, new_work_dir(spark, label))
    if stored is not None:
        lake.stored_posts, lake.stored_users = stored.silver_posts, stored.silver_users
    return lake


def _hn_day_posts(t: Tables, day: str) -> DataFrame:
    landed = ingest.hn_landing(t.hn_items, t.ingest_manifests, day)
    return normalize.first_post_per_id(normalize.normalize_hn_posts(landed))


def _x_posts(t: Tables) -> DataFrame:
    return normalize.first_post_per_id(normalize.normalize_x_posts(t.x_tweets))


def _x_today(t: Tables) -> DataFrame:
    return normalize.x_users_from_best(normalize.best_user_row(normalize.extract_x_users(t.x_tweets)))


def _day_inputs(t: Tables) -> DayInputs:
    return DayInputs(t.hn_items, t.ingest_manifests, t.hn_profiles, t.x_tweets, SOURCE_KEY)


# ---------------------------------------------------------------- bronze


def hn_ingest_day(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land one day of fetched forum items (chunks, receipts, manifest, compaction) and
    return the landed rows with their day parts."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "hn-ingest")
    landing = land_hn_from_manifests(lake, t.hn_items, t.ingest_manifests, run_date)
    rows = bronze.read_landed_rows(lake, landing)
    return ingest.with_literal_day_parts(rows.select(*LANDED_HN_ITEM.fieldNames()), run_date)


def x_ingest_day(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land the whole microblog export for a run day in chunks of 1,000 records."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "x-ingest")
    landing = bronze.land_x_day(lake, t.x_tweets, run_date, SOURCE_KEY)
    rows = bronze.read_landed_rows(lake, landing)
    return ingest.with_literal_day_parts(rows.select("seq", "chunk_index", *X_RAW_COLUMNS), run_date)


def read_json_day(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land a forum day, then read its landed JSON back with the explicit schema."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "json-day")
    landing = land_hn_from_manifests(lake, t.hn_items, t.ingest_manifests, run_date)
    if landing.compacted:
        return bronze.read_landed_day(lake, SOURCE_HN, run_date).select(*LANDED_HN_ITEM.fieldNames())
    return read_json_records(spark, bronze._day_folder(lake.chunks(SOURCE_HN), run_date), LANDED_HN_ITEM)


def compact_day_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every ready forum landing's kept rows as one dataset per day, numbered in (chunk, seq) order."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "compact")
    ready = ingest.chunk_completeness(t.ingest_manifests, t.chunk_receipts).where(
        F.col("ready") & (F.col("source") == SOURCE_HN)
    )
    landed = ingest.hn_landing(t.hn_items, t.ingest_manifests).join(ready.select("manifest_id"), "manifest_id", "left_semi")
    bronze.write_landed_days(lake, SOURCE_HN, landed, group=["manifest_id"])
    return chunks.read_compacted_days(lake).select("manifest_id", "date", "position", *LANDED_HN_ITEM.fieldNames())


def day_id_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.day_id_bounds(_tables(spark, tables_dir).hn_items)


def assign_id_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.assign_id_chunks(_tables(spark, tables_dir).ingest_manifests)


def assign_row_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.assign_row_chunks(_tables(spark, tables_dir).x_tweets)


def ingest_manifest(
    spark: SparkSession, tables_dir: str, source_key: str = SOURCE_KEY, run_time: datetime | None = None
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ingest.ingest_manifest(t.hn_items, t.x_tweets, SPAN_START, SPAN_END, source_key, run_time=run_time)


def chunk_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ingest.chunk_completeness(t.ingest_manifests, t.chunk_receipts)


def missing_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ingest.missing_chunks(t.ingest_manifests, t.chunk_receipts)


def filter_day_items(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    items = _tables(spark, tables_dir).hn_items
    return ingest.filter_day_items(items, run_date).select("seq", "id", "manifest_id", "time", "type")


def validate_hn_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine report of every landing beside its day; return all of them."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "quarantine-hn")
    day = current_manifests(t.ingest_manifests).select("manifest_id", "date")
    flagged = validate.validate_hn_items(t.hn_items, t.ingest_manifests).join(day, "manifest_id", "left")
    return _written_quarantine(lake, SOURCE_HN, ingest.with_day_parts(flagged).drop("date")).select("seq", "id", "manifest_id", "reason")


def validate_x_tweets(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Write the quarantine report of the export beside its run day, and return it."""
    flagged = validate.validate_x_tweets(_tables(spark, tables_dir).x_tweets)
    lake = _lake(spark, "quarantine-x")
    return _written_quarantine(lake, SOURCE_X, ingest.with_literal_day_parts(flagged, run_date)).select(*flagged.columns)


def _written_quarantine(lake: Lake, source: str, flagged: DataFrame) -> DataFrame:
    overwrite_partitions(flagged, lake.quarantine(source), DATE_PARTS)
    return lake.spark.read.schema(flagged.schema).parquet(lake.quarantine(source))


# ---------------------------------------------------------------- silver, row level


def normalize_hn_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_hn_posts(_tables(spark, tables_dir).hn_items)


def normalize_hn_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_hn_users(_tables(spark, tables_dir).hn_profiles)


def normalize_x_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_x_posts(_tables(spark, tables_dir).x_tweets)


def extract_x_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.extract_x_users(_tables(spark, tables_dir).x_tweets)


def best_user_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.best_user_row(normalize.extract_x_users(_tables(spark, tables_dir).x_tweets))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.dedup_keep_first(_tables(spark, tables_dir).hn_items)


def distinct_authors(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    t = _tables(spark, tables_dir)
    return merge.distinct_authors(ingest.hn_landing(t.hn_items, t.ingest_manifests, run_date))


def unseen_authors(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    t = _tables(spark, tables_dir)
    authors = merge.distinct_authors(ingest.hn_landing(t.hn_items, t.ingest_manifests, run_date))
    return merge.unseen_authors(authors, t.silver_users)


def enrich_profiles(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    t = _tables(spark, tables_dir)
    authors = merge.distinct_authors(ingest.hn_landing(t.hn_items, t.ingest_manifests, run_date))
    unseen = merge.unseen_authors(authors, t.silver_users)
    return merge.enrich_profiles(unseen, normalize.normalize_hn_users(t.hn_profiles))


def merge_users_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    stored = t.silver_users.where(F.col("platform") == PLATFORM_HN)
    return merge.merge_users_insert_only(stored, normalize.normalize_hn_users(t.hn_profiles))


def merge_users_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    stored = t.silver_users.where(F.col("platform") == PLATFORM_X)
    return merge.merge_users_replace(stored, _x_today(t))


def refresh_users(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Add the day's new forum users and replace microblog users in the users table; return the table."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "users", t)
    append_partitions_sink(enrich_profiles(spark, tables_dir, run_date), lake.users, ["platform"])
    silver.refresh_x_users(lake, _x_today(t))
    return lake.read_users()


def union_sources(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    t = _tables(spark, tables_dir)
    both = merge.union_sources(_hn_day_posts(t, run_date), _x_posts(t))
    return both.select("source", *POST_COLUMNS)


def surrogate_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _tables(spark, tables_dir).silver_users.select("platform", "username").distinct()
    return users.select("platform", "username", surrogate_user_id_col(F.col("platform"), F.col("username")).alias("user_id"))


# ---------------------------------------------------------------- silver, day jobs that write


def hn_normalize_day(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land and normalise the forum day; stage its posts and add profiled unseen authors."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "hn-normalize", t)
    land_hn_from_manifests(lake, t.hn_items, t.ingest_manifests, run_date)
    silver.normalize_hn_day(lake, t.hn_profiles, run_date)
    return silver.staged_posts(lake, SOURCE_HN, run_date)


def x_normalize_day(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land and normalise the export; stage its posts and replace X users."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "x-normalize", t)
    bronze.land_x_day(lake, t.x_tweets, run_date, SOURCE_KEY)
    silver.normalize_x_day(lake, run_date)
    return silver.staged_posts(lake, SOURCE_X, run_date)


def merge_day_posts(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Land, normalise and merge the day into the posts table; return partition D."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "merge-day", t)
    land_hn_from_manifests(lake, t.hn_items, t.ingest_manifests, run_date)
    bronze.land_x_day(lake, t.x_tweets, run_date, SOURCE_KEY)
    silver.normalize_hn_day(lake, t.hn_profiles, run_date)
    silver.normalize_x_day(lake, run_date)
    silver.merge_day_posts(lake, run_date)
    return silver.read_day_posts(lake, run_date).select(*STORED_POST.fieldNames())


def overwrite_day_partition(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Replace partition D of the posts table by the day's merged posts; return the table."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "overwrite-day", t)
    silver.merge_day_posts(lake, run_date, {SOURCE_X: _x_posts(t), SOURCE_HN: _hn_day_posts(t, run_date)})
    return lake.read_posts().select(*STORED_POST.fieldNames())


def backfill_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the posts of every day of the span and replace its partitions; return those days.

    Each day is merged with precedence stored, then microblog, then forum. The export is landed every day, so
    its posts belong to all days; they are merged once and copied to the days that don't hold them yet.
    """
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "backfill-posts", t)
    days = day_range(SPAN_START, SPAN_END)
    in_span = F.concat_ws("-", *DATE_PARTS).isin(*days)
    stored = t.silver_posts.where(in_span).select(F.concat_ws("-", *DATE_PARTS).alias("date"), *POST_COLUMNS)
    landed = ingest.hn_landing(t.hn_items, t.ingest_manifests).where(F.col("date").isin(*days))
    hn = normalize.first_post_per_id(normalize.normalize_hn_posts(landed, keep=("date",)), ("date", "post_id"))
    silver.merge_posts_of_days(lake, stored, normalize.normalize_x_posts(t.x_tweets), hn.select("date", *POST_COLUMNS), days)
    return lake.read_posts(in_span).select(*STORED_POST.fieldNames())


def read_dataset(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """One day partition of the stored posts by its partition values."""
    year, month, dd = day_parts(run_date)
    where = (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == dd)
    return read_dataset_source(spark, f"{tables_dir.rstrip('/')}/silver_posts.parquet", STORED_POST, where)


# ---------------------------------------------------------------- gold


def select_day_hn_posts(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return metrics.select_day_hn_posts(_tables(spark, tables_dir).silver_posts, run_date)


def dq_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.partition_dq_scores(_tables(spark, tables_dir).silver_posts)


def daily_content_counts(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return metrics.daily_content_counts(_tables(spark, tables_dir).silver_posts, run_date)


def daily_users_metric(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return metrics.daily_users_metric(_tables(spark, tables_dir).silver_users, run_date)


def top_x_users_by_followers(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return metrics.top_x_users_by_followers(_tables(spark, tables_dir).silver_users, run_date)


def top_hn_users_by_karma(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return metrics.top_hn_users_by_karma(_tables(spark, tables_dir).silver_users, run_date)


def top_hn_posts_by_score(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return metrics.top_hn_posts_by_score(_tables(spark, tables_dir).silver_posts, run_date)


def top_hn_jobs_by_score(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return metrics.top_hn_jobs_by_score(_tables(spark, tables_dir).silver_posts, run_date)


def backfill_content_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the content counts of every day of the span; return them."""
    counts = metrics.backfill_content_counts(_tables(spark, tables_dir).silver_posts, SPAN_START, SPAN_END)
    return _written_span(spark, "daily_content_counts", counts)


def _written_span(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    lake = _lake(spark, "backfill-gold")
    write_gold_span(lake, name, rows, day_range(SPAN_START, SPAN_END))
    return read_gold(lake, name).select(*rows.columns)


def top_hn_posts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = metrics.select_span_hn_posts(_tables(spark, tables_dir).silver_posts, SPAN_START, SPAN_END)
    return metrics.top_posts_by_score(posts, "story")


def top_hn_jobs_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = metrics.select_span_hn_posts(_tables(spark, tables_dir).silver_posts, SPAN_START, SPAN_END)
    return metrics.top_posts_by_score(posts, "job")


def daily_users_metric_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the user metrics of every day of the span; return them."""
    metric = metrics.daily_users_metric_range(_tables(spark, tables_dir).silver_users, SPAN_START, SPAN_END)
    return _written_span(spark, "daily_users_metric", metric)


def gold_counts_day(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Write the day's content counts and user metrics; return both, tagged by table."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "gold-counts", t)
    run_gold_day(lake, run_date, "counts")
    return _tagged_counts(lake, run_date, run_date)


def _tagged_counts(lake: Lake, first: str, last: str) -> DataFrame:
    """Content counts and user metrics written for a span of days, in one table tagged by table name."""
    counts = _gold_days(lake, "daily_content_counts", first, last)
    users = _gold_days(lake, "daily_users_metric", first, last)
    return counts.select(
        F.lit("daily_content_counts").alias("table_name"),
        "date",
        F.col("post_type").alias("group_value"),
        "count",
        F.lit(None).cast("long").alias("new_users"),
        "dq_score",
    ).unionByName(
        users.select(
            F.lit("daily_users_metric").alias("table_name"),
            "date",
            F.col("platform").alias("group_value"),
            F.col("total_users").alias("count"),
            "new_users",
            "dq_score",
        )
    )


def _gold_day(lake: Lake, name: str, day: str) -> DataFrame:
    return _gold_days(lake, name, day, day)


def _gold_days(lake: Lake, name: str, first: str, last: str) -> DataFrame:
    history = read_gold(lake, name)
    if history is None:
        return lake.spark.createDataFrame([], GOLD_TABLES[name].schema)
    return history.where(F.col("date").between(first, last))


def gold_rankings_day(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Write the day's four rankings; return them in one table tagged by table name."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "gold-rankings", t)
    run_gold_day(lake, run_date, "rankings")
    none_text = F.lit(None).cast("string")
    parts = [
        _gold_day(lake, "top_x_users_by_followers", run_date).select(
            F.lit("top_x_users_by_followers").alias("table_name"), "date", none_text.alias("rank_type"),
            "rank_position", F.col("username").alias("name"), F.col("followers_count").alias("value"),
            none_text.alias("content_text"), "dq_score",
        ),
        _gold_day(lake, "top_hn_users_by_karma", run_date).select(
            F.lit("top_hn_users_by_karma").alias("table_name"), "date", "rank_type", "rank_position",
            F.col("username").alias("name"), F.col("karma_score").alias("value"), none_text.alias("content_text"),
            "dq_score",
        ),
    ]
    for name in ("top_hn_posts_by_score", "top_hn_jobs_by_score"):
        parts.append(
            _gold_day(lake, name, run_date).select(
                F.lit(name).alias("table_name"), "date", none_text.alias("rank_type"), "rank_position",
                F.col("post_id").alias("name"), F.col("score").alias("value"), "content_text", "dq_score",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rank_position", F.col("rank_position").cast("int")).withColumn("value", F.col("value").cast("long"))


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert recomputed daily counts into the served counts by (date, post_type), as one new version of the table."""
    t = _tables(spark, tables_dir)
    lake = seed_lake(_lake(spark, "upsert"), serving={"daily_content_counts": t.served_counts})
    source = metrics.backfill_content_counts(t.silver_posts, SPAN_START, SPAN_END)
    lake_serving_sink(lake)("daily_content_counts", source)
    return lake.read_serving("daily_content_counts").select("date", "post_type", "count", "dq_score")


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the export would insert into or change in the served daily counts."""
    t = _tables(spark, tables_dir)
    source = metrics.backfill_content_counts(t.silver_posts, SPAN_START, SPAN_END)
    return merge.export_changes(t.served_counts, source, ["date", "post_type"], ["count", "dq_score"])


def append_partitions(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Append the day's counts to a date-partitioned copy of the served counts; existing
    rows stay and nothing is deduplicated."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "append")
    path = lake.gold("daily_content_counts")
    columns = ["date", "post_type", "count", "dq_score"]
    append_partitions_sink(t.served_counts.select(*columns), path, ["date"])
    append_partitions_sink(metrics.daily_content_counts(t.silver_posts, run_date).select(*columns), path, ["date"])
    return read_gold(lake, "daily_content_counts").select(*columns)


def export_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six reporting tables for the span, then upsert their full history into the
    serving tables (served counts loaded first); one status row per table."""
    t = _tables(spark, tables_dir)
    lake = seed_lake(_lake(spark, "export", t), serving={"daily_content_counts": t.served_counts})
    backfill_gold(lake, SPAN_START, SPAN_END)
    return export_gold_plan(lake, lake_serving_sink(lake))


def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all six reporting tables for every day of the span (one plan per table, days
    computed together) and return them in one table tagged by table name: ``name`` is the
    post type, platform, username or post id; ``value`` the count, total users, followers,
    karma or score."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "gold-history", t)
    backfill_gold(lake, SPAN_START, SPAN_END)
    none_text, none_long, none_int = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("int")

    def tagged(name, key, value, rank_type=none_text, rank_position=none_int, new_users=none_long, content=none_text):
        return read_gold(lake, name).select(
            F.lit(name).alias("table_name"), "date", F.col(key).alias("name"), rank_type.alias("rank_type"),
            rank_position.cast("int").alias("rank_position"), F.col(value).cast("long").alias("value"),
            new_users.alias("new_users"), content.alias("content_text"), "dq_score",
        )

    parts = [
        tagged("daily_content_counts", "post_type", "count"),
        tagged("daily_users_metric", "platform", "total_users", new_users=F.col("new_users")),
        tagged("top_x_users_by_followers", "username", "followers_count", rank_position=F.col("rank_position")),
        tagged("top_hn_users_by_karma", "username", "karma_score", F.col("rank_type"), F.col("rank_position")),
        tagged("top_hn_posts_by_score", "post_id", "score", rank_position=F.col("rank_position"), content=F.col("content_text")),
        tagged("top_hn_jobs_by_score", "post_id", "score", rank_position=F.col("rank_position"), content=F.col("content_text")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def daily_run(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """One day end to end, including the export; returns the status table."""
    t = _tables(spark, tables_dir)
    lake = seed_lake(_lake(spark, "daily", t), serving={"daily_content_counts": t.served_counts})
    return run_day(lake, _day_inputs(t), run_date, sink=lake_serving_sink(lake))


def daily_run_serving_counts(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The serving table of daily content counts after one day's run."""
    t = _tables(spark, tables_dir)
    lake = seed_lake(_lake(spark, "serving", t), serving={"daily_content_counts": t.served_counts})
    run_day(lake, _day_inputs(t), run_date, sink=lake_serving_sink(lake))
    return lake.read_serving("daily_content_counts")


def catch_up_run(
    spark: SparkSession, tables_dir: str, first_day: str = CATCH_UP_START, last_day: str = SPAN_END
) -> DataFrame:
    """Run every day that an outage missed, in order; return each day's counts as its own run left them."""
    t = _tables(spark, tables_dir)
    lake = seed_lake(_lake(spark, "catch-up", t), serving={"daily_content_counts": t.served_counts})
    catch_up(lake, _day_inputs(t), first_day, last_day, sink=lake_serving_sink(lake))
    return _tagged_counts(lake, first_day, last_day)


def audit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stage left undone on every day of the span, and from where the day must run again."""
    t = _tables(spark, tables_dir)
    gaps = ingest.missing_chunks(t.ingest_manifests, t.chunk_receipts)
    return audit.audit_days(t.ingest_manifests, gaps, t.silver_posts, export_changes(spark, tables_dir), SPAN_START, SPAN_END)


def run_summary(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Row counts per stage of one day's run (without the export)."""
    t = _tables(spark, tables_dir)
    lake = _lake(spark, "summary", t)
    return run_day(lake, _day_inputs(t), run_date)


def day_type_counts_from_raw(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Posts per type created on the day, straight from the fetched items, with the score of
    the day's normalised posts."""
    t = _tables(spark, tables_dir)
    posts = ingest.with_literal_day_parts(_hn_day_posts(t, run_date), run_date)
    return metrics.content_counts(posts.withColumn("date_only", F.substring("created_at", 1, 10)))


# ---------------------------------------------------------------- discussions, trends, history


def forum_discussions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forum discussion with its replies, authors, depth and last activity."""
    return discussions.forum_discussions(_tables(spark, tables_dir).hn_items)


def hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The microblog's hashtags ranked for every day, with the change from the day before."""
    return trends.hashtag_trends(_tables(spark, tables_dir).x_tweets)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user's karma, followers and verified flag, with the days it held."""
    t = _tables(spark, tables_dir)
    return history.user_versions(history.daily_observations(t.hn_profiles, t.x_tweets))


def refresh_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring stored forum posts up to their latest fetched scores; return both rankings of every day of the span."""
    t = _tables(spark, tables_dir)
    return refresh_scores_plan(_lake(spark, "scores", t), t.hn_items, SPAN_START, SPAN_END)


def erase_account(
    spark: SparkSession, tables_dir: str, platform: str = PLATFORM_HN, username: str | None = None
) -> DataFrame:
    """Erase one account (by default the most active forum author) from the landed, stored and reported data;
    return the counts of every day of the span without it."""
    t = _tables(spark, tables_dir)
    username = username or most_active_author(t.silver_posts)
    lake = seed_lake(_lake(spark, "erase"), t.silver_posts, t.silver_users, {"daily_content_counts": t.served_counts})
    bronze.write_landed_days(lake, SOURCE_HN, ingest.hn_landing(t.hn_items, t.ingest_manifests), group=["manifest_id"])
    bronze.land_x_day(lake, t.x_tweets, RUN_DATE, SOURCE_KEY)
    overwrite_partitions(t.hn_profiles.withColumn("date", F.date_format("fetched_at", "yyyy-MM-dd")), lake.profiles, ["date"])
    backfill_gold(lake, SPAN_START, SPAN_END)
    if username is not None:
        erase_account_plan(lake, platform, username, SPAN_START, SPAN_END)
    return _tagged_counts(lake, SPAN_START, SPAN_END)


# ---------------------------------------------------------------- column functions over whole tables


def clean_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _tables(spark, tables_dir).hn_items
    return items.select("seq", "id", clean_html_col(F.col("text")).alias("clean"))


def epoch_to_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    items = t.hn_items.where(F.col("time").isNotNull()).select(
        F.lit("item").alias("source"), F.col("seq").cast("string").alias("ref"), F.col("time").alias("epoch")
    )
    profiles = t.hn_profiles.where(F.col("created").isNotNull()).select(
        F.lit("profile").alias("source"), F.col("username").alias("ref"), F.col("created").alias("epoch")
    )
    both = items.unionByName(profiles)
    return both.select("*", epoch_to_iso_col(F.col("epoch")).alias("iso"), epoch_to_date(F.col("epoch")).alias("utc_date"))


def classify_hn_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _tables(spark, tables_dir).hn_items
    return items.select("seq", "id", classify_hn_type_col(F.col("type"), F.col("title")).alias("post_type"))


def pick_content_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _tables(spark, tables_dir).hn_items
    return items.select("seq", "id", pick_content_text_col(F.col("text"), F.col("title")).alias("content_text"))


def parse_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    tweets = _tables(spark, tables_dir).x_tweets
    return tweets.select(
        "seq",
        parse_datetime_col(F.col("date")).alias("created_at"),
        parse_datetime_col(F.col("user_created")).alias("user_created_at"),
    )


def content_hash_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    tweets = _tables(spark, tables_dir).x_tweets
    return tweets.select("seq", content_hash_id_col(F.col("user_name"), F.col("date"), F.col("text")).alias("post_id"))


def classify_retweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    tweets = _tables(spark, tables_dir).x_tweets
    return tweets.select("seq", classify_retweet_col(F.col("is_retweet")).alias("post_type"))


def parse_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    tweets = _tables(spark, tables_dir).x_tweets
    return tweets.select("seq", parse_flag_col(F.col("user_verified")).alias("is_verified"))


def parse_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    tweets = _tables(spark, tables_dir).x_tweets
    return tweets.select("seq", parse_count_col(F.col("user_followers")).alias("followers_count"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _tables(spark, tables_dir).hn_items.where(F.col("time").isNotNull())
    day = epoch_to_date(F.col("time"))
    return items.select(
        "seq", day.alias("date"), F.substring(day, 1, 4).alias("year"), F.substring(day, 6, 2).alias("month"),
        F.substring(day, 9, 2).alias("day"),
    )
