"""The physical plans are the ones intended: filters reach the file scan, top-k stays a
top-k, and Python runs only where HTML entities are decoded."""

import contextlib
import io

from pyspark.sql import functions as F

from dayforge.operators import ingest, metrics, normalize
from dayforge.operators.common import dense_positions
from dayforge.plans.lake import Lake, seed_lake


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_day_filter_reaches_the_scan(spark, sf001):
    items = spark.read.parquet(f"{sf001}/hn_items.parquet")
    text = plan(ingest.filter_day_items(items, "2024-01-15").select("seq", "id"))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,1705276800), LessThan(time,1705363200)" in text
    assert "ReadSchema: struct<id:bigint,time:bigint,type:string,seq:bigint>" in text


def test_span_filter_reaches_the_scan(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    text = plan(metrics.backfill_content_counts(posts, "2024-01-01", "2024-01-31"))
    assert "GreaterThanOrEqual(created_at,2024-01-01)" in text and "LessThan(created_at,2024-02-01)" in text


def test_rankings_plan_as_top_k(spark, sf001):
    users = spark.read.parquet(f"{sf001}/silver_users.parquet")
    assert "TakeOrderedAndProject" in plan(metrics.top_x_users_by_followers(users, "2024-01-15"))
    posts = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    per_day = metrics.top_posts_by_score(metrics.select_span_hn_posts(posts, "2024-01-01", "2024-01-31"), "story")
    assert "WindowGroupLimit" in plan(per_day)


def test_row_rules_need_no_python(spark, sf001):
    items = spark.read.parquet(f"{sf001}/hn_items.parquet")
    tweets = spark.read.parquet(f"{sf001}/x_tweets.parquet")
    posts = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    users = spark.read.parquet(f"{sf001}/silver_users.parquet")
    python_free = [
        normalize.normalize_hn_posts(items),
        normalize.normalize_x_posts(tweets),
        normalize.best_user_row(normalize.extract_x_users(tweets)),
        metrics.daily_content_counts(posts, "2024-01-15"),
        metrics.daily_users_metric(users, "2024-01-15"),
        ingest.day_id_bounds(items),
    ]
    for df in python_free:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_stored_day_read_prunes_partitions(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    lake = seed_lake(Lake(spark, str(tmp_path / "lake")), posts=posts)
    day = lake.read_posts((F.col("year") == "2024") & (F.col("month") == "01") & (F.col("day") == "15"))
    text = plan(day)
    assert "PartitionFilters: [isnotnull(year" in text and "(day" in text
    assert day.count() == posts.where("year = '2024' and month = '01' and day = '15'").count()


def test_positions_in_groups_are_joined_without_a_shuffle(spark):
    rows = spark.range(40).select("id", (F.col("id") % 3).alias("day"))
    text = plan(dense_positions(rows, ["id"], group=["day"]))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
