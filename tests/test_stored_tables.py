"""Runs over stored tables that live outside the lake; failing exports; days that lose their rows."""

import os

import pytest
from pyspark.sql import functions as F

from dayforge.operators.audit import audit_days
from dayforge.plans.catch_up import catch_up
from dayforge.plans.daily import DayInputs, RunFailed, backfill_gold, run_day
from dayforge.plans.export import lake_serving_sink
from dayforge.plans.lake import Lake, read_gold
from dayforge.schemas import DATE_PARTS, GOLD_TABLES, STORED_POST
from dayforge.sources.files import overwrite_partitions
from tests import fixtures as fx


def stored_post(post_id, day, post_type="story", text="stored"):
    values = dict(post_id=post_id, author_username="ann", content_text=text, created_at=f"{day}T00:00:00Z",
                  post_type=post_type, score=1, year=day[:4], month=day[5:7], day=day[8:])
    return tuple(values[name] for name in STORED_POST.fieldNames())


def test_day_runs_over_stored_tables_and_reports_a_failed_export(spark, tmp_path):
    posts = spark.createDataFrame([stored_post("1", fx.DAY), stored_post("90", "2024-01-14")], STORED_POST)
    lake = Lake(spark, str(tmp_path), stored_posts=posts, stored_users=fx.stored_users(spark))
    inputs = DayInputs(fx.items(spark), fx.manifests(spark), fx.profiles(spark), fx.tweets(spark))
    write = lake_serving_sink(lake)

    def sink(name, rows):
        if name == "daily_users_metric":
            raise OSError("made-up failure")
        return write(name, rows)

    with pytest.raises(RunFailed) as failure:
        run_day(lake, inputs, fx.DAY, sink)
    stages = {r["stage"]: (r["rows"], r["status"]) for r in failure.value.summary.collect()}
    assert stages["export:daily_users_metric"] == (None, "failed")
    assert stages["export:daily_content_counts"] == (4, "ok")
    assert stages["export:top_hn_jobs_by_score"] == (1, "ok")

    found = {(r["day"], r["post_id"]): r["content_text"] for r in lake.read_posts().collect()}
    assert len(found) == 10 and found["14", "90"] == "stored" and found["15", "1"] == "stored"
    assert not os.path.exists(f"{lake.posts}/year=2024/month=01/day=14")
    users = sorted((r["platform"], r["username"]) for r in lake.read_users().collect())
    assert users == [("HackerNews", "ann"), ("HackerNews", "bob"), ("HackerNews", "cat"),
                     ("X", "eve"), ("X", "fay"), ("X", "gus"), ("X", "hal")]


def test_backfill_clears_days_without_posts(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), stored_users=fx.stored_users(spark))
    days = ["2024-01-13", "2024-01-14", "2024-01-15"]
    lake.stored_posts = spark.createDataFrame([stored_post(str(i), day) for i, day in enumerate(days)], STORED_POST)
    backfill_gold(lake, days[0], days[2])
    lake.stored_posts = spark.createDataFrame([stored_post("2", days[2])], STORED_POST)
    backfill_gold(lake, days[1], days[2])
    for table in ("daily_content_counts", "top_hn_posts_by_score"):
        assert sorted(r["date"] for r in read_gold(lake, table).collect()) == [days[0], days[2]]


def test_audit_names_the_earliest_open_stage(spark):
    days = ["2024-01-12", "2024-01-13", "2024-01-14", fx.DAY]
    manifests = spark.createDataFrame(
        [(10 * i + j, source, day, 1, 1, 9, None, fx.FETCHED)
         for i, day in enumerate(days) for j, source in enumerate(("hackernews", "twitter"))], fx.MANIFEST_SCHEMA)
    gaps = spark.createDataFrame([(days[0],), (days[0],)], "date string")
    posts = spark.createDataFrame(
        [stored_post("1", days[1])] + [stored_post(t, d, t) for d in days[2:] for t in ("ask", "tweet")], STORED_POST)
    unserved = spark.createDataFrame([(days[1],), (days[2],)], "date string")
    found = audit_days(manifests, gaps, posts, unserved, "2024-01-11", fx.DAY).orderBy("date").collect()
    assert [tuple(r) for r in found] == [
        ("2024-01-11", 0, 0, 0, 0, 0, "ingest"),
        (days[0], 2, 2, 0, 0, 0, "ingest"),
        (days[1], 2, 0, 1, 0, 1, "normalize"),
        (days[2], 2, 0, 1, 1, 1, "export"),
        (days[3], 2, 0, 1, 1, 0, None),
    ]


def test_catch_up_goes_on_where_it_stopped(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), stored_posts=fx.empty_posts(spark), stored_users=fx.stored_users(spark))
    landings = spark.createDataFrame(
        [(n, "hackernews", day, 1, 1, 9, None, fx.FETCHED) for n, day in ((1, fx.DAY), (3, "2024-01-16"))], fx.MANIFEST_SCHEMA)
    profiles = fx.profiles(spark)
    inputs = DayInputs(fx.items(spark).unionByName(fx.items(spark, manifest_id=3)), landings, profiles, fx.tweets(spark))
    calls = []

    def stopping(name, rows):
        calls.append(name)
        if len(calls) == 8:
            raise OSError("made-up stop on the second day")
        return len(calls), 0

    with pytest.raises(RunFailed):
        catch_up(lake, inputs, fx.DAY, "2024-01-16", stopping)
    assert catch_up(lake, inputs, fx.DAY, "2024-01-16", stopping) == ["2024-01-16"]
    users = {(r["date"], r["platform"]): r["total_users"] for r in read_gold(lake, "daily_users_metric").collect()}
    assert users == {(fx.DAY, "HackerNews"): 3, (fx.DAY, "X"): 4, ("2024-01-16", "HackerNews"): 3, ("2024-01-16", "X"): 4}
    assert catch_up(lake, inputs, fx.DAY, "2024-01-16", stopping) == []


def test_catch_up_equals_single_days(spark, tmp_path):
    """The same tables as when each day runs by itself, the export landed every day."""
    days = [fx.DAY, "2024-01-16"]
    landings = spark.createDataFrame(
        [(n, "hackernews", day, 1, 1, 9, None, fx.FETCHED) for n, day in ((1, days[0]), (3, days[1]))], fx.MANIFEST_SCHEMA)
    items = fx.items(spark).unionByName(fx.items(spark, manifest_id=3))
    inputs = DayInputs(items, landings, fx.profiles(spark), fx.tweets(spark))
    stored = spark.createDataFrame([stored_post("1", days[0]), stored_post("77", days[1])], STORED_POST)
    single, together = (Lake(spark, str(tmp_path / name), stored_posts=stored, stored_users=fx.stored_users(spark)) for name in ("single", "together"))
    for day in days:
        run_day(single, inputs, day)
    assert catch_up(together, inputs, *days) == days
    rows = lambda df: sorted(map(str, df.select(*sorted(df.columns)).collect()))
    assert rows(single.read_posts()) == rows(together.read_posts()) and rows(single.read_users()) == rows(together.read_users())
    for name in GOLD_TABLES:
        assert rows(read_gold(single, name)) == rows(read_gold(together, name)), name
    # Posts of the export belong to both days, but are merged once for all.
    merged = spark.read.parquet(together.path("silver", "catch_up", "_".join(days), "posts"))
    assert {tuple(r) for r in merged.where("date is null").select(F.size("free")).collect()} == {(2,)}
    assert merged.where("date is null").count() == merged.where("post_type in ('tweet', 'retweet')").count() > 0


def test_written_days_are_found_without_reading_posts(spark, tmp_path):
    stored = spark.createDataFrame([stored_post("1", "2024-01-14"), stored_post("2", "2024-01-15")], STORED_POST)
    lake = Lake(spark, str(tmp_path), stored_posts=stored)
    overwrite_partitions(spark.createDataFrame([stored_post("3", "2024-01-15")], STORED_POST), lake.posts, DATE_PARTS)
    posts = lake.read_posts()
    assert sorted(r["post_id"] for r in posts.collect()) == ["1", "3"]
    assert "Join" not in posts._jdf.queryExecution().optimizedPlan().toString()


def test_serving_table_survives_a_stopped_write(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert lake.read_serving("daily_content_counts") is None
    for count in (1, 2, 3):
        lake.write_serving("daily_content_counts", spark.createDataFrame([(count,)], "count long"))
    # A write that stopped half-way leaves files without the marker of a complete one.
    half = f"{lake.serving('daily_content_counts')}/v4"
    spark.createDataFrame([(9,)], "count long").write.parquet(half)
    os.remove(f"{half}/_SUCCESS")
    assert [r["count"] for r in lake.read_serving("daily_content_counts").collect()] == [3]
    lake.write_serving("daily_content_counts", spark.createDataFrame([(5,)], "count long"))
    assert [r["count"] for r in lake.read_serving("daily_content_counts").collect()] == [5]
