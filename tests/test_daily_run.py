"""One whole day on hand-made inputs: landing, normalising, merging, reporting, export;
then a repeated day and a second day."""

import os

import pytest

from dayforge.plans import silver
from dayforge.plans.daily import DayInputs, RunFailed, run_day
from dayforge.plans.export import lake_serving_sink
from dayforge.plans.lake import Lake, read_gold, seed_lake
from tests import fixtures as fx


@pytest.fixture(scope="module")
def day_lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    lake = seed_lake(Lake(spark, root), posts=fx.empty_posts(spark), users=fx.stored_users(spark))
    inputs = DayInputs(fx.items(spark), fx.manifests(spark), fx.profiles(spark), fx.tweets(spark), "export.csv")
    summary = run_day(lake, inputs, fx.DAY, sink=lake_serving_sink(lake))
    return lake, inputs, {r["stage"]: (r["rows"], r["status"]) for r in summary.collect()}


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_silver_posts(day_lake):
    lake, _, _ = day_lake
    posts = silver.read_day_posts(lake, fx.DAY)
    by_id = {r["post_id"]: r for r in posts.collect()}
    assert len(by_id) == 9
    hn = {k: v for k, v in by_id.items() if k.isdigit()}
    assert sorted(hn) == ["1", "2", "3", "4", "5", "6"]
    assert hn["1"]["content_text"] == "A &amp; B" and hn["1"]["score"] == 50 and hn["1"]["post_type"] == "story"
    assert hn["2"]["post_type"] == "ask" and hn["2"]["content_text"] == "it's ok"
    assert hn["3"]["content_text"] == "a d"
    assert hn["4"]["author_username"] is None and hn["4"]["content_text"] is None
    assert hn["5"]["content_text"] is None
    assert hn["6"]["created_at"] == "2024-01-15T23:59:59Z"
    x = [v for k, v in by_id.items() if not k.isdigit()]
    assert sorted((v["author_username"], v["post_type"], v["created_at"], v["content_text"]) for v in x) == [
        ("", "tweet", "2020-07-25T00:00:00Z", "z"),
        ("eve", "tweet", "2020-07-25T12:27:21Z", "hi"),
        ("fay", "retweet", "2020-07-05T01:02:03Z", None),
    ]


def test_users(day_lake):
    lake, _, _ = day_lake
    users = {(r["platform"], r["username"]): r for r in lake.read_users().collect()}
    assert sorted(users) == [("HackerNews", "ann"), ("HackerNews", "bob"), ("HackerNews", "cat"),
                             ("X", "eve"), ("X", "fay"), ("X", "gus"), ("X", "hal")]
    assert users[("HackerNews", "bob")]["karma_score"] == 400
    assert users[("HackerNews", "bob")]["user_id"] == "id-bob"
    assert users[("X", "eve")]["followers_count"] == 250
    assert users[("X", "fay")]["is_verified"] is False and users[("X", "fay")]["followers_count"] is None
    assert users[("X", "hal")]["user_id"] == "id-hal"
    assert users[("X", "gus")]["created_at"] == "2019-01-01T00:00:00Z"


def test_gold_tables(day_lake):
    lake, _, _ = day_lake
    counts = read_gold(lake, "daily_content_counts")
    assert _rows(counts, "post_type", "count", "dq_score") == [
        ("ask", 1, 91.67), ("comment", 2, 91.67), ("job", 1, 91.67), ("story", 2, 91.67)]
    users = read_gold(lake, "daily_users_metric")
    assert _rows(users, "platform", "total_users", "new_users", "dq_score") == [
        ("HackerNews", 3, 1, 71.43), ("X", 4, 1, 71.43)]
    top_x = read_gold(lake, "top_x_users_by_followers")
    assert _rows(top_x, "rank_position", "username", "followers_count", "dq_score") == [
        (1, "eve", 250, 100.0), (2, "hal", 30, 100.0), (3, "gus", 7, 100.0)]
    karma = read_gold(lake, "top_hn_users_by_karma")
    assert _rows(karma, "rank_type", "rank_position", "username", "karma_score") == [
        ("highest", 1, "bob", 400), ("highest", 2, "ann", 10), ("lowest", 1, "ann", 10), ("lowest", 2, "bob", 400)]
    posts = read_gold(lake, "top_hn_posts_by_score")
    assert _rows(posts, "rank_position", "post_id", "score", "dq_score") == [(1, "1", 50, 100.0), (2, "6", 50, 100.0)]
    jobs = read_gold(lake, "top_hn_jobs_by_score")
    assert _rows(jobs, "rank_position", "post_id", "score", "dq_score") == [(1, "5", 1, 75.0)]


def test_summary_and_export(day_lake):
    _, _, summary = day_lake
    assert summary["hn_landed"] == (7, "ok")
    assert summary["x_landed"] == (6, "ok")
    assert summary["hn_staged"] == (6, "ok")
    assert summary["x_staged"] == (3, "ok")
    assert summary["posts_merged"] == (9, "ok")
    assert summary["users_new_hn"] == (2, "ok")
    assert summary["users_total"] == (7, "ok")
    assert summary["daily_content_counts"] == (4, "ok")
    assert summary["top_hn_users_by_karma"] == (4, "ok")
    assert all(status == "ok" for _, status in summary.values())
    assert summary["export:daily_content_counts"] == (4, "ok")


def test_landing_compacted_and_workfiles_removed(day_lake):
    lake, _, _ = day_lake
    assert not os.path.exists(lake.chunks("hackernews") + "/year=2024/month=01/day=15")
    assert not os.path.exists(lake.staged("hackernews") + "/year=2024/month=01/day=15")
    landed = lake.spark.read.json(lake.landed("hackernews"))
    assert landed.count() == 7
    assert [r["position"] for r in landed.orderBy("position").collect()] == list(range(7))


def test_quarantine_written_beside_landed_day(day_lake):
    lake, _, _ = day_lake
    spark = lake.spark
    hn = spark.read.parquet(lake.quarantine("hackernews"))
    assert sorted((r["seq"], r["reason"]) for r in hn.collect()) == [
        (7, "repeat_id"), (8, "bad_type"), (9, "other_day"), (10, "no_time")]
    x = spark.read.parquet(lake.quarantine("twitter"))
    assert sorted((r["seq"], r["reason"]) for r in x.collect()) == [
        (2, "repeat_post"), (4, "bad_date"), (5, "bad_date"), (6, "no_user")]


def test_export_read_from_csv_lands_like_the_table(spark, tmp_path):
    from dayforge.plans.daily import export_rows_from_csv

    path = str(tmp_path / "export.csv")
    fx.tweets(spark).orderBy("seq").drop("seq").coalesce(1).write.option("header", True).option(
        "quoteAll", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    rows = export_rows_from_csv(spark, path).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(6))
    assert [r["user_verified"] for r in rows] == [t[4] for t in fx.TWEETS]
    with pytest.raises(Exception):
        export_rows_from_csv(spark, str(tmp_path / "missing.csv")).collect()


def test_repeated_day_changes_nothing(spark, day_lake):
    lake, inputs, _ = day_lake
    before = {name: _rows(read_gold(lake, name), *read_gold(lake, name).columns) for name in ("daily_content_counts", "top_hn_posts_by_score")}
    posts_before = _rows(lake.read_posts(), "post_id", "content_text", "day")
    users_before = _rows(lake.read_users(), "username", "platform", "user_id", "karma_score", "followers_count")
    run_day(lake, inputs, fx.DAY)
    assert _rows(lake.read_posts(), "post_id", "content_text", "day") == posts_before
    assert _rows(lake.read_users(), "username", "platform", "user_id", "karma_score", "followers_count") == users_before
    for name, rows in before.items():
        assert _rows(read_gold(lake, name), *read_gold(lake, name).columns) == rows


def test_second_day_leaves_first_untouched(spark, day_lake):
    lake, inputs, _ = day_lake
    first = _rows(silver.read_day_posts(lake, fx.DAY), "post_id", "score")
    next_day = "2024-01-16"
    manifests = spark.createDataFrame(
        [(3, "hackernews", next_day, 1, 1, 9, None, fx.FETCHED)], fx.MANIFEST_SCHEMA
    )
    run_day(lake, DayInputs(fx.items(spark, manifest_id=3), manifests, inputs.profiles, inputs.export_rows), next_day)
    assert _rows(silver.read_day_posts(lake, fx.DAY), "post_id", "score") == first
    second = silver.read_day_posts(lake, next_day)
    assert {r["post_id"] for r in second.collect() if r["post_id"].isdigit()} == {"8"}
    counts = read_gold(lake, "daily_content_counts")
    assert {r["date"] for r in counts.collect()} == {fx.DAY, next_day}


def test_empty_inputs_give_typed_empty_outputs(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "empty"))
    inputs = DayInputs(
        fx.items(spark).limit(0), fx.manifests(spark).limit(0), fx.profiles(spark).limit(0), fx.tweets(spark).limit(0)
    )
    summary = {r["stage"]: r["rows"] for r in run_day(lake, inputs, fx.DAY).collect()}
    assert summary["hn_landed"] == 0 and summary["posts_merged"] == 0 and summary["users_total"] == 0
    staged = silver.staged_posts(lake, "hackernews", fx.DAY)
    assert staged is None or staged.count() == 0
    assert lake.read_users().count() == 0
    assert read_gold(lake, "daily_content_counts") is None or read_gold(lake, "daily_content_counts").count() == 0


def test_failed_stage_is_recorded(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "broken"))
    broken = fx.items(spark).drop("chunk_index")
    inputs = DayInputs(broken, fx.manifests(spark), fx.profiles(spark), fx.tweets(spark))
    with pytest.raises(RunFailed) as failure:
        run_day(lake, inputs, fx.DAY)
    rows = {r["stage"]: (r["rows"], r["status"]) for r in failure.value.summary.collect()}
    assert rows["hn_landed"] == (None, "failed")
