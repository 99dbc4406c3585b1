"""Discussions, hashtag trends, user versions, refreshed scores and landing reports, on small made-up rows and against SQL."""

from datetime import datetime, timedelta

import duckdb
import pytest

from dayforge.operators.discussions import forum_discussions
from dayforge.operators.history import daily_observations, user_versions
from dayforge.operators.trends import hashtag_trends
from dayforge.plans import jobs
from dayforge.plans.lake import Lake, read_gold
from dayforge.plans.rescore import refresh_scores
from dayforge.plans.sql import oracle_queries
from dayforge.schemas import STORED_POST
from dayforge.streaming.landings import landing_reports, watch_landings

ITEM = "id long, seq long, parent long, type string, title string, by string, time long"
TWEET = "seq long, user_name string, date string, text string, hashtags string, user_verified string, user_created string, user_followers string"


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["forum_discussions", "refresh_scores", "erase_account"])
def test_jobs_agree_with_their_sql(spark, sf001, name):
    con = duckdb.connect()
    for table in ("hn_items", "silver_posts", "silver_users"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    assert found(getattr(jobs, name)(spark, sf001)) == sorted(con.execute(oracle_queries()[name]).fetchall(), key=repr)


def test_discussions_of_any_depth_without_circles(spark):
    chain = [(i, i, i - 1, "comment", None, f"a{i % 3}", i) for i in range(2, 41)]
    rows = [(1, 1, None, "story", "Title", "a", 5), *chain]
    rows += [(40, 99, 7, "comment", None, "later copy", 99)]
    # 50 and 51 answer each other, 52 answers them, 53 answers itself; item 60 was never fetched.
    rows += [(50, 50, 51, "comment", None, "x", 1), (51, 51, 50, "comment", None, "x", 1), (52, 52, 50, "comment", None, "x", 1)]
    rows += [(53, 53, 53, "comment", None, "x", 1), (61, 61, 60, "comment", None, None, None)]
    assert found(forum_discussions(spark.createDataFrame(rows, ITEM))) == [
        (1, "story", "Title", 39, 3, 39, "1970-01-01T00:00:40Z"),
        (60, None, None, 1, 0, 1, None),
    ]
    assert found(forum_discussions(spark.createDataFrame([], ITEM))) == []


def _tweet(seq, user, date, tags, text="t", verified="True", followers="1"):
    return (seq, user, date, text, tags, verified, "2020-01-01 00:00:00", followers)


def test_hashtags_are_ranked_by_day(spark):
    tweets = [
        _tweet(1, "ann", "2024-01-01 10:00:00", "['Data', 'data', '', 'b']"),
        _tweet(2, "ann", "2024-01-01 10:00:00", "['copy']"),
        _tweet(3, "", "2024-01-01 11:00:00", "['data', 'open"),
        _tweet(4, "bob", "2024-01-02 11:00:00", "['data']"),
        _tweet(5, "bob", "2024-01-04 11:00:00", "['data', 'É']"),
        _tweet(6, "bob", "bad", "['data']"),
        _tweet(7, "bob", "2024-01-04 12:00:00", None),
    ]
    assert found(hashtag_trends(spark.createDataFrame(tweets, TWEET))) == [
        ("2024-01-01", "b", 1, 1, 1, 2),
        ("2024-01-01", "data", 2, 1, 2, 1),
        ("2024-01-02", "data", 1, 1, -1, 1),
        ("2024-01-04", "data", 1, 1, 1, 1),
        ("2024-01-04", "É", 1, 1, 1, 2),
    ]


def test_user_versions_start_with_each_change(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    profiles = [("ann", 1, at(1)), ("ann", 2, at(1, 5)), ("ann", 2, at(3)), ("ann", None, at(4)), ("ann", None, at(5)), ("ann", 2, at(6))]
    tweets = [
        _tweet(1, "ann", "2024-01-01 10:00:00", "", followers="5"),
        _tweet(2, "ann", "2024-01-01 11:00:00", "", followers="9"),
        _tweet(3, "ann", "2024-01-02 11:00:00", "", followers="9", verified="False"),
        _tweet(4, "ann", "N/A", "", followers="70"),
        _tweet(5, "", "2024-01-02 11:00:00", ""),
    ]
    seen = daily_observations(
        spark.createDataFrame(profiles, "username string, karma long, fetched_at timestamp"), spark.createDataFrame(tweets, TWEET)
    )
    assert found(user_versions(seen)) == [
        ("HackerNews", "ann", "2024-01-01", "2024-01-04", 2, None, None),
        ("HackerNews", "ann", "2024-01-04", "2024-01-06", None, None, None),
        ("HackerNews", "ann", "2024-01-06", None, 2, None, None),
        ("X", "ann", "2024-01-01", "2024-01-02", None, True, 9),
        ("X", "ann", "2024-01-02", None, None, False, 9),
    ]


def test_scores_are_refreshed_in_place(spark, tmp_path):
    def post(post_id, kind, score, day):
        return (post_id, "ann", "text", f"2024-01-{day}T00:00:00Z", kind, score, "2024", "01", day)

    stored = [post("1", "story", 9, "01"), post("2", "story", 5, "01"), post("1", "tweet", None, "01"), post("3", "job", None, "02"), post("4", "story", 7, "03")]
    fetches = [(1, 1, 3, datetime(2024, 1, 2)), (1, 2, 30, datetime(2024, 1, 1)), (1, 3, None, datetime(2024, 1, 3)), (3, 4, 8, datetime(2024, 1, 1))]
    items = spark.createDataFrame(fetches, "id long, seq long, score long, fetched_at timestamp")
    lake = Lake(spark, str(tmp_path), stored_posts=spark.createDataFrame(stored, STORED_POST))
    for old in (True, False):
        ranked = refresh_scores(lake, items, "2024-01-01", "2024-01-03")
        assert found(ranked.select("date", "rank_position", "post_id", "old_score", "score")) == [
            ("2024-01-01", 1, "2", 5, 5),
            ("2024-01-01", 2, "1", 9 if old else 3, 3),
            ("2024-01-02", 1, "3", None if old else 8, 8),
            ("2024-01-03", 1, "4", 7, 7),
        ]
        assert found(lake.read_posts().select("post_id", "post_type", "score")) == [
            ("1", "story", 3), ("1", "tweet", None), ("2", "story", 5), ("3", "job", 8), ("4", "story", 7)
        ]
    assert read_gold(lake, "top_hn_posts_by_score").count() == 3
    # The third day's posts kept their scores, so their partition was not written.
    assert not (tmp_path / "silver" / "posts" / "year=2024" / "month=01" / "day=03").exists()


def test_late_chunks_correct_the_report_of_their_landing(spark, tmp_path):
    start = datetime(2024, 1, 1)
    landings = [(1, 2, start), (2, 2, start), (3, 0, start), (4, 1, start + timedelta(days=9)), (2, 5, start - timedelta(days=1))]
    manifests = spark.createDataFrame(
        [(i, "hackernews", "2024-01-01", total, at) for i, total, at in landings],
        "manifest_id long, source string, date string, total_chunks int, written_at timestamp",
    )
    arriving, progress = str(tmp_path / "arriving"), str(tmp_path / "progress")

    def arrive(*receipts):
        """Receipts as (landing, chunk, minutes after the start); then the reports between batches."""
        rows = [(landing, chunk, start + timedelta(minutes=after)) for landing, chunk, after in receipts]
        spark.createDataFrame(rows, "manifest_id long, chunk_index int, arrived_at timestamp").coalesce(1).write.mode("append").parquet(arriving)
        watch_landings(spark, arriving, manifests, progress, str(tmp_path / "checkpoint"))
        return found(landing_reports(spark, progress, manifests).select("manifest_id", "progress", "status"))

    assert arrive((1, 0, 5), (2, 1, 30)) == [(3, "0 of 0", "on_time")]
    # Landing 2 is reported as open once later receipts show that its hour is over.
    assert arrive((1, 1, 61), (1, 7, 1), (9, 0, 1)) == [(1, "1 of 2", "late"), (2, "1 of 2", "incomplete"), (3, "0 of 0", "on_time")]
    # An earlier receipt of a known chunk counts, whenever it is read.
    assert arrive((1, 1, 60), (2, 0, 90)) == [(1, "2 of 2", "on_time"), (2, "1 of 2", "late"), (3, "0 of 0", "on_time")]
    final = landing_reports(spark, progress, manifests, drained=True).where("manifest_id = 4")
    assert found(final.select("progress", "completed_at", "status")) == [("0 of 1", None, "incomplete")]
