"""Erasing an account, and landing a day from a service whose answers fail. All accounts and items are made up."""

import pytest

from dayforge.plans.bronze import read_arrived_day
from dayforge.plans.daily import DayInputs, run_day
from dayforge.plans.erasure import erase_account
from dayforge.plans.export import lake_serving_sink
from dayforge.plans.lake import Lake, read_gold, seed_lake
from dayforge.plans.retries import land_with_retries
from dayforge.sources.items import ask_for_items
from tests import fixtures as fx


def counts(table):
    return {r["post_type"]: r["count"] for r in table.collect()}


def test_an_erased_account_leaves_all_tables_and_stays_away(spark, tmp_path):
    # The microblog has a user of the same name as the erased forum author.
    users = fx.stored_users(spark).unionByName(spark.createDataFrame([("id-cat", "cat", "X", None, True, None, 5)], fx.USER_SCHEMA))
    lake = seed_lake(Lake(spark, str(tmp_path)), posts=fx.empty_posts(spark), users=users)
    inputs = DayInputs(fx.items(spark), fx.manifests(spark), fx.profiles(spark), fx.tweets(spark), "export.csv")
    run_day(lake, inputs, fx.DAY, sink=lake_serving_sink(lake))
    before = counts(lake.read_serving("daily_content_counts"))
    assert before["job"] == 1

    erase_account(lake, "HackerNews", "nobody", fx.DAY, fx.DAY)
    assert counts(lake.read_serving("daily_content_counts")) == before

    def check():
        left = {post_type: n for post_type, n in before.items() if post_type != "job"}
        assert counts(read_gold(lake, "daily_content_counts")) == counts(lake.read_serving("daily_content_counts")) == left
        assert lake.read_serving("top_hn_jobs_by_score").isEmpty()
        assert lake.read_posts().where("author_username = 'cat'").isEmpty() and lake.read_posts().count() == 8
        assert [r["platform"] for r in lake.read_users().where("username = 'cat'").collect()] == ["X"]
        landed = [r["by"] for r in read_arrived_day(lake, "hackernews", fx.DAY).collect()]
        assert "cat" not in landed and landed.count("ann") == 3 and landed.count(None) == 1

    for _ in range(2):
        erase_account(lake, "HackerNews", "cat", fx.DAY, fx.DAY)
        check()
    run_day(lake, inputs, fx.DAY, sink=lake_serving_sink(lake))
    check()

    erase_account(lake, "X", "eve", fx.DAY, fx.DAY)
    assert lake.read_users().where("username = 'eve'").isEmpty() and lake.read_posts().where("author_username = 'eve'").isEmpty()
    run_day(lake, inputs, fx.DAY)
    assert lake.read_users().where("username = 'eve'").isEmpty() and lake.read_users().where("username = 'ann'").count() == 1


def test_tables_outside_the_lake_are_not_erased_from(spark, tmp_path):
    with pytest.raises(ValueError):
        erase_account(Lake(spark, str(tmp_path), stored_users=fx.stored_users(spark)), "X", "eve", fx.DAY, fx.DAY)


def test_failed_fetches_are_tried_again_and_listed(spark, tmp_path):
    """Item 2 answers at the second fetch, item 5 at the fifth; 7 is an option of a poll, and 9 never existed."""
    items = {row[0]: dict(zip(("id", "time", "type", "by", "title", "text", "score"), row)) for row in reversed(fx.ITEMS) if row[0] != 9}
    log = tmp_path / "asked"
    log.mkdir()

    def fetch(item_id):
        with open(log / str(item_id), "a") as fh:
            fh.write(".")
        if len((log / str(item_id)).read_text()) < {2: 2, 5: 5}.get(item_id, 1):
            raise OSError("made-up failure")
        return items.get(item_id)

    lake = Lake(spark, str(tmp_path / "lake"))

    def land(attempts):
        found = land_with_retries(lake, fx.manifests(spark), lambda ids, attempt: ask_for_items(fetch)(ids, attempt), fx.DAY, attempts)
        unanswered = spark.read.parquet(lake.unanswered("hackernews"))
        landed = [(r["id"], r["chunk_index"]) for r in read_arrived_day(lake, "hackernews", fx.DAY).orderBy("position").collect()]
        return {r["id"]: (r["attempts"], r["status"]) for r in found.collect()}, [r["id"] for r in unanswered.collect()], landed

    expected = {n: (1, "landed") for n in (1, 3, 4, 6)} | {2: (2, "landed"), 5: (3, "failed"), 7: (1, "filtered"), 8: (1, "filtered")}
    assert land(3) == (expected, [5], [(n, 0) for n in (1, 2, 3, 4, 6)])
    assert land(6) == (expected | {5: (5, "landed")}, [], [(n, 0) for n in range(1, 7)])
    assert {int(p.name): len(p.read_text()) for p in log.iterdir()} == {n: {2: 2, 5: 5}.get(n, 1) for n in range(1, 10)}
