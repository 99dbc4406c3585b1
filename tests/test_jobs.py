"""Named jobs over the sf0.01 tables, checked against brute-force Python versions of their
rules and against each other."""

from collections import Counter

import pandas as pd
import pytest

from dayforge.plans import jobs
from tests import row_rules as ref

DAY = "2024-01-15"
LO, HI = 1705276800, 1705363200
TYPES = {"story", "ask", "comment", "job", "poll"}


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def t(spark, sf001):
    names = ["hn_items", "hn_profiles", "x_tweets", "silver_users", "silver_posts", "ingest_manifests"]
    tables = {n: pd.read_parquet(f"{sf001}/{n}.parquet") for n in names}
    # Columns with tests of their own, by seq.
    columns = {"contents": jobs.pick_content_text, "types": jobs.classify_hn_type, "ids": jobs.content_hash_id}
    values = {name: {r.seq: r[-1] for r in job(spark, sf001).collect()} for name, job in columns.items()}
    return tables | values | {"dates": {r.seq: r for r in jobs.parse_datetime(spark, sf001).collect()}}


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def _records(frame):
    return [{k: _none(v) for k, v in r.items()} for r in frame.astype(object).to_dict("records")]


def _landing(t):
    m = t["ingest_manifests"].sort_values("written_at").groupby("manifest_id").tail(1)
    ids = set(m[(m.source == "hackernews") & (m.date == DAY)].manifest_id)
    items = t["hn_items"]
    keep = items.manifest_id.isin(ids) & items.time.ge(LO) & items.time.lt(HI) & items.type.isin(TYPES)
    return _records(items[keep])


def _hn_posts(t):
    first = {}
    for r in sorted(_landing(t), key=lambda r: r["seq"]):
        post_id = str(int(r["id"]))
        if post_id in first:
            continue
        first[post_id] = (
            post_id,
            r["by"],
            t["contents"][r["seq"]],
            f"{pd.Timestamp(int(r['time']), unit='s').isoformat()}Z",
            t["types"][r["seq"]],
            None if r["score"] is None else int(r["score"]),
        )
    return sorted(first.values(), key=lambda x: tuple("" if v is None else str(v) for v in x))


def _x_posts(t):
    first = {}
    for r in sorted(_records(t["x_tweets"]), key=lambda r: r["seq"]):
        created = t["dates"][r["seq"]].created_at
        if created is None:
            continue
        post_id = t["ids"][r["seq"]]
        if post_id not in first:
            first[post_id] = (post_id, r["user_name"], r["text"] or None, created,
                              ref.classify_retweet(r["is_retweet"]), None)
    return first


def _key(x):
    return tuple("" if v is None else str(v) for v in x)


def test_hn_normalize_day_matches_brute_force(spark, sf001, t):
    got = rows(jobs.hn_normalize_day(spark, sf001))
    assert sorted(got, key=_key) == _hn_posts(t)


def test_x_normalize_day_matches_brute_force(spark, sf001, t):
    got = rows(jobs.x_normalize_day(spark, sf001))
    assert sorted(got, key=_key) == sorted(_x_posts(t).values(), key=_key)


def test_best_user_row_and_replace(spark, sf001, t):
    best = {}
    for r in sorted(_records(t["x_tweets"]), key=lambda r: r["seq"]):
        if not r["user_name"]:
            continue
        followers = ref.parse_count(r["user_followers"])
        rank = -1 if followers in (None, 0) else followers
        cand = (r["user_name"], r["seq"], ref.parse_flag(r["user_verified"]), t["dates"][r["seq"]].user_created_at, followers)
        if r["user_name"] not in best or rank > best[r["user_name"]][0]:
            best[r["user_name"]] = (rank, cand)
    expected = sorted((c for _, c in best.values()), key=_key)
    got = sorted(rows(jobs.best_user_row(spark, sf001), ["username", "seq", "is_verified", "created_at", "followers_count"]), key=_key)
    assert got == expected
    replaced = {r["username"]: r for r in jobs.merge_users_replace(spark, sf001).collect()}
    stored_x = [r for r in _records(t["silver_users"]) if r["platform"] == "X"]
    assert set(replaced) == set(best) | {r["username"] for r in stored_x}
    for r in stored_x:
        if r["username"] not in best:
            assert replaced[r["username"]]["user_id"] == r["user_id"]
    for name, (_, cand) in best.items():
        assert replaced[name]["followers_count"] == cand[4]


def test_day_type_counts_from_raw(spark, sf001, t):
    posts = _hn_posts(t)
    cells = sum(sum(v is not None for v in p) + 4 for p in posts)
    score = ref.dq_score(cells, 10, len(posts))
    expected = sorted((DAY, k, n, score) for k, n in Counter(p[4] for p in posts).items())
    assert rows(jobs.day_type_counts_from_raw(spark, sf001)) == expected


def test_union_and_merge_are_consistent(spark, sf001):
    union = rows(jobs.union_sources(spark, sf001))
    hn = rows(jobs.hn_normalize_day(spark, sf001))
    x = rows(jobs.x_normalize_day(spark, sf001))
    assert union == sorted([("hackernews", *r) for r in hn] + [("twitter", *r) for r in x], key=lambda r: r)
    merged = jobs.merge_day_posts(spark, sf001)
    backfill = jobs.backfill_posts(spark, sf001).where("year = '2024' and month = '01' and day = '15'")
    assert rows(merged) == rows(backfill.select(*merged.columns))
    stored = {r["post_id"] for r in jobs.read_dataset(spark, sf001).collect()}
    by_id = {r["post_id"]: r for r in merged.collect()}
    assert set(by_id) == stored | {r[0] for r in hn} | {r[0] for r in x}


def test_gold_day_tables_match_single_queries(spark, sf001):
    counts = rows(jobs.gold_counts_day(spark, sf001))
    direct = [("daily_content_counts", r["date"], r["post_type"], r["count"], None, r["dq_score"])
              for r in jobs.daily_content_counts(spark, sf001).collect()]
    direct += [("daily_users_metric", r["date"], r["platform"], r["total_users"], r["new_users"], r["dq_score"])
               for r in jobs.daily_users_metric(spark, sf001).collect()]
    assert counts == sorted(direct, key=lambda r: r)
    ranks = jobs.gold_rankings_day(spark, sf001)
    tally = Counter(r["table_name"] for r in ranks.collect())
    assert tally == {
        "top_x_users_by_followers": jobs.top_x_users_by_followers(spark, sf001).count(),
        "top_hn_users_by_karma": jobs.top_hn_users_by_karma(spark, sf001).count(),
        "top_hn_posts_by_score": jobs.top_hn_posts_by_score(spark, sf001).count(),
        "top_hn_jobs_by_score": jobs.top_hn_jobs_by_score(spark, sf001).count(),
    }


def test_run_summary_counts_each_stage(spark, sf001):
    summary = {r["stage"]: (r["rows"], r["status"]) for r in jobs.run_summary(spark, sf001).collect()}
    assert all(status == "ok" for _, status in summary.values())
    assert summary["hn_landed"][0] == jobs.hn_ingest_day(spark, sf001).count()
    assert summary["x_landed"][0] == jobs.x_ingest_day(spark, sf001).count()
    assert summary["hn_staged"][0] == jobs.hn_normalize_day(spark, sf001).count()
    assert summary["users_new_hn"][0] == jobs.enrich_profiles(spark, sf001).count()
    assert summary["users_total"][0] == jobs.refresh_users(spark, sf001).count()
    assert summary["posts_merged"][0] == jobs.merge_day_posts(spark, sf001).count()


def test_gold_history_day_equals_single_day_jobs(spark, sf001):
    history = jobs.gold_history(spark, sf001).where(f"date = '{DAY}'")
    got = {}
    for r in history.collect():
        got.setdefault(r["table_name"], []).append(r)
    counts = sorted((r["name"], r["value"], r["new_users"], r["dq_score"]) for r in got["daily_content_counts"] + got["daily_users_metric"])
    single = jobs.gold_counts_day(spark, sf001).collect()
    assert counts == sorted((r["group_value"], r["count"], r["new_users"], r["dq_score"]) for r in single)
    ranks = sorted(
        (r["table_name"], r["rank_type"], r["rank_position"], r["name"], r["value"], r["content_text"], r["dq_score"])
        for name in ("top_x_users_by_followers", "top_hn_users_by_karma", "top_hn_posts_by_score", "top_hn_jobs_by_score")
        for r in got.get(name, [])
    )
    single = jobs.gold_rankings_day(spark, sf001).collect()
    assert ranks == sorted(
        (r["table_name"], r["rank_type"], r["rank_position"], r["name"], r["value"], r["content_text"], r["dq_score"]) for r in single
    )
    days = {r["date"] for r in jobs.gold_history(spark, sf001).where("table_name = 'daily_users_metric'").collect()}
    assert len(days) == 31
