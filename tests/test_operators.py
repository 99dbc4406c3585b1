"""Operators on small hand-made tables with odd rows, checked against brute force."""

import datetime as dt
import json
import random

import pytest

from dayforge.operators import ingest, merge, normalize
from dayforge.operators.common import dense_positions, first_per_key

TS = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
MANIFEST_SCHEMA = (
    "manifest_id bigint, source string, date string, total_chunks int, start_id bigint, max_id bigint, "
    "source_key string, written_at timestamp"
)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_positions_match_brute_force(spark, parts):
    rows = [(g, k, f"v{g}-{k}") for g in (1, 2) for k in (5, 3, 3, 3, 9, 1)] + [(3, 7, "hot")] * 40
    df = spark.createDataFrame(rows, "g long, k long, v string").repartition(parts)
    got = dense_positions(df, ["k"], group=["g"], num_partitions=parts).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["position"], r["k"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        assert [k for _, k in items] == sorted(k for gg, k, _ in rows if gg == g)


def test_row_chunks_do_not_depend_on_partitioning(spark):
    seqs = [(s,) for s in range(0, 7003, 3)]
    a = ingest.assign_row_chunks(spark.createDataFrame(seqs, "seq long").repartition(1), size=100)
    b = ingest.assign_row_chunks(spark.createDataFrame(seqs, "seq long").repartition(7), size=100)
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    assert [r[0] for r in ra] == list(range(len(ra)))
    assert all(r[3] == 100 for r in ra[:-1]) and ra[-1][3] == len(seqs) - 100 * (len(ra) - 1)


def test_id_chunks_cover_2001_ids(spark):
    m = spark.createDataFrame([(1, "hackernews", "2024-01-02", 3, 10, 2010, None, TS)], MANIFEST_SCHEMA)
    rows = sorted(tuple(r) for r in ingest.assign_id_chunks(m).collect())
    assert rows == [(1, 0, 10, 1009, 1000), (1, 1, 1010, 2009, 1000), (1, 2, 2010, 2010, 1)]


def test_completeness_and_gaps(spark):
    manifests = spark.createDataFrame(
        [
            (1, "hackernews", "2024-01-02", 3, 10, 2010, None, TS),
            (1, "hackernews", "2024-01-02", 3, 10, 2010, None, LATER),
            (2, "twitter", "2024-01-02", 2, None, None, "k", TS),
            (3, "hackernews", "2024-01-03", 1, 2011, 2011, None, TS),
        ],
        MANIFEST_SCHEMA,
    )
    receipts = spark.createDataFrame(
        [(1, 0, TS, 1), (1, 0, LATER, 2), (1, 2, TS, 1), (1, 9, TS, 1), (2, 0, TS, 1), (2, 1, TS, 1)],
        "manifest_id bigint, chunk_index int, arrived_at timestamp, attempt int",
    )
    status = {r["manifest_id"]: (r["arrived"], r["ready"], r["progress"]) for r in ingest.chunk_completeness(manifests, receipts).collect()}
    assert status == {1: (2, False, "2 of 3"), 2: (2, True, "2 of 2"), 3: (0, False, "0 of 1")}
    gaps = sorted(tuple(r) for r in ingest.missing_chunks(manifests, receipts).collect())
    assert gaps == [(1, "hackernews", "2024-01-02", 1, 1010, 2009), (3, "hackernews", "2024-01-03", 0, 2011, 2011)]


def test_day_id_bounds_uses_latest_earlier_item(spark):
    d0 = 1704153600  # 2024-01-02
    rows = [(5, d0 - 10), (4, d0 - 10), (7, d0 + 5), (6, d0 + 1), (9, d0 + 86400 + 3), (8, None)]
    items = spark.createDataFrame(rows, "id long, time long")
    got = sorted(tuple(r) for r in ingest.day_id_bounds(items).collect())
    assert got == [("2024-01-01", 4, 5, 4), ("2024-01-02", 6, 7, 5), ("2024-01-03", 9, 9, 7)]


def test_first_per_key_keeps_whole_first_row(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, None), (2, 5, None)]
    df = spark.createDataFrame(rows, "id long, seq long, v string")
    assert sorted(tuple(r) for r in first_per_key(df, ["id"], ["seq"]).collect()) == [(1, 1, "a"), (2, 5, None)]


def test_best_user_row_zero_ties_with_null(spark):
    cands = spark.createDataFrame(
        [(3, "fay", "X", None, False, None, None), (4, "fay", "X", None, True, None, 0),
         (1, "eve", "X", None, True, "a", 100), (2, "eve", "X", None, True, "b", 250),
         (5, "neg", "X", None, None, None, -5), (6, "neg", "X", None, None, None, None)],
        "seq long, username string, platform string, karma_score long, is_verified boolean, created_at string, followers_count long",
    )
    got = {r["username"]: (r["seq"], r["followers_count"]) for r in normalize.best_user_row(cands).collect()}
    assert got == {"fay": (3, None), "eve": (2, 250), "neg": (6, None)}


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([("d1", "story", 1, 50.0), ("d2", "job", 2, 75.0)], "date string, post_type string, count long, dq_score double")
    source = spark.createDataFrame([("d1", "story", 5, 100.0), ("d3", "ask", 1, 90.0)], target.schema)
    got = sorted(tuple(r) for r in merge.upsert_by_key(target, source, ["date", "post_type"]).collect())
    assert got == [("d1", "story", 5, 100.0), ("d2", "job", 2, 75.0), ("d3", "ask", 1, 90.0)]
    changes = sorted(tuple(r) for r in merge.export_changes(target, source, ["date", "post_type"], ["count", "dq_score"]).collect())
    assert changes == [("d1", "story", "update", 1, 5, 50.0, 100.0), ("d3", "ask", "insert", None, 1, None, 90.0)]
    dup = source.unionByName(source.limit(1))
    with pytest.raises(Exception, match="duplicate source key"):
        merge.upsert_by_key(target, dup, ["date", "post_type"]).collect()


def test_merge_by_precedence_and_user_merges(spark):
    schema = "post_id string, v string"
    stored = spark.createDataFrame([("1", "stored")], schema)
    x = spark.createDataFrame([("1", "x"), ("2", "x")], schema)
    hn = spark.createDataFrame([("2", "hn"), ("3", "hn")], schema)
    got = sorted(tuple(r) for r in merge.merge_by_precedence([stored, x, hn], ["post_id"]).collect())
    assert got == [("1", "stored"), ("2", "x"), ("3", "hn")]
    assert merge.merge_by_precedence([None, None], ["post_id"]) is None
    users = "user_id string, username string, platform string, karma_score long, is_verified boolean, created_at string, followers_count long"
    stored_u = spark.createDataFrame([("a", "bob", "HackerNews", 400, None, None, None)], users)
    new_u = spark.createDataFrame([("b", "bob", "HackerNews", 500, None, None, None), ("c", "ann", "HackerNews", 10, None, None, None)], users)
    ins = sorted((r["username"], r["karma_score"]) for r in merge.merge_users_insert_only(stored_u, new_u).collect())
    assert ins == [("ann", 10), ("bob", 400)]
    rep = sorted((r["username"], r["karma_score"]) for r in merge.merge_users_replace(stored_u, new_u).collect())
    assert rep == [("ann", 10), ("bob", 500)]


def test_csv_reader_keeps_awkward_records(spark, tmp_path):
    # Made-up export: a quoted newline, doubled quotes, a short row and an invalid byte.
    body = (
        b'user_name,date,text,is_retweet\n'
        b'"ann","2024-01-05 10:00:00","two\nlines","True"\n'
        b'"bob","2024-01-05 10:00:01","say ""hi""","False"\n'
        b'"cat","bad"\n'
        b'"d\xffan","x","caf\xc3\xa9  ",""\n'
    )
    path = tmp_path / "export.csv"
    path.write_bytes(body)
    from dayforge.sources.csv_records import read_csv_strings

    rows = [tuple(r) for r in read_csv_strings(spark, str(path), ["user_name", "date", "text", "is_retweet"]).orderBy("position").collect()]
    assert rows == [
        (0, "ann", "2024-01-05 10:00:00", "two\nlines", "True"),
        (1, "bob", "2024-01-05 10:00:01", 'say "hi"', "False"),
        (2, "cat", "bad", "", ""),
        (3, "dan", "x", "café  ", ""),
    ]
    with pytest.raises(Exception):
        read_csv_strings(spark, str(tmp_path / "missing.csv"), ["user_name"]).collect()


def test_json_reader_reads_arrays_and_lines(spark, tmp_path):
    from dayforge.schemas import LANDED_HN_ITEM
    from dayforge.sources.files import read_json_records

    records = [{"id": 1, "time": 5, "type": "story", "title": "ünï “q”", "seq": 1, "chunk_index": 0},
               {"id": 2, "by": None, "text": "x" * 50000, "seq": 2, "chunk_index": 0}]
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "day.json").write_text(json.dumps(records), encoding="utf-8")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "day.json").write_text("\n".join(json.dumps(r) for r in records) + "\n", encoding="utf-8")
    for folder in ("a", "b"):
        got = sorted(read_json_records(spark, str(tmp_path / folder), LANDED_HN_ITEM).collect(), key=lambda r: r["id"])
        assert [r["id"] for r in got] == [1, 2]
        assert got[0]["title"] == "ünï “q”" and got[0]["by"] is None and got[1]["time"] is None
        assert len(got[1]["text"]) == 50000
    with pytest.raises(FileNotFoundError):
        read_json_records(spark, str(tmp_path / "none"), LANDED_HN_ITEM)


def test_fetch_items_with_injected_fetcher(spark, tmp_path):
    from dayforge.sources.items import fetch_items

    # Made-up responses stored as local files, one per id; id 3 fails, id 4 is empty.
    for i in (1, 2, 5):
        (tmp_path / f"{i}.json").write_text(json.dumps({"id": i, "time": 100 + i, "type": "story", "by": f"u{i}"}))
    (tmp_path / "4.json").write_text("null")
    folder = str(tmp_path)

    def fetch(item_id):
        with open(f"{folder}/{item_id}.json") as fh:
            return json.load(fh)

    blocks = spark.createDataFrame([(1, 3), (4, 5)], "first_id long, last_id long")
    got = sorted((r["id"], r["by"]) for r in fetch_items(blocks, fetch, tasks=2).collect())
    assert got == [(1, "u1"), (2, "u2"), (5, "u5")]


def test_validate_x_tweets_reasons(spark):
    cols = "seq long, user_name string, date string, text string"
    rows = [(1, "a", "2024-01-01 00:00:00", "t"), (2, "a", "2024-01-01 00:00:00", "t"), (3, "", "bad", "t"),
            (4, None, "2024-01-01 00:00:00", "u"), (5, "a", "bad", "t")]
    from dayforge.operators.validate import validate_x_tweets

    got = sorted(tuple(r) for r in validate_x_tweets(spark.createDataFrame(rows, cols)).collect())
    assert got == [(2, "repeat_post"), (3, "bad_date"), (3, "no_user"), (4, "no_user"), (5, "bad_date")]


def test_csv_positions_run_across_files(spark, tmp_path):
    from dayforge.sources.csv_records import read_csv_strings

    # Made-up export split into three files.
    folder = tmp_path / "split"
    folder.mkdir()
    names = iter(range(100))
    for part, n in (("a", 3), ("b", 0), ("c", 2)):
        lines = ["user_name,text"] + [f'"u{next(names)}","t"' for _ in range(n)]
        (folder / f"part-{part}.csv").write_text("\n".join(lines) + "\n")
    got = [(r["position"], r["user_name"]) for r in read_csv_strings(spark, str(folder), ["user_name", "text"]).orderBy("position").collect()]
    assert got == [(0, "u0"), (1, "u1"), (2, "u2"), (3, "u3"), (4, "u4")]


def test_csv_file_is_cut_between_records_only(spark, tmp_path):
    """Made-up export whose quoted newlines fall on the edges of many small blocks."""
    from dayforge.sources.csv_records import read_csv_strings

    draw = random.Random(2)
    pieces = ["a", "\n", '"', ",", "é", " ", "\n\n", "", "word"]
    rows = [("".join(draw.choices(pieces, k=draw.choice([0, 3, 20, 200]))), str(i)) for i in range(300)]
    quoted = lambda field: '"' + field.replace('"', '""') + '"'
    path = tmp_path / "export.csv"
    path.write_text("text,number\n" + "".join(f"{quoted(t)},{n}\n" for t, n in rows), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("100", "700", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = read_csv_strings(spark, str(path), ["text", "number"])
            assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(rows)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_many_days_merge_like_single_days(spark):
    draw = random.Random(6)
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    schema = "post_id string, content_text string, score long"
    every_day = [(str(i), "x", None) for i in range(0, 20, 2)]
    stored = [(d, str(i), f"s{d}", 1) for d in days for i in range(20) if draw.random() < 0.4]
    dated = [(d, str(i), f"h{d}", 2) for d in days for i in range(25) if draw.random() < 0.4]
    found = merge.merge_days(
        spark.createDataFrame(stored, "date string, " + schema), spark.createDataFrame(every_day, schema), spark.createDataFrame(dated, "date string, " + schema), days)
    expected = {}
    for rows in (dated, [(d, *p) for d in days for p in every_day], stored):
        expected.update({(d, i): (text, score) for d, i, text, score in rows})
    assert {(r.date, r.post_id): (r.content_text, r.score) for r in found.collect()} == expected and found.count() == len(expected)


def test_posts_of_every_day_are_merged_once(spark):
    """A post of all days is one row until the days are written, however many days there are."""
    days = [f"2024-01-{n:02}" for n in range(1, 32)]
    schema = "post_id string, content_text string"
    every_day = spark.createDataFrame([("a", "late copy", 2), ("a", "first", 1), ("b", "b", 3)], schema + ", seq long")
    stored = spark.createDataFrame([(days[0], "a", "stored")], "date string, " + schema)
    dated = spark.createDataFrame([(days[0], "a", "forum"), (days[1], "c", "forum")], "date string, " + schema)
    merged = merge.merge_once(stored, every_day, dated, days)
    assert merged.count() == 4
    of = lambda day: sorted(map(tuple, merge.posts_of_day(merged, day).collect()))
    assert of(days[0]) == [("a", "stored"), ("b", "b")]
    assert of(days[1]) == [("a", "first"), ("b", "b"), ("c", "forum")]
    assert of(days[30]) == [("a", "first"), ("b", "b")]


def test_standings_follow_changes(spark):
    """Inserted, replaced and removed users change totals and top lists as a full computation would."""
    from dayforge.operators import metrics
    from dayforge.operators.standings import Standings, metric_from_totals
    from dayforge.schemas import USER

    draw = random.Random(7)

    def user(i, platform):
        value = draw.choice([None, draw.randrange(40), draw.randrange(10_000)])
        x = platform == "X"
        created = draw.choice([None, "2024-01-15T00:00:00Z", "2023-05-01T00:00:00Z"])
        return f"id{i}", f"u{i}", platform, None if x else value, draw.choice([True, None]) if x else None, created, value if x else None

    users = {(p, i): user(i, p) for p in ("X", "HackerNews") for i in range(230)}
    table = lambda rows: spark.createDataFrame(list(rows), USER)
    standings = Standings.of(table(users.values()))
    for turn in range(4):
        gone = {key: users[key] for key in draw.sample(sorted(users), 40)}
        come = {key: user(key[1], key[0]) for key in [*draw.sample(sorted(gone), 30), ("X", 1000 + turn), ("HackerNews", 1000 + turn)]}
        users = {key: row for key, row in users.items() if key not in gone} | come
        everybody = table(users.values())
        standings = standings.changed(table(come.values()), table(gone.values())) or Standings.of(everybody)
        rows = lambda df: sorted(map(str, df.collect()))
        leading = standings.leading_users()
        assert rows(metric_from_totals(standings.totals, "2024-01-15", "2024-01-15")) == rows(metrics.daily_users_metric(everybody, "2024-01-15"))
        assert rows(metrics.top_x_users_by_followers(leading, "2024-01-15")) == rows(metrics.top_x_users_by_followers(everybody, "2024-01-15"))
        assert rows(metrics.top_hn_users_by_karma(leading, "2024-01-15")) == rows(metrics.top_hn_users_by_karma(everybody, "2024-01-15"))
    losing = table([users[key] for key in users if key[0] == "X"])
    assert standings.changed(table([]), losing) is None
