"""Column functions checked row by row against plain-Python statements of the same rules,
over whole tables and over hand-made awkward values."""

from collections import Counter
from html import unescape
from html.entities import html5

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dayforge import functions as fn
from dayforge.functions.text import html_unescape
from dayforge.plans import jobs
from dayforge.plans.sql import oracle_queries
from tests import row_rules as ref


def _pairs(df, out_col, expected_fn, *in_cols):
    rows = df.select(*in_cols, out_col.alias("_out")).collect()
    wrong = [(r, expected_fn(*[r[c] for c in in_cols])) for r in rows if r["_out"] != expected_fn(*[r[c] for c in in_cols])]
    return len(rows), wrong


# Made-up awkward bodies and their plain text: entities with and without ';', numeric references in the
# Windows-1252 range, invalid code points, tags, space runs, edges.
BODIES = {
    None: None,
    "": None,
    "<p> </p>": None,
    "a &lt; b and c &gt; d": "a d",
    "<p>it&#x27;s  <i>ok</i>": "it's ok",
    "&copy 2024 &amp;amp; &#150; &#0; &#xD800; &#x110000;": "\u00a9 2024 &amp; \u2013 \ufffd \ufffd \ufffd",
    "x  y   z\t\t": "x y z",
    "\u001c\u001d edge  \n": "edge",
    '<a href="u">link</a>&nbsp;&nbsp;text': "link \u00a0\u00a0text",
    "< not a tag": "< not a tag",
    "<> stays": "<> stays",
    "line1\n\nline2  <br>  end": "line1\n\nline2 end",
}


def test_clean_html(spark):
    df = spark.createDataFrame([(t,) for t in BODIES], "text string")
    assert {r.text: r.clean for r in df.select("text", fn.clean_html(F.col("text")).alias("clean")).collect()} == BODIES


def test_references_decode_like_the_standard_library(spark, sf001):
    """Every named reference with and without its semicolon, every kind of number, and whole bodies."""
    numbers = [*range(0, 300), 0xD7FF, 0xD800, 0xDFFF, 0xE000, 0xFDCF, 0xFDD0, 0xFDEF, 0xFDF0, 0xFFFD, 0xFFFE, 0xFFFF, 0x10000, 0x1FFFE, 0x10FFFD, 0x10FFFF, 0x110000, 10**7, 10**30]
    texts = [f"a&{name}b" for name in html5] + [f"&{name.rstrip(';')} &{name.rstrip(';')}x;" for name in html5]
    texts += [form.format(n) for n in numbers for form in ("&#{}; ", "&#{}x", "&#x{:x};", "&#X{:X}", "&#000{};")]
    texts += ["", "&", "&&amp;&", "&;", "&#;", "&#x;", "&#xg;", "&amp;lt;", "&ampamp;", "&notit; &notin;", "&é;", "& amp;", "&unknown; &" + "q" * 40 + ";", "𝄞&lt;𝄞&"]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/hn_items.parquet").where("text is not null").select("text").distinct().collect()]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    wrong = [(r.text, r.got) for r in df.select("text", html_unescape(F.col("text")).alias("got")).collect() if r.got != unescape(r.text)]
    assert wrong == []


def test_content_is_the_body_or_else_the_raw_title(spark):
    cases = [("<b>x</b>", "T", "x"), ("<p> </p>", "T", None), ("", " A &amp; B ", " A &amp; B "), (None, "T", "T"), (None, "", None), (None, None, None)]
    df = spark.createDataFrame(cases, "text string, title string, expected string")
    got = df.select("expected", fn.pick_content_text(F.col("text"), F.col("title")).alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


def _matches_sql(spark, folder, name, table):
    """A job and the SQL kept for it agree over the whole table."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    return len(found) > 1000 and Counter(found) == Counter(con.execute(oracle_queries()[name]).fetchall())


def test_post_types_and_hash_ids_on_table(spark, sf001):
    assert _matches_sql(spark, sf001, "classify_hn_type", "hn_items")
    assert _matches_sql(spark, sf001, "content_hash_id", "x_tweets")


def test_post_types(spark):
    cases = [("story", " ASK HN: x", "ask"), ("story", "Ask HN - x", "story"), ("story", "Ask HN x", "story"), ("story", "Show HN: x", "story"),
             ("story", None, "story"), (None, "Ask HN: x", "unknown"), ("job", "Ask HN: x", "job"), ("story", "\u00a0ask hn: ", "ask")]
    df = spark.createDataFrame(cases, "type string, title string, expected string")
    got = df.select("type", "title", fn.classify_hn_type(F.col("type"), F.col("title"))).collect()
    assert [tuple(r) for r in got] == cases


def test_hash_ids(spark):
    """Digests of author|date|text; the posts are made up."""
    cases = [
        ("eve", "2020-07-25 12:27:21", "hi", "f149edbb35f4c4fac57cebb77cf052badd9a0a0f455ce336970a59b80569cf87"),
        ("", "2020-07-25 00:00:00", "z", "13165a2b092f47c96104c2e5c3c7eba037dd5daf176550a2a5722bdc75a0ebd7"),
        (None, None, None, "565d240f5343e625ae579a4d45a770f1f02c6368b5ed4d06da4fbe6f47c28866"),
        ("é|x", "", "a\nb", "fc0f8c57918867f4bfa797993fc13c76c35b0af7ea2983895c1b6066078d527c"),
    ]
    df = spark.createDataFrame(cases, "user_name string, date string, text string, expected string")
    assert all(r.got == r.expected for r in df.select("expected", fn.content_hash_id(*map(F.col, ("user_name", "date", "text"))).alias("got")).collect())


DATES = {
    None: None,
    '': None,
    'bad': None,
    'N/A': None,
    '2024-13-40 25:61:61': None,
    '2024/01/05 10:00:00': None,
    '2024-01-05T10:00:00Z': None,
    '2020-7-5 1:2:3': '2020-07-05T01:02:03Z',
    '  2020-07-25  12:27:21 ': '2020-07-25T12:27:21Z',
    '2024-02-30 00:00:00': None,
    '2024-02-29 23:59:59': '2024-02-29T23:59:59Z',
    '2023-02-29 00:00:00': None,
    '2024-01- 5 10:00:00': '2024-01-05T10:00:00Z',
    '2024-01-05 24:00:00': None,
    '2024-01-05 10:00:60': None,
    '2024-01-05 10:00:61': None,
    '0000-01-01 00:00:00': None,
    '0999-12-31 23:59:59': '0999-12-31T23:59:59Z',
    '2024-01-05\t\t10:00:00': '2024-01-05T10:00:00Z',
    '2024-01-05 10:00:00 extra': None,
    '2024-01-05 10:00': None,
    '٢٠٢٤-01-05 1٣:00:00': '2024-01-05T13:00:00Z',
    '2024-01-05 10:00:0٥': '2024-01-05T10:00:05Z',
    '2024-1-1 0:0:0': '2024-01-01T00:00:00Z',
    '2024-01-05 10:5:7': '2024-01-05T10:05:07Z',
}


def test_dates(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "date string")
    assert {r.date: r.got for r in df.select("date", fn.parse_datetime(F.col("date")).alias("got")).collect()} == DATES


def test_dates_on_table(spark, sf001):
    tweets = spark.read.parquet(f"{sf001}/x_tweets.parquet")
    for column in ("date", "user_created"):
        found = tweets.select(column, fn.parse_datetime(F.col(column)).alias("got")).toPandas()
        times = pd.to_datetime(found[column].str.split().str.join(" "), format="%Y-%m-%d %H:%M:%S", errors="coerce")
        expected = times.dt.strftime("%Y-%m-%dT%H:%M:%SZ")
        assert len(found) > 1000 and found["got"].fillna("").equals(expected.fillna("").astype(found["got"].dtype))


ODD_COUNTS = [
    None, "", " ", "null", "NaN", "nan", "inf", "-inf", "Infinity", "1_000", "0x10", "abc", "12abc",
    "0", "7", "-3", "+5", " 42 ", "250.9", "-250.9", ".5", "5.", "1.2e3", "1.2E+3", "12e-1", "1e400",
    "9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809",
    "1.", ".", "e5", "1e", "--1", "١٢", "12345678901234567",
]


def test_parse_count_on_table_and_odd_values(spark, sf001):
    tweets = spark.read.parquet(f"{sf001}/x_tweets.parquet")
    n, wrong = _pairs(tweets, fn.parse_count(F.col("user_followers")), ref.parse_count, "user_followers")
    assert n > 1000 and wrong == []
    df = spark.createDataFrame([(v,) for v in ODD_COUNTS], "v string")
    _, wrong = _pairs(df, fn.parse_count(F.col("v")), ref.parse_count, "v")
    assert wrong == []


def test_flag_and_retweet_on_table(spark, sf001):
    tweets = spark.read.parquet(f"{sf001}/x_tweets.parquet")
    _, wrong = _pairs(tweets, fn.parse_flag(F.col("user_verified")), ref.parse_flag, "user_verified")
    assert wrong == []
    _, wrong = _pairs(tweets, fn.classify_retweet(F.col("is_retweet")), ref.classify_retweet, "is_retweet")
    assert wrong == []


def test_flag_odd_values(spark):
    values = [None, "", "True", " TRUE ", "true", "yes", "1", "FALSE", "false ", " true "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    _, wrong = _pairs(df, fn.parse_flag(F.col("v")), ref.parse_flag, "v")
    assert wrong == []


def test_epoch_to_iso_ignores_session_time_zone(spark):
    cases = {0: "1970-01-01T00:00:00Z", 1705276799: "2024-01-14T23:59:59Z", 1709164800: "2024-02-29T00:00:00Z", -1: "1969-12-31T23:59:59Z"}
    df = spark.createDataFrame([(e,) for e in cases], "time long")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select("time", fn.epoch_to_date(F.col("time")).alias("d"), fn.epoch_to_iso(F.col("time")).alias("i")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.time: r.i for r in rows} == cases
    assert all(r.d == r.i[:10] for r in rows)


@pytest.mark.parametrize(
    "cells,columns,rows",
    [(55, 10, 6), (40, 8, 7), (725, 8, 100), (0, 4, 3), (3, 4, 1), (0, 10, 0), (2675, 1000, 1), (1, 3, 7), (999999, 7, 142857)],
)
def test_dq_score_rounds_exact_halves_to_even(spark, cells, columns, rows):
    df = spark.createDataFrame([(cells, rows)], "cells long, rows long")
    got = df.select(fn.dq_score_from_counts(F.col("cells"), columns, F.col("rows"))).first()[0]
    assert got == ref.dq_score(cells, columns, rows)


def test_surrogate_user_id_law(spark):
    rows = [("X", "eve"), ("X", "eve"), ("HackerNews", "eve"), ("X", "Eve"), ("X", "eve "), ("X", ":eve"), ("X:", "eve")]
    df = spark.createDataFrame(rows, "platform string, username string")
    ids = [r[0] for r in df.select(fn.surrogate_user_id(F.col("platform"), F.col("username"))).collect()]
    assert ids[0] == ids[1]
    assert len(set(ids)) == len(rows) - 1
    assert all(len(i) == 36 and [len(p) for p in i.split("-")] == [8, 4, 4, 4, 12] and i == i.lower() for i in ids)
