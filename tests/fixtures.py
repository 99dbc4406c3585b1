"""Hand-made inputs for one run day, 2024-01-15 (midnight T0). All rows, names and texts are
made up for the tests."""

from __future__ import annotations

import datetime as dt

T0 = 1705276800
DAY = "2024-01-15"
FETCHED = dt.datetime(2024, 1, 16, 0, 5, tzinfo=dt.timezone.utc)

ITEM_SCHEMA = (
    "id bigint, time bigint, type string, by string, title string, text string, score bigint, url string, "
    "parent bigint, deleted boolean, dead boolean, manifest_id bigint, chunk_index int, seq bigint, fetched_at timestamp"
)

# (id, time, type, by, title, text, score), in landing order
ITEMS = [
    (1, T0, "story", "ann", "A &amp; B", None, 50),
    (2, T0 + 60, "story", "bob", " ASK HN: why?", "<p>it&#x27;s  <i>ok</i>", 90),
    (3, T0 + 120, "comment", "ann", None, "a &lt; b and c &gt; d", None),
    (4, T0 + 180, "comment", None, None, None, None),
    (5, T0 + 240, "job", "cat", "Hiring", "<p> </p>", 1),
    (6, T0 + 86399, "story", "dan", "Late", None, 50),
    (1, T0, "story", "ann", "dup", None, 99),
    (7, T0 + 300, "pollopt", "ann", None, None, None),
    (8, T0 + 86400, "story", "ann", "Next", None, 5),
    (9, None, "story", "ann", "None", None, 5),
]


def items(spark, manifest_id=1):
    rows = [
        (*row, None, None, None, None, manifest_id, 0, seq, FETCHED)
        for seq, row in enumerate(ITEMS, start=1)
    ]
    return spark.createDataFrame(rows, ITEM_SCHEMA)


MANIFEST_SCHEMA = (
    "manifest_id bigint, source string, date string, total_chunks int, start_id bigint, max_id bigint, "
    "source_key string, written_at timestamp"
)


def manifests(spark):
    return spark.createDataFrame(
        [(1, "hackernews", DAY, 1, 1, 9, None, FETCHED), (2, "twitter", DAY, 1, None, None, "export.csv", FETCHED)],
        MANIFEST_SCHEMA,
    )


def profiles(spark):
    rows = [("ann", 10, T0, FETCHED), ("bob", 500, 1600000000, FETCHED), ("cat", None, None, FETCHED)]
    return spark.createDataFrame(rows, "username string, karma bigint, created bigint, fetched_at timestamp")


X_COLUMNS = [
    "user_name", "user_location", "user_description", "user_created", "user_followers", "user_friends",
    "user_favourites", "user_verified", "date", "text", "hashtags", "source", "is_retweet",
]

# (user_name, date, text, is_retweet, user_verified, user_followers, user_created)
TWEETS = [
    ("eve", "2020-07-25 12:27:21", "hi", "False", "True", "100", "2024-01-15 08:00:00"),
    ("eve", "2020-07-25 12:27:21", "hi", "False", "True", "250.9", "2024-01-15 08:00:00"),
    ("fay", "2020-7-5 1:2:3", "", "True", "", "NaN", ""),
    ("fay", "bad", "x", "true", " TRUE ", "0", ""),
    ("gus", "bad", "y", "False", "False", "7", "2019-01-01 00:00:00"),
    ("", "2020-07-25 00:00:00", "z", "true", "False", "5", ""),
]


def tweets(spark):
    rows = []
    for seq, (name, date, text, rt, verified, followers, created) in enumerate(TWEETS, start=1):
        values = dict(user_name=name, date=date, text=text, is_retweet=rt, user_verified=verified,
                      user_followers=followers, user_created=created)
        rows.append((seq, *[values.get(c, "") for c in X_COLUMNS]))
    schema = "seq bigint, " + ", ".join(f"{c} string" for c in X_COLUMNS)
    return spark.createDataFrame(rows, schema)


USER_SCHEMA = (
    "user_id string, username string, platform string, karma_score bigint, is_verified boolean, "
    "created_at string, followers_count bigint"
)


def stored_users(spark):
    rows = [
        ("id-bob", "bob", "HackerNews", 400, None, "2020-09-13T12:26:40Z", None),
        ("id-eve", "eve", "X", None, True, "2024-01-15T08:00:00Z", 900),
        ("id-hal", "hal", "X", None, False, "2018-01-01T00:00:00Z", 30),
    ]
    return spark.createDataFrame(rows, USER_SCHEMA)


def empty_posts(spark):
    return spark.createDataFrame(
        [],
        "post_id string, author_username string, content_text string, created_at string, post_type string, "
        "score bigint, year string, month string, day string",
    )
