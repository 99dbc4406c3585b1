"""Table schemas and the registry of reporting tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Forum post types the pipeline keeps (anything else, such as poll options, is dropped).
HN_POST_TYPES = ("story", "ask", "comment", "job", "poll")
X_POST_TYPES = ("tweet", "retweet")

PLATFORM_HN = "HackerNews"
PLATFORM_X = "X"
SOURCE_HN = "hackernews"
SOURCE_X = "twitter"

CHUNK_SIZE = 1000
RANKING_SIZE = 10

HN_ITEM_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("by", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.LongType()),
]
HN_ITEM = T.StructType(HN_ITEM_FIELDS)

# A landed forum row: the fetched fields plus where it sits in the landing.
LANDED_HN_ITEM = T.StructType(
    HN_ITEM_FIELDS
    + [T.StructField("chunk_index", T.IntegerType()), T.StructField("seq", T.LongType())]
)

# Chunks are numbered within their landing, so a stored row also names its manifest.
LANDED_HN_ROW = T.StructType([T.StructField("manifest_id", T.LongType())] + list(LANDED_HN_ITEM.fields))

# Raw microblog export columns, all strings, in file order.
X_RAW_COLUMNS = [
    "user_name",
    "user_location",
    "user_description",
    "user_created",
    "user_followers",
    "user_friends",
    "user_favourites",
    "user_verified",
    "date",
    "text",
    "hashtags",
    "source",
    "is_retweet",
]
X_RAW = T.StructType([T.StructField(c, T.StringType()) for c in X_RAW_COLUMNS])
LANDED_X_ROW = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("chunk_index", T.IntegerType())] + list(X_RAW.fields)
)

POST_COLUMNS = ["post_id", "author_username", "content_text", "created_at", "post_type", "score"]
POST = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("author_username", T.StringType()),
        T.StructField("content_text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("post_type", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)
DATE_PARTS = ["year", "month", "day"]
STORED_POST = T.StructType(list(POST.fields) + [T.StructField(c, T.StringType()) for c in DATE_PARTS])

USER_COLUMNS = ["user_id", "username", "platform", "karma_score", "is_verified", "created_at", "followers_count"]
USER = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("karma_score", T.LongType()),
        T.StructField("is_verified", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ]
)

MANIFEST = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("total_chunks", T.IntegerType()),
        T.StructField("start_id", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("source_key", T.StringType()),
    ]
)
RECEIPT = "manifest_id long, chunk_index int"


@dataclass(frozen=True)
class GoldTable:
    """A reporting table: its key, how it is partitioned, and the columns its score covers."""

    name: str
    columns: tuple
    key: tuple
    partition_by: tuple

    @property
    def schema(self) -> str:
        return ", ".join(f"{c} {GOLD_COLUMN_TYPES[c]}" for c in self.columns)


GOLD_COLUMN_TYPES = {
    "date": "string",
    "post_type": "string",
    "count": "bigint",
    "dq_score": "double",
    "total_users": "bigint",
    "new_users": "bigint",
    "platform": "string",
    "username": "string",
    "followers_count": "bigint",
    "rank_position": "int",
    "karma_score": "bigint",
    "rank_type": "string",
    "post_id": "string",
    "content_text": "string",
    "score": "bigint",
}


# The six reporting tables, with the primary keys the serving database uses. All are
# stored partitioned by date, so replacing a day replaces exactly its rows.
GOLD_TABLES = {
    "daily_content_counts": GoldTable(
        "daily_content_counts", ("date", "post_type", "count", "dq_score"), ("date", "post_type"), ("date",)
    ),
    "daily_users_metric": GoldTable(
        "daily_users_metric",
        ("total_users", "new_users", "dq_score", "platform", "date"),
        ("platform", "date"),
        ("date",),
    ),
    "top_x_users_by_followers": GoldTable(
        "top_x_users_by_followers",
        ("username", "followers_count", "rank_position", "dq_score", "date"),
        ("date", "rank_position"),
        ("date",),
    ),
    "top_hn_users_by_karma": GoldTable(
        "top_hn_users_by_karma",
        ("username", "karma_score", "rank_type", "rank_position", "dq_score", "date"),
        ("date", "rank_type", "rank_position"),
        ("date",),
    ),
    "top_hn_posts_by_score": GoldTable(
        "top_hn_posts_by_score",
        ("post_id", "content_text", "score", "rank_position", "dq_score", "date"),
        ("date", "rank_position"),
        ("date",),
    ),
    "top_hn_jobs_by_score": GoldTable(
        "top_hn_jobs_by_score",
        ("post_id", "content_text", "score", "rank_position", "dq_score", "date"),
        ("date", "rank_position"),
        ("date",),
    ),
}
