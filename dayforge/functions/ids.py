"""Identifiers derived from content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash_id(user_name: Column, date: Column, text: Column) -> Column:
    """SHA-256 hex of the raw author, date and text joined by '|', a null field read as ''."""
    return F.sha2(
        F.concat_ws("|", F.coalesce(user_name, F.lit("")), F.coalesce(date, F.lit("")), F.coalesce(text, F.lit(""))),
        256,
    )


def surrogate_user_id(platform: Column, username: Column) -> Column:
    """A stable UUID-shaped id per (platform, username).

    The hash input is length-prefixed, so no two different pairs share it; equal pairs give
    the same id in every run, which keeps a refreshed user's id unchanged.
    """
    digest = F.sha2(F.concat(F.length(platform).cast("string"), F.lit(":"), platform, F.lit(":"), username), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
