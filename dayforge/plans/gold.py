"""Gold: the six reporting tables of a day, each replacing its day partition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dayforge.operators.common import run_together
from dayforge.operators.metrics import (
    daily_content_counts,
    daily_users_metric,
    top_hn_jobs_by_score,
    top_hn_posts_by_score,
    top_hn_users_by_karma,
    top_x_users_by_followers,
)
from dayforge.operators.standings import Standings, metric_from_totals
from dayforge.plans.lake import Lake
from dayforge.schemas import GOLD_TABLES
from dayforge.sources.files import replace_partition


def write_gold_day(lake: Lake, name: str, rows: DataFrame, day: str) -> int:
    """Replace partition date = D of a reporting table (a day with no rows clears it), so a
    rerun never duplicates keys."""
    spec = GOLD_TABLES[name]
    return replace_partition(lake.spark, rows.select(*spec.columns), lake.gold(name), {"date": day})


def gold_counts(posts: DataFrame, users: DataFrame, day: str) -> dict[str, DataFrame]:
    return {
        "daily_content_counts": daily_content_counts(posts, day),
        "daily_users_metric": daily_users_metric(users, day),
    }


def gold_rankings(posts: DataFrame, users: DataFrame, day: str) -> dict[str, DataFrame]:
    return {
        "top_x_users_by_followers": top_x_users_by_followers(users, day),
        "top_hn_users_by_karma": top_hn_users_by_karma(users, day),
        "top_hn_posts_by_score": top_hn_posts_by_score(posts, day),
        "top_hn_jobs_by_score": top_hn_jobs_by_score(posts, day),
    }


def gold_tables(lake: Lake, day: str, which: str = "all", standings: Standings | None = None) -> dict[str, DataFrame]:
    """The day's counts and/or rankings, computed from the stored posts and users.

    With the users' current ``standings``, no user is read for them."""
    posts = lake.read_posts()
    if standings is not None:
        users = standings.leading_users()
        return {
            "daily_content_counts": daily_content_counts(posts, day),
            "daily_users_metric": metric_from_totals(standings.totals, day, day),
            **gold_rankings(posts, users, day),
        }
    users = lake.read_users()
    tables = {}
    if which in ("all", "counts"):
        tables.update(gold_counts(posts, users, day))
    if which in ("all", "rankings"):
        tables.update(gold_rankings(posts, users, day))
    return tables


def run_gold_day(lake: Lake, day: str, which: str = "all") -> dict[str, int]:
    """Compute and write the day's counts and/or rankings; returns the rows written per table."""
    return write_gold_tables(lake, gold_tables(lake, day, which), day)


def write_gold_tables(lake: Lake, tables: dict[str, DataFrame], day: str) -> dict[str, int]:
    """Write the day's partitions of several tables at the same time; the first failure is raised after all ended."""
    written = run_together({name: lambda name=name, df=df: write_gold_day(lake, name, df, day) for name, df in tables.items()})
    for outcome in written.values():
        if isinstance(outcome, Exception):
            raise outcome
    return written
