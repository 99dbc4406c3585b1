"""The whole day: land both sources, normalise, merge posts, refresh users, write the
six reporting tables and export them, with a status table of row counts per stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dayforge.operators.common import current_manifests, run_together
from dayforge.operators.metrics import (
    backfill_content_counts,
    daily_users_metric_range,
    select_span_hn_posts,
    top_hn_users_by_karma,
    top_posts_by_score,
    top_x_users_by_followers,
)
from dayforge.functions.time import day_range
from dayforge.plans.bronze import Landing, land_hn_day, land_x_day
from dayforge.plans.export import Sink, export_gold
from dayforge.plans.gold import gold_tables, write_gold_day
from dayforge.plans.lake import Lake
from dayforge.plans.silver import merge_day_posts, normalize_hn_day, normalize_x_day
from dayforge.schemas import GOLD_TABLES, SOURCE_HN, X_RAW_COLUMNS
from dayforge.sources.csv_records import read_csv_strings
from dayforge.sources.files import empty_partition, overwrite_partitions

SUMMARY_SCHEMA = "stage string, rows long, status string"


@dataclass
class DayInputs:
    """Raw inputs of one run: fetched forum items with the landing manifests, profile
    lookups, and the microblog export rows."""

    items: DataFrame
    manifests: DataFrame
    profiles: DataFrame
    export_rows: DataFrame
    source_key: str = "raw/twitter/export.csv"


class RunFailed(RuntimeError):
    """A stage failed; ``summary`` holds the status rows up to and including it."""

    def __init__(self, stage: str, summary: DataFrame):
        super().__init__(f"stage {stage} failed")
        self.summary = summary


def export_rows_from_csv(spark, path: str) -> DataFrame:
    """The microblog CSV export as landing input: every field a string ('' for empty or
    missing), ``seq`` the record's position in the file. A missing file raises."""
    rows = read_csv_strings(spark, path, X_RAW_COLUMNS)
    return rows.select(F.col("position").alias("seq"), *X_RAW_COLUMNS)


def day_landings(manifests: DataFrame, day: str) -> list[dict]:
    """The current forum manifests dated D. They do not grow with the data: one or a few per day."""
    current = current_manifests(manifests).where((F.col("source") == SOURCE_HN) & (F.col("date") == day))
    columns = [F.coalesce("total_chunks", F.lit(0)).alias("total_chunks"), "manifest_id", "start_id", "max_id"]
    return [row.asDict() for row in current.select(*columns).collect()]


def land_hn_from_manifests(lake: Lake, items: DataFrame, manifests: DataFrame, day: str) -> Landing:
    """Land the day's forum items from every current forum manifest dated D."""
    landings = day_landings(manifests, day)
    # Literal ids, so that the scan skips files and row groups of other landings.
    fetched = items.where(F.col("manifest_id").isin([m["manifest_id"] for m in landings]))
    return land_hn_day(lake, fetched, landings, day)


def run_day(lake: Lake, inputs: DayInputs, day: str, sink: Sink | None = None) -> DataFrame:
    """Run one day end to end and return its status table (stage, rows, status).

    A failed stage is recorded with status 'failed' and null rows, and fails the run. A table
    whose export fails does not stop the export of the others; the run fails after them.
    """
    spark = lake.spark
    summary: list[tuple] = []

    def stage(name: str, fn):
        try:
            result = fn()
        except Exception as err:
            summary.append((name, None, "failed"))
            raise RunFailed(name, spark.createDataFrame(summary, SUMMARY_SCHEMA)) from err
        return result

    hn_landing = stage("hn_landed", lambda: land_hn_from_manifests(lake, inputs.items, inputs.manifests, day))
    summary.append(("hn_landed", hn_landing.rows, "ok"))
    x_landing = stage("x_landed", lambda: land_x_day(lake, inputs.export_rows, day, inputs.source_key))
    summary.append(("x_landed", x_landing.rows, "ok"))
    hn = stage("hn_staged", lambda: normalize_hn_day(lake, inputs.profiles, day))
    summary.append(("hn_staged", hn.posts, "ok"))
    x = stage("x_staged", lambda: normalize_x_day(lake, day))
    summary.append(("x_staged", x.posts, "ok"))
    merged = stage("posts_merged", lambda: merge_day_posts(lake, day))
    summary.append(("posts_merged", merged or 0, "ok"))
    summary.append(("users_new_hn", hn.new_users, "ok"))
    summary.append(("users_total", hn.users + x.users, "ok"))
    reports = stage("reporting tables", lambda: gold_tables(lake, day))
    written = run_together({name: lambda name=name: write_gold_day(lake, name, reports[name], day) for name in GOLD_TABLES})
    for name, rows in written.items():
        if isinstance(rows, Exception):
            summary.append((name, None, "failed"))
            raise RunFailed(name, spark.createDataFrame(summary, SUMMARY_SCHEMA)) from rows
        summary.append((name, rows, "ok"))
    if sink is not None:
        exported = stage("export", lambda: export_gold(lake, sink).collect())
        for row in exported:
            status = "failed" if row["status"] == "failed" else "ok"
            summary.append((f"export:{row['table_name']}", row["rows"], status))
        failed = [name for name, _, status in summary if status == "failed"]
        if failed:
            raise RunFailed(", ".join(failed), spark.createDataFrame(summary, SUMMARY_SCHEMA))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def backfill_gold(
    lake: Lake, start: str, end: str, posts: DataFrame | None = None, users: DataFrame | None = None
) -> dict[str, int]:
    """Write all six reporting tables for every day of [start, end], one plan per table.

    Days are computed together (group by day) rather than one job per day. Every day of the span
    is replaced, so a day without rows loses those of an earlier run; other days stay.
    ``posts`` and ``users`` are those stored in the lake unless given.
    """
    posts = lake.read_posts() if posts is None else posts
    users = lake.read_users() if users is None else users
    days = day_range(start, end)
    selected = select_span_hn_posts(posts, start, end)
    fan_out = F.explode(F.array(*[F.lit(d) for d in days])).alias("date")
    tables = {
        "daily_content_counts": backfill_content_counts(posts, start, end),
        "daily_users_metric": daily_users_metric_range(users, start, end),
        "top_x_users_by_followers": top_x_users_by_followers(users, start).drop("date").select("*", fan_out),
        "top_hn_users_by_karma": top_hn_users_by_karma(users, start).drop("date").select("*", fan_out),
        "top_hn_posts_by_score": top_posts_by_score(selected, "story"),
        "top_hn_jobs_by_score": top_posts_by_score(selected, "job"),
    }
    return {name: write_gold_span(lake, name, rows, days) for name, rows in tables.items()}


def write_gold_span(lake: Lake, name: str, rows: DataFrame, days: list[str]) -> int:
    """Replace the partitions of ``days`` of one reporting table in one write; returns the rows written."""
    rows, seen = rows.select(*GOLD_TABLES[name].columns), Observation()
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set("date").alias("days"))
    overwrite_partitions(counted, lake.gold(name), ["date"])
    for day in set(days) - set(seen.get["days"]):
        empty_partition(lake.spark, rows.schema, lake.gold(name), {"date": day})
    return int(seen.get["rows"])
