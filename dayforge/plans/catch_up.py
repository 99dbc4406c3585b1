"""Catch up after an outage: prepare the inputs of all missed days once, then run the days in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.functions.time import day_range
from dayforge.operators.common import checkpointed, current_manifests
from dayforge.operators.ingest import hn_landing, with_day_parts
from dayforge.operators.merge import enrich_profiles, merge_once, unseen_authors
from dayforge.operators.normalize import (
    best_user_row,
    extract_x_users,
    first_post_per_id,
    normalize_hn_posts,
    normalize_hn_users,
    normalize_x_posts,
    x_users_from_best,
)
from dayforge.operators.standings import Standings
from dayforge.operators.validate import validate_hn_items
from dayforge.plans.bronze import CHUNK_KEY, land_x_day, read_arrived_day, write_landed_days
from dayforge.plans.daily import SUMMARY_SCHEMA, DayInputs, RunFailed
from dayforge.plans.export import Sink, export_gold
from dayforge.plans.gold import gold_tables, write_gold_tables
from dayforge.plans.lake import Lake
from dayforge.plans.silver import ordered_posts, refresh_x_users, replace_day_posts
from dayforge.schemas import DATE_PARTS, LANDED_HN_ROW, PLATFORM_HN, POST_COLUMNS, SOURCE_HN, SOURCE_X, USER
from dayforge.sources.files import append_partitions, overwrite_partitions, path_exists, write_json


class MissedDays:
    """What all days of a catch-up read, written once under the lake and found again after a stop.

    The export is landed, numbered and parsed once, under the first day, though its posts belong to every
    day. The forum landings of all days are landed, checked and normalised in one pass. A day's posts depend on
    no other day, so those of all days are merged in one pass too, with the stored posts as the outage left them.
    """

    def __init__(self, lake: Lake, inputs: DayInputs, first: str, last: str):
        self.lake, self.days = lake, day_range(first, last)
        self.folder = lake.path("silver", "catch_up", f"{first}_{last}")
        if not path_exists(lake.spark, f"{self.folder}/landed/_SUCCESS"):
            self._land(inputs, first)
        forum = self._landed_forum()
        self.posts = self._once("posts", lambda: ordered_posts(self._merged_posts(forum)))
        self.x_users = self._once("x_users", lambda: x_users_from_best(best_user_row(extract_x_users(self._export()))))
        self.authors = self._once("authors", lambda: forum.where("by is not null").select("date", F.col("by").alias("username")).distinct(), ["date"])
        self.profiles = self._once("profiles", lambda: normalize_hn_users(inputs.profiles))

    def _once(self, name: str, rows: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        path = f"{self.folder}/{name}"
        # Spark writes this marker last.
        if not path_exists(self.lake.spark, f"{path}/_SUCCESS"):
            found = rows()
            if partition_by:
                found = found.repartition(*partition_by, F.pmod(F.xxhash64(*found.columns), F.lit(8)))
            found.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*(partition_by or [])).parquet(path)
        return self.lake.spark.read.parquet(path)

    def _land(self, inputs: DayInputs, first: str) -> None:
        """Land the export and all forum rows: one write for each, with receipts and quarantined rows."""
        lake, span = self.lake, F.col("date").isin(self.days)
        land_x_day(lake, inputs.export_rows, first, inputs.source_key)
        manifests = current_manifests(inputs.manifests).where((F.col("source") == SOURCE_HN) & span)
        # One or a few landings per day, named so that the scan skips the others.
        landings = [row["manifest_id"] for row in manifests.select("manifest_id").collect()]
        fetched = inputs.items.where(F.col("manifest_id").isin(landings))
        kept = lake.without_erased(hn_landing(fetched, inputs.manifests).where(span), PLATFORM_HN, "by")
        write_landed_days(lake, SOURCE_HN, kept, group=["date"])
        dates = F.broadcast(manifests.select("manifest_id", "date"))
        write_json(fetched.select(*CHUNK_KEY).distinct().join(dates, "manifest_id"), lake.receipts(SOURCE_HN), ["date"])
        flagged = with_day_parts(validate_hn_items(fetched, inputs.manifests).join(dates, "manifest_id")).drop("date")
        overwrite_partitions(flagged, lake.quarantine(SOURCE_HN), DATE_PARTS)
        lake.spark.createDataFrame([(first,)], "export_day string").write.mode("overwrite").parquet(f"{self.folder}/landed")

    def _export(self) -> DataFrame:
        return read_arrived_day(self.lake, SOURCE_X, self.days[0])

    def _landed_forum(self) -> DataFrame:
        path = self.lake.landed(SOURCE_HN)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LANDED_HN_ROW.fields)
        if not path_exists(self.lake.spark, path):
            return self.lake.spark.createDataFrame([], f"{schema}, date string")
        rows = self.lake.spark.read.schema(f"{schema}, year string, month string, day string").json(path)
        return rows.withColumn("date", F.concat_ws("-", *DATE_PARTS)).where(F.col("date").isin(self.days)).drop(*DATE_PARTS)

    def _merged_posts(self, forum: DataFrame) -> DataFrame:
        date = F.concat_ws("-", *DATE_PARTS)
        stored = self.lake.read_posts(date.isin(self.days)).select(date.alias("date"), *POST_COLUMNS).dropDuplicates(["date", "post_id"])
        fetched = first_post_per_id(normalize_hn_posts(forum, keep=("date",)), ("date", "post_id")).select("date", *POST_COLUMNS)
        return merge_once(stored, normalize_x_posts(self._export()), fetched, self.days)

    def new_users(self, day: str) -> DataFrame:
        """The day's authors that are not stored yet and have a profile."""
        authors = self.authors.where(F.col("date") == day).select("username")
        return enrich_profiles(unseen_authors(authors, self.lake.read_users()), self.profiles).select(*USER.fieldNames())


def catch_up(lake: Lake, inputs: DayInputs, first: str, last: str, sink: Sink | None = None) -> list[str]:
    """Run every day from ``first`` to ``last`` in order, each on the tables that the day before left.

    Every day writes its posts, adds its new users, replaces its partitions of the reporting tables and
    exports them. Microblog users are refreshed by the first day that runs, as all days land the same
    export. User totals and top lists are carried from day to day, so later days read only their new users.

    A finished day leaves its status table under ``runs``, and days that have one are skipped: a catch-up
    that was stopped goes on with the day it stopped in, on the inputs prepared before. Returns the days that ran.
    """
    status = {day: lake.path("runs", f"date={day}") for day in day_range(first, last)}
    due = [day for day, path in status.items() if not path_exists(lake.spark, f"{path}/_SUCCESS")]
    if not due:
        return []
    missed = MissedDays(lake, inputs, first, last)
    standings = None
    for day in due:
        summary: list[tuple] = []

        def stage(name: str, step: Callable):
            try:
                return step()
            except Exception as err:
                raise RunFailed(name, lake.spark.createDataFrame([*summary, (name, None, "failed")], SUMMARY_SCHEMA)) from err

        rows = stage("posts_merged", lambda: replace_day_posts(lake, missed.posts, day))
        summary.append(("posts_merged", rows, "ok"))
        if day == due[0]:
            stage("users_total", lambda: refresh_x_users(lake, missed.x_users))
        new = stage("users_new_hn", lambda: checkpointed(missed.new_users(day)))
        n_new = stage("users_new_hn", new.count)
        if n_new:
            stage("users_new_hn", lambda: append_partitions(new, lake.users, ["platform"]))
        summary.append(("users_new_hn", n_new, "ok"))
        if standings is None:
            standings = stage("users_total", lambda: Standings.of(lake.read_users()))
        elif n_new:
            standings = stage("users_total", lambda: standings.changed(new) or Standings.of(lake.read_users()))
        written = stage("reporting tables", lambda: write_gold_tables(lake, gold_tables(lake, day, standings=standings), day))
        summary += [(name, rows, "ok") for name, rows in written.items()]
        if sink is not None:
            exported = [(f"export:{r['table_name']}", r["rows"], "failed" if r["status"] == "failed" else "ok") for r in export_gold(lake, sink).collect()]
            summary += exported
            failed = [name for name, _, state in exported if state == "failed"]
            if failed:
                raise RunFailed(", ".join(failed), lake.spark.createDataFrame(summary, SUMMARY_SCHEMA))
        lake.spark.createDataFrame(summary, SUMMARY_SCHEMA).write.mode("overwrite").parquet(status[day])
    return due
