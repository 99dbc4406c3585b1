"""Looking up what only a service knows: profiles of new forum authors, and where a day's items begin."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayforge.functions.ids import surrogate_user_id
from dayforge.functions.time import day_epoch_bounds, epoch_to_iso
from dayforge.operators.common import checkpointed
from dayforge.plans.lake import Lake
from dayforge.schemas import PLATFORM_HN, USER
from dayforge.sources.files import append_partitions, path_exists

# Answers for names (column ``username``) on a day: ``username``, ``karma`` and ``created`` (epoch seconds) of those it knows.
ProfileService = Callable[[DataFrame, str], DataFrame]
LOOKUP = "username string, found boolean, karma_score long, created_at string"


def ask_one_by_one(fetch: Callable[[str], dict | None], concurrency: int = 16) -> ProfileService:
    """A profile service that is asked for single names, by many tasks with some threads each.

    ``fetch`` returns a profile or None; a name whose lookup fails counts as unknown."""

    def ask(name: str) -> tuple | None:
        try:
            profile = fetch(name)
        except Exception:
            return None
        return (name, profile.get("karma"), profile.get("created")) if profile else None

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                found = pd.DataFrame([a for a in pool.map(ask, batch["username"]) if a], columns=["username", "karma", "created"])
                yield found.astype({"karma": "Int64", "created": "Int64"})

    return lambda names, day: names.select("username").mapInPandas(answers, "username string, karma long, created long")


def look_up_new_authors(lake: Lake, authors: DataFrame, service: ProfileService, days: Sequence[str]) -> DataFrame:
    """Look up the profiles of each day's new authors, in day order, and add those found to the users table.

    ``authors`` has ``date`` and ``username``. A name is asked for on every day it posts, until it is found or
    if it is stored already. Answers are written as they arrive, one dataset per day, and everything later reads
    them from there, so no name is asked for twice; days that were looked up before are skipped. Returns
    one row per lookup: ``date``, ``username``, ``found``, ``karma_score`` and ``created_at``.
    """
    spark, folder = lake.spark, lake.path("silver", "profile_lookups")
    stored = lake.read_users().where(F.col("platform") == PLATFORM_HN).select("username")
    due = authors.where(F.col("date").isin(*days) & F.col("username").isNotNull()).distinct()
    due = lake.without_erased(due, PLATFORM_HN, "username")
    unknown = checkpointed(due.join(stored, "username", "left_anti"))

    def looked_up() -> DataFrame:
        if not path_exists(spark, folder):
            return spark.createDataFrame([], f"{LOOKUP}, date string")
        return spark.read.schema(f"{LOOKUP}, date string").parquet(folder)

    for day in days:
        path = f"{folder}/date={day}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            known = looked_up().where("found").select("username")
            names = unknown.where(F.col("date") == day).select("username").join(known, "username", "left_anti")
            answers = service(names, day).withColumn("found", F.lit(True))
            created = F.when(F.col("created").isNotNull(), epoch_to_iso(F.col("created")))
            found = names.join(answers, "username", "left").select(
                "username", F.coalesce("found", F.lit(False)).alias("found"), F.col("karma").cast("long").alias("karma_score"), created.alias("created_at")
            )
            found.write.mode("overwrite").parquet(path)
        _add_found_users(lake, spark.read.schema(LOOKUP).parquet(path).where("found"))
    return looked_up().where(F.col("date").isin(*days)).select("date", "username", "found", "karma_score", "created_at")


def _add_found_users(lake: Lake, found: DataFrame) -> None:
    """Add profiles to the users table; those that a stopped run added before are left out."""
    platform = F.lit(PLATFORM_HN)
    users = found.select(
        surrogate_user_id(platform, F.col("username")).alias("user_id"), "username", platform.alias("platform"), "karma_score",
        F.lit(None).cast("boolean").alias("is_verified"), "created_at", F.lit(None).cast("long").alias("followers_count"),
    )
    same = lake.read_users().where(F.col("platform") == PLATFORM_HN).join(found.select("username"), "username", "left_semi").select("username")
    new = users.join(same, "username", "left_anti").select(*USER.fieldNames())
    append_partitions(new, lake.users, ["platform"])


class ItemService(Protocol):
    """Tells about forum items without reading them all."""

    def id_range(self) -> tuple[int, int] | None:
        """The smallest and the largest id, or None if there are no items."""

    def latest_times(self, ids: Sequence[int]) -> list[int | None]:
        """For each number, the greatest creation time among the items with an id up to it."""


def find_day_starts(spark: SparkSession, service: ItemService, days: Sequence[str]) -> DataFrame:
    """Find the first item of each day by asking for single ids: ``date``, ``first_id`` and ``lookups``.

    The range that holds a day's first item is halved with every question. Questions of all days are
    asked together, and every answer narrows the range of every day, since times never fall as ids grow.
    A day without items gets the first id after it, or null if none follows.
    """
    midnight = {day: day_epoch_bounds(day)[0] for day in days}
    asked = dict.fromkeys(days, 0)
    span = service.id_range()
    # Items up to ``low`` are from before the day, and those up to ``high`` are not all.
    low = {day: span[0] - 1 for day in days} if span else {}
    high: dict[str, int] = {}
    questions = dict.fromkeys(days, span[1]) if span else {}
    while questions:
        numbers = sorted(set(questions.values()))
        answers = list(zip(numbers, service.latest_times(numbers)))
        for day in questions:
            asked[day] += 1
        for day in days:
            before = [n for n, time in answers if time is None or time < midnight[day]]
            after = [n for n, time in answers if time is not None and time >= midnight[day]]
            low[day] = max([low[day], *before])
            if after:
                high[day] = min([high.get(day, after[0]), *after])
        questions = {day: (low[day] + high[day]) // 2 for day in days if day in high and high[day] - low[day] > 1}
    return spark.createDataFrame([(day, high.get(day), asked[day]) for day in days], "date string, first_id long, lookups int")
