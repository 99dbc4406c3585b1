"""User totals and top lists that are kept current from changed users alone, without reading all users again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayforge.functions.quality import dq_score_from_counts, non_null_cells
from dayforge.functions.time import day_range
from dayforge.operators.common import checkpointed
from dayforge.schemas import PLATFORM_HN, PLATFORM_X, RANKING_SIZE, USER_COLUMNS

USERS_SCORE_COLUMNS = [*USER_COLUMNS, "created_date"]
# The three rankings of users: platform, value, and whether the highest values lead.
BOARDS = {"followers": (PLATFORM_X, "followers_count", True), "karma": (PLATFORM_HN, "karma_score", True), "low_karma": (PLATFORM_HN, "karma_score", False)}
# Users kept per ranking, so that some may drop out before all users have to be read again.
KEPT = 10 * RANKING_SIZE


def user_totals(users: DataFrame) -> DataFrame:
    """Users and their non-null cells per platform and day of creation: all that the daily metrics need."""
    dated = users.select(*USER_COLUMNS, F.substring("created_at", 1, 10).alias("created_date"))
    return dated.groupBy("platform", "created_date").agg(
        F.count(F.lit(1)).alias("users"), F.sum(non_null_cells(USERS_SCORE_COLUMNS)).alias("cells")
    )


def metric_from_totals(totals: DataFrame, start: str, end: str) -> DataFrame:
    """Per day of [start, end] and platform: all users, the accounts created on the day, and one score over all users."""
    days = day_range(start, end)
    dated = F.collect_list(F.when(F.col("created_date").isin(*days), F.struct("created_date", "users")))
    per_platform = totals.groupBy("platform").agg(
        F.sum("users").alias("total_users"), F.sum("cells").alias("cells"), F.map_from_entries(dated).alias("created")
    )
    everyone = Window.partitionBy()
    score = dq_score_from_counts(F.sum("cells").over(everyone), len(USERS_SCORE_COLUMNS), F.sum("total_users").over(everyone))
    rows = per_platform.select("platform", "total_users", "created", score.alias("dq_score"), F.explode(F.array(*[F.lit(d) for d in days])).alias("date"))
    new = F.coalesce(F.try_element_at("created", F.col("date")), F.lit(0))
    return rows.select(F.col("total_users").cast("long").alias("total_users"), new.cast("long").alias("new_users"), "dq_score", "platform", "date")


def _leaders(users: DataFrame) -> dict[str, list[tuple]]:
    """The ``KEPT`` first users of every ranking, as (order value, username), all found in one job."""
    parts = []
    for board, (platform, value, highest) in BOARDS.items():
        ranked = users.where((F.col("platform") == platform) & F.col(value).isNotNull())
        place = -F.col(value) if highest else F.col(value)
        parts.append(ranked.select(F.lit(board).alias("board"), place.alias("place"), "username").orderBy("place", "username").limit(KEPT))
    found: dict[str, list[tuple]] = {board: [] for board in BOARDS}
    for row in parts[0].unionByName(parts[1]).unionByName(parts[2]).collect():
        found[row["board"]].append((row["place"], row["username"]))
    return {board: sorted(rows) for board, rows in found.items()}


@dataclass
class Standings:
    """Totals and leading users of a users table.

    ``last`` is, per ranking, the place after which users may be missing from its list, or None while the
    list holds all users that rank.
    """

    totals: DataFrame
    leaders: dict[str, list[tuple]]
    last: dict[str, tuple | None]

    @classmethod
    def of(cls, users: DataFrame) -> Standings:
        """Read all users, once for the totals and once for each ranking."""
        leaders = _leaders(users)
        return cls(checkpointed(user_totals(users)), leaders, {board: rows[-1] if len(rows) == KEPT else None for board, rows in leaders.items()})

    def changed(self, come: DataFrame, gone: DataFrame | None = None) -> Standings | None:
        """The standings after the users ``gone`` were removed and ``come`` were added.

        Both have the users' columns; a user who changed is in both, with the old and the new row. Returns
        None if so many leaders dropped out that only all users can tell who follows.
        """
        changes, dropped = user_totals(come), set()
        if gone is not None:
            changes = changes.unionByName(user_totals(gone).withColumns({"users": -F.col("users"), "cells": -F.col("cells")}))
            names = sorted({name for rows in self.leaders.values() for _, name in rows})
            dropped = {tuple(row) for row in gone.where(F.col("username").isin(names)).select("platform", "username").collect()}
        totals = self.totals.unionByName(changes).groupBy("platform", "created_date").agg(F.sum("users").alias("users"), F.sum("cells").alias("cells"))
        leaders, last = {}, {}
        for board, new in _leaders(come).items():
            place = self.last[board]
            rows = sorted([r for r in self.leaders[board] if (BOARDS[board][0], r[1]) not in dropped] + new)
            known = rows if place is None else [r for r in rows if r <= place]
            if len(known) < RANKING_SIZE and place is not None:
                return None
            leaders[board] = known[:KEPT]
            last[board] = known[KEPT - 1] if len(known) > KEPT or len(known) == KEPT and place is None else place
        return Standings(checkpointed(totals.where("users != 0")), leaders, last)

    def leading_users(self) -> DataFrame:
        """The leaders with the columns that rankings read."""
        rows = set()
        for board, places in self.leaders.items():
            platform, value, highest = BOARDS[board]
            for place, name in places:
                number = -place if highest else place
                rows.add((name, platform, number if value == "followers_count" else None, number if value == "karma_score" else None))
        schema = "username string, platform string, followers_count long, karma_score long"
        return self.totals.sparkSession.createDataFrame(sorted(rows, key=str), schema)
