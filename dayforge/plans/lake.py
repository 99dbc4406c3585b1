"""Where each table of the pipeline lives under one root folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayforge.schemas import DATE_PARTS, GOLD_TABLES, PLATFORM_X, SOURCE_HN, STORED_POST, USER
from dayforge.sources.files import (
    overwrite_partitions,
    partition_path,
    path_exists,
    read_dataset,
    read_latest,
    remove_path,
    write_next,
    written_partitions,
)


# Accounts that were erased on request.
ERASED = "username string, platform string"


@dataclass
class Lake:
    """Paths of the bronze, silver, gold and serving tables under ``root``.

    ``created`` records the working folders this process wrote (chunks, manifests, staged
    posts); only those are ever removed.

    ``stored_posts`` and ``stored_users`` are tables that live elsewhere. They are read in place and
    never written: what a run writes under ``root`` lies over them.
    """

    spark: SparkSession
    root: str
    created: set = field(default_factory=set)
    stored_posts: DataFrame | None = None
    stored_users: DataFrame | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # bronze
    def chunks(self, source: str) -> str:
        return self.path("bronze", source, "chunks")

    def manifests(self, source: str) -> str:
        return self.path("bronze", source, "manifests")

    def receipts(self, source: str) -> str:
        return self.path("bronze", source, "receipts")

    def landed(self, source: str) -> str:
        return self.path("bronze", source, "daily")

    def quarantine(self, source: str) -> str:
        return self.path("bronze", source, "quarantine")

    def unanswered(self, source: str) -> str:
        return self.path("bronze", source, "unanswered")

    @property
    def profiles(self) -> str:
        """Forum profiles as fetched, by ``date`` of the fetch."""
        return self.path("bronze", SOURCE_HN, "profiles")

    # silver
    def staged(self, source: str) -> str:
        return self.path("silver", "staging", source)

    def merge_snapshot(self) -> str:
        return self.path("silver", "staging", "stored_snapshot")

    @property
    def posts(self) -> str:
        return self.path("silver", "posts")

    @property
    def users(self) -> str:
        return self.path("silver", "users")

    @property
    def erased(self) -> str:
        return self.path("silver", "erased_accounts")

    def without_erased(self, rows: DataFrame, platform: str, column: str) -> DataFrame:
        """Leave out the rows whose ``column`` names an erased account of the platform."""
        if not path_exists(self.spark, self.erased):
            return rows
        accounts = self.spark.read.schema(ERASED).parquet(self.erased).where(F.col("platform") == platform)
        return rows.join(accounts.select(F.col("username").alias(column)), column, "left_anti").select(*rows.columns)

    # gold and serving
    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def serving(self, table: str) -> str:
        return self.path("serving", table)

    def read_posts(self, where=None) -> DataFrame:
        """The posts table; a day partition written here hides the stored posts of that day."""
        written = read_dataset(self.spark, self.posts, STORED_POST, where)
        if self.stored_posts is None:
            return written
        stored = self.stored_posts if where is None else self.stored_posts.where(where)
        days = ["-".join(parts) for parts in written_partitions(self.spark, self.posts, DATE_PARTS)]
        if days:
            stored = stored.where(~F.concat_ws("-", *DATE_PARTS).isin(days))
        return stored.select(*STORED_POST.fieldNames()).unionByName(written)

    def read_users(self) -> DataFrame:
        """The users table. Forum users written here are additions to the stored ones; microblog users
        are always written as a whole, which hides the stored ones."""
        written = read_dataset(self.spark, self.users, USER)
        if self.stored_users is None:
            return written
        stored = self.stored_users.select(*USER.fieldNames())
        if path_exists(self.spark, partition_path(self.users, {"platform": PLATFORM_X})):
            stored = stored.where(F.col("platform") != PLATFORM_X)
        return stored.unionByName(written)

    def read_serving(self, name: str) -> DataFrame | None:
        """A serving table as last written, or None if it was never written."""
        return read_latest(self.spark, self.serving(name))

    def write_serving(self, name: str, rows: DataFrame) -> None:
        """Replace a serving table as one unit: a stop leaves the table as it was. The version before the
        replaced one is removed if this run wrote it; the replaced one stays for readers that still use it."""
        folder = self.mark_created(write_next(rows, self.serving(name)))
        base, number = folder.rsplit("/v", 1)
        unused = f"{base}/v{int(number) - 2}"
        if unused in self.created:
            remove_path(self.spark, unused)

    def mark_created(self, path: str) -> str:
        self.created.add(path)
        return path


def seed_lake(
    lake: Lake,
    posts: DataFrame | None = None,
    users: DataFrame | None = None,
    serving: dict[str, DataFrame] | None = None,
) -> Lake:
    """Load existing stored tables into a lake: posts by day partition, users by platform,
    and current serving-table rows (for example the served daily counts)."""
    if posts is not None:
        overwrite_partitions(posts.select(*STORED_POST.fieldNames()), lake.posts, DATE_PARTS)
    if users is not None:
        overwrite_partitions(users.select(*USER.fieldNames()), lake.users, ["platform"])
    for name, df in (serving or {}).items():
        spec = GOLD_TABLES[name]
        lake.write_serving(name, df.select(*spec.columns))
    return lake


def read_gold(lake: Lake, name: str) -> DataFrame:
    """Full history of one reporting table (empty when nothing was written yet)."""
    path = lake.gold(name)
    if not path_exists(lake.spark, path):
        return None
    df = lake.spark.read.schema(GOLD_TABLES[name].schema).parquet(path)
    return df.select(*GOLD_TABLES[name].columns)
