"""Landing bookkeeping as table jobs: day filters, id ranges, chunks, manifests, completeness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayforge.functions.time import day_epoch_bounds, day_parts, day_range, epoch_to_date
from dayforge.operators.common import current_manifests, dense_positions
from dayforge.schemas import CHUNK_SIZE, HN_POST_TYPES, SOURCE_HN, SOURCE_X


def is_day_item(time_col, type_col, day_col) -> F.Column:
    """An item created on the given UTC day with one of the five forum post types."""
    return time_col.isNotNull() & type_col.isin(*HN_POST_TYPES) & (epoch_to_date(time_col) == day_col)


def filter_day_items(items: DataFrame, day: str) -> DataFrame:
    """Items of any landing created on ``day`` (UTC) with a forum post type; repeats kept."""
    lo, hi = day_epoch_bounds(day)
    return items.where((F.col("time") >= lo) & (F.col("time") < hi) & F.col("type").isin(*HN_POST_TYPES))


def hn_landing(items: DataFrame, manifests: DataFrame, day: str | None = None) -> DataFrame:
    """Rows a forum landing keeps: fetched by a current forum manifest dated D, created on D,
    with a forum post type. Adds ``date`` (the landing day). No deduplication.

    With ``day`` the scan is narrowed to that day's epoch range (pushed into the file
    scan); without it every landing is processed in one pass.
    """
    current = current_manifests(manifests).where(F.col("source") == SOURCE_HN)
    if day is not None:
        current = current.where(F.col("date") == day)
        items = filter_day_items(items, day)
    landings = current.select("manifest_id", F.col("date"))
    joined = items.join(landings, "manifest_id")
    return joined.where(is_day_item(F.col("time"), F.col("type"), F.col("date")))


def with_day_parts(df: DataFrame, day_col: str = "date") -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day`` text columns from a 'YYYY-MM-DD' column."""
    c = F.col(day_col)
    return df.withColumns({"year": F.substring(c, 1, 4), "month": F.substring(c, 6, 2), "day": F.substring(c, 9, 2)})


def with_literal_day_parts(df: DataFrame, day: str) -> DataFrame:
    year, month, dd = day_parts(day)
    return df.withColumns({"year": F.lit(year), "month": F.lit(month), "day": F.lit(dd)})


def day_id_bounds(items: DataFrame) -> DataFrame:
    """Per UTC day with items: its smallest and largest id, and ``start_id``, the id of the
    latest item before the day's midnight (larger id on a time tie; the day's first id when
    nothing is earlier). One aggregation, then a window over the small per-day table."""
    per_day = (
        items.where(F.col("time").isNotNull())
        .groupBy(epoch_to_date(F.col("time")).alias("day"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.max(F.struct("time", "id")).alias("_latest"),
        )
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.max("_latest").over(earlier)
    return per_day.select(
        "day", "first_id", "last_id", F.coalesce(latest_before.getField("id"), F.col("first_id")).alias("start_id")
    )


def assign_id_chunks(manifests: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Cut each current forum manifest's inclusive id range into chunks of ``size`` ids."""
    ranges = current_manifests(manifests).where(
        (F.col("source") == SOURCE_HN)
        & F.col("start_id").isNotNull()
        & F.col("max_id").isNotNull()
        & (F.col("start_id") <= F.col("max_id"))
    )
    last_chunk = F.floor((F.col("max_id") - F.col("start_id")) / size).cast("int")
    chunks = ranges.select(
        "manifest_id", "start_id", "max_id", F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk_index")
    )
    first = F.col("start_id") + F.lit(size) * F.col("chunk_index")
    last = F.least(F.col("max_id"), first + (size - 1))
    return chunks.select(
        "manifest_id",
        "chunk_index",
        first.alias("first_id"),
        last.alias("last_id"),
        (last - first + 1).alias("n_ids"),
    )


def row_chunk_index(df: DataFrame, order: str = "seq", size: int = CHUNK_SIZE) -> DataFrame:
    """Add ``position`` (0-based rank by ``order``) and ``chunk_index`` = position div ``size``."""
    numbered = dense_positions(df, [order])
    return numbered.withColumn("chunk_index", F.floor(F.col("position") / size).cast("int"))


def assign_row_chunks(rows: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Chunks of ``size`` rows in ``seq`` order: first and last seq and row count per chunk."""
    chunked = row_chunk_index(rows.select("seq"), size=size)
    return chunked.groupBy("chunk_index").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_rows")
    )


def ingest_manifest(
    items: DataFrame,
    tweets: DataFrame,
    start: str,
    end: str,
    source_key: str = "raw/twitter/export.csv",
    size: int = CHUNK_SIZE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Manifests a landing would write for every day of [start, end].

    Forum: the day's ``start_id`` (see day_id_bounds) and ``max_id``, the newest id seen
    before ``run_time`` (by default the midnight that ends the day), with the chunk count of
    that range; no row for a day without items. Microblog: the whole export is landed every day, so every day gets
    the export's chunk count and the source key.
    """
    bounds = day_id_bounds(items)
    if run_time is None:
        newest = F.max("last_id").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    else:
        newest = F.lit(items.where(F.col("time") < run_time.timestamp()).agg(F.max("id")).first()[0]).cast("long")
    forum = (
        bounds.withColumn("max_id", newest)
        .where(F.col("day").between(start, end))
        .select(
            F.lit(SOURCE_HN).alias("source"),
            F.col("day").alias("date"),
            (F.floor((F.col("max_id") - F.col("start_id")) / size) + 1).cast("int").alias("total_chunks"),
            "start_id",
            "max_id",
            F.lit(None).cast("string").alias("source_key"),
        )
    )
    export_rows = tweets.agg(F.count(F.lit(1)).alias("n"))
    micro = export_rows.select(
        F.explode(F.array(*[F.lit(d) for d in day_range(start, end)])).alias("date"),
        F.ceil(F.col("n") / size).cast("int").alias("total_chunks"),
    ).select(
        F.lit(SOURCE_X).alias("source"),
        "date",
        "total_chunks",
        F.lit(None).cast("long").alias("start_id"),
        F.lit(None).cast("long").alias("max_id"),
        F.lit(source_key).alias("source_key"),
    )
    return forum.unionByName(micro)


def _arrived_chunks(current: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct (manifest_id, chunk_index) receipts that fall inside their manifest's range."""
    return (
        receipts.select("manifest_id", "chunk_index")
        .join(current.select("manifest_id", "total_chunks"), "manifest_id")
        .where((F.col("chunk_index") >= 0) & (F.col("chunk_index") < F.col("total_chunks")))
        .select("manifest_id", "chunk_index")
        .distinct()
    )


def chunk_completeness(manifests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per current manifest: chunks arrived (a repeat counts once, an empty chunk counts),
    whether the landing is ready to compact, and an 'n of m' progress text."""
    current = current_manifests(manifests)
    arrived = _arrived_chunks(current, receipts).groupBy("manifest_id").agg(F.count(F.lit(1)).alias("arrived"))
    joined = current.join(arrived, "manifest_id", "left").withColumn(
        "arrived", F.coalesce(F.col("arrived"), F.lit(0)).cast("int")
    )
    return joined.select(
        "manifest_id",
        "source",
        "date",
        "total_chunks",
        "arrived",
        (F.col("arrived") >= F.col("total_chunks")).alias("ready"),
        F.concat(F.col("arrived").cast("string"), F.lit(" of "), F.col("total_chunks").cast("string")).alias(
            "progress"
        ),
    )


def missing_chunks(manifests: DataFrame, receipts: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Every expected chunk of every current manifest with no receipt, with the forum id range to refetch."""
    current = current_manifests(manifests)
    expected = current.select(
        "manifest_id",
        "source",
        "date",
        "start_id",
        "max_id",
        F.explode(
            F.when(
                F.col("total_chunks") > 0, F.sequence(F.lit(0), F.col("total_chunks") - 1)
            ).otherwise(F.array().cast("array<int>"))
        ).alias("chunk_index"),
    )
    received = receipts.select("manifest_id", "chunk_index")
    gaps = expected.join(received, ["manifest_id", "chunk_index"], "left_anti")
    is_forum = F.col("source") == SOURCE_HN
    first = F.col("start_id") + F.lit(size) * F.col("chunk_index")
    return gaps.select(
        "manifest_id",
        "source",
        "date",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        F.when(is_forum, first).alias("first_id"),
        F.when(is_forum, F.least(F.col("max_id"), first + (size - 1))).alias("last_id"),
    )
