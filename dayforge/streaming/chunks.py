"""Land forum chunks of any number of days in batches, as they arrive, and compact complete days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayforge.operators.common import checkpointed, current_manifests, dense_positions
from dayforge.operators.ingest import chunk_completeness, is_day_item, missing_chunks, with_day_parts
from dayforge.plans.bronze import CHUNK_KEY, CHUNK_ORDER
from dayforge.plans.lake import Lake
from dayforge.schemas import DATE_PARTS, LANDED_HN_ITEM, LANDED_HN_ROW, PLATFORM_HN, SOURCE_HN
from dayforge.sources.files import path_exists, write_json

BATCH_PART = [T.StructField("date", T.StringType()), T.StructField("batch", T.LongType())]
BATCH_ROW = T.StructType(list(LANDED_HN_ROW.fields) + BATCH_PART)
BATCH_CHUNK = T.StructType([f for f in LANDED_HN_ROW.fields if f.name in CHUNK_KEY] + BATCH_PART)
COMPACTED = T.StructType(BATCH_PART)


def _read_json(lake: Lake, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(lake.spark, path):
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.schema(schema).json(path)


def read_batches(lake: Lake) -> DataFrame:
    """All rows landed in batches, each with its landing day and batch."""
    return _read_json(lake, lake.chunks(SOURCE_HN), BATCH_ROW)


def arrived_chunks(lake: Lake) -> DataFrame:
    """The chunks that each batch brought, by landing day, also those without a kept row."""
    return _read_json(lake, lake.receipts(SOURCE_HN), BATCH_CHUNK)


def land_batch(lake: Lake, rows: DataFrame, manifests: DataFrame, batch: int, chunks: DataFrame | None = None) -> None:
    """Keep the rows created on their landing's day and write them under date and batch.

    The same batch written again replaces its own files and no others. ``chunks`` lists the chunks that
    the batch brings (by default those that have rows); their receipts go last, so a chunk with a
    receipt has its rows.
    """
    landings = current_manifests(manifests).where(F.col("source") == SOURCE_HN).select("manifest_id", "date")
    number = F.lit(batch).cast("long").alias("batch")
    kept = lake.without_erased(rows, PLATFORM_HN, "by").join(landings, "manifest_id").where(is_day_item(F.col("time"), F.col("type"), F.col("date")))
    kept = kept.select(*LANDED_HN_ROW.fieldNames(), "date", number)
    # Folders first, so that the write needs no sort of its own.
    order = ["date", "batch", *CHUNK_ORDER[SOURCE_HN]]
    write_json(kept.repartitionByRange(*order).sortWithinPartitions(*order), lake.chunks(SOURCE_HN), ["date", "batch"])
    brought = (rows if chunks is None else chunks).select(*CHUNK_KEY).distinct()
    write_json(brought.join(landings, "manifest_id").select(*CHUNK_KEY, "date", number), lake.receipts(SOURCE_HN), ["date", "batch"])


def compact_complete_days(lake: Lake, manifests: DataFrame, receipts: DataFrame | None = None) -> None:
    """Write the compacted dataset of every day whose expected chunks have all arrived.

    A chunk has arrived once a batch brought it and, if ``receipts`` are given, it is listed there too.
    Only days with batches since their last compaction are written, so days that a stopped run left
    behind are picked up, and nothing is done twice.
    """
    arrived = arrived_chunks(lake)
    landed = arrived.groupBy("date").agg(F.max("batch").alias("batch"))
    known = arrived.select(*CHUNK_KEY).distinct()
    if receipts is not None:
        known = known.join(receipts, CHUNK_KEY, "left_semi")
    state = chunk_completeness(manifests, known).where(F.col("source") == SOURCE_HN)
    complete = state.groupBy("date").agg(F.every("ready").alias("ready")).where("ready").select("date")
    done_path = lake.path("bronze", SOURCE_HN, "compacted")
    due = landed.join(complete, "date", "left_semi").join(_read_json(lake, done_path, COMPACTED), ["date", "batch"], "left_anti")
    # One row per day. Collected, so that the days written and the days recorded are the same.
    days = [(row["date"], row["batch"]) for row in due.select("date", "batch").collect()]
    if not days:
        return
    rows = read_batches(lake).where(F.col("date").isin([date for date, _ in days])).drop("batch")
    numbered = dense_positions(rows, CHUNK_ORDER[SOURCE_HN], group=["date"])
    # Numbered rows already lie together by day and position.
    ordered = with_day_parts(numbered).drop("date").sortWithinPartitions(*DATE_PARTS, "position")
    write_json(ordered, lake.landed(SOURCE_HN), DATE_PARTS)
    write_json(lake.spark.createDataFrame(days, COMPACTED), done_path, ["date"])


def read_compacted_days(lake: Lake) -> DataFrame:
    """The rows of all compacted days, with ``date`` and ``position`` within the day."""
    parts = [T.StructField(name, T.StringType()) for name in ("year", "month", "day")]
    schema = T.StructType([T.StructField("position", T.LongType()), *LANDED_HN_ROW.fields, *parts])
    rows = _read_json(lake, lake.landed(SOURCE_HN), schema)
    return rows.select(F.concat_ws("-", "year", "month", "day").alias("date"), "position", *LANDED_HN_ROW.fieldNames())


def recover_lost_chunks(lake: Lake, manifests: DataFrame, fetch) -> DataFrame:
    """Fetch the chunks that no batch has brought, land them, and compact the days they complete.

    ``fetch`` takes the lost chunks (``manifest_id``, ``chunk_index`` and the id range ``first_id`` to
    ``last_id``) and returns their items. A chunk without items counts as arrived. Returns the lost chunks;
    none are left for a second run.
    """
    arrived = arrived_chunks(lake)
    lost = missing_chunks(manifests, arrived).where(F.col("source") == SOURCE_HN)
    # Fixed before the new receipts change what is missing.
    lost = checkpointed(lost)
    if not lost.isEmpty():
        last = arrived.agg(F.max("batch")).first()[0]
        land_batch(lake, fetch(lost), manifests, 0 if last is None else last + 1, lost)
    compact_complete_days(lake, manifests)
    return lost


def stream_chunk_ingest(
    spark: SparkSession,
    source_dir: str,
    manifests: DataFrame,
    receipts: DataFrame,
    lake: Lake,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Drain the arriving fetched rows under ``source_dir`` (Parquet files) into chunk files.

    Progress lives in ``checkpoint``; running again resumes after the last committed batch,
    and a replayed batch overwrites its own output, so a stop at any point neither loses
    nor adds rows. After the last batch, each day whose chunks have all arrived is compacted once.
    """
    reader = spark.readStream.schema(spark.read.parquet(source_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda rows, number: land_batch(lake, rows, manifests, number))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact_complete_days(lake, manifests, receipts)


def landed_stream_rows(lake: Lake) -> DataFrame:
    """All rows landed by the stream, each with its landing day."""
    return read_batches(lake).select("date", *LANDED_HN_ITEM.fieldNames())
