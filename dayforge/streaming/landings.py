"""Which landings were complete when their day was due, told while chunk receipts arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayforge.operators.common import checkpointed, current_manifests, last_per_key
from dayforge.sources.files import overwrite_partitions, path_exists

WAIT_SECONDS = 3600
# Times are microseconds since 1970. ``seen_until`` is the latest arrival of the landing in the batch.
PROGRESS = "manifest_id long, on_time long, completed_at long, seen_until long"
NEVER = np.iinfo(np.int64).max


def _due(wait: int):
    return F.unix_micros("written_at") + F.lit(wait * 1_000_000)


def _take_receipts(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the earliest arrival of each chunk of one landing, 8 bytes a chunk, and give the new totals."""
    earliest = np.frombuffer(state.get[0], dtype=np.int64).copy() if state.exists else np.empty(0, dtype=np.int64)
    due, seen = 0, 0
    for batch in batches:
        total, due = int(batch["total_chunks"].iloc[0]), int(batch["due"].iloc[0])
        if total > len(earliest):
            earliest = np.append(earliest, np.full(total - len(earliest), NEVER))
        earliest = earliest[:total]
        np.minimum.at(earliest, batch["chunk_index"].to_numpy(np.int64), batch["arrived"].to_numpy(np.int64))
        seen = max(seen, int(batch["arrived"].max()))
    state.update((earliest.tobytes(),))
    last = int(earliest.max())
    totals = {"manifest_id": [key[0]], "on_time": [int((earliest <= due).sum())], "completed_at": [None if last == NEVER else last], "seen_until": [seen]}
    yield pd.DataFrame(totals).astype({"completed_at": "Int64"})


def watch_landings(
    spark: SparkSession,
    source_dir: str,
    manifests: DataFrame,
    progress_path: str,
    checkpoint: str,
    wait: int = WAIT_SECONDS,
    files_per_batch: int | None = None,
) -> None:
    """Drain the receipts arriving under ``source_dir`` (Parquet) and write each touched landing's totals.

    A landing's arrivals are kept as stream state, so no receipt is read twice. Progress lives in
    ``checkpoint``; running again goes on from there, and a replayed batch replaces its own totals.
    Receipts of unknown landings, outside the expected chunks or without a time don't count.
    """
    expected = checkpointed(current_manifests(manifests).select("manifest_id", "total_chunks", _due(wait).alias("due")))
    reader = spark.readStream.schema(spark.read.parquet(source_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    receipts = reader.parquet(source_dir).select("manifest_id", "chunk_index", F.unix_micros("arrived_at").alias("arrived"))
    counted = receipts.join(expected, "manifest_id").where("arrived is not null and chunk_index >= 0 and chunk_index < total_chunks")
    totals = counted.groupBy("manifest_id").applyInPandasWithState(_take_receipts, PROGRESS, "earliest binary", "update", "NoTimeout")

    def keep(updated: DataFrame, batch: int) -> None:
        overwrite_partitions(updated.withColumn("batch", F.lit(batch).cast("long")), progress_path, ["batch"])

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(keep)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landing_reports(
    spark: SparkSession, progress_path: str, manifests: DataFrame, wait: int = WAIT_SECONDS, drained: bool = False
) -> DataFrame:
    """How complete each landing was when due: ``on_time``, ``late`` or ``incomplete``, with 'n of m' chunks.

    Can be asked between batches. Landings still open are reported once the receipts seen reach past their
    due time, without waiting for missing chunks; when these arrive, the report changes to ``late``.
    ``drained`` reports every landing, for when no more receipts are to come.
    """
    schema = f"{PROGRESS}, batch long"
    written = path_exists(spark, progress_path)
    progress = spark.read.schema(schema).parquet(progress_path) if written else spark.createDataFrame([], schema)
    latest = last_per_key(progress, ["manifest_id"], ["batch"]).drop("seen_until", "batch")
    now = progress.agg(F.max("seen_until")).first()[0]
    landings = current_manifests(manifests).withColumn("due", _due(wait)).join(latest, "manifest_id", "left")
    completed = F.when(F.col("total_chunks") <= 0, F.unix_micros("written_at")).otherwise(F.col("completed_at"))
    rows = landings.withColumn("completed", completed)
    if not drained:
        rows = rows.where(F.col("completed").isNotNull() | (F.col("due") <= F.lit(now).cast("long")))
    return rows.select(
        "manifest_id",
        "source",
        "date",
        F.timestamp_micros("due").alias("due_at"),
        F.concat_ws(" of ", F.coalesce("on_time", F.lit(0)).cast("string"), F.col("total_chunks").cast("string")).alias("progress"),
        F.timestamp_micros("completed").alias("completed_at"),
        F.when(F.col("completed") <= F.col("due"), "on_time").when(F.col("completed").isNotNull(), "late").otherwise("incomplete").alias("status"),
    )
