"""Daily forum content counts kept current while stored posts arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayforge.functions.quality import dq_score_from_counts, non_null_cells
from dayforge.operators.common import checkpointed
from dayforge.operators.metrics import CONTENT_SCORE_COLUMNS
from dayforge.schemas import HN_POST_TYPES, POST_COLUMNS, DATE_PARTS
from dayforge.sources.files import overwrite_partitions, path_exists

PER_TYPE_SCHEMA = "post_type string, count bigint, cells bigint, date string"


def _per_type(posts: DataFrame) -> DataFrame:
    """Running count and non-null cells per (created day, post_type): Spark keeps this
    aggregate in its state store and emits only the groups a batch changed."""
    forum = posts.where(F.col("post_type").isin(*HN_POST_TYPES)).select(
        *POST_COLUMNS, *DATE_PARTS, F.substring("created_at", 1, 10).alias("date_only")
    )
    return forum.groupBy(F.col("date_only").alias("date"), "post_type").agg(
        F.count(F.lit(1)).alias("count"), F.sum(non_null_cells(CONTENT_SCORE_COLUMNS)).cast("long").alias("cells")
    )


def _apply_updates(spark: SparkSession, state_path: str, out_path: str):
    """foreachBatch body: merge the changed groups into the per-type table, then rewrite the
    counts of every touched day with the day's new score. Replaying a batch is harmless,
    because the emitted values are totals, not increments."""

    def apply(updated: DataFrame, batch_id: int) -> None:
        # Read several times below; each time would run the batch and write its state again.
        updated = updated.select("post_type", "count", "cells", "date").persist()
        if path_exists(spark, state_path):
            touched = updated.select("date").distinct()
            before = spark.read.schema(PER_TYPE_SCHEMA).parquet(state_path).join(touched, "date", "left_semi")
            merged = before.join(updated, ["date", "post_type"], "left_anti").unionByName(updated)
        else:
            merged = updated
        merged = checkpointed(merged)
        updated.unpersist()
        overwrite_partitions(merged, state_path, ["date"])
        day = Window.partitionBy("date")
        counts = merged.select(
            "post_type",
            "count",
            dq_score_from_counts(F.sum("cells").over(day), len(CONTENT_SCORE_COLUMNS), F.sum("count").over(day)).alias(
                "dq_score"
            ),
            "date",
        )
        overwrite_partitions(counts, out_path, ["date"])

    return apply


def stream_daily_content_counts(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Drain stored posts arriving under ``source_dir`` (Parquet) and keep ``out_path``
    (daily_content_counts, partitioned by date) current. State and progress live in
    ``checkpoint``; running again resumes from it."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    posts = reader.parquet(source_dir)
    query = (
        _per_type(posts)
        .writeStream.outputMode("update")
        .foreachBatch(_apply_updates(spark, checkpoint.rstrip("/") + "_per_type", out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema("post_type string, count bigint, dq_score double, date string").parquet(out_path).select(
        "date", "post_type", "count", "dq_score"
    )
