"""Building blocks shared by the jobs: first row per key, current manifests, positions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayforge.session import shared_dir


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the whole row that is smallest by ``order``.

    Runs as an aggregation, so rows of a hot key are reduced on the map side before the
    shuffle instead of being gathered into one task as a window would.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_first"))
    return picked.select(*keys, "_first.*").select(*df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the whole row that is largest by ``order``."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_last"))
    return picked.select(*keys, "_last.*").select(*df.columns)


def current_manifests(manifests: DataFrame) -> DataFrame:
    """One manifest per ``manifest_id``: the one written last (a restarted landing repeats its row)."""
    return last_per_key(manifests, ["manifest_id"], ["written_at"])


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, fixing its partitions and cutting lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# A table is broadcast only after it was counted and has at most so many rows.
BROADCAST_ROWS = 200_000


def run_together(steps: dict[str, Callable]) -> dict[str, object]:
    """Run independent Spark jobs at the same time, so that small ones don't wait for each other.

    Returns each step's result, or the exception that it raised; one failure does not stop the others."""

    def outcome(step: Callable):
        try:
            return step()
        except Exception as err:
            return err

    if not steps:
        return {}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return dict(zip(steps, pool.map(outcome, steps.values())))


def dense_positions(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` (within each ``group``), with no gaps.

    Rows equal in ``order`` (copies) get consecutive numbers in any order among themselves.
    Distributed like zip-with-index: rows are range-partitioned and sorted by (group,
    order), the layout is fixed by a checkpoint, and every (partition, group) piece is
    counted. A row's number is the size of its group's pieces in earlier partitions plus
    its index within its own piece. Range partitioning makes the pieces at most
    partitions + groups in number, so only that small table is windowed, and the rows
    join it on (partition, group): even a group holding most rows is spread over all
    partitions. A per-row tie-breaker lets the range partitioner split a large group of
    copies across tasks.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*group, *order, "_tie"]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    ranged = checkpointed(ranged)
    indexed = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_idx"),
    )
    keys = ["_pid", *group]
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        indexed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
        .select(*keys, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    if group:
        pieces = checkpointed(pieces)
    # Without groups there is one row per partition: bounded by the partition count chosen above.
    if not group or pieces.count() <= BROADCAST_ROWS:
        # Rows stay where they are, sorted, instead of being shuffled for the join.
        pieces = F.broadcast(pieces)
    numbered = indexed.join(pieces, keys)
    position = F.col("_before") + F.col("_idx") - F.col("_first")
    return numbered.select(*df.columns, position.cast("long").alias(name))
