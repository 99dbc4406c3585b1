"""Bronze: land raw records as JSON chunk files, record manifests and receipts, and
compact a day into one ordered dataset once every expected chunk has arrived."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayforge.functions.time import day_parts
from dayforge.operators.common import checkpointed, dense_positions
from dayforge.operators.ingest import filter_day_items, row_chunk_index, with_day_parts
from dayforge.operators.validate import hn_item_reasons, validate_x_tweets
from dayforge.plans.lake import Lake
from dayforge.schemas import (
    CHUNK_SIZE,
    DATE_PARTS,
    LANDED_HN_ROW,
    LANDED_X_ROW,
    MANIFEST,
    PLATFORM_HN,
    PLATFORM_X,
    RECEIPT,
    SOURCE_HN,
    SOURCE_X,
    X_RAW_COLUMNS,
)
from dayforge.sources.files import (
    partition_path,
    path_exists,
    remove_path,
    replace_partition,
    write_counted,
    write_json,
)


@dataclass
class Landing:
    """Outcome of landing one source for one day."""

    source: str
    date: str
    rows: int
    total_chunks: int
    arrived: int
    compacted: bool

    @property
    def progress(self) -> str:
        return f"{self.arrived} of {self.total_chunks}"


_PART_SCHEMA = [T.StructField(c, T.StringType()) for c in ("year", "month", "day")]
HN_CHUNK_READ = T.StructType(list(LANDED_HN_ROW.fields) + _PART_SCHEMA)
HN_DAILY = T.StructType([T.StructField("position", T.LongType())] + list(LANDED_HN_ROW.fields))
X_DAILY = T.StructType([T.StructField("position", T.LongType())] + list(LANDED_X_ROW.fields))
X_CHUNK_READ = T.StructType(list(X_DAILY.fields) + _PART_SCHEMA)


# Chunks are told apart by landing and index; a day's rows are ordered by chunk, then by sequence.
CHUNK_KEY = ["manifest_id", "chunk_index"]
CHUNK_ORDER = {SOURCE_HN: [*CHUNK_KEY, "seq"], SOURCE_X: ["chunk_index", "seq"]}
# The export is landed whole, as the one landing of its day.
X_MANIFEST_ID = 0


def _row_columns(source: str) -> list[str]:
    """Columns of a chunk file. Export rows have their final position from the start, as chunks are cut by it."""
    return (LANDED_HN_ROW if source == SOURCE_HN else X_DAILY).fieldNames()


def _day_folder(base: str, day: str) -> str:
    year, month, dd = day_parts(day)
    return partition_path(base, {"year": year, "month": month, "day": dd})


def _earlier_rows(lake: Lake, source: str, day: str) -> DataFrame | None:
    """Rows of the day that were landed before: its chunk files, or the compacted day."""
    if path_exists(lake.spark, _day_folder(lake.chunks(source), day)):
        return read_chunks(lake, source, day)
    if path_exists(lake.spark, _day_folder(lake.landed(source), day)):
        return read_landed_day(lake, source, day)
    return None


def _write_chunks(lake: Lake, source: str, rows: DataFrame, day: str, replaced: DataFrame | None = None) -> int:
    """Land chunk rows in the day's folder, whose files hold contiguous runs of chunks, so a day is a
    handful of files, not one folder per chunk.

    ``replaced`` lists the chunks that were fetched, by manifest and index: their earlier rows go, also
    where no new row was kept, and those of all other chunks stay. Without it the whole day is replaced,
    and ``rows`` come in chunk order already."""
    folder = _day_folder(lake.chunks(source), day)
    columns, order = _row_columns(source), CHUNK_ORDER[source]
    new = rows.select(*columns)
    if replaced is not None:
        earlier = _earlier_rows(lake, source, day)
        if earlier is not None:
            others = earlier.select(*columns).join(replaced, CHUNK_KEY, "left_anti")
            new = checkpointed(others.select(*columns).unionByName(new))
        new = new.repartitionByRange(*order)
    lake.mark_created(folder)
    return write_counted(new.sortWithinPartitions(*order), lambda d: write_json(d, folder))


def write_manifests(lake: Lake, source: str, day: str, manifests: list[dict]) -> None:
    """Record what a complete landing of the day holds: one row per manifest."""
    rows = [tuple({"source": source, "date": day, **m}.get(name) for name in MANIFEST.fieldNames()) for m in manifests]
    path = lake.manifests(source)
    lake.mark_created(partition_path(path, {"date": day}))
    write_json(lake.spark.createDataFrame(rows, MANIFEST).drop("source"), path, ["date"])


def write_receipts(lake: Lake, source: str, day: str, chunks: DataFrame, keep_earlier: bool = False) -> None:
    """One receipt per chunk written, including chunks whose rows were all filtered out.

    With ``keep_earlier`` the day's earlier receipts stay, so that chunks may arrive in any number of landings."""
    path = lake.receipts(source)
    folder = partition_path(path, {"date": day})
    receipts = chunks.select(*CHUNK_KEY)
    if keep_earlier and path_exists(lake.spark, folder):
        receipts = checkpointed(receipts.union(lake.spark.read.schema(RECEIPT).json(folder)).distinct())
    lake.mark_created(folder)
    write_json(receipts.distinct().withColumn("date", F.lit(day)), path, ["date"])


def arrived_chunks(lake: Lake, source: str, day: str, manifests: list[dict]) -> int:
    """Distinct chunks with a receipt inside their manifest's range."""
    path = partition_path(lake.receipts(source), {"date": day})
    if not path_exists(lake.spark, path):
        return 0
    expected = lake.spark.createDataFrame(
        [(m["manifest_id"], m["total_chunks"]) for m in manifests], "manifest_id long, total_chunks int"
    )
    receipts = lake.spark.read.schema(RECEIPT).json(path).join(expected, "manifest_id")
    return receipts.where("chunk_index >= 0 and chunk_index < total_chunks").select(*CHUNK_KEY).distinct().count()


def read_chunks(lake: Lake, source: str, day: str) -> DataFrame:
    schema = HN_CHUNK_READ if source == SOURCE_HN else X_CHUNK_READ
    path = _day_folder(lake.chunks(source), day)
    if not path_exists(lake.spark, path):
        raise FileNotFoundError(path)
    return lake.spark.read.schema(schema).option("basePath", lake.chunks(source)).json(path)


def compact_day(lake: Lake, source: str, day: str) -> int:
    """Write the day's chunks as one dataset in chunk order, with ``position``,
    then remove the chunk files and the manifest this process wrote. Range-partitioned,
    never funnelled through one task."""
    columns = _row_columns(source)
    if not path_exists(lake.spark, _day_folder(lake.chunks(source), day)):
        # Nothing was landed: record the day as landed and empty, so readers can tell it
        # apart from a day that was never landed.
        empty = lake.spark.createDataFrame([], HN_DAILY if source == SOURCE_HN else X_DAILY)
        empty.write.mode("overwrite").json(_day_folder(lake.landed(source), day))
        return 0
    landed = read_chunks(lake, source, day).select(*columns)
    if source == SOURCE_X:
        numbered = landed.repartitionByRange("position")
    else:
        numbered = dense_positions(landed, CHUNK_ORDER[source])
    # Both are range-partitioned in position order; sorting within partitions is enough.
    ordered = numbered.sortWithinPartitions("position")
    target = _day_folder(lake.landed(source), day)
    rows = write_counted(ordered, lambda d: write_json(d, target))
    for folder in (
        _day_folder(lake.chunks(source), day),
        partition_path(lake.manifests(source), {"date": day}),
    ):
        if folder in lake.created:
            remove_path(lake.spark, folder)
    return rows


def write_landed_days(lake: Lake, source: str, rows: DataFrame, group: list[str]) -> None:
    """Write the landed rows of many days at once, each day as one dataset in chunk order.

    ``rows`` have their landing ``date``; positions run through each ``group``. Only the days present are replaced."""
    columns = ["date", *_row_columns(source)]
    numbered = with_day_parts(dense_positions(rows.select(*columns), CHUNK_ORDER[source], group=group)).drop("date")
    write_json(numbered, lake.landed(source), DATE_PARTS)


def read_landed_day(lake: Lake, source: str, day: str) -> DataFrame:
    """A compacted landed day, read back with its explicit schema; a missing day raises."""
    path = _day_folder(lake.landed(source), day)
    schema = HN_DAILY if source == SOURCE_HN else X_DAILY
    if not path_exists(lake.spark, path):
        raise FileNotFoundError(path)
    return lake.spark.read.schema(schema).json(path)


def read_arrived_day(lake: Lake, source: str, day: str) -> DataFrame:
    """All rows of the day that have arrived, whether or not it is complete; a day never landed raises."""
    rows = _earlier_rows(lake, source, day)
    if rows is None:
        raise FileNotFoundError(_day_folder(lake.landed(source), day))
    return rows


def land_hn_day(
    lake: Lake, fetched: DataFrame, manifests: list[dict], day: str, chunks: DataFrame | None = None
) -> Landing:
    """Land fetched forum items of one day.

    ``fetched`` holds every item that the day's landings fetched, with ``manifest_id``, ``chunk_index``
    and ``seq``; ``manifests`` has ``manifest_id``, ``start_id``, ``max_id`` and ``total_chunks`` of each
    landing. ``chunks`` lists the fetched chunks by manifest and index; name it where a fetch may
    have returned nothing, as by default only chunks with items count.

    Items created on the day with a forum post type are landed as chunk files; every fetched
    chunk gets a receipt, also when none of its rows were kept. Once all chunks have arrived the day
    is compacted. A rerun replaces the same chunks and so changes nothing. Chunks that were
    lost can be landed later, alone: they join the day's other chunks and complete it.
    """
    if chunks is None:
        chunks = fetched.select(*CHUNK_KEY).distinct()
    fetched = lake.without_erased(fetched, PLATFORM_HN, "by")
    kept = filter_day_items(fetched, day).select(*LANDED_HN_ROW.fieldNames())
    rows = _write_chunks(lake, SOURCE_HN, kept, day, chunks)
    write_receipts(lake, SOURCE_HN, day, chunks, keep_earlier=True)
    write_quarantine(lake, SOURCE_HN, day, hn_item_reasons(fetched.withColumn("landing_date", F.lit(day))))
    write_manifests(lake, SOURCE_HN, day, manifests)
    total = sum(m["total_chunks"] for m in manifests)
    arrived = arrived_chunks(lake, SOURCE_HN, day, manifests)
    compacted = arrived >= total
    if compacted:
        compact_day(lake, SOURCE_HN, day)
    return Landing(SOURCE_HN, day, rows, total, arrived, compacted)


def land_x_day(lake: Lake, export_rows: DataFrame, day: str, source_key: str, size: int = CHUNK_SIZE) -> Landing:
    """Land the whole microblog export for a run day, cut into chunks of ``size`` records in
    ``seq`` order (no date filter: every run lands the export again)."""
    export_rows = lake.without_erased(export_rows, PLATFORM_X, "user_name")
    chunked = row_chunk_index(export_rows.select("seq", *X_RAW_COLUMNS), size=size)
    chunked = chunked.select(*X_DAILY.fieldNames())
    # Numbered rows come range-partitioned in seq order, so chunks are already contiguous.
    rows = _write_chunks(lake, SOURCE_X, chunked, day)
    write_quarantine(lake, SOURCE_X, day, validate_x_tweets(export_rows))
    total = -(-rows // size)
    manifests = [{"manifest_id": X_MANIFEST_ID, "total_chunks": total, "source_key": source_key}]
    write_receipts(lake, SOURCE_X, day, chunked.select(F.lit(X_MANIFEST_ID).alias("manifest_id"), "chunk_index"))
    write_manifests(lake, SOURCE_X, day, manifests)
    arrived = arrived_chunks(lake, SOURCE_X, day, manifests)
    compacted = arrived >= total
    if compacted:
        compact_day(lake, SOURCE_X, day)
    return Landing(SOURCE_X, day, rows, total, arrived, compacted)


def read_landed_rows(lake: Lake, landing: Landing) -> DataFrame:
    """The rows a landing wrote: the compacted day, or the chunk files when incomplete."""
    if landing.compacted:
        return read_landed_day(lake, landing.source, landing.date).drop("position")
    return read_chunks(lake, landing.source, landing.date).select(*_row_columns(landing.source))


def write_quarantine(lake: Lake, source: str, day: str, flagged: DataFrame) -> int:
    """Write the rows a day's landing rejects or distrusts, with the reason, beside the
    landed day (the day's report is replaced on a rerun)."""
    year, month, dd = day_parts(day)
    return replace_partition(lake.spark, flagged, lake.quarantine(source), {"year": year, "month": month, "day": dd})
