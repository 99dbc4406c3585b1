"""Forum chunks landed in batches: by a stream that stops, and again after chunks were lost. The items are made up."""

import pytest
from pyspark.sql import functions as F

from dayforge.plans.lake import Lake
from dayforge.streaming.chunks import (
    compact_complete_days,
    land_batch,
    landed_stream_rows,
    read_compacted_days,
    recover_lost_chunks,
    stream_chunk_ingest,
)
from tests import fixtures as fx

NEXT = "2024-01-16"
# (manifest, chunk, seq, time); seq 3 is of another day, seq 4 comes twice.
ITEMS = [(1, 0, 1, fx.T0), (1, 1, 2, fx.T0 + 5), (1, 1, 3, fx.T0 - 5), (2, 0, 4, fx.T0 + 86400), (2, 0, 4, fx.T0 + 86400), (2, 1, 5, fx.T0 + 86401)]
LANDED = [(fx.DAY, 1), (fx.DAY, 2), (NEXT, 4), (NEXT, 4), (NEXT, 5)]


def items(spark, rows=ITEMS):
    made = spark.createDataFrame(rows, "manifest_id long, chunk_index int, seq long, time long")
    other = {name: F.lit(None).cast("string").alias(name) for name in ("by", "title", "text")}
    return made.select("*", F.col("seq").alias("id"), F.lit("story").alias("type"), F.lit(1).cast("long").alias("score"), *other.values())


def manifests(spark, chunks=2):
    rows = [(number, "hackernews", day, chunks, 0, 1999, None, fx.FETCHED) for number, day in ((1, fx.DAY), (2, NEXT))]
    return spark.createDataFrame(rows, fx.MANIFEST_SCHEMA)


def receipts(spark, *chunks):
    return spark.createDataFrame(chunks, "manifest_id long, chunk_index int")


def compacted(lake):
    return sorted((r.date, r.position, r.seq) for r in read_compacted_days(lake).collect())


@pytest.mark.parametrize("per_batch", [1, None])
def test_stream_compacts_only_complete_days(spark, tmp_path, per_batch):
    lake, source = Lake(spark, str(tmp_path / "lake")), str(tmp_path / "arriving")
    every = receipts(spark, (1, 0), (1, 1), (2, 0), (2, 1))

    def run(rows):
        items(spark, rows).write.mode("append").parquet(source)
        stream_chunk_ingest(spark, source, manifests(spark), every, lake, str(tmp_path / "progress"), per_batch)

    run(ITEMS[:4])
    assert compacted(lake) == [(fx.DAY, 0, 1), (fx.DAY, 1, 2)]
    run(ITEMS[4:])
    assert sorted((r.date, r.seq) for r in landed_stream_rows(lake).collect()) == LANDED
    assert compacted(lake) == [(fx.DAY, 0, 1), (fx.DAY, 1, 2), (NEXT, 0, 4), (NEXT, 1, 4), (NEXT, 2, 5)]


def test_day_without_all_receipts_stays_open(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    land_batch(lake, items(spark), manifests(spark), 0)
    compact_complete_days(lake, manifests(spark), receipts(spark, (1, 0), (2, 0), (2, 1)))
    assert {date for date, _, _ in compacted(lake)} == {NEXT}


def test_batch_written_again_replaces_its_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for _ in range(2):
        land_batch(lake, items(spark), manifests(spark), 0)
    assert sorted((r.date, r.seq) for r in landed_stream_rows(lake).collect()) == LANDED


def test_lost_chunks_are_fetched_once(spark, tmp_path):
    lake, expected = Lake(spark, str(tmp_path)), manifests(spark, chunks=3)
    source, fetched = items(spark), []

    def fetch(lost):
        fetched.append(sorted((r.manifest_id, r.chunk_index, r.first_id, r.last_id) for r in lost.collect()))
        return source.join(lost, ["manifest_id", "chunk_index"], "left_semi")

    land_batch(lake, source.where("chunk_index = 0"), expected, 0)
    compact_complete_days(lake, expected)
    assert compacted(lake) == []
    assert recover_lost_chunks(lake, expected, fetch).count() == 4
    after = compacted(lake)
    assert after == [(fx.DAY, 0, 1), (fx.DAY, 1, 2), (NEXT, 0, 4), (NEXT, 1, 4), (NEXT, 2, 5)]
    assert recover_lost_chunks(lake, expected, fetch).count() == 0
    assert compacted(lake) == after and len(fetched) == 1
    assert fetched[0][0] == (1, 1, 1000, 1999)
