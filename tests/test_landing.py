"""Forum days whose chunks arrive in several landings, on hand-made items."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dayforge.operators.ingest import ingest_manifest
from dayforge.plans.bronze import land_hn_day, read_arrived_day, read_landed_day
from dayforge.plans.lake import Lake, seed_lake
from dayforge.plans.silver import normalize_hn_day
from dayforge.schemas import LANDED_HN_ITEM, SOURCE_HN
from dayforge.sources.files import write_json
from tests import fixtures as fx

DAY, NOON = "2024-01-15", 1705320000
MANIFEST = {"manifest_id": 1, "total_chunks": 3, "start_id": 0, "max_id": 2999}


def fetched(spark, *items):
    """Rows of (id, title, type); the chunk follows from the id."""
    names = LANDED_HN_ITEM.fieldNames()
    rows = []
    for item, title, kind in items:
        values = {"id": item, "title": title, "type": kind, "time": NOON, "seq": item, "chunk_index": item // 1000, "by": "ann"}
        rows.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(rows, LANDED_HN_ITEM).withColumn("manifest_id", F.lit(1).cast("long"))


def titles(rows):
    return {r.id: r.title for r in rows.collect()}


@pytest.fixture
def lake(spark, tmp_path):
    return seed_lake(Lake(spark, str(tmp_path)), posts=fx.empty_posts(spark), users=fx.stored_users(spark))


def test_lost_chunk_completes_the_day_later(spark, lake):
    first = land_hn_day(lake, fetched(spark, (1, "a", "story"), (2001, "c", "story")), [MANIFEST], DAY)
    assert (first.progress, first.compacted) == ("2 of 3", False)
    # One forum user is stored, who posts nothing on this day; the day's author has a profile only later.
    assert normalize_hn_day(lake, fx.profiles(spark).where("false"), DAY).users == 1
    normalized = normalize_hn_day(lake, fx.profiles(spark), DAY)
    assert (normalized.posts, normalized.new_users, normalized.users) == (2, 1, 2)
    assert normalize_hn_day(lake, fx.profiles(spark).where("false"), DAY).users == 2
    second = land_hn_day(lake, fetched(spark, (1001, "b", "story")), [MANIFEST], DAY)
    assert (second.progress, second.compacted) == ("3 of 3", True)
    landed = read_landed_day(lake, SOURCE_HN, DAY)
    assert [(r.position, r.id) for r in landed.orderBy("position").collect()] == [(0, 1), (1, 1001), (2, 2001)]


def test_chunk_landed_again_replaces_only_its_rows(spark, lake):
    everything = [(1, "a", "story"), (1001, "b", "story"), (2001, "c", "story")]
    assert land_hn_day(lake, fetched(spark, *everything), [MANIFEST], DAY).compacted
    land_hn_day(lake, fetched(spark, (1001, "new", "story"), (1002, "more", "job")), [MANIFEST], DAY)
    assert titles(read_landed_day(lake, SOURCE_HN, DAY)) == {1: "a", 1001: "new", 1002: "more", 2001: "c"}


def test_chunk_without_kept_rows_clears_its_earlier_rows(spark, lake):
    land_hn_day(lake, fetched(spark, (1, "a", "story"), (1001, "b", "story")), [MANIFEST], DAY)
    land_hn_day(lake, fetched(spark, (1001, "b", "unknown kind")), [MANIFEST], DAY)
    assert titles(read_arrived_day(lake, SOURCE_HN, DAY)) == {1: "a"}
    land_hn_day(lake, fetched(spark, (1, "a", "unknown kind")), [MANIFEST], DAY)
    assert titles(read_arrived_day(lake, SOURCE_HN, DAY)) == {}


def test_day_never_landed_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        normalize_hn_day(lake, fx.profiles(spark), DAY)


def test_manifest_ends_at_the_run_time(spark):
    def forum(**options):
        rows = ingest_manifest(fx.items(spark), fx.tweets(spark), fx.DAY, fx.DAY, "export-2.csv", size=2, **options).collect()
        assert [(r["total_chunks"], r["source_key"]) for r in rows if r["source"] == "twitter"] == [(3, "export-2.csv")]
        return [(r["start_id"], r["max_id"], r["total_chunks"]) for r in rows if r["source"] == "hackernews"]

    first = forum()[0][0]
    assert forum() == [(first, 7, (7 - first) // 2 + 1)]
    assert forum(run_time=datetime.fromtimestamp(fx.T0 + 121, timezone.utc)) == [(first, 3, (3 - first) // 2 + 1)]
    assert forum(run_time=datetime.fromtimestamp(fx.T0 + 90000, timezone.utc)) == [(first, 8, (8 - first) // 2 + 1)]


def test_equal_indexes_of_two_landings_are_two_chunks(spark, lake):
    landings = [{**MANIFEST, "manifest_id": number, "total_chunks": 1} for number in (1, 2)]
    one = fetched(spark, (1, "a", "story"))
    two = fetched(spark, (2, "b", "story")).withColumn("manifest_id", F.lit(2).cast("long"))
    assert land_hn_day(lake, one, landings, DAY).progress == "1 of 2"
    assert land_hn_day(lake, two, landings, DAY).compacted
    nothing = one.where("false")
    chunk = one.select("manifest_id", "chunk_index")
    land_hn_day(lake, nothing, landings, DAY, chunk)
    assert titles(read_landed_day(lake, SOURCE_HN, DAY)) == {2: "b"}


def test_landed_json_is_packed(spark, tmp_path):
    write_json(spark.range(3), str(tmp_path / "rows"))
    assert list((tmp_path / "rows").glob("*.json.gz")) and not list((tmp_path / "rows").glob("*.json"))
    assert spark.read.schema("id long").json(str(tmp_path / "rows")).count() == 3
