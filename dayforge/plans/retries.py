"""Landing a forum day from a service whose answers can fail: ask again, and list what never answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.functions.time import day_parts
from dayforge.operators.ingest import assign_id_chunks, is_day_item
from dayforge.plans.bronze import CHUNK_KEY, land_hn_day
from dayforge.plans.daily import day_landings
from dayforge.plans.lake import Lake
from dayforge.schemas import SOURCE_HN
from dayforge.sources.files import path_exists, replace_partition
from dayforge.sources.items import ANSWER, ItemService

ID_KEY = [*CHUNK_KEY, "id"]


def ids_of(chunks: DataFrame) -> DataFrame:
    """One row per id of the chunks, spread over tasks by chunk before there are many rows."""
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(tasks, *CHUNK_KEY).select(*CHUNK_KEY, F.explode(F.sequence("first_id", "last_id")).alias("id"))


def fetch_with_retries(lake: Lake, ids: DataFrame, service: ItemService, day: str, attempts: int = 3) -> DataFrame:
    """Ask for every id until it answers, ``attempts`` times at most.

    Each attempt is written with all its answers before the next one asks for the ids that failed in it. So
    no id is asked for again once it has answered, also after a stop, and a later run with more attempts
    goes on where this one ended. Returns each id's last answer with its ``attempt``.
    """
    spark, folder = lake.spark, lake.path("bronze", SOURCE_HN, "fetches", f"date={day}")
    last = None
    for attempt in range(1, attempts + 1):
        path = f"{folder}/attempt={attempt}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            service(ids, attempt).select(*ANSWER.fieldNames()).write.mode("overwrite").parquet(path)
        answers = spark.read.schema(ANSWER).parquet(path).withColumn("attempt", F.lit(attempt))
        last = answers if last is None else last.where("outcome != 'failed'").unionByName(answers)
        ids = answers.where("outcome = 'failed'").select(*ID_KEY)
        if ids.isEmpty():
            break
    return last


def land_with_retries(lake: Lake, manifests: DataFrame, service: ItemService, day: str, attempts: int = 3) -> DataFrame:
    """Fetch and land a forum day; items that answered late are landed in the chunk of their id.

    Ids that never answered are written beside the landed day (``bronze/hackernews/unanswered``); run again with
    more ``attempts`` to ask for them, and only them. Returns one row per id that exists: ``id``, ``attempts``
    and ``status``, which is 'landed', 'filtered' (of another day or type) or 'failed' (never answered).
    """
    chunks = assign_id_chunks(manifests.where((F.col("source") == SOURCE_HN) & (F.col("date") == day)))
    fetched = fetch_with_retries(lake, ids_of(chunks), service, day, attempts)
    found = fetched.where("outcome = 'found'").withColumn("seq", F.col("id"))
    land_hn_day(lake, found, day_landings(manifests, day), day, chunks.select(*CHUNK_KEY))
    year, month, dd = day_parts(day)
    failed = fetched.where("outcome = 'failed'").select(*ID_KEY, F.col("attempt").alias("attempts"))
    replace_partition(lake.spark, failed, lake.unanswered(SOURCE_HN), {"year": year, "month": month, "day": dd})
    status = F.when(F.col("outcome") == "failed", "failed").when(is_day_item(F.col("time"), F.col("type"), F.lit(day)), "landed")
    return fetched.where("outcome != 'absent'").select("id", F.col("attempt").alias("attempts"), status.otherwise("filtered").alias("status"))
