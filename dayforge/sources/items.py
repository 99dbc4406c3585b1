"""Fetching forum items by id: one task per block of ids, the fetcher injected."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayforge.schemas import HN_ITEM, HN_ITEM_FIELDS

Fetcher = Callable[[int], dict | None]

# An answer about one id: 'found' with the item's fields, 'absent' if it never existed, or 'failed'.
ANSWER = T.StructType(
    [T.StructField("manifest_id", T.LongType()), T.StructField("chunk_index", T.IntegerType()), *HN_ITEM_FIELDS, T.StructField("outcome", T.StringType())]
)
# Answers for ids (``manifest_id``, ``chunk_index``, ``id``) on the given attempt, one row per id.
ItemService = Callable[[DataFrame, int], DataFrame]


def fetch_items(id_blocks: DataFrame, fetch: Fetcher, concurrency: int = 16, tasks: int | None = None) -> DataFrame:
    """Fetch one record per id for blocks of ids (``first_id``..``last_id`` inclusive).

    Blocks (for example the chunks of assign_id_chunks) are spread over tasks; each task
    fetches its ids with a bounded thread pool. A failed or empty response gives no row.
    A retried task fetches again, so land the result before using it twice.
    """
    names = [f.name for f in HN_ITEM_FIELDS]

    def fetch_one(item_id: int):
        try:
            record = fetch(int(item_id))
        except Exception:
            return None
        if not record:
            return None
        return {n: record.get(n) for n in names}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            # One block at a time, so that memory holds no more than its items.
            for first, last in (block for batch in batches for block in zip(batch["first_id"], batch["last_id"])):
                found = [r for r in pool.map(fetch_one, range(int(first), int(last) + 1)) if r is not None]
                out = pd.DataFrame(found, columns=names)
                for n in ("id", "time", "score"):
                    out[n] = pd.array(out[n], dtype="Int64")
                yield out

    blocks = id_blocks.select("first_id", "last_id")
    if tasks:
        blocks = blocks.repartition(tasks)
    return blocks.mapInPandas(run, HN_ITEM)


def ask_for_items(fetch: Fetcher, concurrency: int = 16) -> ItemService:
    """An item service that is asked for single ids, by many tasks with some threads each.

    ``fetch`` returns the item, or None for an id that never existed; an error is a failed fetch."""
    names = [f.name for f in HN_ITEM_FIELDS if f.name != "id"]

    def ask(item_id: int) -> dict:
        try:
            item = fetch(int(item_id))
        except Exception:
            return {"outcome": "failed"}
        return {**{n: item.get(n) for n in names}, "outcome": "found"} if item else {"outcome": "absent"}

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                found = pd.DataFrame(list(pool.map(ask, batch["id"])), columns=[*names, "outcome"], index=batch.index, dtype=object)
                yield batch.join(found.astype({"time": "Int64", "score": "Int64"}))[ANSWER.fieldNames()]

    return lambda ids, attempt: ids.select("manifest_id", "chunk_index", "id").mapInPandas(answers, ANSWER)


def items_from_responses(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """Replay a fetch from stored responses: those of a landing (``manifest_id``) whose id lies in its
    inclusive range (``start_id``..``max_id``)."""
    hit = responses.join(ranges.select("manifest_id", "start_id", "max_id"), "manifest_id")
    return hit.where(F.col("id").between(F.col("start_id"), F.col("max_id"))).select(*[f.name for f in HN_ITEM_FIELDS])
