"""Exact top-k inner-product search by Fagin's threshold algorithm, block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_DEPTH = 16


def whole_steps(embedding: Column, steps: int = 64) -> Column:
    """Components as whole numbers of 1/``steps``, rounded down; null unless every component is finite."""
    numbers = embedding.cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * steps).cast("long")))


def threshold_top(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest inner products of each query with ``vectors``, ties to the smaller id.

    Every dimension has its list of rows in order of value. The lists are read from both ends, to the
    same depth in all dimensions, and each row met is scored in full. What a row not met yet can reach
    is at most the sum of each query component times the better of the two values at the current depth.
    A query stops once its k-th score beats that bound. A row never matches the query of its own id.
    Of rows with the same id, a query gets the best one.
    """
    repeated = len(np.unique(ids)) < len(ids)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    n, size = vectors.shape
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(size, 1)
    number = np.float64 if largest < 2**53 else np.int64
    vectors, queries = vectors.astype(number), queries.astype(number)
    lists = np.argsort(vectors, axis=0, kind="stable")
    met = np.zeros(n, bool)
    best_ids = np.zeros((len(queries), 0), np.int64)
    best = np.zeros((len(queries), 0), np.int64)
    done, active, depth = [], np.arange(len(queries)), FIRST_DEPTH if size else n
    while len(active):
        depth = min(depth, n)
        near_end = np.zeros(n, bool)
        near_end[lists[:depth].ravel()] = True
        near_end[lists[n - depth :].ravel()] = True
        new = np.flatnonzero(near_end & ~met) if depth < n else np.flatnonzero(~met)
        met[new] = True
        scores = (queries[active] @ vectors[new].T).astype(np.int64)
        ids_now = np.concatenate([best_ids, np.broadcast_to(ids[new], scores.shape)], axis=1)
        scores = np.concatenate([best, scores], axis=1)
        allowed = ids_now != query_ids[active, None]
        kept = [_first(s, i, a, k, repeated) for s, i, a in zip(scores, ids_now, allowed)]
        if depth < n:
            rows = np.arange(size)
            low, high = vectors[lists[depth - 1], rows], vectors[lists[n - depth], rows]
            bound = np.maximum(queries[active] * low, queries[active] * high).sum(axis=1)
            stop = np.array([len(s) == k and s[-1] > b for (s, _), b in zip(kept, bound)])
        else:
            stop = np.ones(len(active), bool)
        done += [(query_ids[q], *kept[i]) for i, q in enumerate(active) if stop[i]]
        going = np.flatnonzero(~stop)
        width = max((len(kept[i][0]) for i in going), default=0)
        best = np.full((len(going), width), np.iinfo(np.int64).min)
        best_ids = np.repeat(query_ids[active[going], None], width, axis=1)
        for row, i in enumerate(going):
            best[row, : len(kept[i][0])], best_ids[row, : len(kept[i][0])] = kept[i]
        active, depth = active[going], depth * 4
    return pd.DataFrame(
        {
            "query_id": np.repeat(np.array([q for q, _, _ in done], np.int64), [len(s) for _, s, _ in done]),
            "vec_id": np.concatenate([i for _, _, i in done]) if done else np.empty(0, np.int64),
            "score": np.concatenate([s for _, s, _ in done]) if done else np.empty(0, np.int64),
        }
    )


def _first(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int, repeated: bool) -> tuple[np.ndarray, np.ndarray]:
    """The k highest allowed scores with their ids, ties by id; each id once where ids are ``repeated``."""
    scores, ids = scores[allowed], ids[allowed]
    if repeated:
        order = np.lexsort((-scores, ids))
        scores, ids = scores[order], ids[order]
        ids, best = np.unique(ids, return_index=True)
        scores = scores[best]
    if len(scores) > k:
        reach = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[reach], ids[reach]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, steps: int = 64, vector_block: int = 8192, query_block: int = 4096
) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` rows with the highest inner product.

    Takes ``vec_id`` (long) and ``embedding``; components count in whole steps (``whole_steps``). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties going to the smaller ``vec_id``; all
    other rows if there are fewer than ``k``. Rows with a null id or vector, or with a null or non-finite
    component, take no part; vectors are compared with those of the same length only. Repeated rows count
    once. Where an id has several vectors, each neighbour is ranked once, by the highest score of any.

    Queries and vectors are dealt into blocks of about the given sizes by a hash of the id. Each pair of
    blocks is searched by one task on its own, and the few best of each are ranked together.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_steps(F.col("embedding"), steps).alias("v"), is_query.alias("asks"))
    whole = whole.where("vec_id is not null and v is not null").withColumn("n", F.size("v"))
    rows, asking = whole.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = rows // vector_block + 1, asking // query_block + 1
    dealt = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking_once = whole.where("asks").select("n", "vec_id", "v").distinct()
    side_a = asking_once.select("n", "vec_id", "v", F.pmod(dealt, F.lit(groups)).cast("int").alias("g"), every(blocks).alias("b"))
    side_b = whole.select("n", "vec_id", "v").distinct().select("n", "vec_id", "v", every(groups).alias("g"), F.pmod(dealt, F.lit(blocks)).cast("int").alias("b"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        matrix = lambda side: np.stack(side["v"].to_list()).astype(np.int64).reshape(len(side), -1)
        return threshold_top(candidates["vec_id"].to_numpy(), matrix(candidates), queries["vec_id"].to_numpy(), matrix(queries), k)

    found = side_a.groupBy("n", "g", "b").cogroup(side_b.groupBy("n", "g", "b")).applyInPandas(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
