"""Whitening of embeddings: an exact covariance from sums of squares alone, and its leading components.

The variance of a sum tells how two dimensions move together: cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.
So squares of every dimension and of every sum of two are all that has to be added up, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.operators.common import checkpointed

STEPS, OFFSET = 1024, 100_000
WHOLE = pa.decimal128(38, 0)


class Fit(NamedTuple):
    """``n`` vectors whose entries add up to ``sums``; ``centre`` is their mean, rounded to whole numbers."""

    n: int
    sums: list[int]
    centre: np.ndarray

    @property
    def rest(self) -> list[int]:
        """What the entries less ``centre`` add up to."""
        return [s - self.n * int(c) for s, c in zip(self.sums, self.centre)]


def fixed_point(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite entries as whole numbers: ``vec_id`` and ``x``."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return vectors.where(F.coalesce(usable & (F.size("embedding") > 0), F.lit(False))).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_sums(rows: DataFrame) -> Fit | None:
    """Number of vectors and sum of every dimension, over vectors of the length that most of them have."""
    totals = checkpointed(
        rows.select(F.size("x").alias("length"), F.posexplode("x").alias("i", "value")).groupBy("length", "i").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    most = totals.where("i = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return None
    sums = [r.total for r in totals.where(F.col("length") == most.length).orderBy("i").collect()]
    return Fit(most.n, sums, np.array([round(s / most.n) for s in sums]))


def squares(centred: np.ndarray) -> np.ndarray:
    """Sums over all rows of the squares of each dimension (on the diagonal) and of each sum of two (above it)."""
    if 4 * len(centred) * int(np.abs(centred).max(initial=0)) ** 2 >= 2**63:
        centred = centred.astype(object)
    dims = centred.shape[1]
    out = np.zeros((dims, dims), object)
    for i in range(dims):
        both = centred[:, i:] + centred[:, i : i + 1]
        both[:, 0] = centred[:, i]
        out[i, i:] = (both * both).sum(axis=0)
    return out


def covariance(rows: DataFrame, fit: Fit) -> np.ndarray:
    """The covariance (divisor n), from exact variances of all dimensions and of all sums of two."""
    above = np.triu_indices(len(fit.sums))

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(squares(_matrix(b["x"]) - fit.centre) for b in batches if len(b))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([*map(pa.array, above), pa.array(map(Decimal, total[above]), WHOLE)], names=["i", "j", "total"])

    sums = rows.select("x").mapInArrow(partial, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    # One row for each two dimensions, whatever the number of vectors. All variances are times n * n.
    variance = {}
    for i, j, total in sums.collect():
        rest = fit.rest[i] if i == j else fit.rest[i] + fit.rest[j]
        variance[i, j] = fit.n * int(total) - rest * rest
    out = np.zeros((len(fit.sums),) * 2)
    for (i, j), var in variance.items():
        shared = 2 * var if i == j else var - variance[i, i] - variance[j, j]
        out[i, j] = out[j, i] = shared / (2 * fit.n**2)
    return out


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on their leading components, each scaled to variance 1.

    Takes ``vec_id`` and ``embedding``. Vectors that are null, empty or hold null or non-finite entries take
    no part, and neither do those of another length than most have. All others count in the fit, repeated rows
    each time. Entries c count as floor(1024 * c) + 100000, so that all sums are exact.

    Returns one row for each vector and component (from 1, by falling variance): ``vec_id``, ``component``,
    ``n`` (vectors of the fit), ``deviation`` (sum over the dimensions of the squares of n times the entry
    less the dimension's sum), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of all whitened values is from the identity at most).
    Components without variance are left out, so equal vectors, one vector or none give no rows.
    """
    rows = fixed_point(vectors)
    fit = fit_sums(rows)
    none = rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if fit is None:
        return none
    rows = rows.where(F.size("x") == len(fit.sums))
    matrix = covariance(rows, fit)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    found = int((values > len(matrix) * np.finfo(float).eps * np.trace(matrix)).sum())
    if not found:
        return none
    scaled = directions[:, :found] / np.sqrt(values[:found])
    mean = np.array([r / fit.n for r in fit.rest])

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _matrix(batch["x"]) - fit.centre if len(batch) else np.zeros((0, len(mean)), int)
            apart = ((fit.n * centred.astype(object) - np.array(fit.rest, object)) ** 2).sum(axis=1)
            whitened = pa.array(list((centred - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.record_batch([batch["vec_id"], pa.array(map(Decimal, apart), WHOLE), whitened], names=["vec_id", "deviation", "w"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    projected = checkpointed(rows.mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), w array<double>"))
    pairs = [(i, j) for i in range(found) for j in range(i, found)]
    measured = projected.agg(*(F.avg(F.col("w")[i] * F.col("w")[j]) for i, j in pairs)).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))
    shares = F.array(*(F.lit(float(v / np.trace(matrix))) for v in values[:found]))
    return projected.select("vec_id", "deviation", F.posexplode("w").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("i")].alias("explained"), F.lit(float(error)).alias("identity_error")
    )
