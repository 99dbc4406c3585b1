"""The data-quality score: the share of non-null cells, as a percentage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_null_cells(columns: Iterable[Column | str]) -> Column:
    """Number of non-null values among the given columns of one row.

    The scored tables hold only text, integer and boolean columns, so null is the only
    missing value; an empty string counts as a value.
    """
    total = F.lit(0)
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        total = total + F.when(col.isNull(), 0).otherwise(1)
    return total


def dq_score_from_counts(cells: Column, n_columns: int, rows: Column) -> Column:
    """100 x cells / (n_columns x rows), rounded to two decimals with halves to even.

    The rounding works on exact integers (10000 x cells against n_columns x rows), so a
    true half is recognised as one. No rows score 100.
    """
    num = cells.cast("long") * 10000
    den = rows.cast("long") * n_columns
    rem = F.pmod(num, den)
    whole = F.round((num - rem) / den).cast("long")
    rounded = (
        F.when(rem * 2 > den, whole + 1)
        .when(rem * 2 < den, whole)
        .otherwise(F.when(whole % 2 == 0, whole).otherwise(whole + 1))
    )
    return F.when(rows == 0, F.lit(100.0)).otherwise((rounded / 100.0).cast("double"))
