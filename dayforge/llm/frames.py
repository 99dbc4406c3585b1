"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.operators.common import checkpointed

BROADCAST_ROWS, BROADCAST_BYTES = 100_000, 32 << 20


def measured(df: DataFrame, most_rows: int = BROADCAST_ROWS, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Write a narrow lookup table, and mark it for broadcast only if it has few rows and they are small.

    A larger table is returned unmarked, so that joins with it shuffle and split skewed keys.
    """
    kept = checkpointed(df)
    if kept.count() > most_rows:
        return kept
    size = kept.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(kept) if size <= most_bytes else kept
