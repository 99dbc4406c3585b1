"""Export: upsert the full history of the reporting tables into serving tables by key."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.operators.common import run_together
from dayforge.operators.merge import reject_duplicate_keys, upsert_by_key
from dayforge.plans.lake import Lake, read_gold
from dayforge.schemas import GOLD_TABLES
from dayforge.sources.jdbc import jdbc_upsert

log = logging.getLogger(__name__)

# A sink applies one table's rows to its serving table in one unit and returns
# (inserted, updated) counts, or None when it cannot tell.
Sink = Callable[[str, DataFrame], tuple]


def lake_serving_sink(lake: Lake) -> Sink:
    """Serving tables kept as Parquet under the lake: upsert by key, written as one unit."""

    def apply(name: str, source: DataFrame):
        spec = GOLD_TABLES[name]
        keys = list(spec.key)
        served = lake.read_serving(name)
        if served is None:
            served = lake.spark.createDataFrame([], source.select(*spec.columns).schema)
        target = served.select(*spec.columns)
        checked = reject_duplicate_keys(source.select(*spec.columns), keys)
        existing = target.select(*keys, F.lit(True).alias("_old"))
        tagged = checked.join(existing, keys, "left")
        stats = tagged.agg(
            F.count_if(F.col("_old").isNull()).alias("inserted"), F.count_if(F.col("_old")).alias("updated")
        ).first()
        lake.write_serving(name, upsert_by_key(target, checked, keys))
        return int(stats["inserted"]), int(stats["updated"])

    return apply


def jdbc_sink(url: str, properties: dict | None = None, table_prefix: str = "") -> Sink:
    """Serving tables in a database reached over JDBC (insert-or-update per table)."""

    def apply(name: str, source: DataFrame):
        jdbc_upsert(source, url, table_prefix + name, GOLD_TABLES[name].key, properties)
        return None

    return apply


def export_gold(lake: Lake, sink: Sink, tables=None) -> DataFrame:
    """Upsert every reporting table's full history into its serving table, one unit per
    table and all tables at the same time. Returns one row per table with its status: 'ok', 'skipped' for a table without rows,
    or 'failed'. A failure is logged, and the other tables still go."""

    def export(name: str) -> tuple:
        history = read_gold(lake, name)
        if history is None or history.isEmpty():
            return 0, 0, 0, "skipped"
        counts = sink(name, history)
        inserted, updated = counts or (None, None)
        return inserted + updated if counts else history.count(), inserted, updated, "ok"

    status = []
    for name, outcome in run_together({name: lambda name=name: export(name) for name in tables or GOLD_TABLES}).items():
        if isinstance(outcome, Exception):
            log.error("export of %s failed", name, exc_info=outcome)
            outcome = None, None, None, "failed"
        status.append((name, *outcome))
    return lake.spark.createDataFrame(
        status, "table_name string, rows long, inserted long, updated long, status string"
    )
