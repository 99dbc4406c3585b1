"""What is left undone on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.functions.time import day_range
from dayforge.operators.common import current_manifests
from dayforge.schemas import HN_POST_TYPES, SOURCE_HN, SOURCE_X


def audit_days(
    manifests: DataFrame, gaps: DataFrame, posts: DataFrame, unserved: DataFrame, start: str, end: str
) -> DataFrame:
    """One row for every day from ``start`` to ``end``, also for days without data.

    ``gaps`` lists missing chunks and ``unserved`` the rows that an export would change, both by ``date``.
    ``rerun_from`` is the earliest stage with something left to do, or null.
    """
    is_source = F.col("source").isin(SOURCE_HN, SOURCE_X)
    per_day = [
        current_manifests(manifests).where(is_source).groupBy("date").agg(F.count_distinct("source").alias("sources_landed")),
        gaps.groupBy("date").agg(F.count(F.lit(1)).alias("chunks_missing")),
        posts.groupBy(F.concat_ws("-", "year", "month", "day").alias("date")).agg(
            F.count_if(F.col("post_type").isin(*HN_POST_TYPES)).alias("forum_posts"),
            F.count_if(F.col("post_type").isin("tweet", "retweet")).alias("microblog_posts"),
        ),
        unserved.groupBy("date").agg(F.count(F.lit(1)).alias("unserved")),
    ]
    days = manifests.sparkSession.createDataFrame([(day,) for day in day_range(start, end)], "date string")
    for counts in per_day:
        days = days.join(counts, "date", "left")
    stage = (
        F.when((F.col("sources_landed") < 2) | (F.col("chunks_missing") > 0), "ingest")
        .when((F.col("forum_posts") == 0) | (F.col("microblog_posts") == 0), "normalize")
        .when(F.col("unserved") > 0, "export")
    )
    return days.fillna(0).withColumn("sources_landed", F.col("sources_landed").cast("int")).withColumn("rerun_from", stage)
