"""Daily counts kept current while stored posts arrive. The posts are made up."""

from pyspark.sql import functions as F

from dayforge.schemas import STORED_POST
from dayforge.streaming import counts
from tests.test_stored_tables import stored_post


def test_every_batch_runs_once(spark, tmp_path, monkeypatch):
    """A batch's rows and its state are computed once, though several writes use them."""
    source, out = str(tmp_path / "arriving"), str(tmp_path / "counts")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(post_type):
        read.add(1)
        return post_type

    per_type = counts._per_type
    monkeypatch.setattr(counts, "_per_type", lambda posts: per_type(posts).withColumn("post_type", seen("post_type")))
    for post_id, day, post_type in (("1", "2024-01-15", "story"), ("2", "2024-01-15", "job"), ("3", "2024-01-16", "story")):
        spark.createDataFrame([stored_post(post_id, day, post_type)], STORED_POST).write.mode("append").parquet(source)
        counts.stream_daily_content_counts(spark, source, out, str(tmp_path / "progress"))
    found = sorted((r["date"], r["post_type"], r["count"]) for r in counts.read_counts(spark, out).collect())
    assert found == [("2024-01-15", "job", 1), ("2024-01-15", "story", 1), ("2024-01-16", "story", 1)]
    assert read.value == 3
