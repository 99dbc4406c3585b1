"""Prepare a corpus for training: five stages over a documents table, each written before the next.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; other columns are carried along.
Every stage takes (spark, docs, folder) and returns what it keeps. An empty table stays empty, and rows
with nulls get the result that the stage's own description gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayforge.llm.decontaminate import find_benchmark
from dayforge.llm.frames import measured
from dayforge.llm.jobs import language_of
from dayforge.llm.mixing import mix_sources
from dayforge.llm.secret_scan import redacted, scan_secrets
from dayforge.llm.simhash import near_duplicates
from dayforge.session import new_work_dir
from dayforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the known languages, such as those without letters."""
    return language_of(docs).where("accepted").select(docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents with a key for each row, ``_row``, since ids may be missing or repeated."""
    path = f"{new_work_dir(spark, 'rows')}/docs"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows without an id come last in their group. Rows with the same id are documents of their own.
    """
    rows = numbered(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle_words=4, distance=4)
    later = groups.where("doc_id._row != component_id._row").select("doc_id._row")
    return rows.join(measured(later), "_row", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = numbered(spark, docs)
    found = find_benchmark(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"), window=10)
    return rows.join(measured(found.where("size(spans) > 0").select(F.col("doc_id").alias("_row"))), "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the text."""
    found = scan_secrets(docs, "_secrets").withColumn("text", redacted(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size("_secrets") > 0, length).otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix takes, with ``taken``: how many words of each, repeats included.

    Documents without words are never taken. Rows with the same id or none each get their own share.
    """
    rows = numbered(spark, docs)
    shares = mix_sources(rows, carried=["_row"]).where("taken > 0").select("_row", "taken")
    return rows.drop("taken").join(shares, "_row").select(*(c for c in docs.columns if c != "taken"), "taken")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each result is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
