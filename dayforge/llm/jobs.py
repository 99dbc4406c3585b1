"""The corpus operators as jobs over a folder of tables, with the parameters used in production.

Each job takes (spark, folder), reads whole tables (``<folder>/<name>.parquet``) and returns its full result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayforge.llm.decontaminate import find_benchmark
from dayforge.llm.webpages import main_text
from dayforge.llm.language import identify_language
from dayforge.llm.mixing import mix_sources
from dayforge.llm.passages import remove_repeats
from dayforge.llm.phrases import mine_phrases
from dayforge.llm.pseudonyms import replace_personal_data
from dayforge.llm.quality import score_quality
from dayforge.llm.repetition import apply_rules
from dayforge.llm.secret_scan import KINDS, KNOWN_FORMS, scan_secrets
from dayforge.llm.simhash import near_duplicates
from dayforge.llm.topk import top_inner_products
from dayforge.llm.whitening import whiten
from dayforge.sources.tables import read_table


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text, with its length in code points."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, how sure it is, and whether the document is accepted."""
    docs = read_table(spark, folder, "documents")
    return language_of(docs).select("doc_id", "language", "probability", "accepted")


def language_of(docs: DataFrame) -> DataFrame:
    """Identify languages in a documents table, whose ``source`` stands for both host and address."""
    return identify_language(docs, declared=F.col("lang"), address=F.col("source"), host=F.col("source"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over 4-word shingles and 4 bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, distance=4)


def personal_data_replaced(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms, and how much there was.

    Pseudonyms of several runs are linked if all get the same secret ``key``. Without one, a key is drawn for
    this run and forgotten.
    """
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), key or secrets.token_bytes(32))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    starts = F.filter("spans", lambda _, i: i % 2 == 0)
    ends = F.filter("spans", lambda _, i: i % 2 == 1)
    n_hit = F.aggregate(F.zip_with(starts, ends, lambda s, e: (e - s).cast("long")), F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts of the known forms, and all spans as text."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["order"] < len(KNOWN_FORMS))
    count = lambda i: F.size(F.filter("secrets", lambda s: s["order"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count(KINDS.index(kind)).alias(f"n_{kind}") for kind in KNOWN_FORMS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every vector whose id is divisible by 20."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, steps=64)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 50 words or more that an earlier one has are removed."""
    return remove_repeats(read_table(spark, folder, "documents"), window=50).drop("removed")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 8 components that explain most of all variance, each scaled to variance 1."""
    found = whiten(read_table(spark, folder, "embeddings"), components=8)
    # Null where the sum does not fit 64 bits, far beyond a million vectors.
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's simple counts, and whether it is kept or repeats itself too much."""
    return apply_rules(read_table(spark, folder, "documents"))


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of 2 or 3 words that occur together most strikingly."""
    return mine_phrases(read_table(spark, folder, "documents"), longest=3, least=10, best=2000)
