"""Language identification: the text, the declared language, the address and the host weighed together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayforge.llm.frames import measured
from dayforge.operators.common import checkpointed

LANGUAGES = ("de", "en", "es", "fr")
OTHER = "other"
_BIN_BITS = 14
_BINS = 1 << _BIN_BITS
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_LETTERS = bytes.maketrans(_NO_LETTERS, b" " * len(_NO_LETTERS))


def letter_triples(text: str | None) -> np.ndarray:
    """Counts of all three-byte sequences of a whole text, in bins; only letters and their gaps count."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if not words:
        return np.zeros(_BINS, np.int64)
    b = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(32 - _BIN_BITS), minlength=_BINS)


def text_model(docs: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log probability of every bin in each language, and evenly for any other, from all declared texts.

    Counted in one pass and added up by Spark; what comes back has one row per language and bin.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(languages), _BINS), np.int64)
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"]):
                totals[languages.index(declared)] += letter_triples(text)
        row, column = np.nonzero(totals)
        yield pd.DataFrame({"language": row.astype(np.int32), "bin": column.astype(np.int32), "n": totals[row, column]})

    told = docs.where(F.col("declared").isin(*languages)).select("text", "declared")
    sums = told.mapInPandas(counted, "language int, bin int, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), _BINS), 0.5)
    counts[sums["language"], sums["bin"]] += sums["n"]
    return np.vstack([np.log(counts / counts.sum(axis=1, keepdims=True)), np.full(_BINS, -np.log(_BINS))])


def identify_language(
    docs: DataFrame, declared: Column, address: Column, host: Column, languages: Sequence[str] = LANGUAGES, text_weight: int = 100, strength: float = 20.0, least_probability: float = 0.5
) -> DataFrame:
    """Name the language of every text from four kinds of evidence, combined by Bayes' rule.

    Reads the column ``text`` and, over the same rows, ``declared`` (markup language such as ``en`` or
    ``en-GB``), ``address`` (a URL or host name) and ``host`` (whatever names the publisher). Adds ``language`` (one of ``languages``, or
    ``other``), ``probability`` and ``accepted``: the text is in one of the languages, whichever, with at
    least ``least_probability``. Columns of these names are replaced; all others stay.

    - Text: how likely its letter triples are in each language, learned from all declared texts. Triples
      of a text depend on each other, so together they weigh as ``text_weight`` independent ones at most.
    - Declared language and the address's last part: how often texts of each language carry that value.
    - Host: its languages so far, smoothed towards those of its parent domain, and these towards all texts'.

    Missing evidence (nulls) says nothing either way. A text without letters has no language of its own
    and is not accepted.
    """
    languages = list(languages)
    names = [*languages, OTHER]
    site = F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]+)", 1))
    known = docs.withColumns({"_declared": F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1)), "_host": host.cast("string")})
    known = known.withColumns({"_suffix": F.regexp_extract(site, r"\.([a-z]+)$", 1), "_domain": F.regexp_extract(site, r"([^.]+\.[^.]+)$", 1)})
    model = docs.sparkSession.sparkContext.broadcast(text_model(known.select("text", F.col("_declared").alias("declared")), languages))

    @F.pandas_udf("array<double>")
    def text_evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([_log_likelihood(t, model.value, text_weight) for t in texts], dtype=object)

    weighed = known.withColumn("_text", text_evidence("text"))
    hosts, declared, suffixes, everywhere = _learned(weighed, len(names), strength)
    for key, table in (("_host", hosts), ("_declared", declared), ("_suffix", suffixes)):
        weighed = weighed.join(table, key, "left")

    total = F.coalesce("_host_says", F.transform(everywhere, lambda p: F.ln(p)))
    for part in (F.when(F.size("_text") > 0, F.col("_text")), F.col("_declared_says"), F.col("_suffix_says")):
        total = F.zip_with(total, F.coalesce(part, F.array_repeat(F.lit(0.0), len(names))), lambda a, b: a + b)
    fused = weighed.withColumn("_sum", total).withColumn("_best", F.array_max("_sum"))
    best = F.element_at(F.array(*(F.lit(x) for x in names)), F.array_position("_sum", F.col("_best")).cast("int"))
    results = {
        "language": F.when(F.size("_text") > 0, best).otherwise(F.lit(OTHER)),
        "probability": 1 / F.aggregate(F.transform("_sum", lambda x: F.exp(x - F.col("_best"))), F.lit(0.0), lambda a, x: a + x),
    }
    in_none = F.col("probability") * F.exp(F.element_at("_sum", -1) - F.col("_best"))
    accepted = (F.col("language") != OTHER) & (1 - in_none >= least_probability)
    kept = [c for c in docs.columns if c not in ("language", "probability", "accepted")]
    return fused.withColumns(results).withColumn("accepted", accepted).select(*kept, *results, "accepted")


def _learned(weighed: DataFrame, n: int, strength: float) -> tuple[DataFrame, DataFrame, DataFrame, Column]:
    """What hosts, declared languages and address suffixes say, from grouped counts of the texts' languages.

    Returns a lookup table for each, with log weights per language, and the shares over all texts.
    """
    by_text = F.when(F.size("_text") > 0, F.array_position("_text", F.array_max("_text")) - 1)
    keys = ["_host", "_domain", "_declared", "_suffix"]
    each = [f"_n{i}" for i in range(n)]
    groups = checkpointed(
        weighed.select(*keys, by_text.alias("_is")).groupBy(*keys).agg(*(F.count_if(F.col("_is") == i).alias(c) for i, c in enumerate(each)))
    )
    overall = np.array([x or 0 for x in groups.agg(*(F.sum(c) for c in each)).first()], float) + 1
    everywhere = F.array(*(F.lit(float(x)) for x in overall / overall.sum()))

    def shares(parent: Column) -> Column:
        """Shares per language, smoothed as if ``strength`` more texts had those of the parent."""
        texts = sum((F.col(c) for c in each), F.lit(strength))
        return F.zip_with(F.array(*each), parent, lambda c, p: (c + strength * p) / texts)

    def counted(key: str) -> DataFrame:
        return groups.where(F.col(key) != "").groupBy(key).agg(*(F.sum(c).alias(c) for c in each), F.max("_domain").alias("_parent"))

    def says(key: str) -> DataFrame:
        """P(value | language), up to a factor that all languages share."""
        ratio = F.zip_with(shares(everywhere), everywhere, lambda a, b: F.ln(a / b))
        return measured(counted(key).select(key, ratio.alias(f"{key}_says")))

    domains = measured(counted("_domain").select(F.col("_domain").alias("_parent"), shares(everywhere).alias("_above")))
    hosts = counted("_host").join(domains, "_parent", "left")
    prior = F.transform(shares(F.coalesce("_above", everywhere)), lambda p: F.ln(p))
    return measured(hosts.select("_host", prior.alias("_host_says"))), says("_declared"), says("_suffix"), everywhere


def _log_likelihood(text: str | None, model: np.ndarray, most: int) -> list[float]:
    counts = letter_triples(text)
    total = counts.sum()
    if not total:
        return []
    seen = np.flatnonzero(counts)
    return (model[:, seen] @ counts[seen] * (min(total, most) / total)).tolist()
