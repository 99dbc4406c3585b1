"""Repeated passages: confirm what recurs, locate it with Aho-Corasick automata, remove later copies."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.llm.frames import measured
from dayforge.llm.words import WordHashes, run_hashes, words_of
from dayforge.operators.common import checkpointed


def chosen_phrases(hashes: np.ndarray, phrase: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the phrases that stand for a text's windows.

    In every window of ``window`` words the phrase of ``phrase`` words with the smallest hash is
    chosen, the first of equals. Equal windows choose equal phrases, so a window that recurs has a
    phrase that recurs; neighbouring windows mostly choose the same one.
    """
    runs = run_hashes(hashes, phrase)
    width = window - phrase + 1
    n = len(runs) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    starts = np.flatnonzero(_is_chosen(runs, _least(runs, width), width))
    return runs[starts], starts


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values


def _is_chosen(runs: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Whether each run is the smallest of some window that holds it."""
    highest = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    span = 1
    while span < width:
        step = min(span, width - span)
        highest = np.maximum(highest[: len(highest) - step], highest[step:])
        span += step
    return runs == highest


def remove_repeats(docs: DataFrame, window: int = 50, phrase: int = 20) -> DataFrame:
    """Remove every passage of ``window`` words or more that an earlier document has as well.

    Takes ``doc_id`` (unique, not null) and ``text``. A word goes if it lies in a run of ``window``
    words that also stands in a document with a smaller ``doc_id``, judged on the texts as given.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by
    spaces) and ``removed`` (word positions: start, end, start, end, ...) for every document. Null and
    empty texts have no words. Other columns are ignored.

    1. A pass over all texts notes their length, their digest and their chosen phrases. Of equal
       texts only the first goes on; the others lose all words if they have a window at all.
    2. Phrases chosen in two different texts or more are recurring. Only documents that have one go on.
    3. Each batch of these documents compiles its recurring phrases into an automaton and streams
       the batch through it, which locates every occurrence. Windows that chose one of them are candidates.
    4. Candidates are confirmed by two independent hashes of all their words, 96 bits together: the
       smallest ``doc_id`` of a window keeps it.
    """
    notes = checkpointed(docs.select("doc_id", _noted(window, phrase)("text").alias("n")).select("doc_id", "n.*"))
    # Lookup tables are written before they are joined: that leaves Spark free to split a key that a
    # third of the rows may share, which it cannot do on rows still grouped for an aggregation.
    firsts = checkpointed(notes.groupBy("sha").agg(F.min("doc_id").alias("first_id")))
    lengths = notes.select("doc_id", "n_words", "sha").join(firsts, "sha").withColumn("is_copy", F.col("doc_id") != F.col("first_id"))

    chosen = notes.select("doc_id", F.xxhash64("sha").alias("text_id"), F.explode(F.arrays_zip("phrases", "starts")).alias("p")).select("doc_id", "text_id", "p.*")
    in_texts = chosen.groupBy("phrases").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"))
    recurring = checkpointed(in_texts.where("low != high").select("phrases"))
    marked = chosen.join(recurring, "phrases").groupBy("doc_id").agg(F.collect_list("starts").alias("starts"))
    marked = marked.join(lengths.where("is_copy").select("doc_id"), "doc_id", "left_anti")
    suspects = checkpointed(docs.select("doc_id", "text").join(measured(marked), "doc_id"))

    windows = (
        suspects.select("doc_id", _located(window, phrase)("text", "starts").alias("w"))
        .select("doc_id", F.explode(F.arrays_zip("w.h1", "w.h2", "w.at")).alias("w"))
        .select("doc_id", "w.*")
    )
    in_docs = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    owners = checkpointed(in_docs.where("low != high").select("h1", "h2", "low"))
    repeated = windows.join(owners, ["h1", "h2"]).where("doc_id != low").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    cut = suspects.select("doc_id", "text").join(repeated, "doc_id").select("doc_id", _cut(window)("text", "at").alias("c")).select("doc_id", "c.*")

    all_gone = F.col("is_copy") & (F.col("n_words") >= window)
    return (
        lengths.join(cut, "doc_id", "left").select(
            "doc_id",
            "n_words",
            F.when(all_gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(all_gone, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept_sha", F.lower(F.hex("sha")))).alias("kept_sha256"),
            F.when(all_gone, F.array(F.lit(0), F.col("n_words").cast("int"))).otherwise(F.coalesce("removed", F.array().cast("array<int>"))).alias("removed"),
        )
    )


def _noted(window: int, phrase: int):
    @F.pandas_udf("n_words long, sha binary, phrases array<long>, starts array<int>")
    def noted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                found, starts = chosen_phrases(known.of(words), phrase, window) if len(words) >= window else ((), ())
                if len(found):
                    found, first = np.unique(found, return_index=True)
                    found, starts = found.view(np.int64), starts[first].astype(np.int32)
                rows.append((len(words), hashlib.sha256(b" ".join(words)).digest(), found, starts))
            yield pd.DataFrame(rows, columns=["n_words", "sha", "phrases", "starts"])

    return noted


def _located(window: int, phrase: int):
    @F.pandas_udf("h1 array<long>, h2 array<int>, at array<int>")
    def located(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts, starts in batches:
            joined, begins = [], []
            automaton = ahocorasick.Automaton()
            for text, mine in zip(texts, starts):
                words = [w.decode("utf-8", "surrogatepass") for w in words_of(text)]
                joined.append(f" {' '.join(words)} ")
                begins.append(np.cumsum([0, *(len(w) + 1 for w in words)]))
                for at in mine:
                    automaton.add_word(joined[-1][begins[-1][at] : begins[-1][at + phrase] + 1], True)
            automaton.make_automaton()
            found = [_candidates(t, b, automaton, known, window, phrase) for t, b in zip(joined, begins)]
            yield pd.DataFrame(found, columns=["h1", "h2", "at"])

    return located


def _candidates(text: str, begins: np.ndarray, automaton, known: WordHashes, window: int, phrase: int) -> tuple:
    """Every window whose smallest phrase is one of the automaton's, with its two hashes."""
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    at = np.searchsorted(begins, ends) - phrase
    hashes = known.of(words_of(text))
    runs = run_hashes(hashes, phrase)
    recurring = np.full(len(runs), np.iinfo(np.uint64).max)
    recurring[at] = runs[at]
    width = window - phrase + 1
    starts = np.flatnonzero(_least(recurring, width) == _least(runs, width))
    first = run_hashes(hashes, window)[starts].view(np.int64)
    second = run_hashes(hashes * (hashes >> np.uint64(31) | np.uint64(1)), window)[starts].astype(np.uint32).view(np.int32)
    return first, second, starts.astype(np.int32)


def _cut(window: int):
    @F.pandas_udf("n_removed long, kept_sha string, removed array<int>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(texts, starts):
            words = words_of(text)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, np.asarray(at) + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
            rows.append((int(gone.sum()), hashlib.sha256(kept).hexdigest(), edges.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n_removed", "kept_sha", "removed"])

    return cut
