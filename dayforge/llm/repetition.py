"""Repetition inside texts, from suffix arrays over words: how much of a text repeats, and the longest repeat."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayforge.llm.words import WORD, words_of

# Texts are sorted together, up to so many words at once; a longer text is sorted alone.
BATCH_WORDS = 1 << 18

# A text repeats itself too much if repeats of 5 words or more cover over 30 % of its words, or if one
# repeat has at least 30 words and makes up over a tenth of the text.
SHORTEST_REPEAT = 5
MOST_COVERED = 0.3
LONG_REPEAT, MOST_LONGEST = 30, 0.1


def sorted_suffixes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``tokens``, and how many tokens each suffix shares with the one before it.

    Suffixes are sorted by their first token, then by 2, 4, 8 tokens and so on; only those still equal to
    another are sorted again. Every text in ``tokens`` has to end with a token that occurs nowhere else.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = _first_of_equal(tokens[order])
    ranks, length = [rank], 1
    while (open_ := np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)).size:
        pair = rank[open_] * n + rank[open_ + length]
        order = np.argsort(pair)
        group = rank[open_[order]]
        rank = rank.copy()
        rank[open_[order]] = group + _first_of_equal(pair[order]) - _first_of_equal(group)
        ranks.append(rank)
        length *= 2
    suffixes = np.argsort(rank)
    before, after = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in reversed(range(len(ranks))):
        equal = ranks[level][before] == ranks[level][after]
        step = equal * (1 << level)
        shared[1:] += step
        before += step
        after += step
    return suffixes, shared


def _first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """For every place in a sorted array, the first place with the same value."""
    place = np.arange(len(ordered))
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.where(new, place, 0))


def repeats(texts: list[list[bytes]], shortest: tuple[int, ...]) -> np.ndarray:
    """Per text (a list of words): the length of its longest repeat, then the words covered by repeats of
    at least each of the ``shortest`` lengths.

    Suffixes that share a prefix stand together in the suffix array. The longest repeated string that begins
    at a word is what its suffix shares with a neighbour; the spans of all of them make up all repeats.
    """
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    sizes = np.array([len(words) + 1 for words in texts])
    words = np.fromiter((number[w] for text in texts for w in (*text, b"")), np.int64, sizes.sum())
    # Words of different texts differ, and so do the ends of texts.
    text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    suffixes, shared = sorted_suffixes(text * len(number) + words)
    longest = np.zeros(len(words), np.int64)
    longest[suffixes] = np.maximum(shared, np.append(shared[1:], 0))
    out = [np.maximum.reduceat(longest, starts)]
    for least in shortest:
        begins = np.flatnonzero(longest >= least)
        edges = np.bincount(begins, minlength=len(words) + 1) - np.bincount(begins + longest[begins], minlength=len(words) + 1)
        out.append(np.add.reduceat((np.cumsum(edges)[:-1] > 0).astype(np.int64), starts))
    return np.stack(out, axis=1)


def measure_repeats(text: Column, *shortest: int) -> Column:
    """A struct for each text: ``longest`` repeat in words, and ``covered``, the words covered by repeats of at
    least each of the ``shortest`` lengths. Null and empty texts have none."""

    @F.pandas_udf("longest long, covered array<long>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for words in map(words_of, batch):
                if waiting and size + len(words) > BATCH_WORDS:
                    found.append(repeats(waiting, shortest))
                    waiting, size = [], 0
                waiting.append(words)
                size += len(words) + 1
            if waiting:
                found.append(repeats(waiting, shortest))
            rows = np.concatenate(found) if found else np.zeros((0, 1 + len(shortest)), int)
            yield pd.DataFrame({"longest": rows[:, 0], "covered": list(rows[:, 1:])})

    return measured(text)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Judge texts by simple counts and by how much they repeat themselves.

    Takes ``doc_id`` and ``text``; returns one row per row with ``n_words``, ``word_chars`` (characters of
    words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to an earlier one),
    ``n_repeat_words`` (words in runs of 8 that the text has twice or more), ``covered_words`` (words in repeats
    of ``SHORTEST_REPEAT`` or more), ``longest_repeat``, ``base_failed`` (fewer than 20 words, or over 30 % of
    them in repeated runs of 8) and ``kept``. Null counts as empty, and an empty text is not kept. Memory
    grows with the longest text: some 50 bytes a word, and 8 more each time its longest repeat doubles.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        measure_repeats(F.col("text"), 8, SHORTEST_REPEAT).alias("repeats"),
    )
    found = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.col("repeats.covered")[0].alias("n_repeat_words"),
        F.col("repeats.covered")[1].alias("covered_words"), F.col("repeats.longest").alias("longest_repeat"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    too_long = (F.col("longest_repeat") >= LONG_REPEAT) & (F.col("longest_repeat") > MOST_LONGEST * F.col("n_words"))
    repetitive = (F.col("covered_words") > MOST_COVERED * F.col("n_words")) | too_long
    return found.select("*", failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"))
