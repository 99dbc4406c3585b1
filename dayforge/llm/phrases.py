"""Phrase mining: words that stand together far more often than apart, counted in suffix subtrees.

A phrase occurs as often as suffixes of the text begin with it, so its count is the sum over the leaves under
it in a suffix tree. Suffixes are cut to the longest phrase. Their first words are counted, and divide them into
groups that each fit in memory; the subtrees of every group are built on their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayforge.llm.frames import measured
from dayforge.llm.words import mixed
from dayforge.operators.common import checkpointed

# No phrase runs over these marks. All of them are read as the first one.
MARKS = b".,;:!?\n\x0b\x0c\r"
_TO_DOT = bytes.maketrans(MARKS, b"." * len(MARKS))
# Texts are read together up to so many characters at once; a longer text alone.
RUN_CHARS = 1 << 24


class Suffixes(NamedTuple):
    """Distinct suffixes, cut to some words: ``columns`` number each one's first, second, ... word in ``words``,
    whose first entry stands for the end of a piece, and ``counts`` tells how often it occurs."""

    words: list[bytes]
    columns: list[np.ndarray]
    counts: np.ndarray


def cut_suffixes(texts: list[str], depth: int) -> Suffixes:
    """Every word of ``texts`` with the words after it, ``depth`` in all."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    number[b"."]
    tokens = ".".join(texts).encode().lower().translate(_TO_DOT).replace(b".", b" . ").split()
    words = np.zeros(len(tokens) + depth, np.int64)
    words[: len(tokens)] = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
    start = np.flatnonzero(words)
    columns = [words[start]]
    for step in range(1, depth):
        columns.append(np.where(columns[-1] == 0, 0, words[start + step]))
    code = columns[0]
    for column in columns[1:]:
        if (int(code.max(initial=0)) + 1) * len(number) >= 2**63:
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(number) + column
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    return Suffixes([b"", *list(number)[1:]], [column[first] for column in columns], counts)


def told_apart_at(found: Suffixes, crowded: list[tuple[bytes, ...]]) -> np.ndarray:
    """For each suffix, how many of its words it takes to leave all ``crowded`` prefixes."""
    place = {word: i for i, word in enumerate({word for prefix in crowded for word in prefix}, 1)}
    known = np.array([place.get(word, 0) for word in found.words])
    depth, code = np.ones(len(found.counts), np.int64), np.zeros(len(found.counts), np.int64)
    for size, column in enumerate(found.columns[:-1], 1):
        code = code * (len(place) + 1) + known[column]
        full = [reduce(lambda c, word: c * (len(place) + 1) + place[word], prefix, 0) for prefix in crowded if len(prefix) == size]
        depth += (depth == size) & np.isin(code, full)
    return depth


def _by_runs(docs: DataFrame, read: Callable[[str, list[str]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``read`` to runs of texts of one language each."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = defaultdict(list)
        size: dict[str, int] = defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                waiting[lang].append(text.as_py())
                size[lang] += len(waiting[lang][-1])
                if size[lang] > RUN_CHARS or sum(size.values()) > 2 * RUN_CHARS:
                    most = max(size, key=size.get)
                    del size[most]
                    yield from read(most, waiting.pop(most))
        for lang, texts in waiting.items():
            yield from read(lang, texts)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.where("text != ''").select(lang.alias("lang"), "text").mapInArrow(runs, schema)


def _phrases(words: list, columns: list[np.ndarray]) -> pa.Array:
    strings = pa.array(words, pa.binary() if isinstance(words[0], bytes) else pa.string()).cast(pa.string())
    return pc.binary_join_element_wise(*(strings.take(pa.array(c)) for c in columns), " ")


def count_prefixes(docs: DataFrame, depth: int, crowded: dict[str, list[tuple[bytes, ...]]]) -> DataFrame:
    """Count phrases of ``depth`` words that continue a crowded prefix, or all words for depth 1."""

    def read(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        found = cut_suffixes(texts, depth)
        rows = (told_apart_at(found, crowded.get(lang, [])) == depth) & (found.columns[-1] != 0)
        phrase = _phrases(found.words, [column[rows] for column in found.columns])
        yield pa.record_batch([pa.array([lang] * len(phrase), pa.string()), phrase, pa.array(found.counts[rows])], names=["lang", "phrase", "f"])

    return _by_runs(docs, read, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def count_phrases(docs: DataFrame, longest: int, least: int, group_size: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more (``lang``, ``phrase``, ``size``, ``f``),
    and the number of words ``n`` of each language.

    Suffixes are grouped by their first word, those of a word that occurs over ``group_size`` times by the word
    after it too, and so on, so a group holds about half of ``group_size`` suffixes.
    """
    words = checkpointed(count_prefixes(docs, 1, {}))
    sizes = checkpointed(words.groupBy("lang").agg(F.sum("f").alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    crowded: dict[str, list[tuple[bytes, ...]]] = defaultdict(list)
    for depth in range(1, longest):
        counts = words if depth == 1 else count_prefixes(docs, depth, crowded)
        # Fewer than all words / group_size.
        full = counts.where(F.col("f") > group_size).collect()
        for row in full:
            crowded[row.lang].append(tuple(row.phrase.encode().split(b" ")))
        if not full:
            break
    crowded, groups = dict(crowded), 2 * total // group_size + 1

    def pack(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """One row for each group: its suffixes as numbers, compressed, and the words they stand for."""
        found = cut_suffixes(texts, longest)
        depth = told_apart_at(found, crowded.get(lang, []))
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in found.words], np.uint64)
        key = np.zeros(len(depth), np.uint64)
        for size, column in enumerate(found.columns):
            key = np.where(depth > size, mixed(key + hashes[column]), key)
        group = (key % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(rows):
                used, codes = np.unique(np.stack([column[rows] for column in found.columns]), return_inverse=True)
                numbers = np.vstack([codes.reshape(longest, -1), found.counts[rows], depth[rows]]).astype(np.int32)
                packed = pa.compress(numbers.tobytes(), "zstd", asbytes=True)
                names = b" ".join(found.words[i] for i in used).decode()
                yield pa.record_batch([[lang], pa.array([group[rows[0]]]), pa.array([len(rows)]), [names], [packed]], names=["lang", "part", "rows", "names", "packed"])

    def subtrees(key: tuple, packs: pa.Table) -> pa.Table:
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        parts = [np.zeros((longest + 2, 0), np.int64)]
        number[""]
        for rows, names, packed in zip(*(packs[c].to_pylist() for c in ("rows", "names", "packed"))):
            numbers = np.frombuffer(pa.decompress(packed, 4 * (longest + 2) * rows, "zstd"), np.int32).reshape(longest + 2, rows)
            own = np.array([number[name] for name in names.split(" ")])
            parts.append(np.vstack([own[numbers[:longest]], numbers[longest:]]))
        suffixes = np.hstack(parts)
        suffixes = suffixes[:, np.lexsort(suffixes[:longest][::-1])]
        columns, counts, whole_from = suffixes[:longest], suffixes[longest], suffixes[longest + 1]
        # A node of some depth begins where one of its words changes; those of the last depth are leaves.
        begins = np.logical_or.accumulate(np.diff(columns, axis=1, prepend=-1) != 0, axis=0)
        leaf = np.flatnonzero(begins[-1])
        totals = np.add.reduceat(counts, leaf)
        nodes = []
        for depth in range(1, longest + 1):
            first = np.flatnonzero(begins[depth - 1][leaf])
            f, at = np.add.reduceat(totals, first), leaf[first]
            # Other groups have leaves of the same node where its words are a crowded prefix.
            found = (columns[depth - 1][at] != 0) & ((f >= least) | (whole_from[at] > depth))
            phrase = _phrases(list(number), [column[at[found]] for column in columns[:depth]])
            nodes.append(pa.table({"lang": pa.array([key[0].as_py()] * len(phrase), pa.string()), "phrase": phrase, "size": pa.array(np.full(len(phrase), depth, np.int32)), "f": f[found]}))
        return pa.concat_tables(nodes)

    packs = _by_runs(docs, pack, "lang string, part long, rows long, names string, packed binary")
    nodes = packs.groupBy("lang", "part").applyInArrow(subtrees, "lang string, phrase string, size int, f long")
    return nodes.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least), sizes


def score_cuts(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts ``l`` and ``r`` of both sides of their weakest cut, and its score."""
    words = F.split("phrase", " ")
    joined = lambda part: F.array_join(part, " ")
    cuts = counts.where("size > 1").select(
        "lang", "phrase", "size", F.col("f").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    )
    cuts = cuts.select("lang", "phrase", "size", "a", "k", joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"), joined(F.slice("words", F.col("k") + 1, F.col("size"))).alias("rest"))
    known = measured(counts.select("lang", "phrase", "f"))
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    # Whole-number division: neither products beyond 64 bits nor rounding change a score.
    top, below = F.lit(1_000_000).cast("decimal(7,0)") * F.col("a").cast("decimal(15,0)") * F.col("a").cast("decimal(15,0)"), wide("l") * wide("r")
    cuts = cuts.withColumns({"top": top, "below": below}).withColumn("score", F.expr("top div below"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def not_in_longer(scored: DataFrame, longest: int, percent: int) -> DataFrame:
    """Drop phrases contained in a longer one that occurs at least ``percent`` % as often."""
    if longest < 3:
        return scored
    words = F.split("phrase", " ")

    def runs(size: int) -> Column:
        inner = F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda i: F.array_join(F.slice(words, i, F.lit(size)), " "))
        return F.when(F.col("size") > size, inner).otherwise(F.array().cast("array<string>"))

    inside = scored.where("size > 2").select("lang", F.explode(F.concat(*map(runs, range(2, longest)))).alias("phrase"), F.col("a").alias("longer"))
    most = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(most, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < percent * F.col("a"))
    return kept.drop("longer")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, group_size: int = 4_000_000) -> DataFrame:
    """The ``best`` phrases of each language whose parts occur together far more often than apart.

    Takes ``text`` and ``lang``; null texts are empty, and a null language counts as ``und``. A-Z are
    lower-cased; phrases are 2 to ``longest`` words with only spaces and tabs between them that occur ``least`` times or more.
    A cut in two parts scores floor(1,000,000 * a * a / (l * r)), where the phrase occurs ``a`` times and its
    parts ``l`` and ``r`` times; a phrase scores what its weakest cut does. Phrases that mostly occur inside a
    longer one (half of the time or more) are left out.

    Returns ``lang``, ``rank`` (from 1, by score, then count, then phrase), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. An empty table gives no rows.
    """
    counts, sizes = count_phrases(docs, longest, least, group_size)
    kept = not_in_longer(checkpointed(score_cuts(checkpointed(counts))), longest, 50)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
