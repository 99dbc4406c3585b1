"""Benchmark decontamination: find benchmark passages in documents by Wu-Manber search over words."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.llm.words import WordHashes, mixed
from dayforge.session import new_work_dir

# ASCII characters other than letters and digits separate words; all others belong to them.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters and digits, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE).split() if text else []


class PassageSearch:
    """Wu-Manber search for many passages that all have ``length`` words.

    Words are 64-bit hashes in one array, ``words``, and a passage is the place where it starts. The last two
    words of the current window say how far the search may skip: as far as their latest place in any
    passage is from its end, or almost a whole window if no passage has them. Where they end a
    passage, those that also begin with the window's first word are compared word by word.
    """

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray):
        self.length, self.words = length, words
        self.block = min(2, length)
        far = length - self.block + 1
        self.mask = np.uint64((1 << (2 * len(words) + 1023).bit_length()) - 1)
        self.shift = np.full(int(self.mask) + 1, far, np.min_scalar_type(far))
        blocks = self._blocks(words)
        # Later places come last, so the smallest shift stays.
        for place in range(far):
            self.shift[blocks[starts + place] & self.mask] = far - 1 - place
        key = mixed(blocks[starts + far - 1] + words[starts])
        order = np.argsort(key)
        self.key, self.starts, self.items = key[order], starts[order], items[order]

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return mixed(mixed(words[:-1]) + words[1:]) if self.block == 2 else words

    def find(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start and the items of every occurrence, overlapping ones included."""
        if len(words) < self.length:
            return
        blocks = self._blocks(words)
        shift = self.shift[blocks & self.mask].tolist()
        at, last, ends = self.length - self.block, len(shift), []
        while at < last:
            skip = shift[at]
            if skip:
                at += skip
            else:
                ends.append(at)
                at += 1
        ends = np.array(ends, np.int64)
        starts = ends - (self.length - self.block)
        key = mixed(blocks[ends] + words[starts])
        low, high = np.searchsorted(self.key, key), np.searchsorted(self.key, key, "right")
        offsets = np.arange(self.length)
        for i in np.flatnonzero(low < high).tolist():
            same = (self.words[self.starts[low[i] : high[i], None] + offsets] == words[starts[i] + offsets]).all(axis=1)
            if same.any():
                yield int(starts[i]), self.items[low[i] : high[i]][same]


def compile_searches(texts: Iterable[str | None], window: int, known: WordHashes) -> list[PassageSearch]:
    """One search per passage length: all windows of long items, and each shorter item as a whole."""
    passages: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    words, place = [np.empty(0, np.uint64)], 0
    for item, text in enumerate(texts):
        own = known.of(plain_words(text))
        length = min(window, len(own))
        if length:
            passages[length].append((item, place, len(own) - length + 1))
        words.append(own)
        place += len(own)
    words, searches = np.concatenate(words), []
    for length, found in passages.items():
        starts = np.concatenate([np.arange(place, place + n) for _, place, n in found])
        items = np.repeat([item for item, _, _ in found], [n for _, _, n in found])
        searches.append(PassageSearch(length, words, starts, items.astype(np.int32)))
    return searches


def find_passages(text: str | None, searches: list[PassageSearch], known: WordHashes) -> tuple[int, list[int], set[int]]:
    """Number of words, the covered stretches as [start, end, start, end, ...], and the places of the items found."""
    words = known.of(plain_words(text))
    spans, items = [], set()
    for search in searches:
        for start, found in search.find(words):
            spans.append((start, start + search.length))
            items.update(found.tolist())
    return len(words), _merged(spans), items


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 32 << 20) -> DataFrame:
    """Find every stretch of ``window`` words that a document shares with a benchmark item.

    Takes ``doc_id``, ``text`` and ``item_id``, ``text``; an item of fewer words counts as one
    stretch. Returns per document ``doc_id``, ``n_words``, ``spans`` (word positions of the covered
    stretches: start, end, start, end, ...) and ``items`` (distinct ids found, as sorted strings).
    Null and empty texts have no words; items without an id cover words but are not listed.

    The benchmark is read in shards of at most ``shard_bytes`` of text (a larger item is a shard of
    its own), each broadcast to one pass over the documents. A task holds the search tables of one shard,
    some ten times its text at most. Every row gives a row, also where ids are missing or repeated.
    """
    spark = docs.sparkSession
    lengths = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(lengths // shard_bytes) + 1
    dealt = benchmark.select(F.col("item_id").cast("string").alias("item"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)).alias("shard"))
    rows = docs.select("doc_id", "text")
    if shards > 1:
        # Findings of several passes are joined by a key written before them.
        path = f"{new_work_dir(spark, 'benchmark')}/docs"
        rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    passes = []
    for shard in range(shards):
        items = [(r["item"], r["text"]) for r in dealt.where(F.col("shard") == shard).toLocalIterator()]
        passes.append(_one_pass(rows, spark.sparkContext.broadcast(pickle.dumps(items)), window))
    if shards == 1:
        return passes[0]

    @F.pandas_udf("array<int>")
    def joined(spans: pd.Series) -> pd.Series:
        return spans.map(lambda all_spans: _merged([(s[i], s[i + 1]) for s in all_spans for i in range(0, len(s), 2)]))

    found = reduce(DataFrame.unionByName, passes).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_list("spans").alias("spans"), F.collect_list("items").alias("items")
    )
    return found.select("doc_id", "n_words", joined("spans").alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def _one_pass(docs: DataFrame, items, window: int) -> DataFrame:
    @F.pandas_udf("n_words long, spans array<int>, items array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        benchmark = pickle.loads(items.value)
        names = [name for name, _ in benchmark]
        searches = compile_searches((text for _, text in benchmark), window, known)
        for batch in batches:
            rows = [find_passages(t, searches, known) for t in batch]
            yield pd.DataFrame([(n, spans, sorted({names[i] for i in at} - {None})) for n, spans, at in rows], columns=["n_words", "spans", "items"])

    return docs.select(*(c for c in docs.columns if c != "text"), found("text").alias("found")).select("*", "found.*").drop("found")
