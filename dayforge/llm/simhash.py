"""SimHash near-duplicates: fingerprints compared only where they share an anchor of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.llm.components import connected_components, spanning_links
from dayforge.llm.frames import measured
from dayforge.operators.common import checkpointed

HASH_SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at once
_PAIRS = 1 << 21  # fingerprints compared at once
_CELL = 2048  # home fingerprints and copies of one anchor that one task compares at most


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a whole text, as a signed integer.

    A-Z is lower-cased, words are cut at ASCII white space, and every run of ``shingle_words``
    words counts, repeats included; a shorter text is one shingle. A bit is set if more than half
    of the shingles' XXH64 values have it. No words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


class AnchorCode:
    """A covering code for fingerprints, one part per block of their bits.

    Two fingerprints at most ``distance`` bits apart are at most one bit apart in some wide block,
    or equal in the narrow one (more would sum to over ``distance``). A wide block's anchors are
    the words whose first 15 bits belong to the perfect Hamming code: every value lies within one
    bit of exactly one anchor, its home. Whatever differs from it in one more bit lies within two
    bits of that anchor, and is copied there. In the narrow block every value is its own anchor.
    """

    def __init__(self, distance: int):
        if not 0 <= distance <= 6:
            raise ValueError("the largest bit distance must be from 0 to 6")
        wide, narrow = divmod(distance + 1, 2)
        narrow_bits = narrow * (16 if wide else 64)
        cuts = np.linspace(0, 64 - narrow_bits, wide + 1).astype(int) if wide else np.array([0])
        self.wide = [(int(a), int(b - a)) for a, b in zip(cuts, cuts[1:])]
        self.narrow = (int(cuts[-1]), narrow_bits) if narrow else None

    @staticmethod
    def _syndrome(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values), np.uint64)
        for bit in range(15):
            out ^= ((values >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
        return out.astype(np.int64)

    @staticmethod
    def _changes(width: int) -> list[np.ndarray]:
        """For each syndrome, the changes of at most two bits that lead to an anchor."""
        single = [1 << i for i in range(width)]
        masks = np.array([0, *single, *(x | y for i, x in enumerate(single) for y in single[:i])], np.uint64)
        found = AnchorCode._syndrome(masks)
        return [masks[found == s] for s in range(16)]

    def places(self, values: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        """Yield (block, is home, anchors, fingerprints) for fingerprints given as uint64."""
        for block, (low, width) in enumerate(self.wide):
            part = (values >> np.uint64(low)) & np.uint64((1 << width) - 1)
            syndrome = self._syndrome(part)
            flip = np.where(syndrome > 0, np.uint64(1) << np.maximum(syndrome - 1, 0).astype(np.uint64), np.uint64(0))
            yield block, True, part ^ flip, values
            for s, masks in enumerate(self._changes(width)):
                own = syndrome == s
                yield block, False, (part[own, None] ^ masks).ravel(), np.repeat(values[own], len(masks))
        if self.narrow:
            low, width = self.narrow
            part = (values >> np.uint64(low)) & np.uint64((1 << width) - 1) if width < 64 else values
            yield len(self.wide), True, part, values
            yield len(self.wide), False, part, values


def near_links(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``distance`` bits apart.

    Takes one column ``fp`` (long, distinct). Each fingerprint has one home anchor per block and is
    copied to every anchor within the covering radius plus the bits that may differ there. Homes are
    compared with copies anchor by anchor; a well-filled anchor is split into cells that each task
    compares alone. Only links that connect something new in a task are returned, never all pairs.
    """
    code = AnchorCode(distance)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, home, anchors, values in code.places(batch["fp"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"block": np.int32(block), "anchor": anchors.view(np.int64), "home": home, "fp": values.view(np.int64)})

    places = fingerprints.select("fp").mapInPandas(placed, "block int, anchor long, home boolean, fp long")
    key, one = ["block", "anchor"], F.lit(1).cast("long")
    filled = places.groupBy(*key).agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("copies"))
    crowded = measured(
        filled.where((F.col("homes") > _CELL) | (F.col("copies") > 8 * _CELL)).select(
            *key, F.greatest(F.ceil(F.col("homes") / _CELL), one).alias("rows"), F.greatest(F.ceil(F.col("copies") / _CELL), one).alias("columns")
        )
    )
    drawn = F.xxhash64("fp")
    rows, columns = F.coalesce("rows", one), F.coalesce("columns", one)
    across = F.when(F.col("home"), columns).otherwise(rows)
    cells = (
        places.join(crowded, key, "left")
        .select(*key, "home", "fp", F.when(F.col("home"), F.pmod(drawn, rows)).otherwise(F.pmod(drawn, columns)).alias("own"), F.explode(F.sequence(one, across)).alias("other"))
        .select(*key, "home", "fp", F.when(F.col("home"), F.col("own")).otherwise(F.col("other") - 1).alias("row"), F.when(F.col("home"), F.col("other") - 1).otherwise(F.col("own")).alias("column"))
    )
    cell = [*key, "row", "column"]
    parts = max(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in filter(len, batches):
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            edge = (batch[cell] != batch[cell].shift()).any(axis=1).to_numpy()
            last = int(np.flatnonzero(edge)[-1])
            kept = batch.iloc[last:]
            if last:
                yield from _compared(batch.iloc[:last], edge[:last], distance)
        if kept is not None and len(kept):
            yield from _compared(kept, np.arange(len(kept)) == 0, distance)

    return (
        cells.repartition(parts, *cell).sortWithinPartitions(*cell, F.col("home").desc()).select(*cell, "home", "fp").mapInPandas(linked, "a long, b long")
    )


def _compared(rows: pd.DataFrame, edge: np.ndarray, distance: int) -> Iterator[pd.DataFrame]:
    """Compare the homes of each cell (its first rows) with its copies, a bounded number of pairs at a time."""
    fp = rows["fp"].to_numpy(np.int64).view(np.uint64)
    home = rows["home"].to_numpy(bool)
    start = np.flatnonzero(edge)
    group = np.cumsum(edge) - 1
    homes = np.bincount(group[home], minlength=len(start))
    copies = np.flatnonzero(~home)
    work = homes[group[copies]]
    copies, work = copies[work > 0], work[work > 0]
    done = np.cumsum(work)
    at = 0
    while at < len(copies):
        upto = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + _PAIRS)))
        mine, n = copies[at:upto], work[at:upto]
        first = np.repeat(np.cumsum(n) - n, n)
        x, y = fp[np.repeat(start[group[mine]], n) + np.arange(n.sum()) - first], np.repeat(fp[mine], n)
        near = (x != y) & (np.bitwise_count(x ^ y) <= distance)
        if near.any():
            a, b = spanning_links(x[near], y[near])
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
        at = upto


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` in its group. Null and empty texts have fingerprint zero and are linked
    like any other; rows without an id keep a null id and never name a group unless all lack one.
    Repeated rows stay. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    @F.pandas_udf("long")
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    marks = checkpointed(docs.select("doc_id", marked("text").alias("fp")))
    distinct = checkpointed(marks.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(distinct, distance))
    rooted = distinct.join(groups.select(F.col("node").alias("fp"), "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(named, "root").select("fp", "component_id")
    return marks.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
