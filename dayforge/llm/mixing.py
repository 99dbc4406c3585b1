"""Mix sources to target weights: equal word blocks dealt by highest quotients, then chosen by seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayforge.llm.frames import measured
from dayforge.llm.words import word_count
from dayforge.operators.common import checkpointed

MOST_REPEATS = 3


def source_targets(totals: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the sum of all sizes by
    weight. No target exceeds ``most_repeats`` times its source's size: sources that would are held
    there, and what they leave goes to the rest by weight. Sorted by the share at which a source
    reaches its limit, the held ones come first, so running sums give the common share in one pass.
    The table has one row per source, which is what its windows order.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_limit = Window.orderBy("full_at", "position")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most_repeats))
    share = (F.col("all_size") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        totals.withColumn("position", F.row_number().over(by_name))
        .withColumn("weight", (F.col("position") - 1) % 3 + 1)
        .withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("all_size", F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("share", share)
        .withColumn("common", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything))
        .select(*totals.columns, F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def deal_blocks(df: DataFrame, weight: str, seats: str, key: str, group: str | None = None) -> DataFrame:
    """Deal ``seats`` equal blocks among the rows of each group by the Sainte-Lague method; adds ``blocks``.

    A row's quotients are its weight over 1, 3, 5, ...; the highest quotients win the blocks. Most
    wins are certain: with n rows the winning divisor lies within n / 2 seats of the even share, so
    only about two quotients a row and one per row of the group are open. These are ranked, ties
    going to the smaller ``key``. ``seats`` is the same in every row of a group.
    """
    part = Window.partitionBy(*([group] if group else []))
    even = F.col(weight) / F.col("_weights")
    low = F.greatest(F.ceil(even * (F.col(seats) - F.col("_rows") / 2) - 1.5), F.lit(0)).cast("long")
    high = F.ceil(even * (F.col(seats) + F.col("_rows") / 2) + 1.5).cast("long")
    names = [group] if group else []
    bounds = (
        df.withColumn("_weights", F.sum(weight).over(part))
        .withColumn("_rows", F.count(F.lit(1)).over(part))
        .where(F.col(weight) > 0)
        .withColumn("_sure", low)
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(part))
    )
    best = Window.partitionBy(*names).orderBy(F.desc("_quotient"), key)
    won = (
        bounds.select(*names, key, "_open", F.col(weight).alias("_w"), F.explode(F.sequence("_sure", high)).alias("_seat"))
        .withColumn("_quotient", F.col("_w") / (2 * F.col("_seat") + 1))
        .withColumn("_rank", F.row_number().over(best))
        .where("_rank <= _open")
        .groupBy(*names, key)
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    return bounds.join(won, [*names, key], "left").select(*df.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("blocks"))


def mix_sources(
    docs: DataFrame,
    block_words: int = 32,
    shard_words: int = 500_000,
    most_repeats: int = MOST_REPEATS,
    seed: int = 7,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Say how many words of each document a mix by target weights takes.

    Every source gets whole blocks of ``block_words`` words by highest quotients, and shares them
    among its shards (of about ``shard_words`` words, drawn by a seeded hash of the id) in the same
    way. In a shard, documents stand in seeded order as one stream of words; the blocks chosen are
    as many full passes as fit and then one run of blocks from a seeded start. So most documents are
    taken whole or not at all, none more than ``most_repeats`` times, and reruns agree.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every
    row. Null and empty texts have size 0 and nothing taken; null is a source of its own. Rows equal
    in ``doc_id`` stand side by side in the stream. Columns named in ``carried`` are returned too, others are ignored.
    """
    sizes = checkpointed(docs.select("doc_id", "source", *carried, word_count(F.col("text")).alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    every = Window.partitionBy()
    named = source_targets(totals, most_repeats).select(
        "source", "source_size", "target", F.ceil((F.col("source_size") + F.col("docs")) / shard_words).alias("shards"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.round(F.sum("target").over(every) / block_words).cast("long").alias("seats"),
    )
    quotas = deal_blocks(named, "target", "seats", "source_key")
    quotas = measured(
        named.join(quotas.select("source_key", "blocks"), "source_key", "left").fillna(0, ["blocks"]).drop("seats")
    )

    keyed = sizes.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    dealt = keyed.join(quotas.drop("source"), "source_key").withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards"))
    shards = dealt.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"), F.max("blocks").alias("source_blocks"))
    shares = measured(
        deal_blocks(shards, "shard_size", "source_blocks", "shard", "source_key").select(
            "source_key", "shard", "shard_size", (F.col("blocks") * block_words).alias("quota")
        )
    )
    stream = Window.partitionBy("source_key", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = (
        dealt.withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
        .join(shares, ["source_key", "shard"], "left")
        .withColumn("quota", F.least("quota", F.col("shard_size") * most_repeats))
        .withColumn("passes", F.floor(F.col("quota") / F.col("shard_size")))
        .withColumn("rest", F.col("quota") - F.col("passes") * F.col("shard_size"))
        .withColumn("from", F.pmod(F.xxhash64(F.lit(seed + 2), "source_key", "shard"), F.greatest("shard_size", F.lit(1))))
        .withColumn("from", F.col("from") - F.col("from") % block_words)
    )

    def overlap(start: Column) -> Column:
        """Words of the document in the run of ``rest`` words that begins at ``start``."""
        return F.greatest(F.least("end", start + F.col("rest")) - F.greatest(F.col("end") - F.col("size"), start), F.lit(0))

    around = overlap(F.col("from")) + overlap(F.col("from") - F.col("shard_size"))
    taken = F.coalesce(F.col("passes") * F.col("size") + around, F.lit(0)).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), *carried)
