"""Mixing sources to target weights: how often each document enters a training mix.

Every source gets a budget of words. What full repeats of the source leave of it is filled by subset sum: documents
are counted by exact length, an even share of each length is taken, and bounded-knapsack dynamic programming picks
the lengths that fill the rest. A seeded order decides which documents of a length are meant. Only counts by length
are ever gathered, one source at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import Words, stored, table, with_measures

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Budget that dynamic programming fills exactly; longer documents fill what is above it.
EXACT_WORDS = 1 << 15
# Groups into which the seeded order first splits documents of one source and length.
ORDER_GROUPS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to rows (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share the summed size. A source stops at
    ``most`` times its size, and the others share what it leaves: sorted by the level at which they stop, a source
    stops if the sum of all targets at its level is still below the total.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("level", "source")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    levels = (sizes.withColumn("weight", turn).withColumn("top", F.col("source_size") * most)
              .withColumn("level", F.col("top") / F.col("weight")))
    filled = (levels.withColumn("total", F.sum("source_size").over(everything))
              .withColumn("capped", F.coalesce(F.sum("top").over(before), F.lit(0)))
              .withColumn("open", F.sum("weight").over(after))
              .withColumn("stops", F.col("capped") + F.col("level") * F.col("open") <= F.col("total")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("top"))).over(everything), F.lit(0))
    share = F.sum(F.when(~F.col("stops"), F.col("weight"))).over(everything)
    return filled.select("source", "source_size",
                         F.when(F.col("stops"), F.col("top")).otherwise(left * F.col("weight") / share).cast("double").alias("target"))


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length sum up nearest to, and not above, the budget (bounded knapsack)."""
    taken, sums, steps = np.zeros_like(counts), 1, []
    mask = (1 << (budget + 1)) - 1
    for i in np.flatnonzero((lengths <= budget) & (lengths > 0)):
        left, part = min(int(counts[i]), budget // int(lengths[i])), 1
        while left:
            part = min(part, left)
            steps.append((i, part, sums))
            sums |= sums << (part * int(lengths[i])) & mask
            left, part = left - part, 2 * part
        if sums == mask:
            break
    at = sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length fill the budget: an even share first, then the rest by subset sum."""
    whole = int((lengths * counts).sum())
    if budget >= whole:
        return counts.copy()
    taken = np.array([int(c) * budget // whole for c in counts], dtype=np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - EXACT_WORDS // 2) // max(1, int(lengths[i])))
        if lengths[i] and more > 0:
            taken[i] += more
            left -= more * int(lengths[i])
    return taken + fill_exactly(lengths, counts - taken, left)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0, key: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """Per document its ``size`` in words and how often the mix ``repeats`` it, with its source's size and target.

    A null text has size 0 and is never taken; a null source is a source of its own; equal rows are told apart only
    by their keys, so rows that repeat a key may share a place in the order; an empty table stays empty.
    """
    def count(texts):
        return [Words(texts).count()]

    rows = stored(with_measures(docs, text, [key, source], "size long", count, "_measured")
                  .select(F.col(key).alias("key"), F.col(source).alias("source"), F.col("_measured.size").alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    order = F.xxhash64(F.lit(seed), "key")
    rows = rows.withColumn("order", order).withColumn("group", F.pmod("order", F.lit(ORDER_GROUPS)))
    groups = rows.groupBy("source", "size", "group").agg(F.count("*").alias("n"))
    lengths = groups.groupBy("source", "size").agg(F.sum("n").alias("n"))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size")
        size, n = part["size"].to_numpy(), part["n"].to_numpy()
        whole, target = int(part["source_size"].iloc[0]), int(round(part["target"].iloc[0]))
        full = min(most, target // whole) if whole else 0
        chosen = choose_lengths(size, n, target - full * whole) if full < most and whole else np.zeros_like(n)
        return pd.DataFrame({"source": part["source"], "size": size, "full": full, "chosen": chosen})

    same = [F.col("a.source").eqNullSafe(F.col("b.source"))]
    kind = rows.schema["source"].dataType.simpleString()
    picked = (lengths.alias("a").join(targets.alias("b"), same).select("a.*", "source_size", "target")
              .groupBy("source").applyInPandas(choose, f"source {kind}, size long, full long, chosen long"))
    before = Window.partitionBy("source", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("source", "size", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("source", "size", "group").orderBy("order", "key"))
    same += [F.col("a.size") == F.col("b.size")]
    places = (rows.withColumn("nth", nth).alias("a")
              .join(starts.alias("b"), [*same, F.col("a.group") == F.col("b.group")])
              .select("a.key", "a.source", "a.size", (F.col("nth") + F.col("before")).alias("place")))
    taken = (places.alias("a").join(picked.alias("b"), same)
             .select("a.*", (F.col("full") + (F.col("place") <= F.col("chosen")).cast("long")).alias("repeats")))
    return (taken.alias("a").join(targets.alias("b"), same[:1])
            .select(F.col("key").alias(key), F.col("a.source").alias(source), "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("repeats")).otherwise(0).alias("repeats")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that the mix takes, repeats counted, beside its source's size and target."""
    mixed = mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                        "repeats")
