"""Mix documents of several sources to target shares of words.

A source's target is first met with whole passes over its documents. What then
remains is a subset-sum problem: documents are counted by exact length, most of
the rest is spread evenly over all lengths, and a bounded knapsack picks the last
documents so that the sum is met. How many documents of each length are taken is
so decided from counts alone; which ones follows from a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Groups that documents of one source and length are dealt over, so that no task ranks a whole hot group.
DEALS = 32


def target_words(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share all words among sources by weight, none above ``most`` times its size, the excess going to the others."""
    limits = most * sizes
    targets, left, free = np.zeros(len(sizes)), float(sizes.sum()), sizes > 0
    while free.any():
        share = np.where(free, left * weights / weights[free].sum(), 0.0)
        full = free & (share > limits)
        if not full.any():
            return np.where(free, share, targets)
        targets[full] = limits[full]
        left -= limits[full].sum()
        free &= ~full
    return targets


def fill_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that their sum comes closest to the budget from below."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    #: The item that first reached each sum; -1: not reached.
    by = np.full(budget + 1, -1, dtype=np.int32)
    by[0] = len(lengths)
    for item, (length, count) in enumerate(zip(lengths, counts, strict=True)):
        if by[budget] >= 0:
            break
        new = np.flatnonzero(by >= 0)
        for _ in range(count):
            new = new[new <= budget - length] + length
            new = new[by[new] < 0]
            if not len(new):
                break
            by[new] = item
    total = int(np.flatnonzero(by >= 0)[-1])
    while total:
        taken[by[total]] += 1
        total -= int(lengths[by[total]])
    return taken


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, reserve: int = 20_000) -> np.ndarray:
    """How many documents of each length to take for a budget of words below their sum.

    All but the last ``reserve`` words are taken evenly from all lengths, longest
    first, each length making up for what the longer ones left; the knapsack fills
    the rest.
    """
    order = np.argsort(-lengths)
    taken = np.zeros(len(lengths), dtype=np.int64)
    total, owed = float((lengths * counts).sum()), 0.0
    even = max(0, budget - reserve) / total if total else 0.0
    for i in order:
        owed += even * float(lengths[i] * counts[i])
        taken[i] = min(counts[i], int(owed // lengths[i]))
        owed -= float(taken[i] * lengths[i])
    rest = budget - int((taken * lengths).sum())
    fits = order[(lengths[order] <= rest) & (counts[order] > taken[order])]
    taken[fits] += fill_knapsack(lengths[fits], counts[fits] - taken[fits], rest)
    return taken


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_passes: int = 3, seed: int = 17) -> DataFrame:
    """How often each document is taken so that sources meet their share of all words.

    Sources in order of their code points, null last, have the weights in turn.
    Together they get as many words as there are; a source gets ``most_passes``
    times its own at most, and what it can't give is shared among the others.

    Returns the rows of ``documents`` with size (words), source_size, target (both
    of the source) and copies (0 to ``most_passes``). A null text has no words; a
    document without words is kept once, as it costs none. Which documents are
    taken depends on doc_id and ``seed`` alone, so reruns agree. Columns of the
    input with one of these names are replaced, and those that begin with mix_ may be.
    """
    sized = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long"))).withColumn(
        "mix_deal", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DEALS))
    )
    counts = sized.groupBy("source", "size", "mix_deal").agg(F.count("*").alias("n"))

    def targets(sources: pd.DataFrame) -> pd.DataFrame:
        named = sources["source"].notna()
        # Strings of Python are compared by code points.
        order = [*sorted(sources.index[named], key=lambda i: sources["source"][i]), *sources.index[~named]]
        sources = sources.loc[order].reset_index(drop=True)
        share = np.resize(np.array(weights, dtype=float), len(sources))
        return sources.assign(target=target_words(sources["source_size"].to_numpy(), share, most_passes))

    # One row for each source.
    sources = (
        counts.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
        .groupBy()
        .applyInPandas(targets, "source string, source_size long, target double")
    )

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        source_size, target = int(lengths["source_size"].iloc[0]), lengths["target"].iloc[0]
        passes, rest = divmod(round(target), source_size) if source_size else (1, 0)
        words = lengths["size"].to_numpy() > 0
        extra = np.zeros(len(lengths), dtype=np.int64)
        if rest:
            extra[words] = choose_counts(lengths["size"].to_numpy()[words], lengths["n"].to_numpy()[words], rest)
        return lengths.assign(passes=np.where(words, passes, 1), extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]

    # One row for each length that the source has.
    chosen = (
        counts.groupBy("source", "size")
        .agg(F.sum("n").alias("n"))
        .withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(choose, "source string, size long, source_size long, target double, passes long, extra long")
    )
    # Deal 0 gives its documents first, then deal 1, until the length has given what it should.
    earlier = Window.partitionBy("source", "size").orderBy("mix_deal").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .alias("c")
        .join(chosen.alias("h"), F.expr("c.source <=> h.source and c.size = h.size"))
        .selectExpr(
            "c.source as mix_source", "c.size as mix_size", "c.mix_deal as mix_in", "h.source_size", "h.target", "h.passes as mix_passes", "h.extra - c.before as mix_quota"
        )
    )
    turn = Window.partitionBy("source", "size", "mix_deal").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    return (
        sized.drop("source_size", "target", "copies")
        .withColumn("mix_turn", F.row_number().over(turn))
        .join(quotas, F.expr("source <=> mix_source and size = mix_size and mix_deal = mix_in"))
        .withColumn("copies", (F.col("mix_passes") + (F.col("mix_turn") <= F.col("mix_quota")).cast("int")).cast("int"))
        .drop("mix_source", "mix_size", "mix_in", "mix_deal", "mix_turn", "mix_passes", "mix_quota")
    )
