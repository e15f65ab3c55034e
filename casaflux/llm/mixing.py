"""Mix sources to target weights, hitting each source's budget of words by a subset-sum fit."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from casaflux.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Each source's target of words, from one row per source with its `source_size`.

    Sources in code-point order, null last, take the weights in turn and divide `share` times
    all words by them. No target exceeds `most` times its source's size; what is over goes to
    the others by weight. That makes one common level of words per unit of weight. In order of
    their cap per weight, sources are capped while the level of what is left would overfill
    them; the first one that it doesn't overfill sets the level, and later ones give lower ones.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    weighted = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
                .withColumn("most", F.col("source_size") * F.lit(float(most))))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = (Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("most").over(by_cap.rowsBetween(*before)), F.lit(0.0)))
    level = left / F.sum("weight").over(by_cap.rowsBetween(*after))
    leveled = weighted.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    shared = leveled.withColumn("level", F.max(fits).over(everything))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return shared.select("source", "source_size", target.alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, reserve: int = 16_384) -> np.ndarray:
    """How many documents of each size to take so that their words come closest to the budget.

    Every size first gives its proportional share, rounded down, so the choice follows the
    source's length distribution. Then sizes with the largest rounding loss give one document
    more, down to a rest of about `reserve` words. Bounded-knapsack dynamic programming fills
    that rest: bit s of a number says that s words can be reached with the documents left.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(sizes), np.int64)
    exact = counts * (min(budget, total) / total)
    taken = np.minimum(np.floor(exact).astype(np.int64), counts)
    rest = budget - int((sizes * taken).sum())
    for i in np.argsort(taken - exact, kind="stable"):
        if taken[i] < counts[i] and rest - sizes[i] >= reserve:
            taken[i] += 1
            rest -= int(sizes[i])
    reached, steps, limit = 1, [], (1 << (rest + 1)) - 1
    for i in np.argsort(-sizes, kind="stable"):
        size, left, chunk = int(sizes[i]), int(min(counts[i] - taken[i], rest // max(1, sizes[i]))), 1
        while left > 0 and not reached >> rest:
            chunk = min(chunk, left)
            steps.append((i, chunk, size * chunk, reached))
            reached |= (reached << size * chunk) & limit
            left, chunk = left - chunk, chunk * 2
    at = reached.bit_length() - 1
    for i, chunk, words, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += chunk
            at -= words
    return taken


def fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """One source's whole copies and the documents of each size to take once more."""
    target, total = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
    whole = int(target // total) if total else 0
    sizes, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
    take = fit_budget(sizes, counts, round(target) - whole * total)
    return rows.assign(whole=np.where(sizes > 0, whole, 0), take=np.where(sizes > 0, take, 0))


def last_taken(slim: DataFrame, budgets: DataFrame, group_rows: int = 50_000) -> DataFrame:
    """For each source and size, the hash up to which its documents are taken once more.

    The `take`-th smallest hash is found without sorting a source's documents in one group:
    equal ranges of hashes are counted first, and only the range that holds it is sorted.
    """
    budgets = budgets.select(F.col("source").alias("of"), F.col("size").alias("of_size"), "n", "take").where("take > 0")
    ranges = F.ceil(F.col("n") / group_rows)
    part = F.floor((F.col("order") / F.lit(2.0 ** 64) + 0.5) * ranges)
    rows = (slim.join(budgets, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
            .select("source", "size", "take", "order", part.alias("part")))
    counted = rows.groupBy("source", "size", "take", "part").agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("source", "size").orderBy("part"))
    holding = (counted.withColumn("upto", upto).where("upto >= take AND upto - rows < take")
               .select(F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("part").alias("of_part"),
                       (F.col("take") - F.col("upto") + F.col("rows")).alias("rank")))
    within = rows.join(holding, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
                       & (F.col("part") == F.col("of_part")))
    place = F.row_number().over(Window.partitionBy("source", "size").orderBy("order"))
    return within.withColumn("place", place).where("place = rank").select("of", "of_size", F.col("order").alias("cut"))


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies`, how often the mix takes each document.

    A source whose target exceeds its size is taken whole as often as fits. The rest of the
    target is met by documents chosen in order of a seeded hash, as many of each size as
    `fit_budget` says. Rows with the same doc_id and text share a hash and are taken together.
    Documents without words are never taken. Null sources form one source. The added columns
    replace any of the same names; others pass unchanged. An empty table stays empty.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    slim = stored(docs.select("source", word_count(F.col("text")).alias("size"), order.alias("order")), "sizes")
    counts = slim.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "of")
    budgets = stored(
        counts.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source").applyInPandas(
            fit_source, "source string, size long, n long, source_size long, target double, whole long, take long"),
        "budgets")
    cuts = last_taken(slim, budgets)
    plan = (budgets.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")), "left")
            .select(F.struct("source", "size").alias("_of"), F.struct("source_size", "target", "whole", "cut").alias("_plan")))
    keyed = (docs.drop("source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
             .withColumn("_order", order).withColumn("_key", F.struct("source", "size")))
    joined = keyed.join(plan, F.col("_key").eqNullSafe(F.col("_of")))
    chosen = F.coalesce(F.col("_order") <= F.col("_plan.cut"), F.lit(False)).cast("long")
    return (joined.withColumn("source_size", F.col("_plan.source_size")).withColumn("target", F.col("_plan.target"))
            .withColumn("copies", F.col("_plan.whole") + chosen).drop("_order", "_key", "_of", "_plan"))
