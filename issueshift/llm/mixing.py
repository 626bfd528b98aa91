"""Mixing sources to target weights by temperature.

The share of each source in the corpus is raised to an exponent between 0 (all sources equal) and
1 (as they are).  The exponent is bisected to the largest one whose weights reach a target
entropy, or as far towards it as a limit on repetition allows.  The weights are then realised as
passes over each source in an order drawn from a hash; the passes are laid out evenly over blocks,
so every block holds the sources in their target proportions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Rows of one source that one task orders.
ROWS_PER_SLICE = 50_000


def word_count(text_col: str = "text") -> Column:
    """Words of a text, the default measure of a document's size; at least one."""
    return F.greatest(F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long")


def mixing_exponent(sources: DataFrame, entropy_share: float, max_repeats: float, steps: int = 20) -> float:
    """Largest exponent whose weights have ``entropy_share`` of the entropy of equal weights, or
    else the smallest at which no source is repeated more than ``max_repeats`` times as often as
    the largest.  ``sources`` has one row per source with its ``size``."""
    share = F.col("size") / F.lit(sources.agg(F.sum("size")).first()[0] or 1)
    low, high, n = sources.agg(F.min(share), F.max(share), F.count("*")).first()
    if not n or low == high:
        return 1.0
    least = max(0.0, 1 - math.log(max_repeats) / math.log(high / low))

    def entropy(exponent: float) -> float:
        weight = F.pow(share, F.lit(exponent))
        total, spread = sources.agg(F.sum(weight), F.sum(weight * F.log(weight))).first()
        return math.log(total) - spread / total

    target = entropy_share * math.log(n)
    if entropy(1.0) >= target:
        return 1.0
    if entropy(least) < target:
        return least
    reaches, misses = least, 1.0
    for _ in range(steps):
        middle = (reaches + misses) / 2
        reaches, misses = (middle, misses) if entropy(middle) >= target else (reaches, middle)
    return reaches


def mix_sources(documents: DataFrame, size: Column | None = None, entropy_share: float = 0.98, max_repeats: float = 2.0,
                budget: int | None = None, block_size: int = 1 << 20, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """Which documents a mixed corpus holds, how often and where.

    ``budget`` is the size of the mixed corpus, ``block_size`` that of a block.  By default it is the smallest one that holds every
    document at least once: the largest source then has one pass and the others up to
    ``max_repeats``.  One row per use of a document: ``id_col``, ``source_col``, ``size``, ``pass``
    (from 0), ``block`` and ``place`` (a number that orders a block's rows).  Null sources are a
    source of their own; repeated rows are documents of their own; null ids are kept.
    """
    rows = materialize(documents.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
        (word_count() if size is None else size).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_hash")))
    sources = materialize(rows.groupBy("_source").agg(F.sum("size").alias("size")).coalesce(1))
    exponent = mixing_exponent(sources, entropy_share, max_repeats)
    share = F.col("size") / F.lit(float(sources.agg(F.sum("size")).first()[0] or 1))
    weight = F.pow(share, F.lit(exponent))
    if budget is None:  # the source that is repeated least, the largest, has one pass
        per_weight = sources.agg(F.max(F.col("size") / weight)).first()[0] or 0.0
    else:
        per_weight = budget / (sources.agg(F.sum(weight)).first()[0] or 1.0)
    quotas = sources.select(F.col("_source").alias("_of"), F.col("size").alias("_total"),
                            F.round(weight * F.lit(float(per_weight))).cast("long").alias("_quota"))
    blocks = F.lit(max(1, round((quotas.agg(F.sum("_quota")).first()[0] or 0) / block_size)))

    # Sizes are summed in hash order: inside slices of a source, and over its slices.
    slices = max(1, rows.count() // ROWS_PER_SLICE)
    rows = rows.withColumn("_slice", F.floor((F.col("_hash") / F.lit(2.0 ** 64) + 0.5) * slices))
    before = (rows.groupBy("_source", "_slice").agg(F.sum("size").alias("_sum"))
              .select(F.col("_source").alias("_s"), F.col("_slice").alias("_i"),
                      (F.sum("_sum").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("_sum")).alias("_before")))
    inside = Window.partitionBy("_source", "_slice").orderBy("_hash", "_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("_at", F.sum("size").over(inside) - F.col("size"))
              .join(before, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_i")))
              .join(quotas, F.col("_source").eqNullSafe(F.col("_of")))
              .withColumn("_at", F.col("_at") + F.col("_before")))
    # Pass k of a document starts at k totals plus its place; it is used if the quota reaches there.
    passes = F.expr("int((_quota - _at + _total - 1) div _total)")
    used = placed.filter(F.col("_quota") > F.col("_at")).withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
    at = (F.col("pass") * F.col("_total") + F.col("_at")) / F.col("_quota")
    return used.select(F.col("_id").alias(id_col), F.col("_source").alias(source_col), "size", "pass",
                       F.least(F.floor(at * blocks), blocks - 1).cast("int").alias("block"),
                       F.xxhash64(F.lit(seed + 1), "_id", "pass").alias("place"))
