"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into ranges that hold about as many rows each; a row's ranges are its cell in
a grid, and the cell's place on the curve orders the rows.  Runs of that order become shards, so
a shard covers a small box in all columns at once and a reader that filters on any of them skips
most shards.  Shards differ by one row at most, however many rows one value holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import assign_keys
from .hilbert import curve_position


#: Runs of distinct strings whose rows are added up before those inside a run.
RUNS = 4096


def _number_cuts(df: DataFrame, cols: Sequence[str], bits: int) -> list[list[float]]:
    """Per column, the limits that cut its numbers into ``2**bits`` ranges of about as many rows."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    return [sorted(set(bounds or [])) for bounds in cuts]


def _string_cuts(df: DataFrame, col: str, bits: int) -> list[str]:
    """The same for strings, by their whole length.

    Rows are counted per distinct string first, so a frequent one costs no more than others.  The
    counts are added up in string order, over runs of strings and then inside each run.
    """
    counts = df.select(F.col(col).cast("string").alias("_value")).filter("_value is not null").groupBy("_value").agg(F.count("*").alias("_n"))
    ranked = assign_keys(counts, ["_value"], name="_rank", offset=-1)
    distinct, rows = ranked.agg(F.count("*"), F.sum("_n")).first()
    if not distinct:
        return []
    ranked = ranked.withColumn("_run", F.floor(F.col("_rank") * min(RUNS, distinct) / distinct))
    runs = ranked.groupBy("_run").agg(F.sum("_n").alias("_in"))  # at most RUNS rows
    before = runs.select("_run", (F.sum("_in").over(Window.orderBy("_run")) - F.col("_in")).alias("_before"))
    inside = F.sum("_n").over(Window.partitionBy("_run").orderBy("_rank"))
    ends = ranked.withColumn("_inside", inside).join(F.broadcast(before), "_run").withColumn("_end", F.col("_before") + F.col("_inside"))
    part = lambda upto: F.floor(upto * (1 << bits) / rows)
    return sorted((r[0] for r in ends.filter((part(F.col("_end")) > part(F.col("_end") - F.col("_n"))) & (F.col("_end") < rows))
                   .select("_value").collect()), key=str.encode)  # at most 2**bits strings


def grid_cells(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Number of the range that a row falls into, per column, spread over ``2**bits`` cells; null
    values come first."""
    numbers = [c for c in dimensions if isinstance(df.schema[c].dataType, T.NumericType)]
    cuts = dict(zip(numbers, _number_cuts(df, numbers, bits))) if numbers else {}
    cells = []
    for c in dimensions:
        kind = "double" if c in cuts else "string"
        bounds = cuts[c] if c in cuts else _string_cuts(df, c, bits)
        limits = F.array(*map(F.lit, bounds)).cast(f"array<{kind}>")
        below = F.size(F.filter(limits, lambda limit: limit < F.col(c).cast(kind)))
        cells.append(F.when(F.col(c).isNull(), 0).otherwise(F.floor(below * (1 << bits) / (len(bounds) + 1))))
    return cells


def shard_by_curve(df: DataFrame, dimensions: Sequence[str], shards: int, id_col: str = "doc_id",
                   together: Column | None = None, keep: dict[str, Column] | None = None, bits: int = 5) -> DataFrame:
    """Assign every row to one of ``shards`` runs of the curve over two or three ``dimensions``.

    One row per input row: ``id_col``, the columns of ``keep``, ``curve`` (the row's place on the
    curve), ``shard`` and ``slot`` (place in the shard, from 0 without gaps).  Rows in one cell are
    ordered by ``together`` and then by ``id_col``, so equal values of ``together`` stay side by
    side there.  Repeated rows get slots of their own; an empty table gives no rows.
    """
    rows = df.select(F.col(id_col).alias("_id"), curve_position(grid_cells(df, dimensions, bits), bits).alias("_curve"),
                     (F.lit(0) if together is None else together).alias("_together"),
                     *[c.alias(f"_keep_{name}") for name, c in (keep or {}).items()])
    ranked = assign_keys(rows, ["_curve", "_together", "_id"], name="_rank", offset=-1)
    n = max(ranked.count(), 1)
    return (ranked.withColumn("shard", F.expr(f"int(_rank * {shards} div {n})"))
            .withColumn("slot", F.expr(f"_rank - (shard * bigint({n}) + {shards - 1}) div {shards}"))
            .select(F.col("_id").alias(id_col), *[F.col(f"_keep_{name}").alias(name) for name in keep or {}],
                    F.col("_curve").alias("curve"), "shard", "slot"))
