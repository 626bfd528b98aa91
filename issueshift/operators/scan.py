"""Ordered scans over groups that may be arbitrarily large.

A window ``PARTITION BY group ORDER BY ...`` runs each group in one task, so a group
holding a third of the data would hold a third of the job.  Here rows are instead
range-partitioned on (group, order): Spark samples the keys, so a hot group is cut
into many contiguous slices.  Each slice is scanned locally (a window over
(slice, group)), and what one slice needs from the slices before it -- a row count,
a running maximum, the last non-NULL values -- is read from one summary row per
slice.  The summaries are a bounded list (one per partition), folded in order on the
driver, and joined back as a small local table keyed by slice (broadcast, its size bounded
by the number of partitions).

Local results are materialized before the summaries are taken, so the slicing the
summaries describe is the one the rows carry, even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, LongType, StructField, StructType

from ..session import materialize

SLICE = "_slice"

#: Groups with more rows than this are worth slicing; smaller ones fit one task.
BUSY_ROWS = 500_000


def slice_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (group, order), tagged with their slice number."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *group_cols, *order_cols).withColumn(SLICE, F.spark_partition_id())


def split_busy(df: DataFrame, group_cols: Sequence[str],
               most: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Rows of groups that one task can hold, and those of groups with more than ``most`` rows (None if
    there are none).  Only group keys are shuffled to count them."""
    names = [f"_b{i}" for i in range(len(group_cols))]
    busy = (df.groupBy(*[F.col(c).alias(n) for c, n in zip(group_cols, names)]).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > (BUSY_ROWS if most is None else most)).select(*names))
    if busy.isEmpty():
        return df, None
    busy = materialize(busy)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(group_cols, names)])
    return df.join(busy, same, "left_anti"), df.join(busy, same, "left_semi")


def one_slice(df: DataFrame) -> DataFrame:
    """Rows whose groups are scanned whole: all in one slice."""
    return df.withColumn(SLICE, F.lit(0))


def local_window(group_cols: Sequence[str], order_cols: Sequence[str]) -> Window:
    """Rows of one group inside one slice, in scan order."""
    return Window.partitionBy(SLICE, *group_cols).orderBy(*order_cols)


def fold_slices(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                stats: Mapping[str, Column], combine: Callable[[dict | None, dict], dict],
                carry_types: Mapping[str, DataType]) -> DataFrame:
    """Carry into each slice's first group from the slices before it.

    ``stats`` are read at the last row of each slice (the end of its last group);
    ``combine(carry, stats)`` extends a group's carry over one slice and returns the
    values named in ``carry_types``.  Returns a small table, one row per slice whose
    first group started in an earlier slice: the slice, that group's key and its carry.
    """
    key = F.struct(*[F.col(c) for c in group_cols])
    last = F.struct(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                    *[v.alias(k) for k, v in stats.items()])
    order = F.struct(*[F.col(c) for c in (*group_cols, *order_cols)])
    rows = (df.groupBy(SLICE).agg(F.min(key).alias("_first"), F.max_by(last, order).alias("_last"))
            .collect())
    carries = []
    run_key, run_state = None, None
    for row in sorted(rows, key=lambda r: r[SLICE]):
        first = tuple(row["_first"])
        last_row = row["_last"].asDict()
        last_key = tuple(last_row[f"_g{i}"] for i in range(len(group_cols)))
        carry = run_state if first == run_key else None
        if carry is not None:
            carries.append((row[SLICE], *first, True, *[carry.get(k) for k in carry_types]))
        start = carry if last_key == first else None
        run_key, run_state = last_key, combine(start, {k: last_row[k] for k in stats})
    schema = StructType([StructField(SLICE, IntegerType()),
                         *[StructField(f"_cf{i}", df.schema[g].dataType) for i, g in enumerate(group_cols)],
                         StructField("_carry_row", BooleanType()),
                         *[StructField(f"_carry_{k}", t) for k, t in carry_types.items()]])
    return df.sparkSession.createDataFrame(carries, schema)


def with_carries(df: DataFrame, carries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join the carry table (a local table, one row per slice at most, broadcast without a
    job of its own) and flag the rows of each slice's first group."""
    in_first = F.coalesce(F.col("_carry_row"), F.lit(False))
    for i, g in enumerate(group_cols):
        in_first = in_first & F.col(g).eqNullSafe(F.col(f"_cf{i}"))
    return (df.join(F.broadcast(carries), SLICE, "left").withColumn("_in_first", in_first)
            .drop("_carry_row", *[f"_cf{i}" for i in range(len(group_cols))]))


def no_carries(df: DataFrame, carry_types: Mapping[str, DataType]) -> DataFrame:
    """The columns of :func:`with_carries` for groups that lie in one slice."""
    return df.withColumns({"_in_first": F.lit(False),
                           **{f"_carry_{k}": F.lit(None).cast(t) for k, t in carry_types.items()}})


def carried(name: str) -> Column:
    """The carried value ``name`` for rows of a slice's first group; NULL elsewhere."""
    return F.when(F.col("_in_first"), F.col(f"_carry_{name}"))


def drop_carries(df: DataFrame) -> DataFrame:
    """Remove the columns :func:`with_carries` added."""
    return df.drop("_in_first", *[c for c in df.columns if c.startswith("_carry_")])


def index_and_running_max(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                          value: Column | None = None, index: str = "_i", running: str = "_m",
                          partitions: int | None = None) -> DataFrame:
    """Add ``index`` (1-based position in the group) and, with ``value``, ``running`` =
    max over rows so far of (value - position).

    A slice continuing a group of C earlier rows whose (value - position) maximum was
    G gives position C + l and maximum max(G, local maximum - C).
    """
    w = local_window(group_cols, order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = slice_groups(df, group_cols, order_cols, partitions) \
        .withColumn("_li", F.row_number().over(w).cast("long"))
    if value is not None:
        local = local.withColumn("_lm", F.max(value - F.col("_li")).over(upto))
    local = materialize(local)
    stats = {"n": F.col("_li")}
    if value is not None:
        stats["m"] = F.col("_lm")

    def combine(carry, s):
        if carry is None:
            return {"c": s["n"], "g": s.get("m")}
        g = None if s.get("m") is None else max(carry["g"], s["m"] - carry["c"])
        return {"c": carry["c"] + s["n"], "g": g}

    carries = fold_slices(local, group_cols, order_cols, stats, combine,
                          {"c": LongType(), "g": LongType()})
    out = with_carries(local, carries, group_cols)
    c = F.coalesce(carried("c"), F.lit(0)).cast("long")
    out = out.withColumn(index, F.col("_li") + c)
    if value is not None:
        g = carried("g")
        out = out.withColumn(running, F.when(g.isNull(), F.col("_lm") - c)
                             .otherwise(F.greatest(g, F.col("_lm") - c)))
    return drop_carries(out).drop(SLICE, "_li", "_lm")
