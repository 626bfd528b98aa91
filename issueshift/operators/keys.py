"""Key allocation and remapping.

Appending into a database that already holds rows needs fresh, dense ids after the
target's current maximum, and every foreign key of every copied row rewritten to
match.  Key maps are DataFrames ``(old_id, new_id)`` joined like any other table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import spread_key
from ..session import materialize

# Bits of monotonically_increasing_id() that hold the row position inside a partition.
_POSITION_BITS = 33


def _cols(cols: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of ``col`` (0 for an empty table): the offset for appended keys."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def assign_keys(df: DataFrame, order_by: Sequence[str | Column], offset: int = 0,
                name: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = offset + 1-based rank of each row in ``order_by`` order.

    Ranks are dense and unique (ties get consecutive numbers) and repeatable for
    unique orderings.  No step runs in a single task: rows are range-partitioned on
    the ordering (Spark samples the data, so a hot key range is split evenly), sorted
    inside their partitions and numbered there; the per-partition counts (one number
    per partition, a bounded list) are prefix-summed and added back.  The numbered
    rows are materialized in the shared checkpoint folder so every consumer sees one
    numbering even after a lost executor.
    """
    spark = df.sparkSession
    order = _cols(order_by)
    numbered = (df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
                .withColumn("_kpart", F.spark_partition_id())
                .withColumn("_kpos", F.monotonically_increasing_id()
                            - F.col("_kpart").cast("long") * F.lit(1 << _POSITION_BITS)))
    numbered = materialize(numbered)
    counts = sorted((r[0], r[1]) for r in
                    numbered.groupBy("_kpart").agg(F.count(F.lit(1))).collect())
    starts, running = [], offset
    for part, count in counts:
        starts.append((part, running))
        running += count
    # One row per non-empty partition: a local table, broadcast without a job of its own.
    start_rows = spark.createDataFrame(starts, "_kpart int, _kstart long")
    return (numbered.join(F.broadcast(start_rows), "_kpart")
            .withColumn(name, (F.col("_kstart") + F.col("_kpos") + 1).cast("long"))
            .drop("_kpart", "_kpos", "_kstart"))


def key_map(df: DataFrame, key: str = "id", offset: int = 0,
            order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``(old_id, new_id)`` for the distinct non-NULL values of ``key``, ranked after ``offset``."""
    keys = df.select(F.col(key).alias("old_id")).filter(F.col("old_id").isNotNull()).distinct()
    return assign_keys(keys, order_by or ["old_id"], offset)


def remap_column(df: DataFrame, col: str, mapping: DataFrame, zero_unmapped: bool = True) -> DataFrame:
    """Rewrite ``col`` through ``mapping(old_id, new_id)``: NULL and unmapped keys become 0.

    0 itself stays 0 unless the map names it explicitly.
    """
    m = mapping.select(F.col("old_id").alias("_rm_old"), F.col("new_id").alias("_rm_new"))
    # NULL keys match nothing; they join on spread keys so they do not gather in one task.
    valid = F.col(col).isNotNull()
    keyed = df.withColumn("_rm_key", spread_key(F.col(col), valid, [F.col(df.columns[0])]))
    joined = keyed.join(m, (F.col("_rm_key") == F.col("_rm_old")) & valid, "left")
    fallback = F.lit(0).cast("long") if zero_unmapped else F.col(col)
    return (joined.withColumn(col, F.coalesce(F.col("_rm_new"), fallback).cast("long"))
            .drop("_rm_key", "_rm_old", "_rm_new"))


def remap_foreign_keys(df: DataFrame, spec: Mapping[str, str],
                       key_maps: Mapping[str, DataFrame]) -> DataFrame:
    """Rewrite every foreign-key column ``col -> map name`` of ``spec`` through its key map."""
    for col, map_name in spec.items():
        df = remap_column(df, col, key_maps[map_name])
    return df


def remap_self_reference(bugs: DataFrame, bug_map: DataFrame, col: str = "duplicate_id",
                         key: str = "id") -> DataFrame:
    """New id of each row, and ``col`` rewritten through the same map when positive; else 0."""
    ids = bug_map.select(F.col("old_id").alias(key), F.col("new_id"))
    targets = bug_map.select(F.col("old_id").alias("_sr_old"), F.col("new_id").alias("_sr_new"))
    out = bugs.join(ids, key, "inner")
    valid = F.coalesce(F.col(col) > 0, F.lit(False))
    out = out.withColumn("_sr_key", spread_key(F.col(col), valid, [F.col(out.columns[0])]))
    out = out.join(targets, valid & (F.col("_sr_key") == F.col("_sr_old")), "left")
    return out.withColumn(col, F.coalesce(F.col("_sr_new"), F.lit(0)).cast("long")) \
        .drop("_sr_key", "_sr_old", "_sr_new")


@dataclass(frozen=True)
class TableSpec:
    """How one table is copied: its own key (if any) and its foreign keys -> key-map names."""
    name: str
    key: str | None = "id"
    foreign: Mapping[str, str] = field(default_factory=dict)


def _renumber(df: DataFrame, key: str, offset: int) -> tuple[DataFrame, DataFrame]:
    """Replace ``key`` by its rank after ``offset``; also returns the ``(old_id, new_id)`` map.

    Only the key column is sorted and stored; the rows meet their new keys in a join when they
    are read.  Rows that share a key, or have none, are the exception: they are stored and get the
    consecutive numbers that the ranking left for them.
    """
    numbers = materialize(assign_keys(df.select(F.col(key).alias("old_id")), ["old_id"], offset)
                          .groupBy("old_id").agg(F.min("new_id").alias("new_id"), F.count(F.lit(1)).alias("_copies")))
    new_map = numbers.filter(F.col("old_id").isNotNull()).select("old_id", "new_id")
    shared = numbers.filter((F.col("_copies") > 1) | F.col("old_id").isNull()).select("old_id", "new_id")
    once = numbers.filter((F.col("_copies") == 1) & F.col("old_id").isNotNull()).select("old_id", "new_id")
    rows = df.join(once, F.col(key) == F.col("old_id")).withColumn(key, F.col("new_id")).select(*df.columns)
    if shared.isEmpty():
        return rows, new_map
    ranked = assign_keys(df.join(shared, F.col(key).eqNullSafe(F.col("old_id"))), ["new_id"], name="_rank")
    firsts = ranked.groupBy("new_id").agg(F.min("_rank").alias("_first"))
    ranked = ranked.join(firsts, "new_id").withColumn(key, F.col("new_id") + F.col("_rank") - F.col("_first"))
    return rows.unionByName(ranked.select(*df.columns)), new_map


def copy_table(df: DataFrame, spec: TableSpec, key_maps: Mapping[str, DataFrame],
               offset: int = 0) -> tuple[DataFrame, DataFrame | None]:
    """Copy a table: new key (rank of the old key after ``offset``) if it has one, foreign
    keys remapped, all other columns untouched.  Repeated rows get distinct new keys.

    Returns the copied rows and, for keyed tables, the ``(old_id, new_id)`` map (for
    repeated source keys, the lowest new id).
    """
    cols = df.columns
    new_map = None
    if spec.key:
        df, new_map = _renumber(df, spec.key, offset)
    df = remap_foreign_keys(df, spec.foreign, key_maps)
    return df.select(*cols), new_map


def first_match(df: DataFrame, keys: Sequence[str], order_col: str = "id",
                count_name: str | None = "count") -> DataFrame:
    """Top-1 per key: the lowest ``order_col`` wins (NULL keys form their own group).

    A partial aggregate, so hot keys are combined map-side before the shuffle.
    """
    aggs = [F.min(order_col).alias(order_col)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def merge_on_natural_key(source: DataFrame, target: DataFrame, keys: Sequence[str],
                         offset: int, id_col: str = "id") -> DataFrame:
    """Map each source row to a target id by natural key, creating ids for new keys.

    A match reuses the lowest target id with that key (NULL keys match each other).
    Unmatched keys get ``offset + rank`` ordered by their lowest source id, shared by every
    source row of the key; ``inserted`` marks the one row (lowest id) to append per new
    key.  Output: ``(old_id, new_id, inserted)``.  Only keys and ids are shuffled.
    """
    tk = [f"_nk_t{i}" for i in range(len(keys))]
    sk = [f"_nk_s{i}" for i in range(len(keys))]
    tgt = target.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tk)]).agg(
        F.min(id_col).alias("_nk_target"))
    firsts = source.groupBy(*[F.col(k).alias(s) for k, s in zip(keys, sk)]).agg(
        F.min(id_col).alias("_nk_first"))
    cond = [F.col(s).eqNullSafe(F.col(t)) for s, t in zip(sk, tk)]
    resolved = firsts.join(tgt, cond, "left").select(*sk, "_nk_first", "_nk_target")
    new = assign_keys(resolved.filter(F.col("_nk_target").isNull()), ["_nk_first"], offset,
                      name="_nk_new")
    old = resolved.filter(F.col("_nk_target").isNotNull()).withColumn(
        "_nk_new", F.lit(None).cast("long"))
    per_key = new.unionByName(old)
    rows = source.select(F.col(id_col).alias("old_id"), *[F.col(k).alias(f"_nk_r{i}")
                                                           for i, k in enumerate(keys)])
    cond = [F.col(f"_nk_r{i}").eqNullSafe(F.col(s)) for i, s in enumerate(sk)]
    out = rows.join(per_key, cond, "inner")
    return out.select(
        "old_id", F.coalesce(F.col("_nk_target"), F.col("_nk_new")).alias("new_id"),
        (F.col("_nk_target").isNull() & (F.col("old_id") == F.col("_nk_first"))).alias("inserted"))
