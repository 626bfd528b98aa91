"""Deletes expressed as new snapshots: Parquet tables are rewritten, never updated in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows outside ``predicate``; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_by_join(values: DataFrame, bugs: DataFrame, project_id: int,
                   bug_col: str = "bug_id") -> DataFrame:
    """Per-bug rows except those of bugs in ``project_id`` (rows of unknown bugs stay)."""
    doomed = bugs.filter(F.col("project_id") == project_id).select(F.col("id").alias("_del_bug"))
    return values.join(doomed, F.col(bug_col) == F.col("_del_bug"), "left_anti")


def delete_unreferenced(entities: DataFrame, links: DataFrame, project_id: int,
                        entity_key: str = "id", link_key: str = "field_id") -> DataFrame:
    """Entities linked to some project other than ``project_id`` (NULL projects do not count)."""
    elsewhere = links.filter(F.col("project_id").isNotNull() & (F.col("project_id") != project_id)) \
        .select(F.col(link_key).alias("_ref"))
    return entities.join(elsewhere, F.col(entity_key) == F.col("_ref"), "left_semi")
