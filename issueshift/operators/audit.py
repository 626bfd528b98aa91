"""Row accounting: dangling references in a source database and the totals of a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (child table, column, parent table) checks of a bug database; the parent key is id.
REFERENCE_CHECKS: Sequence[tuple[str, str, str]] = (
    ("bug", "category_id", "category"),
    ("bug", "bug_text_id", "bug_text"),
    ("bug", "reporter_id", "account"),
    ("bug", "handler_id", "account"),
    ("bug", "duplicate_id", "bug"),
    ("bugnote", "bug_id", "bug"),
    ("bugnote", "bugnote_text_id", "bugnote_text"),
    ("bug_history", "bug_id", "bug"),
    ("bug_file", "bug_id", "bug"),
)


def orphan_references(tables: Mapping[str, DataFrame],
                      checks: Sequence[tuple[str, str, str]] = REFERENCE_CHECKS) -> DataFrame:
    """``check, value, n``: child rows whose key names no parent row (0 and NULL mean none).

    Child keys are counted per value before the anti join, so only distinct values
    are compared with the parents.
    """
    out = None
    for child, col, parent in checks:
        counts = (tables[child].filter(F.col(col).isNotNull() & (F.col(col) != 0))
                  .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n")))
        ids = tables[parent].select(F.col("id").alias("value"))
        found = counts.join(ids, "value", "left_anti").select(
            F.lit(f"{child}.{col}").alias("check"), F.col("value").cast("long"),
            F.col("n").cast("long"))
        out = found if out is None else out.unionByName(found)
    return out


def audit_rows(df: DataFrame, table: str, kind: str, source_id: str = "source_id",
               detail=None) -> DataFrame:
    """Rows of a findings frame in the audit layout ``table, source_id, kind, detail``."""
    return df.select(F.lit(table).alias("table"), F.col(source_id).cast("long").alias("source_id"),
                     F.lit(kind).alias("kind"),
                     (detail if detail is not None else F.lit("")).cast("string").alias("detail"))
