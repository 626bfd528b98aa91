"""Exact integer rescaling between epoch seconds and epoch microseconds (no time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def seconds_to_micros(col: Column) -> Column:
    return col.cast("long") * F.lit(MICROS)


def micros_to_seconds(col: Column) -> Column:
    """Floor toward minus infinity in exact decimal arithmetic: 1,999,999 gives 1, -1 gives -1."""
    return F.floor(col.cast("decimal(20,0)") / F.lit(MICROS).cast("decimal(7,0)")).cast("long")
