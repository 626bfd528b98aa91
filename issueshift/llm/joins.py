"""Joins of whole documents with small results about some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of up to this many rows of a few numbers is sent to every executor.
BROADCAST_ROWS = 500_000


def lookup(documents: DataFrame, found: DataFrame, on: str, how: str) -> DataFrame:
    """Join ``documents`` with ``found``, a written table of narrow rows.

    Its rows are counted first (Parquet footers answer that).  A small table is broadcast, which
    spares the shuffle of all texts; a larger one is joined with a shuffle of both sides.
    """
    small = found.count() <= BROADCAST_ROWS
    return documents.join(F.broadcast(found) if small else found, on, how)
