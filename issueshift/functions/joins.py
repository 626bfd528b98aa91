"""Join keys for lookups where most rows name nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_key(key: Column, valid: Column, row: Sequence[Column], text: bool = False) -> Column:
    """``key`` where ``valid``, else a value hashed from the row (negative, or text
    starting with U+0000 when ``text``).

    A shuffle join sends every row with the same key to one task, and NULL, 0 or ''
    ("none") can be the most common key of a column.  Rows without a key get scattered
    keys instead, so they spread over all partitions; the join condition must still
    require ``valid``, so these keys never match.  ``row`` should be few columns the
    query reads anyway (a row id), so that column pruning still holds.
    """
    scattered = F.lit(-1).cast("long") - F.pmod(F.xxhash64(*row), F.lit(1 << 62))
    if text:
        return F.when(valid, key.cast("string")).otherwise(F.concat(F.lit("\u0000"), scattered.cast("string")))
    return F.when(valid, key.cast("long")).otherwise(scattered)
