"""Samples of a fixed size from tables of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, limit: int, key: str, *seed: int) -> DataFrame:
    """The ``limit`` rows whose ``key`` has the smallest hashes (all, if there are fewer).

    Rows are counted first, and only hashes below the share that holds about ``limit`` rows are
    sorted.  So the rows that meet in one task don't grow with the number of partitions.
    """
    share = (limit + 8 * math.sqrt(limit) + 64) / max(rows.count(), 1)
    place = F.xxhash64(key, *map(F.lit, seed))
    low = rows.filter(place <= int(-2 ** 63 + share * 2.0 ** 64)) if share < 0.9 else rows
    return low.orderBy(place, key).limit(limit)
