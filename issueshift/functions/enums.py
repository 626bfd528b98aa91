"""Vocabulary lookups as literal map expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_map(mapping: Mapping) -> Column:
    """A ``MapType`` literal built from a Python dict (keys sorted for a stable plan)."""
    items = []
    for key in sorted(mapping):
        items += [F.lit(key), F.lit(mapping[key])]
    return F.create_map(*items)


def lookup(mapping: Mapping, col: Column) -> Column:
    """``mapping[col]``; NULL when ``col`` is NULL or not a key."""
    return F.when(col.isNotNull(), F.try_element_at(literal_map(mapping), col))


def known(mapping: Mapping, col: Column) -> Column:
    """True when ``col`` is a key of ``mapping`` (never NULL)."""
    return F.coalesce(F.array_contains(F.lit(sorted(mapping)), col), F.lit(False)) \
        if mapping else F.lit(False)


def encode_label(mapping: Mapping, col: Column, null_default: int | None = None) -> Column:
    """Label -> code.  A NULL label takes ``null_default``; an unknown label gives NULL."""
    looked_up = lookup(mapping, col)
    if null_default is None:
        return looked_up
    return F.when(col.isNull(), F.lit(null_default)).otherwise(looked_up)


def integer_text(col: Column) -> Column:
    """Text that is an optional sign and decimal digits, read as a 64-bit integer; else NULL."""
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("long"))


def integer_code(col: Column) -> Column:
    """Like :func:`integer_text`, narrowed to a 32-bit code (NULL when out of range)."""
    return integer_text(col).try_cast("int")
