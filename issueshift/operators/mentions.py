"""Mentions of other issues, such as ``#123``, inside texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A number sign and ASCII digits that stand by themselves.  ``&#12;`` is a character code.
MENTION = r"(?<![\p{L}\p{Nd}_&])#([0-9]+)(?![\p{L}\p{Nd}_])"


def _digits(text: str) -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(MENTION), F.lit(1))


def _mentioned(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, old_id)``: every number that a text mentions, once."""
    return (texts.select(key, F.explode(_digits(text)).alias("_digits"))
            .select(key, F.col("_digits").try_cast("bigint").alias("old_id")).filter("old_id is not null").distinct())


def rewrite_mentions(texts: DataFrame, key: str, text: str, ids: DataFrame) -> DataFrame:
    """Let mentions follow their issues to new numbers by the key map ``ids`` (``old_id, new_id``).

    Adds ``rewritten``, the mentions that were found in ``ids``; all else in ``text`` stays as it is.
    Each mention is translated once, whatever other issues have its new number.  Rows with equal
    ``key`` hold the same text.
    """
    found = (_mentioned(texts, key, text).join(ids.select("old_id", "new_id"), "old_id")
             .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("old_id", "new_id"))).alias("_new")))
    new = lambda digits: F.try_element_at("_new", digits.try_cast("bigint"))
    between = F.split(F.col(text), MENTION, -1)
    rest = F.transform(_digits(text), lambda digits, i: F.concat(
        F.lit("#"), F.coalesce(new(digits).cast("string"), digits), F.get(between, i + 1)))
    changed = F.concat(F.get(between, F.lit(0)), F.array_join(rest, ""))
    count = F.size(F.filter(_digits(text), lambda digits: new(digits).isNotNull())).cast("long")
    known = F.col("_new").isNotNull()
    return (texts.join(found, key, "left")
            .withColumns({"rewritten": F.when(known, count).otherwise(F.lit(0).cast("long")),
                          text: F.when(known, changed).otherwise(F.col(text))})
            .select(*texts.columns, "rewritten"))


def lost_mentions(texts: DataFrame, key: str, text: str, issues: DataFrame, ids: DataFrame) -> DataFrame:
    """``(key, detail)``: texts that mention ``issues`` without a new number, and which ones."""
    return (_mentioned(texts, key, text).join(issues.select(F.col("id").alias("old_id")), "old_id", "left_semi")
            .join(ids, "old_id", "left_anti").groupBy(key)
            .agg(F.concat_ws(", ", F.transform(F.sort_array(F.collect_set("old_id")), lambda i: F.concat(F.lit("#"), i))).alias("detail")))
