"""Attachment export: uploader lookup, storage paths and target attachment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import vocab
from ..functions.paths import attachment_path
from ..functions.times import seconds_to_micros
from .tickets import resolve_logins


def attachment_authors(files: DataFrame, history: DataFrame, users: DataFrame) -> DataFrame:
    """``file_id, author``: the user of the lowest-id upload event (type 9) on the file's
    bug whose old value equals the file name; '' without one.

    Upload events are first reduced to one per (bug, filename), so a re-uploaded name
    cannot multiply file rows.
    """
    uploads = (history.filter(F.col("type") == vocab.HISTORY_FILE_ADDED)
               .groupBy(F.col("bug_id").alias("_up_bug"), F.col("old_value").alias("_up_name"))
               .agg(F.min_by("user_id", "id").alias("_up_user")))
    joined = files.join(uploads, (F.col("bug_id") == F.col("_up_bug"))
                        & (F.col("filename") == F.col("_up_name")), "left")
    joined = resolve_logins(joined, users, {"author": "_up_user"})
    return joined.drop("_up_bug", "_up_name", "_up_user")


def first_file_per_name(files: DataFrame, ticket_col: str = "ticket_id") -> tuple[DataFrame, DataFrame]:
    """Keep the lowest file id per (ticket, filename); return ``(kept, duplicates)``.

    Only ids travel through the shuffle; file rows (and their content) are filtered by a
    join on the winning ids.
    """
    winners = files.groupBy(ticket_col, "filename").agg(F.min("id").alias("_win"))
    kept = files.join(winners.select(F.col("_win").alias("id")), "id", "left_semi")
    dupes = files.join(winners.select(F.col("_win").alias("id")), "id", "left_anti")
    return kept, dupes


def stored_file_paths(files: DataFrame, ticket_map: DataFrame) -> DataFrame:
    """``file_id, ticket_id, path`` of every stored file of an exported bug, repeated names included."""
    tm = ticket_map.select(F.col("old_id").alias("bug_id"), F.col("new_id").alias("ticket_id"))
    return (files.filter(F.col("content").isNotNull()).select("id", "bug_id", "filename").join(tm, "bug_id")
            .select(F.col("id").alias("file_id"), "ticket_id",
                    attachment_path(F.col("ticket_id"), F.col("filename")).alias("path")))


def attachment_rows(files: DataFrame, ticket_map: DataFrame, history: DataFrame,
                    users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Target attachment rows (with ``path`` and ``content``) for stored blobs of exported bugs.

    Returns ``(rows, duplicates)``; rows carry ``file_id, type, id, filename, size, time,
    description, author, ipnr, path, content``.
    """
    tm = ticket_map.select(F.col("old_id").alias("bug_id"), F.col("new_id").alias("ticket_id"))
    stored = files.filter(F.col("content").isNotNull()).join(tm, "bug_id", "inner")
    kept, dupes = first_file_per_name(stored)
    with_author = attachment_authors(kept, history, users)
    rows = with_author.select(
        F.col("id").alias("file_id"), F.lit("ticket").alias("type"), F.col("ticket_id").alias("id"),
        "filename", F.col("filesize").alias("size"),
        seconds_to_micros(F.col("date_added")).alias("time"), "description", "author",
        F.lit(vocab.ATTACHMENT_IPNR).alias("ipnr"),
        attachment_path(F.col("ticket_id"), F.col("filename")).alias("path"), "content")
    return rows, dupes
