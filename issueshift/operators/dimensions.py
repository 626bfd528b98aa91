"""Target dimension tables and small per-database facts: versions, components,
milestones, ranked enums, the empty-target guard and user sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import vocab
from ..functions.times import seconds_to_micros
from .tickets import resolve_logins


class TargetNotEmpty(RuntimeError):
    """The target already holds issues and the job was not asked to append."""


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per distinct, non-NULL version text: ``name``."""
    return versions.select(F.col("version").alias("name")).filter(F.col("name").isNotNull()).distinct()


def components_by_name(categories: DataFrame, users: DataFrame) -> DataFrame:
    """One component per exact category name, owned by the login of the lowest-id category's user."""
    firsts = categories.groupBy("name").agg(F.min_by("user_id", "id").alias("_owner_id"))
    return resolve_logins(firsts, users, {"owner": "_owner_id"}).select("name", "owner")


def milestones_by_version(versions: DataFrame) -> DataFrame:
    """One milestone per exact version name from its lowest-id row: ``name, due, completed``.

    due = date_order in microseconds; completed = due when released or obsolete, else NULL.
    """
    firsts = versions.filter(F.col("version").isNotNull()).groupBy("version").agg(
        F.min_by(F.struct("date_order", "released", "obsolete"), "id").alias("_v"))
    due = seconds_to_micros(F.col("_v.date_order"))
    done = (F.coalesce(F.col("_v.released"), F.lit(0)) != 0) | \
        (F.coalesce(F.col("_v.obsolete"), F.lit(0)) != 0)
    return firsts.select(F.col("version").alias("name"), due.alias("due"),
                         F.when(done, due).alias("completed"))


def ranked_enums(spark: SparkSession) -> DataFrame:
    """``enum(type, name, value)`` rows for severities and priorities, ranked '1' for the
    highest code."""
    rows = []
    for kind, labels in (("severity", vocab.SEVERITY_LABELS), ("priority", vocab.PRIORITY_LABELS)):
        for rank, code in enumerate(sorted(labels, reverse=True), start=1):
            rows.append((kind, labels[code], str(rank)))
    return spark.createDataFrame(rows, "type string, name string, value string")


def guard_empty_target(tickets: DataFrame, append: bool) -> DataFrame:
    """One row ``(issues, allowed)``: allowed when the target is empty or the job appends."""
    return tickets.agg(F.count(F.lit(1)).alias("issues")).select(
        F.col("issues").cast("long"), ((F.col("issues") == 0) | F.lit(append)).alias("allowed"))


def assert_loadable(tickets: DataFrame, append: bool) -> int:
    """Stop before any write when the target holds issues and the job does not append."""
    row = guard_empty_target(tickets, append).first()
    if not row["allowed"]:
        raise TargetNotEmpty(f"target holds {row['issues']} issues; rerun with append")
    return row["issues"]


def referenced_user_ids(*columns: tuple[DataFrame, str]) -> DataFrame:
    """Distinct non-zero user ids named by the given (table, column) pairs: ``user_id``."""
    parts = [df.select(F.col(c).cast("long").alias("user_id")) for df, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("user_id").isNotNull() & (F.col("user_id") != 0)).distinct()


def provision_sessions(users: DataFrame, referenced: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """An authenticated session for each referenced user with a username and no session yet.

    Output ``sid, authenticated, last_visit`` plus the user's ``realname`` and ``email``
    (used for the session attributes).
    """
    new = (users.join(referenced.withColumnRenamed("user_id", "id"), "id", "left_semi")
           .filter(F.col("username").isNotNull() & (F.col("username") != "")))
    if sessions is not None:
        new = new.join(sessions.select(F.col("sid").alias("username")), "username", "left_anti")
    return new.select(F.col("username").alias("sid"), F.lit(1).alias("authenticated"),
                      F.col("last_visit").cast("long").alias("last_visit"), "realname", "email")


def unpivot_user_attributes(new_sessions: DataFrame) -> DataFrame:
    """Two ``session_attribute`` rows per new session: ``name`` (real name) and ``email``."""
    wide = new_sessions.select("sid", "authenticated",
                               F.coalesce(F.col("realname"), F.lit("")).alias("name"),
                               F.coalesce(F.col("email"), F.lit("")).alias("email"))
    long = wide.unpivot(["sid", "authenticated"], ["name", "email"], "attr", "value")
    return long.select("sid", "authenticated", F.col("attr").alias("name"), "value")
