"""Bug rows -> base ticket rows: project filter, category and text joins, vocabulary
decoding and the ticket-specific derivations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab
from ..functions.enums import known, lookup
from ..functions.joins import spread_key
from ..functions.text import compose_description, preformat
from ..functions.times import seconds_to_micros


def filter_projects(df: DataFrame, projects: DataFrame, names: Sequence[str],
                    col: str = "project_id") -> DataFrame:
    """Rows whose ``col`` is the id of a project named exactly one of ``names``.

    An empty list keeps every row; unknown project ids are dropped otherwise.
    """
    if not names:
        return df
    chosen = projects.filter(F.col("name").isin(list(names))).select(F.col("id").alias("_fp_id"))
    return df.join(chosen, F.col(col) == F.col("_fp_id"), "left_semi")


def unknown_codes(maps: Mapping[str, Mapping]) -> Column:
    """Comma-separated names of the columns whose code is NULL or not in its map ('' if none)."""
    flags = [F.when(~known(m, F.col(c)), F.lit(c)) for c, m in maps.items()]
    return F.concat_ws(",", *flags)


def decode_enums(bugs: DataFrame, maps: Mapping[str, Mapping] = vocab.DECODE_MAPS,
                 keep_codes: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replace status, resolution, severity and priority codes with ticket labels.

    Returns the decoded rows and the rejected ones: a bug with any NULL or unknown code
    gets no row and is listed as ``(source_id, detail)`` naming the offending columns.
    ``keep_codes`` also keeps the raw codes as ``<col>_code``.
    """
    flagged = bugs.withColumn("_unknown", unknown_codes(maps))
    ok = flagged.filter(F.col("_unknown") == "")
    for col, mapping in maps.items():
        if keep_codes:
            ok = ok.withColumn(f"{col}_code", F.col(col))
        ok = ok.withColumn(col, lookup(mapping, F.col(col)))
    rejected = flagged.filter(F.col("_unknown") != "").select(
        F.col("id").alias("source_id"), F.col("_unknown").alias("detail"))
    return ok.drop("_unknown"), rejected


def join_bug_category(bugs: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bugs with the name of their category as ``component``, and the bugs without one.

    Category 0, NULL and unknown ids match nothing, so those bugs are dropped (and returned
    separately for the audit).
    """
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("component"))
    joined = bugs.join(cats, F.col("category_id") == F.col("_cat_id"), "inner").drop("_cat_id")
    dropped = bugs.join(cats, F.col("category_id") == F.col("_cat_id"), "left_anti")
    return joined, dropped


def join_bug_text(bugs: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach description, steps and additional information by ``bug_text_id``.

    A missing text row gives '' in all three; NULLs inside an existing row stay NULL.
    """
    t = texts.select(F.col("id").alias("_text_id"), F.lit(True).alias("_has_text"),
                     "description", "steps_to_reproduce", "additional_information")
    out = bugs.join(t, F.col("bug_text_id") == F.col("_text_id"), "left")
    for c in ("description", "steps_to_reproduce", "additional_information"):
        out = out.withColumn(c, F.when(F.col("_has_text").isNull(), F.lit("")).otherwise(F.col(c)))
    return out.drop("_text_id", "_has_text")


def resolve_logins(df: DataFrame, users: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``out = username of id_col`` for each ``out -> id_col``; NULL, 0 and unknown give ''.
    Names that the rows carry already are not looked up again.

    Rows without an id join on a key spread by the row's own ``id`` (see :func:`spread_key`), so
    the many rows naming nobody do not all land in one task.
    """
    for out, id_col in columns.items():
        if out in df.columns:
            continue
        u = users.select(F.col("id").alias(f"_u_{out}"), F.col("username").alias(f"_n_{out}"))
        valid = F.col(id_col).isNotNull() & (F.col(id_col) != 0)
        row = "id" if "id" in df.columns else df.columns[0]
        df = df.withColumn(f"_k_{out}", spread_key(F.col(id_col), valid, [F.col(row)]))
        df = (df.join(u, (F.col(f"_k_{out}") == F.col(f"_u_{out}")) & valid, "left")
              .withColumn(out, F.coalesce(F.col(f"_n_{out}"), F.lit("")))
              .drop(f"_k_{out}", f"_u_{out}", f"_n_{out}"))
    return df


def derive_ticket_type(component: Column, severity_label: Column) -> Column:
    """'enhancement' for the exact component 'Features' or the 'feature' severity, else 'defect'."""
    return F.when((F.coalesce(component == "Features", F.lit(False)))
                  | F.coalesce(severity_label == "feature", F.lit(False)),
                  F.lit("enhancement")).otherwise(F.lit("defect"))


def derive_reopened_status(status_label: Column, resolution_code: Column) -> Column:
    """'reopened' when the raw resolution code is 30, whatever the status; else the label."""
    return F.when(F.coalesce(resolution_code == vocab.REOPENED_RESOLUTION, F.lit(False)),
                  F.lit("reopened")).otherwise(status_label)


def derive_version_milestone(version: Column, target_version: Column,
                             ignore_version: bool = False) -> tuple[Column, Column]:
    """(version, milestone): milestone is target_version unless NULL or '', else version.

    ``ignore_version`` blanks the version column only; the milestone fallback still uses it.
    """
    milestone = F.when(target_version.isNull() | (target_version == ""), version) \
        .otherwise(target_version)
    return (F.lit("") if ignore_version else version), milestone


TICKET_COLUMNS = ("id", "type", "time", "changetime", "component", "severity", "priority", "owner",
                  "reporter", "cc", "version", "milestone", "status", "resolution", "summary",
                  "description", "keywords")


def shape_tickets(bugs: DataFrame, texts: DataFrame, users: DataFrame, ticket_map: DataFrame,
                  ignore_version: bool = False, preformat_descriptions: bool = False) -> DataFrame:
    """Assemble the 17-column base ticket of every exported bug (before change replay).

    ``bugs`` are decoded (``decode_enums(keep_codes=True)``) and carry ``component``;
    ``ticket_map`` is ``(old_id, new_id)`` from bug id to ticket id.
    """
    tm = ticket_map.select(F.col("old_id").alias("_tm_old"), F.col("new_id").alias("_ticket_id"))
    b = bugs.join(tm, F.col("id") == F.col("_tm_old"), "inner")
    b = resolve_logins(b, users, {"owner": "handler_id", "reporter": "reporter_id"})
    b = join_bug_text(b, texts)  # last, so that long texts cross one shuffle only
    version, milestone = derive_version_milestone(F.col("version"), F.col("target_version"),
                                                  ignore_version)
    description = compose_description(F.col("description"), F.col("steps_to_reproduce"),
                                      F.col("additional_information"))
    if preformat_descriptions:
        description = preformat(description)
    return b.select(
        F.col("_ticket_id").alias("id"),
        derive_ticket_type(F.col("component"), F.col("severity")).alias("type"),
        seconds_to_micros(F.col("date_submitted")).alias("time"),
        seconds_to_micros(F.col("last_updated")).alias("changetime"),
        F.col("component"), F.col("severity"), F.col("priority"), F.col("owner"),
        F.col("reporter"), F.lit("").alias("cc"), version.alias("version"),
        milestone.alias("milestone"),
        derive_reopened_status(F.col("status"), F.col("resolution_code")).alias("status"),
        F.col("resolution"), F.col("summary"), description.alias("description"),
        F.lit("").alias("keywords"),
        F.col("id").alias("bug_id"))
