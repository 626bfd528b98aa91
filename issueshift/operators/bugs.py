"""Ticket rows -> bug rows: label encoding, text and comment splitting, change routing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import vocab
from ..functions.enums import encode_label, known
from ..functions.text import empty_to, latin1
from ..functions.times import micros_to_seconds
from .identity import user_id_of


def label_encoders(force_feature_severity: bool = False) -> dict[str, Column]:
    """Bug code of each coded ticket column; null where the label has none."""
    encoders = {
        "status": encode_label(vocab.STATUS_CODES, F.col("status")),
        "resolution": F.when(F.col("resolution").isNull() | (F.col("resolution") == ""),
                             F.lit(vocab.RESOLUTION_DEFAULT))
        .otherwise(encode_label(vocab.RESOLUTION_CODES, F.col("resolution"))),
        "severity": encode_label(vocab.SEVERITY_CODES, F.col("severity"), vocab.SEVERITY_DEFAULT),
        "priority": encode_label(vocab.PRIORITY_CODES, F.col("priority")),
    }
    if force_feature_severity:
        encoders["severity"] = derive_feature_severity(F.col("type"), encoders["severity"])
    return encoders


def feature_type(type_col: Column) -> Column:
    """True when the ticket type contains 'feature' (case-sensitive)."""
    return F.coalesce(type_col.contains("feature"), F.lit(False))


def derive_feature_severity(type_col: Column, severity_code: Column) -> Column:
    """Severity 10 for feature tickets, whatever their severity label; else the code."""
    return F.when(feature_type(type_col), F.lit(vocab.SEVERITY_CODES["feature"])) \
        .otherwise(severity_code)


def encode_enums(tickets: DataFrame, force_feature_severity: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replace status, resolution, severity and priority labels with bug codes.

    NULL or '' resolution is 10 and NULL severity 50.  A ticket with a label that does not map
    is rejected (``source_id, detail``).  ``force_feature_severity`` gives feature tickets
    severity 10 without looking up (or rejecting) their severity label.
    """
    enc = label_encoders(force_feature_severity)
    coded = tickets.select("*", *[c.alias(f"_enc_{n}") for n, c in enc.items()])
    flags = [F.when(F.col(f"_enc_{n}").isNull(), F.lit(n)) for n in enc]
    coded = coded.withColumn("_unknown", F.concat_ws(",", *flags))
    ok = coded.filter(F.col("_unknown") == "")
    for n in enc:
        ok = ok.withColumn(n, F.col(f"_enc_{n}").cast("int"))
    rejected = coded.filter(F.col("_unknown") != "").select(
        F.col("id").alias("source_id"), F.col("_unknown").alias("detail"))
    return ok.drop("_unknown", *[f"_enc_{n}" for n in enc]), rejected


def rejected_labels(tickets: DataFrame) -> DataFrame:
    """Why an import rejects tickets: one row per ticket and column whose label has no code.

    ``table, ticket, time, field, kind, detail``; ``detail`` is the label as stored.
    """
    labels = F.array(*[F.when(code.isNull(), F.struct(F.lit(name).alias("field"), F.col(name).alias("detail")))
                       for name, code in label_encoders(force_feature_severity=True).items()])
    found = tickets.select(F.col("id").alias("ticket"), F.inline(F.array_compact(labels)))
    return found.select(F.lit("ticket").alias("table"), "ticket", F.lit(None).cast("long").alias("time"),
                        "field", F.lit("unknown_label").alias("kind"), "detail")


def rejected_changes(changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Comments and routed changes that an import leaves out, in the layout of
    :func:`rejected_labels`.

    The first kind that fits: ``missing_ticket``, ``rejected_ticket``, or ``unknown_label`` when the
    old or new value has no code (``detail`` is that value, the old one if both).
    """
    codes = label_encoders(force_feature_severity=True).values()
    verdicts = tickets.select(F.col("id").alias("ticket"), F.array_contains(
        F.array(*[code.isNull() for code in codes]), True).alias("_rejected")) \
        .groupBy("ticket").agg(F.min("_rejected").alias("_rejected"))
    used = changes.filter((F.col("field") == "comment") | F.col("field").isin(list(vocab.ROUTED_FIELDS)))
    unknown = {side: encoded_value(F.col("field"), F.col(side)).isNull() for side in ("oldvalue", "newvalue")}
    kind = (F.when(F.col("_rejected").isNull(), "missing_ticket").when(F.col("_rejected"), "rejected_ticket")
            .when(unknown["oldvalue"] | unknown["newvalue"], "unknown_label"))
    detail = F.when(F.col("kind") == "unknown_label",
                    F.when(unknown["oldvalue"], F.col("oldvalue")).otherwise(F.col("newvalue")))
    return (used.join(verdicts, "ticket", "left").withColumn("kind", kind).filter("kind is not null")
            .select(F.lit("ticket_change").alias("table"), "ticket", "time", "field", "kind", detail.alias("detail")))


def shape_bugs(tickets: DataFrame, bug_map: DataFrame, text_map: DataFrame, user_map: DataFrame,
               category_map: DataFrame, project_id: int) -> DataFrame:
    """Bug rows of encoded tickets: owner as handler, milestone as target version,
    component as category, times in seconds; cc is dropped."""
    t = tickets.join(bug_map.select(F.col("old_id").alias("id"), F.col("new_id").alias("_bug")), "id")
    t = t.join(text_map.select(F.col("old_id").alias("id"), F.col("new_id").alias("bug_text_id")),
               "id", "left")
    t = user_id_of(t, "reporter", user_map, "reporter_id")
    t = user_id_of(t, "owner", user_map, "handler_id")
    t = t.withColumn("_component", F.coalesce(F.col("component"), F.lit("")))
    t = t.join(category_map.select(F.col("name").alias("_component"), "category_id"), "_component", "left")
    return t.select(
        F.col("_bug").alias("id"), F.lit(project_id).cast("long").alias("project_id"),
        "reporter_id", "handler_id", F.lit(0).cast("long").alias("duplicate_id"),
        F.lit(0).cast("long").alias("profile_id"), F.col("category_id").cast("long"),
        F.col("bug_text_id").cast("long"), "priority", "severity", "status", "resolution",
        "version", F.col("milestone").alias("target_version"), "summary",
        micros_to_seconds(F.col("time")).alias("date_submitted"),
        micros_to_seconds(F.col("changetime")).alias("last_updated"),
        F.col("id").alias("ticket_id"))


def split_ticket_text(tickets: DataFrame, text_map: DataFrame) -> DataFrame:
    """One ``bug_text`` row per ticket: Latin-1 description ('--' when NULL or ''), empty
    steps and additional information; ``ticket_id`` names the source ticket."""
    t = tickets.join(text_map.select(F.col("old_id").alias("id"), F.col("new_id").alias("_text")), "id")
    return t.select(F.col("_text").alias("id"), F.col("id").alias("ticket_id"),
                    empty_to(latin1(F.col("description")), "--").alias("description"),
                    F.lit("").alias("steps_to_reproduce"), F.lit("").alias("additional_information"))


def split_comments(changes: DataFrame, tickets: DataFrame, bug_map: DataFrame, user_map: DataFrame,
                   note_offset: int, text_offset: int) -> DataFrame:
    """Each comment change of the given tickets becomes a note text, a note and a
    note-added history row (even when empty).

    note_id / text_id = offset + rank by (ticket, time, newvalue, author); the rank runs
    over range-partitioned data, not one task.  Output ``note_id, text_id, bug_id,
    reporter_id, date, note, history_type, history_old_value`` and the change's ``ticket``
    and ``time``.
    """
    from .keys import assign_keys
    comments = changes.filter(F.col("field") == "comment") \
        .join(tickets.select(F.col("id").alias("ticket")), "ticket", "left_semi")
    numbered = assign_keys(comments, ["ticket", "time", "newvalue", "author", "oldvalue"], 0,
                           name="_rank")
    numbered = numbered.join(bug_map.select(F.col("old_id").alias("ticket"),
                                            F.col("new_id").alias("bug_id")), "ticket")
    numbered = user_id_of(numbered, "author", user_map, "reporter_id", row=("ticket", "time"))
    note_id = (F.col("_rank") + F.lit(note_offset)).cast("long")
    return numbered.select(
        note_id.alias("note_id"), (F.col("_rank") + F.lit(text_offset)).cast("long").alias("text_id"),
        "bug_id", "reporter_id", micros_to_seconds(F.col("time")).alias("date"),
        F.coalesce(latin1(F.col("newvalue")), F.lit("")).alias("note"),
        F.lit(vocab.HISTORY_NOTE_ADDED).alias("history_type"),
        note_id.cast("string").alias("history_old_value"), "ticket", "time")


def encoded_value(field: Column, value: Column) -> Column:
    """Encoded value of a routed field as text; NULL when a coded value does not map."""
    enc = {
        "resolution": F.when(value.isNull() | (value == ""), F.lit(vocab.RESOLUTION_DEFAULT))
        .otherwise(encode_label(vocab.RESOLUTION_CODES, value)),
        "status": encode_label(vocab.STATUS_CODES, value),
        "priority": encode_label(vocab.PRIORITY_CODES, value),
        "severity": encode_label(vocab.SEVERITY_CODES, value, vocab.SEVERITY_DEFAULT),
    }
    out = F.coalesce(value, F.lit(""))
    for name, code in enc.items():
        out = F.when(field == name, code.cast("string")).otherwise(out)
    return out


def route_changes(changes: DataFrame, bug_map: DataFrame, user_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-0 bug history rows from routed changes of the tickets in ``bug_map``.

    Coded fields are encoded (an unmapped value rejects the row), owner and reporter
    become account ids as text ('0' for NULL or ''), milestone becomes target_version and
    summary, version and fixed_in_version are copied; NULL values become ''.  No-op
    changes are kept.  Returns ``(rows, rejected)``; rows carry the change's ``ticket``,
    ``time`` and ``field`` as well.
    """
    routed = changes.filter(F.col("field").isin(list(vocab.ROUTED_FIELDS)))
    people = F.col("field").isin("owner", "reporter")
    # Only values that name people are looked up, so labels such as 'closed' don't gather on one key.
    for side in ("old", "new"):
        routed = routed.withColumn(f"_{side}_name", F.when(people, F.col(f"{side}value")))
        routed = user_id_of(routed, f"_{side}_name", user_map, f"_{side}_uid", row=("ticket", "time", "field"))
    routed = user_id_of(routed, "author", user_map, "user_id", row=("ticket", "time", "field"))
    old = F.when(people, F.col("_old_uid").cast("string")).otherwise(encoded_value(F.col("field"), F.col("oldvalue")))
    new = F.when(people, F.col("_new_uid").cast("string")).otherwise(encoded_value(F.col("field"), F.col("newvalue")))
    routed = routed.withColumn("_old", old).withColumn("_new", new)
    bad = F.col("_old").isNull() | F.col("_new").isNull()
    rejected = routed.filter(bad).select(F.col("ticket").alias("source_id"),
                                         F.col("time").alias("time"), F.col("field").alias("detail"))
    ok = routed.filter(~bad).join(bug_map.select(F.col("old_id").alias("ticket"),
                                                 F.col("new_id").alias("bug_id")), "ticket")
    return ok.select(
        "bug_id", "user_id",
        F.try_element_at(_field_map(), F.col("field")).alias("field_name"),
        F.col("_old").alias("old_value"), F.col("_new").alias("new_value"),
        F.lit(vocab.HISTORY_FIELD_CHANGE).alias("type"),
        micros_to_seconds(F.col("time")).alias("date_modified"), "ticket", "time", "field"), rejected


def _field_map() -> Column:
    from ..functions.enums import literal_map
    return literal_map(vocab.ROUTED_FIELDS)


def fill_defaults(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Import defaults, tagged by table: descriptions ('--' for NULL or '') and change
    values (NULL becomes '')."""
    t = tickets.select(F.lit("ticket").alias("table"), F.col("id").alias("ticket"),
                       F.lit(None).cast("long").alias("time"), F.lit(None).cast("string").alias("field"),
                       empty_to(F.col("description"), "--").alias("value"),
                       F.lit(None).cast("string").alias("oldvalue"),
                       F.lit(None).cast("string").alias("newvalue"))
    c = changes.select(F.lit("ticket_change").alias("table"), "ticket", "time", "field",
                       F.lit(None).cast("string").alias("value"),
                       F.coalesce(F.col("oldvalue"), F.lit("")).alias("oldvalue"),
                       F.coalesce(F.col("newvalue"), F.lit("")).alias("newvalue"))
    return t.unionByName(c)
