"""Declared schemas of the bug-schema and ticket-schema tables.

Bug-schema times are epoch seconds and integer key 0 means "none".  Ticket-schema
times are epoch microseconds and people are identified by username.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType)

L, I, S, B = LongType(), IntegerType(), StringType(), BinaryType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


BUG_TABLES: dict[str, StructType] = {
    "project": _schema(("id", L), ("name", S)),
    "category": _schema(("id", L), ("project_id", L), ("user_id", L), ("name", S)),
    "project_version": _schema(("id", L), ("project_id", L), ("version", S), ("date_order", L),
                               ("released", I), ("obsolete", I)),
    "account": _schema(("id", L), ("username", S), ("realname", S), ("email", S),
                       ("last_visit", L), ("password", S), ("cookie_string", S)),
    "bug": _schema(("id", L), ("project_id", L), ("reporter_id", L), ("handler_id", L),
                   ("duplicate_id", L), ("profile_id", L), ("category_id", L), ("bug_text_id", L),
                   ("priority", I), ("severity", I), ("status", I), ("resolution", I),
                   ("version", S), ("target_version", S), ("summary", S),
                   ("date_submitted", L), ("last_updated", L)),
    "bug_text": _schema(("id", L), ("description", S), ("steps_to_reproduce", S),
                        ("additional_information", S)),
    "bugnote": _schema(("id", L), ("bug_id", L), ("reporter_id", L), ("bugnote_text_id", L),
                       ("date_submitted", L), ("last_modified", L)),
    "bugnote_text": _schema(("id", L), ("note", S)),
    "bug_history": _schema(("id", L), ("bug_id", L), ("user_id", L), ("field_name", S),
                           ("old_value", S), ("new_value", S), ("type", I), ("date_modified", L)),
    "bug_file": _schema(("id", L), ("bug_id", L), ("user_id", L), ("title", S), ("description", S),
                        ("filename", S), ("filesize", L), ("file_type", S), ("date_added", L),
                        ("content", B)),
    "bug_monitor": _schema(("user_id", L), ("bug_id", L)),
    "bug_relationship": _schema(("id", L), ("source_bug_id", L), ("destination_bug_id", L)),
    "bug_revision": _schema(("id", L), ("bug_id", L), ("bugnote_id", L)),
    "user_profile": _schema(("id", L), ("user_id", L)),
    "custom_field": _schema(("id", L), ("name", S), ("type", I), ("possible_values", S),
                            ("default_value", S), ("valid_regexp", S)),
    "custom_field_project": _schema(("field_id", L), ("project_id", L), ("sequence", I)),
    "custom_field_string": _schema(("field_id", L), ("bug_id", L), ("value", S)),
    "tag": _schema(("id", L), ("user_id", L), ("name", S), ("description", S),
                   ("date_created", L), ("date_updated", L)),
    "bug_tag": _schema(("bug_id", L), ("tag_id", L), ("user_id", L), ("date_attached", L)),
}

TICKET_TABLES: dict[str, StructType] = {
    "ticket": _schema(("id", L), ("type", S), ("time", L), ("changetime", L), ("component", S),
                      ("severity", S), ("priority", S), ("owner", S), ("reporter", S), ("cc", S),
                      ("version", S), ("milestone", S), ("status", S), ("resolution", S),
                      ("summary", S), ("description", S), ("keywords", S)),
    "ticket_change": _schema(("ticket", L), ("time", L), ("author", S), ("field", S),
                             ("oldvalue", S), ("newvalue", S)),
    "attachment": _schema(("type", S), ("id", L), ("filename", S), ("size", L), ("time", L),
                          ("description", S), ("author", S), ("ipnr", S)),
    "enum": _schema(("type", S), ("name", S), ("value", S)),
    "component": _schema(("name", S), ("owner", S)),
    "version": _schema(("name", S),),
    "milestone": _schema(("name", S), ("due", L), ("completed", L)),
    "session": _schema(("sid", S), ("authenticated", I), ("last_visit", L)),
    "session_attribute": _schema(("sid", S), ("authenticated", I), ("name", S), ("value", S)),
}

# Key columns of each table: the columns that identify one row.
BUG_KEYS: dict[str, tuple[str, ...]] = {
    "project": ("id",), "category": ("id",), "project_version": ("id",), "account": ("id",),
    "bug": ("id",), "bug_text": ("id",), "bugnote": ("id",), "bugnote_text": ("id",),
    "bug_history": ("id",), "bug_file": ("id",),
}

TICKET_KEYS: dict[str, tuple[str, ...]] = {
    "ticket": ("id",), "ticket_change": ("ticket", "time", "field"),
}

# Tables a bug database load reads, in parent-before-child order.
BUG_LOAD_ORDER = ("project", "category", "project_version", "account", "bug", "bug_text",
                  "bugnote", "bugnote_text", "bug_history", "bug_file")

# Issue tables emptied by an opt-in clean before a load.
BUG_ISSUE_TABLES = ("bug", "bug_text", "bugnote", "bugnote_text", "bug_history", "bug_file",
                    "bug_monitor", "bug_relationship", "bug_revision", "bug_tag",
                    "custom_field_string")
TICKET_ISSUE_TABLES = ("ticket", "ticket_change", "ticket_custom", "attachment")
