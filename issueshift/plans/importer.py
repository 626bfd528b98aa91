"""Import job: a flat ticket database -> one project of a normalized bug database.

Users, categories and tags are resolved once for the whole input (find or create),
every new key is allocated from the target's maximum, and each output table is a
projection over those key maps.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import vocab
from ..operators import bugs as bug_ops
from ..operators import identity as ident
from ..operators.dimensions import TargetNotEmpty
from ..operators.keys import assign_keys, key_map, max_id
from ..operators.unknown import refuse_unknown, unknown_import_labels
from ..schemas import BUG_TABLES
from ..session import materialize, temporary_tables
from ..sources.loads import Progress, append_tables, finish_loads
from ..sources.tables import existing_tables, load_ticket_database, read_bug_tables, read_ticket_tables


@dataclass(frozen=True)
class ImportOptions:
    """project: target project name (created when missing).
    append: allow a project that already holds bugs (on by default).
    unknown_labels: ``error`` stops before anything is written if labels have no bug code; ``reject``
        leaves such tickets and changes out and lists them.
    """
    project: str
    append: bool = True
    unknown_labels: str = "error"


def accepted_tickets(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encoded tickets an import keeps: known status, resolution and priority, and a known
    severity unless the ticket is a feature (which forces severity 10)."""
    return bug_ops.encode_enums(tickets, force_feature_severity=True)


def import_audit(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Everything an import leaves out: ``table, ticket, time, field, kind, detail``."""
    return bug_ops.rejected_labels(tickets).unionByName(bug_ops.rejected_changes(changes, tickets))


class ImportResult:
    """Every table an import appends.

    The project, the bug and text key maps, users and categories are resolved when the
    result is built, since the bug rows need them.  Notes, history, tags, accounts
    (with their drawn credentials) and the audit are built on first use, so a job that
    needs only the bug rows allocates no other keys.
    """

    def __init__(self, source: Mapping[str, DataFrame], target: Mapping[str, DataFrame],
                 options: ImportOptions):
        spark: SparkSession = source["ticket"].sparkSession
        self.source, self.target, self.options = source, target, options
        tickets, changes = source["ticket"], source["ticket_change"]
        self.project = ident.resolve_project(spark, target["project"], options.project)
        self.project_id = int(self.project.first()["project_id"])
        existing = target["bug"].filter(F.col("project_id") == self.project_id)
        if not options.append and not existing.isEmpty():
            raise TargetNotEmpty(f"project {options.project!r} already holds bugs")

        self.encoded, self.rejected = accepted_tickets(tickets)
        bug_offset, text_offset = max_id(target["bug"]), max_id(target["bug_text"])
        self.bug_map = key_map(self.encoded, "id", bug_offset)
        self.text_map = self.bug_map.select(
            "old_id", (F.col("new_id") - bug_offset + text_offset).alias("new_id"))
        self.kept_changes = changes.join(self.encoded.select(F.col("id").alias("ticket")),
                                         "ticket", "left_semi")
        names = ident.mentioned_names(tickets, changes)
        self.user_map = ident.resolve_users_by_name(names, target["account"])
        self.categories = ident.resolve_categories(tickets, target["category"], self.project_id)

    @cached_property
    def bug(self) -> DataFrame:
        return bug_ops.shape_bugs(self.encoded, self.bug_map, self.text_map, self.user_map,
                                  self.categories, self.project_id)

    @cached_property
    def bug_text(self) -> DataFrame:
        return bug_ops.split_ticket_text(self.encoded, self.text_map)

    @cached_property
    def _keywords(self) -> DataFrame:
        return ident.explode_keywords(self.encoded)

    @cached_property
    def _tags(self) -> DataFrame:
        return ident.resolve_tags(self._keywords, self.encoded, self.user_map, self.target.get("tag"))

    @cached_property
    def bug_tag(self) -> DataFrame:
        return ident.link_tags(self._keywords, self.encoded, self.bug_map, self._tags, self.user_map)

    @cached_property
    def tag(self) -> DataFrame:
        return self._tags.filter("created").select(
            F.col("tag_id").alias("id"), "user_id", "name", F.lit("").alias("description"),
            "date_created", "date_updated")

    @cached_property
    def _comments(self) -> DataFrame:
        return bug_ops.split_comments(self.kept_changes, self.encoded, self.bug_map, self.user_map,
                                      max_id(self.target["bugnote"]),
                                      max_id(self.target["bugnote_text"]))

    @cached_property
    def _routed(self) -> tuple[DataFrame, DataFrame]:
        return bug_ops.route_changes(self.kept_changes, self.bug_map, self.user_map)

    @cached_property
    def bugnote(self) -> DataFrame:
        return self._comments.select(
            F.col("note_id").alias("id"), "bug_id", "reporter_id",
            F.col("text_id").alias("bugnote_text_id"),
            F.col("date").alias("date_submitted"), F.col("date").alias("last_modified"))

    @cached_property
    def bugnote_text(self) -> DataFrame:
        return self._comments.select(F.col("text_id").alias("id"), "note")

    @cached_property
    def bug_history(self) -> DataFrame:
        """Routed field changes and note-added rows, numbered after the target's history in the
        order of the ticket, time and field of the changes they come from."""
        note_history = self._comments.select(
            "bug_id", F.col("reporter_id").alias("user_id"),
            F.lit("").alias("field_name"), F.col("history_old_value").alias("old_value"),
            F.lit("").alias("new_value"), F.col("history_type").alias("type"),
            F.col("date").alias("date_modified"), "ticket", "time", F.lit("comment").alias("field"))
        source = ["ticket", "time", "field"]
        history = assign_keys(self._routed[0].unionByName(note_history),
                              [*source, "old_value", "new_value", "user_id"],
                              max_id(self.target["bug_history"]), name="id")
        return history.select("id", *[c for c in history.columns if c not in ("id", *source)])

    @cached_property
    def account(self) -> DataFrame:
        """New accounts, each with a drawn password hash and cookie."""
        new_users = self.user_map.filter("created")
        creds = ident.provision_credentials(new_users, self.target["account"])
        return new_users.join(creds, "user_id").select(
            F.col("user_id").alias("id"), F.col("name").alias("username"), "realname", "email",
            F.lit(0).cast("long").alias("last_visit"), "password", "cookie_string")

    @cached_property
    def category(self) -> DataFrame:
        return self.categories.filter("created").select(
            F.col("category_id").alias("id"), F.lit(self.project_id).cast("long").alias("project_id"),
            F.lit(0).cast("long").alias("user_id"), "name")

    @cached_property
    def audit(self) -> DataFrame:
        """Tickets and changes that the import leaves out, each with the reason."""
        return import_audit(self.source["ticket"], self.source["ticket_change"])


def import_tickets(source: Mapping[str, DataFrame], target: Mapping[str, DataFrame],
                   options: ImportOptions) -> ImportResult:
    """Resolve the project, key maps, users and categories; the appended tables are built
    when first used."""
    return ImportResult(source, target, options)


# Parents before children.
WRITE_ORDER = ("account", "category", "tag", "bug_text", "bug", "bugnote_text", "bugnote", "bug_history", "bug_tag")


def run_import(spark: SparkSession, source_location: str, target_location: str, options: ImportOptions,
               fmt: str = "parquet", quarantine: bool = True, progress: Progress | None = None) -> ImportResult | None:
    """Import a stored ticket database and append its rows to a stored bug database.

    If an earlier run of the same import stopped while its rows moved into the tables, this one moves
    the rest and returns None.  Loads of other jobs that stopped there are completed first.

    The target is checked before anything is written, and all new rows are computed before the
    first is appended.  What the import left out is appended to the table ``import_audit`` there,
    and source rows that break the key rules, which it ignores, to ``import_quarantine``; without
    ``quarantine`` the source is taken as it is.
    """
    job = f"import {source_location} {options}"
    if job in finish_loads(spark, target_location, fmt, progress):
        return None
    target = read_bug_tables(spark, target_location, existing_tables(spark, target_location, BUG_TABLES, fmt), fmt)
    with temporary_tables(spark):
        extra = {}
        if quarantine:
            clean, extra["import_quarantine"] = load_ticket_database(spark, source_location, fmt)
            source = {name: materialize(rows) for name, rows in clean.items()}
        else:
            source = read_ticket_tables(spark, source_location, fmt=fmt)
        if options.unknown_labels == "error":
            refuse_unknown(unknown_import_labels(source))
        result = import_tickets(source, target, options)
        project = result.project.filter("created").select(F.col("project_id").alias("id"), "name")
        append_tables({"project": project, **{name: getattr(result, name) for name in WRITE_ORDER},
                       "import_audit": result.audit, **extra}, target_location, fmt, job, progress)
    return result
