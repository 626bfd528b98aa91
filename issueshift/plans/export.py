"""Export job: a normalized bug database -> a flat ticket database.

    bugs    -> filter projects -> join category -> decode -> assign ticket ids -> base tickets
    notes   -> join text -> link changesets ------------------------------------+
    history -> changeset comments ----------------------------------------------+
    history -> status keyword changes ------------------------------------------+-> union -> de-collide
    history -> drop ignored -> decode -> drop no-ops -> rename -----------------+
    base tickets + change log -> replay -> ticket
    files   -> authors -> paths -> write blobs -> attachment

Every child branch is restricted to exported bugs (a semi join on the ticket key map),
so filtered, uncategorized and rejected bugs drop out everywhere and are listed once
in the audit.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.enums import integer_text
from ..functions.text import preformat
from ..functions.times import seconds_to_micros
from ..operators import audit as audit_ops
from ..operators import dimensions as dims
from ..operators import history as hist
from ..operators.attachments import attachment_rows
from ..operators.keys import key_map, max_id
from ..operators.mentions import lost_mentions, rewrite_mentions
from ..operators.tickets import decode_enums, filter_projects, join_bug_category, shape_tickets
from ..operators.unknown import refuse_unknown, unknown_export_codes
from ..schemas import TICKET_ISSUE_TABLES, TICKET_TABLES
from ..session import materialize, temporary_tables
from ..sources.loads import Progress, append_tables, finish_loads
from ..sources.sinks import sink_attachment_files, write_tables
from ..sources.tables import existing_tables, load_bug_database, read_ticket_tables, table_path


@dataclass(frozen=True)
class ExportOptions:
    """Options of an export run.

    products: project names to export (empty exports all).
    append: load into a target that already holds tickets (new ids follow its maximum).
    ignore_version: leave the ticket version empty (the milestone fallback still uses it).
    preformat: wrap descriptions and note comments in preformatted wiki blocks.
    link_changesets: append changeset links to notes written within 2 s of the event.
    drop_linked: leave out changeset comments that a note of the same second links already (on by default).
    adjust_times: move changes of one ticket and field that share a second; otherwise keep the
        first and reject the others.
    rewrite_mentions: let mentions such as #123 in descriptions and comments follow their bugs to the new
        ticket numbers; mentions of bugs that aren't exported stay and are listed in the audit.
    unknown_codes: ``error`` stops before anything is written if codes have no ticket label; ``reject``
        leaves such bugs and changes out and lists them in the audit.
    """
    products: tuple[str, ...] = ()
    append: bool = False
    ignore_version: bool = False
    preformat: bool = False
    link_changesets: bool = True
    drop_linked: bool = True
    adjust_times: bool = True
    rewrite_mentions: bool = False
    unknown_codes: str = "error"


def exported_bugs(source: Mapping[str, DataFrame], products=()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decoded bugs that export, plus the bugs without category and the rejected ones."""
    bugs = filter_projects(source["bug"], source["project"], products) \
        if products else source["bug"]
    joined, no_category = join_bug_category(bugs, source["category"])
    decoded, rejected = decode_enums(joined, keep_codes=True)
    return decoded, no_category, rejected


def ticket_key_map(decoded: DataFrame, target_tickets: DataFrame | None, append: bool) -> DataFrame:
    """Bug id -> ticket id after the target's current maximum (refusing a non-empty target
    unless appending)."""
    offset = 0
    if target_tickets is not None:
        dims.assert_loadable(target_tickets, append)
        offset = max_id(target_tickets)
    return key_map(decoded, "id", offset)


def exported_children(source: Mapping[str, DataFrame], ticket_map: DataFrame) -> dict[str, DataFrame]:
    """``bugnote`` and ``bug_history`` of exported bugs, with their authors' logins and the links of
    changeset events.  Their ``bug_id`` is the number of the ticket.  They are stored, since every part of the change log reads them."""
    tickets = ticket_map.select(F.col("old_id").alias("bug_id"), F.col("new_id").alias("_ticket"))

    def numbered(name: str, user: str) -> DataFrame:
        rows = source[name].join(tickets, "bug_id").withColumn("bug_id", F.col("_ticket")).drop("_ticket")
        return hist.resolve_logins(rows, source["account"], {"author": user})

    return {"bugnote": materialize(numbered("bugnote", "reporter_id")),
            "bug_history": materialize(hist.with_links(numbered("bug_history", "user_id")))}


def change_log(source: Mapping[str, DataFrame], exported_ids: DataFrame,
               options: ExportOptions = ExportOptions()) -> tuple[DataFrame, DataFrame]:
    """The union of the four kinds of change row of exported bugs, unique per (bug, field,
    ``new_time``).  ``source`` has the notes and the history of :func:`exported_children`, so ``bug_id`` is
    the number of the ticket.  Returns ``(log, audit rows)``."""
    users, history, notes = source["account"], source["bug_history"], source["bugnote"]
    if options.link_changesets:
        linked = hist.link_changesets(notes, source["bugnote_text"], history)
        comments = linked.select("note_id", "bug_id", F.col("date_submitted").alias("time"),
                                 "author", F.lit("comment").alias("field"),
                                 F.lit("").alias("oldvalue"), F.col("text").alias("newvalue"))
    else:
        comments = hist.notes_to_comments(notes, source["bugnote_text"], users)
    lost = None
    if options.rewrite_mentions:
        lost = lost_mentions(comments, "note_id", "newvalue", source["bug"], exported_ids)
        comments = rewrite_mentions(comments, "note_id", "newvalue", exported_ids).drop("rewritten")
    if options.preformat:
        comments = comments.withColumn("newvalue", preformat(F.col("newvalue")))
    changesets = hist.changeset_comments(history, users)
    repeated = None
    if options.link_changesets and options.drop_linked:
        changesets = materialize(hist.linking_notes(changesets, linked))
        repeated = changesets.filter(F.col("note_id").isNotNull())
        changesets = changesets.filter(F.col("note_id").isNull()).drop("note_id")
    keywords = hist.status_keyword_changes(history, users)
    changes, rejected = hist.field_changes(history, users)
    log = hist.union_change_log(comments, changesets, keywords, changes)
    findings = audit_ops.audit_rows(rejected, "bug_history", "unknown_code", detail=F.col("detail"))
    if repeated is not None:
        findings = findings.unionByName(audit_ops.audit_rows(repeated, "bug_history", "linked_changeset", "id"))
    if lost is not None:
        findings = findings.unionByName(audit_ops.audit_rows(lost, "bugnote", "lost_mention", "note_id", F.col("detail")))
    order = ("rank", "source_id", "sub_order")
    if options.adjust_times:
        log = hist.decollide_timestamps(log, ["bug_id", "field"], "time", order)
        return log, findings.unionByName(_time_findings(log.filter(F.col("new_time") != F.col("time")), "time_shift"))
    log = hist.reject_collisions(log, ["bug_id", "field"], "time", order)
    findings = findings.unionByName(_time_findings(log.filter(~F.col("kept")), "time_collision"))
    return log.filter("kept").drop("kept").withColumn("new_time", F.col("time")), findings


def _time_findings(log: DataFrame, kind: str) -> DataFrame:
    """Audit rows for changes of the log, with their original second."""
    table = F.when(F.col("rank") == 0, F.lit("bugnote")).otherwise(F.lit("bug_history"))
    return log.select(table.alias("table"), F.col("source_id").cast("long").alias("source_id"),
                      F.lit(kind).alias("kind"), F.col("time").cast("string").alias("detail"))


class ExportResult:
    """Every output table of an export.

    The ticket key map is materialized when the result is built, since every table
    depends on it.  The other tables are built on first use: the change log (and the
    tickets and audit that replay or list it) materializes its ordered scans only when a
    consumer asks for it, so a job that needs only attachments, dimensions or sessions
    never computes it.
    """

    def __init__(self, source: Mapping[str, DataFrame], target: Mapping[str, DataFrame] | None,
                 options: ExportOptions):
        self.source, self.target, self.options = source, dict(target or {}), options
        self.decoded, self.no_category, self.rejected_bugs = exported_bugs(source, options.products)
        self.ticket_map = ticket_key_map(self.decoded, self.target.get("ticket"), options.append)
        self.base_tickets = shape_tickets(self.decoded, source["bug_text"], source["account"],
                                          self.ticket_map, options.ignore_version, options.preformat)
        self.lost_mentions: DataFrame | None = None
        if options.rewrite_mentions:
            self.lost_mentions = lost_mentions(self.base_tickets, "bug_id", "description", source["bug"], self.ticket_map)
            self.base_tickets = rewrite_mentions(self.base_tickets, "bug_id", "description", self.ticket_map).drop("rewritten")
        self.extra: dict = {}

    @cached_property
    def _children(self) -> dict[str, DataFrame]:
        return exported_children(self.source, self.ticket_map)

    @cached_property
    def _log_and_findings(self) -> tuple[DataFrame, DataFrame]:
        log, findings = change_log({**self.source, **self._children}, self.ticket_map, self.options)
        return log.withColumnRenamed("bug_id", "ticket"), findings

    @property
    def log(self) -> DataFrame:
        """Change log before rescaling, with ``ticket``, ``new_time``, ``rank``, ``source_id``."""
        return self._log_and_findings[0]

    @cached_property
    def ticket_change(self) -> DataFrame:
        return self.log.select("ticket", seconds_to_micros(F.col("new_time")).alias("time"),
                               "author", "field", "oldvalue", "newvalue")

    @cached_property
    def ticket(self) -> DataFrame:
        replay_log = self.log.select("ticket", "field", "newvalue", F.col("new_time").alias("time"),
                                     "rank", "source_id")
        return hist.replay_changes(self.base_tickets.drop("bug_id"), replay_log)

    @cached_property
    def _attachments_and_duplicates(self) -> tuple[DataFrame, DataFrame]:
        return attachment_rows(self.source["bug_file"], self.ticket_map, self.source["bug_history"],
                               self.source["account"])

    @property
    def attachments(self) -> DataFrame:
        """Attachment rows plus ``file_id``, ``path`` and ``content``."""
        return self._attachments_and_duplicates[0]

    @cached_property
    def _dimension_sources(self) -> tuple[DataFrame, DataFrame]:
        cats, versions = self.source["category"], self.source["project_version"]
        if self.options.products:
            cats = filter_projects(cats, self.source["project"], self.options.products)
            versions = filter_projects(versions, self.source["project"], self.options.products)
        return cats, versions

    @cached_property
    def component(self) -> DataFrame:
        return dims.components_by_name(self._dimension_sources[0], self.source["account"])

    @cached_property
    def version(self) -> DataFrame:
        return dims.distinct_versions(self._dimension_sources[1])

    @cached_property
    def milestone(self) -> DataFrame:
        return dims.milestones_by_version(self._dimension_sources[1])

    @cached_property
    def enum(self) -> DataFrame:
        return dims.ranked_enums(self.ticket_map.sparkSession)

    @cached_property
    def _sessions(self) -> DataFrame:
        """New sessions of everyone whom the written tickets, changes and components name."""
        src = self.source
        bugs = src["bug"].join(self.ticket_map.select(F.col("old_id").alias("id")), "id", "left_semi")
        texts = src["bugnote_text"].select(F.col("id").alias("bugnote_text_id"))
        notes = self._children["bugnote"].join(texts, "bugnote_text_id", "left_semi")
        history = self._children["bug_history"]
        handlers = history.filter(F.lower("field_name") == "handler_id").select(
            F.explode(F.array(integer_text(F.col("old_value")), integer_text(F.col("new_value")))).alias("user_id"))
        owners = self._dimension_sources[0].groupBy("name").agg(F.min_by("user_id", "id").alias("user_id"))
        referenced = dims.referenced_user_ids(
            (bugs, "reporter_id"), (bugs, "handler_id"), (notes, "reporter_id"), (history, "user_id"),
            (handlers, "user_id"), (owners, "user_id"))
        accounts = src["account"].join(referenced.withColumnRenamed("user_id", "id"), "id", "left_semi")
        firsts = accounts.groupBy("username").agg(F.min("id").alias("user_id"))
        return materialize(dims.provision_sessions(src["account"], firsts.select("user_id"), self.target.get("session")))

    @property
    def session(self) -> DataFrame:
        return self._sessions.select("sid", "authenticated", seconds_to_micros(F.col("last_visit")).alias("last_visit"))

    @cached_property
    def session_attribute(self) -> DataFrame:
        return dims.unpivot_user_attributes(self._sessions)

    @cached_property
    def audit(self) -> DataFrame:
        """Every bug, history row, note or file the export rejected, dropped or moved."""
        duplicate_files = self._attachments_and_duplicates[1]
        findings = audit_ops.audit_rows(self.no_category, "bug", "no_category", "id")
        if self.lost_mentions is not None:
            findings = findings.unionByName(audit_ops.audit_rows(
                self.lost_mentions, "bug", "lost_mention", "bug_id", F.col("detail")))
        return (findings
                .unionByName(audit_ops.audit_rows(self.rejected_bugs, "bug", "unknown_code",
                                                  detail=F.col("detail")))
                .unionByName(self._log_and_findings[1])
                .unionByName(audit_ops.audit_rows(duplicate_files, "bug_file", "file_duplicate", "id"))
                .dropDuplicates(["table", "source_id", "kind"]))


def export_tickets(source: Mapping[str, DataFrame], target: Mapping[str, DataFrame] | None = None,
                   options: ExportOptions = ExportOptions()) -> ExportResult:
    """Build every output table of an export (materializing the ticket key map; the other
    tables are built when first used)."""
    return ExportResult(source, target, options)


ATTACHMENT_COLUMNS = ("type", "id", "filename", "size", "time", "description", "author", "ipnr")


def write_attachments(result: ExportResult, files_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the blobs and return ``(attachment rows that were written, failure audit rows)``."""
    manifest = materialize(sink_attachment_files(
        result.attachments.select(F.col("file_id").alias("id"), "path", "content"), files_root))
    written = result.attachments.drop("content").join(
        manifest.filter("ok").select(F.col("id").alias("file_id")), "file_id", "left_semi")
    failed = manifest.filter(~F.col("ok")).select(
        F.lit("bug_file").alias("table"), F.col("id").alias("source_id"),
        F.lit("file_failed").alias("kind"), F.col("path").alias("detail"))
    return written, failed


def migration_totals(result: ExportResult, attachments: DataFrame | None = None) -> DataFrame:
    """``kind, rows``: tickets, comments (note and changeset comments), changes (field and
    keyword changes) and attachments produced by an export."""
    spark = result.ticket.sparkSession
    att = attachments if attachments is not None else result.attachments
    per_rank = result.log.groupBy(
        F.when(F.col("rank") <= 1, F.lit("comments")).otherwise(F.lit("changes")).alias("kind")
    ).agg(F.count(F.lit(1)).alias("rows"))
    kinds = spark.createDataFrame([("comments",), ("changes",)], "kind string")
    log_counts = kinds.join(per_rank, "kind", "left").select(
        "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    return (result.ticket.agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit("tickets").alias("kind"), "rows")
            .unionByName(log_counts)
            .unionByName(att.agg(F.count(F.lit(1)).cast("long").alias("rows"))
                         .select(F.lit("attachments").alias("kind"), "rows")))


EXPORT_TABLES = ("enum", "component", "version", "milestone", "ticket", "ticket_change",
                 "attachment", "session", "session_attribute", "audit")


#: Lists of names that tickets choose from; an export fills them.
LIST_TABLES = ("enum", "component", "version", "milestone")


def export_rows(result: ExportResult, files_root: str, target: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write the blobs, and return the rows of every ticket-database table (lists first) and the audit.

    List entries that ``target`` holds already, by their names, are left out.
    """
    written, failed = write_attachments(result, files_root)

    def missing(name: str, rows: DataFrame) -> DataFrame:
        keys = ["type", "name"] if name == "enum" else ["name"]
        if not target or name not in target:
            return rows
        return rows.join(target[name].select(*keys), keys, "left_anti").select(*rows.columns)

    return {**{name: missing(name, getattr(result, name)) for name in LIST_TABLES},
            "ticket": result.ticket, "ticket_change": result.ticket_change,
            "attachment": written.select(*ATTACHMENT_COLUMNS),
            "session": result.session, "session_attribute": result.session_attribute,
            "audit": result.audit.unionByName(failed)}


def write_export(result: ExportResult, target_location: str, files_root: str,
                 fmt: str = "parquet") -> None:
    """Write the blobs and every table to a location that holds none of them yet."""
    write_tables(export_rows(result, files_root), target_location, fmt)


def run_export(spark: SparkSession, source_location: str, target_location: str, files_root: str,
               options: ExportOptions = ExportOptions(), fmt: str = "parquet",
               progress: Progress | None = None) -> ExportResult | None:
    """Read a bug database, export it and add it to a ticket database, with its files and audit.

    Before anything is written, codes without a ticket label stop the job (``unknown_codes``), and so do
    tickets that the target holds already, unless ``append`` is set.  New rows follow the stored ones;
    components, versions, milestones, enum values and sessions are added where they are missing.

    Source rows without a key, or whose key stands on different rows, are left out and listed in
    the table ``quarantine`` of the target; exact copies count once.

    If an earlier run of the same export stopped while its rows moved into the tables, this one moves
    the rest and returns None.  Loads of other jobs that stopped there are completed first.
    """
    job = f"export {source_location} {options}"
    if job in finish_loads(spark, target_location, fmt, progress):
        return None
    with temporary_tables(spark):
        source, quarantined = load_bug_database(spark, source_location, fmt)
        if options.unknown_codes == "error":
            refuse_unknown(unknown_export_codes(source, options.products))
        stored = existing_tables(spark, target_location, TICKET_TABLES, fmt)
        target = read_ticket_tables(spark, target_location, stored, fmt)
        result = export_tickets(source, target, options)
        rows = export_rows(result, files_root, target)
        append_tables({**rows, "quarantine": quarantined}, target_location, fmt, job, progress)
    return result


def clean_target(spark: SparkSession, target_location: str, cleaned_location: str, fmt: str = "parquet") -> None:
    """Write a ticket database without its issues, and without the lists that an export fills, to a new
    location, for an export that should start clean.

    Tickets, their changes, custom values and attachments go, and so do components, versions, milestones
    and enum values.  Schemas and all other tables, such as sessions, stay as they are.  Attachment files
    are not copied: give the export a new folder for them, and the old database stays whole.
    """
    emptied = (*TICKET_ISSUE_TABLES, *LIST_TABLES)
    for name in existing_tables(spark, target_location, {*TICKET_TABLES, *emptied}, fmt):
        table = spark.read.format(fmt).load(table_path(target_location, name, fmt))
        write_tables({name: table.limit(0) if name in emptied else table}, cleaned_location, fmt)
