"""Named jobs and reports over a tracker database folder.

Every function takes ``(spark, location)``, where ``location`` holds one Parquet table
per name, and returns a DataFrame (lazily, apart from materialized key maps).  Jobs
that write (sinks, attachment files, reruns) write under a fresh folder inside the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import vocab
from ..functions.enums import encode_label, lookup
from ..functions.paths import attachment_path
from ..functions.text import compose_description, latin1, preformat
from ..functions.times import micros_to_seconds, seconds_to_micros
from ..operators import attachments as att
from ..operators import audit as audit_ops
from ..operators import bugs as bug_ops
from ..operators import cleanup
from ..operators import dimensions as dims
from ..operators import history as hist
from ..operators import identity as ident
from ..operators import keys
from ..operators import tickets as tix
from ..operators import unknown
from ..schemas import BUG_TABLES
from ..session import shared_folder
from ..sources import sinks
from ..sources.loads import append_tables, finish_loads
from ..sources.tables import load_bug_database as _load_bug_db
from ..sources.tables import load_ticket_database as _load_ticket_db
from ..sources.tables import distinct_rows, read_table, same_rows, split_links
from . import export as exp
from . import importer as imp
from . import merge as mrg

# Parameters the reports run with.
REPORT_PROJECT_ID = 1               # project trimmed by the delete reports
REPORT_PROJECT_NAMES = ("Atlas Core", "Helix")
IMPORT_PROJECT = "Helix"
NEW_PROJECT = "Nimbus"
COLLAPSED_PROJECT_ID = 100
SELF_REFERENCE_OFFSET = 1_000_000
# Reports count every change, comments that only repeat a note's link among them.
REPORT_OPTIONS = exp.ExportOptions(drop_linked=False, unknown_codes="reject")
LINK_TABLES = ("custom_field_project", "custom_field_string", "bug_tag", "bug_monitor", "bug_relationship",
               "bug_revision")
RUN_TIME = 1_735_689_600            # 2025-01-01T00:00:00Z, the fixed "now" of project tags


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _db(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: _t(spark, root, n) for n in names}


def scratch(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder for a job's written output."""
    return f"{shared_folder(spark).rstrip('/')}/issueshift-{label}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- vocabularies

def decode_enums(spark, root):
    """Bug codes -> ticket labels; bugs with an unknown or NULL code are left out."""
    decoded, _ = tix.decode_enums(_t(spark, root, "bug"))
    return decoded.select("id", "status", "resolution", "severity", "priority")


def encode_enums(spark, root):
    """Ticket labels -> bug codes; tickets with an unknown label are left out."""
    encoded, _ = bug_ops.encode_enums(_t(spark, root, "ticket"))
    return encoded.select("id", "status", "resolution", "severity", "priority")


def derive_ticket_type(spark, root):
    joined, _ = tix.join_bug_category(_t(spark, root, "bug"), _t(spark, root, "category"))
    sev = lookup(vocab.SEVERITY_LABELS, F.col("severity"))
    return joined.select("id", "component", tix.derive_ticket_type(F.col("component"), sev).alias("type"))


def derive_reopened_status(spark, root):
    bug = _t(spark, root, "bug")
    return bug.select("id", tix.derive_reopened_status(lookup(vocab.STATUS_LABELS, F.col("status")),
                                                       F.col("resolution")).alias("status"))


def derive_version_milestone(spark, root, ignore_version: bool = False):
    bug = _t(spark, root, "bug")
    version, milestone = tix.derive_version_milestone(F.col("version"), F.col("target_version"),
                                                      ignore_version)
    return bug.select("id", version.alias("version"), milestone.alias("milestone"))


def derive_feature_severity(spark, root):
    t = _t(spark, root, "ticket")
    code = encode_label(vocab.SEVERITY_CODES, F.col("severity"), vocab.SEVERITY_DEFAULT)
    return t.select("id", bug_ops.derive_feature_severity(F.col("type"), code).cast("int").alias("severity"))


def _export_source(spark, root):
    return _db(spark, root, "bug", "bug_text", "category", "project", "account", "bugnote",
               "bugnote_text", "bug_history", "bug_file", "project_version")


def _export(spark, root) -> exp.ExportResult:
    return exp.export_tickets(_export_source(spark, root), options=REPORT_OPTIONS)


def shape_tickets(spark, root):
    """Base ticket rows of every exported bug, before the change log is replayed."""
    src = _export_source(spark, root)
    decoded, _, _ = exp.exported_bugs(src)
    tmap = exp.ticket_key_map(decoded, None, False)
    return tix.shape_tickets(decoded, src["bug_text"], src["account"], tmap).select(*tix.TICKET_COLUMNS)


def export_ticket_rows(spark, root):
    """The export's final ticket table (all projects, empty target)."""
    return _export(spark, root).ticket.select(*tix.TICKET_COLUMNS)


def replay_changes(spark, root):
    return export_ticket_rows(spark, root).select(
        "id", "status", "resolution", "priority", "severity", "owner", "component", "summary",
        "keywords", "milestone", "version")


def export_change_log(spark, root):
    """The export's final ticket_change table."""
    return _export(spark, root).ticket_change


def export_ticket_key_map(spark, root):
    """Ticket ids an appending export gives each exported bug, after the existing tickets."""
    src = _export_source(spark, root)
    decoded, _, _ = exp.exported_bugs(src)
    tmap = exp.ticket_key_map(decoded, _t(spark, root, "ticket"), append=True)
    return tmap.select(F.col("old_id").alias("bug_id"), F.col("new_id").alias("ticket_id"))


def export_sessions(spark, root):
    """Sessions of the users whom the written tickets, changes and components name, and their attributes."""
    result = _export(spark, root)
    none = F.lit(None).cast("string")
    sessions = result.session.select(F.lit("session").alias("table"), "sid", "authenticated", "last_visit",
                                     none.alias("name"), none.alias("value"))
    return sessions.unionByName(result.session_attribute.select(
        F.lit("session_attribute").alias("table"), "sid", "authenticated", F.lit(None).cast("long").alias("last_visit"),
        "name", "value"))


def export_attachments(spark, root):
    """Writes the exported blobs under a fresh shared folder and returns their attachment rows."""
    result = _export(spark, root)
    written, _ = exp.write_attachments(result, scratch(spark, "files"))
    return written.select(*exp.ATTACHMENT_COLUMNS, "path")


def attachment_metadata(spark, root):
    result = _export(spark, root)
    return result.attachments.select(*exp.ATTACHMENT_COLUMNS)


def attachment_paths(spark, root):
    result = _export(spark, root)
    return att.stored_file_paths(result.source["bug_file"], result.ticket_map)


def export_tickets(spark, root):
    """Whole export: row count of every table the job writes (files and audit included)."""
    result = _export(spark, root)
    written, failed = exp.write_attachments(result, scratch(spark, "files"))
    tables = {"ticket": result.ticket, "ticket_change": result.ticket_change,
              "attachment": written, "component": result.component, "version": result.version,
              "milestone": result.milestone, "enum": result.enum, "session": result.session,
              "session_attribute": result.session_attribute,
              "audit": result.audit.unionByName(failed)}
    return _row_counts(spark, tables)


def _row_counts(spark, tables: dict) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def migration_totals(spark, root):
    src = _export_source(spark, root)
    result = exp.export_tickets(src, options=REPORT_OPTIONS)
    written, _ = exp.write_attachments(result, scratch(spark, "files"))
    return exp.migration_totals(result, written)


def migration_audit(spark, root):
    src = _export_source(spark, root)
    result = exp.export_tickets(src, options=REPORT_OPTIONS)
    _, failed = exp.write_attachments(result, scratch(spark, "files"))
    return result.audit.unionByName(failed)


def join_bug_category(spark, root):
    joined, _ = tix.join_bug_category(_t(spark, root, "bug"), _t(spark, root, "category"))
    return joined.select("id", "category_id", "component")


def join_bug_text(spark, root):
    return tix.join_bug_text(_t(spark, root, "bug"), _t(spark, root, "bug_text")).select(
        "id", "description", "steps_to_reproduce", "additional_information")


def resolve_logins(spark, root):
    return tix.resolve_logins(_t(spark, root, "bug"), _t(spark, root, "account"),
                              {"reporter": "reporter_id", "owner": "handler_id"}).select(
        "id", "reporter", "owner")


def filter_projects(spark, root):
    return tix.filter_projects(_t(spark, root, "bug"), _t(spark, root, "project"),
                               REPORT_PROJECT_NAMES).select("id", "project_id", "category_id", "summary")


def compose_descriptions(spark, root):
    t = _t(spark, root, "bug_text")
    return t.select("id", compose_description(F.col("description"), F.col("steps_to_reproduce"),
                                              F.col("additional_information")).alias("description"))


def preformat_text(spark, root):
    t = _t(spark, root, "bug_text")
    return t.select("id", preformat(compose_description(
        F.col("description"), F.col("steps_to_reproduce"), F.col("additional_information"))).alias("description"))


def epochs_to_micros(spark, root):
    b = _t(spark, root, "bug")
    return b.select("id", seconds_to_micros(F.col("date_submitted")).alias("time"),
                    seconds_to_micros(F.col("last_updated")).alias("changetime"))


def epochs_to_seconds(spark, root):
    t = _t(spark, root, "ticket")
    return t.select("id", micros_to_seconds(F.col("time")).alias("date_submitted"),
                    micros_to_seconds(F.col("changetime")).alias("last_updated"))


def sanitize_latin1(spark, root):
    t = _t(spark, root, "ticket")
    return t.select("id", latin1(F.col("description")).alias("description"), "summary")


# ---------------------------------------------------------------- history

def rename_change_fields(spark, root):
    return hist.rename_change_fields(_t(spark, root, "bug_history")).select("id", "field")


def decode_change_values(spark, root):
    kept, _ = hist.decode_change_values(_t(spark, root, "bug_history"), _t(spark, root, "account"))
    return kept.select("id", "bug_id", "field", "old_value", "new_value")


def drop_ignored_changes(spark, root):
    return hist.drop_ignored_changes(_t(spark, root, "bug_history"))


def drop_noop_changes(spark, root):
    kept, _ = hist.decode_change_values(hist.drop_ignored_changes(_t(spark, root, "bug_history")),
                                        _t(spark, root, "account"))
    return hist.drop_noop_changes(kept).select("id", "bug_id", "field", "old_value", "new_value")


def changeset_comments(spark, root):
    return hist.changeset_comments(_t(spark, root, "bug_history"), _t(spark, root, "account"))


def notes_to_comments(spark, root):
    return hist.notes_to_comments(_t(spark, root, "bugnote"), _t(spark, root, "bugnote_text"),
                                  _t(spark, root, "account"))


def link_changesets(spark, root):
    return hist.link_changesets(_t(spark, root, "bugnote"), _t(spark, root, "bugnote_text"),
                                _t(spark, root, "bug_history")).select("note_id", "bug_id", "event_id", "text")


def status_keyword_changes(spark, root):
    return hist.status_keyword_changes(_t(spark, root, "bug_history"), _t(spark, root, "account")).select(
        "bug_id", "id", "time", "author", "field", "oldvalue", "newvalue")


def union_change_log(spark, root):
    history, users = _t(spark, root, "bug_history"), _t(spark, root, "account")
    notes = hist.notes_to_comments(_t(spark, root, "bugnote"), _t(spark, root, "bugnote_text"), users)
    kept, _ = hist.decode_change_values(hist.drop_ignored_changes(history), users)
    changes = hist.rename_change_fields(hist.drop_noop_changes(kept), source="field")
    changes = tix.resolve_logins(changes, users, {"author": "user_id"}).select(
        "id", "bug_id", F.col("date_modified").alias("time"), "author", "field",
        F.col("old_value").alias("oldvalue"), F.col("new_value").alias("newvalue"))
    log = hist.union_change_log(notes, hist.changeset_comments(history, users),
                                hist.status_keyword_changes(history, users), changes)
    return log.drop("sub_order")


def _exported_changes(spark, root):
    src = _export_source(spark, root)
    decoded, _, _ = exp.exported_bugs(src)
    history = src["bug_history"].join(decoded.select(F.col("id").alias("bug_id")), "bug_id", "left_semi")
    kept, _ = hist.decode_change_values(hist.drop_ignored_changes(history), src["account"])
    return hist.drop_noop_changes(kept).select("id", "bug_id", "field", F.col("date_modified").alias("time"))


def decollide_timestamps(spark, root):
    """Field changes of exported bugs moved to the next free second per (bug, field)."""
    out = hist.decollide_timestamps(_exported_changes(spark, root), ["bug_id", "field"], "time", ("id",))
    return out.select("id", "bug_id", "field", "time", "new_time",
                      (F.col("new_time") != F.col("time")).alias("moved"))


def reject_colliding_changes(spark, root):
    """Field changes of exported bugs; only the first per (bug, field, second) is kept."""
    out = hist.reject_collisions(_exported_changes(spark, root), ["bug_id", "field"], "time", ("id",))
    return out.select("id", "bug_id", "field", "time", "kept")


def linked_changeset_comments(spark, root):
    """Changeset comments of exported bugs; one that a note of the same second links already is dropped."""
    src = _export_source(spark, root)
    decoded, _, _ = exp.exported_bugs(src)
    ids = decoded.select(F.col("id").alias("bug_id"))
    history = src["bug_history"].join(ids, "bug_id", "left_semi").dropDuplicates(["id"])
    linked = hist.link_changesets(src["bugnote"], src["bugnote_text"], history)
    found = hist.linking_notes(hist.changeset_comments(history, src["account"]), linked)
    kept = F.col("note_id").isNull()
    return found.select("id", "bug_id", F.col("newvalue").alias("comment"), "note_id", kept.alias("kept"),
                        F.when(~kept, "linked_changeset").alias("audit"))


def sequence_events(spark, root):
    h = _t(spark, root, "bug_history")
    return hist.sequence_events(h, "bug_id", ["date_modified", "id"]).select("id", "bug_id", "seq")


# ---------------------------------------------------------------- keys

def assign_keys(spark, root):
    offset = keys.max_id(_t(spark, root, "ticket"))
    return keys.key_map(_t(spark, root, "bug"), "id", offset)


def remap_foreign_keys(spark, root):
    maps = {"bug": keys.key_map(_t(spark, root, "bug")),
            "account": keys.key_map(_t(spark, root, "account"))}
    notes = _t(spark, root, "bugnote")
    return keys.remap_foreign_keys(notes, {"bug_id": "bug", "reporter_id": "account"}, maps).select(
        "id", "bug_id", "reporter_id")


def remap_self_reference(spark, root):
    bug = _t(spark, root, "bug")
    bug_map = bug.select(F.col("id").alias("old_id"),
                         (F.col("id") + F.lit(SELF_REFERENCE_OFFSET)).alias("new_id"))
    return keys.remap_self_reference(bug, bug_map).select("new_id", "duplicate_id")


def copy_table(spark, root):
    maps = {"bug": keys.key_map(_t(spark, root, "bug")),
            "account": keys.key_map(_t(spark, root, "account"))}
    spec = keys.TableSpec("bug_history", "id", {"bug_id": "bug", "user_id": "account"})
    copied, _ = keys.copy_table(_t(spark, root, "bug_history"), spec, maps)
    return copied


def first_match(spark, root):
    f = _t(spark, root, "bug_file")
    return keys.first_match(f, ["bug_id", "filename"], "id").select(
        "bug_id", "filename", F.col("id").alias("file_id"), "count")


def merge_on_natural_key(spark, root):
    cats = _t(spark, root, "category")
    target = cats.filter(F.col("project_id") == REPORT_PROJECT_ID)
    return keys.merge_on_natural_key(cats, target, ["name"], keys.max_id(cats)).select(
        "old_id", "new_id", "inserted")


# ---------------------------------------------------------------- identity

def resolve_project(spark, root):
    projects = _t(spark, root, "project")
    return ident.resolve_project(spark, projects, IMPORT_PROJECT).unionByName(
        ident.resolve_project(spark, projects, NEW_PROJECT))


def collapse_projects(spark, root):
    return ident.collapse_projects(_t(spark, root, "project"), COLLAPSED_PROJECT_ID)


def resolve_users_by_name(spark, root):
    names = ident.mentioned_names(_t(spark, root, "ticket"), _t(spark, root, "ticket_change"))
    return ident.resolve_users_by_name(names, _t(spark, root, "account"))


def provision_credentials(spark, root):
    users = _t(spark, root, "account")
    names = ident.mentioned_names(_t(spark, root, "ticket"), _t(spark, root, "ticket_change"))
    new = ident.resolve_users_by_name(names, users).filter("created")
    return ident.provision_credentials(new, users)


def resolve_users_by_identity(spark, root):
    db = _db(spark, root, "account", "bug", "bugnote", "bug_history", "bug_file", "category")
    out, _ = ident.resolve_users_by_identity(ident.referenced_accounts(db), db["account"], db["account"])
    return out


def resolve_categories(spark, root):
    projects = _t(spark, root, "project")
    pid = int(ident.resolve_project(spark, projects, IMPORT_PROJECT).first()["project_id"])
    return ident.resolve_categories(_t(spark, root, "ticket"), _t(spark, root, "category"), pid)


def explode_keywords(spark, root):
    return ident.explode_keywords(_t(spark, root, "ticket"))


def _import_users(spark, root):
    names = ident.mentioned_names(_t(spark, root, "ticket"), _t(spark, root, "ticket_change"))
    return ident.resolve_users_by_name(names, _t(spark, root, "account"))


def resolve_tags(spark, root):
    tickets = _t(spark, root, "ticket")
    return ident.resolve_tags(ident.explode_keywords(tickets), tickets, _import_users(spark, root)).select(
        "name", "tag_id", "user_id", "date_created", "date_updated")


def _import_bug_map(spark, root, tickets):
    encoded, _ = imp.accepted_tickets(tickets)
    return keys.key_map(encoded, "id", keys.max_id(_t(spark, root, "bug")))


def link_tags(spark, root):
    tickets = _t(spark, root, "ticket")
    users = _import_users(spark, root)
    words = ident.explode_keywords(tickets)
    tags = ident.resolve_tags(words, tickets, users)
    return ident.link_tags(words, tickets, _import_bug_map(spark, root, tickets), tags, users)


def projects_to_tags(spark, root):
    tags, links = ident.projects_to_tags(_t(spark, root, "bug"), _t(spark, root, "project"), RUN_TIME)
    t = tags.select(F.lit("tag").alias("kind"), "tag_id", "name", "description",
                    F.lit(None).cast("long").alias("bug_id"), "user_id",
                    F.col("date_created").alias("date"))
    l = links.select(F.lit("link").alias("kind"), "tag_id", F.lit(None).cast("string").alias("name"),
                     F.lit(None).cast("string").alias("description"), "bug_id", "user_id",
                     F.col("date_attached").alias("date"))
    return t.unionByName(l)


def projects_to_custom_field(spark, root):
    _, link, values = ident.projects_to_custom_field(_t(spark, root, "bug"), _t(spark, root, "project"),
                                                     COLLAPSED_PROJECT_ID)
    v = values.select("field_id", F.lit(COLLAPSED_PROJECT_ID).cast("long").alias("project_id"),
                      "bug_id", "value")
    l = link.select("field_id", "project_id", F.lit(None).cast("long").alias("bug_id"),
                    F.lit(None).cast("string").alias("value"))
    return v.unionByName(l)


def _referenced(spark, root):
    bug, notes, history = _t(spark, root, "bug"), _t(spark, root, "bugnote"), _t(spark, root, "bug_history")
    return dims.referenced_user_ids((bug, "reporter_id"), (bug, "handler_id"),
                                    (notes, "reporter_id"), (history, "user_id"))


def provision_sessions(spark, root):
    return dims.provision_sessions(_t(spark, root, "account"), _referenced(spark, root)).select(
        "sid", "authenticated", "last_visit")


def unpivot_user_attributes(spark, root):
    return dims.unpivot_user_attributes(
        dims.provision_sessions(_t(spark, root, "account"), _referenced(spark, root)))


def attachment_authors(spark, root):
    out = att.attachment_authors(_t(spark, root, "bug_file"), _t(spark, root, "bug_history"),
                                 _t(spark, root, "account"))
    return out.select(F.col("id").alias("file_id"), "author")


# ---------------------------------------------------------------- dimensions

def distinct_versions(spark, root):
    return dims.distinct_versions(_t(spark, root, "project_version"))


def components_by_name(spark, root):
    return dims.components_by_name(_t(spark, root, "category"), _t(spark, root, "account"))


def milestones_by_version(spark, root):
    return dims.milestones_by_version(_t(spark, root, "project_version"))


def guard_empty_target(spark, root, append: bool = False):
    return dims.guard_empty_target(_t(spark, root, "ticket"), append)


# ---------------------------------------------------------------- import

def _import_source(spark, root):
    return {"ticket": _t(spark, root, "ticket"), "ticket_change": _t(spark, root, "ticket_change")}


def _import_target(spark, root):
    return _db(spark, root, "project", "account", "category", "bug", "bug_text", "bugnote",
               "bugnote_text", "bug_history")


def _run_import(spark, root) -> imp.ImportResult:
    return imp.import_tickets(_import_source(spark, root), _import_target(spark, root),
                              imp.ImportOptions(project=IMPORT_PROJECT))


def import_bug_rows(spark, root):
    return _run_import(spark, root).bug.drop("ticket_id", "duplicate_id", "profile_id")


def shape_bugs(spark, root):
    return _run_import(spark, root).bug


def import_tickets(spark, root):
    r = _run_import(spark, root)
    return _row_counts(spark, {"project": r.project, "account": r.account, "category": r.category,
                               "bug": r.bug, "bug_text": r.bug_text, "bugnote": r.bugnote,
                               "bugnote_text": r.bugnote_text, "bug_history": r.bug_history,
                               "tag": r.tag, "bug_tag": r.bug_tag, "audit": r.audit})


def split_ticket_text(spark, root):
    encoded, _ = imp.accepted_tickets(_t(spark, root, "ticket"))
    text_map = keys.key_map(encoded, "id", keys.max_id(_t(spark, root, "bug_text")))
    return bug_ops.split_ticket_text(encoded, text_map)


def split_comments(spark, root):
    tickets, changes = _t(spark, root, "ticket"), _t(spark, root, "ticket_change")
    encoded, _ = imp.accepted_tickets(tickets)
    return bug_ops.split_comments(changes, encoded, _import_bug_map(spark, root, tickets),
                                  _import_users(spark, root), keys.max_id(_t(spark, root, "bugnote")),
                                  keys.max_id(_t(spark, root, "bugnote_text"))).drop("ticket", "time")


def route_changes(spark, root):
    tickets, changes = _t(spark, root, "ticket"), _t(spark, root, "ticket_change")
    rows, _ = bug_ops.route_changes(changes, _import_bug_map(spark, root, tickets), _import_users(spark, root))
    return rows.drop("ticket", "time", "field")


def import_history_rows(spark, root):
    """The history rows an import appends, with their ids."""
    return _run_import(spark, root).bug_history


def import_audit(spark, root):
    """Tickets and changes an import leaves out, each with the reason."""
    return imp.import_audit(_t(spark, root, "ticket"), _t(spark, root, "ticket_change"))


def _stored_copy(spark, root, *names) -> tuple[str, dict[str, int]]:
    """A copy of the named tables, and of the link tables among them, for a job that appends to its
    target; with the number of rows in each."""
    tables = _db(spark, root, *[n for n in names if n not in LINK_TABLES])
    links = split_links(spark.read.parquet(f"{root}/link.parquet"))
    tables |= {n: links[n] for n in names if n in LINK_TABLES}
    location = scratch(spark, "target")
    sinks.write_tables(tables, location)
    return location, {n: _t(spark, location, n).count() for n in names}


def _growth(spark, location, before: dict[str, int]) -> list[tuple[str, int, int]]:
    return [(n, rows, _t(spark, location, n).count()) for n, rows in before.items()]


def import_into_target(spark, root):
    """A whole import appended to a stored bug database: rows of each table before and after."""
    location, before = _stored_copy(spark, root, "project", "account", "category", "bug", "bug_text", "bugnote",
                                    "bugnote_text", "bug_history", "tag", "bug_tag")
    imp.run_import(spark, root, location, imp.ImportOptions(project=IMPORT_PROJECT, unknown_labels="reject"), quarantine=False)
    return spark.createDataFrame([(n, rows, after - rows, after) for n, rows, after in _growth(spark, location, before)],
                                 "table string, rows_before long, rows_added long, rows_after long")


def fill_defaults(spark, root):
    return bug_ops.fill_defaults(_t(spark, root, "ticket"), _t(spark, root, "ticket_change"))


# ---------------------------------------------------------------- merge

def _merge_target(spark, name: str = "Merged") -> dict:
    project = spark.createDataFrame([(1, name)], BUG_TABLES["project"])
    return {"project": project}


def merge_bug_copy(spark, root):
    src = _db(spark, root, "bug", "category", "bug_text", "account", "project")
    result = mrg.merge_trackers(src, _merge_target(spark), mrg.MergeOptions(project="Merged",
                                                                            project_field=False))
    bug_map = result.key_maps["bug"].select(F.col("new_id").alias("id"), F.col("old_id").alias("source_id"))
    out = result.tables["bug"].join(bug_map, "id")
    return out.select("id", "source_id", "project_id", "reporter_id", "handler_id", "duplicate_id",
                      "profile_id", "category_id", "bug_text_id", "priority", "severity", "status",
                      "resolution", "version", "target_version", "summary", "date_submitted",
                      "last_updated")


def merge_trackers(spark, root):
    src = _db(spark, root, "bug", "bug_text", "category", "project", "account", "bugnote",
              "bugnote_text", "bug_history", "bug_file", "project_version")
    result = mrg.merge_trackers(src, _merge_target(spark), mrg.MergeOptions(project="Merged"))
    return _row_counts(spark, {**result.tables, "audit": result.audit})


def _merged(spark, root, *names, **options):
    """A merge of the named tables, and of the small tables that ``link`` holds, into an empty target."""
    src = _db(spark, root, "bug", "category", "bug_text", "account", "project", "bugnote", *names)
    src |= split_links(spark.read.parquet(f"{root}/link.parquet"))
    return mrg.merge_trackers(src, _merge_target(spark), mrg.MergeOptions(project="Merged", **options))


def merge_history_copy(spark, root):
    """History rows of a merge, with the id that each had before."""
    result = mrg.merge_trackers(_db(spark, root, "bug", "category", "account", "project", "bug_history"),
                                _merge_target(spark), mrg.MergeOptions(project="Merged", project_field=False))
    ids = result.key_maps["bug_history"].select(F.col("new_id").alias("id"), F.col("old_id").alias("source_id"))
    return result.tables["bug_history"].join(ids, "id").select(
        "id", "source_id", "bug_id", "user_id", "field_name", "old_value", "new_value", "type", "date_modified")


def merge_bug_relations(spark, root):
    """Relationships, earlier texts and watchers of merged bugs."""
    result = _merged(spark, root, project_field=False)
    none = F.lit(None).cast("long")
    names = result.key_maps["account"].join(
        _t(spark, root, "account").select(F.col("id").alias("old_id"), "username"), "old_id").groupBy(
        F.col("new_id").alias("user_id")).agg(F.min_by("username", "old_id").alias("watcher"))
    no_name = F.lit(None).cast("string").alias("watcher")
    relations = result.tables["bug_relationship"].select(
        F.lit("bug_relationship").alias("table"), "id", "type", F.col("source_bug_id").alias("bug_id"),
        F.col("destination_bug_id").alias("other_bug_id"), none.alias("note_id"), no_name)
    texts = result.tables["bug_revision"].select(
        F.lit("bug_revision").alias("table"), "id", "type", "bug_id", none.alias("other_bug_id"),
        F.col("bugnote_id").alias("note_id"), no_name)
    watchers = result.tables["bug_monitor"].join(names, "user_id", "left").select(
        F.lit("bug_monitor").alias("table"), none.alias("id"), F.lit(None).cast("int").alias("type"), "bug_id",
        none.alias("other_bug_id"), none.alias("note_id"), F.coalesce("watcher", F.lit("")).alias("watcher"))
    return relations.unionByName(texts).unionByName(watchers)


def merge_custom_fields(spark, root):
    """Custom field values after a merge, with each bug's old project in the field ``Project``."""
    tables = _merged(spark, root, "custom_field").tables
    fields = tables["custom_field"].select(F.col("id").alias("field_id"), "name")
    links = tables["custom_field_project"].select("field_id", "sequence")
    return (tables["custom_field_string"].join(fields, "field_id", "left").join(links, "field_id", "left")
            .select("field_id", "name", F.when(F.col("name").isNotNull(), F.col("sequence")).alias("sequence"), "bug_id", "value"))


def merge_into_target(spark, root):
    """A whole merge of a stored bug database into a project of its own: rows that each table gains."""
    names = ("project", "account", "category", "project_version", "bug", "bug_text", "bugnote", "bugnote_text",
             "bug_history", "bug_file", "user_profile", "custom_field", "tag", *LINK_TABLES)
    location, before = _stored_copy(spark, root, *names)
    source_rows = {n: distinct_rows(_t(spark, location, n)) for n in names}
    mrg.run_merge(spark, location, location, mrg.MergeOptions(project=IMPORT_PROJECT, append=True), quarantine=False)
    return spark.createDataFrame(
        [(n, source_rows[n], after - rows, after) for n, rows, after in _growth(spark, location, before)],
        "table string, source_rows long, rows_added long, rows_after long")


def clean_merge_target(spark, root):
    """Rows that each table keeps when a merge target is emptied before loading."""
    location, before = _stored_copy(spark, root, "project", *mrg.CLEANED_TABLES)
    cleaned = scratch(spark, "cleaned")
    mrg.clean_target(spark, location, cleaned, IMPORT_PROJECT)
    return spark.createDataFrame([(n, before[n], _t(spark, cleaned, n).count()) for n in mrg.CLEANED_TABLES],
                                 "table string, rows_before long, rows_after long")


def merge_tag_links(spark, root):
    """Tags of merged bugs, their old projects among them."""
    tables = _merged(spark, root, "tag", project_tags=True, project_field=False, now=RUN_TIME).tables
    names = tables["tag"].select(F.col("id").alias("tag_id"), "name")
    return tables["bug_tag"].join(names, "tag_id", "left").select("bug_id", "tag_id", "name")


# ---------------------------------------------------------------- loading and audits

def load_bug_database(spark, root):
    _, findings = _load_bug_db(spark, root)
    return findings


def load_ticket_database(spark, root):
    _, findings = _load_ticket_db(spark, root)
    return findings


def unknown_codes(spark, root):
    """Codes that an export, and labels that an import, has no counterpart for, with their rows."""
    exported = unknown.unknown_export_codes(_db(spark, root, "bug", "project", "category", "bug_history"))
    imported = unknown.unknown_import_labels(_import_source(spark, root))
    return (exported.select(F.lit("export").alias("job"), "*")
            .unionByName(imported.select(F.lit("import").alias("job"), "*")))


def orphan_references(spark, root):
    return audit_ops.orphan_references(_db(spark, root, "bug", "bugnote", "bug_history", "bug_file",
                                           "category", "bug_text", "bugnote_text", "account"))


def delete_where(spark, root):
    pred = F.col("project_id") == REPORT_PROJECT_ID
    cats = cleanup.delete_where(_t(spark, root, "category"), pred).select(
        F.lit("category").alias("table"), "id", "project_id", "name")
    vers = cleanup.delete_where(_t(spark, root, "project_version"), pred).select(
        F.lit("project_version").alias("table"), "id", "project_id", F.col("version").alias("name"))
    return cats.unionByName(vers)


def delete_by_join(spark, root):
    return cleanup.delete_by_join(_t(spark, root, "bugnote"), _t(spark, root, "bug"), REPORT_PROJECT_ID)


def delete_unreferenced(spark, root):
    cats = _t(spark, root, "category")
    return cleanup.delete_unreferenced(cats, cats.select(F.col("name").alias("field_id"), "project_id"),
                                       REPORT_PROJECT_ID, entity_key="name")


# ---------------------------------------------------------------- sinks

def sink_append(spark, root):
    tickets = _t(spark, root, "ticket")
    location = scratch(spark, "append")
    sinks.write_tables({"ticket": tickets}, location)
    return sinks.sink_append(tickets, location, "ticket")


def sink_replace_table(spark, root):
    location = scratch(spark, "replace")
    sinks.write_tables({"version": spark.createDataFrame([("old",)], "name string")}, location)
    return sinks.sink_replace_table(dims.distinct_versions(_t(spark, root, "project_version")),
                                    location, "version")


def sink_replace_where(spark, root):
    codes = _t(spark, root, "bug").select(F.col("status").cast("string").alias("code")) \
        .filter(F.col("code").isNotNull()).distinct()
    status_rows = codes.select(F.lit("status").alias("type"), F.col("code").alias("name"),
                               F.col("code").alias("value"))
    enum = dims.ranked_enums(spark)
    location = scratch(spark, "enum")
    sinks.write_tables({"enum": enum.unionByName(status_rows)}, location)
    return sinks.sink_replace_where(enum.filter(F.col("type") == "priority"), location, "enum",
                                    F.col("type") == "priority")


def clean_target(spark, root):
    names = ("bug", "bug_text", "bugnote", "bugnote_text", "bug_history", "bug_file")
    location = scratch(spark, "clean")
    sinks.write_tables({n: _t(spark, root, n) for n in names}, location)
    return sinks.clean_target(spark, location, names)


def sink_attachment_files(spark, root):
    files = _t(spark, root, "bug_file")
    staged = files.select("id", attachment_path(F.col("id"), F.col("filename")).alias("path"), "content")
    return sinks.sink_attachment_files(staged, scratch(spark, "files"))


# ---------------------------------------------------------------- round trip and reruns

def roundtrip_export_import(spark, root):
    """Fields that change when bugs are exported to tickets and imported back.

    One row per (field, before, after) with the number of bugs showing that change.
    """
    src = _export_source(spark, root)
    result = exp.export_tickets(src, options=REPORT_OPTIONS)
    tickets = result.ticket
    encoded, _ = imp.accepted_tickets(tickets)
    bug = src["bug"].join(result.ticket_map, F.col("id") == F.col("old_id")).select(
        F.col("new_id").alias("ticket"), "status", "resolution", "severity", "priority")
    back = encoded.select(F.col("id").alias("ticket"), F.col("status").alias("status_back"),
                          F.col("resolution").alias("resolution_back"),
                          F.col("severity").alias("severity_back"),
                          F.col("priority").alias("priority_back"))
    joined = bug.join(back, "ticket", "left")
    out = None
    for c in ("status", "resolution", "severity", "priority"):
        part = joined.filter(~F.col(c).eqNullSafe(F.col(f"{c}_back"))).groupBy(
            F.col(c).cast("string").alias("before"), F.col(f"{c}_back").cast("string").alias("after")
        ).agg(F.count(F.lit(1)).cast("long").alias("bugs")).select(F.lit(c).alias("field"), "before",
                                                                   "after", "bugs")
        out = part if out is None else out.unionByName(part)
    return out


class _Stopped(Exception):
    """Raised on purpose while rows move into their tables."""


def rerun_after_stop(spark, root):
    """Restart check: an export that stopped with part of its tables written is taken up again, and
    every table is compared with that of an uninterrupted run.

    One row per written table: ``table, rows, same`` (same = identical multisets of rows).
    """
    complete, stopped = scratch(spark, "complete"), scratch(spark, "stopped")
    exp.write_export(_export(spark, root), complete, scratch(spark, "files"))

    def stop(table: str, _: str) -> None:
        if table == "ticket":
            raise _Stopped

    try:
        append_tables(exp.export_rows(_export(spark, root), scratch(spark, "files")), stopped, progress=stop)
    except _Stopped:
        finish_loads(spark, stopped)
    rows = []
    for name in exp.EXPORT_TABLES:
        a = spark.read.parquet(f"{complete}/{name}.parquet")
        b = spark.read.parquet(f"{stopped}/{name}.parquet")
        rows.append((name, a.count(), same_rows(a, b)))
    return spark.createDataFrame(rows, "table string, rows long, same boolean")
