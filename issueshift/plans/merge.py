"""Merge job: copy one bug database into a single project of another.

All key maps are built before anything is written: projects collapse to the target
project, users are matched on e-mail and username, categories and versions on their
natural keys, and every other keyed table gets fresh ids after the target's maximum.
Each table is then one ``copy_table`` (joins against the key maps), written parents
first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import identity as ident
from ..operators.cleanup import delete_by_join, delete_unreferenced, delete_where
from ..operators.dimensions import TargetNotEmpty
from ..operators.keys import TableSpec, copy_table, max_id, merge_on_natural_key, remap_foreign_keys
from ..schemas import BUG_TABLES
from ..session import temporary_tables
from ..sources.loads import Progress, append_tables, finish_loads
from ..sources.sinks import write_tables
from ..sources.tables import drop_repeats, existing_tables, load_bug_database, read_bug_tables

# Copy order and foreign keys of the keyed tables a merge copies (parents first).
COPY_SPECS: tuple[TableSpec, ...] = (
    TableSpec("bug_text", "id"),
    TableSpec("user_profile", "id", {"user_id": "account"}),
    TableSpec("bug", "id", {"project_id": "project", "reporter_id": "account",
                            "handler_id": "account", "bug_text_id": "bug_text",
                            "profile_id": "user_profile", "category_id": "category"}),
    TableSpec("bugnote_text", "id"),
    TableSpec("bugnote", "id", {"bug_id": "bug", "reporter_id": "account",
                                "bugnote_text_id": "bugnote_text"}),
    TableSpec("bug_file", "id", {"bug_id": "bug", "user_id": "account"}),
    TableSpec("bug_history", "id", {"bug_id": "bug", "user_id": "account"}),
    TableSpec("bug_monitor", None, {"bug_id": "bug", "user_id": "account"}),
    TableSpec("bug_relationship", "id", {"source_bug_id": "bug", "destination_bug_id": "bug"}),
    TableSpec("bug_revision", "id", {"bug_id": "bug", "bugnote_id": "bugnote"}),
    TableSpec("custom_field", "id"),
    TableSpec("custom_field_project", None, {"field_id": "custom_field", "project_id": "project"}),
    TableSpec("custom_field_string", None, {"field_id": "custom_field", "bug_id": "bug"}),
    TableSpec("bug_tag", None, {"bug_id": "bug", "tag_id": "tag", "user_id": "account"}),
)


# Tables whose exact repeats, which share an id, are copied once.
REPEATED = ("bugnote", "bug_history")

# What identifies a row of the link tables after their keys were rewritten.
PAIR_KEYS = {"bug_tag": ["bug_id", "tag_id"], "custom_field_project": ["field_id", "project_id"]}


@dataclass(frozen=True)
class MergeOptions:
    """project: target project name (created when missing).
    append: allow a target project that already holds bugs.
    project_tags: tag each bug with its old project name (off by default).
    project_field: store each bug's old project name in the ``Project`` custom field.
    now: epoch seconds recorded on created tags.
    """
    project: str
    append: bool = False
    project_tags: bool = False
    project_field: bool = True
    now: int = 0


class LazyTables(Mapping):
    """Tables by name, in insertion order; an entry given as a function is built on first
    access and kept."""

    def __init__(self) -> None:
        self._items: dict = {}

    def __setitem__(self, name: str, value) -> None:
        self._items[name] = value

    def __getitem__(self, name: str) -> DataFrame:
        value = self._items[name]
        if not isinstance(value, DataFrame):
            value = value()
            self._items[name] = value
        return value

    def __iter__(self):
        return iter(self._items)

    def __len__(self) -> int:
        return len(self._items)


@dataclass
class MergeResult:
    tables: Mapping[str, DataFrame]
    key_maps: dict[str, DataFrame]
    audit: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], BUG_TABLES[name])


def merge_trackers(source: Mapping[str, DataFrame], target: Mapping[str, DataFrame],
                   options: MergeOptions) -> MergeResult:
    """Build every table a merge appends to the target, and the key maps used."""
    spark = source["bug"].sparkSession

    def tgt(name: str) -> DataFrame:
        return target[name] if name in target else empty_table(spark, name)

    project = ident.resolve_project(spark, tgt("project"), options.project)
    project_row = project.first()
    project_id = int(project_row["project_id"])
    if not options.append and not tgt("bug").filter(F.col("project_id") == project_id).isEmpty():
        raise TargetNotEmpty(f"project {options.project!r} already holds bugs")

    maps: dict[str, DataFrame] = {"project": ident.collapse_projects(source["project"], project_id)}
    referenced = ident.referenced_accounts(dict(source))
    maps["account"], clashes = ident.resolve_users_by_identity(referenced, source["account"],
                                                               tgt("account"))
    tables = LazyTables()
    new_users = maps["account"].filter("created")

    def accounts() -> DataFrame:
        creds = ident.provision_credentials(new_users.select(F.col("new_id").alias("user_id")),
                                            tgt("account"))
        src_users = source["account"].select("id", "username", "realname", "email")
        return (src_users.join(new_users, F.col("id") == F.col("old_id"))
                .join(creds, F.col("new_id") == F.col("user_id"))
                .select(F.col("new_id").alias("id"), "username", "realname", "email",
                        F.lit(0).cast("long").alias("last_visit"), "password", "cookie_string"))

    # New accounts draw credentials, so they are only built when the table is read.
    tables["account"] = accounts

    # Categories and versions are matched on (target project, natural key).
    cats = source["category"].withColumn("project_id", F.lit(project_id).cast("long"))
    cat_map = merge_on_natural_key(cats, tgt("category").filter(F.col("project_id") == project_id),
                                   ["name"], max_id(tgt("category")))
    maps["category"] = cat_map.select("old_id", "new_id")
    inserted = cats.join(cat_map.filter("inserted").select(F.col("old_id").alias("id"), "new_id"), "id")
    tables["category"] = remap_foreign_keys(inserted.withColumn("id", F.col("new_id")).drop("new_id"),
                                            {"user_id": "account"}, maps).select(*cats.columns)
    if "project_version" in source:
        vers = source["project_version"].withColumn("project_id", F.lit(project_id).cast("long"))
        ver_map = merge_on_natural_key(vers, tgt("project_version").filter(F.col("project_id") == project_id),
                                       ["version"], max_id(tgt("project_version")))
        maps["project_version"] = ver_map.select("old_id", "new_id")
        tables["project_version"] = (vers.join(ver_map.filter("inserted").select(
            F.col("old_id").alias("id"), "new_id"), "id").withColumn("id", F.col("new_id"))
            .select(*vers.columns))
    # What the options add is numbered first, so that no copied row can take the same id.
    project_tags = project_links = field_row = None
    if options.project_tags:
        project_tags, project_links = ident.projects_to_tags(source["bug"], source["project"], options.now,
                                                             tgt("tag"))
        project_tags = project_tags.filter("created").drop("created").withColumnRenamed("tag_id", "id")
        tables["tag"] = project_tags
    if options.project_field:
        field_row, field_link, field_values = ident.projects_to_custom_field(
            source["bug"], source["project"], project_id, tgt("custom_field"))
    if "tag" in source:
        known = tgt("tag").select("id", "name")
        if project_tags is not None:
            known = known.unionByName(project_tags.select("id", "name"))
        tag_map = merge_on_natural_key(source["tag"], known, ["name"], max_id(known))
        maps["tag"] = tag_map.select("old_id", "new_id")
        tag_rows = source["tag"].join(tag_map.filter("inserted").select(
            F.col("old_id").alias("id"), "new_id"), "id").withColumn("id", F.col("new_id"))
        _add(tables, "tag", remap_foreign_keys(tag_rows, {"user_id": "account"}, maps).select(*source["tag"].columns))

    for spec in COPY_SPECS:
        for fk in spec.foreign.values():
            maps.setdefault(fk, spark.createDataFrame([], "old_id long, new_id long"))
        if spec.name not in source:
            if spec.key:
                maps.setdefault(spec.name, spark.createDataFrame([], "old_id long, new_id long"))
            continue
        rows, offset = source[spec.name], max_id(tgt(spec.name)) if spec.key else 0
        if spec.name in REPEATED:
            rows = drop_repeats(rows)
        if spec.name == "custom_field" and field_row is not None:
            offset = max(offset, int(field_row.first()["id"]))
        if spec.name == "custom_field_project":  # all links of a field now name one project
            rows = rows.groupBy("field_id").agg(F.min_by("sequence", "project_id").alias("sequence"),
                                                F.min("project_id").alias("project_id"))
        copied, new_map = copy_table(rows, spec, maps, offset)
        if new_map is not None:
            maps[spec.name] = new_map
        if spec.name == "bug":
            copied = _remap_duplicates(maps["bug"], copied)
        if spec.name in PAIR_KEYS:
            copied = copied.dropDuplicates(PAIR_KEYS[spec.name])
        tables[spec.name] = copied

    if field_row is not None:
        _add(tables, "custom_field", field_row.filter("created").drop("created"))
        _add(tables, "custom_field_project", field_link.join(
            tgt("custom_field_project"), ["field_id", "project_id"], "left_anti").select(*field_link.columns))
        _add(tables, "custom_field_string", remap_foreign_keys(field_values, {"bug_id": "bug"}, maps))
    if project_links is not None:
        _add(tables, "bug_tag", remap_foreign_keys(project_links, {"bug_id": "bug"}, maps))
        tables["bug_tag"] = tables["bug_tag"].dropDuplicates(PAIR_KEYS["bug_tag"])
    if project_row["created"]:
        tables["project"] = project.select(F.col("project_id").alias("id"), "name")
    audit = clashes.select(F.lit("account").alias("table"), F.col("old_id").alias("source_id"),
                           F.lit("username_clash").alias("kind"), F.col("username").alias("detail"))
    return MergeResult(tables=tables, key_maps=maps, audit=audit, extra={"project": project})


def _add(tables: LazyTables, name: str, rows: DataFrame) -> None:
    """Append rows to a table of the result; columns that one side lacks are null."""
    tables[name] = tables[name].unionByName(rows, allowMissingColumns=True) if name in tables else rows


#: Tables that hold nothing but issues and what hangs on them; a clean empties them.
ISSUE_TABLES = ("bug", "bug_text", "bugnote", "bugnote_text", "bug_history", "bug_file", "bug_monitor",
                "bug_relationship", "bug_revision", "tag", "bug_tag")
CLEANED_TABLES = (*ISSUE_TABLES, "category", "project_version", "custom_field_project", "custom_field_string",
                  "custom_field")


def clean_target(spark: SparkSession, target_location: str, cleaned_location: str, project: str | None = None,
                 fmt: str = "parquet") -> None:
    """Write a bug database without its issues, and without what only ``project`` uses, to a new
    location, for a merge or an import that should start clean.

    Issues of all projects go, with their custom field values.  Without a ``project`` all else stays.  With
    one, the project's categories, versions and field links go, and the
    field values of its bugs; custom fields stay if another project uses them.  Schemas and all
    other tables stay as they are.
    """
    names = existing_tables(spark, target_location, BUG_TABLES, fmt)
    tables = read_bug_tables(spark, target_location, names, fmt, keep_extra=True)
    if project is None:
        emptied = (*ISSUE_TABLES, "custom_field_string")
        write_tables({name: df.limit(0) if name in emptied else df for name, df in tables.items()}, cleaned_location, fmt)
        return
    project_id = int(ident.resolve_project(spark, tables["project"], project).first()["project_id"])
    cleaned = {name: df.limit(0) if name in ISSUE_TABLES else df for name, df in tables.items()}
    for name in ("category", "project_version", "custom_field_project"):
        if name in tables:
            cleaned[name] = delete_where(tables[name], F.col("project_id") == project_id)
    if "custom_field_string" in tables:
        cleaned["custom_field_string"] = delete_by_join(tables["custom_field_string"], tables["bug"], project_id)
    if "custom_field" in tables and "custom_field_project" in tables:
        cleaned["custom_field"] = delete_unreferenced(tables["custom_field"], tables["custom_field_project"], project_id)
    write_tables(cleaned, cleaned_location, fmt)


# Parents before children.
WRITE_ORDER = ("project", "account", "category", "project_version", "tag", *(spec.name for spec in COPY_SPECS))


def run_merge(spark: SparkSession, source_location: str, target_location: str, options: MergeOptions,
              fmt: str = "parquet", quarantine: bool = True, progress: Progress | None = None) -> MergeResult | None:
    """Merge one stored bug database into another and append the new rows to its tables.

    If an earlier run of the same merge stopped while its rows moved into the tables, this one moves
    the rest and returns None.  Loads of other jobs that stopped there are completed first.

    Username clashes are appended to the table ``merge_audit`` there, and source rows that break the
    key rules, which the merge ignores, to ``merge_quarantine``; without ``quarantine`` it copies
    them, each under a key of its own.  The target is checked before
    anything is written.  All new rows are computed and stored aside first, so a job that fails on
    the way leaves the target as it was.
    """
    job = f"merge {source_location} {options}"
    if job in finish_loads(spark, target_location, fmt, progress):
        return None
    target = read_bug_tables(spark, target_location, existing_tables(spark, target_location, BUG_TABLES, fmt), fmt, keep_extra=True)
    with temporary_tables(spark):
        names, extra = existing_tables(spark, source_location, BUG_TABLES, fmt), {}
        if quarantine:
            source, extra["merge_quarantine"] = load_bug_database(spark, source_location, fmt, names, keep_extra=True)
        else:
            source = read_bug_tables(spark, source_location, names, fmt, keep_extra=True)
        result = merge_trackers(source, target, options)
        append_tables({**{name: result.tables[name] for name in WRITE_ORDER if name in result.tables},
                       "merge_audit": result.audit, **extra}, target_location, fmt, job, progress)
    result.audit = spark.read.format(fmt).load(f"{target_location.rstrip('/')}/merge_audit.{fmt}")
    return result


def _remap_duplicates(bug_map: DataFrame, copied: DataFrame) -> DataFrame:
    """Rewrite the copied bugs' duplicate_id (still a source id) through the bug map."""
    return remap_foreign_keys(
        copied.withColumn("duplicate_id", F.when(F.col("duplicate_id") > 0, F.col("duplicate_id"))),
        {"duplicate_id": "bug"}, {"bug": bug_map})
