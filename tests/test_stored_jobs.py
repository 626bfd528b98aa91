"""Jobs that change a stored database: whole merges and imports, on rows made up for the tests."""

import pytest

from issueshift.operators.dimensions import TargetNotEmpty
from issueshift.operators.keys import TableSpec, copy_table
from issueshift.plans import export, importer, merge
from issueshift.schemas import BUG_TABLES, TICKET_TABLES

# One or two made-up rows per table, by column; columns that are left out are null.
SOURCE = {
    "project": [dict(id=1, name="A"), dict(id=2, name="B")],
    "account": [dict(id=i, username=f"u{i}", email=f"u{i}@example.org", cookie_string=f"c{i}") for i in range(1, 6)],
    "category": [dict(id=1, project_id=1, user_id=1, name="UI")],
    "project_version": [dict(id=1, project_id=1, version="1.0")],
    "bug": [dict(id=i, project_id=i, reporter_id=1, handler_id=2, duplicate_id=0, profile_id=1, category_id=1,
                 bug_text_id=i, status=10) for i in (1, 2)],
    "bug_text": [dict(id=1, description="x"), dict(id=2, description="y")],
    "bugnote": [dict(id=1, bug_id=1, reporter_id=1, bugnote_text_id=1)],
    "bugnote_text": [dict(id=1, note="n")],
    "bug_history": [dict(id=1, bug_id=2, user_id=1, field_name="status")],
    "bug_file": [dict(id=1, bug_id=1, user_id=1, filename="f", content=bytearray(b"x"))],
    "user_profile": [dict(id=1, user_id=3)],
    "tag": [dict(id=1, user_id=4, name="urgent"), dict(id=2, user_id=4, name="A")],
    "bug_tag": [dict(bug_id=1, tag_id=1, user_id=4), dict(bug_id=1, tag_id=2, user_id=4)],
    "bug_monitor": [dict(user_id=5, bug_id=1)],
    "bug_relationship": [dict(id=1, source_bug_id=1, destination_bug_id=2)],
    "bug_revision": [dict(id=1, bug_id=1, bugnote_id=1)],
    "custom_field": [dict(id=1, name="OS", type=0)],
    "custom_field_project": [dict(field_id=1, project_id=1, sequence=3), dict(field_id=1, project_id=2, sequence=4)],
    "custom_field_string": [dict(field_id=1, bug_id=2, value="Linux")],
}
FOREIGN = {
    "bug": {"reporter_id": "account", "handler_id": "account", "bug_text_id": "bug_text", "category_id": "category",
            "profile_id": "user_profile", "project_id": "project"},
    "bugnote": {"bug_id": "bug", "reporter_id": "account", "bugnote_text_id": "bugnote_text"},
    "bug_history": {"bug_id": "bug", "user_id": "account"}, "bug_file": {"bug_id": "bug", "user_id": "account"},
    "user_profile": {"user_id": "account"}, "bug_monitor": {"bug_id": "bug", "user_id": "account"},
    "bug_relationship": {"source_bug_id": "bug", "destination_bug_id": "bug"},
    "bug_revision": {"bug_id": "bug", "bugnote_id": "bugnote"},
    "custom_field_project": {"field_id": "custom_field", "project_id": "project"},
    "custom_field_string": {"field_id": "custom_field", "bug_id": "bug"},
    "bug_tag": {"bug_id": "bug", "tag_id": "tag"},
}


def store(spark, location, tables, schemas):
    for name, rows in tables.items():
        fields = schemas[name].fieldNames()
        spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], schemas[name]).coalesce(1) \
            .write.parquet(f"{location}/{name}.parquet")


def read(spark, location, name):
    return [r.asDict() for r in spark.read.parquet(f"{location}/{name}.parquet").collect()]


def test_merge_into_stored_target_keeps_every_key(spark, tmp_path):
    source, target = f"file://{tmp_path}/source", f"file://{tmp_path}/target"
    store(spark, source, SOURCE, BUG_TABLES)
    store(spark, target, SOURCE, BUG_TABLES)
    options = merge.MergeOptions(project="A", append=True, project_tags=True, now=7)
    with pytest.raises(TargetNotEmpty):
        merge.run_merge(spark, source, target, merge.MergeOptions(project="A"))
    assert {n: len(read(spark, target, n)) for n in SOURCE} == {n: len(r) for n, r in SOURCE.items()}

    merge.run_merge(spark, source, target, options)
    tables = {name: read(spark, target, name) for name in SOURCE}
    ids = {name: [r["id"] for r in rows] for name, rows in tables.items() if "id" in rows[0]}
    assert all(len(set(i)) == len(i) for i in ids.values())
    for table, keys in FOREIGN.items():
        for column, parent in keys.items():
            assert {r[column] for r in tables[table]} <= set(ids[parent]), (table, column)
    assert len(tables["bug"]) == 4 and len(tables["account"]) == 5  # all accounts were there already
    fields = {r["id"]: r["name"] for r in tables["custom_field"]}
    assert sorted(fields.values()) == ["OS", "OS", "Project"]
    values = sorted((fields[r["field_id"]], r["value"]) for r in tables["custom_field_string"] if r["bug_id"] > 2)
    assert values == [("OS", "Linux"), ("Project", "A"), ("Project", "B")]
    assert sorted(r["name"] for r in tables["tag"]) == ["A", "B", "urgent"]


def test_import_appends_to_stored_target(spark, tmp_path):
    source, target = f"file://{tmp_path}/source", f"file://{tmp_path}/target"
    store(spark, target, SOURCE, BUG_TABLES)
    ticket = dict(id=9, type="defect", time=5_000_000, changetime=5_000_000, component="UI", severity="major",
                  priority="high", owner="u2", reporter="new", status="new", summary="s", description="d", keywords="urgent slow")
    change = dict(ticket=9, time=6_000_000, author="u1", field="comment", oldvalue="1", newvalue="hello")
    store(spark, source, {"ticket": [ticket], "ticket_change": [change]}, TICKET_TABLES)
    importer.run_import(spark, source, target, importer.ImportOptions(project="A"))
    bug = next(r for r in read(spark, target, "bug") if r["id"] == 3)
    names = {r["id"]: r["username"] for r in read(spark, target, "account")}
    assert (names[bug["reporter_id"]], names[bug["handler_id"]], bug["project_id"]) == ("new", "u2", 1)
    assert {r["id"]: r["description"] for r in read(spark, target, "bug_text")}[bug["bug_text_id"]] == "d"
    assert [r["note"] for r in read(spark, target, "bugnote_text")].count("hello") == 1
    tags = {r["id"]: r["name"] for r in read(spark, target, "tag")}
    assert sorted(tags[r["tag_id"]] for r in read(spark, target, "bug_tag") if r["bug_id"] == 3) == ["slow", "urgent"]


BROKEN = {"bug": [*SOURCE["bug"], dict(SOURCE["bug"][1], status=20), dict(SOURCE["bug"][0])]}  # 2 conflicts, 1 is repeated


def listed(spark, target, name):
    return sorted((r["table"], r["id"], r["rule"], r["n"]) for r in read(spark, target, name))


def test_export_lists_rows_with_broken_keys(spark, tmp_path):
    source, target = f"file://{tmp_path}/source", f"file://{tmp_path}/target"
    store(spark, source, SOURCE | BROKEN, BUG_TABLES)
    # The made-up bugs lack most of their codes.
    export.run_export(spark, source, target, f"file://{tmp_path}/files", export.ExportOptions(unknown_codes="reject"))
    assert listed(spark, target, "quarantine") == [("bug", 1, "repeated_row", 1), ("bug", 2, "conflicting_key", 2)]


def test_merge_ignores_and_lists_rows_with_broken_keys(spark, tmp_path):
    source, target = f"file://{tmp_path}/source", f"file://{tmp_path}/target"
    store(spark, source, {n: SOURCE[n] for n in ("project", "account", "category", "bug_text")} | BROKEN, BUG_TABLES)
    store(spark, target, {"project": SOURCE["project"]}, BUG_TABLES)
    merge.run_merge(spark, source, target, merge.MergeOptions(project="A"))
    assert listed(spark, target, "merge_quarantine") == [("bug", 1, "repeated_row", 1), ("bug", 2, "conflicting_key", 2)]
    assert len(read(spark, target, "bug")) == 1


def test_copied_rows_that_share_a_key_get_their_own(spark):
    rows = spark.createDataFrame([(5, "a"), (None, "b"), (3, "c"), (5, "d"), (9, "e"), (None, "f")], "id long, v string")
    copied, new_keys = copy_table(rows, TableSpec("t"), {}, offset=10)
    got = {r["v"]: r["id"] for r in copied.collect()}
    assert sorted(got.values()) == list(range(11, 17))
    assert {got["b"], got["f"]} == {11, 12} and got["c"] == 13 and {got["a"], got["d"]} == {14, 15} and got["e"] == 16
    assert sorted(map(tuple, new_keys.collect())) == [(3, 13), (5, 14), (9, 16)]
