"""Whole jobs on the sample databases: row accounting, key rules and written output."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from issueshift.operators import identity as ident
from issueshift.plans import catalog
from issueshift.plans import export as exp
from issueshift.plans import importer as imp
from issueshift.plans import merge as mrg
from issueshift.sources import sinks
from issueshift.sources.tables import SchemaError, load_ticket_database, read_bug_tables, read_table

from .helpers import table


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_export_accounts_for_every_bug(spark, medium):
    src = catalog._export_source(spark, medium)
    decoded, no_cat, rejected = exp.exported_bugs(src)
    assert decoded.count() + no_cat.count() + rejected.count() == src["bug"].count()
    result = exp.export_tickets(src)
    ids = sorted(r.id for r in result.ticket.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    log = result.ticket_change
    assert log.groupBy("ticket", "field", "time").count().filter("count > 1").count() == 0
    assert log.join(result.ticket.select(F.col("id").alias("ticket")), "ticket", "left_anti").count() == 0


def test_export_replay_matches_sequential_replay(spark, medium):
    result = exp.export_tickets(catalog._export_source(spark, medium))
    base = {r.id: r.asDict() for r in result.base_tickets.drop("bug_id").collect()}
    latest = {}
    cols = set(base[next(iter(base))]) - {"id", "time", "changetime"}
    for r in result.log.select("ticket", "field", "newvalue", "new_time", "rank", "source_id").collect():
        if r.field in cols:
            key = (r.ticket, r.field)
            order = (r.new_time, r.rank, r.source_id)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, r.newvalue)
    for (ticket, field), (_, value) in latest.items():
        base[ticket][field] = value
    got = {r.id: r.asDict() for r in result.ticket.collect()}
    assert got == base


def test_export_writes_attachment_blobs(spark, small, tmp_path):
    result = exp.export_tickets(catalog._export_source(spark, small))
    written, failed = exp.write_attachments(result, str(tmp_path))
    assert failed.count() == 0
    blobs = {r.path: bytes(r.content) for r in result.attachments.select("path", "content").collect()}
    for r in written.select("path").collect():
        with open(tmp_path / r.path, "rb") as f:
            assert f.read() == blobs[r.path]
    assert written.count() == len(blobs)


def test_export_refuses_non_empty_target(spark, small):
    src = catalog._export_source(spark, small)
    target = {"ticket": read_table(spark, small, "ticket")}
    with pytest.raises(Exception, match="append"):
        exp.export_tickets(src, target, exp.ExportOptions())
    appended = exp.export_tickets(src, target, exp.ExportOptions(append=True))
    top = target["ticket"].agg(F.max("id")).first()[0]
    assert appended.ticket.agg(F.min("id")).first()[0] == top + 1


def test_import_keys_are_fresh_and_resolved(spark, medium):
    r = catalog._run_import(spark, medium)
    bug = read_table(spark, medium, "bug")
    top = bug.agg(F.max("id")).first()[0]
    ids = sorted(x.id for x in r.bug.select("id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    accounts = read_table(spark, medium, "account").select("id").unionByName(r.account.select("id"))
    for col in ("reporter_id", "handler_id"):
        missing = r.bug.filter(F.col(col) != 0).join(accounts.withColumnRenamed("id", col), col, "left_anti")
        assert missing.count() == 0
    cats = read_table(spark, medium, "category").select("id").unionByName(r.category.select("id"))
    assert r.bug.join(cats.withColumnRenamed("id", "category_id"), "category_id", "left_anti").count() == 0
    assert r.bug_tag.groupBy("bug_id", "tag_id").count().filter("count > 1").count() == 0
    hist_ids = [x.id for x in r.bug_history.select("id").collect()]
    assert len(set(hist_ids)) == len(hist_ids)


def test_credentials_format_and_uniqueness(spark, small):
    users = read_table(spark, small, "account")
    new = spark.createDataFrame([(10_000 + i,) for i in range(200)], "user_id long")
    creds = ident.provision_credentials(new, users).collect()
    assert len(creds) == 200
    assert all(len(c.password) == 32 and all(ch in "0123456789abcdef" for ch in c.password) for c in creds)
    assert all(len(c.cookie_string) == 64 and c.cookie_string.isalnum() for c in creds)
    cookies = {c.cookie_string for c in creds}
    assert len(cookies) == 200
    assert not cookies & {r.cookie_string for r in users.select("cookie_string").collect()}


def test_merge_rewrites_every_key(spark, medium):
    src = read_bug_tables(spark, medium)
    result = mrg.merge_trackers(src, catalog._merge_target(spark), mrg.MergeOptions(project="Merged"))
    t = result.tables
    assert t["bug"].filter(F.col("project_id") != 1).count() == 0
    bug_ids = t["bug"].select(F.col("id").alias("k"))
    for name, col in (("bugnote", "bug_id"), ("bug_history", "bug_id"), ("bug_file", "bug_id")):
        dangling = t[name].filter(F.col(col) != 0).join(bug_ids.withColumnRenamed("k", col), col, "left_anti")
        assert dangling.count() == 0
    events = src["bug_history"].distinct().count()  # exact repeats are copied once
    assert t["bug_history"].count() == events
    assert t["bug_history"].select("id").distinct().count() == events
    users = t["account"].select(F.col("id").alias("reporter_id"))
    assert t["bug"].filter("reporter_id != 0").join(users, "reporter_id", "left_anti").count() == 0


def test_merge_copies_different_rows_that_share_an_id(spark, small):
    src = dict(read_bug_tables(spark, small))
    wanted = {}
    for name in ("bugnote", "bug_history"):
        rows, some = src[name], src[name].orderBy("id").limit(3)
        wanted[name] = rows.distinct().count() + 6
        src[name] = (rows.unionByName(some).unionByName(some.withColumn("bug_id", F.lit(0).cast("long")))
                     .unionByName(some.withColumn("id", F.lit(None).cast("long"))))
    tables = mrg.merge_trackers(src, catalog._merge_target(spark), mrg.MergeOptions(project="Merged")).tables
    for name, n in wanted.items():
        assert [tables[name].count(), tables[name].select("id").distinct().count()] == [n, n]


def test_ticket_quarantine(spark, tmp_path):
    location = str(tmp_path)
    tickets = table(spark, "ticket", [dict(id=1, summary="a"), dict(id=1, summary="b"), dict(id=2),
                                      dict(id=None)])
    changes = table(spark, "ticket_change", [dict(ticket=2, time=1, field="status", newvalue="x"),
                                             dict(ticket=2, time=1, field="status", newvalue="y"),
                                             dict(ticket=3, time=1, field="status", newvalue="x"),
                                             dict(ticket=2, time=None, field="status", newvalue="x")])
    sinks.write_tables({"ticket": tickets, "ticket_change": changes}, location)
    clean, found = load_ticket_database(spark, location)
    got = Counter((r.table, r.ticket, r.time, r.rule, r.n) for r in found.collect())
    assert got == Counter([("ticket", 1, None, "conflicting_key", 2), ("ticket", None, None, "null_key", 1),
                           ("ticket_change", 2, 1, "conflicting_key", 2),
                           ("ticket_change", 2, None, "null_key", 1),
                           ("ticket_change", 3, 1, "orphan", 1)])
    assert [r.id for r in clean["ticket"].collect()] == [2]
    assert clean["ticket_change"].count() == 0


def test_schema_check_fails_on_wrong_type(spark, tmp_path):
    spark.createDataFrame([("1", "x")], "id string, name string").write.parquet(str(tmp_path / "project.parquet"))
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), "project")


def test_sinks_round_trip(spark, small, tmp_path):
    location = str(tmp_path)
    tickets = read_table(spark, small, "ticket")
    sinks.write_tables({"ticket": tickets}, location)
    back = sinks.sink_append(tickets.select("id", "summary"), location, "ticket")
    assert back.count() == 2 * tickets.count()
    assert back.filter(F.col("type").isNull()).count() == tickets.count()
    replaced = sinks.sink_replace_table(back.select("id").distinct(), location, "ticket")
    assert replaced.columns == ["id"] and replaced.count() == tickets.count()
    cleaned = sinks.clean_target(spark, location, ["ticket"]).collect()
    assert [(r.table, r.rows) for r in cleaned] == [("ticket", 0)]
    assert spark.read.parquet(f"{location}/ticket.parquet").columns == ["id"]


def test_attachment_sink_first_id_per_path(spark, tmp_path):
    files = spark.createDataFrame([(2, "a/x", b"two"), (1, "a/x", b"one"), (3, "b/y", None), (4, "c", b"")],
                                  "id long, path string, content binary")
    manifest = {r.id: (r.bytes, r.ok) for r in sinks.sink_attachment_files(files, str(tmp_path)).collect()}
    assert manifest == {1: (3, True), 2: (None, False), 4: (0, True)}
    assert (tmp_path / "a" / "x").read_bytes() == b"one"
    assert not [p for p in tmp_path.rglob("*.part")]


def test_attachment_sink_resolves_uri_roots(spark, tmp_path):
    """A root given as a ``file:`` URI (as checkpoint folders are named) is the folder it
    names, not a relative folder called ``file:``."""
    files = spark.createDataFrame([(1, "a/one.txt", bytearray(b"one")), (2, "b/two.txt", bytearray(b"two"))],
                                  "id long, path string, content binary")
    root = tmp_path / "out"
    manifest = {r.id: r.ok for r in sinks.sink_attachment_files(files, f"file:{root}").collect()}
    assert manifest == {1: True, 2: True}
    assert (root / "a" / "one.txt").read_bytes() == b"one"
    assert (root / "b" / "two.txt").read_bytes() == b"two"
    assert not os.path.exists(os.path.abspath(f"file:{root}"))


def test_roots_on_s3_get_the_scheme_that_arrow_knows():
    assert sinks.arrow_uri("s3a://bucket/files") == sinks.arrow_uri("s3n://bucket/files") == "s3://bucket/files"
    assert sinks.arrow_uri("hdfs://host/s3a://x") == "hdfs://host/s3a://x"
