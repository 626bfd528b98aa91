"""Worked examples of single operators on small frames built here."""

import hashlib

from pyspark.sql import functions as F

from issueshift.functions.changesets import changeset_link
from issueshift.functions.paths import attachment_path
from issueshift.functions.text import compose_description, latin1
from issueshift.functions.times import micros_to_seconds, seconds_to_micros
from issueshift.operators import bugs as bug_ops
from issueshift.operators import history as hist
from issueshift.operators import identity as ident
from issueshift.operators import keys
from issueshift.operators import tickets as tix
from issueshift.operators.dimensions import milestones_by_version

from .conftest import rows
from .helpers import table


def test_shape_tickets_reopened_feature(spark):
    bugs = table(spark, "bug", [dict(id=7, category_id=1, status=90, resolution=30, severity=10, priority=30,
                                     reporter_id=0, handler_id=5, bug_text_id=99, version="1.0",
                                     target_version=None, summary=" s ", date_submitted=10, last_updated=11)])
    cats = table(spark, "category", [dict(id=1, project_id=1, user_id=0, name="UI")])
    users = table(spark, "account", [dict(id=5, username="ann")])
    texts = table(spark, "bug_text", [])
    joined, _ = tix.join_bug_category(bugs, cats)
    decoded, rejected = tix.decode_enums(joined, keep_codes=True)
    assert rejected.count() == 0
    out = tix.shape_tickets(decoded, texts, users, keys.key_map(decoded, "id", 0)).first()
    assert (out.id, out.status, out.resolution, out.type) == (1, "reopened", "", "enhancement")
    assert (out.owner, out.reporter, out.milestone, out.description) == ("ann", "", "1.0", "")
    assert (out.time, out.changetime) == (10_000_000, 11_000_000)


def test_decode_rejects_unknown_codes(spark):
    bugs = table(spark, "bug", [dict(id=1, status=70, resolution=10, severity=10, priority=10),
                                dict(id=2, status=10, resolution=10, severity=10, priority=None),
                                dict(id=3, status=10, resolution=10, severity=10, priority=10)])
    ok, rejected = tix.decode_enums(bugs)
    assert [r.id for r in ok.collect()] == [3]
    assert rows(rejected) == [(1, "status"), (2, "priority")]


def test_version_milestone_option(spark):
    df = spark.createDataFrame([("1.0", None), ("1.0", ""), ("1.0", " "), ("1.0", "2.0")],
                               "version string, target_version string")
    v, m = tix.derive_version_milestone(F.col("version"), F.col("target_version"), ignore_version=True)
    assert [(r.v, r.m) for r in df.select(v.alias("v"), m.alias("m")).collect()] == \
        [("", "1.0"), ("", "1.0"), ("", " "), ("", "2.0")]


def test_compose_description_skips_blank_sections(spark):
    df = spark.createDataFrame([("d", " \n\t", " x"), (None, "s", None)], "d string, s string, a string")
    out = [r[0] for r in df.select(compose_description(F.col("d"), F.col("s"), F.col("a"))).collect()]
    assert out == ["d\n\n=== Additional Information ===\n x", "\n\n=== Steps to Reproduce ===\ns"]


def test_changeset_link_and_band_join(spark):
    notes = table(spark, "bugnote", [dict(id=1, bug_id=5, reporter_id=3, bugnote_text_id=1, date_submitted=100),
                                     dict(id=2, bug_id=6, reporter_id=3, bugnote_text_id=2, date_submitted=100),
                                     dict(id=3, bug_id=7, reporter_id=3, bugnote_text_id=3, date_submitted=100)])
    texts = table(spark, "bugnote_text", [dict(id=1, note="n"), dict(id=2, note="n"), dict(id=3, note=None)])
    history = table(spark, "bug_history", [
        dict(id=10, bug_id=5, user_id=3, field_name="source_changeset_attached", new_value="p main abc",
             date_modified=101),
        dict(id=9, bug_id=5, user_id=3, field_name="Source_Changeset_Attached", new_value="broken",
             date_modified=100),
        dict(id=11, bug_id=6, user_id=3, field_name="source_changeset_attached", new_value="p main abc",
             date_modified=102),
        dict(id=12, bug_id=6, user_id=4, field_name="source_changeset_attached", new_value="p main abc",
             date_modified=100),
        dict(id=13, bug_id=7, user_id=3, field_name="source_changeset_attached", new_value="q dev d1",
             date_modified=99),
        dict(id=14, bug_id=7, user_id=3, field_name="source_changeset_attached", new_value="q dev d0",
             date_modified=101)])
    out = {r.note_id: (r.event_id, r.text) for r in hist.link_changesets(notes, texts, history).collect()}
    assert out[1] == (10, "n\n\np [/browser/?rev=abc main] [abc]")
    assert out[2] == (None, "n")
    assert out[3] == (13, "\n\nq [/browser/?rev=d1 dev] [d1]")
    link = spark.createDataFrame([("a  b\tc",), ("a b",), (None,)], "v string").select(
        changeset_link(F.col("v"))).collect()
    assert [r[0] for r in link] == ["a [/browser/?rev=c b] [c]", None, None]


def test_decode_change_values(spark):
    history = table(spark, "bug_history", [
        dict(id=1, field_name="Status", old_value="70", new_value="90"),
        dict(id=2, field_name="priority", old_value="35", new_value="10"),
        dict(id=3, field_name="handler_id", old_value="0", new_value="5"),
        dict(id=4, field_name="handler_id", old_value="abc", new_value="6"),
        dict(id=5, field_name="summary", old_value=None, new_value="x"),
        dict(id=6, field_name="status", old_value="80", new_value="90")])
    users = table(spark, "account", [dict(id=5, username="ann")])
    kept, rejected = hist.decode_change_values(history, users)
    got = {r.id: (r.field, r.old_value, r.new_value) for r in kept.collect()}
    assert got == {1: ("status", "70", "closed"), 3: ("handler_id", "", "ann"),
                   4: ("handler_id", "", ""), 5: ("summary", None, "x"), 6: ("status", "closed", "closed")}
    assert rows(rejected) == [(2, "priority")]
    assert [r.id for r in hist.drop_noop_changes(kept).collect()] == [1, 3, 5]


def test_status_keyword_changes_golden(spark):
    history = table(spark, "bug_history", [
        dict(id=1, bug_id=1, user_id=0, field_name="status", old_value="40", new_value="20", date_modified=1),
        dict(id=2, bug_id=1, user_id=0, field_name="STATUS", old_value="60", new_value="80", date_modified=2),
        dict(id=3, bug_id=1, user_id=0, field_name="status", old_value="80", new_value="90", date_modified=3)])
    users = table(spark, "account", [])
    out = [(r.id, r.oldvalue, r.newvalue) for r in
           hist.status_keyword_changes(history, users).orderBy("id").collect()]
    assert out == [(1, "CONFIRMED", "FEEDBACK"), (2, "FEEDBACK QA", "FEEDBACK RESOLVED"),
                   (3, "FEEDBACK RESOLVED", "FEEDBACK")]


def test_decollide_cascades(spark):
    df = spark.createDataFrame([(1, "f", 100, 1), (1, "f", 100, 2), (1, "f", 101, 3), (1, "g", 100, 4),
                                (2, "f", 100, 5), (2, "f", 100, 6), (2, "f", 100, 7), (2, "f", 100, 8)],
                               "t long, field string, time long, id long")
    out = hist.decollide_timestamps(df, ["t", "field"], "time", ("id",))
    assert {r.id: r.new_time for r in out.collect()} == {1: 100, 2: 101, 3: 102, 4: 100, 5: 100, 6: 101,
                                                         7: 102, 8: 103}


def test_replay_last_write_wins(spark):
    tickets = spark.createDataFrame([(1, "reopened", ""), (2, "new", "")],
                                    "id long, status string, keywords string")
    log = spark.createDataFrame([(1, "status", "assigned", 5, 3, 1), (1, "status", "closed", 4, 3, 2),
                                 (1, "comment", "hi", 9, 0, 1), (1, "keywords", "QA", 5, 2, 3)],
                                "ticket long, field string, newvalue string, time long, rank int, source_id long")
    out = hist.replay_changes(tickets, log, columns=("status", "keywords"))
    assert rows(out) == [(1, "assigned", "QA"), (2, "new", "")]


def test_attachment_path_and_hashes(spark):
    df = spark.createDataFrame([(1, "a b.txt"), (2, ".hidden"), (3, "noext"), (4, "dir/x.tar.gz")],
                               "id long, f string")
    got = [r[0] for r in df.select(attachment_path(F.col("id"), F.col("f"))).collect()]
    assert got[0] == ("files/attachments/ticket/356/356a192b7913b04c54574d18c28d46e6395428ab/"
                      "19d703abd2b95c3b09fa03ea5e030f8f590c3b6c.txt")
    h2 = hashlib.sha1(b"2").hexdigest()
    assert got[1] == f"files/attachments/ticket/{h2[:3]}/{h2}/{hashlib.sha1(b'.hidden').hexdigest()}"
    assert got[2].endswith(hashlib.sha1(b"noext").hexdigest())
    assert got[3].endswith(".gz")


def test_milestone_completed(spark):
    versions = table(spark, "project_version", [dict(id=1, version="v", date_order=5, released=0, obsolete=1),
                                                dict(id=2, version="v", date_order=9, released=0, obsolete=0),
                                                dict(id=3, version="w", date_order=7, released=0, obsolete=0)])
    assert rows(milestones_by_version(versions)) == [("v", 5_000_000, 5_000_000), ("w", 7_000_000, None)]


def test_encode_defaults_and_times(spark):
    tickets = table(spark, "ticket", [dict(id=1, status="new", resolution=None, severity=None, priority="urgent",
                                           type="feature request", time=1_999_999, changetime=-1),
                                      dict(id=2, status="new", resolution="later", severity="blocker",
                                           priority="none", type="Feature")])
    ok, rejected = bug_ops.encode_enums(tickets)
    assert rows(ok, ["id", "status", "resolution", "severity", "priority"]) == [(1, 10, 10, 50, 50)]
    assert rows(rejected) == [(2, "resolution,severity")]
    t = tickets.select(micros_to_seconds(F.col("time")).alias("a"), micros_to_seconds(F.col("changetime")).alias("b"),
                       seconds_to_micros(F.lit(2_000_000_000)).alias("c")).first()
    assert (t.a, t.b, t.c) == (1, -1, 2_000_000_000_000_000)
    sev = tickets.select(bug_ops.derive_feature_severity(F.col("type"), F.lit(50)).alias("s")).collect()
    assert [r.s for r in sev] == [10, 50]


def test_latin1_and_keywords(spark):
    df = spark.createDataFrame([(1, "é€😀", "a  b,c\tx a")], "id long, d string, keywords string")
    assert df.select(latin1(F.col("d"))).first()[0] == "é??"
    assert rows(ident.explode_keywords(df)) == [(1, 0, "a"), (1, 2, "b,c\tx"), (1, 3, "a")]


def test_remap_foreign_keys_and_self_reference(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (3, 0), (4, None)], "id long, k long")
    m = spark.createDataFrame([(5, 105)], "old_id long, new_id long")
    assert rows(keys.remap_column(df, "k", m)) == [(1, 105), (2, 0), (3, 0), (4, 0)]
    bugs = spark.createDataFrame([(1, 2), (2, 0), (3, 9)], "id long, duplicate_id long")
    bmap = bugs.select(F.col("id").alias("old_id"), (F.col("id") + 100).alias("new_id"))
    out = keys.remap_self_reference(bugs, bmap).select("new_id", "duplicate_id")
    assert rows(out) == [(101, 102), (102, 0), (103, 0)]


def test_merge_on_natural_key_golden(spark):
    src = spark.createDataFrame([(1, "UI"), (2, "DB"), (3, "DB")], "id long, name string")
    tgt = spark.createDataFrame([(9, "UI")], "id long, name string")
    out = keys.merge_on_natural_key(src, tgt, ["name"], 9)
    assert rows(out) == [(1, 9, False), (2, 10, True), (3, 10, False)]


def test_route_owner_change(spark):
    changes = table(spark, "ticket_change", [dict(ticket=1, time=3_000_000, author="bob", field="owner",
                                                  oldvalue=None, newvalue="ann"),
                                             dict(ticket=1, time=3_000_000, author="bob", field="priority",
                                                  oldvalue="lowest", newvalue="high"),
                                             dict(ticket=1, time=4_000_000, author="bob", field="cc",
                                                  oldvalue="", newvalue="x")])
    users = spark.createDataFrame([("ann", 7), ("bob", 8)], "name string, user_id long")
    bmap = spark.createDataFrame([(1, 50)], "old_id long, new_id long")
    out, rejected = bug_ops.route_changes(changes, bmap, users)
    assert rows(out.drop("ticket", "time", "field")) == [(50, 8, "handler_id", "0", "7", 0, 3)]
    assert rejected.count() == 1


def test_copies_of_a_status_event_keep_their_fold_order(spark):
    # Two copies of one status event (same id and second) emit different keyword changes:
    # the first copy's change keeps the second, the second copy's moves one second later,
    # however the rows are partitioned.
    rec = dict(id=5, bug_id=1, user_id=0, field_name="status", old_value="40", new_value="20",
               date_modified=100)
    history = table(spark, "bug_history", [rec, rec])
    keywords = hist.status_keyword_changes(history, table(spark, "account", []))
    log = keywords.select("bug_id", "field", "time", "oldvalue", "newvalue", F.lit(2).alias("rank"),
                          F.col("id").alias("source_id"), F.col("seq").alias("sub_order"))
    for parts in (1, 3):
        out = hist.decollide_timestamps(log.repartition(parts), ["bug_id", "field"], "time",
                                        ("rank", "source_id", "sub_order"), partitions=parts)
        got = sorted((r.new_time, r.oldvalue, r.newvalue) for r in out.collect())
        assert got == [(100, "CONFIRMED", "FEEDBACK"), (101, "FEEDBACK CONFIRMED", "FEEDBACK")]


def test_lookups_without_a_key_under_shuffle_joins(spark):
    """With broadcasting off, rows naming nobody join on spread keys and still find nothing."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        users = table(spark, "account", [dict(id=0, username="zero"), dict(id=7, username="ann"),
                                         dict(id=-3, username="neg")])
        rows_in = spark.createDataFrame([(1, 7), (2, 0), (3, None), (4, 99), (5, -3)],
                                        "id long, handler_id long")
        got = {r.id: r.owner for r in
               tix.resolve_logins(rows_in, users, {"owner": "handler_id"}).collect()}
        assert got == {1: "ann", 2: "", 3: "", 4: "", 5: "neg"}

        mapping = spark.createDataFrame([(0, 100), (7, 107)], "old_id long, new_id long")
        remapped = {r.id: r.handler_id for r in keys.remap_column(rows_in, "handler_id", mapping).collect()}
        assert remapped == {1: 107, 2: 100, 3: 0, 4: 0, 5: 0}

        names = spark.createDataFrame([(1, "ann"), (2, ""), (3, None), (4, "bob")], "id long, owner string")
        user_map = spark.createDataFrame([("ann", 7), ("bob", 8)], "name string, user_id long")
        ids = {r.id: r.owner_id for r in ident.user_id_of(names, "owner", user_map, "owner_id").collect()}
        assert ids == {1: 7, 2: 0, 3: 0, 4: 8}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
