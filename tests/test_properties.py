"""Operators checked against straightforward sequential versions on generated input."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from issueshift import vocab
from issueshift.operators import history as hist
from issueshift.operators import keys
from issueshift.operators.scan import split_busy

from .helpers import table


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 62), max_value=2 ** 62), min_size=0, max_size=300, unique=True),
       st.integers(min_value=0, max_value=10 ** 12), st.integers(min_value=1, max_value=7))
def test_assign_keys_dense_unique_ordered(spark, ids, offset, parts):
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    out = sorted((r.k, r.new_id) for r in keys.assign_keys(df, ["k"], offset, partitions=parts).collect())
    assert [n for _, n in out] == list(range(offset + 1, offset + 1 + len(ids)))


def test_assign_keys_repeatable_across_partitionings(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"))
    a = {r.k: r.new_id for r in keys.assign_keys(df, ["k"], 0, partitions=3).collect()}
    b = {r.k: r.new_id for r in keys.assign_keys(df.repartition(11), ["k"], 0, partitions=5).collect()}
    assert a == b


def _sequential_decollide(rows):
    """Reference loop: each change moves to the next free second of its group."""
    out, taken = {}, {}
    for g, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        last = taken.get(g)
        new = t if last is None or t > last else last + 1
        taken[g] = new
        out[i] = new
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20)), min_size=1, max_size=120))
def test_decollide_matches_sequential_loop(spark, pairs):
    rows = [(g, t, i) for i, (g, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g long, time long, id long")
    out = {r.id: r.new_time for r in hist.decollide_timestamps(df, ["g"], "time", ("id",)).collect()}
    assert out == _sequential_decollide(rows)
    again = hist.decollide_timestamps(
        hist.decollide_timestamps(df, ["g"], "time", ("id",)).drop("time").withColumnRenamed("new_time", "time"),
        ["g"], "time", ("id",))
    assert all(r.time == r.new_time for r in again.collect())


def _sequential_keywords(events):
    """Reference fold of the status keyword list over (time, id)-ordered events of one bug."""
    state, out = [], []
    for hid, old, new in events:
        r = vocab.STATUS_KEYWORDS.get(int(old)) if old and old.lstrip("+-").isdigit() else None
        a = vocab.STATUS_KEYWORDS.get(int(new)) if new and new.lstrip("+-").isdigit() else None
        before = state + ([r] if r and r not in state else [])
        state = [k for k in state if k != r]
        if a and a not in state:
            state = state + [a]
        if before != state:
            out.append((hid, " ".join(before), " ".join(state)))
    return out


def test_status_keywords_match_sequential_fold(spark):
    rnd = random.Random(7)
    codes = ["10", "20", "30", "40", "50", "60", "80", "90", "70", "abc", None]
    recs, expected = [], []
    hid = 0
    for bug in range(40):
        events = []
        for _ in range(rnd.randint(0, 12)):
            hid += 1
            old, new = rnd.choice(codes), rnd.choice(codes)
            t = rnd.randint(0, 5)
            recs.append(dict(id=hid, bug_id=bug, user_id=0, field_name=rnd.choice(["status", "Status"]),
                             old_value=old, new_value=new, date_modified=t))
            events.append((t, hid, old, new))
        events.sort()
        expected += [(bug,) + e for e in _sequential_keywords([(h, o, n) for _, h, o, n in events])]
    history = table(spark, "bug_history", recs)
    got = hist.status_keyword_changes(history, table(spark, "account", []))
    assert sorted((r.bug_id, r.id, r.oldvalue, r.newvalue) for r in got.collect()) == sorted(expected)


def test_hot_group_is_sliced_and_matches_sequential(spark):
    rnd = random.Random(3)
    rows = [(0, rnd.randint(0, 400), i) for i in range(3000)] + [(1, rnd.randint(0, 5), 3000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "g long, time long, id long")
    out = hist.decollide_timestamps(df, ["g"], "time", ("id",), partitions=9)
    assert {r.id: r.new_time for r in out.collect()} == _sequential_decollide(rows)
    seq = hist.sequence_events(df, "g", ["time", "id"], partitions=9)
    expected = {}
    for g in (0, 1):
        ordered = sorted((t, i) for gg, t, i in rows if gg == g)
        expected.update({i: n for n, (_, i) in enumerate(ordered, start=1)})
    assert {r.id: r.seq for r in seq.collect()} == expected


def test_hot_bug_keyword_fold_is_sliced(spark):
    rnd = random.Random(11)
    codes = ["10", "20", "30", "40", "60", "80", "90"]
    recs, events = [], []
    for hid in range(1, 1500):
        old, new, t = rnd.choice(codes), rnd.choice(codes), rnd.randint(0, 300)
        recs.append(dict(id=hid, bug_id=1, user_id=0, field_name="status", old_value=old, new_value=new,
                         date_modified=t))
        events.append((t, hid, old, new))
    events.sort()
    expected = [(1,) + e for e in _sequential_keywords([(h, o, n) for _, h, o, n in events])]
    got = hist.status_keyword_changes(table(spark, "bug_history", recs), table(spark, "account", []),
                                      partitions=7)
    assert sorted((r.bug_id, r.id, r.oldvalue, r.newvalue) for r in got.collect()) == sorted(expected)


def test_changes_moved_past_the_end_of_a_period_push_those_after_it(spark):
    end = hist.PERIOD
    pushed = [(i, "a", end - 1 + i // 5) for i in range(10)]  # five changes in each of the two seconds around it
    apart = [(100 + i, "b", end + i) for i in range(3)]
    df = spark.createDataFrame(pushed + apart, "id long, g string, time long")
    out = {r.id: r.new_time for r in hist.decollide_timestamps(df, ["g"], "time", ("id",)).collect()}
    assert out == {**{i: end - 1 + i for i in range(10)}, **{100 + i: end + i for i in range(3)}}


def test_only_groups_with_many_rows_are_scanned_in_slices(spark):
    df = spark.createDataFrame([(1, i) for i in range(9)] + [(2, 0), (None, 0)], "g long, i long")
    usual, busy = split_busy(df, ["g"], most=5)
    assert {r.g for r in usual.collect()} == {2, None} and {r.g for r in busy.collect()} == {1}
    assert split_busy(df, ["g"])[1] is None
