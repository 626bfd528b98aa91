"""Change-log work: bug history -> ticket change rows, and ticket replay.

Bug history rows carry numeric codes and user ids as text; ticket change rows carry
labels and usernames.  The export builds four kinds of change row (note comments,
changeset comments, keyword changes, field changes), unions them, moves colliding
changes to the next free second and replays the result onto the base tickets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from .. import vocab
from ..functions.changesets import changeset_link
from ..functions.enums import integer_code, integer_text, literal_map, lookup
from ..session import materialize
from .scan import (carried, drop_carries, fold_slices, index_and_running_max, local_window,
                   no_carries, one_slice, slice_groups, split_busy, with_carries)
from .tickets import resolve_logins

CHANGE_COLUMNS = ("bug_id", "time", "author", "field", "oldvalue", "newvalue")

#: Seconds of history that :func:`decollide_timestamps` scans at a time, 30 days.
PERIOD = 30 * 86_400


def lower_field(col: str = "field_name") -> Column:
    return F.lower(F.col(col))


def rename_change_fields(history: DataFrame, renames: Mapping[str, str] = vocab.FIELD_RENAMES,
                         source: str = "field_name", out: str = "field") -> DataFrame:
    """``out`` = lower-cased field name, renamed to its ticket field where the map says so."""
    lowered = F.lower(F.col(source))
    return history.withColumn(out, F.coalesce(F.try_element_at(literal_map(renames), lowered),
                                              lowered))


def drop_ignored_changes(history: DataFrame, fields: Sequence[str] = vocab.IGNORED_FIELDS,
                         prefixes: Sequence[str] = vocab.IGNORED_FIELD_PREFIXES,
                         source: str = "field_name") -> DataFrame:
    """Drop rows whose lower-cased field has no ticket counterpart (NULL fields too)."""
    lowered = F.lower(F.col(source))
    keep = lowered.isNotNull() & ~lowered.isin(list(fields))
    for prefix in prefixes:
        keep = keep & ~lowered.startswith(prefix)
    return history.filter(keep)


_CODE_FIELDS = {"priority": vocab.PRIORITY_LABELS, "resolution": vocab.RESOLUTION_LABELS,
                "severity": vocab.SEVERITY_LABELS}

_CODED_VALUES = {**_CODE_FIELDS, "status": vocab.STATUS_LABELS}


def _with_labels(changes: DataFrame) -> DataFrame:
    """Add ``_old_value_label`` and ``_new_value_label``: the label of the code in each value of a coded
    field, NULL for other fields and for anything but a known code.

    The labels are joined, not computed, because the optimizer repeats a computed column in every
    filter on it, and the JVM runs a stage uncompiled when its code grows too long.
    """
    labels = changes.sparkSession.createDataFrame(
        [(name, code, label) for name, codes in _CODED_VALUES.items() for code, label in codes.items()],
        "_vl_field string, _vl_code int, _vl_label string")
    for side in ("old_value", "new_value"):
        known_codes = F.broadcast(labels.select("_vl_field", "_vl_code", F.col("_vl_label").alias(f"_{side}_label")))
        code = F.when(F.col("field").isin(list(_CODED_VALUES)), integer_code(F.col(side)))
        changes = (changes.withColumn("_code", code)
                   .join(known_codes, (F.col("field") == F.col("_vl_field")) & (F.col("_code") == F.col("_vl_code")), "left")
                   .drop("_code", "_vl_field", "_vl_code"))
    return changes


def decode_change_values(history: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode old and new values by the lower-cased field.

    status: known codes become labels, anything else keeps its raw text.  priority,
    resolution, severity: both values must be known codes, or the row is rejected.
    handler_id: username of the account ('' for 0, NULL, unknown or non-integer).
    Other fields keep their values.  Returns ``(kept, rejected)``; kept rows carry
    ``field`` (lower-cased) and decoded ``old_value``/``new_value``; rejected rows are
    ``(source_id, detail)``.
    """
    labelled = F.col("_old_value_label").isNotNull() & F.col("_new_value_label").isNotNull()
    valid = F.coalesce(~F.col("field").isin(list(_CODE_FIELDS)), F.lit(True)) | labelled
    flagged = _with_labels(history.withColumn("field", lower_field())).withColumn("_valid", valid)
    rejected = flagged.filter(~F.col("_valid")).select(
        F.col("id").alias("source_id"), F.col("field").alias("detail"))
    kept = flagged.filter(F.col("_valid")).drop("_valid")

    is_handler = F.col("field") == "handler_id"
    for side in ("old_value", "new_value"):
        kept = kept.withColumn(f"_{side}_uid", F.when(is_handler, integer_text(F.col(side))))
    kept = resolve_logins(kept, users, {"_old_login": "_old_value_uid",
                                        "_new_login": "_new_value_uid"})
    decoded = {}
    for side, login in (("old_value", "_old_login"), ("new_value", "_new_login")):
        decoded[side] = F.when(is_handler, F.col(login)).otherwise(F.coalesce(F.col(f"_{side}_label"), F.col(side)))
    kept = kept.withColumns(decoded)
    kept = kept.drop("_old_value_uid", "_new_value_uid", "_old_login", "_new_login",
                     "_old_value_label", "_new_value_label")
    return kept, rejected


def drop_noop_changes(changes: DataFrame, old: str = "old_value", new: str = "new_value") -> DataFrame:
    """Drop changes whose decoded old and new values are equal (two NULLs are equal)."""
    return changes.filter(~F.col(old).eqNullSafe(F.col(new)))


def with_links(history: DataFrame) -> DataFrame:
    """Add ``link``, the wiki link of each well-formed changeset event (NULL for all other rows)."""
    return history.withColumn("link", F.when(lower_field() == vocab.CHANGESET_FIELD, changeset_link(F.col("new_value"))))


def _linked_events(history: DataFrame) -> DataFrame:
    """Well-formed changeset events with their ``link``, which the history may carry already."""
    events = history if "link" in history.columns else with_links(history)
    return events.filter(F.col("link").isNotNull())


def changeset_comments(history: DataFrame, users: DataFrame) -> DataFrame:
    """Wiki comments for well-formed changeset events: ``id, bug_id, time, author, field,
    oldvalue, newvalue``.  Malformed values are skipped; repeats are kept."""
    events = resolve_logins(_linked_events(history), users, {"author": "user_id"})
    return events.select("id", "bug_id", F.col("date_modified").alias("time"), "author",
                         F.lit("comment").alias("field"), F.lit("").alias("oldvalue"),
                         F.col("link").alias("newvalue"))


def notes_to_comments(notes: DataFrame, texts: DataFrame, users: DataFrame) -> DataFrame:
    """Comment changes from notes joined (inner) to their text: ``note_id, bug_id, time,
    author, field, oldvalue, newvalue``."""
    t = texts.select(F.col("id").alias("_nt_id"), F.col("note"))
    joined = notes.join(t, F.col("bugnote_text_id") == F.col("_nt_id"), "inner")
    joined = resolve_logins(joined, users, {"author": "reporter_id"})
    return joined.select(F.col("id").alias("note_id"), "bug_id",
                         F.col("date_submitted").alias("time"), "author",
                         F.lit("comment").alias("field"), F.lit("").alias("oldvalue"),
                         F.coalesce(F.col("note"), F.lit("")).alias("newvalue"))


def link_changesets(notes: DataFrame, texts: DataFrame, history: DataFrame,
                    tolerance: int = 2) -> DataFrame:
    """Band join of notes to changeset events of the same user on the same bug.

    A candidate lies strictly less than ``tolerance`` seconds from the note; the lowest
    history id wins and its link is appended after a blank line.  Instead of pairing
    notes with events (quadratic on a busy bug), each event is reduced to the lowest id
    per (bug, user, second), then fanned out to the ``2*tolerance-1`` note seconds it can
    serve and reduced again, so the note side joins a table unique on its key.
    Output: ``note_id, bug_id, event_id, text, reporter_id, date_submitted``, and ``author`` if the
    notes carry it.
    """
    events = (_linked_events(history).groupBy("bug_id", "user_id", "date_modified")
              .agg(F.min(F.struct("id", F.col("link").alias("_link"))).alias("_ev")))
    offsets = F.array(*[F.lit(d) for d in range(-(tolerance - 1), tolerance)])
    reach = (events.withColumn("_d", F.explode(offsets))
             .select(F.col("bug_id").alias("_ev_bug"), F.col("user_id").alias("_ev_user"),
                     (F.col("date_modified") + F.col("_d")).alias("_ev_sec"), "_ev")
             .groupBy("_ev_bug", "_ev_user", "_ev_sec").agg(F.min("_ev").alias("_ev")))
    t = texts.select(F.col("id").alias("_nt_id"), F.col("note"))
    # Texts come last, so that they cross one shuffle only.
    out = (notes.join(reach, (F.col("bug_id") == F.col("_ev_bug"))
                      & (F.col("reporter_id") == F.col("_ev_user"))
                      & (F.col("date_submitted") == F.col("_ev_sec")), "left")
           .join(t, F.col("bugnote_text_id") == F.col("_nt_id"), "inner"))
    note = F.coalesce(F.col("note"), F.lit(""))
    return out.select(
        F.col("id").alias("note_id"), "bug_id", F.col("_ev.id").alias("event_id"),
        F.when(F.col("_ev").isNull(), note)
        .otherwise(F.concat(note, F.lit("\n\n"), F.col("_ev._link"))).alias("text"),
        "reporter_id", "date_submitted", *[c for c in notes.columns if c == "author"])


def linking_notes(comments: DataFrame, linked: DataFrame) -> DataFrame:
    """Add ``note_id`` to changeset comments: the lowest note of the same second to which
    :func:`link_changesets` appended this very event (NULL if none), so that the comment would
    only repeat the note's link."""
    notes = (linked.filter(F.col("event_id").isNotNull())
             .groupBy(F.col("event_id").alias("id"), F.col("date_submitted").alias("time"))
             .agg(F.min("note_id").alias("note_id")))
    return comments.join(notes, ["id", "time"], "left")


def status_keyword_changes(history: DataFrame, users: DataFrame,
                           keywords: Mapping[int, str] = vocab.STATUS_KEYWORDS,
                           partitions: int | None = None) -> DataFrame:
    """Keyword changes that keep the finer bug status visible on the ticket.

    Per bug, status events in (date_modified, id) order maintain an ordered keyword
    list S: the old code's keyword R is removed and the new code's keyword A appended
    if missing; a change ``old = S + R (if missing) -> new S`` is emitted when the two
    ordered lists differ.

    Instead of folding a collected list per bug, each keyword's presence (its last
    add/remove touch) and append position (the last event that appended it) are
    running "last non-NULL" scans: one pass finds each event's position and the touches
    before it, a second the append positions.  Both are windows over the bug's events.  Bugs
    with more events than one task should hold (all bugs, if ``partitions`` is given) run
    as sliced scans instead, so that a huge history is spread over many tasks.
    Output: ``bug_id, id, time, author, field, oldvalue, newvalue, seq``; ``seq`` is the
    event's position in its bug's status history, which orders the changes that copies of
    one event (same id and time) emit.
    """
    ev = history.filter(lower_field() == "status").select(
        "id", "bug_id", "user_id", "date_modified", *[c for c in history.columns if c == "author"],
        lookup(keywords, integer_code(F.col("old_value"))).alias("_r"),
        lookup(keywords, integer_code(F.col("new_value"))).alias("_a"))
    usual, busy = (None, ev) if partitions else split_busy(ev, ["bug_id"])
    words = sorted(set(keywords.values()))
    parts = [_fold_keywords(rows, words, sliced, partitions)
             for rows, sliced in ((usual, False), (busy, True)) if rows is not None]
    ev = resolve_logins(reduce(DataFrame.unionByName, parts), users, {"author": "user_id"})
    return ev.select("bug_id", "id", F.col("date_modified").alias("time"), "author",
                     F.lit("keywords").alias("field"),
                     F.array_join("_old", " ").alias("oldvalue"),
                     F.array_join("_after", " ").alias("newvalue"),
                     F.col("_seq").alias("seq"))


def _fold_keywords(ev: DataFrame, words: Sequence[str], sliced: bool, partitions: int | None) -> DataFrame:
    """Status events that change their bug's keyword list, with the lists ``_old`` and ``_after`` and
    the event's position ``_seq``."""
    group, order = ["bug_id"], ["date_modified", "id"]
    w = local_window(group, order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    # Pass 1: positions and touches (add 'a' / remove 'r') per keyword.
    local = (slice_groups(ev, group, order, partitions) if sliced else one_slice(ev)).withColumn(
        "_li", F.row_number().over(w).cast("long"))
    touches = {}
    for i, word in enumerate(words):
        adds = F.coalesce(F.col("_a") == word, F.lit(False))
        removes = F.coalesce(F.col("_r") == word, F.lit(False)) & ~adds
        touches[f"_t{i}"] = F.when(adds, F.lit("a")).when(removes, F.lit("r"))
    local = local.withColumns(touches).withColumns({
        name: col for i, _ in enumerate(words)
        for name, col in ((f"_lpt{i}", F.last(f"_t{i}", ignorenulls=True).over(before)),
                          (f"_lct{i}", F.last(f"_t{i}", ignorenulls=True).over(upto)))})
    if sliced:
        local = materialize(local)
    stats = {"n": F.col("_li"), **{f"t{i}": F.col(f"_lct{i}") for i in range(len(words))}}

    def extend(carry, s):
        if carry is None:
            return dict(s)
        return {"n": carry["n"] + s["n"],
                **{f"t{i}": s[f"t{i}"] if s[f"t{i}"] is not None else carry[f"t{i}"]
                   for i in range(len(words))}}

    types = {"n": LongType(), **{f"t{i}": StringType() for i in range(len(words))}}
    local = with_carries(local, fold_slices(local, group, order, stats, extend, types), group) if sliced \
        else no_carries(local, types)
    seq = F.col("_li") + F.coalesce(carried("n"), F.lit(0))
    filled = {"_seq": seq.cast("long")}
    for i, _ in enumerate(words):
        touch = carried(f"t{i}")
        filled[f"_pt{i}"] = F.coalesce(F.col(f"_lpt{i}"), touch)
        filled[f"_ct{i}"] = F.coalesce(F.col(f"_lct{i}"), touch)
    local = drop_carries(local.withColumns(filled))
    appended = {}
    for i, word in enumerate(words):
        appends = (F.col(f"_t{i}") == "a") & (F.coalesce(F.col("_r") == word, F.lit(False))
                                              | F.col(f"_pt{i}").isNull() | (F.col(f"_pt{i}") == "r"))
        appended[f"_as{i}"] = F.when(appends, F.col("_seq"))
    local = local.withColumns(appended)

    # Pass 2: append positions, over the same slices.  Its input is materialized and its
    # order unique, so the summary job and the output compute the same values without
    # writing this pass out as well.
    local = local.withColumns({
        name: col for i, _ in enumerate(words)
        for name, col in ((f"_lpp{i}", F.last(f"_as{i}", ignorenulls=True).over(before)),
                          (f"_lcp{i}", F.last(f"_as{i}", ignorenulls=True).over(upto)))})
    stats = {f"p{i}": F.col(f"_lcp{i}") for i in range(len(words))}

    def latest(carry, s):
        if carry is None:
            return dict(s)
        return {k: s[k] if s[k] is not None else carry[k] for k in s}

    types = {f"p{i}": LongType() for i in range(len(words))}
    local = with_carries(local, fold_slices(local, group, order, stats, latest, types), group) if sliced \
        else no_carries(local, types)
    positions = {}
    for i, _ in enumerate(words):
        pos = carried(f"p{i}")
        positions[f"_pp{i}"] = F.coalesce(F.col(f"_lpp{i}"), pos)
        positions[f"_cp{i}"] = F.coalesce(F.col(f"_lcp{i}"), pos)
    local = drop_carries(local.withColumns(positions))

    def listed(touch: str, pos: str) -> Column:
        entries = F.array(*[F.when(F.col(f"{touch}{i}") == "a",
                                   F.struct(F.col(f"{pos}{i}").alias("p"), F.lit(w).alias("w")))
                            for i, w in enumerate(words)])
        return F.transform(F.array_sort(F.filter(entries, lambda e: e.isNotNull())),
                           lambda e: e["w"])

    ev = local.withColumn("_before", listed("_pt", "_pp")).withColumn("_after", listed("_ct", "_cp"))
    old = F.when(F.col("_r").isNotNull() & ~F.array_contains(F.col("_before"), F.col("_r")),
                 F.concat(F.col("_before"), F.array(F.col("_r")))).otherwise(F.col("_before"))
    return ev.withColumn("_old", old).filter(F.col("_old") != F.col("_after")).select(
        "id", "bug_id", "user_id", "date_modified", *[c for c in ev.columns if c == "author"], "_old", "_after", "_seq")


def field_changes(history: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Field-change rows of the export: drop ignored fields, decode, drop no-ops, rename.

    Returns ``(changes, rejected)``; changes are ``id, bug_id, time, author, field,
    oldvalue, newvalue`` with ticket field names.
    """
    kept, rejected = decode_change_values(drop_ignored_changes(history), users)
    kept = drop_noop_changes(kept)
    kept = rename_change_fields(kept, source="field")
    kept = resolve_logins(kept, users, {"author": "user_id"})
    return kept.select("id", "bug_id", F.col("date_modified").alias("time"), "author", "field",
                       F.col("old_value").alias("oldvalue"),
                       F.col("new_value").alias("newvalue")), rejected


def union_change_log(notes: DataFrame, changesets: DataFrame, keywords: DataFrame,
                     changes: DataFrame) -> DataFrame:
    """UNION ALL of the four kinds of change row, tagged with ``rank`` (0-3, in argument
    order) and ``source_id`` so that later steps can order them deterministically.

    ``sub_order`` breaks the remaining ties: the keyword fold's event position (copies of
    one status event emit different keyword changes), 0 for the other kinds, whose copies
    are identical rows.
    """
    parts = []
    for rank, (df, id_col) in enumerate(((notes, "note_id"), (changesets, "id"),
                                         (keywords, "id"), (changes, "id"))):
        sub = F.col("seq") if "seq" in df.columns else F.lit(0)
        parts.append(df.select(*CHANGE_COLUMNS, F.lit(rank).alias("rank"),
                               F.col(id_col).alias("source_id"), sub.cast("long").alias("sub_order")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decollide_timestamps(changes: DataFrame, keys: Sequence[str], time_col: str = "time",
                         order_by: Sequence[str] = ("rank", "source_id"),
                         out: str = "new_time", partitions: int | None = None) -> DataFrame:
    """Move each change to the next free second of its (keys) group, cascading.

    Within a group ordered by (time, order_by), row i gets
    ``new_i = max(t_i, new_{i-1} + 1)``, which unrolls to ``i + max_{j<=i}(t_j - j)``:
    a position and one running maximum.

    Each :data:`PERIOD` of a group is scanned by itself, so a busy ticket is spread over many
    tasks, and the result is stored.  That is the whole answer unless changes are moved past the end
    of their period, where they can push later ones; groups with such changes (all groups, if
    ``partitions`` is given) are scanned again as a whole, in slices.
    """
    if partitions:
        return _decollide_slices(changes, keys, time_col, order_by, out, partitions)
    period = F.floor(F.col(time_col) / PERIOD)
    w = Window.partitionBy(*keys, "_dc_p").orderBy(time_col, *order_by)
    index = F.row_number().over(w)
    moved = materialize(changes.withColumn("_dc_p", period).withColumn("_dc_i", index.cast("long")).withColumn(
        out, F.col("_dc_i") + F.max(F.col(time_col) - F.col("_dc_i")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_dc_p", "_dc_i"))
    late = moved.filter(F.floor(F.col(out) / PERIOD) > period).select(*[F.col(k).alias(f"_dc_{k}") for k in keys]).distinct()
    if late.isEmpty():
        return moved
    late = materialize(late)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_dc_{k}")) for k in keys])
    again = _decollide_slices(moved.drop(out).join(late, same, "left_semi"), keys, time_col, order_by, out)
    return moved.join(late, same, "left_anti").unionByName(again)


def _decollide_slices(changes: DataFrame, keys: Sequence[str], time_col: str, order_by: Sequence[str], out: str,
                      partitions: int | None = None) -> DataFrame:
    scanned = index_and_running_max(changes, keys, [time_col, *order_by], F.col(time_col),
                                    index="_dc_i", running="_dc_m", partitions=partitions)
    return scanned.withColumn(out, F.col("_dc_i") + F.col("_dc_m")).drop("_dc_i", "_dc_m")


def reject_collisions(changes: DataFrame, keys: Sequence[str], time_col: str = "time",
                      order_by: Sequence[str] = ("rank", "source_id"), out: str = "kept") -> DataFrame:
    """Mark changes whose (keys, second) is already taken instead of moving them.

    ``out`` is true for the first change in ``order_by`` order and false for the others.
    """
    same_second = Window.partitionBy(*keys, time_col).orderBy(*order_by)
    return changes.withColumn(out, F.row_number().over(same_second) == 1)


def sequence_events(df: DataFrame, key: str, order_by: Sequence[str], out: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """1-based position of each row within ``key`` in ``order_by`` order (sliced scan)."""
    return index_and_running_max(df, [key], order_by, None, index=out, partitions=partitions)


def replay_changes(tickets: DataFrame, log: DataFrame, columns: Sequence[str] = vocab.REPLAYED_COLUMNS,
                   ticket_col: str = "ticket",
                   order_by: Sequence[str] = ("time", "rank", "source_id")) -> DataFrame:
    """Apply the change log to the tickets: per ticket and column, the latest change wins.

    One partial aggregate per ticket (``max_by`` of the new value over the ordering,
    one slot per replayable column), so a busy ticket is combined map-side, then a
    left join onto the tickets.  Comments and fields that are not ticket columns
    replace nothing.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = [F.max_by(F.struct(F.col("newvalue").alias("v")),
                     F.when(F.col("field") == c, order)).alias(f"_rp_{c}") for c in columns]
    latest = (log.filter(F.col("field").isin(list(columns)))
              .groupBy(F.col(ticket_col).alias("_rp_ticket")).agg(*aggs))
    out = tickets.join(latest, F.col("id") == F.col("_rp_ticket"), "left")
    for c in columns:
        out = out.withColumn(c, F.when(F.col(f"_rp_{c}").isNotNull(), F.col(f"_rp_{c}.v"))
                             .otherwise(F.col(c)))
    return out.drop("_rp_ticket", *[f"_rp_{c}" for c in columns])
