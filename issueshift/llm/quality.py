"""Quality rules learned as a decision list.

Sequential covering: a rule is a conjunction of thresholds on text statistics.  It grows by the
threshold that separates rejected from accepted texts best, is pruned on rows that it wasn't grown
on, and is kept if nearly all texts that it covers there deserve rejection.  The texts that it
covers are set aside, and the next rule is learned on the rest.  The result is an ordered list of
readable conditions, applied as one Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .samples import smallest_hashes
from .words import Words, distinct, mix, span_codes, words

SYMBOLS = b"#*$%&|<>"

#: Counts of one text, in the order of the columns that ``text_statistics`` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated_words(run: Words, size: int = 3) -> np.ndarray:
    """True for every word in a window of ``size`` words found twice or more in its text."""
    first, codes = run.windows(size)
    keys = mix(codes ^ mix(run.text[first].astype(np.uint64) + np.uint64(1)))
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(run.code) + size, dtype=bool)
    at = first[count[which] > 1]
    for k in range(size):
        repeated[at + k] = True
    return repeated[:len(run.code)]


def _repeated_lines(run: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    n = len(run.data)
    breaks = np.flatnonzero(run.data == ord("\n"))
    start = distinct(np.concatenate([run.text_bounds[:-1], breaks + 1]))
    start = start[start < n]
    end = np.append(start[1:], n)
    end = end - (run.data[end - 1] == ord("\n"))  # without the line break itself
    wordy = np.searchsorted(run.start, end) > np.searchsorted(run.start, start)
    start, end = start[wordy], end[wordy]
    text = np.searchsorted(run.text_bounds, start, side="right") - 1
    keys = mix(span_codes(run.data, start, end) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    earliest = np.unique(keys, return_index=True)[1]
    return np.bincount(text, minlength=run.n_texts) - np.bincount(text[earliest], minlength=run.n_texts)


def count_statistics(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, one array per name in ``COUNTS``) for runs of whole texts."""
    symbol, upper = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    upper[ord("A"):ord("Z") + 1] = True
    mark = np.zeros(256, dtype=bool)
    mark[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
    for run in words(column):
        begins = (run.data & 0xC0) != 0x80  # the first byte of each character
        chars = np.concatenate([[0], np.cumsum(begins, dtype=np.int64)])
        in_words = np.concatenate([[0], np.cumsum(chars[run.end] - chars[run.start])])[run.bounds]
        yield run.first_text, [
            np.diff(run.bounds), np.diff(in_words), _per_text(symbol[run.data], run.text_bounds), _repeated_lines(run),
            _per_text(_repeated_words(run), run.bounds), _per_text(upper[run.data], run.text_bounds),
            _per_text(mark[run.data], run.text_bounds)]


def text_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: Sequence[str] = ()) -> DataFrame:
    """``id_col``, the columns in ``keep`` and the counts of the whole text, all long:

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the characters ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in a
    window of three that is found twice or more; ``n_upper``, letters A-Z; ``n_marks``, ASCII
    punctuation.  Null and empty texts have zeros.  Other columns are dropped, so names cannot clash.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in count_statistics(batch["_text"]):
                yield pa.RecordBatch.from_arrays([batch["_row"].slice(row, len(counts[0])), *map(pa.array, counts)],
                                                 ["_row", *COUNTS])

    rows = documents.select(F.struct(id_col, *keep).alias("_row"), F.col(text_col).alias("_text"))
    schema = T.StructType([rows.schema["_row"], *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return rows.mapInArrow(count, schema).select("_row.*", *COUNTS)


#: What rules test: each is a share of the text, so that it doesn't depend on length.
MEASURES = {
    "word_length": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"), "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"), "mark_share": ("n_marks", "word_chars"),
}


def measure(name: str) -> Column:
    part, whole = MEASURES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.measure] > self.limit if self.above else rows[self.measure] <= self.limit

    def column(self) -> Column:
        value = measure(self.measure)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _precision(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = _covers(rule, rows, len(bad))
    return (bad & covered).sum() / (covered.sum() + 1)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, max_rules: int = 20,
                max_conditions: int = 4, limits: int = 64) -> list[Rule]:
    """Rules that reject texts, in the order in which they were learned."""
    rules: list[Rule] = []
    left, fold = np.ones(len(bad), dtype=bool), np.arange(len(bad)) % 3 == 0
    while len(rules) < max_rules:
        grow, prune = left & ~fold, left & fold
        rule: Rule = ()
        covered = grow.copy()
        while len(rule) < max_conditions and (covered & ~bad).any() and (covered & bad).any():
            p, n = (covered & bad).sum(), covered.sum()
            best = (0.0, None)
            for name, values in rows.items():
                for limit in np.unique(np.quantile(values[covered], np.linspace(0, 1, limits), method="lower")):
                    for above in (True, False):
                        inside = covered & Condition(name, above, float(limit)).holds(rows)
                        hits = (inside & bad).sum()
                        if hits:
                            gain = hits * (np.log2(hits / inside.sum()) - np.log2(p / n))
                            best = max(best, (gain, Condition(name, above, float(limit))), key=lambda x: x[0])
            if best[1] is None:
                break
            rule = (*rule, best[1])
            covered &= best[1].holds(rows)
        held_out = {k: v[prune] for k, v in rows.items()}
        while len(rule) > 1 and _precision(rule[:-1], held_out, bad[prune]) >= _precision(rule, held_out, bad[prune]):
            rule = rule[:-1]
        if not rule or _precision(rule, held_out, bad[prune]) < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, rows, len(bad))
    return rules


def fit_rules(statistics: DataFrame, good: Column, max_rows: int = 20_000, order: str = "doc_id", **settings) -> list[Rule]:
    """Learn rules from labelled rows of ``text_statistics``.

    At most about ``max_rows`` of them are used, drawn by a hash of ``order``.  Rows whose label is
    null take no part; without labels there are no rules.
    """
    labelled = statistics.select(order, good.cast("boolean").alias("_good"), *[measure(m).alias(m) for m in MEASURES])
    labelled = labelled.filter(F.col("_good").isNotNull())
    rows = smallest_hashes(labelled, max_rows, order).toPandas()
    if rows.empty:
        return []
    return learn_rules({m: rows[m].to_numpy(dtype=float) for m in MEASURES}, ~rows["_good"].to_numpy(dtype=bool), **settings)


def accepted(rules: Sequence[Rule]) -> Column:
    """The decision list as an expression over ``text_statistics``: the first rule that holds
    rejects the text, and what no rule covers is accepted."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, F.lit(False)).otherwise(verdict)
    return verdict
