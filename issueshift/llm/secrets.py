"""Secrets in texts: known forms, and values that stand where credentials stand and are hard to guess.

Three forms are found by pattern: assignments to names like ``password``, cloud access keys and long
hexadecimal strings.  A pattern cannot tell ``password: changeme`` from a real one, nor does it know
all characters that passwords use.  So every value in a credential context is also rated by the number
of guesses that an attacker would need: the cheapest way to cut it into known words, dates, repeats,
keyboard walks and characters that have to be tried one by one, found by dynamic programming.  Values
that cost enough are reported as ``value``.

Words are known from the corpus itself; one that makes up a share s of all words takes 1/s guesses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import words

#: Kinds of finding, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "value")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Where a credential's value stands: after a name, after ``Bearer``, and before the host of an address.
_CONTEXTS = (
    re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)"""
               r"""["']?[\x20\t]*(?::=|=>|[:=])[\x20\t]*["'`]?([^\s"'`<>]{6,})""", re.I | re.A),
    re.compile(r"\bbearer[\x20\t]+([A-Za-z0-9._~+/=-]{6,})", re.I | re.A),
    re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:([^\s/@]{6,200})@", re.I | re.A),
)
#: One pattern that any text with a finding matches; texts without a match are not looked at further.
_ANY = r"(?i)pass|pwd|secret|token|credential|key|bearer|://|akia|[0-9a-f]{24}"

#: Words that people put into passwords and placeholders, whatever the corpus is about.
COMMON_WORDS = (
    "admin", "changeme", "default", "dummy", "example", "guest", "hello", "here", "iloveyou", "letmein", "login",
    "master", "monkey", "none", "null", "pass", "password", "placeholder", "root", "sample", "secret", "test",
    "token", "user", "value", "welcome", "your",
)
COMMON_WORD_GUESSES = 100
#: Rows of a keyboard, for walks along them.
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
#: Digits and signs that stand for letters.
SUBSTITUTES = str.maketrans("013457@$!", "oleastasi")
LONGEST_WORD = 24

_NEXT_KEY = {pair for row in KEYBOARD_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)\d\d([-./]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-./]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)


def _character_cost(char: str) -> float:
    """Guesses for one character of its class, as a power of ten."""
    if char.isdigit():
        return 1.0
    if "a" <= char <= "z" or "A" <= char <= "Z":
        return log10(26)
    return log10(33) if char.isascii() else 2.0


def guess_cost(value: str, known: Mapping[str, float]) -> float:
    """The least number of guesses for ``value``, as a power of ten.

    ``known`` holds the cost of lower-case words.  The cost of a segmentation is the sum over its
    segments, so the best one up to each place follows from those before it; the work grows with the
    length of the value, not with its square.
    """
    n = len(value)
    lower = value.lower()
    if len(lower) != n:  # a few letters change their length
        lower = value
    plain = lower.translate(SUBSTITUTES)
    best = [0.0] + [float("inf")] * n

    def reach(end: int, cost: float) -> None:
        if cost < best[end]:
            best[end] = cost

    walk_end = repeat_end = 0
    for at in range(n):
        here = best[at]
        reach(at + 1, here + _character_cost(value[at]))
        for end in range(at + 3, min(n, at + LONGEST_WORD) + 1):
            for text, extra in ((lower, 0.0), (plain, 0.6)):
                cost = known.get(text[at:end])
                if cost is not None:
                    reach(end, here + cost + extra + (0.3 if value[at:end] != lower[at:end] else 0.0))
        date = _DATE.match(value, at)
        if date:
            reach(date.end(), here + (log10(120) if date.end() - at == 4 else log10(120 * 365)))
        if at >= walk_end - 1:
            walk_end = at + 1
            while walk_end < n and (lower[walk_end - 1], lower[walk_end]) in _NEXT_KEY:
                walk_end += 1
        if walk_end - at >= 3:  # a starting key, a direction and a length
            reach(walk_end, here + log10(2 * 47 * (walk_end - at)))
        if at >= repeat_end:
            repeat = _REPEAT.match(value, at)
            if repeat and repeat.end() - at >= 3:
                unit = repeat.group(1)
                repeat_end = repeat.end()
                reach(repeat_end, here + sum(map(_character_cost, unit)) + log10((repeat_end - at) // len(unit)))
    return best[n]


def find_spans(text: str, known: Mapping[str, float], least_cost: float) -> list[tuple[int, int, int, float | None]]:
    """``(start, number in KINDS, end, cost)`` of every finding in a text, sorted; end exclusive."""
    found = [(m.start(), 0, m.end(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), None) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None) for m in _HEX.finditer(text)]
    values = {}
    for context in _CONTEXTS:
        for m in context.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            if (m.start(1), len(value)) not in values and len(value) >= 6:
                values[m.start(1), len(value)] = guess_cost(value, known)
    found += [(start, 3, start + size, cost) for (start, size), cost in values.items() if cost >= least_cost]
    return sorted(found, key=lambda x: x[:3])


def common_words(documents: DataFrame, text_col: str = "text", least_share: float = 2e-5) -> dict[str, float]:
    """Guesses, as a power of ten, for each word of letters that makes up at least ``least_share`` of
    all words: 1 / ``least_share`` words at most, however large the corpus is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for run in words(batch["_text"], lower=True):
                _, first, n = np.unique(run.code, return_index=True, return_counts=True)
                data = run.data.tobytes()
                for start, end, times in zip(run.start[first].tolist(), run.end[first].tolist(), n.tolist()):
                    total[""] += times
                    if end - start <= 4 * LONGEST_WORD:
                        word = data[start:end].decode(errors="replace").strip(".,;:!?()").lower()
                        if 3 <= len(word) <= LONGEST_WORD and word.isalpha():
                            total[word] += times
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                             ["word", "n"])

    counts = documents.select(F.col(text_col).alias("_text")).mapInArrow(count, "word string, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).persist()
    try:
        whole = counts.filter("word = ''").first()
        frequent = counts.filter((F.col("word") != "") & (F.col("n") >= least_share * whole["n"])).collect() if whole else []
    finally:
        counts.unpersist()
    known = {word: log10(whole["n"] / n) for word, n in frequent}
    return known | {word: min(known.get(word, 9.0), log10(COMMON_WORD_GUESSES)) for word in COMMON_WORDS}


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_cost: float = 10.0) -> DataFrame:
    """``id_col`` and ``secrets``: an array of ``kind``, ``start``, ``end`` (code points, end exclusive)
    and ``guesses`` (a power of ten, for kind ``value`` only), by start and then kind.

    A value is reported if it takes ``10 ** least_cost`` guesses or more.  Null and empty texts have no
    secrets; repeated rows are searched each.  Other columns are not read.
    """
    known = documents.sparkSession.sparkContext.broadcast(common_words(documents, text_col))
    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("guesses", "double")
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"]
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False)
            for row in np.flatnonzero(likely.to_numpy(zero_copy_only=False)).tolist():
                found[row] = [{"kind": KINDS[k], "start": start, "end": end, "guesses": cost}
                              for start, k, end, cost in find_spans(texts[row].as_py(), known.value, least_cost)]
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(found, pa.list_(kind))], ["_id", "secrets"])

    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = T.StructType([rows.schema["_id"], T.StructField("secrets", T.ArrayType(span))])
    return rows.mapInArrow(search, schema).withColumnRenamed("_id", id_col)
