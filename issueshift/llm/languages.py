"""Language identification with Bloom filters that answer for all languages at once.

The filter is a table of cells with one bit per language, in columns of up to 64.  The n-grams that are common in a
language set its bit in a few cells chosen by hashes.  To look an n-gram up, the same cells are
combined with AND: what is left are the languages that hold it, with rare false positives.  A text
belongs to the language that holds most of its n-grams, after the expected number of false positives
is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_runs

#: Bytes in an n-gram.
SIZE = 4
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[*range(0x09, 0x0E)]] = 32
_LETTERS = np.array([chr(c).isalpha() and c < 128 for c in range(256)])


def ngrams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte, A-Z folded and white space made one character."""
    folded = _LOWER[data].astype(np.uint32)
    n = max(len(data) - SIZE + 1, 0)
    return folded[:n] | folded[1:n + 1] << 8 | folded[2:n + 2] << 16 | folded[3:n + 3] << 24


def _text_ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, n-grams, bounds) for runs of texts; none runs over the end of a text."""
    for row, data, offsets in text_runs(column):
        found = ngrams(data)
        inside = np.ones(len(found), dtype=bool)
        for back in range(1, SIZE):
            over = offsets[1:-1] - back
            inside[over[(over >= 0) & (over < len(found))]] = False
        yield row, found[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, len(found))]


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    cells: np.ndarray  # one bit per language; a row for every 64 languages

    @cached_property
    def false_positives(self) -> np.ndarray:
        """Per language, the chance that an n-gram it doesn't hold seems to be held."""
        return np.array([self.bit(self.cells, i).mean() ** len(_HASHES) for i in range(len(self.languages))])

    @staticmethod
    def bit(masks: Sequence[np.ndarray], language: int) -> np.ndarray:
        column, place = masks[language // 64], language % 64
        return (column >> column.dtype.type(place)) & column.dtype.type(1)

    def at(self, found: np.ndarray) -> Iterator[np.ndarray]:
        shift = np.uint32(32 - self.cells.shape[1].bit_length() + 1)
        for factor in _HASHES:
            mixed = (found ^ (found >> np.uint32(15))) * factor
            yield (mixed ^ (mixed >> np.uint32(13))) * factor >> shift

    def holding(self, found: np.ndarray) -> list[np.ndarray]:
        """Languages of each n-gram as bits, 64 languages at a time."""
        places = list(self.at(found))
        return [reduce(np.bitwise_and, (column[at] for at in places)) for column in self.cells]

    def shares(self, column: pa.Array) -> np.ndarray:
        """Share of each text's n-grams that each language holds, false positives taken off."""
        out = np.zeros((len(column), len(self.languages)))
        wrong = self.false_positives
        for row, found, bounds in _text_ngrams(column):
            masks, count = self.holding(found), np.maximum(np.diff(bounds), 1)
            for i in range(len(self.languages)):
                hits = np.concatenate([[0], np.cumsum(self.bit(masks, i), dtype=np.int64)])
                share = np.diff(hits[bounds]) / count
                out[row:row + len(count), i] = np.clip((share - wrong[i]) / (1 - wrong[i]), 0, 1)
        return out


def fit_languages(documents: DataFrame, training: Column, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id", documents_per_language: int = 4000, share_of_best: float = 0.25,
                  least: int = 3, cells: int = 1 << 20) -> LanguageFilter:
    """Build the filter from the documents for which ``training`` holds.

    About ``documents_per_language`` are drawn per language by a hash of ``id_col``.  An n-gram
    belongs to a language where it was seen ``least`` times or more and is at least
    ``share_of_best`` as frequent as in the language where it is most frequent.
    """
    known = documents.filter(training & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:  # nothing to learn from: every text is undetermined
        return LanguageFilter(("und",), np.zeros((1, cells), dtype=np.uint8))
    rank = F.pmod(F.xxhash64(id_col, F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, documents_per_language / n)]), F.col(lang_col))
    number = F.array_position(F.array(*map(F.lit, languages)), F.col(lang_col)) - 1
    sample = known.filter(rank < share).select(number.cast("int").alias("_lang"), F.col(text_col).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["_lang"].to_numpy()
            for row, found, bounds in _text_ngrams(batch["_text"]):
                own = np.repeat(lang[row:row + len(bounds) - 1], np.diff(bounds)).astype(np.uint64)
                keys, n = np.unique(own << np.uint64(32) | found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(32)).astype(np.int32)),
                                                  pa.array(keys.astype(np.uint32).astype(np.int64)), pa.array(n)], ["lang", "ngram", "n"])

    counts = (sample.mapInArrow(count, "lang int, ngram long, n long").groupBy("lang", "ngram")
              .agg(F.sum("n").alias("n")).filter(F.col("n") >= least).toPandas())  # bounded by the sample
    rate = counts["n"] / counts.groupby("lang")["n"].transform("sum")
    counts = counts[rate >= share_of_best * rate.groupby(counts["ngram"]).transform("max")]
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if min(len(languages), 64) <= np.iinfo(k).bits)
    table = LanguageFilter(languages, np.zeros((-(-len(languages) // 64), cells), dtype=kind))
    column, place = np.divmod(counts["lang"].to_numpy().astype(np.uint64), np.uint64(64))
    for at in table.at(counts["ngram"].to_numpy().astype(np.uint32)):
        np.bitwise_or.at(table.cells, (column.astype(np.int64), at), np.left_shift(1, place, dtype=np.uint64).astype(kind))
    return table


def _with_letters(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter.  Only texts without an ASCII letter are read one by one."""
    out = np.zeros(len(column), dtype=bool)
    for row, data, offsets in text_runs(column):
        before = np.concatenate([[0], np.cumsum(_LETTERS[data])])[offsets]
        out[row:row + len(offsets) - 1] = np.diff(before) > 0
    for i in np.flatnonzero(~out).tolist():
        out[i] = any(map(str.isalpha, column[i].as_py() or ""))
    return out


def identify_languages(documents: DataFrame, table: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1: the corrected share of n-grams that the
    language holds) of each whole text.

    Texts that are null or have no letter are ``und`` with score 0.  Ties, and texts too short for an
    n-gram, go to the first language by name.  No other column is read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*table.languages, "und"], dtype=object)
        for batch in batches:
            shares = table.shares(batch["_text"])
            best = shares.argmax(axis=1)
            score = shares[np.arange(len(best)), best]
            bare = ~_with_letters(batch["_text"])  # phone numbers and rules can be common n-grams of a language
            best[bare], score[bare] = len(table.languages), 0.0
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                             ["_id", "lang_pred", "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(predict, f"_id {kind}, lang_pred string, score double").withColumnRenamed("_id", id_col))
