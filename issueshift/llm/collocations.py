"""Collocations: phrases whose words stand together more often than their parts do elsewhere.

Most word sequences of a corpus are found once, so counting them all would shuffle more data than the
corpus holds.  Candidates are narrowed first, level by level.  A phrase is never more frequent than a
phrase inside it (the Apriori rule), and never more frequent than the cell of a hashed count that it
falls into.  What both leave is a superset of the frequent phrases.  It goes into double-array tries,
which are broadcast, a bounded number of phrases at a time.  Each task then walks the trie from all
places of its texts at once, one word after the other, and counts the phrases that it arrives at; the
tasks' counts add up to exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tries import SYMBOLS, Trie, build_trie
from .words import Spaces, Words, mix, span_codes, words

#: ASCII characters that end a piece of text, and those that separate words within one.
BREAKS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
SLICE_LOG2 = 20
#: Phrases that a task gathers before it hands them on.
HELD_PHRASES = 1 << 20
#: Phrases travel in this many slices (a power of two).
PHRASE_SLICES_LOG2 = 8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Places:
    """Word places of a run of texts: a 64-bit code of language and word for each, and how many words
    follow it in its piece."""
    run: Words
    codes: np.ndarray
    follow: np.ndarray

    def starts(self, size: int) -> np.ndarray:
        """Places where ``size`` words in a row lie in one piece."""
        return np.flatnonzero(self.follow >= size - 1)

    def phrase(self, at: np.ndarray, size: int) -> np.ndarray:
        """A code for the ``size`` words from each place."""
        total = np.full(len(at), size, dtype=np.uint64)
        for k in range(size):
            total = mix(total * _FACTOR + self.codes[at + k])
        return total


def places(batch: pa.RecordBatch) -> Iterator[Places]:
    """The words of ``_text``, with A-Z in lower case, under the languages of ``_lang``."""
    names = batch["_lang"].cast(pa.large_string()).dictionary_encode()
    data = np.frombuffer("".join(names.dictionary.to_pylist()).encode(), dtype=np.uint8)
    ends = np.cumsum([0] + [len(name.encode()) for name in names.dictionary.to_pylist()])
    lang = span_codes(data, ends[:-1], ends[1:])[names.indices.to_numpy()]
    ends_piece = np.zeros(256, dtype=bool)
    ends_piece[list(BREAKS)] = True
    for run in words(batch["_text"], lower=True, spaces=Spaces(SPACES + BREAKS)):
        codes = mix(run.code ^ mix(lang[run.first_text + run.text]))
        breaks = np.concatenate([[0], np.cumsum(ends_piece[run.data])])
        last = np.ones(len(codes), dtype=bool)  # of its piece
        last[:-1] = (breaks[run.start[1:]] != breaks[run.end[:-1]]) | (np.diff(run.text) != 0)
        size = np.diff(np.flatnonzero(last), prepend=-1)
        yield Places(run, codes, np.repeat(np.flatnonzero(last), size) - np.arange(len(codes)))


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, code, word, n`` for every word of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["_lang"]
            for found in places(batch):
                run = found.run
                codes, first, n = np.unique(found.codes, return_index=True, return_counts=True)
                data = run.data + np.uint8(32) * ((run.data >= ord("A")) & (run.data <= ord("Z")))
                start, size = run.start[first], (run.end - run.start)[first]
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
                chars = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
                word = pa.Array.from_buffers(pa.large_string(), len(codes), [None, pa.py_buffer(ends), pa.py_buffer(chars)])
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(run.first_text + run.text[first])), pa.array(codes.view(np.int64)),
                     word.cast(pa.string()), pa.array(n)], ["lang", "code", "word", "n"])

    counts = texts.mapInArrow(count, "lang string, code long, word string, n long")
    return counts.groupBy("lang", "code", "word").agg(F.sum("n").alias("n"))


def _cells(codes: np.ndarray, cells_log2: int) -> np.ndarray:
    return (codes >> np.uint64(64 - cells_log2)).astype(np.int64)


def _holds(bits: np.ndarray, codes: np.ndarray, cells_log2: int) -> np.ndarray:
    cell = _cells(codes, cells_log2)
    return (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)


def _likely(found: Places, size: int, bitmaps: list[np.ndarray], cells_log2: int) -> np.ndarray:
    """Places of phrases of ``size`` words that no bitmap of a part of them rules out."""
    at = found.starts(size)
    for parts, bits in enumerate(bitmaps, start=2):
        for k in range(size - parts + 1):
            at = at[_holds(bits, found.phrase(at + k, parts), cells_log2)]
    return at


def frequent_cells(texts: DataFrame, size: int, least: int, smaller: list[np.ndarray], cells_log2: int) -> np.ndarray:
    """A bitmap of the cells that phrases of ``size`` words fall into ``least`` times or more.  Phrases
    that hold one which ``smaller`` rules out are not counted."""
    slice_log2 = min(SLICE_LOG2, cells_log2)
    shared = texts.sparkSession.sparkContext.broadcast(smaller)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [found.phrase(_likely(found, size, shared.value, cells_log2), size) for found in places(batch)]
            cells = np.sort(_cells(np.concatenate(codes), cells_log2)) if codes else np.zeros(0, np.int64)
            enough = np.concatenate([np.zeros(min(least, len(cells)), bool), cells[least:] == cells[:-least]])
            cells = cells[~enough]  # ``least`` times say all
            slices = cells >> slice_log2
            edges = np.flatnonzero(np.diff(slices, prepend=-1))
            # Steps between sorted cells are small numbers, which compress well.
            inside = np.diff(cells, prepend=0)
            inside[edges] = cells[edges] & ((1 << slice_log2) - 1)
            parts = [p.tobytes() for p in np.split(inside.astype("<u4"), edges[1:])] if len(cells) else []
            yield pa.RecordBatch.from_arrays([pa.array(slices[edges].astype(np.int32)), pa.array(parts, pa.binary())],
                                             ["slice", "steps"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, key = np.zeros(1 << slice_log2, dtype=np.int64), None
        for batch in batches:
            key = batch["slice"][0].as_py() if key is None else key
            for part in batch["steps"]:
                cells = np.cumsum(np.frombuffer(part.as_py(), dtype="<u4"))
                counts += np.bincount(cells, minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key], pa.int32()),
                                          "bits": pa.array([np.packbits(counts >= least).tobytes()], pa.binary())})

    merged = texts.mapInArrow(sketch, "slice int, steps binary").groupBy("slice").applyInArrow(merge, "slice int, bits binary")
    out, width = np.zeros((1 << cells_log2) // 8, dtype=np.uint8), (1 << slice_log2) // 8
    for number, bits in merged.toLocalIterator():  # as large as the bitmap, whatever the corpus
        out[number * width:(number + 1) * width] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of sorted keys by their leading bits: the same phrases of all tasks meet in one of them."""
    edges = np.searchsorted(keys, np.arange(1, 1 << PHRASE_SLICES_LOG2, dtype=np.uint64) << np.uint64(64 - PHRASE_SLICES_LOG2))
    for number, (start, end) in enumerate(zip([0, *edges.tolist()], [*edges.tolist(), len(keys)])):
        if end > start:
            yield number, slice(start, end)


def candidate_phrases(texts: DataFrame, longest: int, bitmaps: list[np.ndarray], cells_log2: int) -> DataFrame:
    """``codes``: the words of each distinct phrase that the bitmaps leave."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmaps)

    def packed(size: int, keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        parts = list(_slices(keys))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(parts), size, dtype=np.int32)), pa.array([n for n, _ in parts], pa.int32()),
             pa.array([codes[part].tobytes() for _, part in parts], pa.binary())], ["size", "slice", "phrases"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {size: (np.zeros(0, np.uint64), np.zeros((0, size), np.uint64)) for size in range(2, longest + 1)}
        for batch in batches:
            for found in places(batch):
                for size, (keys, codes) in held.items():
                    at = _likely(found, size, shared.value[:size - 1], cells_log2)
                    key, first = np.unique(found.phrase(at, size), return_index=True)
                    place = np.searchsorted(keys, key)
                    new = keys[np.minimum(place, len(keys) - 1)] != key if len(keys) else np.ones(len(key), bool)
                    words_ = np.stack([found.codes[at[first[new]] + k] for k in range(size)], axis=1)
                    keys, codes = np.insert(keys, place[new], key[new]), np.insert(codes, place[new], words_, axis=0)
                    if len(keys) >= HELD_PHRASES:
                        yield packed(size, keys, codes)
                        keys, codes = keys[:0], codes[:0]
                    held[size] = keys, codes
        for size, (keys, codes) in held.items():
            yield packed(size, keys, codes)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = None
        for batch in batches:
            size = batch["size"][0].as_py()
            found = [np.frombuffer(part.as_py(), dtype=np.uint64).reshape(-1, size) for part in batch["phrases"]]
            phrases = np.unique(np.concatenate(found if phrases is None else [phrases, *found]), axis=0)
        yield _phrase_rows(phrases)

    return (texts.mapInArrow(collect, "size int, slice int, phrases binary").groupBy("size", "slice")
            .applyInArrow(merge, "codes array<long>"))


def _phrase_rows(phrases: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    ends = pa.array(np.arange(len(phrases) + 1, dtype=np.int32) * phrases.shape[1])
    codes = pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(phrases).ravel().view(np.int64)))
    return pa.RecordBatch.from_arrays([codes, *map(pa.array, columns.values())], ["codes", *columns])


@dataclass(frozen=True)
class PhraseTrie:
    """A trie of phrases of one size whose words are numbered; a number is ``digits`` bytes."""
    phrases: np.ndarray  # word codes, one phrase a row
    final: np.ndarray    # the state that each phrase ends in, rising
    codes: np.ndarray    # all words, sorted; a word's number is its place here
    digits: int
    trie: Trie

    def count(self, found: Places) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` that occur, and how often each does."""
        size = self.phrases.shape[1]
        number = np.minimum(np.searchsorted(self.codes, found.codes), len(self.codes) - 1)
        number[self.codes[number] != found.codes] = -1
        at = found.starts(size)
        for k in range(size):
            at = at[number[at + k] >= 0]
        states = np.zeros(len(at), dtype=np.int64)
        for k in range(size):
            for digit in reversed(range(self.digits)):
                states = self.trie.step(states, number[at + k] >> (8 * digit) & (SYMBOLS - 1))
                at, states = at[states >= 0], states[states >= 0]
        met, n = np.unique(states, return_counts=True)
        return np.searchsorted(self.final, met), n


def phrase_trie(phrases: np.ndarray) -> PhraseTrie:
    codes, number = np.unique(phrases, return_inverse=True)
    number = number.reshape(phrases.shape)
    digits = max(1, -(-(len(codes) - 1).bit_length() // 8))
    keys = np.stack([number[:, k] >> (8 * digit) & (SYMBOLS - 1)
                     for k in range(phrases.shape[1]) for digit in reversed(range(digits))], axis=1)
    order = np.lexsort(keys.T[::-1])
    trie, states = build_trie(keys[order].astype(np.uint8))
    by_state = np.argsort(states[:, -1])
    return PhraseTrie(phrases[order[by_state]], states[by_state, -1], codes, digits, trie)


def count_phrases(texts: DataFrame, candidates: DataFrame, phrases_at_once: int) -> DataFrame:
    """``codes, n`` for all candidates, counted exactly.

    One pass over the texts counts up to about ``phrases_at_once`` phrases of each size, which bounds
    what is broadcast.
    """
    spark = texts.sparkSession
    shards = {size: -(-n // phrases_at_once) for size, n in candidates.groupBy(F.size("codes")).count().collect()}
    total = spark.createDataFrame([], "codes array<long>, n long")
    for shard in range(max(shards.values(), default=0)):
        tries = []
        for size in (size for size, n in shards.items() if shard < n):
            chosen = candidates.filter((F.size("codes") == size) & (F.pmod(F.xxhash64("codes"), F.lit(shards[size])) == shard))
            codes = chosen.toArrow()["codes"].combine_chunks()
            if len(codes):
                tries.append(phrase_trie(codes.flatten().to_numpy().view(np.uint64).reshape(-1, size)))
        total = total.unionByName(_counted(texts, spark.sparkContext.broadcast(tries)))
    return total


def _counted(texts: DataFrame, tries) -> DataFrame:
    """Each task counts all phrases of the tries; its counts travel as slices of one array per trie."""
    step = 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(t.phrases), dtype=np.int64) for t in tries.value]
        for batch in batches:
            for found in places(batch):
                for total, trie in zip(totals, tries.value):
                    which, n = trie.count(found)
                    total[which] += n
        for number, total in enumerate(totals):
            starts = range(0, len(total), step)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), number, dtype=np.int32)), pa.array(list(starts), pa.int32()),
                 pa.array([total[a:a + step].tobytes() for a in starts], pa.binary())], ["trie", "start", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, key = 0, None
        for batch in batches:
            key = (batch["trie"][0].as_py(), batch["start"][0].as_py())
            for part in batch["counts"]:
                total = total + np.frombuffer(part.as_py(), dtype=np.int64)
        yield _phrase_rows(tries.value[key[0]].phrases[key[1]:key[1] + step], n=total)

    return (texts.mapInArrow(count, "trie int, start int, counts binary").groupBy("trie", "start")
            .applyInArrow(add, "codes array<long>, n long"))


def score_phrases(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``codes, a, l, r, score`` of each phrase, cut where it holds together least.

    ``parts`` has the counts of all phrases and words.  A cut into a left part found l times and a right
    part found r times scores a million times a * a / (l * r), rounded down; of equal cuts the first counts.
    """
    cuts = phrases.select("codes", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("codes", 1, F.col("k")).alias("left"),
                       F.slice("codes", F.col("k") + 1, F.size("codes") - F.col("k")).alias("right"))
    cuts = (cuts.join(parts.select(F.col("codes").alias("left"), F.col("n").alias("l")), "left")
            .join(parts.select(F.col("codes").alias("right"), F.col("n").alias("r")), "right"))
    # Decimals of 13 digits hold any count; their products stay below 38 digits.
    a, l, r = (f"cast({c} as decimal(13, 0))" for c in "alr")
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {a} * {a}) div ({l} * {r})")
    return (cuts.groupBy("codes", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("codes", "a", "cut.l", "cut.r", "cut.score"))


def outer_phrases(phrases: DataFrame, longest: int) -> DataFrame:
    """``codes, longer``: for phrases inside others, the count of the most frequent phrase around them."""
    inner = [F.slice("codes", start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    fits = [start + size - 1 for size in range(2, longest) for start in range(1, longest - size + 2)]
    sizes = [size for size in range(2, longest) for _ in range(1, longest - size + 2)]
    pieces = F.array_compact(F.array(*[
        F.when((F.size("codes") >= end) & (F.size("codes") > size), piece) for piece, end, size in zip(inner, fits, sizes)]))
    return phrases.select(F.explode(pieces).alias("codes"), "n").groupBy("codes").agg(F.max("n").alias("longer"))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text", phrases_at_once: int = 1 << 20) -> DataFrame:
    """The ``top`` collocations of each language among phrases of 2 to ``longest`` words that occur
    ``least`` times or more: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts (see ``score_phrases``) and ``n`` all words of
    the language.  A phrase inside a longer one that occurs at least half as often is left out.  Words are
    separated by spaces and tabs, phrases never cross a mark of ``BREAKS``, and A-Z count as lower case.
    Ranks follow score, count and the phrase's bytes.  Texts without a language belong to ``und``; null
    and empty texts have no words; repeated rows count as often as they occur.  Other columns are not read.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("_lang"), F.col(text_col).alias("_text"))
    texts = texts.filter(F.col("_text").isNotNull())
    words_found = materialize(word_counts(texts))
    totals = words_found.groupBy("lang").agg(F.sum("n").alias("n"))
    size = sum(n for _, n in totals.collect())  # one row per language
    cells_log2 = min(max(size.bit_length(), 16), 29)  # one cell per word, up to bitmaps of 64 MB

    bitmaps: list[np.ndarray] = []
    for length in range(2, longest + 1):
        bitmaps.append(frequent_cells(texts, length, least, bitmaps, cells_log2))
    candidates = materialize(candidate_phrases(texts, longest, bitmaps, cells_log2))
    phrases = materialize(count_phrases(texts, candidates, phrases_at_once).filter(F.col("n") >= least))

    frequent = words_found.filter(F.col("n") >= least)
    parts = phrases.unionByName(frequent.select(F.array("code").alias("codes"), "n"))
    scored = score_phrases(phrases, parts).join(outer_phrases(phrases, longest), "codes", "left")
    scored = scored.filter(F.coalesce(100 * F.col("longer") < 50 * F.col("a"), F.lit(True))).drop("longer")
    scored = scored.join(frequent.select(F.col("code").alias("_first"), "lang"), F.col("codes")[0] == F.col("_first"))

    # Only phrases that can still be among the first need their text.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = scored.withColumn("_rank", F.rank().over(best)).filter(F.col("_rank") <= top).drop("_rank", "_first")
    spelled = (scored.select("*", F.posexplode("codes").alias("_at", "code"))
               .join(frequent.select("code", "word"), "code")
               .groupBy("lang", "codes", "a", "l", "r", "score")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "word"))), lambda x: x["word"]), " ")
                    .alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
