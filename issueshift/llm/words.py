"""Words of whole texts as 64-bit fingerprints, computed for many texts at a time.

A word is a run of bytes other than the ASCII white space characters (space and tab to
carriage return).  Texts are read as UTF-8 straight from Arrow buffers; fingerprints of words
and of windows of consecutive words come from prefix sums, so the cost per byte is constant
and no Python object is made per word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds the working memory.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values, by sorting, which is faster here than NumPy's hash table."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


@dataclass(frozen=True)
class Spaces:
    """What separates words: single bytes, and characters of several bytes."""
    single: bytes
    wide: tuple[bytes, ...] = ()

    def mask(self, data: np.ndarray) -> np.ndarray:
        """True for every byte that belongs to a separator."""
        table = np.zeros(256, dtype=bool)
        table[list(self.single)] = True
        out = table[data]
        for lead in {c[0] for c in self.wide}:
            at = np.flatnonzero(data == lead)
            for char in (c for c in self.wide if c[0] == lead and len(at)):
                hit = at[at + len(char) <= len(data)]
                for k in range(1, len(char)):
                    hit = hit[data[hit + k] == char[k]]
                for k in range(len(char)):
                    out[hit + k] = True
        return out


#: Space and tab to carriage return.
ASCII_SPACES = Spaces(b" \t\n\v\f\r")
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]

#: 1 for ASCII letters, 2 for ASCII digits and marks, 0 for all else.
_KINDS = np.array([(1 if chr(c).isalpha() else 2) if 32 < c < 127 else 0 for c in range(256)], dtype=np.uint8)

_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, length: int) -> np.ndarray:
    """Powers 0 .. length-1 of ``base`` modulo 2**64, kept between calls."""
    known = _powers.get(int(base))
    if known is None or len(known) < length:
        steps = np.full(max(length, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps)
    return known[:length]


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


@dataclass
class Words:
    """Words of a run of texts, in text order."""

    first_text: int          # row of the run's first text
    n_texts: int
    data: np.ndarray         # UTF-8 bytes of the run
    start: np.ndarray        # byte position of each word
    end: np.ndarray
    code: np.ndarray         # 64-bit fingerprint of each word
    bounds: np.ndarray       # words of text i are bounds[i] .. bounds[i + 1]
    text_bounds: np.ndarray  # bytes of text i are text_bounds[i] .. text_bounds[i + 1]

    @property
    def text(self) -> np.ndarray:
        """Text number of each word."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every window of ``size`` words inside one text."""
        n = len(self.code)
        if n < size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.code * _power(_WORD_BASE, n), out=sums[1:])
        codes = (sums[size:] - sums[:-size]) * _power(_inverse(_WORD_BASE), n + 1 - size)
        inside = np.ones(n + 1 - size, dtype=bool)
        for back in range(1, size):  # windows that would run over the end of a text
            over = self.bounds[1:-1] - back
            inside[over[(over >= 0) & (over < len(inside))]] = False
        first = np.flatnonzero(inside)
        return first, mix(codes[first] + np.uint64(size))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8), offsets


def text_runs(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about ``chunk_bytes``."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def words(column: pa.Array, lower: bool = False, spaces: Spaces = ASCII_SPACES,
          keep_spaces: bool = False, split_marks: bool = False, whole: tuple[bytes, ...] = (),
          chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a string column, run by run; ``lower`` folds A-Z into a-z first.

    With ``keep_spaces`` the separators before a word belong to it, and separators at the end
    of a text form a last word of their own, so that the words add up to the text.  With
    ``split_marks`` a word also ends where an ASCII letter is followed by an ASCII digit or mark,
    except in runs that hold one of the strings ``whole``.
    """
    for row, data, offsets in text_runs(column, chunk_bytes):
        n = len(data)
        inner = np.zeros(n + 2, dtype=np.int8)
        inner[1:-1] = ~spaces.mask(data)
        step = np.diff(inner)
        start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        cuts = offsets[1:-1]
        cuts = distinct(cuts[(cuts > 0) & (cuts < n)])
        cuts = cuts[(inner[cuts] == 1) & (inner[cuts + 1] == 1)]  # a text ends inside a run
        if len(cuts):
            start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        if split_marks and not any(w in data.tobytes() for w in whole):
            kind = _KINDS[data]
            cuts = np.flatnonzero((kind[1:] == 2) & (kind[:-1] == 1)) + 1
            cuts = cuts[~np.isin(cuts, offsets)]
            start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        if keep_spaces:
            edges = distinct(np.concatenate([end, offsets]))
            start, end = edges[:-1], edges[1:]
        code = span_codes(data, start, end, lower)
        yield Words(row, len(offsets) - 1, data, start, end, code, np.searchsorted(start, offsets), offsets)


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit fingerprints of the byte spans ``start`` to ``end``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _power(_BASE, len(data)), out=sums[1:])
    code = (sums[end] - sums[start]) * _power(_inverse(_BASE), len(data) + 1)[start]
    return mix(code + (end - start).astype(np.uint64))
