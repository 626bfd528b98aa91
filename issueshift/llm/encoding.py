"""Token ids of whole texts, with each distinct word encoded once.

The public tokenizers split a text into pieces before merging, and no merge crosses the point
between a word and the white space after it, or between a letter and a mark after it.  So a text's
ids are the ids of its words, each taken with the white space before it, one after the other.  A worker keeps the ids of the words
that it has met, up to a fixed number, and puts the ids of a text together from them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from .words import CHUNK_BYTES, Spaces, Words, mix, words

#: Every character that the split patterns of the tokenizers call white space.
UNICODE_SPACES = Spaces(b" \t\n\v\f\r", tuple(
    chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

_FIRST_WORD = np.uint64(0x632BE59BD9B4E019)
_RECENT_BITS = 21


class WordEncoder:
    """Ids of whole texts from an ``encode`` function for lists of short strings.

    ``text_prefix`` is put before the first word of each text.  ``keep_spaces`` is false for
    vocabularies without white space.  ``split_marks`` and ``whole`` are those of ``words``.  At most ``max_words`` distinct
    words are kept; beyond it the memory starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], spaces: Spaces = UNICODE_SPACES,
                 text_prefix: str = "", keep_spaces: bool = True,
                 split_marks: bool = False, whole: tuple[bytes, ...] = (), max_words: int = 1_500_000):
        self._encode, self._spaces, self._prefix, self._max = encode, spaces, text_prefix, max_words
        self._how = {"spaces": spaces, "keep_spaces": keep_spaces, "split_marks": split_marks, "whole": whole}
        self._forget()

    def _forget(self) -> None:
        # Codes of all words kept, sorted, and their slots: 12 bytes a word, a tenth of what a dict takes.
        self._codes, self._slots = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)
        # The words met last, each at the place that its code names; others are looked up in _codes.
        self._recent = np.zeros(1 << _RECENT_BITS, dtype=np.uint64)
        self._recent_slots = np.zeros(1 << _RECENT_BITS, dtype=np.uint32)
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 14, dtype=np.int64)  # slot s holds ids _ends[s - 1] .. _ends[s]
        self._n = 1

    def _learn(self, texts: list[str]) -> None:
        found = self._encode(texts)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ends = self._ends[self._n - 1] + np.cumsum(counts)
        while ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while self._n + len(found) > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[self._ends[self._n - 1]:ends[-1]] = [i for ids in found for i in ids]
        self._ends[self._n:self._n + len(found)] = ends
        self._n += len(found)

    def slots(self, run: Words) -> np.ndarray:
        """Memory slot of every word of a run; new words are encoded."""
        if len(self._codes) > self._max:
            self._forget()
        codes = run.code.copy()
        firsts = run.bounds[:-1][np.diff(run.bounds) > 0]
        if self._prefix:  # words at the start of their text, for the run may be a selection
            firsts = firsts[run.start[firsts] == run.text_bounds[:-1][np.diff(run.bounds) > 0]]
        if self._prefix:
            codes[firsts] = mix(codes[firsts] ^ _FIRST_WORD)
        place = codes >> np.uint64(64 - _RECENT_BITS)
        slots = self._recent_slots[place].astype(np.int64)
        missed = np.flatnonzero((self._recent[place] != codes) | (slots == 0))
        if not len(missed):
            return slots
        distinct, example, word = np.unique(codes[missed], return_index=True, return_inverse=True)
        near = np.searchsorted(self._codes, distinct)
        seen = np.flatnonzero(near < len(self._codes))
        seen = seen[self._codes[near[seen]] == distinct[seen]]
        known = np.zeros(len(distinct), dtype=np.int64)
        known[seen] = self._slots[near[seen]]
        new = np.flatnonzero(known == 0)
        if len(new):
            data, at = run.data.tobytes(), missed[example[new]]
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(run.start[at].tolist(), run.end[at].tolist())]
            if self._prefix:
                texts = [self._prefix + t if first else t for t, first in zip(texts, np.isin(at, firsts).tolist())]
            known[new] = np.arange(self._n, self._n + len(new))
            self._learn(texts)
            self._codes = np.insert(self._codes, near[new], distinct[new])
            self._slots = np.insert(self._slots, near[new], known[new])
        place = distinct >> np.uint64(64 - _RECENT_BITS)
        # Of words with one place the last stays, with its own slot: both arrays are written in the same order.
        self._recent[place], self._recent_slots[place] = distinct, known
        slots[missed] = known[word]
        return slots

    def lengths(self, slots: np.ndarray) -> np.ndarray:
        return self._ends[slots] - self._ends[slots - 1]

    def values(self, slots: np.ndarray) -> np.ndarray:
        """The first id of each slot, for encoders that give one number per word."""
        return self._ids[self._ends[slots - 1]]

    def encode(self, column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, bounds) for runs of texts: text i has ids[bounds[i]:bounds[i + 1]]."""
        for run in words(column, **self._how, chunk_bytes=chunk_bytes):
            slots = self.slots(run)
            ends = np.concatenate([[0], np.cumsum(self.lengths(slots))])
            take = np.repeat(self._ends[slots - 1] - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
            yield run.first_text, self._ids[take], ends[run.bounds]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read where the job is started and sent to its tasks with the code."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others as the
    characters from 256 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()
#: At most one space and letters of Latin-1, which no normalization changes but for their case.
_LATIN_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch


@lru_cache(maxsize=2)
def json_encoder(model: bytes) -> WordEncoder:
    """Encoder of a ``tokenizers`` JSON file, kept by the worker for its next tasks.

    No special tokens are added; special strings inside a text become their ids.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for i in range(0, len(texts), 20_000)
                for e in tokenizer.encode_batch_fast(texts[i:i + 20_000], add_special_tokens=False)]

    has_spaces, folds = any(encode([" ", "\n"])), encode(["A"]) == encode(["a"])
    merge, space = tokenizer.model.tokenize, _BYTE_LETTERS[ord(" ")]

    def encode_words(texts: list[str]) -> list[list[int]]:
        """A word of Latin letters is one piece of the split, so it goes straight to the merges."""
        out: list = [None] * len(texts)
        other = []
        for i, text in enumerate(texts):
            if _LATIN_WORD(text):
                text = text.lower() if folds else text
                if text.isascii():  # of these bytes only the space is written as another character
                    text = text.replace(" ", space)
                else:
                    text = text.encode().decode("latin-1").translate(_BYTE_LETTERS)
                out[i] = [t.id for t in merge(text)]
            else:
                other.append(i)
        for i, ids in zip(other, encode([texts[i] for i in other])):
            out[i] = ids
        return out

    specials = tuple(t.content.encode() for t in tokenizer.get_added_tokens_decoder().values())
    return WordEncoder(encode_words, keep_spaces=has_spaces, split_marks=True, whole=specials)
