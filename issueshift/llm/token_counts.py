"""Token counts of whole texts for a piece vocabulary with byte fallback.

Most words of a text are single entries of the vocabulary.  Before the job, every entry that
can be a whole word is encoded on its own; those that come out as exactly one token are proven
to count one.  In the job such words are counted by a lookup of their fingerprints, and only
the rest is merged by the library, each distinct word once per worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import WordEncoder
from .words import Spaces, words

#: How the library writes a space inside its vocabulary.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def separators(pieces: Iterable[str], candidates: str = " \n\t") -> Spaces:
    """The candidates that no vocabulary entry holds after another character.

    No merge can cross from a word to such a separator after it, so the words of a text, each
    with the separators before it, can be counted apart.  The mark for a space counts as one.
    """
    marks = {SPACE_MARK if c == " " else c for c in candidates}
    inside = {b for p in pieces for a, b in zip(p, p[1:]) if b in marks and a not in marks}
    kept = [c for c in candidates if (SPACE_MARK if c == " " else c) not in inside]
    return Spaces("".join(kept).encode(), (SPACE_MARK.encode(),) if " " in kept else ())


class PieceCounter:
    """Counts tokens of whole texts as the library does, without begin and end tokens."""

    def __init__(self, model: bytes, max_words: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        settings = sentencepiece_model_pb2.ModelProto.FromString(model)
        settings.normalizer_spec.add_dummy_prefix = False  # the first word gets its space here
        library = SentencePieceProcessor(model_proto=settings.SerializeToString())
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self._encoder = WordEncoder(lambda texts: [[n] for n in map(len, library.encode(texts, num_threads=1))],
                                    separators(pieces), text_prefix=" ", max_words=max_words)
        self._spaces = self._encoder._spaces
        texts = [p.replace(SPACE_MARK, " ") for p in pieces if p.startswith(SPACE_MARK)]
        single = [t for t, ids in zip(texts, library.encode(texts, num_threads=1)) if len(ids) == 1]
        codes = [run.code[run.bounds[:-1][np.diff(run.bounds) == 1]]
                 for run in words(pa.array(single), spaces=self._spaces, keep_spaces=True)]
        self.proven = np.unique(np.concatenate(codes))

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; null texts have none."""
        out = np.zeros(len(column), dtype=np.int64)
        for run in words(column, spaces=self._spaces, keep_spaces=True):
            at = np.minimum(np.searchsorted(self.proven, run.code), len(self.proven) - 1)
            single = self.proven[at] == run.code
            single[run.bounds[:-1][np.diff(run.bounds) > 0]] = False  # the library puts a space before these
            rest = np.flatnonzero(~single)
            left = type(run)(run.first_text, run.n_texts, run.data, run.start[rest], run.end[rest], run.code[rest],
                             np.searchsorted(rest, run.bounds), run.text_bounds)
            counts = single.astype(np.int64)
            counts[rest] = self._encoder.values(self._encoder.slots(left))
            sums = np.concatenate([[0], np.cumsum(counts)])
            out[run.first_text:run.first_text + run.n_texts] = np.diff(sums[run.bounds])
        return out


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def token_counts(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Null and empty texts have no bytes and no tokens; repeated rows are counted each.  Other
    columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["n_bytes"], pa.array(_counter(model).count(batch["_text"]))],
                ["_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = documents.schema[id_col].dataType.simpleString()
    return (rows.mapInArrow(count, f"_id {kind}, n_bytes long, n_tokens long").withColumnRenamed("_id", id_col))
