"""Stages of the corpus pipeline against plain versions, on made-up documents with odd rows and clashing columns."""

import random
from collections import Counter

import pytest

import corpus_pipeline

# Names that the operators use themselves; their values must come through unchanged.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words int, n_removed int, _block int, block int, _row int"


def documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=30))
    texts = [" ".join(rng.choices(words, k=rng.randint(40, 90))) for _ in range(40)]
    texts += [texts[0], texts[0] + " more", f"{texts[1]} {passage}", f"{texts[30][:200]} {passage}", None, "", "one"]
    rows = [(i, t, "en", "big" if i % 4 else "small", 1, i, -i, 7, 8, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3), rows


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats, corpus_pipeline.mix])
def test_stages_keep_the_columns_of_documents(spark, stage):
    docs, rows = documents(spark)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    other = {r[0]: r[2:] for r in rows}
    kept = [tuple(r) for r in found.collect()]
    assert all(r[2:] == other[r[0]] for r in kept)
    texts, ids = {r[0]: r[1] for r in rows}, Counter(r[0] for r in kept)
    if stage is corpus_pipeline.cut_repeats:
        def windows(i):
            own = (texts[i] or "").split()
            return {tuple(own[a:a + 20]) for a in range(len(own) - 19)}
        for i, text in ((r[0], r[1]) for r in kept):
            earlier = set().union(*(windows(j) for j in range(i)))
            assert (text == texts[i]) == (not windows(i) & earlier)
        assert 40 not in ids and {44, 45, 46} <= set(ids)  # a whole copy goes, texts without words stay
    elif stage is corpus_pipeline.mix:
        assert set(ids) == set(texts) and all(r[1] == texts[r[0]] for r in kept)
        assert max(ids.values()) <= 4  # a repeated row may be used twice as often
    else:
        assert set(texts) - set(ids) == {40, 41, 42} - ({42} if 42 in ids else set())
