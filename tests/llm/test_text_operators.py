"""Operators on texts against plain versions, on small made-up texts with odd ones among them."""

import os
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from issueshift.llm import languages, near_duplicates, packing, quality, repeats, token_counts, token_files
from issueshift.llm.components import connected_components
from issueshift.llm.encoding import tokenizer_file

# Made up to hold what breaks tokenizers: special strings, mixed white space, marks and accents.
ODD = [None, "", " ", "\n\n", "a", "The cat.\nThe cat.\nThe cat.", "<|endoftext|>it's<|endoftext|> x", "<s> a</s>",
       "a   b　\n c", "▁▁ a ▁b", "é ́a I'm you'll", "12 3,4;5\t\tx", "word " * 3000]
SCHEMA = "doc_id long, text string, n_words string, kept int, _id int"  # the last three names clash


def plain_words(text):
    return (text or "").encode().split()


def made_texts(seed=0, n=60):
    """Random texts, copies, near copies and texts that share a passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(n)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for i in range(n // 3):
        words = texts[i % 7 + 20].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[i], f"{texts[i + 1]} {passage}\n{texts[i + 2]}"]
    return texts + ODD


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_packed_pieces_hold_every_id_once(spark):
    texts = made_texts()
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    rows = packing.pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), window=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert sum(sequences.values()) > 0.95 * 64 * len(sequences)
    assert packing.pack_documents(documents(spark, []), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    window, offset, used = packing.best_fit_decreasing(np.array([3, 6, 7, 4, 10]), 10)
    assert used == 3 and window[0] == window[2] and window[3] == window[1] and offset[3] == 6


def test_token_files_round_trip(spark, tmp_path):
    texts = made_texts()
    model = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, texts), f"file://{tmp_path}/t", model, ids_per_file=500).count()
    assert len(os.listdir(tmp_path / "t")) > 3
    rows, start = by_id(token_files.read_token_files(spark, f"file://{tmp_path}/t")), 0
    for i, e in enumerate(Tokenizer.from_str(model.decode()).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert (rows[i]["start"], np.frombuffer(rows[i]["ids"], "<u4").tolist()) == (start, [*e.ids, 0])
        start += len(e.ids) + 1


@pytest.mark.parametrize("n", [0, 1, 1024, 5000])
def test_blocks_keep_outliers(n):
    ids = np.random.default_rng(n).zipf(1.1, n).clip(0, 2**32 - 1).astype(np.uint32)
    assert (token_files.read_blocks(token_files.write_blocks(np.array([5]), np.array([n]), ids))[2] == ids).all()


def test_token_counts_match_the_library(spark):
    texts, model = made_texts(), tokenizer_file("piece_bpe_32k.model")
    rows = by_id(token_counts.token_counts(documents(spark, texts), model))
    library = SentencePieceProcessor(model_proto=model)
    assert [rows[i]["n_tokens"] for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]


@pytest.mark.parametrize("limits", [{}, {"node_documents": 3, "node_shingles": 200, "depth": 3}])
def test_near_duplicates_match_all_pairs(spark, limits):
    texts = made_texts(1)
    sets = []
    for text in texts:
        words = [w.lower() for w in plain_words(text)]
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = by_id(near_duplicates.near_duplicates(documents(spark, texts), **limits))
    assert [(rows[i]["n_shingles"], rows[i]["component_id"]) for i in range(len(texts))] == [
        (len(s), g) for s, g in zip(sets, group)]


def test_copies_of_one_text_are_not_compared_in_all_pairs(spark):
    """Group 0 holds versions of one text, all near each other; group 1 two kinds that are apart."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.Table.from_batches(list(batches))["_id"].to_numpy()
        kind = np.where(ids < 8000, 0, ids % 8 == 0)
        a, b = near_duplicates._links(ids, lambda i, others: kind[others] == kind[i])
        work = -int(ids[0]) - 1, -(len(ids) ** 2) - 100_000  # a link of its own, below all ids, that says how much met
        yield near_duplicates._linked(np.append(a, work[0]), np.append(b, work[1]))

    rows = spark.range(16_000).select((F.col("id") >= 8000).cast("int").alias("_group"), F.col("id").alias("_id"),
                                      F.lit(0).alias("_value"), F.lit(8000).alias("_n"), F.lit(40).alias("_blocks"))
    for group, share, components in ((0, 0.04, {0}), (1, 0.7, {8000, 8001})):
        found = near_duplicates._group_links(rows.filter(F.col("_group") == group), "_group", "_value", compare).toPandas()
        met = (-found["b"][found["a"] < 0] - 100_000).sum()
        assert met < share * 8000 ** 2
        links = spark.createDataFrame(found[found["a"] >= 0])
        joined = connected_components(links).toPandas()
        assert set(joined["component"]) == components and len(joined) == 8000 - len(components)


@pytest.mark.parametrize("others", [0, 6000])
def test_similar_pairs_meet_in_large_nodes(spark, others):
    """Pairs agree on 51 of 64 tokens, all from a template that ``others`` share by 60 %."""
    rng, pairs, n = np.random.default_rng(0), 1500, near_duplicates.TOKENS
    place = rng.random((pairs, n)).argsort(axis=1)
    own = np.concatenate([place < 6, (place >= 6) & (place < 13), rng.random((others, n)) < 0.4])
    tokens = np.where(own, rng.integers(100, 1 << 31, own.shape), np.arange(n))
    sets = spark.createDataFrame([(i, t.tolist()) for i, t in enumerate(tokens)], "_id long, _tokens array<int>")
    nodes = near_duplicates._nodes(sets, near_duplicates.TREES, 100, 12).filter(F.col("_id") < 2 * pairs)
    met = (nodes.groupBy("_node", (F.col("_id") % pairs).alias("pair")).agg(F.countDistinct("_id").alias("n"))
           .filter("n = 2").select("pair").distinct().count())
    assert met >= 0.999 * pairs


@pytest.mark.parametrize("cells_log2", [8, 16])  # the small sketch estimates nearly all as repeated
def test_repeats_match_a_plain_scan(spark, cells_log2):
    texts, seen = made_texts(2), set()
    rows = by_id(repeats.remove_repeats(documents(spark, texts), 12, cells_log2=cells_log2))
    for i, text in enumerate(texts):
        words = plain_words(text)
        gone = set()
        for a in range(len(words) - 11):
            window = tuple(words[a:a + 12])
            gone |= set(range(a, a + 12)) if window in seen else set()
            seen.add(window)
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(words), len(gone))
        assert plain_words(rows[i]["text"]) == [w for k, w in enumerate(words) if k not in gone]
        assert gone or rows[i]["text"] == text
        assert rows[i]["kept"] == 1


def test_statistics_match_a_plain_count(spark):
    texts = [*made_texts(3), "a b c x a b c\n#|\n#|\n \nÉTÉ"]
    rows = by_id(quality.text_statistics(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = plain_words(text)
        count = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if count[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if plain_words(line)]
        assert [rows[i][c] for c in quality.COUNTS[:5]] == [
            len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated)]


def test_rules_reject_what_labels_reject():
    rng = np.random.default_rng(0)
    rows = {m: rng.random(3000) for m in quality.MEASURES}
    bad = (rows["symbol_share"] > 0.7) | ((rows["upper_share"] > 0.5) & (rows["word_length"] > 0.6))
    rules = quality.learn_rules(rows, bad)
    rejected = np.any([quality._covers(rule, rows, 3000) for rule in rules], axis=0)
    assert (rejected == bad).mean() > 0.97
    assert quality.learn_rules(rows, rng.random(3000) < 0.5) == []  # labels that nothing explains


def test_languages_of_held_out_texts(spark):
    rng = random.Random(0)
    syllables = {"aa": ["the", "ing", "and", "ion"], "bb": ["sch", "ung", "ein", "ich"]}  # made-up languages
    rows = [(i, "".join(rng.choice([*syllables[lang], " "]) for _ in range(80)), lang)
            for i, lang in enumerate(["aa", "bb"] * 100)]
    rows += [(900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    table = languages.fit_languages(docs, F.col("doc_id") < 100)
    found = by_id(languages.identify_languages(docs, table))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[100:200])
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    empty = languages.fit_languages(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in languages.identify_languages(docs, empty).collect()} == {"und"}


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, f"call me +1 (017) 555-7713 {'-' * 40}", "aa") for i in range(50)]  # a made-up number
    rows += [(100, "+1 (017) 555-7713", None), (101, "-" * 60, None), (102, "\u00e9" + "-" * 60, None), (103, "call me", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(languages.identify_languages(docs, languages.fit_languages(docs, F.col("doc_id") < 50)))
    assert [found[i]["lang_pred"] for i in range(100, 104)] == ["und", "und", "aa", "aa"]
    assert found[100]["score"] == found[101]["score"] == 0


def test_more_languages_than_bits_in_a_cell(spark):
    rng = random.Random(1)  # made-up languages, each with words of its own
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(5)] for i in range(150)}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate([*words] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(languages.identify_languages(docs, languages.fit_languages(docs, F.col("doc_id") < 300)))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none, cells_log2=10).count() == 0
    assert quality.fit_rules(quality.text_statistics(none), F.lit(True)) == []


def test_documents_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d e " * 9), (1, "a b c d e " * 9), (1, "a b c d e " * 9)], "doc_id long, text string")
    assert Counter(r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()) == {None: 1, 1: 2}
    cut = [(r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(docs, 30, cells_log2=10).collect()]
    assert Counter(cut) == {(None, 0): 1, (1, 40): 2}

