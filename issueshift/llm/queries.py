"""The corpus jobs over a folder of tables, as functions of ``(spark, location)``.

Each reads ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) or ``embeddings``
(``vec_id``, ``embedding``) whole, runs one operator with its production settings and returns one
row per document, piece or neighbour.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, shared_folder
from . import (collocations, languages, mixing, near_duplicates, neighbours, packing, quality, repeats, secrets, sharding,
               token_counts, token_files, whitening)
from .encoding import tokenizer_file


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return neighbours.nearest_neighbours(read(spark, location, "embeddings"), F.col("_id") % 20 == 0)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read(spark, location, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """Every use of a document in a corpus whose sources are levelled by temperature."""
    return mixing.mix_sources(read(spark, location, "documents"))


def curve_shards(spark: SparkSession, location: str) -> DataFrame:
    """Forty shards along a curve over source, language and length, with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    shards = sharding.shard_by_curve(
        read(spark, location, "documents"), ["source", "lang", "n_chars"], 40, together=F.crc32(text),
        keep={"size": (F.octet_length(text) + 16).cast("long"), "text_crc32": F.crc32(text)})
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics of every document and whether rules learned from ``labels`` keep it.

    Texts under 50 words, or with more than half of their words in repeated windows, fail in any
    case.
    """
    counts = materialize(quality.text_statistics(read(spark, location, "documents")))
    labels = read(spark, location, "labels").select("doc_id", "quality")
    rules = quality.fit_rules(counts.join(labels, "doc_id"), F.col("quality") == 1)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & quality.accepted(rules)).alias("kept"))


def token_totals(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 4096."""
    counts = token_counts.token_counts(read(spark, location, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one that stays."""
    found = near_duplicates.near_duplicates(read(spark, location, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def stored_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Tokenize all documents into files in the shared folder and read them back."""
    folder = f"{shared_folder(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, location, "documents"), folder, tokenizer_file("byte_bpe_50k.json")).count()
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of what stays."""
    cut = repeats.remove_repeats(read(spark, location, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    documents = read(spark, location, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    table = languages.fit_languages(documents, ~held_out)
    found = languages.identify_languages(documents, table)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens: counts by form, and all places."""
    found = secrets.find_secrets(read(spark, location, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secrets", lambda s: s["kind"] != "value")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def frequent_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(read(spark, location, "documents"))


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Embeddings on their first eight principal components, each scaled to variance one.

    Entries are fitted as whole steps of 1/1024, so that sums over any number of rows are exact.
    """
    def step(entry: Column) -> Column:
        entry = entry.cast("double")
        return F.when(~F.isnan(entry) & (F.abs(entry) < float("inf")), F.floor(entry * 1024) + 100000)

    vectors = read(spark, location, "embeddings").select("vec_id", F.transform("embedding", step).alias("embedding"))
    whitened = whitening.whiten(vectors)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
