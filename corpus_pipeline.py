"""A training corpus from raw documents, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, location)``, works on all
documents that its predecessor kept, and returns them with the columns of ``docs``; the last
returns the packed training sequences.  ``run`` applies them to the table ``documents`` in
``location`` and writes every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueshift.llm import mixing, near_duplicates, packing, quality, repeats
from issueshift.llm.encoding import tokenizer_file
from issueshift.llm.joins import lookup
from issueshift.session import materialize, shared_folder, temporary_tables


def keep_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the rules learned from the table ``labels`` reject, whatever their length.

    Documents without an id cannot be told apart, so they all stay.
    """
    counts = materialize(quality.text_statistics(docs))
    labels = spark.read.parquet(f"{location}/labels.parquet").select("doc_id", "quality")
    rules = quality.fit_rules(counts.join(labels, "doc_id"), F.col("quality") == 1)
    rejected = materialize(counts.filter(~quality.accepted(rules)).select("doc_id").distinct())
    return lookup(docs, rejected, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=5)
    return lookup(docs, materialize(groups.filter("doc_id != component_id").select("doc_id").distinct()), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages of 20 words or more that also start earlier; drop documents of which nothing stays."""
    others = F.struct(*[c for c in docs.columns if c != "text"])  # in one column, so that no name can clash
    cut = repeats.remove_repeats(docs.select("doc_id", "text", others.alias("others")))
    cut = cut.filter("n_removed = 0 or n_removed < n_words")
    return cut.select(*["text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Level the sources: every document stays, those of small sources come up to twice.

    The result is stored in mixed order, so that each part of it holds all sources.
    """
    uses = materialize(mixing.mix_sources(docs).groupBy("doc_id", "pass").agg(F.min("block").alias("block"), F.min("place").alias("place")))
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    return lookup(rows, uses, "doc_id", "left").repartition("block").sortWithinPartitions("block", "place").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), tokens_at_once=1 << 21)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with temporary_tables(spark):
            stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
