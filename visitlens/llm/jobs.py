"""One function per job over a folder of text tables, taking ``(spark, folder)``.

The folder holds ``documents.parquet`` (doc_id, text, lang, source) and, where
a job needs them, ``labels``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (
    byte_pairs,
    decontamination,
    filter_audit,
    fuzzy_hash,
    language_id,
    mixing,
    permutation_index,
    personal_data,
    sharding,
    token_records,
    toxicity,
    whitening,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def token_record_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back, and digest each.

    The tokenizer file defaults to the byte-level one in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.token_record_digests(read(spark, folder, "documents"), tokenizer_file)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labelled ones."""
    return toxicity.document_severity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in 16 shards of near-equal bytes."""
    return sharding.shard_plan(read(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data_report(read(spark, folder, "documents"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return fuzzy_hash.near_duplicate_report(read(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    return permutation_index.nearest_neighbours(read(spark, folder, "embeddings"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mixture by length class, language and source keeps."""
    chosen = mixing.corpus_mix(read(spark, folder, "documents"), epochs=mixing.EPOCHS)
    return chosen.select("doc_id", "lang", "source", "epoch", mixing.token_count().alias("tokens"), F.length("text").alias("chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.document_languages(read(spark, folder, "documents"))


def byte_pair_digests(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document by byte pairs, decode it again, and digest both.

    The rank file defaults to the English one in ``TOKENIZER_DIR``.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encoding_digests(read(spark, folder, "documents"), ranks_file)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove, in every order, per language."""
    failures = filter_audit.document_failures(read(spark, folder, "documents"))
    return filter_audit.filter_interactions(failures, read(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 leading components, scaled to unit variance."""
    return whitening.whiten(read(spark, folder, "embeddings"))
