"""From raw documents to training shards in five stages.

Toxic documents go, one of each group of near copies stays, documents that hold
benchmark passages go, the rest is mixed to target weights and put into shards.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import decontamination, fuzzy_hash, mixing, sharding, toxicity
from visitlens.llm.jobs import read
from visitlens.llm.storage import stored


def own_columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely acceptable than not, by a model fitted to the labelled ones."""
    model = toxicity.fit_severity(docs, read(spark, sf_dir, "labels"))
    # The whole row travels as one column, so that its own columns may have any name.
    rows = toxicity.grade_severity(docs.select("text", F.struct(*own_columns(docs)).alias("row")), model)
    return rows.filter("toxic_chance < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return fuzzy_hash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the tokens, dealt to length classes, languages and sources by weight.

    Scarce kinds of text are repeated; ``epoch`` tells the repeats of a document apart.
    """
    return mixing.corpus_mix(docs, epochs=mixing.EPOCHS)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in 16 shards of near-equal bytes."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
