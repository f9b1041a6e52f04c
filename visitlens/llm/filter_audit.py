"""How quality filters interact, for every order in which they could run.

A document is removed at the first step whose filter it fails. With D the
matrix of failures (0 where a kind of document fails a filter, else infinity)
and P the place of every filter in every order (the inverse permutation), the
removal step is the min-plus product of D and P: the least D + P over the
filters. Documents that fail the same filters are removed alike, so they are
counted first, and the product runs over at most 2^n kinds. Scattering the
counts to their removal steps gives what each step keeps, removes and finds
already gone.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r" \t\n\x0B\f\r"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
LAST_ID = 2**63 - 1
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that a text alone decides, by letter; true where it fails.

    A: few words. B: few distinct words. C: many capitals. D: markup signs.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bits(failures: list[Column]) -> Column:
    """One number that holds each failure as a bit, the first one lowest."""
    return sum((failure.cast("int") * (1 << n) for n, failure in enumerate(failures)), F.lit(0))


def document_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language) and ``fails``: the filters A to E that each document fails, as bits.

    E: the text equals that of a document with a smaller id. A null text counts
    as empty, a null language as '', and a null id as the largest.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        _bits(list(text_failures(text).values())).alias("fails"),
    )
    # Joined by digest and id, so that a text with very many copies spreads over all tasks.
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeated = F.when(F.col("is_first"), 0).otherwise(1 << 4)
    return own.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("fails") + repeated).alias("fails"))


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes each kind of document; the number of filters if none does.

    ``fails`` has a row of flags per kind, ``orders`` a row of filter numbers per order.
    """
    places = orders.argsort(axis=1)
    costs = np.where(fails, 0, fails.shape[1])
    steps = np.full((len(fails), len(orders)), fails.shape[1])
    for number in range(fails.shape[1]):
        np.minimum(steps, costs[:, number, None] + places[None, :, number], out=steps)
    return steps


def audit_orders(part: str, bits: np.ndarray, weights: np.ndarray, letters: str) -> pd.DataFrame:
    """Every order and step for one part, from the weights (documents, good, toxic) of each kind of document."""
    count = len(letters)
    fails = (bits[:, None] >> np.arange(count) & 1).astype(bool)
    orders = np.array(list(permutations(range(count))))
    removed = np.zeros((len(orders), count + 1, weights.shape[1]), np.int64)
    each = np.broadcast_to(np.arange(len(orders)), (len(fails), len(orders)))
    np.add.at(removed, (each, removal_steps(fails, orders)), weights[:, None, :])
    removed = removed[:, :count]
    documents = removed[:, :, 0]
    failing = fails.T @ weights[:, 0]
    alone = (fails & (fails.sum(axis=1) == 1)[:, None]).T @ weights[:, 0]
    shapley = np.zeros(count, np.int64)
    np.add.at(shapley, orders, documents)
    return pd.DataFrame(
        {
            "part": part,
            "filter_order": np.repeat(["".join(letters[f] for f in order) for order in orders], count),
            "step": np.tile(np.arange(1, count + 1), len(orders)),
            "kept": (weights[:, 0].sum() - documents.cumsum(axis=1)).ravel(),
            "removed": documents.ravel(),
            "redundant": (failing[orders] - documents).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": removed[:, :, 1].ravel(),
            "toxic_lost": removed[:, :, 2].ravel(),
            "shapley": shapley[orders].ravel(),
        }
    )


def filter_interactions(failures: DataFrame, labels: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of each order, per part.

    ``failures`` has doc_id, part and ``fails`` (one bit per letter); ``labels``
    has doc_id, quality and toxic. ``redundant`` counts documents that fail the
    step's filter but went earlier, ``unique_fails`` those that fail it alone,
    and ``shapley`` what the filter removes over all orders together. Documents
    without a label are neither good nor toxic; of repeated labels the highest
    counts. Repeated documents count each. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = failures.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        weights = group[["documents", "good", "toxic"]].to_numpy(np.int64)
        return audit_orders(group["part"].iloc[0], group["fails"].to_numpy(), weights, letters)

    return kinds.groupBy("part").applyInPandas(audit, AUDIT)
