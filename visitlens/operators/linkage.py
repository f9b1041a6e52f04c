"""Links between records of one visit whose keys differ, scored by how their fields agree.

Records meet where they share a facility, a visit day and one more identifying
value. Each such pair is reduced to its agreement level in every compared
field. How telling each level is follows from the counts of these patterns by
expectation maximisation, without labelled pairs: patterns are taken as a
mixture of pairs of one visit and of different visits, with independent fields
in both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_filled, parse_visit_time
from visitlens.profile import DEFAULT_PROFILE, Profile
from visitlens.session import shared_folder

MISSING = -1
LEVELS = 3  # 0 differs, 1 is close, 2 is equal
FIELDS = ("patient", "record_number", "birth", "postcode", "time", "race", "complaint", "diagnosis")


def _compared(visits: DataFrame, p: Profile) -> DataFrame:
    """The id, place, visit key and compared values of every row; missing values are NULL."""
    def value(column: str) -> Column:
        return F.when(is_filled(F.col(column), p.placeholders), F.upper(F.trim(F.col(column))))

    return visits.select(
        F.col(p.row_id).alias("id"), F.col(p.facility).alias("facility"),
        F.to_json(F.array(*[F.col(k) for k in p.key])).alias("key"),
        value(p.patient).alias("patient"), value(p.record_number).alias("record_number"),
        value("Birth_Date_Time").alias("birth"), value("Patient_Zip").alias("postcode"),
        parse_visit_time(p.visit_time).alias("time"), value(p.race).alias("race"),
        value(p.chief_complaint).alias("complaint"), value(p.diagnosis).alias("diagnosis"),
    )


def _records(visits: DataFrame, p: Profile) -> DataFrame:
    """One record per set of rows that agree in the visit key and all compared values.

    ``id`` is the smallest row id and ``copies`` the number of rows, so
    repeated rows never multiply the pairs.
    """
    rows = _compared(visits, p).groupBy("facility", "key", *FIELDS)
    return rows.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))


def _blocks(records: DataFrame) -> DataFrame:
    """``blocks``: what a record must share with another in the same place to be compared; NULL never meets."""
    day = F.to_date("time")

    def block(*values: str | Column) -> Column:
        values = [F.col(v) if isinstance(v, str) else v for v in values]
        return F.when(F.col("facility").isNotNull() & F.forall(F.array(*[v.isNotNull() for v in values]), lambda x: x),
                      F.xxhash64("facility", *values))

    return records.withColumn("blocks", F.array(
        block(F.lit(0), day, "birth"), block(F.lit(1), day, "record_number"), block(F.lit(2), day, "patient"),
        block(F.lit(3), "time"), block(F.lit(4), day, "postcode", "complaint"),
    ))


def _levels() -> Column:
    """The agreement level of each compared field of the records ``a`` and ``b``."""
    def level(field: str, close: Column) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, 2).when(close, 1).otherwise(0)

    def typo(field: str, edits: int) -> Column:
        return F.levenshtein(F.col(f"a.{field}"), F.col(f"b.{field}"), edits) >= 0

    def overlap(field: str, separator: str) -> Column:
        a, b = (F.array_distinct(F.filter(F.split(f"{side}.{field}", separator), lambda w: w != "")) for side in "ab")
        return F.size(F.array_intersect(a, b)) * 2 >= F.greatest(F.least(F.size(a), F.size(b)), F.lit(1))

    gap = F.abs(F.timestamp_diff("MINUTE", F.col("a.time"), F.col("b.time")))
    return F.array(
        level("patient", typo("patient", 2)), level("record_number", typo("record_number", 2)),
        level("birth", typo("birth", 2)), level("postcode", typo("postcode", 2)), level("time", gap <= 30),
        level("race", overlap("race", ";")), level("complaint", overlap("complaint", r"\s+")),
        level("diagnosis", overlap("diagnosis", ";")),
    )


@dataclass(frozen=True)
class Weights:
    """``bits[field][level]`` speaks for one visit, in powers of two; ``prior`` is the share of such pairs."""

    bits: np.ndarray
    prior: float


def fit_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Weights:
    """Fit the weights to agreement patterns (one row each) and how many pairs show them."""
    seen = np.stack([patterns == level for level in range(LEVELS)], axis=2).astype(float)
    same = np.tile([0.1, 0.2, 0.7], (patterns.shape[1], 1))
    other = np.tile([0.8, 0.15, 0.05], (patterns.shape[1], 1))
    prior = 0.5
    for _ in range(rounds):
        evidence = np.einsum("pfl,fl->p", seen, np.log(same) - np.log(other))
        chance = 1 / (1 + np.exp(-(np.log(prior) - np.log1p(-prior) + evidence)))
        # Half a pair in each level keeps unseen levels possible.
        same = np.einsum("p,pfl->fl", counts * chance, seen) + 0.5
        other = np.einsum("p,pfl->fl", counts * (1 - chance), seen) + 0.5
        same, other = same / same.sum(1, keepdims=True), other / other.sum(1, keepdims=True)
        prior = (counts @ chance + 0.5) / (counts.sum() + 1)
    return Weights(np.log2(same / other), float(prior))


def _score(pairs: DataFrame) -> DataFrame:
    """Adds ``weight`` and ``probability`` to pairs with their ``levels``."""
    # At most four levels to the power of eight fields, whatever the number of pairs.
    found = sorted((tuple(r["levels"]), r["count"]) for r in pairs.groupBy("levels").count().collect())
    fitted = fit_weights(np.array([f[0] for f in found]).reshape(-1, len(FIELDS)), np.array([f[1] for f in found], float))
    weight = F.lit(0.0)
    for i, bits in enumerate(fitted.bits.tolist()):
        at = F.col("levels")[i]
        weight = weight + F.when(at == MISSING, 0.0).otherwise(F.array(*map(F.lit, bits))[F.greatest(at, F.lit(0))])
    odds = F.pow(F.lit(2.0), F.col("weight")) * (fitted.prior / (1 - fitted.prior))
    return pairs.withColumn("weight", weight).withColumn("probability", 1 - 1 / (1 + odds))


def _pairs(left: DataFrame, right: DataFrame, allowed: Column) -> DataFrame:
    """Pairs of records that share a block, each once, with their levels."""
    a = left.select(F.struct("*").alias("a"), F.posexplode("blocks").alias("place", "block")).filter("block IS NOT NULL")
    b = right.select(F.struct("*").alias("b"), F.explode("blocks").alias("block")).filter("block IS NOT NULL")
    # A pair may share several blocks; the first of them counts.
    shared = F.array_position(F.zip_with("a.blocks", "b.blocks", lambda x, y: F.coalesce(x == y, F.lit(False))), True)
    met = a.join(b, "block").filter(allowed & (shared == F.col("place") + 1))
    shared_folder(left.sparkSession)
    return met.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.col("a.copies").alias("copies_a"),
                      F.col("b.copies").alias("copies_b"), _levels().alias("levels")).checkpoint()


def linked_visits(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Pairs of visit records with different keys: row_id_a, row_id_b, copies of each, weight and probability.

    Rows equal in key and compared values count as one record, named by its
    smallest row id.
    """
    records = _blocks(_records(visits, profile))
    pairs = _pairs(records, records, (F.col("a.id") < F.col("b.id")) & (F.col("a.key") != F.col("b.key")))
    return _score(pairs).select(F.col("id_a").alias("row_id_a"), F.col("id_b").alias("row_id_b"), "copies_a", "copies_b",
                                "weight", "probability")


def match_entries(
    entries: DataFrame, visits: DataFrame, entry_id: str = "entry_id", threshold: float = 0.5, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Each separately entered visit with the likeliest row of the regular feed.

    ``row_id`` is NULL where no row reaches the threshold; such a visit reached
    the office only by its entry. Ties go to the smallest row id.
    """
    p = profile
    # Each entry keeps its own record, as each needs its own answer.
    given = _blocks(_compared(entries.withColumn(p.row_id, F.col(entry_id)), p).withColumn("copies", F.lit(1)))
    scored = _score(_pairs(given, _blocks(_records(visits, p)), F.lit(True)))
    likelier = F.struct("probability", "weight", (-F.col("id_b")).alias("order"))
    best = scored.groupBy(F.col("id_a").alias(entry_id)).agg(F.max(likelier).alias("best"))
    return entries.select(entry_id).join(best, entry_id, "left").select(
        entry_id,
        F.when(F.col("best.probability") >= threshold, -F.col("best.order")).alias(p.row_id),
        F.coalesce("best.probability", F.lit(0.0)).alias("probability"),
    )
