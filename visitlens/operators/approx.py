"""Approximate summaries and sampling with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) are merged partial aggregates, so a facility holding a third of
all rows costs one small sketch per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_blank, is_filled
from visitlens.operators.audit import lag_hours
from visitlens.profile import DEFAULT_PROFILE, Profile


def approx_distinct_patients(visits: DataFrame, rsd: float = 0.01, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility: exact visits and approximately distinct patient ids."""
    p = profile
    return visits.groupBy(p.facility).agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct(p.patient, rsd).alias("patients"),
    )


def approx_field_cardinality(visits: DataFrame, fields, rsd: float = 0.01, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per field: exact filled count and approximate distinct filled values.

    The fields are unpivoted first, so each field is one group with one
    sketch instead of one very wide aggregation buffer.
    """
    p = profile
    items = F.array(
        *[
            F.struct(
                F.lit(f).alias("field_name"),
                F.col(f"`{f}`").alias("_v"),
                is_filled(F.col(f"`{f}`"), p.placeholders).alias("_ok"),
            )
            for f in fields
        ]
    )
    return (
        visits.select(F.inline(items))
        .groupBy("field_name")
        .agg(
            F.count_if("_ok").alias("filled"),
            F.approx_count_distinct(F.when(F.col("_ok"), F.col("_v")), rsd).alias("distinct_values"),
        )
    )


def approx_lag_quantiles(visits: DataFrame, accuracy: int = 10000, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility: rows and approximate p50, p90 and p99 of arrival lag."""
    p = profile
    lag = lag_hours(p)
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy)
    return (
        visits.select(p.facility, lag.alias("_lag"))
        .filter(F.col("_lag").isNotNull())
        .groupBy(p.facility)
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(p.facility, "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def top_chief_complaints(visits: DataFrame, k: int = 20, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility: the k most frequent normalised chief complaints.

    Counts are exact (a partial aggregate per facility and complaint); the
    top-k window is limited per partition before its shuffle, so a facility
    with many distinct complaints sends only k rows per task.
    """
    p = profile
    raw = F.col(p.chief_complaint)
    norm = F.regexp_replace(F.lower(raw), r"\s+", " ")
    norm = F.regexp_replace(norm, r"^ | $", "")
    counts = (
        visits.filter(~is_blank(raw, p.placeholders))
        .select(p.facility, norm.alias("complaint"))
        .groupBy(p.facility, "complaint")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    w = Window.partitionBy(p.facility).orderBy(F.col("visits").desc(), F.col("complaint"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


SAMPLE_BUCKETS = 4096


def review_sample(visits: DataFrame, seed: int, fraction: float = 0.01, minimum: int = 5,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility, a uniform sample without replacement of
    max(minimum, ceil(fraction * n)) rows (all if fewer).

    Each row gets a seeded uniform key. The k smallest keys of a facility
    are found without sorting the facility: keys fall into 4096 buckets,
    bucket counts (a partial aggregate) locate the bucket holding the k-th
    key, rows of lower buckets are taken whole, and only that one bucket is
    ranked.
    """
    p = profile
    # 53 random bits of a seeded hash: a uniform key in [0, 1).
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(p.row_id)), 11).cast("double") / F.lit(float(2**53))
    keyed = visits.withColumn("_u", u).withColumn(
        "_b", F.least(F.floor(F.col("_u") * SAMPLE_BUCKETS), F.lit(SAMPLE_BUCKETS - 1)).cast("int")
    )
    buckets = keyed.groupBy(p.facility, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wf = Window.partitionBy(p.facility)
    cum = F.sum("_n").over(wf.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_n").over(wf)
    per = buckets.withColumn("_cum", cum).withColumn("_total", total)
    k = F.least(F.greatest(F.lit(minimum), F.ceil(F.col("_total") * F.lit(fraction))), F.col("_total"))
    per = per.withColumn("_k", k.cast("bigint")).withColumn("_before", F.col("_cum") - F.col("_n"))
    plan = per.select(
        p.facility, "_b",
        F.when(F.col("_cum") <= F.col("_k"), F.lit(-1))
        .when(F.col("_before") < F.col("_k"), F.col("_k") - F.col("_before"))
        .otherwise(F.lit(0)).alias("_take"),
    ).filter(F.col("_take") != 0)
    chosen = keyed.join(plan, [p.facility, "_b"])
    wb = Window.partitionBy(p.facility, "_b").orderBy("_u", p.row_id)
    partial = chosen.filter(F.col("_take") > 0).withColumn("_r", F.row_number().over(wb)).filter(
        F.col("_r") <= F.col("_take")
    )
    whole = chosen.filter(F.col("_take") == -1)
    cols = visits.columns
    return whole.select(*cols).unionByName(partial.select(*cols))


def sample_size(n: int, fraction: float = 0.01, minimum: int = 5) -> int:
    """The per-facility sample size for n rows."""
    return min(n, max(minimum, math.ceil(fraction * n)))
