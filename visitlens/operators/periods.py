"""Reporting periods: trailing windows of visit dates and period comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.expressions import parse_visit_time, percent
from visitlens.functions.sql_fragments import visit_time as _sql_time
from visitlens.operators import dedup
from visitlens.operators.completeness import VISITS, _long, filled_counts, filled_only
from visitlens.profile import DEFAULT_PROFILE, Profile


def trailing_window(
    visits: DataFrame,
    as_of: date,
    days: int = 30,
    facilities: Sequence[str] | None = None,
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Rows whose valid visit date lies in [as_of - days, as_of], both ends in.

    Rows with an invalid time are left out. The date test is a range on the
    parsed time, so it stays a filter evaluated inside the scan's stage.
    """
    p = profile
    start = as_of - timedelta(days=days)
    d = F.to_date(parse_visit_time(p.visit_time))
    out = visits.filter(d.between(F.lit(start), F.lit(as_of)))
    if facilities is not None:
        out = dedup.select_facilities(out, facilities, p)
    return out


def completeness_window_change(
    visits: DataFrame,
    policies: DataFrame,
    fields: Sequence[str],
    as_of: date,
    profile: Profile = DEFAULT_PROFILE,
    drop_points: float = 20.0,
) -> DataFrame:
    """Per facility and field: the latest 30 days against the 30 days before.

    Each window is deduplicated on its own rows. Both windows go through one
    tagging plan by giving the window a part in the facility grouping, so the
    visit rows are shuffled once.
    """
    p = profile
    d = F.to_date(parse_visit_time(p.visit_time))
    cur_start, prior_start, prior_end = as_of - timedelta(days=29), as_of - timedelta(days=59), as_of - timedelta(days=30)
    period = (
        F.when(d.between(F.lit(cur_start), F.lit(as_of)), F.lit("current"))
        .when(d.between(F.lit(prior_start), F.lit(prior_end)), F.lit("prior"))
    )
    windowed = visits.withColumn("_period", period).filter(F.col("_period").isNotNull())
    # Deduplicate each window separately: the window joins the visit key.
    wp = replace(p, key=(*p.key, "_period"))
    clean = filled_only(windowed, fields, lambda rows: dedup.clean_visits(rows, policies, wp), profile=wp)
    counts = filled_counts(clean, fields, [p.facility, "_period"], p)
    long = _long(counts, fields, [p.facility, "_period", VISITS]).withColumn(
        "pct", percent("filled", VISITS)
    )
    pivot = long.groupBy(p.facility, "field_name").agg(
        F.max(F.when(F.col("_period") == "current", F.col("pct"))).alias("current_percent"),
        F.max(F.when(F.col("_period") == "prior", F.col("pct"))).alias("prior_percent"),
        F.count_if(F.col("_period") == "current").alias("_c"),
        F.count_if(F.col("_period") == "prior").alias("_p"),
    )
    change = F.round(F.col("current_percent") - F.col("prior_percent"), 2)
    return pivot.filter((F.col("_c") > 0) & (F.col("_p") > 0)).select(
        p.facility, "field_name", "current_percent", "prior_percent",
        change.alias("change"), (change <= -drop_points).alias("dropped"),
    )



# Reference statement (DuckDB) of the default trailing window.

TRAILING_WINDOW_SQL = f"""
SELECT row_id FROM visit_extract
WHERE CAST({_sql_time()} AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
"""
