"""Live feed monitors: hourly arrivals, feed sessions and newly duplicated keys.

Every monitor's merge is exact whatever order rows arrive in: state is
merged with partial aggregates (counts add up, earliest rows are minima,
sessions are re-merged intervals), never dropped by a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_filled, micros, percent
from visitlens.profile import DEFAULT_PROFILE, Profile

HOUR_MICROS = 3_600_000_000


def _hour(col: str):
    """The start of the hour, without a detour through the session's time zone."""
    return F.timestamp_add("MICROSECOND", -F.pmod(micros(col), F.lit(HOUR_MICROS)), F.col(col))


# Hourly arrivals: counts add up.


def hourly_partials(rows: DataFrame, tier1: Sequence[str], profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    p = profile
    filled = sum((is_filled(F.col(f"`{f}`"), p.placeholders).cast("bigint") for f in tier1), F.lit(0).cast("bigint"))
    return (
        rows.select(p.facility, _hour(p.received_at).alias("hour_start"), filled.alias("_cells"))
        .groupBy(p.facility, "hour_start")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_cells").alias("filled_cells"))
    )


def merge_hourly(tier1: Sequence[str], profile: Profile = DEFAULT_PROFILE):
    def merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
        part = hourly_partials(batch, tier1, profile)
        both = part if state is None else state.unionByName(part)
        return both.groupBy(profile.facility, "hour_start").agg(
            F.sum("rows").alias("rows"), F.sum("filled_cells").alias("filled_cells")
        )

    return merge


def hourly_report(state: DataFrame, n_fields: int, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return state.select(
        profile.facility, "hour_start", "rows",
        percent(F.col("filled_cells"), F.col("rows") * F.lit(n_fields)).alias("tier1_percent"),
    )


# Feed sessions: intervals re-merged on every batch.

SESSION_GAP_HOURS = 6


def sessions_of(intervals: DataFrame, profile: Profile = DEFAULT_PROFILE, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Merge (facility, session_start, session_end, rows) intervals into sessions.

    Intervals closer than the gap join; the window runs per facility over
    its intervals, which number at most the facility's sessions plus the
    batch's new ones.
    """
    p = profile
    w = Window.partitionBy(p.facility).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.timestamp_diff("MICROSECOND", prev_end, F.col("session_start"))
    starts = intervals.withColumn("_new", (prev_end.isNull() | (gap >= gap_hours * HOUR_MICROS)).cast("int"))
    grouped = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(p.facility, "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("rows").alias("rows"),
    ).drop("_sid")


def merge_sessions(profile: Profile = DEFAULT_PROFILE):
    p = profile

    def merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
        # An hour is shorter than the gap, so rows of one hour always share a session.
        points = batch.groupBy(p.facility, _hour(p.received_at).alias("_hour")).agg(
            F.min(p.received_at).alias("session_start"), F.max(p.received_at).alias("session_end"), F.count(F.lit(1)).alias("rows")
        ).drop("_hour")
        both = points if state is None else state.unionByName(points)
        return sessions_of(both, p)

    return merge


def session_report(state: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    p = profile
    w = Window.partitionBy(p.facility).orderBy("session_start")
    gap = F.timestamp_diff("MICROSECOND", F.lag("session_end").over(w), F.col("session_start"))
    return state.select(
        p.facility, "session_start", "session_end", "rows",
        (gap.cast("double") / F.lit(float(HOUR_MICROS))).alias("gap_before_hours"),
    )


# Newly duplicated keys: the two earliest rows per key.


def merge_first_two(profile: Profile = DEFAULT_PROFILE):
    p = profile
    keys = list(p.key)

    def merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch.select(*keys, F.struct(F.col(p.received_at).alias("t"), F.col(p.row_id).alias("r")).alias("e"))
        if state is not None:
            old = state.select(*keys, F.explode(F.array_compact(F.array("first", "second"))).alias("e"))
            rows = old.unionByName(rows)
        first = rows.groupBy(*keys).agg(F.min("e").alias("first"))
        # The second earliest is the minimum of the rest; join back on the key
        # (one row per key on the right side).
        cond = [F.col(f"rows.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
        rest = rows.alias("rows").join(first.alias("f"), cond).filter(F.col("rows.e") != F.col("f.first"))
        second = rest.groupBy(*[F.col(f"rows.{k}").alias(k) for k in keys]).agg(F.min("rows.e").alias("second"))
        cond2 = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        return first.alias("a").join(second.alias("b"), cond2, "left").select(
            *[F.col(f"a.{k}").alias(k) for k in keys], F.col("a.first"), F.col("b.second")
        )

    return merge


def duplicate_key_report(state: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    p = profile
    return state.filter(F.col("second").isNotNull()).select(
        *p.key,
        F.col("first.t").alias("first_received"),
        F.col("second.t").alias("duplicated_at"),
        F.to_date(F.col("second.t")).alias("duplicated_day"),
    )


# Reference statements (DuckDB) of the monitors' final results.

NEW_DUPLICATE_KEYS_SQL = """
SELECT C_Unique_Patient_ID, Visit_ID, C_Patient_Class, min(received_at) AS first_received,
  max(received_at) FILTER (WHERE rn = 2) AS duplicated_at,
  CAST(max(received_at) FILTER (WHERE rn = 2) AS DATE) AS duplicated_day
FROM (SELECT *, row_number() OVER (PARTITION BY C_Unique_Patient_ID, Visit_ID, C_Patient_Class
                                   ORDER BY received_at, row_id) AS rn FROM visit_extract)
GROUP BY ALL HAVING count(*) >= 2
"""
