"""Facility-days whose volume or completeness departs from the weekly pattern.

Per facility and weekday, the mean and standard deviation of daily visits
and of daily tier-1 completeness are learned from the facility's other days;
a day is flagged when either measure lies ``z`` standard deviations from its
weekday mean. A day without visits counts as zero. Days come from one aggregate per (facility, day), so
the windows run over one row per facility-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_filled, parse_visit_time, percent
from visitlens.profile import DEFAULT_PROFILE, Profile


def feed_anomaly_alerts(
    visits: DataFrame, tier1: Sequence[str], z: float = 2.5, min_days: int = 4, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    p = profile
    day = F.to_date(parse_visit_time(p.visit_time))
    cells = sum((is_filled(F.col(f"`{f}`"), p.placeholders).cast("bigint") for f in tier1), F.lit(0).cast("bigint"))
    daily = (
        visits.select(p.facility, day.alias("visit_date"), cells.alias("_cells"))
        .filter(F.col("visit_date").isNotNull())
        .groupBy(p.facility, "visit_date")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("_cells").alias("_cells"))
        .withColumn("tier1_percent", percent(F.col("_cells"), F.col("visits") * F.lit(len(tier1))))
        .withColumn("weekday", F.dayofweek("visit_date"))
    )
    # Days without visits count as days with none, from each facility's first day on.
    span = daily.groupBy(p.facility).agg(F.min("visit_date").alias("_from"), F.max("visit_date").alias("_to"))
    until = F.max("_to").over(Window.partitionBy(F.lit(0)))
    days = span.withColumn("_until", until).select(p.facility, F.explode(F.sequence("_from", "_until")).alias("visit_date"))
    daily = days.join(daily.drop("weekday"), [p.facility, "visit_date"], "left").fillna(0, ["visits"])
    daily = daily.withColumn("weekday", F.dayofweek("visit_date"))
    others = Window.partitionBy(p.facility, "weekday")

    def baseline(x: str, least: Column) -> tuple[Column, Column]:
        """Mean and deviation of the same weekday's other days; the deviation is at least ``least`` of the mean."""
        n = F.count(x).over(others) - F.when(F.col(x).isNotNull(), 1).otherwise(0)
        own = F.coalesce(F.col(x).cast("double"), F.lit(0.0))
        mean = F.try_divide(F.sum(x).over(others) - own, n)
        square = F.try_divide(F.sum(F.col(x) * F.col(x)).over(others) - own * own, n)
        return mean, F.sqrt(F.greatest(square - mean * mean, least * mean, F.lit(1.0)))

    volume, volume_spread = baseline("visits", F.lit(1.0))
    complete, complete_spread = baseline("tier1_percent", F.lit(0.0))
    out = daily.select(
        p.facility, "visit_date", "weekday", "visits", "tier1_percent",
        F.count(F.lit(1)).over(others).alias("weekday_days"),
        volume.alias("expected_visits"),
        complete.alias("expected_tier1_percent"),
        ((F.col("visits") - volume) / volume_spread).alias("volume_z"),
        ((F.col("tier1_percent") - complete) / complete_spread).alias("completeness_z"),
    )
    enough = F.col("weekday_days") >= min_days
    vol = enough & (F.abs(F.col("volume_z")) >= z)
    comp = enough & (F.abs(F.col("completeness_z")) >= z)
    reason = F.concat_ws(";", F.when(vol, F.lit("volume")), F.when(comp, F.lit("completeness")))
    return out.withColumn("alert", reason).filter(vol | comp)
