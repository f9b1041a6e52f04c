"""Past daily reports, computed again from the rows that had arrived by then.

A day's run sees a trailing window of visit dates and deduplicates within it.
A visit row thus takes part in as many runs as the window has days. It is not
repeated for each: the duplicates of a key change only on days when one of its
rows arrives or leaves the window. So they are resolved once for each stretch of
days between, and the reports are running sums of what each day adds and takes
away.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_filled, parse_visit_time, percent
from visitlens.operators import dedup
from visitlens.profile import DEFAULT_PROFILE, Profile
from visitlens.session import shared_folder


def replay_daily_runs(
    visits: DataFrame,
    policies: DataFrame,
    layout: Mapping[int, Sequence[str]],
    first_run: date,
    last_run: date,
    days: int = 30,
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Per run date, facility and tier: visits and completeness, as seen that day and as settled since."""
    p = profile
    # Counted in a loop over the texts: a sum of that many conditions is too long to be compiled.
    filled = {
        f"_t{t}": F.size(F.filter(F.array(*[F.col(f"`{f}`").cast("string") for f in fields]), lambda x: is_filled(x, p.placeholders)))
        for t, fields in layout.items()
    }
    visited, arrived, first, last = F.col("_visited"), F.to_date(p.received_at), F.lit(first_run), F.lit(last_run)
    rows = visits.select(
        *dict.fromkeys([*p.key, p.facility, p.row_id, p.visit_time, p.diagnosis]),
        F.to_date(parse_visit_time(p.visit_time)).alias("_visited"),
        arrived.alias("_arrived"),
        *[total.cast("bigint").alias(name) for name, total in filled.items()],
    ).filter(visited.between(F.lit(first_run - timedelta(days=days)), last))
    # The runs that see a row: from its first one to the day before ``_end``, and in the settled view as well.
    rows = rows.select(
        "*",
        F.greatest(visited, first).alias("_settled"),
        F.when(F.col("_arrived").isNotNull(), F.greatest(visited, "_arrived", first)).alias("_seen"),
        F.date_add(F.least(F.date_add(visited, days), last), 1).alias("_end"),
    ).drop("_visited", "_arrived")
    # Stored once: five steps read these narrow rows, and counting their filled fields is most of the work.
    shared_folder(visits.sparkSession)
    rows = rows.checkpoint()
    counted = dedup.with_key_count(rows, p)

    def in_views(df: DataFrame) -> DataFrame:
        views = F.array(*[F.struct(F.lit(seen).alias("_as_seen"), F.col(c).alias("_start")) for seen, c in ((True, "_seen"), (False, "_settled"))])
        return df.select("*", F.inline(views)).drop("_seen", "_settled").filter("_start < _end")

    single = counted.filter("key_count = 1").groupBy(p.facility, "_seen", "_settled", "_end")
    single = in_views(single.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(t).alias(t) for t in filled]))

    repeated = in_views(counted.filter("key_count > 1").drop("key_count"))
    # Days on which a key gains or loses rows. Between two of them its duplicates stay the same.
    key = ["_as_seen", *p.key]
    turns = repeated.select(*[F.col(k).alias(f"_turn{i}") for i, k in enumerate(key)], F.explode(F.array("_start", "_end")).alias("_day"))
    turns = turns.groupBy(*[f"_turn{i}" for i in range(len(key))]).agg(F.collect_set("_day").alias("_days"))
    met = repeated.join(turns, [F.col(k).eqNullSafe(F.col(f"_turn{i}")) for i, k in enumerate(key)]).drop(*[f"_turn{i}" for i in range(len(key))])
    during = F.filter("_days", lambda d: (d >= F.col("_start")) & (d < F.col("_end")))
    stretches = met.withColumn("_start", F.explode(during))
    stretches = stretches.withColumn("_end", F.array_min(F.filter("_days", lambda d: d > F.col("_start")))).drop("_days")
    repeated = dedup.clean_visits(stretches, policies, replace(p, key=("_start", *key))).withColumn("_n", F.lit(1).cast("bigint"))

    # What each day adds and takes away, then running sums over the days of a facility.
    columns = [p.facility, "_as_seen", "_start", "_end", "_n", *filled]
    changes = F.array(F.struct(F.col("_start").alias("_day"), F.lit(1).alias("_sign")), F.struct(F.col("_end").alias("_day"), F.lit(-1).alias("_sign")))
    changed = single.select(columns).unionByName(repeated.select(columns)).select("*", F.inline(changes))
    seen = F.col("_as_seen")
    names = {f"{c}{suffix}": F.sum(F.when(view, F.col(c) * F.col("_sign")).otherwise(0)) for c in ("_n", *filled) for view, suffix in ((seen, "_run"), (~seen, "_settled"))}
    daily = changed.groupBy(p.facility, "_day").agg(*[total.alias(name) for name, total in names.items()])
    along = Window.partitionBy(p.facility).orderBy("_day")
    until_now = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(p.facility, "_day", F.lead("_day").over(along).alias("_next"), *[F.sum(name).over(until_now).alias(name) for name in names])
    totals = running.filter("_n_run > 0 OR _n_settled > 0").withColumn("run_date", F.explode(F.sequence("_day", F.date_sub("_next", 1))))
    tiers = [
        F.struct(
            F.lit(t).cast("int").alias("tier"),
            F.col("_n_run").alias("visits"),
            percent(F.col(f"_t{t}_run"), F.col("_n_run") * len(fields)).alias("percent"),
            F.col("_n_settled").alias("settled_visits"),
            percent(F.col(f"_t{t}_settled"), F.col("_n_settled") * len(fields)).alias("settled_percent"),
        )
        for t, fields in sorted(layout.items())
    ]
    return totals.select("run_date", p.facility, F.inline(F.array(*tiers)))
