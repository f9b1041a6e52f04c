"""The whole batch job: window, snapshot, audit, resolve and report.

Steps, as a data team runs them each day:

1. Check that the extract has every required column (names the missing).
2. Keep the rows whose valid visit date lies in the trailing window and
   write them once as the period's snapshot (reused on rerun).
3. Tag the snapshot's rows with the duplicate rules and write the tagged
   rows once; every output below reads that table, so the key shuffle runs
   a single time and later steps restart from it.
4. Write the duplicates audit and the surviving duplicates, the race
   breakdown and the three completeness tiers as headed CSV into a fresh
   run folder, then commit the run. The newest committed run replaces the
   earlier ones for readers; a stopped run is never visible.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import completeness, dedup, periods, race
from visitlens.plans import csv_io, tables
from visitlens.profile import DEFAULT_PROFILE, Profile
from visitlens.sources.tables import VisitStore, require_columns, tier_fields

OUTPUTS = ("snapshot", "duplicates", "non_duplicates", "race_breakdown", "priority_1", "priority_2", "priority_3")


def window_snapshot(
    spark: SparkSession, store: VisitStore, base: str, as_of: date, days: int, refresh: bool
) -> DataFrame:
    key = f"{as_of.isoformat()}/{days}"
    if not refresh:
        done = tables.latest_commit(spark, base, source=store.root, window=key)
        if done is not None:
            return spark.read.parquet(done["path"])
    version = tables.new_version()
    path = tables.write_version(periods.trailing_window(store.visits, as_of, days), base, version)
    tables.commit(spark, base, version, path=path, source=store.root, window=key)
    return spark.read.parquet(path)


def quality_run(
    spark: SparkSession,
    store: VisitStore,
    out: str,
    as_of: date = date(2026, 5, 31),
    days: int = 30,
    refresh: bool = False,
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Run the job and return one row per output with its row count."""
    p = profile
    tiers = {t: tier_fields(store.report_fields, t) for t in (1, 2, 3)}
    required = {p.facility, p.visit_time, p.row_id, *p.key} | {f for fs in tiers.values() for f in fs}
    require_columns(store.visits, sorted(required), "visit_extract")

    snap = window_snapshot(spark, store, f"{out}/snapshot", as_of, days, refresh)
    run = tables.new_version()
    run_dir = f"{out}/runs/version={run}"
    tagged_path = f"{run_dir}/_tagged"
    dedup.tag_visits(snap, store.policies, p).write.mode("errorifexists").parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)
    clean = tagged.filter("keep").select(*snap.columns)
    codes = race.CodeTable(store.race_labels, p)

    dups = tagged.filter(F.col("key_count") >= 2)
    outputs: dict[str, DataFrame] = {
        "duplicates": dups.select(p.row_id, *dedup.AUDIT_FIELDS),
        "non_duplicates": dups.filter("keep").select(*snap.columns),
        "race_breakdown": race.race_breakdown_wide(clean, codes).orderBy(p.facility).coalesce(1),
    }
    for t in (1, 2, 3):
        outputs[f"priority_{t}"] = completeness.tier_report(clean, tiers[t], p).orderBy(p.facility).coalesce(1)

    counts = {"snapshot": snap.count()}
    for name, df in outputs.items():
        path = f"{run_dir}/{name}"
        csv_io.csv_ready(df).write.mode("errorifexists").options(**csv_io.WRITE_OPTIONS).csv(path)
        counts[name] = spark.read.options(**csv_io.READ_OPTIONS).csv(path).count()
    tables.commit(spark, f"{out}/runs", run, path=run_dir, as_of=as_of.isoformat(), days=days)
    return spark.createDataFrame([(o, int(counts[o])) for o in OUTPUTS], "output string, rows bigint")
