"""Distinct patients of any period, from stored sketches of each facility and day.

A sketch stands for the set of patient ids seen on a day, and sketches merge
into that of several days. New visits add sketches of their own days; a period
is answered from the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_filled, parse_visit_time
from visitlens.plans import tables
from visitlens.profile import DEFAULT_PROFILE, Profile

#: Sketches with 2**14 registers: a standard error of 0.8 %, in at most 16 KB.
REGISTERS = 14


class PatientCounts:
    """The sketches under ``base``."""

    def __init__(self, spark: SparkSession, base: str, profile: Profile = DEFAULT_PROFILE):
        self.spark, self.base, self.profile = spark, base, profile

    def add(self, visits: DataFrame) -> None:
        """Summarise the visits whose row id is above all that were added before."""
        p = self.profile
        earlier = tables.latest_commit(self.spark, self.base)
        new = visits if earlier is None else visits.filter(F.col(p.row_id) > earlier["last_row_id"])
        last = new.agg(F.max(p.row_id)).first()[0]
        if last is None:
            return
        patient = F.col(p.patient).cast("string")
        daily = (
            new.filter(F.col(p.row_id) <= last)
            .select(p.facility, F.to_date(parse_visit_time(p.visit_time)).alias("visit_date"),
                    F.when(is_filled(patient, p.placeholders), patient).alias("patient"))
            .filter("visit_date IS NOT NULL")
            .groupBy(p.facility, "visit_date").agg(F.hll_sketch_agg("patient", REGISTERS).alias("sketch"))
        )
        version = tables.new_version()
        tables.write_version(daily, self.base, version)
        tables.commit(self.spark, self.base, version, last_row_id=last)

    def daily(self) -> DataFrame:
        """One sketch per facility and visit date, over everything added."""
        versions = sorted(r["version"] for r in tables.read_commits(self.spark, self.base).select("version").collect())
        stored = self.spark.read.parquet(*[f"{self.base}/version={v}" for v in versions])
        return stored.groupBy(self.profile.facility, "visit_date").agg(F.hll_union_agg("sketch").alias("sketch"))

    def rolling(self, days: int = 30) -> DataFrame:
        """Per facility and visit date: distinct patients there and statewide from ``days`` before to that date."""
        facility = self.profile.facility

        def patients(period):
            span = period.orderBy(F.unix_date("visit_date")).rangeBetween(-days, 0)
            return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(span))

        daily = self.daily()
        # One row per date is left here, so a single task can run along them.
        state = daily.groupBy("visit_date").agg(F.hll_union_agg("sketch").alias("sketch")).select(
            "visit_date", patients(Window.partitionBy()).alias("statewide_patients")
        )
        local = daily.select(facility, "visit_date", patients(Window.partitionBy(facility)).alias("patients"))
        return local.join(state, "visit_date").select(facility, "visit_date", "patients", "statewide_patients")
