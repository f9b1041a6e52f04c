"""Completeness reports that landed batches keep current, without another pass over all visits.

A late record can turn a unique visit into a duplicate, or replace the copy
that a policy kept. Both happen only among the rows of its visit key. So the
visits are stored narrow and in buckets of that key; a batch reads and rewrites
the buckets of its own keys, resolves duplicates there as they stood before and
after it, and stores by how much each facility's counts changed. Batches that
wait together do so in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_filled, percent
from visitlens.operators import dedup
from visitlens.plans import tables
from visitlens.plans.buckets import BUCKETS, BucketedTable
from visitlens.plans.incremental import FILE_ROWS
from visitlens.profile import DEFAULT_PROFILE, Profile
from visitlens.sources import landed


class LiveReports:
    """The stored visits and count changes under ``base``.

    ``tiers`` lists the fields of each tier; a field listed twice counts twice.
    Choose ``buckets`` so that one holds some hundred megabytes of narrow rows.
    """

    def __init__(
        self, spark: SparkSession, base: str, policies: DataFrame, tiers: Mapping[int, Sequence[str]],
        profile: Profile = DEFAULT_PROFILE, buckets: int = BUCKETS,
    ):
        self.spark, self.base, self.policies, self.tiers, self.profile = spark, base, policies, tiers, profile
        self.rows = BucketedTable(spark, f"{base}/rows", profile.key, buckets)
        self.filled = [f"filled_{tier}" for tier in sorted(tiers)]

    def start(self, visits: DataFrame) -> None:
        """Store the earlier visits and their counts, unless that is done."""
        if tables.latest_commit(self.spark, self.base) is not None:
            return
        p = self.profile
        self.rows.merge(self._narrow(visits, lambda f: F.col(f"`{f}`")), lambda stored, incoming: incoming)
        stored = self.rows.read()
        if stored is None:
            stored = self._narrow(visits, lambda f: F.col(f"`{f}`"))
        clean = dedup.clean_visits(stored, self.policies, p).withColumn("change", F.lit(1)).withColumn("place", F.lit(0))
        last = stored.agg(F.max(p.row_id)).first()[0] or 0
        self._commit(clean, [{"place": 0, "batch_id": 0, "next_row_id": last + 1}])

    def add_landed(self, files: DataFrame) -> None:
        """Add the batches of ``files`` that are not in yet, lowest batch id first.

        All that wait are stored in one pass. Row ids rise from batch to batch,
        so the store as it stood after each of them can be told from the ids.
        """
        p = self.profile
        done = tables.read_commits(self.spark, self.base).filter("place > 0").select("batch_id")
        pending = files.filter("batch_id IS NOT NULL").join(done, "batch_id", "left_anti")
        # One row per delivered batch that waits.
        batches = pending.groupBy("batch_id").count().orderBy("batch_id").collect()
        if not batches:
            return
        last = tables.latest_commit(self.spark, self.base)
        start = last["next_row_id"]
        commits, bounds, before = [], [], 0
        for place, (batch, count) in enumerate(batches, last["place"] + 1):
            bounds.append(start + before * FILE_ROWS)
            before += count
            commits.append({"place": place, "batch_id": batch, "next_row_id": start + (before + 1) * FILE_ROWS})

        order = F.row_number().over(Window.orderBy("batch_id", "file_id")) - 1
        numbered = pending.select("batch_id", "file_id").withColumn("order", order.cast("bigint"))
        parsed = landed.parse_landed_files(pending).filter("record_no > 0").join(numbered, ["batch_id", "file_id"]).select(
            "*", (F.lit(start) + F.col("order") * FILE_ROWS + F.col("record_no")).alias(p.row_id),
            (F.col("field_count") != F.col("expected")).alias("malformed"),
        )
        path = f"{self.base}/landed/version={tables.new_version()}"
        parsed.drop("header", "order").write.partitionBy("malformed").parquet(path)
        schema = f"file_id long, record_no long, field_count int, expected int, fields map<string,string>, `{p.row_id}` long, malformed boolean"
        good = self.spark.read.schema(schema).parquet(path).filter("NOT malformed")
        incoming = self._narrow(good, lambda f: F.try_element_at("fields", F.lit(f)))

        # All rows from ``start`` on are of these batches, also those of a stopped attempt.
        earlier = F.col(p.row_id) < start

        def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            return new if stored is None else stored.filter(earlier).unionByName(new)

        touched = self.rows.merge(incoming, combine)
        since = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound <= F.col(p.row_id)))
        arrived = F.when(earlier, 0).otherwise(since + last["place"])
        self._commit(self._changes((self.rows.read(touched) if touched else incoming).withColumn("_arrived", arrived)), commits)

    def _changes(self, rows: DataFrame) -> DataFrame:
        """Rows that became clean (``change`` 1) or no longer are (-1) at each ``place``, the batches by which rows arrived."""
        p = self.profile
        new_keys = rows.filter("_arrived > 0").select(*[F.col(k).alias(f"_new{i}") for i, k in enumerate(p.key)], F.col("_arrived").alias("place")).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_new{i}")) for i, k in enumerate(p.key)]
        # All states go through one resolution, told apart by two more key parts.
        states = F.when(F.col("_arrived") < F.col("place"), F.array(F.lit("before"), F.lit("after"))).otherwise(F.array(F.lit("after")))
        met = rows.join(new_keys, [*same, F.col("_arrived") <= F.col("place")]).drop(*[f"_new{i}" for i in range(len(p.key))])
        clean = dedup.clean_visits(met.withColumn("_state", F.explode(states)), self.policies, replace(p, key=(*p.key, "place", "_state")))
        change = F.count_if(F.col("_state") == "after") - F.count_if(F.col("_state") == "before")
        return clean.groupBy("place", p.row_id, p.facility, *self.filled).agg(change.alias("change")).filter("change != 0")

    def _narrow(self, records: DataFrame, field) -> DataFrame:
        """What duplicates and counts depend on: key, time, whether there is a diagnosis, and filled cells per tier."""
        p = self.profile
        diagnosis = field(p.diagnosis)
        cells = [
            sum((is_filled(field(f), p.placeholders).cast("int") for f in self.tiers[tier]), F.lit(0)).alias(name)
            for tier, name in zip(sorted(self.tiers), self.filled)
        ]
        return records.select(
            p.row_id, *[field(c).alias(c) for c in (p.facility, *p.key, p.visit_time)],
            F.when(diagnosis != "", "given").otherwise(diagnosis).alias(p.diagnosis), *cells,
        )

    def _commit(self, changed: DataFrame, commits: Sequence[dict]) -> None:
        """Store the changes per place and facility; the commits, one per place, make them count together."""
        counts = changed.groupBy("place", self.profile.facility).agg(
            F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("removed"),
            *[F.sum(F.col(c) * F.col("change")).alias(c) for c in self.filled],
        )
        version = tables.new_version()
        named = counts.withColumn("version", F.format_string(f"{version}-%09d", "place")).drop("place")
        named.write.mode("append").partitionBy("version").parquet(f"{self.base}/changes")
        tables.commit_all(self.spark, self.base, [{"version": f"{version}-{c['place']:09d}", **c} for c in commits])

    def history(self) -> DataFrame:
        """Per landed batch and facility that it changed: clean visits added and removed, and the figures after it."""
        p = self.profile
        commits = tables.read_commits(self.spark, self.base).select("version", "place", "batch_id").collect()
        folder = f"{self.base}/changes"
        schema = f"`{p.facility}` string, added long, removed long, " + "".join(f"{c} long, " for c in self.filled) + "version string"
        stored = self.spark.read.schema(schema).parquet(folder)
        placed = stored.join(self.spark.createDataFrame(commits, "version string, place long, batch_id long"), "version")
        # One row per facility and batch is left here.
        so_far = Window.partitionBy(p.facility).orderBy("place")
        clean = F.sum(F.col("added") - F.col("removed")).over(so_far)
        rates = [
            percent(F.sum(name).over(so_far), clean * len(self.tiers[tier])).alias(f"tier{tier}_percent")
            for tier, name in zip(sorted(self.tiers), self.filled)
        ]
        report = placed.select("place", "batch_id", p.facility, "added", "removed", clean.alias("clean_visits"), *rates)
        return report.filter("place > 0").drop("place")
