"""Dropping exact copies from a stream of visit rows.

Passed rows are appended to a table. Beside it, every micro-batch appends what
it has seen: the digest of each record and its last arrival. A micro-batch
compares its digests with those seen lately; it rewrites nothing, and what is
older than the copy window is no longer read.

Micro-batches are expected in received order; within one any order will do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import fingerprint, micros
from visitlens.plans import tables
from visitlens.profile import DEFAULT_PROFILE, SOURCE_FIELDS, Profile

DAY = 86_400_000_000
COPY_WINDOW_DAYS = 30


class CopyFilter:
    """Passes rows that have no earlier copy in the ``days`` before their arrival.

    Copies are equal in all ``fields``; NULL equals NULL. A row that comes in a
    later micro-batch than a newer copy of itself counts as a copy, since that
    one has been passed on already.
    """

    def __init__(
        self, spark: SparkSession, base: str, fields: Sequence[str] = SOURCE_FIELDS,
        profile: Profile = DEFAULT_PROFILE, days: int = COPY_WINDOW_DAYS,
    ):
        self.spark, self.base, self.fields, self.profile, self.window = spark, base, list(fields), profile, days * DAY

    def _committed(self, part: str, since: int | None = None) -> DataFrame | None:
        commits = tables.read_commits(self.spark, self.base)
        if commits is not None and since is not None:
            commits = commits.filter(F.col("last") >= since)
        versions = [] if commits is None else [r["version"] for r in commits.select("version").collect()]
        return self.spark.read.parquet(*[f"{self.base}/{part}/version={v}" for v in sorted(versions)]) if versions else None

    def passed(self) -> DataFrame | None:
        """All rows passed so far, every column unchanged; None before the first micro-batch."""
        return self._committed("rows")

    def fresh(self, batch: DataFrame, seen: DataFrame | None) -> DataFrame:
        """Ids of the batch's rows to pass, given digests ``seen`` before with their last arrival."""
        p = self.profile
        at = micros(p.received_at)
        # Of copies within one day only the first can pass, so a record copied very often meets in few rows.
        days = batch.groupBy(fingerprint(self.fields).alias("digest"), F.floor(at / DAY).alias("day")).agg(
            F.min(F.struct(at.alias("at"), F.col(p.row_id).alias("row"))).alias("first"), F.max(at).alias("last")
        )
        before = F.max("last").over(Window.partitionBy("digest").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
        days = days.select("digest", "first", before.alias("before"))
        if seen is not None:
            days = days.join(seen.groupBy("digest").agg(F.max("last").alias("seen")), "digest", "left")
            days = days.withColumn("before", F.greatest("before", "seen"))
        passes = F.col("before").isNull() | (F.col("first.at") - F.col("before") > self.window)
        return days.filter(passes).select(F.col("first.row").alias(p.row_id))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's fresh rows. A batch that was committed before is left alone."""
        p = self.profile
        commits = tables.read_commits(self.spark, self.base)
        if commits is not None and not commits.filter(F.col("batch_id") == batch_id).isEmpty():
            return
        first, last = batch.agg(F.min(micros(p.received_at)), F.max(micros(p.received_at))).first()
        if first is None:
            return
        version = tables.new_version()
        fresh = self.fresh(batch, self._committed("seen", since=first - self.window))
        tables.write_version(batch.join(fresh, p.row_id, "left_semi"), f"{self.base}/rows", version)
        seen = batch.groupBy(fingerprint(self.fields).alias("digest")).agg(F.max(micros(p.received_at)).alias("last"))
        tables.write_version(seen, f"{self.base}/seen", version)
        tables.commit(self.spark, self.base, version, batch_id=batch_id, last=last)
