"""Tables in hash buckets of a key, of which a merge rewrites only those that it touches.

Every merge writes new versions of the touched buckets and then commits them
all with one small file. Readers take each bucket's newest committed version,
so a stopped merge changes nothing, and other buckets are not even read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.plans import tables

BUCKETS = 64
BUCKET = "_bucket"
PIECE = "_piece"
PIECES = 16


class BucketedTable:
    """A keyed table at ``base``. ``buckets`` counts for a new table only; an existing one keeps its number.

    Choose it so that a bucket holds some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, base: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.base, self.keys = spark, base, list(keys)
        commits = tables.read_commits(spark, base)
        self.buckets = buckets if commits is None else commits.select("buckets").first()["buckets"]

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.keys]), F.lit(self.buckets)).cast("int")

    def placed(self, rows: DataFrame) -> DataFrame:
        """Rows with their bucket and the piece of it, by which several tasks can share a large bucket."""
        piece = F.pmod(F.xxhash64(F.lit(PIECE), *[F.col(f"`{k}`") for k in self.keys]), F.lit(PIECES)).cast("int")
        return rows.withColumn(BUCKET, self.bucket_of()).withColumn(PIECE, piece)

    def versions(self) -> dict[int, str]:
        """The newest committed folder of every bucket that holds rows."""
        commits = tables.read_commits(self.spark, self.base)
        if commits is None:
            return {}
        written = commits.select("version", F.explode(F.split("touched", ",")).alias("bucket")).filter("bucket <> ''")
        newest = written.groupBy(F.col("bucket").cast("int")).agg(F.max("version")).collect()
        return {bucket: f"{self.base}/version={version}/{BUCKET}={bucket}" for bucket, version in newest}

    def read(self, only: Sequence[int] | None = None) -> DataFrame | None:
        """The whole table, or some buckets of it; None where nothing is stored."""
        paths = [path for bucket, path in sorted(self.versions().items()) if only is None or bucket in set(only)]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], **info) -> list[int]:
        """Write ``combine(stored rows, incoming)`` over the buckets of the incoming keys; returns these buckets.

        ``combine`` gets all stored rows of those buckets and returns their new
        content, in which every key stays in its bucket. If that has the column
        ``BUCKET``, its rows already lie together by bucket and are written as they are.
        """
        touched = sorted(r[0] for r in incoming.select(self.bucket_of()).distinct().collect())
        version = tables.new_version()
        if touched:
            merged = combine(self.read(touched), incoming)
            if BUCKET not in merged.columns:
                # Adaptive execution then splits large buckets over several tasks and files.
                merged = merged.withColumn(BUCKET, self.bucket_of()).hint("rebalance", BUCKET)
            merged.write.partitionBy(BUCKET).parquet(f"{self.base}/version={version}")
        tables.commit(self.spark, self.base, version, buckets=self.buckets, touched=",".join(map(str, touched)), **info)
        return touched
