"""State tables kept by streaming queries through ``foreachBatch``.

Each micro-batch merges its rows into the state with batch operators and
writes the result as a new version, then commits the batch id. A replayed
batch (after a restart from the last checkpoint) finds its id committed and
is skipped, so no row is counted or passed twice. Nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.plans import tables
from visitlens.plans.buckets import BucketedTable


class CommittedState:
    """A versioned table advanced once per streaming micro-batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def current(self) -> DataFrame | None:
        done = tables.latest_commit(self.spark, self.base)
        return None if done is None else self.spark.read.parquet(done["path"])

    def committed(self, batch_id: int) -> bool:
        commits = tables.read_commits(self.spark, self.base)
        return commits is not None and commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def advance(self, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        if self.committed(batch_id):
            return
        merged = merge(self.current(), batch)
        version = tables.new_version()
        path = tables.write_version(merged, self.base, version)
        tables.commit(self.spark, self.base, version, path=path, batch_id=int(batch_id))


class KeyedState(BucketedTable):
    """A state table by key, of which a micro-batch rewrites only the buckets of its own keys."""

    def current(self) -> DataFrame | None:
        return self.read()

    def advance(self, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        commits = tables.read_commits(self.spark, self.base)
        if commits is None or commits.filter(F.col("batch_id") == batch_id).isEmpty():
            self.merge(batch, merge, batch_id=batch_id)


def visit_stream(spark: SparkSession, root: str, table: str = "visit_extract", files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the store's visit rows (new files are picked up as they land).

    The table may be one file or a folder of part files.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if all(name.endswith(f"/{table}.parquet") for name in stored.inputFiles()):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything available now to ``handle(rows, batch_id)``, then stop (restartable)."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
