"""The visit snapshot: stored rows plus well-formed landed records.

The snapshot is written once as a table with one column per source field
and reused until a refresh is asked for; a stopped build is never visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.plans import tables
from visitlens.profile import DEFAULT_PROFILE, SOURCE_FIELDS, Profile
from visitlens.sources import landed
from visitlens.sources.tables import VisitStore

RECORD_BASE = 1_000_000


def build_snapshot(store: VisitStore, fields: Sequence[str] = SOURCE_FIELDS, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """batch_id, origin ('store' or 'landed'), source_id and the source fields."""
    p = profile
    stored = store.visits.select(
        F.col(p.batch_id).alias("batch_id"),
        F.lit("store").alias("origin"),
        F.col(p.row_id).alias("source_id"),
        *[F.col(f) for f in fields],
    )
    records = landed.landed_records(store.files).select(
        "batch_id",
        F.lit("landed").alias("origin"),
        (F.col("file_id") * RECORD_BASE + F.col("record_no")).alias("source_id"),
        *[F.col("fields")[f].alias(f) for f in fields],
    )
    return stored.unionByName(records)


def load_or_build(
    spark: SparkSession, store: VisitStore, base: str, refresh: bool = False
) -> tuple[DataFrame, bool]:
    """The committed snapshot of this store, building it when absent.

    Returns the snapshot and whether it was built by this call.
    """
    if not refresh:
        done = tables.latest_commit(spark, base, source=store.root)
        if done is not None:
            return spark.read.parquet(done["path"]), False
    version = tables.new_version()
    path = tables.write_version(build_snapshot(store), base, version)
    tables.commit(spark, base, version, path=path, source=store.root)
    return spark.read.parquet(path), True


def as_field_map(snapshot: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """batch_id, origin, source_id and a map of the source fields."""
    m = F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f))])
    return snapshot.select("batch_id", "origin", "source_id", m.alias("fields"))
