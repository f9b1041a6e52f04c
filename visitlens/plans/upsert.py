"""A stored current-visits table, of which a merge rewrites only the buckets it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import history
from visitlens.plans.buckets import BUCKET, BUCKETS, PIECE, BucketedTable
from visitlens.profile import DEFAULT_PROFILE, Profile


def upsert(
    spark: SparkSession, incoming: DataFrame, base: str, profile: Profile = DEFAULT_PROFILE, buckets: int = BUCKETS
) -> DataFrame:
    """Merge rows into the table at ``base`` and return the new current table.

    The merge keeps the newest received version per (visit key, facility);
    it is commutative and idempotent, so a restarted or repeated merge gives
    the same table.
    """

    table = BucketedTable(spark, base, history.store_key(profile), buckets)

    def newest(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        rows, place = table.placed(rows), [BUCKET, PIECE]
        if stored is None:
            return history.current_versions(rows, profile, place=place).drop(PIECE)
        return history.merge_current(table.placed(stored), rows, profile, place).drop(PIECE)

    table.merge(incoming, newest)
    current = table.read()
    return incoming.limit(0) if current is None else current
