"""Versions of a visit over time, current state, and ordered extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import parse_visit_time
from visitlens.operators import dedup
from visitlens.operators.packing import packed
from visitlens.operators.segments import with_neighbours
from visitlens.profile import DEFAULT_PROFILE, Profile
from visitlens.session import shared_folder

#: A key with more versions than this is reduced to its newest one before rows are shuffled.
CROWD = 10_000


def store_key(p: Profile) -> list[str]:
    return [*p.key, p.facility]


def visit_version_history(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every received version of each visit per facility with its valid period.

    Versions are ordered by received_at, then row_id.
    """
    p = profile
    rows = visits.select(p.row_id, *store_key(p), p.received_at)
    placed = with_neighbours(rows, store_key(p), [p.received_at, p.row_id], p.received_at)
    return placed.select(
        p.row_id, *store_key(p), F.col("rank").cast("int").alias("version"),
        F.col(p.received_at).alias("valid_from"), F.col("next").alias("valid_to"), F.col("next").isNull().alias("is_current"),
    )


def current_versions(
    visits: DataFrame, profile: Profile = DEFAULT_PROFILE, ties: Sequence[str] = (), place: Sequence[str] = ()
) -> DataFrame:
    """The newest received version per (visit key, facility), all columns.

    Columns named in ``ties`` tell copies of one row apart; the copy with the
    highest values stays. Those of ``place`` depend on the key alone; the
    result is dealt to tasks by them, so that it needs no further shuffle.

    Whole rows are shuffled once. Of keys with very many versions, such as
    blank ids, only the newest version is, so no task gets them all.
    """
    p = profile
    keys = store_key(p)
    age = F.struct(p.received_at, p.row_id, *ties)
    crowded = visits.groupBy(
        *[F.col(k).alias(s) for k, s in zip(p.key, dedup._stat_keys(p))], F.col(p.facility).alias(dedup._FAC)
    ).agg(F.max(age).alias("_top"), F.count(F.lit(1)).alias("_versions")).filter(F.col("_versions") > CROWD).drop("_versions")
    # At most one row in CROWD, which is small enough for every task.
    rows = dedup._join_on_keys(visits, F.broadcast(crowded), p, with_facility=True, how="left")
    rows = rows.filter(F.col("_top").isNull() | (age == F.col("_top"))).drop("_top")

    def newest(df: DataFrame) -> DataFrame:
        whole = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in (*place, *keys)])
        groups = df.repartition(*(place or keys)).groupBy(*place, *keys).agg(F.max_by(whole, age).alias("_newest"))
        return groups.select(*place, *keys, "_newest.*")

    return packed(rows, [*keys, *place, *ties], newest)


def merge_current(
    current: DataFrame, incoming: DataFrame, profile: Profile = DEFAULT_PROFILE, place: Sequence[str] = ()
) -> DataFrame:
    """Merge incoming rows into a current-state table (same columns).

    Any load order gives the same table, and so does a repeated load: a row
    that both sides hold is taken from the incoming one.
    """
    both = current.withColumn("_incoming", F.lit(0)).unionByName(
        incoming.select(*current.columns).withColumn("_incoming", F.lit(1))
    )
    return current_versions(both, profile, ["_incoming"], place).drop("_incoming")


def ordered_positions(df: DataFrame, order: Sequence[str], partitions: int) -> DataFrame:
    """Rows with ``position``, their 1-based rank in a total order.

    The rows are range-partitioned and sorted, then numbered inside each
    partition; each partition's offset is the row count of the partitions
    before it (a table of one row per partition). No task sees more than
    its range.
    """
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # Stored once: range borders come from a sample, so a second run could differ.
    shared_folder(df.sparkSession)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(offsets, "_pid")
        .withColumn("position", F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
        .drop("_pid", "_mid", "_off")
    )


def extract_order(profile: Profile = DEFAULT_PROFILE) -> list[Column]:
    """Facility, facility number, visit time and row id, ascending, NULL first."""
    return [F.col(c).asc_nulls_first() for c in (*profile.extract_order, profile.row_id)]


def in_extract_order(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Whole visit rows, sorted for an export."""
    p = profile
    return packed(visits, [*p.extract_order, p.row_id], lambda rows: rows.orderBy(*extract_order(p)))


def ordered_extract(visits: DataFrame, partitions: int = 8, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Visit rows in extract order with their position."""
    p = profile
    rows = visits.select(*p.extract_order, p.row_id)
    return ordered_positions(rows, extract_order(p), partitions).select(
        "position", p.row_id, *p.extract_order
    )


def transfer_paths(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct facility paths of visit keys seen at two or more facilities.

    Rows of such keys are ordered by valid visit time (invalid last), then
    row_id; consecutive repeats of a facility merge into one step. Only run
    starts are collected per key.
    """
    p = profile
    keys = dedup._stat_keys(p)
    g = dedup.group_stats(visits, p)
    multi = (
        g.groupBy(*keys).agg(F.count(dedup._FAC).alias("_nf")).filter(F.col("_nf") >= 2).drop("_nf")
    )
    rows = dedup._join_on_keys(visits, multi, p, with_facility=False).select(
        *p.key, p.facility, p.row_id, parse_visit_time(p.visit_time).alias("_ts")
    )
    rows = rows.withColumn("_late", F.col("_ts").isNull())
    starts = with_neighbours(rows, p.key, ["_late", "_ts", p.row_id], p.facility).filter(
        F.col("previous").isNull() | (F.col("previous") != F.col(p.facility))
    )
    paths = starts.groupBy(*p.key).agg(
        F.array_sort(
            F.collect_list(F.struct("_late", "_ts", p.row_id, p.facility))
        ).alias("_steps")
    )
    steps = F.transform(F.col("_steps"), lambda s: s.getField(p.facility))
    return (
        paths.select(F.array_join(steps, " > ").alias("path"), (F.size(steps) - 1).cast("int").alias("hops"))
        .groupBy("path", "hops")
        .agg(F.count(F.lit(1)).alias("key_count"))
    )


# Reference statements (DuckDB) of what the history queries return.

VISIT_VERSION_HISTORY_SQL = """
SELECT row_id, C_Unique_Patient_ID, Visit_ID, C_Patient_Class, HospitalName,
  CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
  lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM visit_extract
WINDOW w AS (PARTITION BY C_Unique_Patient_ID, Visit_ID, C_Patient_Class, HospitalName ORDER BY received_at, row_id)
"""
UPSERT_CURRENT_VISITS_SQL = """
SELECT row_id FROM (
  SELECT row_id, row_number() OVER (PARTITION BY C_Unique_Patient_ID, Visit_ID, C_Patient_Class, HospitalName
                                    ORDER BY received_at DESC, row_id DESC) AS rn FROM visit_extract) WHERE rn = 1
"""
ORDERED_EXTRACT_SQL = """
SELECT row_number() OVER (ORDER BY HospitalName NULLS FIRST, C_Processed_Facility_ID NULLS FIRST,
                          C_Visit_Date_Time NULLS FIRST, row_id) AS position,
  row_id, HospitalName, C_Processed_Facility_ID, C_Visit_Date_Time
FROM visit_extract
"""
