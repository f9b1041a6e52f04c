"""Exactly-once loading of landed batches into the visit store.

Each load parses the files of the batches that are still pending and writes
their records as visit rows, malformed ones apart, and a ledger entry per
batch. One commit then makes all of it visible. The commits are the list of
folders that readers combine with the earlier rows, so a stopped load leaves
nothing behind for them, and a later one skips what is loaded.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.plans import tables
from visitlens.profile import DEFAULT_PROFILE, Profile
from visitlens.sources import landed
from visitlens.sources.tables import VisitStore

#: Row ids set aside for each file; no file holds as many records.
FILE_ROWS = 1_000_000_000
REPORT = ("batch_id", "file_count", "records_loaded", "records_rejected")


LEDGER = "batch_id long, file_count long, records_loaded long, records_rejected long"


def _record_schema(p: Profile) -> str:
    fields = "".join(f"`{f}` string, " for f in p.source_fields)
    place = "file_id long, record_no long, field_count int, expected int, malformed boolean"
    return f"`{p.row_id}` long, `{p.batch_id}` long, `{p.received_at}` timestamp_ntz, {fields}{place}"


def _committed(spark: SparkSession, target: str, part: str, schema: str) -> DataFrame | None:
    """The rows of ``part`` that committed loads wrote."""
    commits = tables.read_commits(spark, target)
    if commits is None:
        return None
    folder = f"{target}/{part}"
    versions = sorted(r["version"] for r in commits.select("version").collect())
    return spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/version={v}" for v in versions])


def load_landed_batches(spark: SparkSession, store: VisitStore, target: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Load all landed batches that are not loaded yet; the report over all loaded ones."""
    p = profile
    pending = store.batches.filter(F.col("status") == "landed").select("batch_id", "fetched_at")
    done = _committed(spark, target, "ledger", LEDGER)
    if done is not None:
        pending = pending.join(done, "batch_id", "left_anti")
    if not pending.isEmpty():
        _load(spark, store, pending, target, p)
    return batch_report(spark, store, target)


def _load(spark: SparkSession, store: VisitStore, pending: DataFrame, target: str, p: Profile) -> None:
    earlier = tables.latest_commit(spark, target)
    # Loaded rows count as later than all before them, in the order of batch, file and record.
    start = earlier["next_row_id"] if earlier else (store.visits.agg(F.max(p.row_id)).first()[0] or 0) + 1
    version = tables.new_version()

    files = store.files.join(pending, "batch_id", "left_semi")
    # One narrow row per file, so a single task can number them.
    place = F.row_number().over(Window.orderBy("batch_id", "file_id")) - 1
    numbered = files.select("batch_id", "file_id").withColumn("place", place.cast("bigint"))
    parsed = landed.parse_landed_files(files).filter(F.col("record_no") > 0)
    records = parsed.join(numbered.drop("batch_id"), "file_id").join(pending, "batch_id").select(
        (F.lit(start) + F.col("place") * FILE_ROWS + F.col("record_no")).alias(p.row_id),
        F.col("batch_id").alias(p.batch_id), F.col("fetched_at").alias(p.received_at),
        *[F.try_element_at("fields", F.lit(f)).alias(f) for f in p.source_fields],
        "file_id", "record_no", "field_count", "expected",
        (F.col("field_count") != F.col("expected")).alias("malformed"),
    )
    path = f"{target}/records/version={version}"
    records.write.partitionBy("malformed").parquet(path)

    written = spark.read.schema(_record_schema(p)).parquet(path)
    counts = written.groupBy(F.col(p.batch_id).alias("batch_id")).agg(
        F.count_if(~F.col("malformed")).alias("records_loaded"), F.count_if("malformed").alias("records_rejected")
    )
    per_batch = files.groupBy("batch_id").agg(F.count(F.lit(1)).alias("file_count"))
    # Batches whose files hold no records still count as loaded.
    ledger = pending.join(per_batch, "batch_id", "left").join(counts, "batch_id", "left").fillna(0).select(*REPORT)
    tables.write_version(ledger, f"{target}/ledger", version)
    tables.commit(spark, target, version, next_row_id=start + (numbered.count() + 1) * FILE_ROWS)


def batch_report(spark: SparkSession, store: VisitStore, target: str) -> DataFrame:
    """Per loaded batch: files, records loaded and rejected, and whether that meets the sender's count."""
    ledger = _committed(spark, target, "ledger", LEDGER)
    claims = store.batches.select("batch_id", "reported_rows")
    if ledger is None:
        ledger = claims.limit(0).select("batch_id", *[F.lit(0).cast("bigint").alias(c) for c in REPORT[1:]])
    matches = F.col("records_loaded") + F.col("records_rejected") == F.col("reported_rows")
    return ledger.join(claims, "batch_id", "left").select(*REPORT, "reported_rows", matches.alias("count_matches"))


def _records(spark: SparkSession, target: str, malformed: bool, p: Profile) -> DataFrame | None:
    records = _committed(spark, target, "records", _record_schema(p))
    return records and records.filter(F.col("malformed") == malformed)


def quarantined_records(spark: SparkSession, target: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame | None:
    """Where the malformed records of loaded files sit, with their number of fields and the header's."""
    records = _records(spark, target, malformed=True, p=profile)
    return records and records.select(F.col(profile.batch_id).alias("batch_id"), "file_id", "record_no", "field_count", "expected")


def with_loaded_batches(spark: SparkSession, store: VisitStore, target: str, profile: Profile = DEFAULT_PROFILE) -> VisitStore:
    """The store with the loaded records among its visits, for any report to read."""
    records = _records(spark, target, malformed=False, p=profile)
    p = profile
    return store if records is None else replace(store, loaded=records.select(p.row_id, p.batch_id, p.received_at, *p.source_fields))
