"""Append-only tables with commit records, so no job deletes earlier output.

A job writes its data under a fresh folder and, only after that write has
committed, appends one row to a small commit table next to it. Readers take
the newest committed folder. A stopped job leaves an uncommitted folder that
no reader sees, and a rerun writes a new one; nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def read_commits(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{base}/{COMMITS}")
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, base: str, **match) -> dict | None:
    """The newest commit row of a table, optionally matching given values."""
    commits = read_commits(spark, base)
    if commits is None:
        return None
    for k, v in match.items():
        commits = commits.filter(F.col(k) == F.lit(v))
    row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def commit(spark: SparkSession, base: str, version: str, **info) -> None:
    """Append the commit row that makes a written version visible."""
    commit_all(spark, base, [{"version": version, **info}])


def commit_all(spark: SparkSession, base: str, commits: Sequence[dict]) -> None:
    """Append the commit rows of several versions, which one file makes visible together."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [{"version": c["version"], "committed_at": now, **c} for c in commits]
    spark.createDataFrame([tuple(r.values()) for r in rows], list(rows[0])).coalesce(1).write.mode("append").parquet(f"{base}/{COMMITS}")


def write_version(df: DataFrame, base: str, version: str, fmt: str = "parquet", **options) -> str:
    """Write a DataFrame to a new version folder (never replacing data)."""
    path = f"{base}/version={version}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path
