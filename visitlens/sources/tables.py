"""Lazy access to the tables of a visit store kept as Parquet files.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reading is lazy: Catalyst prunes columns and pushes
filters into each scan when a query runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VISITS = "visit_extract"
POLICIES = "facility_policies"
RACE_LABELS = "race_code_labels"
REPORT_FIELDS = "report_fields"
BATCHES = "extract_batches"
FILES = "extract_files"
DOWNTIME = "downtime_visits"


@dataclass(frozen=True)
class VisitStore:
    """The tables of one visit store under ``root``; ``loaded`` are visits that came later."""

    spark: SparkSession
    root: str
    loaded: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def visits(self) -> DataFrame:
        earlier = self.table(VISITS)
        return earlier if self.loaded is None else earlier.unionByName(self.loaded)

    @property
    def policies(self) -> DataFrame:
        return self.table(POLICIES)

    @property
    def race_labels(self) -> DataFrame:
        return self.table(RACE_LABELS)

    @property
    def report_fields(self) -> DataFrame:
        return self.table(REPORT_FIELDS)

    @property
    def batches(self) -> DataFrame:
        return self.table(BATCHES)

    @property
    def files(self) -> DataFrame:
        return self.table(FILES)

    @property
    def downtime_visits(self) -> DataFrame:
        return self.table(DOWNTIME)


def tier_fields(report_fields: DataFrame, tier: int | None = None) -> list[str]:
    """Field names of one tier in position order, or of all tiers, distinct.

    The field list decides the output columns of a wide report, so it is read
    on the driver. Its fields are columns of the visits, which bounds them.
    """
    df = report_fields
    if tier is not None:
        df = df.filter(F.col("tier") == tier)
    rows = (
        df.groupBy("field_name")
        .agg(F.min(F.struct("tier", "position")).alias("first"))
        .orderBy("first.tier", "first.position", "field_name")
        .collect()
    )
    return [r["field_name"] for r in rows]


def tier_layout(report_fields: DataFrame) -> dict[int, list[str]]:
    """Every tier's rows (field names in position order, repeats kept)."""
    rows = (
        report_fields.select("tier", "position", "field_name")
        .orderBy("tier", "position")
        .collect()
    )
    out: dict[int, list[str]] = {}
    for r in rows:
        out.setdefault(int(r["tier"]), []).append(r["field_name"])
    return out


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early, naming every required column the input lacks."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
