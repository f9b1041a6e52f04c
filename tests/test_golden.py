"""Hand-checked deduplication, completeness and race results on a tiny table.

All names, ids and codes below are made up for the test. The table covers
every policy, ties, cross-facility keys, exact copies, '007' against '7' and
look-alike values such as 'None'.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from visitlens.operators import audit, completeness, dedup
from visitlens.profile import SOURCE_FIELDS

T = "2026-01-13 {}:00.000"

# row_id, facility, patient, visit, class, time, diagnosis, race, age
ROWS = [
    (1, "TIES", "p1", "v1", "E", T.format("08:00"), "A01", ";2106-3;", "30"),
    (2, "TIES", "p1", "v1", "E", T.format("09:00"), "A01", ";2106-3;", "30"),
    (3, "TIES", "p1", "v1", "E", T.format("09:00"), "", ";2028-9;", "-1"),
    (4, "TIES", "p2", "v2", "E", T.format("10:00"), "none", ";NR;", "0"),
    (5, "ONE_A", "p3", "v3", "E", T.format("09:00"), "B01", ";2079-2;", "41"),
    (6, "ONE_A", "p3", "v3", "E", T.format("09:00"), "", ";2079-2;2106-3;", "41"),
    (7, "ONE_A", "p3", "v3", "E", T.format("08:00"), "B01", ";2079-2;", "41"),
    (8, "ONE_B", "p3", "v3", "E", T.format("07:00"), "B02", ";UNK;", ""),
    (9, "DIAG", "p4", "v4", "E", T.format("08:00"), "", ";2036-2;", "52"),
    (10, "DIAG", "p4", "v4", "E", T.format("08:00"), "none", ";2036-2;", "52"),
    (11, "DIAG", "p5", "v5", "E", T.format("08:00"), "", ";2039-6;", "63"),
    (12, "DIAG", "p5", "v5", "E", T.format("08:00"), "", ";2039-6;", "63"),
    (13, "ALL_A", "p6", "v6", "E", T.format("08:00"), "C01", ";2113-9;", "74"),
    (14, "ALL_B", "p6", "v6", "E", T.format("11:00"), "C01", ";2113-9;", "74"),
    (15, "ALL_B", "p6", "v6", "I", T.format("12:00"), "[]", ";2106-3;2113-9;", "74"),
    (16, "OTHER", "p1", "v1", "E", T.format("23:00"), "D01", ";2131-1;", "30"),
    (17, "OTHER", "p6", "v6", "E", T.format("09:00"), "D01", ";2131-1;", "74"),
    (18, "OTHER", "p8", "007", "E", T.format("08:00"), "D02", "2054-5", "19"),
    (19, "OTHER", "p8", "7", "E", T.format("08:00"), "None", ";2054-5;", "19"),
]

POLICIES = [
    ("TIES", 1, "latest_with_ties"),
    ("ONE_A", 2, "latest_one"),
    ("ONE_B", 3, "latest_one"),
    ("DIAG", 5, "nonempty"),
    ("ALL_A", 6, "keep_all"),
    ("ALL_B", 6, "keep_all"),
]

LABELS = [
    ("2106-3", "White"), ("2113-9", "White"), ("2028-9", "Asian"), ("2079-2", "Native Hawaiian"),
    ("2036-2", "Filipino"), ("2039-6", "Japanese"), ("2054-5", "Black or African American"),
    ("2131-1", "Other"), ("NR", "Not Reported"), ("UNK", "Unknown"),
]


@pytest.fixture(scope="module")
def visits(spark):
    cols = ["row_id", "HospitalName", "C_Unique_Patient_ID", "Visit_ID", "C_Patient_Class",
            "C_Visit_Date_Time", "DischargeDiagnosis", "Race_flat", "Age"]
    df = spark.createDataFrame(ROWS, cols)
    others = [f for f in SOURCE_FIELDS if f not in cols]
    return df.select(*cols, *[F.lit("x").alias(f) for f in others]).withColumn(
        "received_at", F.lit("2026-01-14 00:00:00").cast("timestamp_ntz")
    ).withColumn("batch_id", F.lit(1).cast("bigint"))


@pytest.fixture(scope="module")
def policies(spark):
    return spark.createDataFrame(POLICIES, "HospitalName string, rule_group int, policy string")


def test_survivors(visits, policies):
    kept = {r.row_id for r in dedup.clean_visits(visits, policies).collect()}
    assert kept == {2, 3, 4, 6, 8, 10, 13, 14, 15, 18, 19}
    resolved = {r.row_id for r in dedup.resolve_duplicates(visits, policies).collect()}
    assert resolved == {2, 3, 6, 8, 10, 13, 14}


def test_reasons(visits, policies):
    reasons = {r.row_id: r.reason for r in dedup.tag_visits(visits, policies).collect()}
    assert reasons[1] == "older" and reasons[2] == "latest" and reasons[3] == "latest"
    assert reasons[5] == "tie_lost" and reasons[6] == "latest" and reasons[7] == "older"
    assert reasons[9] == "empty_diagnosis" and reasons[10] == "nonempty"
    assert reasons[16] == "unlisted" and reasons[17] == "unlisted"
    assert reasons[18] == "unique" and reasons[19] == "unique" and reasons[15] == "unique"


def test_funnel(visits, policies):
    f = audit.dedup_funnel(visits, policies, SOURCE_FIELDS).collect()[0]
    assert (f.input_rows, f.exact_copies, f.duplicated_rows, f.unique_rows, f.survivors, f.clean_rows) == (
        19, 1, 15, 4, 7, 11
    )
    assert f.unlisted_lost == 2


def test_completeness(visits, policies):
    clean = dedup.clean_visits(visits, policies)
    rep = {r.HospitalName: r for r in completeness.tier_report(clean, ["DischargeDiagnosis", "Race_flat", "Age"]).collect()}
    assert (rep["TIES"].DischargeDiagnosis, rep["TIES"].Race_flat, rep["TIES"].Age) == (33.33, 66.67, 66.67)
    assert (rep["ALL_B"].DischargeDiagnosis, rep["ONE_B"].Age, rep["OTHER"].DischargeDiagnosis) == (50.0, 0.0, 100.0)


def test_fields_pass_duplicate_resolution_as_bits(spark, odd_dir):
    visits = spark.read.parquet(f"{odd_dir}/visit_extract.parquet")
    policies = spark.read.parquet(f"{odd_dir}/facility_policies.parquet")
    seen = []

    def clean(rows):
        seen.extend(rows.columns)
        return dedup.clean_visits(rows, policies)

    fields = [f for f in SOURCE_FIELDS if f != "HospitalName"]
    narrow = completeness.completeness_counts(completeness.filled_only(visits, fields, clean), fields)
    plain = completeness.completeness_counts(clean(visits), fields)
    assert sorted(narrow.collect(), key=str) == sorted(plain.collect(), key=str)
    assert len(seen) - len(visits.columns) < 12
