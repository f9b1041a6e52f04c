"""Stored tables that grow: passed rows of a stream, buckets, loaded batches and exported records."""

from __future__ import annotations

import glob
import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from visitlens import jobs
from visitlens.operators import history
from visitlens.plans import incremental, quality_run, upsert
from visitlens.plans.buckets import BucketedTable
from visitlens.profile import SOURCE_FIELDS
from visitlens.sources.tables import VisitStore
from visitlens.streaming.copies import CopyFilter


def files_under(folder) -> dict[str, float]:
    return {name: os.path.getmtime(name) for name in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def arrivals(spark, rows):
    return spark.createDataFrame(
        [(i, datetime(2026, 1, 1) + timedelta(days=d), text, 1.5) for i, d, text in rows],
        "row_id long, received_at timestamp_ntz, a string, `other column` double",
    )


def test_copy_filter_against_plain_rule(spark, tmp_path):
    rng, rows = random.Random(1), []
    for number in range(400):
        rows.append((number, number / 3 + rng.random() / 9, rng.choice(["x", None, "null", *"abcdefghij", str(number)])))
    rows.append((400, rows[-1][1], rows[-1][2]))
    last, expected = {}, []
    for number, day, text in rows:
        if text not in last or day - last[text] > 30:
            expected.append(number)
        last[text] = day

    copies = CopyFilter(spark, str(tmp_path), ["a"])
    assert copies.passed() is None
    for batch, low in enumerate(range(0, 401, 150)):
        before = files_under(tmp_path)
        part = rows[low : low + 150]
        copies.add(arrivals(spark, rng.sample(part, len(part))).repartition(3), batch)
        after = files_under(tmp_path)
        assert before.items() <= after.items()
        # A repeated micro-batch adds nothing.
        copies.add(arrivals(spark, part), batch)
        assert files_under(tmp_path) == after
    passed = copies.passed()
    assert sorted(r["row_id"] for r in passed.collect()) == expected
    assert passed.columns == ["row_id", "received_at", "a", "other column"]


def test_late_older_copy_does_not_pass_again(spark, tmp_path):
    copies = CopyFilter(spark, str(tmp_path), ["a"])
    copies.add(arrivals(spark, [(2, 10, "same")]), 0)
    copies.add(arrivals(spark, [(1, 5, "same")]), 1)
    copies.add(arrivals(spark, []), 2)
    assert [r["row_id"] for r in copies.passed().collect()] == [2]


def test_merge_touches_only_its_buckets(spark, small_dir, tmp_path):
    visits = VisitStore(spark, small_dir).visits
    base = f"{tmp_path}/current"
    first = visits.filter("row_id % 2 = 0")
    upsert.upsert(spark, first, base, buckets=16)
    before = BucketedTable(spark, base, history.store_key(jobs.P)).versions()
    one = visits.filter("row_id % 2 = 1 and C_Unique_Patient_ID <> ''").orderBy("row_id").limit(1)
    upsert.upsert(spark, one, base)
    after = BucketedTable(spark, base, history.store_key(jobs.P)).versions()
    assert len(before) == len(after) == 16 and sum(before[b] != after[b] for b in before) == 1

    whole = upsert.upsert(spark, visits, base)
    again = upsert.upsert(spark, first, base)
    expected = history.current_versions(visits)
    assert whole.exceptAll(expected).isEmpty() and expected.exceptAll(whole).isEmpty()
    assert again.exceptAll(expected).isEmpty() and again.count() == expected.count()
    assert upsert.upsert(spark, visits.limit(0), f"{tmp_path}/none").isEmpty()


@pytest.fixture(scope="module")
def landed_store(spark, small_dir, tmp_path_factory):
    """The small store's visits, with made-up landed files: two batches, a malformed record, an empty batch."""
    root = str(tmp_path_factory.mktemp("store"))
    base = VisitStore(spark, small_dir)
    base.visits.filter("row_id <= 500").write.parquet(f"{root}/visit_extract.parquet")
    for name in ("facility_policies", "race_code_labels", "report_fields"):
        base.table(name).write.parquet(f"{root}/{name}.parquet")
    header = ",".join(SOURCE_FIELDS)

    def record(n: int) -> str:
        values = {"HospitalName": "Landed Clinic", "C_Unique_Patient_ID": f"landed{n}", "Visit_ID": "1", "C_Patient_Class": "E",
                  "C_Visit_Date_Time": "2026-05-20 08:00:00.000"}
        return ",".join(values.get(f, "x") for f in SOURCE_FIELDS)

    files = [(7, 91, [record(1), "cut,short", record(2)]), (8, 91, [record(3)]), (9, 90, [record(4)])]
    contents = [(f, b, bytearray("\r\n".join([header, *rows]).encode("latin-1"))) for f, b, rows in files]
    spark.createDataFrame(contents, "file_id long, batch_id long, content binary").write.parquet(f"{root}/extract_files.parquet")
    at = datetime(2026, 5, 21)
    batches = [(90, at, "landed", 1), (91, at, "landed", 9), (92, at, "landed", None), (5, at, "loaded", 3)]
    spark.createDataFrame(batches, "batch_id long, fetched_at timestamp_ntz, status string, reported_rows long").write.parquet(
        f"{root}/extract_batches.parquet"
    )
    return VisitStore(spark, root)


def test_loaded_batches_join_the_store_once(spark, landed_store, tmp_path):
    target = f"{tmp_path}/loads"
    some = landed_store.batches.filter("batch_id <> 91")
    first = incremental.load_landed_batches(spark, type("Part", (VisitStore,), {"batches": some})(spark, landed_store.root), target)
    assert sorted(map(tuple, first.collect())) == [(90, 1, 1, 0, 1, True), (92, 0, 0, 0, None, None)]
    # A stopped load leaves a folder without a commit; the next one does not see it.
    landed_store.visits.limit(3).write.parquet(f"{target}/records/version=99999999-stopped/malformed=false")
    for _ in range(2):
        report = incremental.load_landed_batches(spark, landed_store, target)
        assert sorted(map(tuple, report.collect())) == [(90, 1, 1, 0, 1, True), (91, 2, 3, 1, 9, False), (92, 0, 0, 0, None, None)]
    assert [tuple(r) for r in incremental.quarantined_records(spark, target).collect()] == [(91, 7, 2, 2, len(SOURCE_FIELDS))]

    store = incremental.with_loaded_batches(spark, landed_store, target)
    assert store.visits.count() == landed_store.visits.count() + 4
    landed = store.visits.filter("HospitalName = 'Landed Clinic'").orderBy("row_id").collect()
    assert [r["C_Unique_Patient_ID"] for r in landed] == ["landed4", "landed1", "landed2", "landed3"]
    assert landed[0]["row_id"] > 500 and landed[0]["received_at"] == datetime(2026, 5, 21)
    written = quality_run.quality_run(spark, store, f"{tmp_path}/reports", date(2026, 5, 31), 30)
    plain = quality_run.quality_run(spark, landed_store, f"{tmp_path}/plain", date(2026, 5, 31), 30)
    rows, before = ({r["output"]: r["rows"] for r in run.collect()} for run in (written, plain))
    assert rows["snapshot"] == before["snapshot"] + 4 and rows["priority_1"] == before["priority_1"] + 1
