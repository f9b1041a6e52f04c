"""Consolidated visits, difference profiles, replayed runs and reports from CSV."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from visitlens import jobs
from visitlens.operators import audit, completeness, dedup, history, periods, replay
from visitlens.plans import  landing
from visitlens.profile import DEFAULT_PROFILE as P
from visitlens.profile import PLACEHOLDERS
from visitlens.sources.tables import VisitStore, tier_fields, tier_layout

BLANK = {None, *PLACEHOLDERS}


def groups_of(rows, blank_apart: bool) -> dict:
    groups = defaultdict(list)
    for r in rows:
        key = tuple(r[k] for k in P.key)
        own = r.row_id if blank_apart and BLANK.intersection(key) else None
        groups[*key, r.HospitalName, own].append(r)
    return groups


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_consolidated_visits_match_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r.row_id: (r.versions, r.fields, r.recovered) for r in jobs.consolidate_visits(spark, folder).collect()}
    expect = {}
    for group in groups_of(VisitStore(spark, folder).visits.collect(), blank_apart=True).values():
        newest, *_ = group = sorted(group, key=lambda r: (r.received_at, r.row_id), reverse=True)
        fields = {f: next((r[f] for r in group if r[f] not in BLANK), newest[f]) for f in P.source_fields}
        recovered = sum(newest[f] in BLANK and fields[f] not in BLANK for f in fields)
        expect[newest.row_id] = (len(group), fields, recovered)
    assert got == expect


def test_difference_profile_matches_brute_force(spark, odd_dir):
    got = {(r.HospitalName, r.field_name): tuple(r)[2:] for r in jobs.duplicate_difference_profile(spark, odd_dir).collect()}
    expect = defaultdict(lambda: [0, 0, 0])
    for (*_, facility, _own), group in groups_of(VisitStore(spark, odd_dir).visits.collect(), blank_apart=False).items():
        if len(group) > 1:
            for f in set(P.source_fields) - {*P.key, P.facility}:
                values = [r[f] for r in group]
                counts = expect[facility, f]
                counts[0] += 1
                counts[1] += len(set(values)) > 1
                counts[2] += 0 < sum(v in BLANK for v in values) < len(values)
    assert got == {k: tuple(v) for k, v in expect.items()} and got


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_replayed_run_equals_that_days_report(spark, request, scale):
    store = VisitStore(spark, request.getfixturevalue(scale))
    layout, day = tier_layout(store.report_fields), date(2026, 5, 10)
    found = replay.replay_daily_runs(store.visits, store.policies, layout, day - timedelta(days=1), day + timedelta(days=1))
    found = found.filter(F.col("run_date") == F.lit(day)).collect()
    window = periods.trailing_window(store.visits, day, 30)
    for view, rows in (("", window.filter(F.to_date("received_at") <= F.lit(day))), ("settled_", window)):
        clean = dedup.clean_visits(rows, store.policies)
        counts = {r.HospitalName: r for r in completeness.filled_counts(clean, tier_fields(store.report_fields), [P.facility]).collect()}
        for r in found:
            seen = counts.get(r.HospitalName)
            assert r[f"{view}visits"] == (seen.visits if seen else 0)
            if seen:
                cells = sum(seen[f"_f_{f}"] for f in layout[r.tier])
                assert r[f"{view}percent"] == pytest.approx(100 * cells / seen.visits / len(layout[r.tier]), abs=0.00501)
            else:
                assert r[f"{view}percent"] is None
        assert set(counts) <= {r.HospitalName for r in found}


def test_landed_files_are_split_into_records_and_rejects(spark, tmp_path):
    # Made-up file: one good record, one short, one long.
    content = b'A,B\r\n007,"x\r\ny"\r\n1\r\n1,2,3\r\n'
    files = spark.createDataFrame([(1, 5, bytearray(content))], "file_id long, batch_id long, content binary")
    records = landing.ingest_files(spark, files, ["B"], f"{tmp_path}/landed").collect()
    assert [(r.record_no, r.fields) for r in records] == [(1, {"A": "007", "B": "x\r\ny"})]
    written = spark.read.parquet(f"{tmp_path}/landed/records").select("record_no", "A", "B").collect()
    assert [tuple(r) for r in written] == [(1, "007", "x\r\ny")]
    rejected = spark.read.parquet(f"{tmp_path}/landed/rejected").select("record_no", "field_count").collect()
    assert sorted(tuple(r) for r in rejected) == [(2, 1), (3, 3)]
    with pytest.raises(ValueError, match="lacks required fields: C"):
        landing.ingest_files(spark, files, ["B", "C"], f"{tmp_path}/landed")


def test_quarantined_rows_are_written_apart(spark, odd_dir, tmp_path):
    marked = audit.quarantine_reasons(VisitStore(spark, odd_dir).visits)
    back = landing.write_apart(spark, marked, f"{tmp_path}/apart")
    columns = ["row_id", "reasons", "passed"]
    assert sorted(back.select(columns).collect()) == sorted(marked.select(columns).collect())
    assert back.filter("passed").count() == marked.filter("reasons = ''").count()
