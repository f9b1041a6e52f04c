"""Landed files, graphs, sampling, ordering and restartable jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from visitlens import jobs
from visitlens.operators import approx, graph, history
from visitlens.sources import landed
from visitlens.sources.tables import VisitStore


def test_landed_file_parsing(spark):
    # A made-up file: a quoted comma, a doubled quote, a line break inside
    # quotes, a Latin-1 letter, a short and a long record.
    text = (
        'A,B,C\r\n'
        '"x,1","say ""hi""",007\r\n'
        '"two\r\nlines",caf\xe9,NA\r\n'
        'short,row\r\n'
        'a,b,c,d\r\n'
        ',, \r\n'
    )
    files = spark.createDataFrame(
        [(1, 9, bytearray(text.encode("latin-1")))], "file_id long, batch_id long, content binary"
    )
    good = {r.record_no: r.fields for r in landed.landed_records(files).collect()}
    assert good[1] == {"A": "x,1", "B": 'say "hi"', "C": "007"}
    assert good[2] == {"A": "two\r\nlines", "B": "café", "C": "NA"}
    assert good[5] == {"A": "", "B": "", "C": " "}
    bad = {(r.record_no, r.fields, r.problem) for r in landed.rejected_records(files).collect()}
    assert bad == {(3, 2, "short"), (4, 4, "long")}
    check = landed.header_check(files, ["A", "Z"]).collect()[0]
    assert (check.header_fields, check.missing, check.extra, check.ok) == (3, "Z", "B;C", False)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (4, 4), (7, 3), (20, 21), (21, 22), (22, 23), (23, 24), (5, 6)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    nodes = {x for p in pairs for x in p}
    assert got == _union_find(pairs, nodes)


def test_patient_clusters_match_brute_force(spark, small_dir):
    visits = VisitStore(spark, small_dir).visits
    got = {r.row_id: (r.cluster_id, r.cluster_rows) for r in graph.patient_identity_clusters(visits).collect()}
    rows = visits.select("row_id", "C_Unique_Patient_ID", "HospitalName", "MedRecNo").collect()
    blank = {"", "none", "[]", "Not Reported or Null", "Not Categorized", ";NR;", "-1", None}
    first = {}
    pairs = []
    for r in rows:
        for ident in ([("P", r.C_Unique_Patient_ID)] if r.C_Unique_Patient_ID not in blank else []) + (
            [("M", r.HospitalName, r.MedRecNo)] if r.MedRecNo not in blank else []
        ):
            if ident in first:
                pairs.append((first[ident], r.row_id))
            else:
                first[ident] = r.row_id
    expect = _union_find(pairs, [r.row_id for r in rows])
    sizes = {}
    for c in expect.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in expect.items()}


def test_review_sample_sizes(spark, small_dir):
    clean = jobs._clean(VisitStore(spark, small_dir))
    n = {r.HospitalName: r["count"] for r in clean.groupBy("HospitalName").count().collect()}
    s1 = approx.review_sample(clean, seed=1)
    got = {r.HospitalName: r["count"] for r in s1.groupBy("HospitalName").count().collect()}
    assert got == {f: approx.sample_size(c) for f, c in n.items()}
    ids = {r.row_id for r in s1.collect()}
    assert ids == {r.row_id for r in approx.review_sample(clean, seed=1).collect()}
    assert ids != {r.row_id for r in approx.review_sample(clean, seed=2).collect()}
    assert ids <= {r.row_id for r in clean.select("row_id").collect()}
    assert all(math.isfinite(c) for c in got.values())


def test_ordered_positions_are_dense(spark, small_dir):
    out = history.ordered_extract(VisitStore(spark, small_dir).visits, partitions=5)
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.HospitalName or "", r.C_Processed_Facility_ID or "", r.C_Visit_Date_Time or "", r.row_id) for r in rows]
    assert keys == sorted(keys)


def test_restartable_jobs_do_not_repeat(spark, small_dir):
    first = sorted(jobs.incremental_batch_load(spark, small_dir).collect())
    again = sorted(jobs.incremental_batch_load(spark, small_dir).collect())
    assert first == again and all(r.count_matches in (True, None) for r in first)
    a = jobs.stream_drop_exact_copies(spark, small_dir).count()
    b = jobs.stream_drop_exact_copies(spark, small_dir).count()
    assert a == b
    hourly = jobs.stream_hourly_arrivals(spark, small_dir).agg(F.sum("rows")).collect()[0][0]
    assert hourly == VisitStore(spark, small_dir).visits.count()


def test_export_round_trip(spark, small_dir):
    back = jobs.export_clean_visits_csv(spark, small_dir)
    assert back.count() == jobs.clean_visits(spark, small_dir).count()
