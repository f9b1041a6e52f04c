"""Values and layouts that once broke a job: line breaks at the end, long fields, part files, silent days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from visitlens import jobs
from visitlens.functions.expressions import code_pieces, parse_visit_time
from visitlens.operators import history
from visitlens.operators.anomaly import feed_anomaly_alerts
from visitlens.operators.graph import connected_components
from visitlens.sources import landed
from visitlens.streaming import monitors


def test_trailing_line_break_is_part_of_a_value(spark):
    rows = [("2026-03-02 08:00:00.5\n",), ("2026-03-02 08:00:00.500000\n",), ("2026-03-02 08:00:00.5",)]
    found = spark.createDataFrame(rows, "t string").select(parse_visit_time("t").isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in found] == [False, False, True]
    race = spark.createDataFrame([(";2106-3;\n",)], "r string").select(code_pieces("r").alias("p")).first()
    assert race["p"] == ["2106-3", "\n"]


def test_long_field_of_a_landed_file(spark):
    content = b'A,B\r\n1,"' + b"x" * 140_000 + b'"\r\n'
    files = spark.createDataFrame([(1, 1, bytearray(content))], "file_id long, batch_id long, content binary")
    assert landed.landed_records(files).select(F.length(F.col("fields")["B"])).first()[0] == 140_000


def test_long_chain_is_one_component(spark):
    edges = [(1, 100)] + [(i, i - 1) for i in range(100, 2, -1)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == 100 and {r["component"] for r in found} == {1}


def test_stream_reads_part_files(spark, small_dir, tmp_path):
    visits = spark.read.parquet(f"{small_dir}/visit_extract.parquet")
    visits.repartition(3).write.parquet(f"{tmp_path}/visit_extract.parquet")
    parts = jobs.stream_drop_exact_copies(spark, str(tmp_path))
    whole = jobs.stream_drop_exact_copies(spark, small_dir)
    assert parts.count() == whole.count() > 0 and parts.exceptAll(whole).count() == 0


def test_receive_hour_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("F", "2026-03-08 02:30:00", "x")], "HospitalName string, r string, Age string")
        rows = rows.withColumn("received_at", F.col("r").cast("timestamp_ntz"))
        hour = monitors.hourly_partials(rows, ["Age"]).select(F.col("hour_start").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2026-03-08 02:00:00"


def test_silent_days_raise_alerts(spark):
    # Made-up feed: ten visits a day for 12 weeks, none on three days.
    start, silent = date(2026, 3, 2), {30, 31, 32}
    rows = [("F1", f"{start + timedelta(days=d)} 08:00:00.000", "x") for d in range(84) if d not in silent for _ in range(10)]
    visits = spark.createDataFrame(rows, "HospitalName string, C_Visit_Date_Time string, Age string")
    found = feed_anomaly_alerts(visits, ["Age"]).collect()
    assert {(r["visit_date"], r["alert"]) for r in found} == {(start + timedelta(days=d), "volume") for d in silent}


def test_positions_are_dense_without_exchange_reuse(spark, small_dir):
    visits = spark.read.parquet(f"{small_dir}/visit_extract.parquet")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = history.ordered_extract(visits).agg(F.count("*"), F.count_distinct("position"), F.max("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found[0] == found[1] == found[2] == visits.count()
