"""Edge cases of the column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlens.functions.expressions import code_pieces, is_filled, parse_visit_time, percent


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_visit_time_forms(spark):
    good = ["2026-01-13 08:00:00.0", "2026-01-13 08:00:00.123456", "2026-1-3 8:00:00.0"]
    bad = ["2026-01-13 08:00:00", "", None, "2026-02-30 08:00:00.0", " 2026-01-13 08:00:00.0",
           "2026-01-13 24:00:00.0", "2026-01-13 08:00:60.0", "2026-01-13 08:00:00.1234567"]
    assert all(v is not None for v in _one(spark, parse_visit_time, good))
    assert all(v is None for v in _one(spark, parse_visit_time, bad))
    frac = _one(spark, parse_visit_time, ["2026-01-13 08:00:00.5"])[0]
    assert frac.microsecond == 500000


def test_placeholders(spark):
    missing = ["", "none", "[]", "Not Reported or Null", "Not Categorized", ";NR;", "-1", None]
    present = ["None", "NA", "NR", ";UNK;", "0", "-1.0", " "]
    assert _one(spark, is_filled, missing) == [False] * len(missing)
    assert _one(spark, is_filled, present) == [True] * len(present)


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (1, 4000), (3, 0)], "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [3.12, 33.33, 66.67, 0.02, None]


def test_code_pieces(spark):
    got = _one(spark, code_pieces, [";2106-3;", ";;2113-9;;", ";", ";NR;;UNK;", None])
    assert got == [["2106-3"], ["2113-9"], [""], ["NR", "", "UNK"], None]
