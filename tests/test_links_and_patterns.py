"""Linked visits, fields missing together, shifted values and stored patient counts, on made-up visits."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations
from math import sqrt

import numpy as np
import pytest

from visitlens.functions.expressions import PLACEHOLDERS
from visitlens.operators import linkage, patterns
from visitlens.plans.patient_counts import PatientCounts

LINKED = ("HospitalName", "C_Unique_Patient_ID", "Visit_ID", "C_Patient_Class", "C_Visit_Date_Time", "MedRecNo",
          "Birth_Date_Time", "Patient_Zip", "Race_flat", "ChiefComplaintOrig", "DischargeDiagnosis")


def visits(spark, rows, columns=LINKED):
    return spark.createDataFrame(rows, "row_id long, " + ", ".join(f"`{c}` string" for c in columns))


def made_up_visit(rng, number):
    moment = datetime(2026, 4, 1) + timedelta(minutes=rng.randrange(10 * 1440))
    words = ["fever", "cough", "fall", "rash", "chest", "pain", "headache", "ankle", "burn", "dizzy"]
    return [
        rng.choice(["North", "South"]), f"{rng.randrange(10**9):09}", f"V{number}", "E", f"{moment:%Y-%m-%d %H:%M:%S}.000",
        f"M{rng.randrange(10**6):06}", f"{1930 + rng.randrange(90)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}",
        f"97{rng.randrange(1000):03}", rng.choice([";2106-3;", ";2028-9;", ";2054-5;"]), " ".join(rng.sample(words, 4)),
        f";R{rng.randrange(90)};",
    ]


def reentered(rng, row, number):
    """The same visit under a makeshift key, with one value lost and one mistyped."""
    copy = list(row)
    copy[1:3] = f"DT{number:010}", f"D{number}"
    copy[rng.choice([6, 7, 9])] = rng.choice(["", "none", None])
    copy[5] = copy[5][:3] + copy[5][4] + copy[5][3] + copy[5][5:]
    return copy


def test_planted_links_are_found(spark):
    rng = random.Random(5)
    rows = [made_up_visit(rng, i) for i in range(1500)]
    chosen = rng.sample(range(len(rows)), 120)
    again = [reentered(rng, rows[i], n) for n, i in enumerate(chosen)]
    # People of one birthday who came on one day, and rows with nothing to compare.
    for i in range(0, 1400, 7):
        rows[i + 1][0], rows[i + 1][6] = rows[i][0], rows[i][6]
        rows[i + 1][4] = rows[i][4][:11] + rows[i + 1][4][11:]
    again = [reentered(rng, rows[i], n) for n, i in enumerate(chosen)]
    empty = [[None] * len(LINKED), ["North"] + [""] * (len(LINKED) - 1)]
    everything = rows + again + empty + empty
    planted = {(i, 1500 + n) for n, i in enumerate(chosen)}

    table = visits(spark, [(n, *r) for n, r in enumerate(everything)])
    pairs = linkage.linked_visits(table).collect()
    assert len({(r.row_id_a, r.row_id_b) for r in pairs}) == len(pairs) > len(planted)
    likely = {(r.row_id_a, r.row_id_b) for r in pairs if r.probability > 0.5}
    assert len(likely & planted) >= 0.98 * len(planted) and len(likely - planted) <= 2

    entries = visits(spark, [(n, *r) for n, r in enumerate(again + [made_up_visit(rng, 9999)] + empty)]).withColumnRenamed("row_id", "entry_id")
    feed = visits(spark, [(n, *r) for n, r in enumerate(rows)])
    matched = {r.entry_id: r.row_id for r in linkage.match_entries(entries, feed).collect()}
    assert len(matched) == 123 and matched[120] is matched[121] is matched[122] is None
    assert sum(matched[n] == i for n, i in enumerate(chosen)) >= 118


def test_copies_do_not_multiply_pairs(spark):
    rng = random.Random(1)
    row = made_up_visit(rng, 1)
    other = reentered(rng, row, 1)
    table = visits(spark, [(n, *row) for n in range(50)] + [(n, *other) for n in range(50, 90)])
    pair, = linkage.linked_visits(table).collect()
    assert (pair.row_id_a, pair.row_id_b, pair.copies_a, pair.copies_b) == (0, 50, 50, 40)
    assert linkage.linked_visits(table.limit(0)).count() == 0


def test_fitted_weights_recover_the_mixture():
    rng = np.random.default_rng(3)
    same = rng.random(20000) < 0.3
    equal = rng.random((20000, 5)) < np.where(same[:, None], 0.9, 0.1)
    found, counts = np.unique(np.where(equal, 2, 0), axis=0, return_counts=True)
    fitted = linkage.fit_weights(found, counts)
    assert fitted.prior == pytest.approx(0.3, abs=0.02)
    assert fitted.bits[:, 2] == pytest.approx(np.log2(9), abs=0.3)


def random_cells(seed):
    rng = random.Random(seed)
    days = [f"2026-05-{d:02} 10:00:00.0" for d in range(1, 32)] + [f"2026-04-{d:02} 10:00:00.0" for d in range(1, 31)] + ["2026-05-01", None]
    values = ["a", "A", "a ", "None", "x" * 64, "x" * 65, *PLACEHOLDERS, None]
    return [(n, rng.choice(["North", "South", None]), rng.choice(days), *[rng.choice(values[i:]) for i in (0, 3, 5)], None) for n in range(600)]


def filled(value):
    return value is not None and value not in PLACEHOLDERS


def test_fields_missing_together(spark):
    names = ("HospitalName", "C_Visit_Date_Time", "c", "b.x", "a", "never")
    rows = random_cells(2)
    got = patterns.fields_missing_together(visits(spark, rows, names).repartition(5), ["c", "b.x", "a", "never", "a"])
    expected = {}
    for place in ("North", "South", None):
        here = [dict(zip(names, r[1:])) for r in rows if r[1] == place]
        for x, y in combinations(["a", "b.x", "c", "never"], 2):
            n, a, b = len(here), sum(not filled(r[x]) for r in here), sum(not filled(r[y]) for r in here)
            both = sum(not filled(r[x]) and not filled(r[y]) for r in here)
            spread = sqrt(a * (n - a) * b * (n - b))
            expected[place, x, y] = (n, a, b, both, pytest.approx((n * both - a * b) / spread, abs=6e-5) if spread else None)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == expected
    # Most tasks get no rows here.
    few = patterns.fields_missing_together(visits(spark, rows[:2], names).repartition(9), ["a", "c"])
    assert few.agg({"visits": "sum"}).first()[0] == 2


def test_value_mix_change(spark):
    names = ("HospitalName", "C_Visit_Date_Time", "c", "b.x", "a", "never")
    rows = random_cells(4)
    got = patterns.value_mix_change(visits(spark, rows, names), ["c", "b.x", "a", "never"], date(2026, 5, 31))
    expected = {}
    for place in ("North", "South", None):
        for at, name in ((3, "c"), (4, "b.x"), (5, "a")):
            now, before = Counter(), Counter()
            for r in rows:
                if r[1] == place and r[2] and len(r[2]) > 10 and filled(r[at]):
                    if "2026-05-02" <= r[2][:10] <= "2026-05-31":
                        now[r[at]] += 1
                    elif "2026-04-02" <= r[2][:10] <= "2026-05-01":
                        before[r[at]] += 1
            c, b = now.total(), before.total()
            distance = sum(abs(now[v] / c - before[v] / b) for v in now | before) / 2
            expected[place, name] = (c, b, sum(now[v] for v in now if v not in before),
                                     sum(before[v] for v in before if v not in now), pytest.approx(distance))
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == expected
    short = patterns.short_texts(visits(spark, rows, names), ["b.x", "c"])
    assert {tuple(r[:2]): tuple(r[2:]) for r in patterns.value_mix_change(short, ["c", "b.x", "a", "never"], date(2026, 5, 31)).collect()} == expected


def test_short_texts_differ_where_the_texts_do(spark):
    texts = ["", "none", "é" * 31, "é" * 32, "x" * 63, "x" * 64, "x" * 65, "x" * 64 + " ", None]
    found = [r["b.x"] for r in patterns.short_texts(visits(spark, list(enumerate(texts)), ["b.x"]), ["b.x"]).orderBy("row_id").collect()]
    assert len(set(found)) == len(texts) and max(len(t) for t in found if t is not None) == 64
    assert [t for t in found if t in texts] == ["", "none", "é" * 31, "x" * 63, None]


def test_patient_counts_from_stored_days(spark, tmp_path):
    rng = random.Random(8)
    names = ("HospitalName", "C_Visit_Date_Time", "C_Unique_Patient_ID")
    rows = [
        (n, rng.choice(["North", "South"]), rng.choice([f"2026-05-{rng.randint(1, 31):02} 10:00:00.0", "2026-05-01"]),
         rng.choice([str(rng.randrange(200)), f"0{rng.randrange(50)}", "", None, "none"]))
        for n in range(1, 900)
    ]
    counts = PatientCounts(spark, str(tmp_path / "counts"))
    counts.add(visits(spark, rows[:500], names))
    # The first rows come again with the rest, and add nothing.
    counts.add(visits(spark, rows, names))
    counts.add(visits(spark, rows, names))
    seen = [(r[1], int(r[2][8:10]), r[3]) for r in rows if len(r[2]) > 10]
    for days in (0, 6, 30):
        expected = {}
        for place, day in {s[:2] for s in seen}:
            near = [(h, who) for h, d, who in seen if day - days <= d <= day and filled(who)]
            expected[place, date(2026, 5, day)] = (len({w for h, w in near if h == place}), len({w for _, w in near}))
        got = {tuple(r[:2]): tuple(r[2:]) for r in counts.rolling(days).collect()}
        assert got.keys() == expected.keys()
        for key, found in got.items():
            assert all(abs(x - y) <= max(1, 0.05 * y) for x, y in zip(found, expected[key]))
