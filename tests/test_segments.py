"""Order within keys that are cut into ranges, and the queries built on it."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from visitlens.operators.history import transfer_paths
from visitlens.operators.segments import with_neighbours


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_neighbours_across_ranges(spark, ranges):
    rng = random.Random(ranges)
    # Half of all rows share one key, which so spans many ranges.
    rows = [(n, rng.choice([None, None, None, "a", "b", f"k{n}"]), rng.choice([None, *range(9)]), rng.choice(["x", "y", None])) for n in range(700)]
    df = spark.createDataFrame(rows, "id long, key string, at int, `the value` string")
    expected, by_key = {}, defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[0])):
        by_key[row[1]].append(row)
    for group in by_key.values():
        values = [None, *[r[3] for r in group], None]
        for place, row in enumerate(group, 1):
            expected[row[0]] = (*row[1:], place, values[place - 1], values[place + 1])
    got = with_neighbours(df, ["key"], ["at", "id"], "the value", ranges)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    assert with_neighbours(df.limit(0), ["key"], ["at", "id"], "the value", ranges).count() == 0


def test_transfer_paths(spark):
    rng = random.Random(4)
    times = [f"2026-05-0{d} 10:00:00.0" for d in range(1, 8)] + ["2026-05-01"]
    rows = [(n, rng.choice("ABC"), rng.choice(["", None, *map(str, range(60))]), "v", "E", rng.choice(times)) for n in range(200)]
    visits = spark.createDataFrame(
        rows, "row_id long, HospitalName string, C_Unique_Patient_ID string, Visit_ID string, C_Patient_Class string, C_Visit_Date_Time string"
    )
    by_key = defaultdict(list)
    for row in rows:
        by_key[row[2]].append(((len(row[5]) == 10, row[5], row[0]), row[1]))
    paths = ([place for place, _ in groupby(f for _, f in sorted(seen))] for seen in by_key.values())
    expected = Counter((" > ".join(path), len(path) - 1) for path in paths if len(path) > 1)
    assert {(r.path, r.hops): r.key_count for r in transfer_paths(visits).collect()} == expected
