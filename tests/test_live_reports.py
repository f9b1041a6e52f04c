"""Reports kept current by landed batches equal a full run after each of them."""

from __future__ import annotations

import random

import pytest

from visitlens.operators import dedup
from visitlens.plans import tables
from visitlens.plans.live_reports import LiveReports
from visitlens.profile import DEFAULT_PROFILE as P

COLUMNS = (P.facility, *P.key, P.visit_time, P.diagnosis, "Age")
TIERS = {1: ["Age", P.diagnosis], 2: ["Age", "Age", P.visit], 3: [P.patient]}
VISITS = f"{P.row_id} long, " + ", ".join(f"{c} string" for c in COLUMNS)


def made_up_rows(rng, number, blank):
    """Rows of few visit keys, so that batches repeat earlier ones."""
    return [
        (rng.choice(["Late", "Ties", "Filled", "All", "Unlisted"]), rng.choice(["1", "01", "2", "3", blank]), str(rng.randrange(12)), "E",
         rng.choice([f"2026-05-0{rng.randint(1, 4)} 10:00:00.0", "2026-05-01"]), rng.choice(["", ";R50;"]), rng.choice(["7", "none", ""]))
        for _ in range(number)
    ]


def as_file(rows, extra=""):
    lines = [",".join(COLUMNS), *[",".join(r) for r in rows]]
    return ("\r\n".join(lines) + extra).encode("latin-1")


@pytest.fixture(scope="module")
def policies(spark):
    listed = [("Late", 1, "latest_one"), ("Ties", 2, "latest_with_ties"), ("Filled", 3, "nonempty"), ("All", 4, "keep_all")]
    return spark.createDataFrame(listed, f"{P.facility} string, rule_group int, policy string")


def full_run(spark, policies, rows):
    """Clean row ids by facility, and the tier percentages, by the batch operators."""
    visits = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], VISITS)
    clean = dedup.clean_visits(visits, policies).collect()
    found = {}
    for row in clean:
        found.setdefault(row[P.facility], []).append(row)
    return found


def rates(rows):
    result = []
    for fields in TIERS.values():
        cells = sum(r[f] not in (None, *P.placeholders) for r in rows for f in fields)
        result.append(pytest.approx(100 * cells / (len(rows) * len(fields)), abs=0.0051) if rows else None)
    return result


def test_each_batch_equals_a_full_run(spark, policies, tmp_path, monkeypatch):
    rng = random.Random(11)
    store = made_up_rows(rng, 60, None)
    batches = {7: [made_up_rows(rng, 9, "")], 9: [made_up_rows(rng, 5, ""), made_up_rows(rng, 6, "")], 12: [[]], 13: [made_up_rows(rng, 30, "")]}
    # A record cut short ends the second file of each batch.
    files = spark.createDataFrame(
        [(b * 10 + n, b, bytearray(as_file(rows, "\r\nLate,1" if n else ""))) for b, parts in batches.items() for n, rows in enumerate(parts)],
        "file_id long, batch_id long, content binary",
    )
    visits = spark.createDataFrame([(n, *r) for n, r in enumerate(store)], VISITS)

    def reports():
        return LiveReports(spark, str(tmp_path / "live"), policies, TIERS, buckets=4)

    reports().start(visits)
    reports().start(visits)
    reports().add_landed(files.filter("batch_id = 7"))
    # The job stops once a batch's rows are stored, but before its changes count.
    with monkeypatch.context() as broken:
        broken.setattr(LiveReports, "_commit", lambda *args, **info: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reports().add_landed(files)
    reports().add_landed(files)
    reports().add_landed(files)
    got = {(r.batch_id, r[P.facility]): tuple(r)[2:] for r in reports().history().collect()}

    expected, rows = {}, list(store)
    before = full_run(spark, policies, rows)
    for batch, parts in batches.items():
        rows += [r for part in parts for r in part]
        after = full_run(spark, policies, rows)
        for place in before.keys() | after.keys():
            old, new = ({r[P.row_id] for r in side.get(place, [])} for side in (before, after))
            if old != new:
                expected[batch, place] = (len(new - old), len(old - new), len(new), *rates(after.get(place, [])))
        before = after
    assert got == expected and any(e[1] for e in expected.values())
    assert tables.read_commits(spark, str(tmp_path / "live")).count() == 5
