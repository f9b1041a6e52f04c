"""The latest row of each visit: odd keys, ids and times, and what its join has to work out."""

from __future__ import annotations

from visitlens.operators import dedup

COLUMNS = "row_id long, HospitalName string, C_Unique_Patient_ID string, Visit_ID string, C_Patient_Class string, C_Visit_Date_Time string"
EARLY, LATE, BEFORE_1970 = "2026-05-01 08:00:00.5", "2026-5-1 8:0:0.500001", "1969-12-31 23:59:59.999999"


def test_latest_row_of_odd_groups(spark):
    rows = [
        (1, "North", "p", "v", "E", EARLY), (2, "North", "p", "v", "E", LATE), (3, "North", "p", "v", "E", "2026-06-31 08:00:00.0"),
        # NULL key parts are alike, and differ from empty ones.
        (4, None, None, "v", None, EARLY), (5, None, None, "v", None, EARLY), (6, None, "", "v", None, EARLY),
        # A repeated id: every copy of the last row stays, and other visits don't mind.
        (7, "South", "p", "v", "E", LATE), (7, "South", "p", "v", "E", LATE), (7, "South", "q", "v", "E", EARLY), (8, "South", "q", "v", "E", EARLY),
        # Without a valid time or an id no row is the latest.
        (9, "South", "r", "v", "E", None), (10, "South", "r", "v", "E", "2026-05-01"), (None, "South", "s", "v", "E", EARLY),
        (-2**63, "West", "p", "v", "E", BEFORE_1970), (2**63 - 1, "West", "p", "v", "E", "1969-12-31 23:59:59.999998"),
        (-5, "West", "q", "v", "E", BEFORE_1970), (-6, "West", "q", "v", "E", BEFORE_1970),
    ]
    kept = dedup.keep_latest_one(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted((rows[i] for i in (1, 4, 5, 6, 7, 9, 13, 15)), key=str)
    assert dedup.keep_latest_one(spark.createDataFrame([], COLUMNS)).count() == 0


def test_latest_row_is_sorted_by_parsed_times(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        dedup.keep_latest_one(spark.createDataFrame([], COLUMNS)).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sorts = [line for line in capsys.readouterr().out.splitlines() if "- Sort [" in line]
    assert len(sorts) == 2 and not any("C_Visit_Date_Time" in line for line in sorts)
