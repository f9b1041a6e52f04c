"""Feed anomaly alerts flag a planted outlier day and nothing else."""

from __future__ import annotations

from datetime import date, timedelta

from visitlens.operators.anomaly import feed_anomaly_alerts


def test_planted_volume_spike(spark):
    # Made-up feed: ten visits on every day of 12 weeks, 60 on one Monday.
    rows = []
    rid = 0
    start = date(2026, 3, 2)
    for d in range(84):
        day = start + timedelta(days=d)
        n = 60 if d == 35 else 10 + (d % 3)
        for i in range(n):
            rid += 1
            rows.append((rid, "F1", f"{day.isoformat()} 08:00:00.000", "x" if i % 2 else ""))
    df = spark.createDataFrame(rows, "row_id long, HospitalName string, C_Visit_Date_Time string, Age string")
    alerts = feed_anomaly_alerts(df, ["Age"]).collect()
    assert [(a.visit_date, a.alert) for a in alerts] == [(start + timedelta(days=35), "volume")]
