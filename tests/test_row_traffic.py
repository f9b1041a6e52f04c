"""How much jobs shuffle and sort for each visit row, by Spark's event log."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys

import pytest

#: Bytes shuffled for each row of the visit table. A whole row as it is takes about 1000.
MOST_BYTES = {
    "quarantine_invalid_rows": 10,
    "upsert_current_visits": 1000,
    "consolidate_visits": 900,
    "replay_daily_runs": 900,
    "value_mix_change": 850,
    "ordered_extract": 850,
}

APPLICATION = """
import json, sys, time
from pyspark.sql import SparkSession
from visitlens import jobs

data, folder, *names = sys.argv[1:]
settings = {
    "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.checkpoint.dir": folder + "/state",
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": "file:" + folder + "/log",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false",
}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
periods = {}
for name in names:
    start = time.time()
    getattr(jobs, name)(spark, data).write.format("noop").mode("overwrite").save()
    periods[name] = (1000 * start, 1000 * time.time())
rows = spark.read.parquet(data + "/visit_extract.parquet").count()
spark.stop()
print(json.dumps([rows, periods]))
"""


@pytest.fixture(scope="module")
def traffic(small_dir, tmp_path_factory):
    """Per job: bytes shuffled for each visit row, and the names of all steps in its plans."""
    folder = str(tmp_path_factory.mktemp("traffic"))
    os.mkdir(f"{folder}/log")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", APPLICATION, small_dir, folder, *MOST_BYTES], env=env, capture_output=True, text=True, check=True)
    rows, periods = json.loads(done.stdout.splitlines()[-1])
    found = {name: [0.0, set()] for name in periods}

    def steps(plan: dict) -> set[str]:
        return {plan["nodeName"]}.union(*map(steps, plan["children"]))

    for path in glob.glob(f"{folder}/log/*"):
        with open(path) as log:
            for event in map(json.loads, log):
                at = event.get("time") or event.get("Task Info", {}).get("Finish Time", 0)
                for name, (start, end) in periods.items():
                    if start <= at <= end and event.get("Task Metrics"):
                        found[name][0] += event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] / rows
                    if start <= at <= end and "sparkPlanInfo" in event:
                        found[name][1] |= steps(event["sparkPlanInfo"])
    return found


@pytest.mark.parametrize("job", MOST_BYTES)
def test_bytes_shuffled_per_row(traffic, job):
    assert traffic[job][0] < MOST_BYTES[job]


def test_rows_are_written_apart_without_a_sort(traffic):
    steps = traffic["quarantine_invalid_rows"][1]
    assert steps and "Sort" not in steps
