"""Stored state is found again by the next application."""

from __future__ import annotations

import json
import os
import subprocess
import sys

APPLICATION = """
import json, sys
from pyspark.sql import SparkSession
from visitlens import jobs
from visitlens.plans import snapshot
from visitlens.session import shared_folder, state_path
from visitlens.sources.tables import VisitStore

data, folder = sys.argv[1:]
builder = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
spark = (builder.config("spark.checkpoint.dir", folder) if folder else builder).getOrCreate()
_, built = snapshot.load_or_build(spark, VisitStore(spark, data), state_path(spark, "snapshot"))
loaded = jobs.incremental_batch_load(spark, data)
current = jobs.upsert_current_visits(spark, data)
print(json.dumps({
    "folder": shared_folder(spark), "built": built, "batches": loaded.count(),
    "records": loaded.groupBy().sum("records_loaded").first()[0], "current": current.count(),
    "copies": jobs.stream_drop_exact_copies(spark, data).count(),
}))
"""


def run_application(data: str, folder: str, **settings: str) -> dict:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])} | settings
    done = subprocess.run([sys.executable, "-c", APPLICATION, data, folder], env=env, capture_output=True, text=True, check=True)
    return json.loads(done.stdout.splitlines()[-1])


def test_second_application_continues(small_dir, tmp_path):
    first, second = (run_application(small_dir, str(tmp_path)) for _ in range(2))
    assert first.pop("built") and not second.pop("built")
    assert first == second and first["records"] > 0


def test_local_session_needs_no_configured_folder(small_dir, tmp_path):
    # An empty settings folder keeps the machine's own defaults out.
    found = run_application(small_dir, "", SPARK_CONF_DIR=str(tmp_path))
    assert found["folder"] and found["built"] and found["copies"] > 0
