"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "visitlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on.

    On a cluster, create the session with the cluster's own settings instead;
    the operators need nothing beyond adaptive execution being enabled.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and stored state, as configured.

    The cluster names it in ``spark.checkpoint.dir``. It stays the same from
    one application to the next, so stored state is found again. Without that
    setting the context's own checkpoint folder serves, which a local session
    gets as a fresh temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not sc.getCheckpointDir():
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="visitlens-"))
    return folder or sc.getCheckpointDir()


def state_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps the state called ``name`` between applications."""
    return f"{shared_folder(spark).rstrip('/')}/{name}"
