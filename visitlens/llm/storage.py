"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from visitlens.session import shared_folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path of its own under the shared folder; nothing is created yet."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from files: they neither repeat the work nor lose
    it when an executor goes away.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
