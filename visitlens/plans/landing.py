"""Writing received rows: good ones to their table, the others set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.plans import tables
from visitlens.sources import landed


def ingest_files(spark: SparkSession, files: DataFrame, required: Sequence[str], base: str) -> DataFrame:
    """Parse landed files once and write ``records`` and ``rejected`` under ``base``.

    ``records`` has one text column per header field, ``rejected`` the place and
    field count of each malformed record. A header without a required field
    stops the load with ValueError. Returns the records with a map of fields.
    """
    version = tables.new_version()
    parsed = spark.read.parquet(tables.write_version(landed.parse_landed_files(files), f"{base}/parsed", version))
    headers = parsed.filter("record_no = 0")
    needed = F.array(*[F.lit(f) for f in dict.fromkeys(required)]).cast("array<string>")
    lacking = headers.select("file_id", F.array_except(needed, "header").alias("missing")).filter(F.size("missing") > 0)
    worst = lacking.orderBy("file_id").first()
    if worst:
        raise ValueError(f"file {worst.file_id} lacks required fields: {', '.join(worst.missing)}")

    whole = F.col("field_count") == F.col("expected")
    records = parsed.filter((F.col("record_no") > 0) & whole).select("file_id", "batch_id", "record_no", "fields")
    place = ["file_id", "batch_id", "record_no"]
    # The header fields become columns, so their names are needed here.
    names = [r.name for r in headers.select(F.explode("header").alias("name")).distinct().orderBy("name").collect()]
    columns = [F.try_element_at("fields", F.lit(n)).alias(n) for n in names]
    tables.write_version(records.select(*place, *columns), f"{base}/records", version)
    tables.write_version(parsed.filter(~whole).select(*place, "field_count"), f"{base}/rejected", version)
    tables.commit(spark, base, version, path=base)
    return records


def write_apart(spark: SparkSession, marked: DataFrame, base: str) -> DataFrame:
    """Write rows to ``passed=true`` and ``passed=false`` folders of a new version, and read them back.

    Each folder has a pass of its own: one pass over both would first sort the
    whole rows of every task by ``passed``, mostly on disk.
    """
    version = tables.new_version()
    path = f"{base}/version={version}"
    for folder, rows in (("passed=true", marked.filter("passed")), ("passed=false", marked.filter("passed IS NOT TRUE"))):
        rows.drop("passed").write.parquet(f"{path}/{folder}")
    tables.commit(spark, base, version, path=path)
    return spark.read.schema(marked.schema).parquet(path)
