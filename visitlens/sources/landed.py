"""Landed extract files: Latin-1 CSV documents stored whole in a table.

Each row of the files table holds one delivered file (``content``, binary).
A file is one unit of work: its records cannot be split safely because
quoted fields may hold line breaks. Spark spreads the files over tasks and
each task decodes and parses its files with Python's C-implemented ``csv``
module inside ``mapInPandas`` (Arrow batches), emitting records in chunks.

Every parsed row carries ``record_no`` (1-based among the records after the
header, malformed ones counted), its field count and the header's. The
header itself is emitted as record 0 so header checks need no second pass.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"
PARSED_SCHEMA = (
    "file_id bigint, batch_id bigint, record_no bigint, field_count int, expected int, "
    "header array<string>, fields map<string,string>"
)
_CHUNK = 2000


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "batch_id", "record_no", "field_count", "expected", "header", "fields"]
    csv.field_size_limit(sys.maxsize)
    for pdf in batches:
        for file_id, batch_id, content in zip(pdf["file_id"], pdf["batch_id"], pdf["content"]):
            text = bytes(content).decode("latin-1") if content is not None else ""
            reader = csv.reader(io.StringIO(text, newline=""), strict=False)
            header = next(reader, None)
            if header is None:
                continue
            n = len(header)
            out = [(file_id, batch_id, 0, n, n, list(header), None)]
            for i, rec in enumerate(reader, start=1):
                fields = dict(zip(header, rec)) if len(rec) == n else None
                out.append((file_id, batch_id, i, len(rec), n, None, fields))
                if len(out) >= _CHUNK:
                    yield pd.DataFrame(out, columns=cols)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=cols)


def parse_landed_files(files: DataFrame) -> DataFrame:
    """Header rows (record 0) and every record of every landed file."""
    return files.select("file_id", "batch_id", "content").mapInPandas(_parse_batches, PARSED_SCHEMA)


def landed_records(files: DataFrame) -> DataFrame:
    """Well-formed records: file_id, batch_id, record_no and the fields map."""
    parsed = parse_landed_files(files)
    return parsed.filter((F.col("record_no") > 0) & (F.col("field_count") == F.col("expected"))).select(
        "file_id", "batch_id", "record_no", "fields"
    )


def rejected_records(files: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's, with the problem."""
    parsed = parse_landed_files(files)
    return parsed.filter((F.col("record_no") > 0) & (F.col("field_count") != F.col("expected"))).select(
        "file_id",
        "batch_id",
        "record_no",
        F.col("field_count").alias("fields"),
        "expected",
        F.when(F.col("field_count") < F.col("expected"), F.lit("short")).otherwise(F.lit("long")).alias("problem"),
    )


def header_check(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per file: header field count, missing and extra fields, and ok."""
    req = F.array(*[F.lit(x) for x in sorted(set(required))]).cast("array<string>")
    headers = parse_landed_files(files).filter(F.col("record_no") == 0)
    missing = F.array_join(F.array_sort(F.array_except(req, F.col("header"))), ";")
    extra = F.array_join(F.array_sort(F.array_except(F.col("header"), req)), ";")
    return headers.select(
        "file_id",
        F.size("header").alias("header_fields"),
        missing.alias("missing"),
        extra.alias("extra"),
    ).withColumn("ok", F.col("missing") == "")


def records_per_batch(files: DataFrame) -> DataFrame:
    """Per batch: files, well-formed and malformed records (one parse)."""
    parsed = parse_landed_files(files)
    rec = F.col("record_no") > 0
    good = rec & (F.col("field_count") == F.col("expected"))
    return parsed.groupBy("batch_id").agg(
        F.count_distinct("file_id").alias("file_count"),
        F.count_if(good).alias("records_loaded"),
        F.count_if(rec & ~good).alias("records_rejected"),
    )
