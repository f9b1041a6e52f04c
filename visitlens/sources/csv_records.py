"""Large CSV files read by many tasks, although quoted fields may hold line breaks.

Spark hands out a file as lines, block by block. A line break ends a record
where the quotes before it are even in number. So each block counts its quotes,
the running sum over the blocks of a file tells whether a block starts within
a quoted field, and from there on every line knows the record it belongs to.

This needs quotes as RFC 4180 sets them: around whole fields, and doubled
within. Lines end in LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.plans.csv_io import READ_OPTIONS

FILE = "_file"
BLOCK = "_block"
LINE = "_line"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as text, with ``_file``, ``_block`` and ``_line``, which put them in file order.

    Every file has the header of the first. Empty fields are NULL. A record
    with too few or too many fields stops the job.
    """
    columns = spark.read.options(**READ_OPTIONS).csv(path).columns
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    whole = _whole_records(_lines(spark, path))
    options = {k: v for k, v in READ_OPTIONS.items() if k != "header"}
    # A file's first record is its header.
    first = F.min(F.struct(BLOCK, LINE)).alias("_header")
    headers = whole.filter(F.col(BLOCK) == 0).groupBy(F.col(FILE).alias("_named")).agg(first)
    data = whole.join(headers, F.col(FILE) == F.col("_named"), "left").filter(
        F.col("_header").isNull() | (F.struct(BLOCK, LINE) != F.col("_header"))
    )
    return data.select(FILE, BLOCK, LINE, F.from_csv("text", F.lit(schema), options).alias("_fields")).select("_fields.*", FILE, BLOCK, LINE)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its place; ``_line`` rises within a block."""
    read = spark.read.text(path, lineSep="\n")
    return read.select(
        F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias(BLOCK),
        F.monotonically_increasing_id().alias(LINE), "value",
    )


def _whole_records(lines: DataFrame) -> DataFrame:
    """Lines joined to records, placed by their first line; empty ones are left out."""
    along = Window.partitionBy(FILE, BLOCK).orderBy(LINE)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # Quotes of the block before each line; a block is as much as one task reads.
    counted = lines.withColumn("_before", F.sum(quotes).over(along) - quotes).withColumn("_quotes", quotes)

    def last_start(inside: int):
        """The last line that starts a record, if the block starts inside a quoted field or not."""
        return F.max(F.when((F.col("_before") + inside) % 2 == 0, F.col(LINE)))

    blocks = counted.groupBy(FILE, BLOCK).agg(F.sum("_quotes").alias("_sum"), last_start(0).alias("_even"), last_start(1).alias("_odd"))
    # One narrow row per block is left here.
    earlier = Window.partitionBy(FILE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_inside", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) % 2)
    start = F.when(F.col("_inside") == 0, F.col("_even")).otherwise(F.col("_odd"))
    blocks = blocks.withColumn("_open", F.last(F.when(start.isNotNull(), F.struct(F.col(BLOCK), start.alias(LINE))), True).over(earlier))
    blocks = blocks.select(F.col(FILE).alias("_f"), F.col(BLOCK).alias("_b"), "_inside", "_open")

    placed = counted.join(blocks, (F.col(FILE) == F.col("_f")) & (F.col(BLOCK) == F.col("_b")))
    starts = (F.col("_before") + F.col("_inside")) % 2 == 0
    record = F.coalesce(F.last(F.when(starts, F.struct(BLOCK, LINE)), True).over(along), "_open")
    pieces = placed.withColumn("_record", record).groupBy(FILE, "_record").agg(F.array_sort(F.collect_list(F.struct(BLOCK, LINE, "value"))).alias("_lines"))
    text = F.regexp_replace(F.array_join(F.col("_lines.value"), "\n"), r"\r\z", "")
    return pieces.select(FILE, f"_record.{BLOCK}", f"_record.{LINE}", text.alias("text")).filter("text != ''")
