"""Order within a key, for keys of any size.

A blank patient id can put a good part of all rows under one key, too much for
one task to sort. So rows are cut into ranges by key and order. Each range of a
key is put in order by itself, and one small row per range carries its number of
rows and its border values on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import shared_folder


def with_neighbours(rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, ranges: int | None = None) -> DataFrame:
    """Adds each row's ``rank`` in its key, from 1, and ``column`` of its neighbours as ``previous`` and ``next``.

    The order is ascending with NULL first. Keys match NULL with NULL. At the
    first or last row of a key the neighbour is NULL. ``ranges`` defaults to
    the number of shuffle partitions.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_folder(rows.sparkSession)
    # Stored once: range borders come from a sample, so a second run could differ.
    cut = rows.repartitionByRange(ranges, *keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    place = F.struct(*order, F.col(column).alias("_value"))
    borders = cut.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min(place).alias("_first"), F.max(place).alias("_last"))
    along = Window.partitionBy(*keys).orderBy("_range")
    borders = borders.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_range").alias("_at"),
        F.coalesce(F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.lag("_last").over(along)["_value"].alias("_before"), F.lead("_first").over(along)["_value"].alias("_after"),
    )

    within = Window.partitionBy(*keys, "_range").orderBy(*order)
    # Wrapped, so that a neighbour's NULL differs from having no neighbour in the range.
    wrapped = F.struct(F.col(column).alias("v"))
    local = cut.select("*", F.row_number().over(within).alias("_rank"), F.lag(wrapped).over(within).alias("_p"), F.lead(wrapped).over(within).alias("_n"))
    met = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] + [F.col("_range") == F.col("_at")]
    return local.join(borders, met).select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("_earlier") + F.col("_rank")).alias("rank"),
        F.when(F.col("_p").isNull(), F.col("_before")).otherwise(F.col("_p.v")).alias("previous"),
        F.when(F.col("_n").isNull(), F.col("_after")).otherwise(F.col("_n.v")).alias("next"),
    )
