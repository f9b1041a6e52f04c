"""What repeated rows of one visit have in common, and one record made of them all.

Rows with the same visit key and facility are versions of a visit. Both jobs
are single aggregates over these groups, which never hold a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_blank, is_filled
from visitlens.operators.packing import packed
from visitlens.profile import DEFAULT_PROFILE, Profile


def consolidate_visits(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per visit with the newest filled value of every source field.

    ``fields`` maps each field to that value; a field that no version fills
    keeps the newest version's value. ``recovered`` counts the fields that the
    newest version lacks and an older one supplies. Rows with a blank key part
    can't be told to belong together: each is a visit of its own.
    """
    p = profile
    no_key = is_blank(p.key[0], p.placeholders) | is_blank(p.key[1], p.placeholders) | is_blank(p.key[2], p.placeholders)
    age = [F.col(p.received_at).alias("at"), F.col(p.row_id).alias("id")]
    blanks = sum((is_blank(f"`{f}`", p.placeholders).cast("int") for f in p.source_fields), F.lit(0))
    # A filled value beats any blank one, then the newer value wins.
    best = [
        F.max(F.struct(is_filled(f"`{f}`", p.placeholders).alias("filled"), *age, F.col(f"`{f}`").alias("value"))).alias(f"_b{i}")
        for i, f in enumerate(p.source_fields)
    ]
    visit = [*p.key, p.facility, "_own"]
    rows = visits.select(*dict.fromkeys([*p.source_fields, *p.key, p.facility, p.row_id, p.received_at]), F.when(no_key, F.col(p.row_id)).alias("_own"))
    # Versions meet before they are aggregated, as the aggregate of a single row is several times as large as the row.
    together = packed(rows, visit, lambda df: df.repartition(*visit).sortWithinPartitions(*visit))
    groups = together.groupBy(*visit).agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.struct(*age, blanks.alias("blanks"))).alias("_newest"), *best
    )
    fields = [x for i, f in enumerate(p.source_fields) for x in (F.lit(f), F.col(f"_b{i}.value"))]
    still_blank = sum(((~F.col(f"_b{i}.filled")).cast("int") for i in range(len(p.source_fields))), F.lit(0))
    return groups.select(
        F.col("_newest.id").alias(p.row_id),
        "versions",
        F.create_map(*fields).alias("fields"),
        (F.col("_newest.blanks") - still_blank).cast("int").alias("recovered"),
    )


def duplicate_difference_profile(
    visits: DataFrame, fields: Sequence[str] | None = None, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility and field: groups of repeated rows, and those in which the field differs or is partly filled.

    Values are compared by a 64-bit hash, which keeps the aggregate in fixed
    width; NULL counts as a value of its own.
    """
    p = profile
    same = [*p.key, p.facility]
    fields = [f for f in fields or p.source_fields if f not in same]
    aggs = []
    for i, f in enumerate(fields):
        # The null flag keeps NULL apart from whatever text has NULL's hash.
        value = F.xxhash64(F.col(f"`{f}`").isNull(), F.col(f"`{f}`"))
        aggs += [
            (F.min(value) != F.max(value)).cast("int").alias(f"_d{i}"),
            F.count_if(is_filled(f"`{f}`", p.placeholders)).alias(f"_f{i}"),
        ]
    groups = visits.groupBy(*same).agg(F.count(F.lit(1)).alias("_n"), *aggs).filter("_n > 1")
    sums = []
    for i in range(len(fields)):
        partly = (F.col(f"_f{i}") > 0) & (F.col(f"_f{i}") < F.col("_n"))
        sums += [F.sum(f"_d{i}").alias(f"_d{i}"), F.count_if(partly).alias(f"_p{i}")]
    counts = groups.groupBy(p.facility).agg(F.count(F.lit(1)).alias("groups"), *sums)
    rows = [
        F.struct(F.lit(f).alias("field_name"), F.col(f"_d{i}").alias("differing"), F.col(f"_p{i}").alias("partly_filled"))
        for i, f in enumerate(fields)
    ]
    long = counts.select(p.facility, "groups", F.inline(F.array(*rows)))
    return long.select(p.facility, "field_name", "groups", "differing", "partly_filled")
