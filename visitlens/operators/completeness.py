"""How completely each facility fills in each field.

A value is filled unless it is NULL or exactly one of the placeholders.
Every report here is one partial-then-final hash aggregate over the visit
rows, grouped by a handful of low-cardinality columns (facility, day, class),
so a large facility is combined on the map side; wide and long shapes are
made from the small aggregated rows afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import filled_sql, is_filled, parse_visit_time, percent, week_start
from visitlens.functions.sql_fragments import filled, pct, tagged_sql
from visitlens.profile import DEFAULT_PROFILE, DEFAULT_TIERS, Profile

VISITS = "visits"
_WORD = 32  # fields per number, as one bit each


def _cnt(field: str) -> str:
    return f"_f_{field}"


def presence_flags(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """row_id and ``flags``, a map from each field to 1 (filled) or 0."""
    p = profile
    entries = []
    for f in fields:
        entries += [F.lit(f), is_filled(F.col(f"`{f}`"), p.placeholders).cast("int")]
    return visits.select(p.row_id, F.create_map(*entries).alias("flags"))


def filled_only(
    visits: DataFrame,
    fields: Sequence[str],
    step: Callable[[DataFrame], DataFrame],
    keep: Sequence[str] = (),
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """``step(visits)`` for reports that only ask whether ``fields`` are filled.

    Resolving duplicates shuffles every row. So each field goes through it as
    one bit and comes out as 'given' or NULL. Whole are only the columns that
    duplicates depend on and those of ``keep``; of a filled diagnosis it
    matters only that there is one.
    """
    p = profile
    whole = list(dict.fromkeys([p.row_id, p.facility, *p.key, p.visit_time, *keep]))
    marked = [f for f in dict.fromkeys(fields) if f not in (*whole, p.diagnosis)]
    words = [marked[i : i + _WORD] for i in range(0, len(marked), _WORD)]
    bits = [" + ".join(f"IF({filled_sql(f, p.placeholders)}, {1 << i}L, 0L)" for i, f in enumerate(word)) for word in words]
    diagnosis = F.col(p.diagnosis)
    if p.diagnosis not in whole:
        given = is_filled(diagnosis, p.placeholders) & (diagnosis != "")
        whole.append(F.when(given, "given").otherwise(diagnosis).alias(p.diagnosis))
    done = step(visits.select(*whole, *[F.expr(b).alias(f"_filled{i}") for i, b in enumerate(bits)]))
    cells = [f"IF(getbit(_filled{n}, {i}) = 1, 'given', NULL) AS `{f}`" for n, word in enumerate(words) for i, f in enumerate(word)]
    packed = {f"_filled{n}" for n in range(len(words))}
    return done.selectExpr(*[f"`{c}`" for c in done.columns if c not in packed], *cells)


def filled_counts(
    visits: DataFrame,
    fields: Sequence[str],
    group: Sequence[str | object],
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Per group: ``visits`` and one ``_f_<field>`` filled count per field."""
    p = profile
    aggs = [F.count(F.lit(1)).alias(VISITS)] + [
        F.expr(f"count_if({filled_sql(f, p.placeholders)})").alias(_cnt(f)) for f in fields
    ]
    return visits.groupBy(*group).agg(*aggs)


def completeness_counts(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility: visits and ``filled``, a map from field to filled count."""
    p = profile
    counts = filled_counts(visits, fields, [p.facility], p)
    entries = []
    for f in fields:
        entries += [F.lit(f), F.col(_cnt(f))]
    return counts.select(p.facility, VISITS, F.create_map(*entries).alias("filled"))


def completeness_rates(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility, filled * 100 / visits for every field, half-even to 2 places."""
    p = profile
    distinct = list(dict.fromkeys(fields))
    counts = filled_counts(visits, distinct, [p.facility], p)
    return counts.select(
        p.facility, *[percent(F.col(_cnt(f)), F.col(VISITS)).alias(f) for f in fields]
    )


def tier_report(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """One priority tier: the facility, then the tier's fields in order."""
    return completeness_rates(visits, list(dict.fromkeys(fields)), profile)


def _long(counts: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot the per-field count columns of aggregated rows."""
    entries = F.array(
        *[F.struct(F.lit(f).alias("field_name"), F.col(_cnt(f)).alias("filled")) for f in fields]
    )
    return counts.select(*keep, F.inline(entries))


def completeness_long(
    visits: DataFrame,
    fields: Sequence[str],
    tiers_of: Mapping[str, Sequence[int]],
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """One row per (facility, field): tiers, visits, filled and percent."""
    p = profile
    counts = filled_counts(visits, fields, [p.facility], p)
    long = _long(counts, fields, [p.facility, VISITS])
    tiers = F.create_map(
        *[x for f in fields for x in (F.lit(f), F.array(*[F.lit(t) for t in sorted(set(tiers_of.get(f, ())))]).cast("array<int>"))]
    )
    return long.select(
        p.facility,
        "field_name",
        tiers[F.col("field_name")].alias("tiers"),
        F.col(VISITS),
        F.col("filled"),
        percent("filled", VISITS).alias("percent"),
    )


def _tier_sums(layout: Mapping[int, Sequence[str]]) -> list:
    """A struct per tier: the tier, its row count and the summed filled counts."""
    out = []
    for tier, rows in sorted(layout.items()):
        total = sum((F.col(_cnt(f)) for f in rows), F.lit(0).cast("bigint"))
        out.append(
            F.struct(
                F.lit(tier).cast("int").alias("tier"),
                F.lit(len(rows)).cast("bigint").alias("_rows"),
                total.alias("_filled"),
            )
        )
    return out


def tier_means(
    visits: DataFrame,
    layout: Mapping[int, Sequence[str]],
    group: Sequence[str | object],
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Per group and tier: visits and the mean field percentage, rounded once.

    Every field of a group shares one denominator, so the mean of
    filled * 100 / visits equals the sum of filled * 100 / (visits * rows):
    an exact fraction, rounded half to even at the end.
    """
    fields = list(dict.fromkeys(f for rows in layout.values() for f in rows))
    counts = filled_counts(visits, fields, group, profile)
    keep = [c for c in counts.columns if not c.startswith("_f_")]
    exploded = counts.select(*keep, F.inline(F.array(*_tier_sums(layout))))
    return exploded.select(
        *[c for c in keep if c != VISITS],
        "tier",
        VISITS,
        percent(F.col("_filled"), F.col(VISITS) * F.col("_rows")).alias("mean_percent"),
    )


def facility_tier_scores(
    visits: DataFrame, layout: Mapping[int, Sequence[str]], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility and tier: the mean completeness score and its rank.

    rank is 1 + the facilities with a higher rounded score in the tier; the
    window runs over one row per facility.
    """
    p = profile
    means = tier_means(visits, layout, [p.facility], p).withColumnRenamed("mean_percent", "score")
    w = Window.partitionBy("tier").orderBy(F.col("score").desc())
    return means.select(p.facility, "tier", "score", F.rank().over(w).cast("int").alias("rank"))


def completeness_by_day(
    visits: DataFrame, layout: Mapping[int, Sequence[str]], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility, visit day and tier: visits and the mean field percentage."""
    p = profile
    ts = parse_visit_time(p.visit_time)
    dated = visits.withColumn("visit_date", F.to_date(ts)).filter(F.col("visit_date").isNotNull())
    return tier_means(dated, layout, [p.facility, "visit_date"], p)


def completeness_by_week(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility, week (Monday start) and field: visits, filled and percent."""
    p = profile
    ts = parse_visit_time(p.visit_time)
    weekly = visits.withColumn("week_start", week_start(F.to_date(ts))).filter(
        F.col("week_start").isNotNull()
    )
    counts = filled_counts(weekly, fields, [p.facility, "week_start"], p)
    long = _long(counts, fields, [p.facility, "week_start", VISITS])
    return long.select(
        p.facility, "week_start", "field_name", VISITS, "filled",
        percent("filled", VISITS).alias("percent"),
    )


def completeness_by_patient_class(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility, patient class and field: visits, filled and percent."""
    p = profile
    counts = filled_counts(visits, fields, [p.facility, p.patient_class], p)
    long = _long(counts, fields, [p.facility, p.patient_class, VISITS])
    return long.select(
        p.facility, p.patient_class, "field_name", VISITS, "filled",
        percent("filled", VISITS).alias("percent"),
    )


def statewide_field_completeness(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per field over all facilities, plus how many facilities are below 50%.

    The state totals are sums of the per-facility aggregates, so the visit
    rows are aggregated once.
    """
    p = profile
    per_fac = _long(filled_counts(visits, fields, [p.facility], p), fields, [p.facility, VISITS])
    below = (F.col("filled") * 100) < (F.col(VISITS) * 50)
    return (
        per_fac.groupBy("field_name")
        .agg(
            F.sum(VISITS).alias(VISITS),
            F.sum("filled").alias("filled"),
            F.count_if(below).alias("facilities_below_50"),
        )
        .select(
            "field_name", VISITS, "filled",
            percent("filled", VISITS).alias("percent"),
            "facilities_below_50",
        )
    )


def never_filled_fields(
    visits: DataFrame,
    fields: Sequence[str],
    tiers_of: Mapping[str, Sequence[int]],
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Facility and field pairs where no visit has the field filled."""
    long = completeness_long(visits, fields, tiers_of, profile)
    return long.filter(F.col("filled") == 0).select(
        profile.facility, "field_name", VISITS, "tiers"
    )


def placeholder_usage(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per field and placeholder (NULL shown as '<NULL>'): rows and facilities.

    Each field's missing values are projected to one (field, placeholder,
    facility) triple and counted; filled values are dropped before the shuffle.
    """
    p = profile
    marks = F.array(
        *[
            F.struct(
                F.lit(f).alias("field_name"),
                F.when(F.col(f"`{f}`").isNull(), F.lit("<NULL>"))
                .when(F.col(f"`{f}`").isin(list(p.placeholders)), F.col(f"`{f}`"))
                .alias("placeholder"),
            )
            for f in fields
        ]
    )
    long = visits.select(p.facility, F.inline(marks)).filter(F.col("placeholder").isNotNull())
    per_fac = long.groupBy("field_name", "placeholder", p.facility).agg(F.count(F.lit(1)).alias("rows"))
    return per_fac.groupBy("field_name", "placeholder").agg(
        F.sum("rows").alias("rows"), F.count(p.facility).alias("facilities")
    )


LOOKALIKE_EXTRA = ("null", "na", "nr", ";unk;")


def null_versus_placeholder(
    visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per field: rows, true NULLs, placeholders, look-alikes and filled values.

    A look-alike is a value that, trimmed and lower-cased, equals a
    placeholder or 'null', 'na', 'nr' or ';unk;', but is not itself a
    placeholder; it counts as filled.
    """
    p = profile
    look = sorted({x.lower() for x in p.placeholders} | set(LOOKALIKE_EXTRA))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        c = F.col(f"`{f}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"n_{f}"),
            F.count_if(c.isin(list(p.placeholders))).alias(f"p_{f}"),
            F.count_if(
                F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).isin(look) & ~c.isin(list(p.placeholders))
            ).alias(f"l_{f}"),
        ]
    totals = visits.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field_name"),
                F.col(f"n_{f}").alias("nulls"),
                F.col(f"p_{f}").alias("placeholders"),
                F.col(f"l_{f}").alias("lookalikes"),
            )
            for f in fields
        ]
    )
    return totals.select("rows", F.inline(entries)).select(
        "field_name", "rows", "nulls", "placeholders", "lookalikes",
        (F.col("rows") - F.col("nulls") - F.col("placeholders")).alias("filled"),
    )


# Reference statements (DuckDB) of what the completeness queries return.


def _tier_sql(tier: int) -> str:
    fields = DEFAULT_TIERS[tier]
    cols = ",\n  ".join(f"{pct('count_if(' + filled(f) + ')', 'count(*)')} AS {f}" for f in fields)
    return f"WITH {tagged_sql()} SELECT HospitalName,\n  {cols}\nFROM clean GROUP BY HospitalName"


COMPLETENESS_TIER1_SQL = _tier_sql(1)
COMPLETENESS_TIER2_SQL = _tier_sql(2)
COMPLETENESS_TIER3_SQL = _tier_sql(3)

_ALL_TIER_FIELDS = list(dict.fromkeys(f for t in sorted(DEFAULT_TIERS) for f in DEFAULT_TIERS[t]))

STATEWIDE_FIELD_COMPLETENESS_SQL = f"""
WITH {tagged_sql()},
per AS (
  {" UNION ALL ".join(f"SELECT HospitalName, '{f}' AS field_name, count(*) AS visits, count_if({filled(f)}) AS filled FROM clean GROUP BY HospitalName" for f in _ALL_TIER_FIELDS)})
SELECT field_name, CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(filled) AS BIGINT) AS filled,
  {pct('sum(filled)', 'sum(visits)')} AS percent,
  CAST(count_if(filled * 100 < visits * 50) AS BIGINT) AS facilities_below_50
FROM per GROUP BY field_name
"""

COMPLETENESS_BY_PATIENT_CLASS_SQL = f"""
WITH {tagged_sql()}
{" UNION ALL ".join(f"SELECT HospitalName, C_Patient_Class, '{f}' AS field_name, count(*) AS visits, CAST(count_if({filled(f)}) AS BIGINT) AS filled, {pct('count_if(' + filled(f) + ')', 'count(*)')} AS percent FROM clean GROUP BY HospitalName, C_Patient_Class" for f in _ALL_TIER_FIELDS)}
"""

FACILITY_TIER_SCORES_SQL = f"""
WITH {tagged_sql()},
per AS (
  {" UNION ALL ".join(f"SELECT HospitalName, {t} AS tier, count(*) AS visits, count_if({filled(f)}) AS filled FROM clean GROUP BY HospitalName" for t in sorted(DEFAULT_TIERS) for f in DEFAULT_TIERS[t])}),
scores AS (
  SELECT HospitalName, tier, {pct('sum(filled)', 'sum(visits)')} AS score FROM per GROUP BY ALL)
SELECT HospitalName, tier, score, CAST(rank() OVER (PARTITION BY tier ORDER BY score DESC) AS INTEGER) AS rank
FROM scores
"""
