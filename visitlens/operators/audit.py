"""Audits of the extract: duplicate counts, losses, keys, times and formats.

Most audits here are computed from per-(visit key, facility) aggregates (see
``dedup.group_stats``): a large key is combined on the map side and the
audits never move whole visit rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import (
    filled_sql,
    fingerprint,
    is_blank,
    is_filled,
    parse_date_only,
    parse_visit_time,
    percent,
)
from visitlens.functions.sql_fragments import KEY, filled, pct, tagged_sql, visit_time
from visitlens.operators import dedup
from visitlens.operators.completeness import filled_only
from visitlens.profile import DEFAULT_PROFILE, SOURCE_FIELDS, Profile


def _one():
    return F.lit(1)



def exact_duplicate_count(visits: DataFrame, fields: Sequence[str]) -> DataFrame:
    """input_rows, distinct_records over the given fields, and surplus_copies."""
    # A digest stands for the record, so the shuffle doesn't carry every field.
    groups = visits.groupBy(fingerprint(f"`{f}`" for f in fields)).agg(F.count(_one()).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count(_one()).alias("distinct_records"),
    ).withColumn("surplus_copies", F.col("input_rows") - F.col("distinct_records"))


def duplicates_by_facility(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility with any: rows whose visit key occurs two or more times."""
    g = dedup.group_stats(visits, profile)
    return (
        g.filter(F.col("key_count") >= 2)
        .groupBy(F.col(dedup._FAC).alias(profile.facility))
        .agg(F.sum("_n").alias("duplicate_rows"))
    )


def duplicate_copy_histogram(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per number of rows n sharing a key: keys with n rows, and rows."""
    counts = dedup.key_counts(visits, profile)
    return (
        counts.groupBy(F.col("key_count").alias("copies"))
        .agg(F.count(_one()).alias("keys"))
        .withColumn("rows", F.col("copies") * F.col("keys"))
    )


def dedup_funnel(
    visits: DataFrame, policies: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Row counts through deduplication, one row."""
    tagged = dedup.tag_visits(visits, policies, profile)
    kc = F.col("key_count")
    counts = tagged.agg(
        F.count(_one()).alias("input_rows"),
        F.count_if(kc >= 2).alias("duplicated_rows"),
        F.count_if(kc == 1).alias("unique_rows"),
        F.count_if(F.col("keep") & (kc >= 2)).alias("survivors"),
        F.count_if((kc >= 2) & F.col("policy").isNull()).alias("unlisted_lost"),
        F.count_if(F.col("keep")).alias("clean_rows"),
    ).withColumn("_one", _one())
    copies = exact_duplicate_count(visits, fields).select(
        F.col("surplus_copies").alias("exact_copies"), _one().alias("_one")
    )
    return counts.join(copies, "_one").select(
        "input_rows", "exact_copies", "duplicated_rows", "unique_rows",
        "survivors", "unlisted_lost", "clean_rows",
    )


def survivors_by_rule(
    visits: DataFrame, policies: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per rule group (NULL for unlisted facilities): duplicated rows and survivors."""
    tagged = dedup.tag_visits(visits, policies, profile)
    counts = (
        tagged.filter(F.col("key_count") >= 2)
        .groupBy("rule_group")
        .agg(F.count(_one()).alias("duplicated_rows"), F.count_if("keep").alias("survivors"))
        .withColumnRenamed("rule_group", "_rg")
    )
    groups = policies.groupBy(F.col("rule_group").cast("int").alias("rule_group")).agg(
        F.min("policy").alias("policy")
    )
    unlisted = visits.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("rule_group"), F.lit(None).cast("string").alias("policy")
    )
    all_groups = groups.unionByName(unlisted)
    return all_groups.join(
        counts, F.col("rule_group").eqNullSafe(F.col("_rg")), "left"
    ).select(
        "rule_group",
        "policy",
        F.coalesce("duplicated_rows", F.lit(0)).cast("bigint").alias("duplicated_rows"),
        F.coalesce("survivors", F.lit(0)).cast("bigint").alias("survivors"),
    )


def _facility_counts_per_key(visits: DataFrame, p: Profile) -> DataFrame:
    g = dedup.group_stats(visits, p)
    keys = dedup._stat_keys(p)
    return g.withColumn(
        "_facilities", F.count(dedup._FAC).over(Window.partitionBy(*keys))
    )


def unlisted_facility_losses(
    visits: DataFrame, policies: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility without a policy: duplicated-key rows it loses, and keys."""
    p = profile
    g = _facility_counts_per_key(visits, p).filter(F.col("key_count") >= 2)
    listed = policies.select(F.col(p.facility).alias(dedup._FAC))
    lost = g.join(listed, dedup._FAC, "left_anti").filter(F.col(dedup._FAC).isNotNull())
    return lost.groupBy(F.col(dedup._FAC).alias(p.facility)).agg(
        F.sum("_n").alias("lost_rows"),
        F.count(_one()).alias("lost_keys"),
        F.count_if(F.col("_facilities") >= 2).alias("cross_facility_keys"),
    )


def facility_policy_coverage(
    visits: DataFrame, policies: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility of either table: whether it has a policy, its rows, and those it would lose without one."""
    p = profile
    counts = (
        _facility_counts_per_key(visits, p)
        .filter(F.col(dedup._FAC).isNotNull())
        .groupBy(dedup._FAC)
        .agg(F.sum("_n").alias("_rows"), F.sum(F.when(F.col("key_count") >= 2, F.col("_n"))).alias("_lost"))
    )
    listed = policies.select(F.col(p.facility).alias(dedup._FAC), F.lit(True).alias("_listed")).distinct()
    return counts.join(listed.filter(F.col(dedup._FAC).isNotNull()), dedup._FAC, "full").select(
        F.col(dedup._FAC).alias(p.facility),
        F.coalesce("_listed", F.lit(False)).alias("has_policy"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("_lost", F.lit(0)).cast("bigint").alias("loss_without_policy"),
    )


def cross_facility_keys(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Visit keys seen at two or more facilities, with the sorted facility list."""
    p = profile
    g = dedup.group_stats(visits, p)
    keys = dedup._stat_keys(p)
    per_key = g.groupBy(*keys).agg(
        F.count(dedup._FAC).alias("facility_count"),
        F.sum("_n").alias("row_count"),
        F.array_sort(F.collect_list(dedup._FAC)).alias("facilities"),
    )
    return per_key.filter(F.col("facility_count") >= 2).select(
        *[F.col(s).alias(k) for s, k in zip(keys, p.key)],
        "facility_count", "row_count", "facilities",
    )


def blank_key_report(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility with blank key parts: counts by part and the largest group."""
    p = profile
    g = dedup.group_stats(visits, p)
    k0, k1, k2 = [F.col(s) for s in dedup._stat_keys(p)]
    b0, b1, b2 = is_blank(k0, p.placeholders), is_blank(k1, p.placeholders), is_blank(k2, p.placeholders)
    n = F.col("_n")
    return (
        g.filter(b0 | b1 | b2)
        .groupBy(F.col(dedup._FAC).alias(p.facility))
        .agg(
            F.sum(F.when(b0, n).otherwise(0)).alias("blank_patient"),
            F.sum(F.when(b1, n).otherwise(0)).alias("blank_visit"),
            F.sum(F.when(b2, n).otherwise(0)).alias("blank_class"),
            F.max("key_count").alias("largest_group"),
        )
    )


def invalid_visit_times(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility with an unparseable visit time: counts and one example."""
    p = profile
    keys = dedup._stat_keys(p)
    bad = parse_visit_time(p.visit_time).isNull()
    narrow = visits.select(
        *[F.col(k).alias(s) for k, s in zip(p.key, keys)],
        F.col(p.facility).alias(dedup._FAC),
        bad.alias("_bad"),
        F.col(p.row_id).alias("_rid"),
        F.col(p.visit_time).alias("_vt"),
    )
    g = narrow.groupBy(*keys, dedup._FAC).agg(
        F.count(_one()).alias("_n"),
        F.count_if("_bad").alias("_nbad"),
        F.min(F.when(F.col("_bad"), F.struct("_rid", "_vt"))).alias("_ex"),
    ).withColumn("_kc", F.sum("_n").over(Window.partitionBy(*keys)))
    out = g.groupBy(F.col(dedup._FAC).alias(p.facility)).agg(
        F.sum("_n").alias("rows"),
        F.sum("_nbad").alias("invalid_rows"),
        F.sum(F.when(F.col("_kc") >= 2, F.col("_nbad")).otherwise(0)).alias("invalid_duplicated"),
        F.min("_ex").getField("_vt").alias("example"),
    )
    return out.filter(F.col("invalid_rows") > 0)


def facility_identity_conflicts(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Facility name and number pairs that do not map one to one."""
    p = profile
    pairs = visits.groupBy(p.facility, p.facility_id).agg(F.count(_one()).alias("rows"))
    # NULL is a value here: count distinct including NULL via a marker.
    name_v = F.coalesce(F.col(p.facility).cast("string"), F.lit("\u0000NULL"))
    id_v = F.coalesce(F.col(p.facility_id).cast("string"), F.lit("\u0000NULL"))
    pairs = pairs.withColumn("_name", name_v).withColumn("_id", id_v)
    out = pairs.withColumn(
        "names_for_id", F.count(_one()).over(Window.partitionBy("_id"))
    ).withColumn("ids_for_name", F.count(_one()).over(Window.partitionBy("_name")))
    return out.filter((F.col("names_for_id") >= 2) | (F.col("ids_for_name") >= 2)).select(
        p.facility, p.facility_id, "rows", "names_for_id", "ids_for_name"
    )


def diagnosis_code_frequency(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility and diagnosis code: visits with the code and percent.

    Each row emits its distinct codes plus one NULL marker; the marker's
    count is the facility's visit total, so no second pass or join is needed.
    """
    from visitlens.functions.expressions import code_pieces

    p = profile
    codes = F.array_distinct(F.filter(code_pieces(F.col(p.diagnosis)), lambda x: x != ""))
    items = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(codes, F.array().cast("array<string>")))
    counts = (
        visits.select(p.facility, F.explode(items).alias("code"))
        .groupBy(p.facility, "code")
        .agg(F.count(_one()).alias("visits"))
    )
    total = F.max(F.when(F.col("code").isNull(), F.col("visits"))).over(Window.partitionBy(p.facility))
    return (
        counts.withColumn("_total", total)
        .filter(F.col("code").isNotNull())
        .select(p.facility, "code", "visits", percent(F.col("visits"), F.col("_total")).alias("percent"))
    )


def daily_visit_volume(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility and visit date: visits, and visits by patient class."""
    p = profile
    day = F.to_date(parse_visit_time(p.visit_time))
    cls = F.col(p.patient_class)
    return (
        visits.select(p.facility, day.alias("visit_date"), cls.alias("_c"))
        .filter(F.col("visit_date").isNotNull())
        .groupBy(p.facility, "visit_date")
        .agg(
            F.count(_one()).alias("visits"),
            F.count_if(F.col("_c") == "E").alias("emergency"),
            F.count_if(F.col("_c") == "I").alias("inpatient"),
            F.count_if(F.col("_c") == "O").alias("outpatient"),
            F.count_if(~F.coalesce(F.col("_c").isin("E", "I", "O"), F.lit(False))).alias("other"),
        )
    )


LATE_HOURS = 48


def lag_hours(profile: Profile = DEFAULT_PROFILE) -> Column:
    """Hours from the visit time to arrival; NULL when the time is invalid."""
    p = profile
    micros = F.timestamp_diff("MICROSECOND", parse_visit_time(p.visit_time), F.col(p.received_at))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def late_arrival_summary(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility: rows, late rows (over 48 hours), max lag and early rows."""
    p = profile
    lag = F.col("_lag")
    return (
        visits.select(p.facility, lag_hours(p).alias("_lag"))
        .filter(lag.isNotNull())
        .groupBy(p.facility)
        .agg(
            F.count(_one()).alias("rows"),
            F.count_if(lag > LATE_HOURS).alias("late_rows"),
            F.max(lag).alias("max_lag_hours"),
            F.count_if(lag < 0).alias("negative_lag_rows"),
        )
        .select(
            p.facility, "rows", "late_rows",
            percent("late_rows", "rows").alias("late_percent"),
            "max_lag_hours", "negative_lag_rows",
        )
    )


def _valid_time_or_date(c: Column) -> Column:
    return parse_visit_time(c).isNotNull() | parse_date_only(c).isNotNull()


def format_rules() -> Mapping[str, object]:
    """Checked fields and the test each filled value must pass."""
    return {
        "Age": lambda c: c.rlike(r"^[0-9]{1,3}\z") & (c.cast("int") <= 120),
        "Patient_Zip": lambda c: c.rlike(r"^[0-9]{5}(-[0-9]{4})?\z"),
        "C_Patient_Class": lambda c: c.isin("E", "I", "O", "V"),
        "Birth_Date_Time": _valid_time_or_date,
        "Admit_Date_Time": _valid_time_or_date,
        "Discharge_Date_Time": _valid_time_or_date,
    }


def field_format_violations(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility and checked field: filled values, violations and an example."""
    p = profile
    items = []
    for name, ok in format_rules().items():
        c = F.col(name)
        items.append(
            F.struct(
                F.lit(name).alias("field_name"),
                is_filled(c, p.placeholders).alias("_filled"),
                (~F.coalesce(ok(c), F.lit(False))).alias("_bad"),
                c.alias("_value"),
            )
        )
    long = visits.select(p.facility, F.col(p.row_id).alias("_rid"), F.inline(F.array(*items))).filter("_filled")
    return long.groupBy(p.facility, "field_name").agg(
        F.count(_one()).alias("filled"),
        F.count_if("_bad").alias("violations"),
        F.min(F.when(F.col("_bad"), F.struct("_rid", "_value"))).getField("_value").alias("example"),
    )


FREE_TEXT_FIELDS = ("ChiefComplaintOrig", "TriageNotesOrig", "ClinicalImpression")


def oversized_text_values(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility and free-text field: values, long values and line breaks."""
    p = profile
    items = F.array(
        *[F.struct(F.lit(f).alias("field_name"), F.col(f).alias("_v")) for f in FREE_TEXT_FIELDS]
    )
    long = visits.select(p.facility, F.inline(items)).filter(F.col("_v").isNotNull())
    n = F.char_length("_v")
    return long.groupBy(p.facility, "field_name").agg(
        F.count(_one()).alias("values"),
        F.count_if(n > 1024).alias("over_1k"),
        F.count_if(n > 4096).alias("over_4k"),
        F.max(n).cast("bigint").alias("max_length"),
        F.count_if(F.col("_v").rlike("[\r\n]")).alias("with_line_break"),
    )


QUARANTINE_REASONS = ("invalid_time", "blank_patient", "blank_visit", "blank_class", "blank_facility_id")


def quarantine_reasons(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every row with ``reasons`` (';'-joined, '' if none) and ``passed``."""
    p = profile
    checks = [
        parse_visit_time(p.visit_time).isNull(),
        is_blank(F.col(p.key[0]), p.placeholders),
        is_blank(F.col(p.key[1]), p.placeholders),
        is_blank(F.col(p.key[2]), p.placeholders),
        is_blank(F.col(p.facility_id), p.placeholders),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_REASONS)])
    )
    out = visits.withColumn("reasons", F.array_join(reasons, ";"))
    return out.withColumn("passed", F.col("reasons") == "")


def policy_what_if(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility with duplicated rows, what every policy would keep."""
    p = profile
    stats = dedup.group_stats(visits, p).filter(F.col("key_count") >= 2).drop("_n")
    rows = dedup._join_on_keys(visits, stats, p, with_facility=True)
    ts = parse_visit_time(p.visit_time)
    diag = F.col(p.diagnosis)
    per_fac = rows.groupBy(p.facility).agg(
        F.count(_one()).alias("duplicated_rows"),
        F.count_if(ts == F.col("_latest")).alias("latest_with_ties"),
        F.count_if(dedup.time_then_row(ts, F.col(p.row_id)) == F.col("_latest_row")).alias("latest_one"),
        F.count_if(diag.isNotNull() & (diag != "")).alias("nonempty"),
        F.count(_one()).alias("keep_all"),
        F.lit(0).cast("bigint").alias("drop"),
    )
    names = ["latest_with_ties", "latest_one", "nonempty", "keep_all", "drop"]
    items = F.array(*[F.struct(F.lit(n).alias("policy"), F.col(f"`{n}`").alias("kept_rows")) for n in names])
    return per_fac.select(p.facility, "duplicated_rows", F.inline(items)).select(
        p.facility, "policy", "duplicated_rows", "kept_rows"
    )


def facility_scorecard(
    visits: DataFrame,
    policies: DataFrame,
    layout: Mapping[int, Sequence[str]],
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """One row per facility: volume, duplicates, clean rows, bad times, late
    rows and tier scores, all from one aggregate over the tagged rows."""
    p = profile
    keep = F.col("keep")
    fields = list(dict.fromkeys(f for rows in layout.values() for f in rows))
    tagged = filled_only(visits, fields, lambda rows: dedup.tag_visits(rows, policies, p), [p.received_at], p)
    lag = lag_hours(p)
    aggs = [
        F.coalesce(F.max("policy"), F.lit("none")).alias("policy"),
        F.count(_one()).alias("rows"),
        F.count_if(F.col("key_count") >= 2).alias("duplicated_rows"),
        F.count_if(keep).alias("clean_visits"),
        F.count_if(parse_visit_time(p.visit_time).isNull()).alias("invalid_times"),
        F.count_if(lag > LATE_HOURS).alias("late_rows"),
    ] + [F.expr(f"count_if(keep AND {filled_sql(f, p.placeholders)})").alias(f"_f_{f}") for f in fields]
    per_fac = tagged.groupBy(p.facility).agg(*aggs)
    scores = []
    for tier in (1, 2, 3):
        rows = layout.get(tier, [])
        total = sum((F.col(f"_f_{f}") for f in rows), F.lit(0).cast("bigint"))
        den = F.col("clean_visits") * F.lit(len(rows))
        scores.append(percent(total, den).alias(f"tier{tier}_score") if rows else F.lit(None).cast("double").alias(f"tier{tier}_score"))
    return per_fac.select(
        p.facility, "policy", "rows", "duplicated_rows", "clean_visits",
        "invalid_times", "late_rows", *scores,
    )


# Reference statements (DuckDB) of what the audit queries return.

_ALL72 = ", ".join(SOURCE_FIELDS)

EXACT_DUPLICATE_COUNT_SQL = f"""
SELECT count(*) AS input_rows, (SELECT count(*) FROM (SELECT DISTINCT {_ALL72} FROM visit_extract)) AS distinct_records,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL72} FROM visit_extract)) AS surplus_copies
FROM visit_extract
"""
DUPLICATES_BY_FACILITY_SQL = f"""
WITH {tagged_sql()}
SELECT HospitalName, count(*) AS duplicate_rows FROM t WHERE key_count >= 2 GROUP BY ALL
"""
DUPLICATE_COPY_HISTOGRAM_SQL = f"""
SELECT key_count AS copies, count(*) AS keys, key_count * count(*) AS rows
FROM (SELECT {KEY}, count(*) AS key_count FROM visit_extract GROUP BY ALL) GROUP BY key_count
"""
DEDUP_FUNNEL_SQL = f"""
WITH {tagged_sql()}
SELECT (SELECT count(*) FROM visit_extract) AS input_rows,
  (SELECT count(*) FROM visit_extract) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL72} FROM visit_extract)) AS exact_copies,
  (SELECT count(*) FROM t WHERE key_count >= 2) AS duplicated_rows,
  (SELECT count(*) FROM t WHERE key_count = 1) AS unique_rows,
  (SELECT count(*) FROM survivors) AS survivors,
  (SELECT count(*) FROM d WHERE policy IS NULL) AS unlisted_lost,
  (SELECT count(*) FROM clean_ids) AS clean_rows
"""
SURVIVORS_BY_RULE_SQL = f"""
WITH {tagged_sql()},
g AS (SELECT DISTINCT rule_group, policy FROM facility_policies UNION ALL SELECT NULL, NULL)
SELECT g.rule_group, g.policy,
  (SELECT count(*) FROM d WHERE d.rule_group IS NOT DISTINCT FROM g.rule_group) AS duplicated_rows,
  (SELECT count(*) FROM d WHERE d.rule_group IS NOT DISTINCT FROM g.rule_group
     AND d.row_id IN (SELECT row_id FROM survivors)) AS survivors
FROM g
"""
DAILY_VISIT_VOLUME_SQL = f"""
WITH {tagged_sql()},
c AS (SELECT *, CAST({visit_time()} AS DATE) AS visit_date FROM clean)
SELECT HospitalName, visit_date, count(*) AS visits,
  count_if(coalesce(C_Patient_Class = 'E', false)) AS emergency,
  count_if(coalesce(C_Patient_Class = 'I', false)) AS inpatient,
  count_if(coalesce(C_Patient_Class = 'O', false)) AS outpatient,
  count_if(C_Patient_Class IS NULL OR C_Patient_Class NOT IN ('E', 'I', 'O')) AS other
FROM c WHERE visit_date IS NOT NULL GROUP BY ALL
"""
LATE_ARRIVAL_SUMMARY_SQL = f"""
WITH l AS (
  SELECT HospitalName, (epoch_us(received_at) - epoch_us({visit_time()})) / 3600000000.0 AS lag
  FROM visit_extract)
SELECT HospitalName, count(*) AS rows, count_if(lag > 48) AS late_rows,
  {pct('count_if(lag > 48)', 'count(*)')} AS late_percent, max(lag) AS max_lag_hours,
  count_if(lag < 0) AS negative_lag_rows
FROM l WHERE lag IS NOT NULL GROUP BY ALL
"""
INVALID_VISIT_TIMES_SQL = f"""
WITH {tagged_sql()}
SELECT HospitalName, count(*) AS rows, count_if(vt IS NULL) AS invalid_rows,
  count_if(vt IS NULL AND key_count >= 2) AS invalid_duplicated,
  first(C_Visit_Date_Time ORDER BY row_id) FILTER (WHERE vt IS NULL) AS example
FROM t GROUP BY ALL HAVING count_if(vt IS NULL) > 0
"""
UNLISTED_FACILITY_LOSSES_SQL = f"""
WITH {tagged_sql()},
nf AS (SELECT {KEY}, count(DISTINCT HospitalName) AS nfac FROM visit_extract GROUP BY ALL),
lost AS (SELECT * FROM t WHERE key_count >= 2 AND HospitalName NOT IN (SELECT HospitalName FROM facility_policies)),
lk AS (SELECT DISTINCT HospitalName, {KEY} FROM lost)
SELECT lk.HospitalName,
  (SELECT count(*) FROM lost WHERE lost.HospitalName = lk.HospitalName) AS lost_rows,
  count(*) AS lost_keys,
  count_if(nf.nfac >= 2) AS cross_facility_keys
FROM lk JOIN nf ON lk.C_Unique_Patient_ID IS NOT DISTINCT FROM nf.C_Unique_Patient_ID
  AND lk.Visit_ID IS NOT DISTINCT FROM nf.Visit_ID AND lk.C_Patient_Class IS NOT DISTINCT FROM nf.C_Patient_Class
GROUP BY lk.HospitalName
"""
QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT row_id, reasons, reasons = '' AS passed FROM (
  SELECT row_id, array_to_string(list_filter([
    CASE WHEN {visit_time()} IS NULL THEN 'invalid_time' END,
    CASE WHEN NOT {filled('C_Unique_Patient_ID')} THEN 'blank_patient' END,
    CASE WHEN NOT {filled('Visit_ID')} THEN 'blank_visit' END,
    CASE WHEN NOT {filled('C_Patient_Class')} THEN 'blank_class' END,
    CASE WHEN NOT {filled('C_Processed_Facility_ID')} THEN 'blank_facility_id' END], lambda x: x IS NOT NULL), ';') AS reasons
  FROM visit_extract)
"""

FACILITY_POLICY_COVERAGE_SQL = """
WITH counted AS (
  SELECT HospitalName, count(*) OVER (PARTITION BY C_Unique_Patient_ID, Visit_ID, C_Patient_Class) AS copies
  FROM visit_extract),
sent AS (SELECT HospitalName, count(*) AS n, count(*) FILTER (WHERE copies >= 2) AS lost FROM counted GROUP BY ALL),
listed AS (SELECT DISTINCT HospitalName FROM facility_policies WHERE HospitalName IS NOT NULL)
SELECT coalesce(s.HospitalName, l.HospitalName) AS HospitalName, l.HospitalName IS NOT NULL AS has_policy,
  coalesce(n, 0) AS rows, coalesce(lost, 0) AS loss_without_policy
FROM sent s FULL JOIN listed l ON s.HospitalName = l.HospitalName
"""
