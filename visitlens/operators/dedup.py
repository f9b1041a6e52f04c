"""Finding and resolving duplicate visits.

A visit key (patient id, visit id, patient class) may occur in several rows:
a facility re-sends a visit, or a transfer repeats it at another facility.
Detection is global over all facilities; resolution runs within
(visit key, facility) by the facility's policy:

- ``latest_with_ties``: every row at the group's latest valid visit time;
- ``latest_one``: one row at the latest time, the highest row id among ties;
- ``nonempty``: rows whose diagnosis is neither '' nor NULL;
- ``keep_all``: every row (transfers);
- a facility without a policy keeps none of its duplicated-key rows.

Plan. Group statistics (row count, latest time, latest row) are partial
aggregates per (key, facility), so a very large key — blank ids merge
unrelated visits — is combined on the map side and never lands in one task
as rows. The key count is a window over those aggregated rows (one per
facility of a key). Only groups of repeated keys are kept, and the visit rows
meet these in a single left join, where adaptive execution splits a skewed key;
a row without a match has a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import parse_visit_time
from visitlens.functions.sql_fragments import KEY as _SQL_KEY
from visitlens.functions.sql_fragments import tagged_sql as _tagged_sql
from visitlens.functions.sql_fragments import visit_time as _sql_time
from visitlens.profile import DEFAULT_PROFILE, Profile

TAG_COLUMNS = ("key_count", "rule_group", "policy", "keep", "reason")
KEPT_REASONS = ("unique", "latest", "nonempty", "keep_all")
TIME_POLICIES = ("latest_with_ties", "latest_one")

_K = "_k{}"  # renamed key columns of the statistics side
_FAC = "_kf"


def _stat_keys(p: Profile) -> list[str]:
    return [_K.format(i) for i in range(len(p.key))]


def _join_on_keys(rows: DataFrame, stats: DataFrame, p: Profile, with_facility: bool, how: str = "inner") -> DataFrame:
    """Join rows to per-key statistics; NULL key parts match NULL."""
    cond = [F.col(k).eqNullSafe(F.col(s)) for k, s in zip(p.key, _stat_keys(p))]
    if with_facility:
        cond.append(F.col(p.facility).eqNullSafe(F.col(_FAC)))
    drop = _stat_keys(p) + ([_FAC] if with_facility else [])
    return rows.join(stats, on=cond, how=how).drop(*drop)


def key_counts(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per visit key with ``key_count``, the rows sharing it."""
    p = profile
    return visits.groupBy(*p.key).agg(F.count(F.lit(1)).alias("key_count"))


def with_key_count(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Visit rows with ``key_count`` added (aggregate, then join back)."""
    p = profile
    counts = key_counts(visits, p).select(
        *[F.col(k).alias(s) for k, s in zip(p.key, _stat_keys(p))], "key_count"
    )
    return _join_on_keys(visits, counts, p, with_facility=False)


def duplicate_rows(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows whose visit key occurs two or more times, with ``key_count``."""
    return with_key_count(visits, profile).filter(F.col("key_count") >= 2)


def unique_rows(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows whose visit key occurs exactly once (not a distinct)."""
    return with_key_count(visits, profile).filter(F.col("key_count") == 1).drop("key_count")


def time_then_row(ts: Column, row_id: Column) -> Column:
    """A number that orders rows by time, then row id; NULL without a time.

    Its fixed width lets a maximum run as a hash aggregate, which a struct
    of both would not.
    """
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    micros = minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    # Row ids take up to 19 digits, times up to 18.
    return micros.cast("decimal(18,0)") * F.lit(Decimal(10**20)) + row_id.cast("decimal(19,0)")


def group_stats(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Statistics per (visit key, facility), keyed by renamed columns.

    ``_n`` rows, ``_latest`` the latest valid visit time, ``_latest_row`` the
    ``time_then_row`` of the last row, and ``key_count`` over all facilities.
    """
    p = profile
    ts = parse_visit_time(p.visit_time)
    narrow = visits.select(
        *[F.col(k).alias(s) for k, s in zip(p.key, _stat_keys(p))],
        F.col(p.facility).alias(_FAC),
        F.col(p.row_id).alias("_rid"),
        ts.alias("_ts"),
    )
    g = narrow.groupBy(*_stat_keys(p), _FAC).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_ts").alias("_latest"),
        F.max(time_then_row(F.col("_ts"), F.col("_rid"))).alias("_latest_row"),
    )
    return g.withColumn("key_count", F.sum("_n").over(Window.partitionBy(*_stat_keys(p))))


def tag_visits(
    visits: DataFrame,
    policies: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Every visit row with key_count, rule_group, policy, keep and reason.

    reason is one of 'unique', 'latest', 'older', 'tie_lost', 'bad_time',
    'nonempty', 'empty_diagnosis', 'keep_all' or 'unlisted'; keep is true for
    'unique', 'latest', 'nonempty' and 'keep_all'.
    """
    p = profile
    pol = (
        policies.select(
            F.col(p.facility).alias(_FAC),
            F.col("rule_group").cast("int").alias("rule_group"),
            F.col("policy"),
        )
    )
    # Most keys are unique: only the others' statistics meet the rows.
    stats = group_stats(visits, p).filter("key_count > 1").drop("_n")
    rows = (
        _join_on_keys(visits, stats, p, with_facility=True, how="left")
        .withColumn("key_count", F.coalesce("key_count", F.lit(1).cast("bigint")))
        .join(pol, F.col(p.facility) == F.col(_FAC), "left")
        .drop(_FAC)
        .withColumn("_vt", parse_visit_time(p.visit_time))
    )

    ts = F.col("_vt")
    pol_c = F.col("policy")
    diag = F.col(p.diagnosis)
    reason = (
        F.when(F.col("key_count") == 1, F.lit("unique"))
        .when(pol_c.isNull(), F.lit("unlisted"))
        .when(pol_c == "keep_all", F.lit("keep_all"))
        .when(
            pol_c == "nonempty",
            F.when(diag.isNotNull() & (diag != ""), F.lit("nonempty")).otherwise(
                F.lit("empty_diagnosis")
            ),
        )
        .when(pol_c.isin(*TIME_POLICIES) & ts.isNull(), F.lit("bad_time"))
        .when(
            pol_c == "latest_with_ties",
            F.when(ts == F.col("_latest"), F.lit("latest")).otherwise(F.lit("older")),
        )
        .when(
            pol_c == "latest_one",
            F.when(time_then_row(ts, F.col(p.row_id)) == F.col("_latest_row"), F.lit("latest"))
            .when(ts == F.col("_latest"), F.lit("tie_lost"))
            .otherwise(F.lit("older")),
        )
        .otherwise(F.raise_error(F.concat(F.lit("unknown duplicate policy: "), pol_c)))
    )
    return (
        rows.withColumn("reason", reason)
        .withColumn("keep", F.col("reason").isin(*KEPT_REASONS))
        .drop("_latest", "_latest_row", "_vt")
    )


def clean_visits(
    visits: DataFrame, policies: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Rows with a unique key plus the survivors of each facility's policy.

    Every column of the kept rows is unchanged; exact copies that survive stay.
    """
    tagged = tag_visits(visits, policies, profile)
    return tagged.filter(F.col("keep")).select(*visits.columns)


def resolve_duplicates(
    visits: DataFrame, policies: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Survivors of duplicated keys: clean rows whose key occurs twice or more."""
    tagged = tag_visits(visits, policies, profile)
    return tagged.filter(F.col("keep") & (F.col("key_count") >= 2)).select(*visits.columns)


AUDIT_FIELDS = (
    "HospitalName",
    "C_Unique_Patient_ID",
    "C_Visit_Date_Time",
    "Visit_ID",
    "C_Patient_Class",
    "DischargeDiagnosis",
)


def duplicate_audit(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """row_id and the six audit fields of every duplicated-key row."""
    return duplicate_rows(visits, profile).select(profile.row_id, *AUDIT_FIELDS)


def _latest_stats(visits: DataFrame, p: Profile) -> DataFrame:
    return group_stats(visits, p).drop("key_count", "_n")


def keep_latest_with_ties(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per (visit key, facility), every row at the latest valid visit time."""
    p = profile
    rows = _join_on_keys(visits, _latest_stats(visits, p), p, with_facility=True)
    return rows.filter(parse_visit_time(p.visit_time) == F.col("_latest")).select(*visits.columns)


def keep_latest_one(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per (visit key, facility), the latest valid row, ties to the highest row id."""
    p = profile
    # Parsed in a column of its own, a time is not parsed again in every comparison while the join sorts.
    timed = visits.withColumn("_vt", parse_visit_time(p.visit_time))
    last_id = F.col("_latest_row") - time_then_row(F.col("_latest"), F.lit(0))
    stats = _latest_stats(visits, p).withColumn("_last_id", last_id.cast("bigint")).drop("_latest_row")
    rows = _join_on_keys(timed, stats, p, with_facility=True)
    return rows.filter((F.col("_vt") == F.col("_latest")) & (F.col(p.row_id) == F.col("_last_id"))).select(*visits.columns)


def keep_nonempty(visits: DataFrame, column: str = "DischargeDiagnosis") -> DataFrame:
    """Rows whose column is neither NULL nor exactly ''."""
    c = F.col(column)
    return visits.filter(c.isNotNull() & (c != ""))


def select_facilities(
    visits: DataFrame, names: Sequence[str], profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Rows of the listed facilities, matched by exact name."""
    if not names:
        return visits.filter(F.lit(False))
    return visits.filter(F.col(profile.facility).isin(list(names)))


# Reference statements (DuckDB) of what the dedup queries return.

CLEAN_VISITS_SQL = f"WITH {_tagged_sql()} SELECT row_id FROM clean_ids"
RESOLVE_DUPLICATES_SQL = f"WITH {_tagged_sql()} SELECT row_id FROM survivors"
DUPLICATE_ROWS_SQL = f"WITH {_tagged_sql()} SELECT row_id, key_count FROM t WHERE key_count >= 2"
UNIQUE_ROWS_SQL = f"WITH {_tagged_sql()} SELECT row_id FROM t WHERE key_count = 1"
DUPLICATE_AUDIT_SQL = (
    f"WITH {_tagged_sql()} SELECT row_id, HospitalName, C_Unique_Patient_ID, "
    "C_Visit_Date_Time, Visit_ID, C_Patient_Class, DischargeDiagnosis FROM t WHERE key_count >= 2"
)
KEEP_LATEST_WITH_TIES_SQL = f"""
SELECT row_id FROM (
  SELECT row_id, vt, max(vt) OVER (PARTITION BY {_SQL_KEY}, HospitalName) AS mx
  FROM (SELECT *, {_sql_time()} AS vt FROM visit_extract)) WHERE vt = mx
"""
KEEP_LATEST_ONE_SQL = f"""
SELECT row_id FROM (
  SELECT row_id, vt, row_number() OVER (
    PARTITION BY {_SQL_KEY}, HospitalName ORDER BY vt DESC NULLS LAST, row_id DESC) AS rn
  FROM (SELECT *, {_sql_time()} AS vt FROM visit_extract)) WHERE rn = 1 AND vt IS NOT NULL
"""
KEEP_NONEMPTY_DIAGNOSIS_SQL = "SELECT row_id FROM visit_extract WHERE DischargeDiagnosis <> ''"
SELECT_LISTED_FACILITIES_SQL = (
    "SELECT row_id FROM visit_extract WHERE HospitalName IN (SELECT HospitalName FROM facility_policies)"
)
PARSE_VISIT_TIME_SQL = f"""
SELECT row_id, C_Visit_Date_Time, {_sql_time()} AS visit_time, {_sql_time()} IS NOT NULL AS valid
FROM visit_extract
"""
TAGGED_VISITS_SQL = f"""
WITH {_tagged_sql()},
latest AS (SELECT {_SQL_KEY}, HospitalName, max(vt) AS mx,
             arg_max(row_id, (vt, row_id)) FILTER (WHERE vt IS NOT NULL) AS top
           FROM t GROUP BY ALL)
SELECT t.row_id, t.HospitalName, t.key_count, fp.rule_group, fp.policy,
  t.row_id IN (SELECT row_id FROM clean_ids) AS keep,
  CASE WHEN t.key_count = 1 THEN 'unique'
       WHEN fp.policy IS NULL THEN 'unlisted'
       WHEN fp.policy = 'keep_all' THEN 'keep_all'
       WHEN fp.policy = 'nonempty' THEN
         CASE WHEN t.DischargeDiagnosis <> '' THEN 'nonempty' ELSE 'empty_diagnosis' END
       WHEN t.vt IS NULL THEN 'bad_time'
       WHEN fp.policy = 'latest_with_ties' THEN CASE WHEN t.vt = l.mx THEN 'latest' ELSE 'older' END
       WHEN t.row_id = l.top THEN 'latest'
       WHEN t.vt = l.mx THEN 'tie_lost' ELSE 'older' END AS reason
FROM t LEFT JOIN facility_policies fp ON t.HospitalName = fp.HospitalName
JOIN latest l ON t.C_Unique_Patient_ID IS NOT DISTINCT FROM l.C_Unique_Patient_ID
  AND t.Visit_ID IS NOT DISTINCT FROM l.Visit_ID
  AND t.C_Patient_Class IS NOT DISTINCT FROM l.C_Patient_Class
  AND t.HospitalName IS NOT DISTINCT FROM l.HospitalName
"""
