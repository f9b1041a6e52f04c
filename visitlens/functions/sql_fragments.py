"""Pieces of DuckDB SQL used to state what several queries return.

The reference statements beside each operator are written the plain way —
split, branch and ``UNION ALL`` — so that they check the single-pass Spark
plans independently. Views carry the table names of the visit store.
"""

from __future__ import annotations

from visitlens.profile import PLACEHOLDERS

PLACEHOLDER_LIST = ", ".join("'" + p.replace("'", "''") + "'" for p in PLACEHOLDERS)

KEY = "C_Unique_Patient_ID, Visit_ID, C_Patient_Class"


def filled(col: str) -> str:
    """SQL test that a value is filled (not NULL, not a placeholder)."""
    return f"({col} IS NOT NULL AND CAST({col} AS VARCHAR) NOT IN ({PLACEHOLDER_LIST}))"


def pct(n: str, d: str) -> str:
    """n * 100 / d rounded half to even to 2 places, in integer arithmetic."""
    q = f"(CAST({n} AS HUGEINT) * 10000)"
    dd = f"CAST({d} AS HUGEINT)"
    return (
        f"(CASE WHEN {dd} = 0 THEN NULL ELSE CAST(({q} // {dd} + CASE "
        f"WHEN 2 * ({q} % {dd}) > {dd} THEN 1 "
        f"WHEN 2 * ({q} % {dd}) = {dd} AND ({q} // {dd}) % 2 = 1 THEN 1 ELSE 0 END) AS DOUBLE) / 100.0 END)"
    )


_RX = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})$"


def visit_time(col: str = "C_Visit_Date_Time") -> str:
    """SQL expression: the strictly parsed visit time, or NULL."""
    p = f"regexp_extract({col}, '{_RX}', ['y','mo','d','h','mi','s','f'])"
    ok = (
        f"(regexp_full_match({col}, '{_RX[1:-1]}') AND {p}.h::INT < 24 AND {p}.mi::INT < 60 "
        f"AND {p}.s::INT < 60 AND {p}.mo::INT BETWEEN 1 AND 12 AND {p}.d::INT >= 1 "
        f"AND {p}.d::INT <= day(last_day(make_date({p}.y::INT, CASE WHEN {p}.mo::INT BETWEEN 1 AND 12 THEN {p}.mo::INT ELSE 1 END, 1))))"
    )
    ts = (
        f"(make_timestamp({p}.y::BIGINT, {p}.mo::BIGINT, {p}.d::BIGINT, {p}.h::BIGINT, {p}.mi::BIGINT, 0) "
        f"+ to_microseconds({p}.s::BIGINT * 1000000 + rpad({p}.f, 6, '0')::BIGINT))"
    )
    return f"(CASE WHEN {ok} THEN {ts} END)"


def tagged_sql() -> str:
    """CTEs ``kc``, ``t`` (rows with key_count and visit time) and ``d``."""
    return f"""
kc AS (SELECT {KEY}, count(*) AS key_count FROM visit_extract GROUP BY ALL),
t AS (
  SELECT v.*, kc.key_count, {visit_time('v.C_Visit_Date_Time')} AS vt
  FROM visit_extract v JOIN kc
    ON v.C_Unique_Patient_ID IS NOT DISTINCT FROM kc.C_Unique_Patient_ID
   AND v.Visit_ID IS NOT DISTINCT FROM kc.Visit_ID
   AND v.C_Patient_Class IS NOT DISTINCT FROM kc.C_Patient_Class),
d AS (
  SELECT t.*, fp.policy, fp.rule_group FROM t LEFT JOIN facility_policies fp
    ON t.HospitalName = fp.HospitalName
  WHERE t.key_count >= 2),
ties AS (
  SELECT row_id FROM (
    SELECT row_id, vt, max(vt) OVER (PARTITION BY {KEY}, HospitalName) AS mx
    FROM d WHERE policy = 'latest_with_ties') WHERE vt = mx),
one AS (
  SELECT row_id FROM (
    SELECT row_id, vt, row_number() OVER (
      PARTITION BY {KEY}, HospitalName ORDER BY vt DESC NULLS LAST, row_id DESC) AS rn
    FROM d WHERE policy = 'latest_one') WHERE rn = 1 AND vt IS NOT NULL),
ne AS (SELECT row_id FROM d WHERE policy = 'nonempty' AND DischargeDiagnosis <> ''),
ka AS (SELECT row_id FROM d WHERE policy = 'keep_all'),
survivors AS (
  SELECT row_id FROM ties UNION ALL SELECT row_id FROM one
  UNION ALL SELECT row_id FROM ne UNION ALL SELECT row_id FROM ka),
clean_ids AS (SELECT row_id FROM t WHERE key_count = 1 UNION ALL SELECT row_id FROM survivors),
clean AS (SELECT v.* FROM visit_extract v WHERE v.row_id IN (SELECT row_id FROM clean_ids))
"""
