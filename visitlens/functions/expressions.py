"""Native Spark column expressions used by every operator.

All of them compile to JVM expressions inside whole-stage code generation;
none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.profile import PLACEHOLDERS

# year-month-day hour:minute:second.fraction, 4-digit year, 1-2 digits for the
# other parts, a 1-6 digit fraction and nothing around it.
VISIT_TIME_PATTERN = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})\z"
)
# A date alone, as some date fields carry it.
DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_visit_time(c: str | Column) -> Column:
    """Parse a visit time strictly; NULL when the text is not in the form.

    The date and time must exist (no 30 February, hour 24 or second 60).
    The result is a zone-less timestamp with microseconds. The cast alone
    would take other forms too, so a regular expression checks the form.
    """
    c = _col(c)
    return F.when(c.rlike(VISIT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), _col(c))


def parse_date_only(c: str | Column) -> Column:
    """Parse 'yyyy-M-d' strictly; NULL when the text is not a real date."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DATE_PATTERN, i)

    return F.when(
        c.rlike(DATE_PATTERN),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
        ),
    )


def is_filled(c: str | Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """True when the value is neither NULL nor exactly one of the placeholders.

    Every value is compared as text, so a numeric -1 and the string '-1' are
    both missing, while 'None' and ' ' are filled.
    """
    s = _col(c).cast("string")
    return s.isNotNull() & ~s.isin(list(placeholders))


def filled_sql(field: str, placeholders: Sequence[str] = PLACEHOLDERS) -> str:
    """``is_filled`` of a column as SQL text.

    For wide reports: one text is parsed at once, while hundreds of Column
    calls take many seconds to build.
    """
    text = f"CAST(`{field}` AS STRING)"
    known = ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in placeholders)
    return f"({text} IS NOT NULL" + (f" AND {text} NOT IN ({known}))" if known else ")")


def is_blank(c: str | Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """Negation of is_filled, NULL-safe: NULL and placeholders are blank."""
    return ~is_filled(c, placeholders)


def presence_flag(c: str | Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """1 when the value is filled, else 0."""
    return is_filled(c, placeholders).cast("int")


def round_half_even(x: Column, scale: int = 2) -> Column:
    """Round a decimal expression half to even and return a double."""
    return F.bround(x, scale).cast("double")


def percent(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """num * 100 / den, rounded half to even to two places, as a double.

    The quotient is taken in decimal arithmetic, so a value that lies exactly
    on a half (1 of 32 is 3.125) rounds to even (3.12) instead of drifting on
    binary floating point. NULL when den is 0 or NULL.
    """
    n = _col(num).cast("decimal(20,0)")
    d = _col(den).cast("decimal(20,0)")
    q = F.when(d != 0, (n * F.lit(100)) / d)
    return round_half_even(q, scale)


def strip_code_list(c: str | Column) -> Column:
    """Remove every leading and trailing ';' of a code list."""
    return F.btrim(_col(c), F.lit(";"))


def code_pieces(c: str | Column) -> Column:
    """Split a ';'-wrapped code list into its pieces; NULL stays NULL.

    ';2106-3;' gives ['2106-3'], ';;2113-9;;' gives ['2113-9'], ';' and ''
    give [''], and ';NR;;UNK;' gives ['NR', '', 'UNK'].
    """
    return F.split(strip_code_list(c), ";")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(F.to_date(_col(d)), "week")


def fingerprint(cols: Iterable[str]) -> Column:
    """A 256-bit digest of several text columns that tells NULL from 'null'.

    The values are encoded as a JSON array before hashing, so field borders,
    NULLs and quotes cannot make two different records look alike.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in cols])), 256)
