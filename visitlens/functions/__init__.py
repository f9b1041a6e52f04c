"""Column expressions: time parsing, presence tests, code lists and rounding."""

from visitlens.functions.expressions import (
    code_pieces,
    fingerprint,
    is_blank,
    is_filled,
    parse_visit_time,
    percent,
    presence_flag,
    round_half_even,
    strip_code_list,
    week_start,
)

__all__ = [
    "code_pieces",
    "fingerprint",
    "is_blank",
    "is_filled",
    "parse_visit_time",
    "percent",
    "presence_flag",
    "round_half_even",
    "strip_code_list",
    "week_start",
]
