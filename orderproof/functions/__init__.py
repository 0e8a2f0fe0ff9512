"""Column-level helpers: tolerant parsing and rounding."""

from orderproof.functions.parsing import (
    cents,
    not_true,
    parse_date,
    parse_double,
    parse_flag,
    parse_whole_number,
    round_half_away,
    sum_cents,
)

__all__ = [
    "cents",
    "not_true",
    "parse_date",
    "parse_double",
    "parse_flag",
    "parse_whole_number",
    "round_half_away",
    "sum_cents",
]
