"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run inside
whole-stage code generation and never call Python per row."""

from ledgerlake.functions.amounts import (
    decimal_comma_text,
    format_br_amount,
    is_plain_number,
    parse_br_amount,
    parse_decimal_comma,
)
from ledgerlake.functions.keys import coerce_id, whole_number_text
from ledgerlake.functions.periods import archive_period, member_period, quarter_end
from ledgerlake.functions.text import (
    ascii_upper,
    base_name,
    contains_any,
    first_position,
    is_claim,
    like_contains,
    normalize_name,
)

__all__ = [
    "archive_period",
    "ascii_upper",
    "base_name",
    "coerce_id",
    "contains_any",
    "decimal_comma_text",
    "first_position",
    "format_br_amount",
    "is_claim",
    "is_plain_number",
    "like_contains",
    "member_period",
    "normalize_name",
    "parse_br_amount",
    "parse_decimal_comma",
    "quarter_end",
    "whole_number_text",
]
