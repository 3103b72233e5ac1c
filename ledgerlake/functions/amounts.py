"""Brazilian number formats: ``1.234.567,89`` in statements, decimal comma in exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.tables import AMOUNT_TYPE

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_point_decimal(text: Column | str) -> Column:
    """Statement text in point notation: every ``.`` is a thousands mark, ``,`` the decimal."""
    return F.trim(F.translate(_col(text), ",.", "."))


def is_plain_number(text: Column | str) -> Column:
    """True when the statement text is a signed decimal number once its marks are converted."""
    return _as_point_decimal(text).rlike(PLAIN_NUMBER)


def parse_br_amount(text: Column | str, dtype=AMOUNT_TYPE) -> Column:
    """Parse ``1.234,56`` into an exact decimal; junk, blanks and overflow give NULL.

    A third decimal rounds half away from zero, and ``1234.56`` reads as 123456 because a
    point is always a thousands mark.
    """
    s = _as_point_decimal(text)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(dtype))


def parse_decimal_comma(text: Column | str, dtype=AMOUNT_TYPE) -> Column:
    """Read an exported number: ``,`` is the decimal mark and there is no grouping."""
    return F.trim(F.translate(_col(text), ",", ".")).try_cast(dtype)


def decimal_comma_text(value: Column | str) -> Column:
    """Export text of a number: its plain text with ``,`` as the decimal mark, no grouping and
    no exponent."""
    text = _col(value).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.translate(F.when(text.contains("E") & digits.isNotNull(), digits).otherwise(text), ".", ",")


def format_br_amount(value: Column | str) -> Column:
    """Report text such as ``1.234.567,50``: three decimals at most, rounded half away from
    zero, at least two, thousands grouped with ``.``; NULL and zero give ``0,00``."""
    v = _col(value)
    text = F.translate(F.call_function("format_number", F.round(v, 3), F.lit("#,##0.00#")), ",.", ".,")
    return F.when(v.isNull() | (v == 0), F.lit("0,00")).otherwise(text)
