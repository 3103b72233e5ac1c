"""Lenient conversion of registration text into integer operator ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain whole number, possibly written with a zero fraction such as ``41307.0``.
WHOLE_PLAIN = r"^([+-]?[0-9]+)(\.0*)?$"
# Any decimal number: sign, digits, optional fraction, optional exponent such as ``1e3``.
DECIMAL_NUMBER = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_id(text: Column | str) -> Column:
    """Registration text to a 64-bit id: ``'041307'``, ``' 41307 '`` and ``'41307.0'`` all give
    41307 and ``'1e3'`` gives 1000; fractions, junk, blanks and overflow give NULL."""
    s = F.trim(_col(text))
    plain = F.regexp_extract(s, WHOLE_PLAIN, 1).try_cast("bigint")
    # the long rule for the few other numbers runs as a function of an array, as it would otherwise
    # make the code compiled for each row too large to run fast
    other = F.get(F.transform(F.array(s), _shifted_whole), F.lit(0))
    return F.when(s.rlike(WHOLE_PLAIN), plain).when(s.rlike(DECIMAL_NUMBER), other).cast("bigint")


def _shifted_whole(number: Column) -> Column:
    """The value of a number with a fraction or exponent if it is whole, told by its digits, as a
    conversion would round tiny fractions away."""
    sign, whole, fraction, exponent = (F.regexp_extract(number, DECIMAL_NUMBER, i) for i in range(1, 5))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    before = F.length(digits) - F.length(fraction) + shift  # digits before the decimal mark
    kept = F.when(before.between(1, 19) & F.substring(digits, before.cast("int") + 1, F.length(digits)).rlike("^0*$"), F.rpad(digits, before.cast("int"), "0"))
    return F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, kept)).try_cast("bigint")


def whole_number_text(text: Column | str) -> Column:
    """A whole number in 32 bits read leniently as ``coerce_id`` reads ids, else NULL."""
    return coerce_id(text).try_cast("int")
