"""Statement periods: a year and a quarter label ``1T`` .. ``4T``, read from file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive names that declare a period: ``1T2023.zip``, ``1T 2023.zip`` and
# ``Demonstracoes_Contabeis_1T2023.zip``.
ARCHIVE_NAME = r"^(?:([1-4])T ?([0-9]{4})|Demonstracoes_Contabeis_([1-4])T([0-9]{4}))\.zip$"
# A period inside a member's base name, such as ``1T2023_x.csv`` or ``dados 1T 2023.csv``.
MEMBER_NAME = r"([1-4])T ?([0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(text: Column, pattern: str, idx: int) -> Column:
    g = F.regexp_extract(text, pattern, idx)
    return F.when(g != "", g)


def archive_period(name: Column | str) -> tuple[Column, Column]:
    """(year, quarter label) declared by an archive's base name, or NULLs."""
    n = _col(name)
    q = F.coalesce(_group(n, ARCHIVE_NAME, 1), _group(n, ARCHIVE_NAME, 3))
    y = F.coalesce(_group(n, ARCHIVE_NAME, 2), _group(n, ARCHIVE_NAME, 4))
    return y.cast("int"), F.concat(q, F.lit("T"))


def member_period(name: Column | str) -> tuple[Column, Column]:
    """(year, quarter label) of the first period written in a member's base name, or NULLs."""
    n = _col(name)
    q = _group(n, MEMBER_NAME, 1)
    y = _group(n, MEMBER_NAME, 2)
    return y.cast("int"), F.concat(q, F.lit("T"))


def quarter_number(quarter: Column | str) -> Column:
    """1 .. 4 for the exact labels ``1T`` .. ``4T``, else NULL."""
    q = _col(quarter)
    return F.when(q.isin("1T", "2T", "3T", "4T"), F.substring(q, 1, 1).cast("int"))


def quarter_end(year: Column | str, quarter: Column | str) -> Column:
    """First instant (UTC) of the quarter after the given one."""
    qn = quarter_number(quarter)
    y = _col(year) + F.when(qn == 4, 1).otherwise(0)
    m = F.when(qn == 4, 1).otherwise(qn * 3 + 1)
    return F.make_timestamp(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def period_index(year: Column | str, quarter: Column | str) -> Column:
    """Consecutive integer per calendar quarter, so that the previous quarter is index - 1."""
    return _col(year) * 4 + quarter_number(quarter) - 1


def period_label(index: Column | str, year: str = "year", quarter: str = "quarter") -> tuple[Column, Column]:
    """Year and quarter label, under the given names, of a ``period_index``."""
    i = _col(index)
    return F.floor(i / 4).cast("int").alias(year), F.concat(F.pmod(i, F.lit(4)) + 1, F.lit("T")).alias(quarter)
