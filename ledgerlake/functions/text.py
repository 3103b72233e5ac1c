"""Text rules: header normalisation, keyword roles, the claims test and name search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words that mark an account line as an insured event or claim.
CLAIM_KEYWORDS = ("EVENTO", "SINISTRO")

# Header keywords that bind a column to a role; the leftmost matching column wins.
REGISTRATION_KEYWORDS = ("REG", "CD_OPS")
DESCRIPTION_KEYWORDS = ("DESC",)
LEDGER_AMOUNT_KEYWORDS = ("SALDO", "VALOR")
AMOUNT_KEYWORDS = ("VALOR", "SALDO", "DESPESA")
YEAR_KEYWORDS = ("ANO",)
QUARTER_KEYWORDS = ("TRIMESTRE", "TRI")
REGISTRY_KEY_KEYWORDS = ("REGISTRO", "REG", "CD_OPS")
NAME_KEYWORDS = ("RAZAO", "NOME", "DENOMINACAO")
STATE_KEYWORDS = ("UF", "ESTADO")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c: Column | str) -> Column:
    """Upper-case ASCII letters only; accented and other letters stay as they are."""
    return F.translate(_col(c), _LOWER, _UPPER)


def normalize_name(c: Column | str) -> Column:
    """Canonical header spelling: surrounding white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def contains_any(c: Column, keywords: Sequence[str]) -> Column:
    """True when the text contains any keyword as a substring."""
    cond = None
    for kw in keywords:
        term = c.contains(kw)
        cond = term if cond is None else (cond | term)
    return cond


def first_position(names: Column | str, keywords: Sequence[str]) -> Column:
    """1-based position of the leftmost name containing a keyword, or NULL when none does.

    Column order decides, not keyword order, and substrings count: ``TIPO_PLANO`` contains
    ``ANO``.
    """
    flags = F.transform(_col(names), lambda n: F.coalesce(contains_any(n, keywords), F.lit(False)))
    pos = F.array_position(flags, True).cast("int")
    return F.when(pos > 0, pos)


def is_claim(description: Column | str) -> Column:
    """True when the description names an insured event or claim.

    Matching ignores the case of ASCII letters only, so ``SINÍSTRO`` is not ``SINISTRO``;
    a NULL description is never a claim.
    """
    return F.coalesce(_col(description).rlike("(?i)" + "|".join(CLAIM_KEYWORDS)), F.lit(False))


def like_contains(text: Column | str, term: str | None) -> Column:
    """``text LIKE '%term%'`` with ``%`` and ``_`` as wildcards, ASCII case folded and the
    backslash an ordinary character. An empty or missing term matches every non-NULL text."""
    t = _col(text)
    if term is None or term == "":
        return t.isNotNull()
    pattern = "%" + term.translate(str.maketrans(_LOWER, _UPPER)).replace("\\", "\\\\") + "%"
    return ascii_upper(t).like(pattern)


def base_name(path: Column | str) -> Column:
    """The text after the last ``/``, unchanged in case and spaces."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
