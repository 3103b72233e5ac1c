"""Operator search, paging, details and expense histories (what the listing and history
endpoints return, as DataFrames)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import like_contains
from ledgerlake.operators.common import history_order
from ledgerlake.operators.numbering import number_rows

MAX_PAGE_SIZE = 100
ATTRIBUTES = ["legal_name", "tax_id", "state", "modality"]


def search_operators(operators: DataFrame, term: str | None = "saude") -> DataFrame:
    """Operators whose legal name contains ``term`` as a ``LIKE '%term%'`` pattern.

    ``%`` and ``_`` are wildcards, case is ignored for ASCII letters only and a backslash is
    an ordinary character; an empty term matches every named operator.
    """
    return operators.where(like_contains("legal_name", term)).select("operator_id", "tax_id", "legal_name", "state")


SEARCH_OPERATORS_SQL = """
SELECT operator_id, tax_id, legal_name, state FROM plan_operators
WHERE translate(legal_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') LIKE '%SAUDE%'
"""


def _listing_order():
    return [
        F.col("legal_name").asc(),
        F.col("operator_id").asc_nulls_first(),
        F.col("tax_id").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
    ]


def page_operators(operators: DataFrame, term: str | None = None, page: int = 1, limit: int = 10) -> DataFrame:
    """One page of the name-ordered operator listing, filtered by ``term``.

    ``page`` starts at 1 and ``limit`` lies in 1..100; other values raise ``ValueError``.
    ``orderBy().offset().limit()`` plans as a per-partition top-(offset + limit), so no
    global sort of the dimension happens. Positions count over the whole ordered list.
    """
    if not isinstance(page, int) or page < 1:
        raise ValueError("page must be an integer of at least 1")
    if not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be an integer from 1 to {MAX_PAGE_SIZE}")
    skip = (page - 1) * limit
    matches = search_operators(operators, term)
    rows = matches.orderBy(*_listing_order()).offset(skip).limit(limit)
    numbered = rows.withColumn("position", (F.row_number().over(Window.orderBy(*_listing_order())) + skip).cast("int"))
    return numbered.select("position", "operator_id", "tax_id", "legal_name", "state")


PAGE_OPERATORS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY legal_name, operator_id NULLS FIRST, tax_id NULLS FIRST, state NULLS FIRST) AS INTEGER) AS position,
       operator_id, tax_id, legal_name, state
FROM plan_operators WHERE legal_name IS NOT NULL
QUALIFY position <= 10
"""


def representative_operators(operators: DataFrame) -> DataFrame:
    """One row per non-NULL id: when an id has several rows, the one with the smallest
    (legal_name, tax_id, state, modality) in binary order, NULLs first."""
    best = F.min(F.struct(*ATTRIBUTES)).alias("_best")
    return (
        operators.where(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(best)
        .select("operator_id", "_best.tax_id", "_best.legal_name", "_best.state", "_best.modality")
    )


def lookup_operator(operators: DataFrame, operator_id: int = 41307) -> DataFrame:
    """The details of one operator, or no row when the id is not registered. The id filter
    reaches the Parquet scan."""
    return representative_operators(operators.where(F.col("operator_id") == operator_id))


LOOKUP_OPERATOR_SQL = """
SELECT operator_id, tax_id, legal_name, state, modality FROM plan_operators WHERE operator_id = 41307
ORDER BY legal_name NULLS FIRST, tax_id NULLS FIRST, state NULLS FIRST, modality NULLS FIRST LIMIT 1
"""

_HISTORY_COLUMNS = ["year", "quarter", "amount", "description"]


def order_history(expenses: DataFrame) -> DataFrame:
    """Every operator's expense rows numbered newest period first.

    Numbering uses the range-partitioned ``number_rows``, so an operator holding a large
    share of the facts is spread over many tasks.
    """
    e = expenses.where(F.col("operator_id").isNotNull()).select("operator_id", *_HISTORY_COLUMNS)
    numbered = number_rows(e, history_order(), by=["operator_id"])
    return numbered.select("operator_id", F.col("position").cast("int"), *_HISTORY_COLUMNS)


ORDER_HISTORY_SQL = """
SELECT operator_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY operator_id ORDER BY year DESC NULLS LAST, quarter DESC NULLS LAST,
                               amount ASC NULLS FIRST, description ASC NULLS FIRST) AS INTEGER) AS position,
       year, quarter, amount, description
FROM claim_expenses WHERE operator_id IS NOT NULL
"""


def operator_history(expenses: DataFrame, operators: DataFrame, operator_id: int = 41307) -> DataFrame:
    """One registered operator's name and expense rows, newest period first.

    No rows when the id is not registered, even if it has expenses; one row with NULL
    position and expense columns when it is registered without expenses.
    """
    op = lookup_operator(operators, operator_id).select("operator_id", "legal_name")
    e = expenses.where(F.col("operator_id") == operator_id).select("operator_id", *_HISTORY_COLUMNS)
    numbered = number_rows(e, history_order())
    return op.join(numbered, "operator_id", "left").select(
        "operator_id", "legal_name", F.col("position").cast("int"), *_HISTORY_COLUMNS
    )


OPERATOR_HISTORY_SQL = f"""
WITH op AS ({LOOKUP_OPERATOR_SQL}),
h AS (SELECT operator_id,
             CAST(ROW_NUMBER() OVER (ORDER BY year DESC NULLS LAST, quarter DESC NULLS LAST,
                                     amount ASC NULLS FIRST, description ASC NULLS FIRST) AS INTEGER) AS position,
             year, quarter, amount, description
      FROM claim_expenses WHERE operator_id = 41307)
SELECT op.operator_id, op.legal_name, h.position, h.year, h.quarter, h.amount, h.description
FROM op LEFT JOIN h ON op.operator_id = h.operator_id
"""


def _history_before(left, right):
    """Comparator of two history entries: -1 when ``left`` comes first in history order."""

    def cmp_desc_nulls_last(a, b):
        return (
            F.when(a.isNull() & b.isNull(), F.lit(0))
            .when(a.isNull(), F.lit(1))
            .when(b.isNull(), F.lit(-1))
            .when(a > b, F.lit(-1))
            .when(a < b, F.lit(1))
            .otherwise(F.lit(0))
        )

    def cmp_asc_nulls_first(a, b):
        return (
            F.when(a.isNull() & b.isNull(), F.lit(0))
            .when(a.isNull(), F.lit(-1))
            .when(b.isNull(), F.lit(1))
            .when(a < b, F.lit(-1))
            .when(a > b, F.lit(1))
            .otherwise(F.lit(0))
        )

    parts = [
        cmp_desc_nulls_last(left["ano"], right["ano"]),
        cmp_desc_nulls_last(left["trimestre"], right["trimestre"]),
        cmp_asc_nulls_first(left["valor_despesa"], right["valor_despesa"]),
        cmp_asc_nulls_first(left["descricao"], right["descricao"]),
    ]
    out = parts[-1]
    for p in reversed(parts[:-1]):
        out = F.when(p != 0, p).otherwise(out)
    return out


def to_documents(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """One JSON history document per registered operator, shaped as the history endpoint
    returns it: ``{"operadora": name, "despesas": [{"ano", "trimestre", "valor_despesa",
    "descricao"}, ...]}`` in history order, NULLs as JSON null, an empty list when the
    operator has no expenses.

    A document is one value, so each operator's entries meet in one task; the list is sorted
    there with a comparator, without a global sort.
    """
    entry = F.struct(
        F.col("year").alias("ano"),
        F.col("quarter").alias("trimestre"),
        F.col("amount").alias("valor_despesa"),
        F.col("description").alias("descricao"),
    )
    lists = (
        expenses.where(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(F.array_sort(F.collect_list(entry), _history_before).alias("despesas"))
    )
    reps = representative_operators(operators).select("operator_id", "legal_name")
    j = reps.join(lists, "operator_id", "left")
    empty = F.array().cast(lists.schema["despesas"].dataType)
    doc = F.struct(F.col("legal_name").alias("operadora"), F.coalesce("despesas", empty).alias("despesas"))
    return j.select("operator_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def to_document_pages(expenses: DataFrame, operators: DataFrame, page_size: int = 10_000) -> DataFrame:
    """History documents split into pages of at most ``page_size`` entries: one row per
    registered operator and page (operator_id, page, document), pages numbered from 1 in
    history order; an operator without expenses has one page with an empty list.

    Entries are numbered with the range-partitioned ``number_rows`` and grouped by (operator,
    page), so no document, and no task building one, holds more than ``page_size`` entries,
    however many rows one operator has.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    e = expenses.where(F.col("operator_id").isNotNull()).select("operator_id", *_HISTORY_COLUMNS)
    numbered = number_rows(e, history_order(), by=["operator_id"])
    entry = F.struct(
        F.col("position"),
        F.struct(
            F.col("year").alias("ano"),
            F.col("quarter").alias("trimestre"),
            F.col("amount").alias("valor_despesa"),
            F.col("description").alias("descricao"),
        ).alias("e"),
    )
    pages = (
        numbered.withColumn("page", ((F.col("position") - 1) / page_size).cast("int") + 1)
        .groupBy("operator_id", "page")
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select("operator_id", "page", F.transform("_entries", lambda x: x["e"]).alias("despesas"))
    )
    reps = representative_operators(operators).select("operator_id", "legal_name")
    with_pages = reps.join(pages, "operator_id", "left")
    empty = F.array().cast(pages.schema["despesas"].dataType)
    doc = F.struct(F.col("legal_name").alias("operadora"), F.coalesce("despesas", empty).alias("despesas"))
    return with_pages.select(
        "operator_id",
        F.coalesce("page", F.lit(1)).alias("page"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"),
    )
