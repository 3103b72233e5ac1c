"""Expense totals for dashboards that filter by any combination of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.analytics import UNKNOWN_STATE
from ledgerlake.operators.common import total
from ledgerlake.operators.lookup import representative_operators

DIMENSIONS = ["state", "modality", "year", "quarter"]
UNKNOWN_MODALITY = "Desconhecida"


def expense_cube(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Rows, operators, total and mean for every subset of state, modality, year and quarter.

    ``by`` names the subset, as a NULL quarter is a group of its own. Facts are summed up per
    operator and quarter before the registry is joined and the sixteen subsets are formed, so
    neither step grows with the facts.
    """
    sums = expenses.groupBy("operator_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("amount").alias("_amounts"), total().alias("_total")
    )
    known = representative_operators(operators).select("operator_id", "state", "modality")
    sums = sums.join(known, "operator_id", "left").fillna({"state": UNKNOWN_STATE, "modality": UNKNOWN_MODALITY})
    by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    groups = sums.cube(*DIMENSIONS).agg(
        by.alias("by"),
        F.sum("_rows").alias("rows"),
        F.count_distinct("operator_id").alias("operators"),
        total("_total").alias("total"),
        F.try_divide(F.sum("_total").cast("double"), F.sum("_amounts")).alias("mean"),
    )
    return groups.select("by", *DIMENSIONS, "rows", "operators", "total", "mean")


EXPENSE_CUBE_SQL = """
WITH o AS (
  SELECT operator_id, state, modality FROM plan_operators WHERE operator_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY legal_name NULLS FIRST, tax_id NULLS FIRST, state NULLS FIRST, modality NULLS FIRST) = 1),
e AS (
  SELECT coalesce(o.state, 'ND') AS state, coalesce(o.modality, 'Desconhecida') AS modality, e.year, e.quarter, e.operator_id, e.amount
  FROM claim_expenses e LEFT JOIN o ON o.operator_id = e.operator_id)
SELECT concat_ws(',', CASE WHEN GROUPING(state) = 0 THEN 'state' END, CASE WHEN GROUPING(modality) = 0 THEN 'modality' END,
                 CASE WHEN GROUPING(year) = 0 THEN 'year' END, CASE WHEN GROUPING(quarter) = 0 THEN 'quarter' END) AS "by",
       state, modality, year, quarter, COUNT(*) AS rows, COUNT(DISTINCT operator_id) AS operators,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean
FROM e GROUP BY CUBE (state, modality, year, quarter)
"""
