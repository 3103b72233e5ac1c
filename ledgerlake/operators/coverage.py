"""Quarters for which registered operators filed nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import period_index, period_label


def missing_quarters(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Every unbroken run of quarters without expense rows, per registered operator.

    The span runs from the first to the last quarter that anyone filed; rows whose quarter is not
    exactly ``1T`` to ``4T`` do not count. Facts are reduced to one row per operator and quarter
    before anything else, so runs are found among few rows, however many an operator filed.
    """
    filed = expenses.select("operator_id", period_index("year", "quarter").alias("_p")).where("_p is not null").distinct()
    # the quarters just outside the span bound its first and last run
    edges = filed.agg(F.array(F.min("_p") - 1, F.max("_p") + 1).alias("_e"))
    ids = operators.select("operator_id").where(F.col("operator_id").isNotNull()).distinct()
    known = ids.select("operator_id", F.explode(edges.scalar()).alias("_p")).where(F.col("_p").isNotNull())
    known = known.unionByName(filed.join(ids, "operator_id", "left_semi"))
    following = F.lead("_p").over(Window.partitionBy("operator_id").orderBy("_p"))
    runs = known.select("operator_id", (F.col("_p") + 1).alias("_from"), (following - 1).alias("_to"))
    return runs.where(F.col("_from") <= F.col("_to")).select(
        "operator_id",
        *period_label("_from", "from_year", "from_quarter"),
        *period_label("_to", "to_year", "to_quarter"),
        (F.col("_to") - F.col("_from") + 1).cast("int").alias("quarters"),
    )


MISSING_QUARTERS_SQL = """
WITH f AS (
  SELECT DISTINCT operator_id, year * 4 + CAST(quarter[1] AS INTEGER) - 1 AS p
  FROM claim_expenses WHERE quarter IN ('1T', '2T', '3T', '4T') AND year IS NOT NULL),
s AS (SELECT unnest(range(min(p), max(p) + 1)) AS p FROM f),
o AS (SELECT DISTINCT operator_id FROM plan_operators WHERE operator_id IS NOT NULL),
m AS (
  SELECT o.operator_id, s.p, s.p - row_number() OVER (PARTITION BY o.operator_id ORDER BY s.p) AS run
  FROM o CROSS JOIN s LEFT JOIN f ON f.operator_id = o.operator_id AND f.p = s.p WHERE f.p IS NULL)
SELECT operator_id, CAST(min(p) // 4 AS INTEGER) AS from_year, (min(p) % 4 + 1) || 'T' AS from_quarter,
       CAST(max(p) // 4 AS INTEGER) AS to_year, (max(p) % 4 + 1) || 'T' AS to_quarter, CAST(COUNT(*) AS INTEGER) AS quarters
FROM m GROUP BY operator_id, run
"""
