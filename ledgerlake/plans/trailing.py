"""Figures over the last four quarters, from stored figures of single quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import period_index, period_label, quarter_number
from ledgerlake.plans.warehouse import current_rows, replace_quarters
from ledgerlake.tables import TOTAL_TYPE

FIGURES = "quarter_figures"


def quarter_figures(expenses: DataFrame) -> DataFrame:
    """Rows, total and squared deviations from the mean per operator and quarter. Expenses without an operator,
    an amount or an exact quarter label don't count."""
    counted = expenses.where(F.col("operator_id").isNotNull() & F.col("amount").isNotNull() & F.col("year").isNotNull() & quarter_number("quarter").isNotNull())
    return counted.groupBy("operator_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total"),
        (F.var_pop(F.col("amount").cast("double")) * F.count(F.lit(1))).alias("deviations"),
    )


def store_quarter_figures(spark: SparkSession, warehouse: str, expenses: DataFrame, quarters: list[tuple[int, str]] | None = None) -> DataFrame:
    """Compute the figures of ``quarters`` (None: all) from the facts, keep them beside the facts under ``warehouse``,
    and return those of all quarters. After a reload only the reloaded quarters need computing."""
    if quarters is not None:
        chosen = spark.createDataFrame(quarters, "year int, quarter string")
        expenses = expenses.join(F.broadcast(chosen), ["year", "quarter"], "semi")
    replace_quarters(spark, warehouse, FIGURES, quarter_figures(expenses), quarters)
    return current_rows(spark, warehouse, FIGURES)


def trailing_year_stats(figures: DataFrame) -> DataFrame:
    """Rows, total, mean and sample deviation of each operator's amounts in every quarter and the three before it,
    up to the last quarter with figures.

    Each stored row adds to four quarters at most, so the work follows operators and quarters, not facts.
    Deviations are merged around the common mean, which stays exact where sums of squares would not.
    """
    indexed = figures.withColumn("index", period_index("year", "quarter"))
    last = indexed.agg(F.max("index")).first()[0]
    reached = F.explode(F.sequence("index", F.least(F.col("index") + 3, F.lit(last)))).alias("index")
    own = F.struct("rows", F.col("total").cast("double").alias("total"), "deviations")
    spread = indexed.select("operator_id", "rows", "total", own.alias("own"), reached)
    merged = spread.groupBy("operator_id", "index").agg(
        F.sum("rows").alias("rows"), F.sum("total").cast(TOTAL_TYPE).alias("total"), F.collect_list("own").alias("quarters")
    )
    merged = merged.withColumn("mean", F.col("total").cast("double") / F.col("rows"))
    deviations = F.aggregate(
        "quarters", F.lit(0.0), lambda so_far, q: so_far + q["deviations"] + q["rows"] * F.pow(q["total"] / q["rows"] - F.col("mean"), F.lit(2))
    )
    stddev = F.when(F.col("rows") > 1, F.sqrt(deviations / (F.col("rows") - 1)))
    return merged.select("operator_id", *period_label("index"), "rows", "total", "mean", stddev.alias("stddev"))


TRAILING_YEAR_STATS_SQL = """
WITH c AS (
  SELECT operator_id, year * 4 + CAST(substr(quarter, 1, 1) AS INTEGER) - 1 AS i, amount FROM claim_expenses
  WHERE operator_id IS NOT NULL AND amount IS NOT NULL AND quarter IN ('1T', '2T', '3T', '4T')),
quarters AS (SELECT DISTINCT operator_id, i + k AS i FROM c CROSS JOIN range(4) r(k) WHERE i + k <= (SELECT max(i) FROM c))
SELECT q.operator_id, CAST(q.i // 4 AS INTEGER) AS year, (q.i % 4 + 1) || 'T' AS quarter, COUNT(*) AS rows,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS stddev
FROM quarters q JOIN c ON c.operator_id = q.operator_id AND c.i BETWEEN q.i - 3 AND q.i
GROUP BY q.operator_id, q.i
"""
