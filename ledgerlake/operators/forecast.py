"""Next-quarter claim expense forecast per operator from its quarterly history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import period_index
from ledgerlake.operators.analytics import QUARTER_LABELS
from ledgerlake.tables import TOTAL_TYPE


def quarterly_totals(expenses: DataFrame) -> DataFrame:
    """Per operator and calendar quarter (exact labels ``1T`` .. ``4T``), the total of its
    non-NULL amounts, with a consecutive period index."""
    e = expenses.where(
        F.col("operator_id").isNotNull() & F.col("quarter").isin(*QUARTER_LABELS) & F.col("amount").isNotNull()
    )
    g = e.groupBy("operator_id", "year", "quarter").agg(F.sum("amount").cast(TOTAL_TYPE).alias("total"))
    return g.withColumn("idx", period_index("year", "quarter"))


def forecast_operator_expense(expenses: DataFrame, window: int | None = None) -> DataFrame:
    """Forecast each operator's claim expense for the quarter after its latest one.

    A least-squares linear trend through all of the operator's quarterly totals (or its last
    ``window``, where that is given), evaluated one quarter ahead; quarters without
    rows are simply absent from the fit. With a single quarter the forecast is that total.
    Everything is built-in aggregation: per-quarter totals, then one aggregation per
    operator with ``regr_slope`` and ``regr_intercept`` on the quarter offset from the
    latest quarter.
    """
    q = quarterly_totals(expenses)
    last = q.groupBy("operator_id").agg(F.max("idx").alias("_last"))
    q = q.join(last, "operator_id").withColumn("_x", (F.col("idx") - F.col("_last")).cast("double"))
    if window is not None:
        q = q.where(F.col("_x") > -window)
    y = F.col("total").cast("double")
    fit = q.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.max("_last").alias("_last"),
        F.max_by("total", "idx").alias("last_total"),
        F.regr_slope(y, F.col("_x")).alias("trend"),
        F.regr_intercept(y, F.col("_x")).alias("_b"),
    )
    nxt = F.col("_last") + 1
    linear = F.col("quarters") >= 2
    forecast = F.when(linear, F.col("_b") + F.col("trend")).otherwise(F.col("last_total").cast("double"))
    return fit.select(
        "operator_id",
        F.floor(nxt / 4).cast("int").alias("year"),
        F.concat((nxt % 4 + 1).cast("string"), F.lit("T")).alias("quarter"),
        "quarters",
        "last_total",
        F.when(linear, F.col("trend")).alias("trend"),
        forecast.alias("forecast"),
        F.when(linear, F.lit("linear_trend")).otherwise(F.lit("last_value")).alias("method"),
    )
