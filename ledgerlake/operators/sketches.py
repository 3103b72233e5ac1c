"""Approximate aggregates for very large fact tables: distinct operators per period, amount
quantiles per state, and the operators holding the most rows.

All are mergeable partial aggregates: each task builds a small summary of its rows and only
summaries are shuffled, so the cost per group does not depend on how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.analytics import join_operators

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_operators_by_period(expenses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct operators with expenses per (year, quarter text).

    An HLL sketch with 2^lg_k buckets per group (relative error about 1.04 / 2^(lg_k/2),
    0.8% at the default): it keeps exact coupon lists while a group is small, so small groups
    come out exact, and it ignores row order and repeats.
    """
    e = expenses.where(F.col("operator_id").isNotNull())
    return e.groupBy("year", "quarter").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("operator_id", lg_k)).cast("double").alias("operators_est")
    )


def approx_amount_quantiles_by_state(expenses: DataFrame, operators: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile expense row per state of registered
    operators, with the exact count of amounts.

    ``percentile_approx`` returns amounts of the group whose rank is within n / accuracy of
    the target rank.
    """
    j = join_operators(expenses, operators).where(F.col("amount").isNotNull())
    g = j.groupBy("state").agg(
        F.count("amount").alias("n"),
        F.percentile_approx("amount", list(QUANTILES), accuracy).alias("_p"),
    )
    return g.select(
        "state",
        "n",
        *[F.col("_p")[i].cast("decimal(18,2)").alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)],
    )


def approx_top_operators(expenses: DataFrame, share: float = 0.01) -> DataFrame:
    """Operators holding at least ``share`` of the fact rows (non-NULL ids), with their row
    counts.

    One pass over the facts: per-task partial counts per operator are merged by one
    shuffle whose size is bounded by the number of distinct operators, not by rows, and
    the total comes from the merged counts. The counts are exact, so every operator above
    the share is reported with its true count and none below it is.
    """
    counts = (
        expenses.where(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total_rows = counts.agg(F.sum("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total_rows.scalar()).select(
        "operator_id", F.col("_n").cast("double").alias("rows_est")
    )
