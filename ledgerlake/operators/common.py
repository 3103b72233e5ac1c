"""Small aggregate and ordering helpers shared by the analytic operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.tables import TOTAL_TYPE


def total(c: str | Column = "amount") -> Column:
    """Sum of non-NULL amounts as ``decimal(38,2)``; NULL when there is none."""
    return F.sum(c).cast(TOTAL_TYPE)


def row_mean(c: str | Column = "amount") -> Column:
    """Plain row mean ``sum / count`` of non-NULL amounts, in double; NULL when there is none.

    The exact decimal sum is converted once, which keeps the value independent of how the
    rows were partitioned.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def history_order() -> list[Column]:
    """Newest period first: year and quarter text descending with NULLs last, then amount and
    description ascending with NULLs first."""
    return [
        F.col("year").desc_nulls_last(),
        F.col("quarter").desc_nulls_last(),
        F.col("amount").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
    ]


# Largest aggregate of facts (one row per label or per operator) broadcast back to the facts.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """An aggregate joined back to the rows it came from, broadcast when it has at most
    ``max_rows`` rows and left to a shuffle join (with adaptive skew splitting) otherwise.

    Spark sizes an aggregate like its input before it runs, so without this a few per-label
    rows could be planned as a sort-merge join that sends every row of one label to one
    task. The aggregate is persisted, counted once and reused by the join; a lost executor
    recomputes its blocks from the lineage.
    """
    kept = small.persist()
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept
