"""Row numbering and top-k that stay balanced when one group holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position of each row within its ``by`` group, in ``order``.

    A plain ``row_number`` window sends a whole group to one task, so a group holding a third
    of the rows would become one straggler. Instead the rows are range-partitioned on
    ``by + order``, which splits a large group over several contiguous partitions. Each
    partition numbers its part of a group locally, and a small table of per-partition counts
    turns local numbers into global positions. The range-partitioned rows are checkpointed
    into the shared checkpoint folder, so both passes see the same partition assignment and a
    lost executor cannot change it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_cols = [F.col(c) for c in by]
    ranged = (
        df.repartitionByRange(n, *by_cols, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *by).orderBy(*order))
    )
    counts = ranged.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *by, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    keys = ["_part", *by]
    return (
        local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in keys])
        .select(
            *[local[c] for c in df.columns],
            (offsets["_offset"] + local["_local"]).cast("bigint").alias(name),
        )
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of ``k`` rows per
    partition, so no full sort or single-partition window over the input happens; only the
    final ``k`` rows are numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_bounded(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank all rows of a table whose size is bounded by the operator universe (report groups,
    registry rows). One ordered window suffices there; use ``number_rows`` for fact-sized data."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
