"""From stored statements and a registry file to a loaded warehouse and the answers it gives."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.analytics import dashboard_summary, flag_above_market, state_distribution
from ledgerlake.operators.common import total
from ledgerlake.plans.consolidate import consolidate
from ledgerlake.plans.warehouse import load_warehouse
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.sources.registry import resolve_registry


def operator_profile(expenses: DataFrame, operators: DataFrame, year: int = 2023, a: str = "1T", b: str = "3T") -> DataFrame:
    """Per registered operator and name: its rows and total, the totals of two quarters of a year
    with the growth between them, and its rows above the market mean of their quarter.

    Facts are summed per operator before the operators' names join them.
    """
    facts = ["operator_id", "year", "quarter", "amount"]
    unlabelled = expenses.where(F.col("quarter").isNull()).select(*facts, F.lit(0).alias("flag"))
    rows = flag_above_market(expenses).select(*facts, "flag").unionByName(unlabelled)

    def of_quarter(label: str) -> F.Column:
        amount = F.when(F.col("quarter") == label, F.col("amount")).otherwise(F.lit(0))
        return total(F.when(F.col("year") == year, amount))

    sums = rows.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("rows"),
        total().alias("total"),
        of_quarter(a).alias("t1"),
        of_quarter(b).alias("t3"),
        F.sum("flag").alias("above"),
    )
    named = sums.join(operators.select("operator_id", "legal_name"), "operator_id").groupBy("operator_id", "legal_name")
    profile = named.agg(F.sum("rows").alias("rows"), *[total(c).alias(c) for c in ("total", "t1", "t3")], F.sum("above").alias("above"))
    growth = (F.col("t3") - F.col("t1")).cast("double") / F.col("t1").cast("double") * F.lit(100.0)
    growth = F.when(F.col("t1") > 0, growth).alias("growth")
    return profile.select("operator_id", "legal_name", "rows", "total", "t1", "t3", growth, "above")


def analyze_from_storage(
    spark: SparkSession,
    archives: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    registry_paths: Sequence[str],
    out_dir: str,
) -> DataFrame:
    """Load a warehouse under ``out_dir`` from stored statements and the first readable registry
    of ``registry_paths``, and answer from the loaded tables.

    Returns ``operator_profile``. Which registry was read, the state distribution and the
    dashboard summary are written next to the warehouse.
    """
    registry, source = resolve_registry(spark, registry_paths)
    if registry is None:
        raise FileNotFoundError(f"no readable registry among {list(registry_paths)}")
    periods = derive_period_from_file(archives, files)
    loaded = load_warehouse(spark, consolidate(archives, files, lines), registry, os.path.join(out_dir, "warehouse"), periods)
    answers = {
        "registry_source": spark.createDataFrame([(source,)], "path string"),
        "state_distribution": state_distribution(loaded["expenses"], loaded["operators"]),
        "dashboard_summary": dashboard_summary(loaded["expenses"], loaded["operators"]),
    }
    for name, answer in answers.items():
        answer.write.parquet(os.path.join(out_dir, name))
    return operator_profile(loaded["expenses"], loaded["operators"])
