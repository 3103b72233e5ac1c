"""The operator registry over time, kept by merging dated exports, and expenses seen in its light.

The history has one row per operator and unbroken run of quarters with equal entries:
``valid_from`` and ``valid_to`` (exclusive; NULL: until further notice) are quarter indexes as
``period_index`` counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.periods import quarter_number
from ledgerlake.operators.analytics import UNKNOWN_STATE
from ledgerlake.operators.common import broadcast_if_small
from ledgerlake.plans.warehouse import current_version, record_versions, version_path

HISTORY = "operator_history"
ENTRY = ("legal_name", "tax_id", "state", "modality")
UNKNOWN_NAME = "OPERADORA DESCONHECIDA"


def registry_entries(export: DataFrame) -> DataFrame:
    """One entry per operator of an export: of several rows the smallest, NULLs first. Rows without an id are ignored."""
    return export.where("operator_id is not null").groupBy("operator_id").agg(F.min(F.struct(*ENTRY)).alias("entry"))


def merge_registry(history: DataFrame | None, export: DataFrame, valid_from: int) -> DataFrame:
    """``history`` with the entries of ``export`` from the quarter ``valid_from`` on.

    Earlier quarters stay as they are, and operators missing from the export keep their last entry. An
    export merged before for the same quarter is replaced, so merging it again changes nothing.
    """
    changes = registry_entries(export).select("operator_id", F.lit(valid_from).alias("valid_from"), "entry", F.lit(1).alias("order"))
    if history is not None:
        known = history.select("operator_id", "valid_from", F.struct(*ENTRY).alias("entry"), F.lit(0).alias("order"))
        changes = changes.unionByName(known)
    changes = changes.groupBy("operator_id", "valid_from").agg(F.max_by("entry", "order").alias("entry"))
    of_operator = Window.partitionBy("operator_id").orderBy("valid_from")
    begins = ~F.col("entry").eqNullSafe(F.lag("entry").over(of_operator))
    runs = changes.withColumn("begins", begins).where("begins")
    return runs.select("operator_id", "valid_from", F.lead("valid_from").over(of_operator).alias("valid_to"), "entry.*")


def merge_into_history(spark: SparkSession, warehouse: str, export: DataFrame, valid_from: int) -> DataFrame:
    """Merge an export into the history kept under ``warehouse`` and return its new version."""
    version, path = current_version(spark, warehouse, HISTORY)
    merged = merge_registry(spark.read.parquet(path) if path else None, export, valid_from)
    target = version_path(warehouse, HISTORY, version + 1)
    merged.write.parquet(target)
    record_versions(spark, warehouse, HISTORY, [(version + 1, target, None, None)])
    return spark.read.parquet(target)


def expenses_as_registered(expenses: DataFrame, history: DataFrame) -> DataFrame:
    """Every expense with the operator name and state that were registered in its quarter.

    A label that names no quarter counts as the first of its year. The runs of an operator do not overlap, so
    each expense meets one at most and stays one row.
    """
    quarter = F.col("year") * 4 + F.coalesce(quarter_number("quarter"), F.lit(1)) - 1
    runs = history.select(F.col("operator_id").alias("_id"), "valid_from", "valid_to", F.col("legal_name").alias("_name"), F.col("state").alias("_state"))
    own = (F.col("operator_id") == F.col("_id")) & (F.col("_quarter") >= F.col("valid_from"))
    own = own & (F.col("valid_to").isNull() | (F.col("_quarter") < F.col("valid_to")))
    joined = expenses.select("operator_id", "year", "quarter", "amount", quarter.alias("_quarter")).join(broadcast_if_small(runs), own, "left")
    return joined.select(
        "operator_id", "year", "quarter", "amount",
        F.coalesce("_name", F.lit(UNKNOWN_NAME)).alias("legal_name"),
        F.coalesce("_state", F.lit(UNKNOWN_STATE)).alias("state"),
    )
