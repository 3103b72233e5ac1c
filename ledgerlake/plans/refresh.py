"""The whole refresh: consolidate, report, load, each stage reading the previous stage's
written output, resumable after a stop.

A stage is complete when its manifest (a one-table Parquet of stage counts) exists; the
manifest is written only after the stage's outputs, so a stop in the middle of a stage reruns
just that stage, overwriting its partial output, while earlier stages' outputs stay as they
were. All outputs live under one work folder on shared storage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.amounts import parse_decimal_comma
from ledgerlake.functions.keys import coerce_id, whole_number_text
from ledgerlake.plans.consolidate import consolidate, first_with
from ledgerlake.plans.report import aggregate_report
from ledgerlake.plans.warehouse import (
    DEFAULT_QUARTER,
    DEFAULT_YEAR,
    FACT_DESCRIPTION,
    conform_operators,
    publish_tables,
)
from ledgerlake.sources.delimited import report_lines, write_decimal_comma, write_report

YEAR_COLUMN = "union_year"
QUARTER_COLUMN = "union_quarter"
STAGES = ("consolidated", "report", "warehouse")
COUNTS_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("rows", T.LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _manifest(work: str, stage: str) -> str:
    return os.path.join(work, "_stages", stage)


def _record(spark: SparkSession, work: str, stage: str, counts: DataFrame) -> None:
    counts.select("stage", F.col("rows").cast("bigint")).coalesce(1).write.mode("overwrite").parquet(_manifest(work, stage))


def consolidated_path(work: str) -> str:
    return os.path.join(work, "consolidated")


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    """The consolidated ledger text as written: all columns as text, empty cells NULL, the
    amount parsed with the decimal comma."""
    raw = (
        spark.read.options(sep=";", header="true", quote='"', escape='"', encoding="UTF-8", multiLine="true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    cols = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns if c != "amount"]
    return raw.select(*cols, parse_decimal_comma("amount").alias("amount"))


def run_consolidate_stage(spark: SparkSession, archives: DataFrame, files: DataFrame, lines: DataFrame, work: str) -> None:
    """Write the consolidated ledger (nothing when no file qualifies), with the raw text of
    the union's year and quarter columns when the union has them, and record its count."""
    c = consolidate(archives, files, lines)
    extra = []
    if first_with(c.union_columns, ("ANO",)) is not None:
        extra.append(F.col("year_text").alias(YEAR_COLUMN))
    if first_with(c.union_columns, ("TRIMESTRE", "TRI")) is not None:
        extra.append(F.col("quarter_text").alias(QUARTER_COLUMN))
    if c.file_count > 0:
        out = c.lines.select("file_id", "line_no", "source_file", "registration", "description", "amount", *extra)
        write_decimal_comma(out, consolidated_path(work))
        n = read_consolidated(spark, consolidated_path(work)).agg(F.count(F.lit(1)).alias("rows"))
    else:
        n = spark.createDataFrame([(0,)], "rows bigint")
    c.skipped.write.mode("overwrite").parquet(os.path.join(work, "skipped_files"))
    c.periods.write.mode("overwrite").parquet(os.path.join(work, "periods"))
    _record(spark, work, "consolidated", n.select(F.lit("consolidated").alias("stage"), "rows"))


def _consolidated_or_empty(spark: SparkSession, work: str) -> DataFrame | None:
    path = consolidated_path(work)
    try:
        return read_consolidated(spark, path)
    except AnalysisException:
        return None


def run_report_stage(spark: SparkSession, registry: DataFrame | None, work: str) -> None:
    """Read the consolidated ledger back, write the ranked report and record its count."""
    ledger = _consolidated_or_empty(spark, work)
    path = os.path.join(work, "report")
    if ledger is None:
        n = spark.createDataFrame([(0,)], "rows bigint")
    else:
        typed = ledger.select(
            F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), "registration", "amount"
        )
        report = aggregate_report(typed, registry)
        write_report(report, path)
        n = report_lines(spark, path).agg(F.count(F.lit(1)).alias("rows"))
    _record(spark, work, "report", n.select(F.lit("report").alias("stage"), "rows"))


def conform_expenses_from_file(ledger: DataFrame) -> DataFrame:
    """Expense fact rows from a consolidated ledger file read back as text."""
    year = whole_number_text(YEAR_COLUMN) if YEAR_COLUMN in ledger.columns else F.lit(DEFAULT_YEAR)
    quarter = F.col(QUARTER_COLUMN) if QUARTER_COLUMN in ledger.columns else F.lit(DEFAULT_QUARTER)
    return ledger.select(
        coerce_id("registration").alias("operator_id"),
        year.cast("int").alias("year"),
        quarter.cast("string").alias("quarter"),
        "amount",
        F.lit(FACT_DESCRIPTION).alias("description"),
        "source_file",
    )


def run_warehouse_stage(spark: SparkSession, registry: DataFrame | None, work: str) -> None:
    """Publish both star-schema tables from the written ledger and the registry, and record
    the loaded counts."""
    ledger = _consolidated_or_empty(spark, work)
    ops = conform_operators(registry) if registry is not None else None
    facts = conform_expenses_from_file(ledger) if ledger is not None else None
    written = publish_tables(spark, ops, facts, os.path.join(work, "warehouse")) if (ops is not None or facts is not None) else {}
    parts = []
    for table, stage in (("operators", "operators_loaded"), ("expenses", "expenses_loaded")):
        if table in written:
            parts.append(spark.read.parquet(written[table]).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows"))
        else:
            parts.append(spark.createDataFrame([(stage, 0)], COUNTS_SCHEMA))
    _record(spark, work, "warehouse", parts[0].unionByName(parts[1]))


def refresh_all(
    spark: SparkSession,
    archives: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    registry: DataFrame | None,
    work: str,
) -> DataFrame:
    """Run the stages in order under ``work``, skipping stages whose manifest exists, and
    return the stage counts: consolidated, report, operators_loaded, expenses_loaded."""
    runners = {
        "consolidated": lambda: run_consolidate_stage(spark, archives, files, lines, work),
        "report": lambda: run_report_stage(spark, registry, work),
        "warehouse": lambda: run_warehouse_stage(spark, registry, work),
    }
    for stage in STAGES:
        if not _exists(spark, _manifest(work, stage)):
            runners[stage]()
    return spark.read.schema(COUNTS_SCHEMA).parquet(*[_manifest(work, s) for s in STAGES])
