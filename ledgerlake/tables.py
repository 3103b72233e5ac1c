"""Table names and schemas of the statement store, the registry export and the star schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATEMENT_ARCHIVES = "statement_archives"
STATEMENT_FILES = "statement_files"
LEDGER_LINES = "ledger_lines"
REGISTRY_ROWS = "registry_rows"
PLAN_OPERATORS = "plan_operators"
CLAIM_EXPENSES = "claim_expenses"

# Column names of the raw registry export, in file order.
REGISTRY_COLUMNS = [
    "registro_ans",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "cidade",
    "uf",
    "data_registro_ans",
]

AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(38, 2)

OPERATORS_SCHEMA = T.StructType(
    [
        T.StructField("operator_id", T.LongType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("legal_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("modality", T.StringType()),
    ]
)

EXPENSES_SCHEMA = T.StructType(
    [
        T.StructField("operator_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("description", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Figures of one operator in one quarter, from which those of any run of quarters follow:
# the sum of squared deviations from the quarter's own mean can be merged without the facts.
QUARTER_FIGURES_SCHEMA = T.StructType(
    [
        T.StructField("operator_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total", TOTAL_TYPE),
        T.StructField("deviations", T.DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``NAME.parquet`` per table."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
