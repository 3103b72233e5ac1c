"""``;``-separated text with decimal commas: the consolidated ledger and the report exports.

Numbers are formatted by Spark expressions (the CSV writer ignores locales), and the writer's
white-space trimming is off, so text is written as it is. Large outputs are written as a
directory of part files, one per partition; the report, bounded by operator names, is
written as one ordered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.amounts import decimal_comma_text, parse_decimal_comma

CSV_WRITE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A text may hold line breaks, so a part file is read as a whole: none gets more rows than this.
MAX_RECORDS_PER_FILE = 1_000_000

# Report export header, in column order.
REPORT_HEADER = ["Razao_Social", "UF", "Total_Despesas", "Media_Trimestral", "Desvio_Padrao"]

LEDGER_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("line_no", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("registration", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)


def write_decimal_comma(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Overwrite ``path`` with ``df`` as ``;``-separated text with a header: decimals with
    ``,`` as the decimal mark and no grouping, NULL as an empty field."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
            cols.append(decimal_comma_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    df.select(*cols).write.mode("overwrite").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE).option("encoding", encoding).csv(path)


def scan_decimal_comma(spark: SparkSession, path: str) -> DataFrame:
    """Read back a consolidated ledger written by ``write_decimal_comma``: text columns as
    written (empty cells NULL), the amount parsed with ``,`` as the decimal mark (text that is
    not a number gives NULL)."""
    raw = (
        spark.read.schema(LEDGER_TEXT_SCHEMA)
        .options(sep=";", header="true", quote='"', escape='"', encoding="UTF-8", mode="PERMISSIVE", multiLine="true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )

    def text(c: str) -> F.Column:
        return F.when(F.col(c) != "", F.col(c))

    return raw.select(
        F.col("file_id").try_cast("bigint").alias("file_id"),
        F.col("line_no").try_cast("int").alias("line_no"),
        text("source_file").alias("source_file"),
        text("registration").alias("registration"),
        text("description").alias("description"),
        parse_decimal_comma("amount").alias("amount"),
    )


def _quoted(c: F.Column) -> F.Column:
    """A text field quoted when it holds ``;``, ``"`` or a line break, inner quotes doubled."""
    needs = c.rlike('[;"\r\n]')
    return F.when(c.isNull(), F.lit("")).when(
        needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(c)


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the ranked report as one UTF-8 text file: a header, then one
    line per row in rank order; totals with two decimals, means and spreads in full
    precision, all with ``,`` as the decimal mark and no grouping; NULL as an empty field."""
    line = F.concat_ws(
        ";",
        _quoted(F.col("legal_name")),
        _quoted(F.col("state")),
        F.coalesce(decimal_comma_text("total"), F.lit("")),
        F.coalesce(decimal_comma_text("mean"), F.lit("")),
        F.coalesce(decimal_comma_text("stddev"), F.lit("")),
    )
    spark = report.sparkSession
    header = spark.createDataFrame([(0, ";".join(REPORT_HEADER))], "rank int, value string")
    body = report.select(F.col("rank").cast("int"), line.alias("value"))
    header.unionByName(body).coalesce(1).sortWithinPartitions("rank").select("value").write.mode("overwrite").text(path)


def report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of a report written by ``write_report``, parsed back: rank (line
    order), legal_name and state unquoted, and the three number texts as written (an empty
    field reads as NULL).

    The report is one file, read as one multi-line partition in file order, so the line
    order is the row order of that partition.
    """
    schema = "legal_name string, state string, total_text string, mean_text string, stddev_text string"
    rows = (
        spark.read.schema(schema)
        .options(sep=";", header="true", quote='"', escape='"', multiLine="true", encoding="UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return rows.select((F.monotonically_increasing_id() + 1).cast("int").alias("rank"), *rows.columns)
