"""Operator registry exports as delimited Latin-1 text: reading (``;`` or ``,``), choosing the
first readable copy among storage locations, and writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.tables import REGISTRY_COLUMNS

REGISTRY_ENCODING = "ISO-8859-1"
_OVERFLOW = "_surplus_field"
_LINE = "_line"


def _reader(spark: SparkSession, sep: str, multiline: bool):
    return (
        spark.read.option("sep", sep)
        .option("header", "true")
        .option("encoding", REGISTRY_ENCODING)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true" if multiline else "false")
    )


def registry_separator(spark: SparkSession, path: str) -> str:
    """``;`` unless the header read with it gives fewer than 2 columns, then ``,``. Only the
    header line is read."""
    cols = _reader(spark, ";", False).csv(path).columns
    return ";" if len(cols) >= 2 else ","


def scan_registry(spark: SparkSession, path: str, strict: bool = False, multiline: bool = False) -> DataFrame:
    """Read a registry export: every column as text, empty cells NULL, lines with too many
    fields skipped (or, when ``strict``, failing the read); short lines are padded.

    The scan uses one surplus column after the header's columns, so an overlong line is
    recognised however the query prunes columns.
    """
    sep = registry_separator(spark, path)
    names = _reader(spark, sep, False).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, _OVERFLOW, _LINE]])
    raw = _reader(spark, sep, multiline).schema(schema).options(mode="PERMISSIVE", columnNameOfCorruptRecord=_LINE)
    # a scan of some columns only could not tell how many fields a line has
    raw = raw.option("columnPruning", "false").csv(path)
    # an empty surplus field reads as NULL, but only a line that fills the surplus column has no
    # deviating text; further empty fields show as separators outside quotes
    bare = F.regexp_replace(_LINE, '"[^"]*"', "")
    separators = ~bare.contains('"') & (F.size(F.split(bare, sep)) > len(names))
    over = F.col(_OVERFLOW).isNotNull() | F.col(_LINE).isNull() | separators
    if strict:
        keep = F.when(over, F.raise_error(F.lit(f"registry line with too many fields in {path}"))).otherwise(F.lit(True))
        raw = raw.where(keep.cast("boolean"))
    else:
        raw = raw.where(~over)
    return raw.select(*[F.when(F.col(f"`{n}`") != "", F.col(f"`{n}`")).alias(n) for n in names])


def resolve_registry(spark: SparkSession, paths: Sequence[str], strict: bool = False) -> tuple[DataFrame | None, str | None]:
    """The registry read from the first of ``paths`` that exists and can be read, and that
    path; ``(None, None)`` when none can, so the report labels its lines ``SEM CADASTRO``."""
    for p in paths:
        try:
            df = scan_registry(spark, p, strict=strict)
            df.schema
            return df, p
        except AnalysisException:
            continue
    return None, None


def write_registry(registry: DataFrame, path: str, columns: Sequence[str] = tuple(REGISTRY_COLUMNS)) -> None:
    """Overwrite ``path`` with the registry as ``;``-separated Latin-1 text with a header:
    NULL as an empty field, fields holding ``;`` or ``"`` quoted with inner quotes doubled,
    characters outside Latin-1 written as ``?``."""
    (
        registry.select(*[F.col(c).cast("string") for c in columns])
        .write.mode("overwrite")
        .option("sep", ";")
        .option("header", "true")
        .option("encoding", REGISTRY_ENCODING)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def registry_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of a written registry, decoded from Latin-1, without line breaks."""
    raw = (
        spark.read.option("sep", "\u0001")
        .option("quote", "\u0000")
        .option("header", "true")
        .option("encoding", REGISTRY_ENCODING)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema("line string")
        .csv(path)
    )
    return raw.select(F.coalesce("line", F.lit("")).alias("line"))
