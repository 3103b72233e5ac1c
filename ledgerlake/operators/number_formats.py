"""Amounts read by the number format that each statement column really uses.

``1.234`` is a thousand in one file and a little over one in another. Most texts of a column read
only one way, and these decide how the others are meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import parse_br_amounts
from ledgerlake.sources.statements import per_file_side
from ledgerlake.tables import TOTAL_TYPE

# A sign, digits in threes or in a row, and decimals: with decimal comma, then with decimal point.
COMMA_FORMAT = r"^[+-]?([0-9]+|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?$"
POINT_FORMAT = r"^[+-]?([0-9]+|[1-9][0-9]{0,2}(,[0-9]{3})+)(\.[0-9]+)?$"


def with_readings(amounts: DataFrame) -> DataFrame:
    """``amounts`` (with ``text``) and its value ``as_comma`` and ``as_point``, each rounded to cents,
    NULL where the text does not read that way."""
    text = F.trim("text")
    comma = F.when(text.rlike(COMMA_FORMAT), F.translate(F.translate(text, ".", ""), ",", ".").try_cast(TOTAL_TYPE))
    point = F.when(text.rlike(POINT_FORMAT), F.translate(text, ",", "").try_cast(TOTAL_TYPE))
    return amounts.withColumns({"as_comma": comma, "as_point": point})


def value_by(format_: Column) -> Column:
    """The value of a text with both readings in a column of this format; one reading counts in any column."""
    return F.when(format_ == "point", F.coalesce("as_point", "as_comma")).otherwise(F.coalesce("as_comma", "as_point"))


def amount_formats(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file and amount column: its format, the evidence for it, and its total.

    ``comma`` and ``point`` count texts that read only that way, ``unread`` those that read neither way;
    ``reference_total`` is the total if every point were a thousands mark. Both possible totals come from
    the same pass over the lines, so the format need not be known first.
    """
    read = with_readings(parse_br_amounts(files, lines))
    comma, point = F.col("as_comma").isNotNull(), F.col("as_point").isNotNull()
    counted = read.groupBy("file_id", "position").agg(
        F.count_if(comma & ~point).alias("comma"),
        F.count_if(point & ~comma).alias("point"),
        F.count_if(~comma & ~point & (F.trim("text") != "")).alias("unread"),
        F.sum(value_by(F.lit("comma"))).cast(TOTAL_TYPE).alias("by_comma"),
        F.sum(value_by(F.lit("point"))).cast(TOTAL_TYPE).alias("by_point"),
        F.sum("amount").cast(TOTAL_TYPE).alias("reference_total"),
    )
    is_point = F.col("point") > F.col("comma")
    return counted.select(
        "file_id",
        "position",
        F.when(is_point, "point").otherwise("comma").alias("format"),
        "comma",
        "point",
        "unread",
        F.when(is_point, F.col("by_point")).otherwise(F.col("by_comma")).alias("total"),
        "reference_total",
    )


def amounts_by_format(files: DataFrame, lines: DataFrame, formats: DataFrame) -> DataFrame:
    """Every amount of every line, read by the ``format`` of its column in ``formats``."""
    read = with_readings(parse_br_amounts(files, lines)).join(per_file_side(formats.select("file_id", "position", "format")), ["file_id", "position"])
    return read.select("file_id", "line_no", "position", "text", value_by(F.col("format")).alias("amount"))


AMOUNTS_BY_EVIDENCE_SQL = f"""
WITH named AS (
  SELECT file_id, len(header) AS n, unnest(header) AS name, generate_subscripts(header, 1) AS position
  FROM statement_files WHERE header IS NOT NULL AND lower(member_path) LIKE '%.csv'),
texts AS (
  SELECT c.file_id, c.position, trim(l.fields[c.position]) AS t
  FROM named c JOIN ledger_lines l ON l.file_id = c.file_id AND len(l.fields) <= c.n
  WHERE upper(c.name) LIKE '%SALDO%' OR upper(c.name) LIKE '%VALOR%'),
readings AS (
  SELECT *, CASE WHEN regexp_matches(t, '{COMMA_FORMAT}') THEN CAST(replace(replace(t, '.', ''), ',', '.') AS DECIMAL(38,2)) END AS c,
         CASE WHEN regexp_matches(t, '{POINT_FORMAT}') THEN CAST(replace(t, ',', '') AS DECIMAL(38,2)) END AS p,
         CASE WHEN regexp_matches(trim(replace(replace(t, '.', ''), ',', '.')), '^[+-]?[0-9]+(\\.[0-9]+)?$')
              THEN CAST(replace(replace(t, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS r
  FROM texts),
sums AS (
  SELECT file_id, position, COUNT(*) FILTER (WHERE c IS NOT NULL AND p IS NULL) AS comma,
         COUNT(*) FILTER (WHERE p IS NOT NULL AND c IS NULL) AS point,
         COUNT(*) FILTER (WHERE p IS NULL AND c IS NULL AND t <> '') AS unread,
         SUM(coalesce(c, p)) AS by_comma, SUM(coalesce(p, c)) AS by_point, SUM(r) AS r
  FROM readings GROUP BY file_id, position)
SELECT file_id, CAST(position AS INTEGER) AS position, CASE WHEN point > comma THEN 'point' ELSE 'comma' END AS format, comma, point, unread,
       CAST(CASE WHEN point > comma THEN by_point ELSE by_comma END AS DECIMAL(38,2)) AS total, CAST(r AS DECIMAL(38,2)) AS reference_total
FROM sums
"""
