"""Claims against premium income."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_br_amount
from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.text import is_claim
from ledgerlake.operators.common import total
from ledgerlake.operators.ledger import files_with_period
from ledgerlake.plans.consolidate_sql import DERIVE_PERIOD_FROM_FILE_SQL, LEDGER_FILES_SQL, sql_coerce_id, sql_first_position, sql_is_claim, sql_parse_amount
from ledgerlake.sources.statements import field_at, file_lines

#: Part of a description, in capitals, that marks a line as premium income unless it is a claim.
PREMIUM_KEYWORD = "CONTRAPRESTA"


def loss_ratio(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per operator and quarter, the claims and premiums of the last landed statement that has either, and their ratio.

    Claims and premiums are summed in one pass over the lines, per file first, so that choosing
    the last file compares totals, not lines.
    """
    ledgers = files_with_period(archives, files).where(F.col("desc_pos").isNotNull())
    rows = file_lines(ledgers, lines, ["desc_pos", "reg_pos", "amount_pos", "year", "quarter", "landed_at"]).select(
        coerce_id(field_at("reg_pos")).alias("operator_id"),
        "year",
        "quarter",
        "file_id",
        "landed_at",
        is_claim(field_at("desc_pos")).alias("_claim"),
        F.upper(field_at("desc_pos")).contains(PREMIUM_KEYWORD).alias("_premium"),
        parse_br_amount(field_at("amount_pos")).alias("amount"),
    )
    rows = rows.where(F.col("operator_id").isNotNull() & (F.col("_claim") | F.col("_premium")))
    per_file = rows.groupBy("operator_id", "year", "quarter", "file_id", "landed_at").agg(
        total(F.when(F.col("_claim"), F.col("amount"))).alias("claims"), total(F.when(~F.col("_claim"), F.col("amount"))).alias("premiums")
    )
    last = per_file.groupBy("operator_id", "year", "quarter").agg(F.max(F.struct("landed_at", "file_id", "claims", "premiums")).alias("last"))
    ratio = F.when(F.col("premiums") > 0, F.col("claims").cast("double") / F.col("premiums").cast("double"))
    return last.select("operator_id", "year", "quarter", "last.file_id", "last.claims", "last.premiums").withColumn("ratio", ratio)


LOSS_RATIO_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
lf AS (
  SELECT *, {sql_first_position('names', ('DESC',))} AS desc_pos, {sql_first_position('names', ('REG', 'CD_OPS'))} AS reg_pos,
         {sql_first_position('names', ('SALDO', 'VALOR'))} AS amount_pos
  FROM ({LEDGER_FILES_SQL})),
l AS (
  SELECT {sql_coerce_id('l.fields[lf.reg_pos]')} AS operator_id, p.year, p.quarter, lf.file_id, lf.landed_at,
         {sql_is_claim('l.fields[lf.desc_pos]')} AS claim, upper(l.fields[lf.desc_pos]) LIKE '%CONTRAPRESTA%' AS premium,
         {sql_parse_amount('l.fields[lf.amount_pos]')} AS amount
  FROM ledger_lines l JOIN lf ON lf.file_id = l.file_id JOIN p ON p.file_id = l.file_id
  WHERE lf.desc_pos IS NOT NULL AND p.year IS NOT NULL AND len(l.fields) <= len(lf.names)),
k AS (SELECT *, dense_rank() OVER (PARTITION BY operator_id, year, quarter ORDER BY landed_at DESC, file_id DESC) AS age
      FROM l WHERE operator_id IS NOT NULL AND (claim OR premium)),
s AS (SELECT operator_id, year, quarter, file_id, CAST(SUM(amount) FILTER (WHERE claim) AS DECIMAL(38,2)) AS claims,
             CAST(SUM(amount) FILTER (WHERE NOT claim) AS DECIMAL(38,2)) AS premiums
      FROM k WHERE age = 1 GROUP BY ALL)
SELECT *, CASE WHEN premiums > 0 THEN CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS ratio FROM s
"""
