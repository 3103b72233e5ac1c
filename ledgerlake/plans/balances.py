"""Account balances from one quarter to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_br_amount
from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.periods import period_index
from ledgerlake.functions.text import first_position
from ledgerlake.plans.consolidate import chosen_ledgers
from ledgerlake.plans.consolidate_sql import (
    DERIVE_PERIOD_FROM_FILE_SQL,
    LEDGER_FILES_SQL,
    SELECT_PERIOD_ARCHIVES_SQL,
    sql_coerce_id,
    sql_first_position,
    sql_parse_amount,
)
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.sources.statements import field_at, file_lines

BALANCE_COLUMNS = {"_opening": "SALDO_INICIAL", "_closing": "SALDO_FINAL", "_account": "CD_CONTA"}


def balance_rollforward(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per operator, account and quarter, the opening and closing balance, the movement between
    them, and the gap between the opening and the closing of the quarter before.

    Reads every line of the ledgers that a consolidation takes, claims or not, if they have an
    opening and a closing balance, an account code and a registration.
    """
    ledgers, _ = chosen_ledgers(archives, files)
    periods = derive_period_from_file(archives, files).where(F.col("year").isNotNull())
    ledgers = ledgers.join(periods.select("file_id", "year", "quarter"), "file_id")
    for name, keyword in BALANCE_COLUMNS.items():
        ledgers = ledgers.withColumn(name, first_position("names", [keyword]))
    roles = ["reg_pos", *BALANCE_COLUMNS]
    rows = file_lines(ledgers.dropna(subset=roles), lines, [*roles, "year", "quarter"]).select(
        coerce_id(field_at("reg_pos")).alias("operator_id"),
        field_at("_account").alias("account"),
        "year",
        "quarter",
        parse_br_amount(field_at("_opening")).alias("opening"),
        parse_br_amount(field_at("_closing")).alias("closing"),
    )
    sums = rows.dropna(subset=["operator_id", "account"]).groupBy("operator_id", "account", "year", "quarter")
    balances = sums.agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("opening", "closing")]
    )
    period = period_index("year", "quarter")
    in_order = Window.partitionBy("operator_id", "account").orderBy(period)
    previous = F.when(F.lag(period).over(in_order) == period - 1, F.lag("closing").over(in_order))
    return balances.withColumns(
        {"movement": (F.col("closing") - F.col("opening")).cast("decimal(38,2)"), "prev_closing": previous}
    ).withColumn("gap", (F.col("opening") - F.col("prev_closing")).cast("decimal(38,2)"))


BALANCE_ROLLFORWARD_SQL = f"""
WITH chosen AS (SELECT archive_id FROM ({SELECT_PERIOD_ARCHIVES_SQL}) WHERE status = 'chosen'),
p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
lf AS (
  SELECT lf.*, p.year, p.quarter, {sql_first_position('lf.names', ('REG', 'CD_OPS'))} AS reg_pos,
         {sql_first_position('lf.names', ('SALDO_INICIAL',))} AS opening_pos,
         {sql_first_position('lf.names', ('SALDO_FINAL',))} AS closing_pos,
         {sql_first_position('lf.names', ('CD_CONTA',))} AS account_pos
  FROM ({LEDGER_FILES_SQL}) lf JOIN p ON p.file_id = lf.file_id
  WHERE p.year IS NOT NULL AND (lf.archive_id IS NULL OR lf.archive_id IN (SELECT archive_id FROM chosen))),
r AS (
  SELECT {sql_coerce_id('l.fields[lf.reg_pos]')} AS operator_id, l.fields[lf.account_pos] AS account, lf.year, lf.quarter,
         {sql_parse_amount('l.fields[lf.opening_pos]')} AS opening, {sql_parse_amount('l.fields[lf.closing_pos]')} AS closing
  FROM ledger_lines l JOIN lf ON lf.file_id = l.file_id
  WHERE len(l.fields) <= len(lf.names) AND lf.reg_pos IS NOT NULL AND lf.opening_pos IS NOT NULL
    AND lf.closing_pos IS NOT NULL AND lf.account_pos IS NOT NULL),
b AS (
  SELECT operator_id, account, year, quarter, COUNT(*) AS lines,
         CAST(SUM(opening) AS DECIMAL(38,2)) AS opening, CAST(SUM(closing) AS DECIMAL(38,2)) AS closing
  FROM r WHERE operator_id IS NOT NULL AND account IS NOT NULL GROUP BY ALL)
SELECT b.*, CAST(b.closing - b.opening AS DECIMAL(38,2)) AS movement, q.closing AS prev_closing,
       CAST(b.opening - q.closing AS DECIMAL(38,2)) AS gap
FROM b LEFT JOIN b q ON q.operator_id = b.operator_id AND q.account = b.account
 AND q.year * 4 + CAST(q.quarter[1] AS INTEGER) + 1 = b.year * 4 + CAST(b.quarter[1] AS INTEGER)
"""


def account_tree(balances: DataFrame) -> DataFrame:
    """Opening and closing balances at every level of the chart of accounts, per quarter, from ``balance_rollforward``.

    An account whose code begins a longer one of the same operator and quarter is a subtotal and
    left out. In the order of codes the next one shows that, and the one before shows under which
    beginnings the operator was counted already, so operators are counted without a distinct count.
    """
    in_order = Window.partitionBy("operator_id", "year", "quarter").orderBy("account")
    accounts = balances.select("operator_id", "year", "quarter", "account", "opening", "closing", F.lead("account").over(in_order).alias("_next"))
    whole = accounts.where(~F.coalesce(F.startswith("_next", "account"), F.lit(False)) & (F.col("account") != ""))
    whole = whole.withColumn("_before", F.lag("account").over(in_order))
    levels = whole.withColumn("level", F.explode(F.sequence(F.lit(1), F.length("account"))))
    levels = levels.withColumn("code", F.substring("account", F.lit(1), F.col("level")))
    first = ~F.coalesce(F.startswith("_before", "code"), F.lit(False))
    per_account = levels.groupBy("year", "quarter", "code", "level", "account").agg(
        F.sum(first.cast("int")).alias("operators"), F.sum("opening").alias("opening"), F.sum("closing").alias("closing")
    )
    return per_account.groupBy("year", "quarter", "code", "level").agg(
        F.sum("operators").alias("operators"),
        F.count(F.lit(1)).alias("accounts"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("opening", "closing")],
    )


ACCOUNT_TREE_SQL = f"""
WITH b AS ({BALANCE_ROLLFORWARD_SQL}),
w AS (
  SELECT * FROM b WHERE NOT EXISTS (
    SELECT 1 FROM b l WHERE l.operator_id = b.operator_id AND l.year = b.year AND l.quarter = b.quarter
      AND l.account <> b.account AND starts_with(l.account, b.account))),
c AS (SELECT *, CAST(unnest(range(1, length(account) + 1)) AS INTEGER) AS level FROM w)
SELECT year, quarter, substring(account, 1, level) AS code, level, COUNT(DISTINCT operator_id) AS operators, COUNT(DISTINCT account) AS accounts,
       CAST(SUM(opening) AS DECIMAL(38,2)) AS opening, CAST(SUM(closing) AS DECIMAL(38,2)) AS closing
FROM c GROUP BY ALL
"""
