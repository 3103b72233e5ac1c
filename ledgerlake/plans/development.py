"""How claim totals change as statements arrive: restated lines booked in the quarter they belong
to, and the development triangle of each quarter's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_br_amount
from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.periods import period_index, period_label
from ledgerlake.functions.text import is_claim
from ledgerlake.operators.common import broadcast_if_small
from ledgerlake.operators.ledger import DATE_COLUMN, files_with_period, written_date
from ledgerlake.plans.consolidate_sql import DERIVE_PERIOD_FROM_FILE_SQL, INCREMENTAL_LINES_SQL, LINE_PERIODS_SQL, sql_coerce_id
from ledgerlake.plans.restatements import restatement_candidates
from ledgerlake.sources.statements import field_at, file_lines, position_of


def book_restated_lines(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Claim lines booked in the quarter their ``DATA`` field names when that is before their
    file's, else in their file's, with the later file that replaces them.

    A line is replaced by the last landed among the later files that hold claims of its operator
    for the quarter it is booked in or for its own file's. Only the last file per operator and
    quarter can be that one, so lines are joined to one row per operator and quarter, not to
    each other.
    """
    ledgers = files_with_period(archives, files).where(F.col("desc_pos").isNotNull())
    ledgers = ledgers.withColumn("_date", position_of(DATE_COLUMN)).withColumn("_filed", period_index("year", "quarter"))
    claims = file_lines(ledgers, lines, ["desc_pos", "reg_pos", "amount_pos", "_date", "_filed", "landed_at"])
    claims = claims.where(is_claim(field_at("desc_pos")))
    date = written_date(field_at("_date"))
    dated = F.year(date) * 4 + F.quarter(date) - 1
    restated = F.coalesce(dated < F.col("_filed"), F.lit(False))
    claims = claims.select(
        "file_id",
        "line_no",
        coerce_id(field_at("reg_pos")).alias("operator_id"),
        parse_br_amount(field_at("amount_pos")).alias("amount"),
        restated.alias("restated"),
        F.when(restated, dated).otherwise(F.col("_filed")).alias("_booked"),
        "_filed",
        F.struct("landed_at", "file_id").alias("_file"),
    )
    last = claims.where(F.col("operator_id").isNotNull()).groupBy("operator_id", "_filed").agg(F.max("_file").alias("_last"))
    last = broadcast_if_small(last)
    for period in ("_booked", "_filed"):
        of_period = last.select("operator_id", F.col("_filed").alias(period), F.col("_last").alias(f"_last{period}"))
        claims = claims.join(of_period, ["operator_id", period], "left")
    newest = F.greatest("_last_booked", "_last_filed")
    return claims.select(
        "file_id",
        "line_no",
        "operator_id",
        *period_label("_booked"),
        "amount",
        "restated",
        F.when(newest > F.col("_file"), newest["file_id"]).alias("replaced_by"),
    )


RESTATED_LINES_BOOKING_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
d AS (SELECT DISTINCT file_id, line_no, data_year * 4 + CAST(data_quarter[1] AS INTEGER) - 1 AS dated FROM ({LINE_PERIODS_SQL})),
c AS (
  SELECT c.file_id, c.line_no, {sql_coerce_id('c.registration')} AS operator_id, c.amount, c.landed_at,
         p.year * 4 + CAST(p.quarter[1] AS INTEGER) - 1 AS filed, d.dated
  FROM ({INCREMENTAL_LINES_SQL}) c JOIN p ON p.file_id = c.file_id
  LEFT JOIN d ON d.file_id = c.file_id AND d.line_no = c.line_no
  WHERE p.year IS NOT NULL),
b AS (SELECT *, coalesce(dated < filed, false) AS restated, CASE WHEN dated < filed THEN dated ELSE filed END AS booked FROM c),
f AS (SELECT DISTINCT operator_id, filed, file_id, landed_at FROM c),
k AS (SELECT DISTINCT operator_id, booked, filed, file_id, landed_at FROM b),
r AS (
  SELECT k.operator_id, k.booked, k.file_id, arg_max(f.file_id, (f.landed_at, f.file_id)) AS replaced_by
  FROM k JOIN f ON f.operator_id = k.operator_id AND f.filed IN (k.booked, k.filed)
   AND (f.landed_at, f.file_id) > (k.landed_at, k.file_id)
  GROUP BY ALL)
SELECT b.file_id, b.line_no, b.operator_id, CAST(b.booked // 4 AS INTEGER) AS year, (b.booked % 4 + 1) || 'T' AS quarter,
       b.amount, b.restated, r.replaced_by
FROM b LEFT JOIN r ON r.operator_id = b.operator_id AND r.booked = b.booked AND r.file_id = b.file_id
"""


def claims_development(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per quarter and age, the operators known and the claim total as the files landed by then
    give it, and its change since the age before.

    A file's age is the number of calendar quarters (UTC) from its period to its arrival. At each
    age an operator counts with its last landed file. Operators add only their changes, which
    are then summed up over the ages, so no line is counted once per age.
    """
    candidates = restatement_candidates(archives, files, lines)
    landed = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    age = (F.year(landed) * 4 + F.quarter(landed) - 1 - period_index("year", "quarter")).cast("int")
    key = ["operator_id", "year", "quarter"]
    winners = candidates.groupBy(*key, age.alias("age")).agg(F.max(F.struct("landed_at", "file_id", "total")).alias("_w"))
    winners = winners.select(*key, "age", F.col("_w.total").alias("_total"), F.lit(1).alias("_known"))

    def change(column: str) -> F.Column:
        before = F.lag(column).over(Window.partitionBy(*key).orderBy("age"))
        return F.coalesce(column, F.lit(0)) - F.coalesce(before, F.lit(0))

    changes = winners.withColumn("_summed", F.col("_total").isNotNull().cast("int")).select(
        "year", "quarter", "age", *[change(c).alias(c) for c in ("_total", "_summed", "_known")]
    )
    per_age = changes.groupBy("year", "quarter", "age").agg(*[F.sum(c).alias(c) for c in ("_total", "_summed", "_known")])
    by_age = Window.partitionBy("year", "quarter").orderBy("age")
    known = per_age.select(
        "year",
        "quarter",
        F.sequence("age", F.coalesce(F.lead("age").over(by_age) - 1, F.col("age"))).alias("_ages"),
        F.sum("_known").over(by_age).cast("bigint").alias("operators"),
        F.when(F.sum("_summed").over(by_age) > 0, F.sum("_total").over(by_age)).cast("decimal(38,2)").alias("total"),
    )
    # ages at which nothing landed repeat the one before
    known = known.select("year", "quarter", F.explode("_ages").alias("age"), "operators", "total")
    return known.withColumn("change", (F.col("total") - F.lag("total").over(by_age)).cast("decimal(38,2)"))


CLAIMS_DEVELOPMENT_SQL = f"""
WITH p AS ({DERIVE_PERIOD_FROM_FILE_SQL}),
k AS (
  SELECT {sql_coerce_id('c.registration')} AS operator_id, p.year, p.quarter, c.file_id, c.landed_at, SUM(c.amount) AS total,
         CAST(year(c.landed_at) * 4 + quarter(c.landed_at) - p.year * 4 - CAST(p.quarter[1] AS INTEGER) AS INTEGER) AS age
  FROM ({INCREMENTAL_LINES_SQL}) c JOIN p ON c.file_id = p.file_id
  WHERE p.year IS NOT NULL AND {sql_coerce_id('c.registration')} IS NOT NULL
  GROUP BY ALL),
a AS (SELECT year, quarter, CAST(unnest(range(min(age), max(age) + 1)) AS INTEGER) AS age FROM k GROUP BY year, quarter),
w AS (
  SELECT a.year, a.quarter, a.age, k.operator_id, arg_max({{'total': k.total}}, (k.landed_at, k.file_id)) AS w
  FROM a JOIN k ON k.year = a.year AND k.quarter = a.quarter AND k.age <= a.age
  GROUP BY ALL),
t AS (SELECT year, quarter, age, COUNT(*) AS operators, CAST(SUM(w.total) AS DECIMAL(38,2)) AS total FROM w GROUP BY year, quarter, age)
SELECT *, CAST(total - lag(total) OVER (PARTITION BY year, quarter ORDER BY age) AS DECIMAL(38,2)) AS change FROM t
"""


def ultimate_claims(development: DataFrame) -> DataFrame:
    """What each quarter's claims will come to, by the chain-ladder method, from ``claims_development``.

    Totals grow from one age to the next by the factor seen over all quarters that have reached
    both. A quarter's known total is multiplied by the factors of the ages still ahead of it, up to
    that of the oldest quarter. The table has one row per quarter and age, however many lines there
    are, so windows over all of it stay small.
    """
    everything, by_age = Window.partitionBy(F.lit(0)), Window.partitionBy("year", "quarter").orderBy("age")
    period = period_index("year", "quarter")
    present = (F.max(period + F.col("age")).over(everything) - period).cast("int")
    totals = development.select("year", "quarter", "age", "total", present.alias("_present"), F.lead("age").over(by_age).alias("_next"))
    # the last total holds until now
    totals = totals.withColumn("age", F.explode(F.sequence("age", F.coalesce(F.col("_next") - 1, F.col("_present")))))
    steps = totals.select("age", "total", F.lead("total").over(by_age).alias("_later")).dropna()
    before, after = F.sum("total"), F.sum("_later")
    factors = steps.groupBy(F.col("age").alias("_step")).agg(F.when(before > 0, after.cast("double") / before.cast("double")).alias("_factor"))
    now = totals.where(F.col("age") == F.col("_present")).select("year", "quarter", "age", F.col("total").alias("known"), F.max("age").over(everything).alias("_oldest"))
    ahead = F.when(F.col("age") < F.col("_oldest"), F.sequence("age", F.col("_oldest") - 1))
    ahead = now.withColumn("_step", F.explode_outer(ahead)).join(factors, "_step", "left")
    grown = ahead.groupBy("year", "quarter", "age", "known").agg(F.product(F.coalesce("_factor", F.lit(1.0))).alias("factor"))
    return grown.withColumn("ultimate", F.col("known").cast("double") * F.col("factor"))


ULTIMATE_CLAIMS_SQL = f"""
WITH d AS (SELECT *, year * 4 + CAST(quarter[1] AS INTEGER) - 1 AS i FROM ({CLAIMS_DEVELOPMENT_SQL})),
q AS (SELECT year, quarter, i, min(age) AS first, (SELECT max(i + age) FROM d) - i AS present FROM d GROUP BY ALL),
a AS (SELECT year, quarter, present, unnest(range(first, present + 1)) AS age FROM q),
t AS (
  SELECT a.*, (SELECT arg_max({{'total': d.total}}, d.age) FROM d WHERE d.year = a.year AND d.quarter = a.quarter AND d.age <= a.age).total AS total
  FROM a),
f AS (
  SELECT t.age, CASE WHEN SUM(t.total) > 0 THEN CAST(SUM(n.total) AS DOUBLE) / CAST(SUM(t.total) AS DOUBLE) ELSE 1 END AS factor
  FROM t JOIN t n ON n.year = t.year AND n.quarter = t.quarter AND n.age = t.age + 1
  WHERE t.total IS NOT NULL AND n.total IS NOT NULL GROUP BY t.age),
g AS (
  SELECT year, quarter, CAST(age AS INTEGER) AS age, CAST(total AS DECIMAL(38,2)) AS known,
         coalesce((SELECT product(f.factor) FROM f WHERE f.age >= t.age AND f.age < (SELECT max(present) FROM q)), 1) AS factor
  FROM t WHERE age = present)
SELECT *, CAST(known AS DOUBLE) * factor AS ultimate FROM g
"""
