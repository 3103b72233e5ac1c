"""Analytic queries over the star schema: expense facts joined to the operator dimension.

Facts join the dimension on equal non-NULL ``operator_id``; orphans and NULL keys drop out of
those joins but stay in the market-wide figures. The dimension is bounded by the operator
universe, so Spark's size check plans these joins as broadcast hash joins, and falls back to a
sort-merge join with adaptive skew splitting if a dimension ever outgrows the threshold.
Every aggregate is a partial (map-side) aggregation followed by a shuffle of partial results,
so a hot operator or state costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import period_index
from ledgerlake.operators.common import broadcast_if_small, row_mean, total
from ledgerlake.operators.numbering import rank_bounded, top_k
from ledgerlake.tables import TOTAL_TYPE

UNKNOWN_NAME = "OPERADORA DESCONHECIDA"
UNKNOWN_STATE = "ND"
QUARTER_LABELS = ("1T", "2T", "3T", "4T")


def join_operators(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Each expense row paired with every dimension row of its id; orphans and NULL ids drop."""
    dim = operators.select("operator_id", "legal_name", "state", "modality")
    return expenses.join(dim, "operator_id", "inner").select(
        "operator_id", "year", "quarter", "amount", "legal_name", "state", "modality"
    )


JOIN_OPERATORS_SQL = """
SELECT e.operator_id, e.year, e.quarter, e.amount, o.legal_name, o.state, o.modality
FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
"""


def quarter_totals(
    expenses: DataFrame, operators: DataFrame, year: int = 2023, a: str = "1T", b: str = "3T"
) -> DataFrame:
    """Per registered operator, the totals of quarters ``a`` and ``b`` of one year side by side.

    Rows of other quarters add 0, so a sum is NULL only when all its terms are NULL amounts.
    The year filter reaches the Parquet scan.
    """
    j = join_operators(expenses.where(F.col("year") == year), operators)
    return j.groupBy("operator_id", "legal_name").agg(
        F.sum(F.when(F.col("quarter") == a, F.col("amount")).otherwise(F.lit(0))).cast(TOTAL_TYPE).alias("t1"),
        F.sum(F.when(F.col("quarter") == b, F.col("amount")).otherwise(F.lit(0))).cast(TOTAL_TYPE).alias("t3"),
    )


QUARTER_TOTALS_SQL = """
SELECT e.operator_id, o.legal_name,
       CAST(SUM(CASE WHEN e.quarter = '1T' THEN e.amount ELSE 0 END) AS DECIMAL(38,2)) AS t1,
       CAST(SUM(CASE WHEN e.quarter = '3T' THEN e.amount ELSE 0 END) AS DECIMAL(38,2)) AS t3
FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
WHERE e.year = 2023
GROUP BY e.operator_id, o.legal_name
"""


def top_growth(
    expenses: DataFrame, operators: DataFrame, year: int = 2023, a: str = "1T", b: str = "3T", k: int = 5
) -> DataFrame:
    """The ``k`` operators whose expenses grew most from quarter ``a`` to ``b`` of a year.

    Growth is ``(t3 - t1) / t1 * 100`` in double over operators with ``t1 > 0``; an operator
    without rows in ``b`` scores -100.
    """
    qt = quarter_totals(expenses, operators, year, a, b).where(F.col("t1") > 0)
    g = qt.withColumn(
        "growth", (F.col("t3") - F.col("t1")).cast("double") / F.col("t1").cast("double") * F.lit(100.0)
    )
    ranked = top_k(g, [F.col("growth").desc_nulls_last(), F.col("operator_id").asc(), F.col("legal_name").asc()], k)
    return ranked.select("rank", "operator_id", "legal_name", "t1", "t3", "growth")


TOP_GROWTH_SQL = f"""
WITH qt AS ({QUARTER_TOTALS_SQL}),
g AS (SELECT *, CAST(t3 - t1 AS DOUBLE) / CAST(t1 AS DOUBLE) * 100.0 AS growth FROM qt WHERE t1 > 0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY growth DESC NULLS LAST, operator_id, legal_name) AS INTEGER) AS rank,
       operator_id, legal_name, t1, t3, growth
FROM g QUALIFY rank <= 5
"""


def _state_totals(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    j = join_operators(expenses, operators)
    return j.groupBy("state").agg(total().alias("total"), row_mean().alias("mean"))


def _state_order():
    return [F.col("total").desc_nulls_last(), F.col("state").asc_nulls_first()]


def state_distribution(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """Total and plain row mean per state of registered operators, the top ``k`` by total."""
    ranked = top_k(_state_totals(expenses, operators), _state_order(), k)
    return ranked.select("rank", "state", "total", "mean")


STATE_DISTRIBUTION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, total, mean
FROM (SELECT o.state, CAST(SUM(e.amount) AS DECIMAL(38,2)) AS total,
             CAST(SUM(e.amount) AS DOUBLE) / COUNT(e.amount) AS mean
      FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
      GROUP BY o.state)
QUALIFY rank <= 5
"""


def top_states(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states whose registered operators have the largest expense totals."""
    return state_distribution(expenses, operators, k).select("rank", "state", "total")


TOP_STATES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, total
FROM (SELECT o.state, CAST(SUM(e.amount) AS DECIMAL(38,2)) AS total
      FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
      GROUP BY o.state)
QUALIFY rank <= 5
"""


def market_mean(expenses: DataFrame) -> DataFrame:
    """Mean expense row per quarter label, pooled over all years, orphans and signs."""
    return expenses.groupBy("quarter").agg(row_mean().alias("mean"), F.count(F.lit(1)).alias("rows"))


MARKET_MEAN_SQL = """
SELECT quarter, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean, COUNT(*) AS rows
FROM claim_expenses GROUP BY quarter
"""


def flag_above_market(expenses: DataFrame) -> DataFrame:
    """Every row with a quarter label, flagged 1 when its amount is strictly above the
    quarter's market mean.

    The comparison is exact, ``amount * count > sum`` in decimals. The per-quarter sums are a
    few rows, joined back by broadcast; a window over the quarter would instead shuffle all
    rows into as many partitions as there are labels.
    """
    sums = expenses.groupBy("quarter").agg(F.sum("amount").alias("_s"), F.count("amount").alias("_n"))
    rows = expenses.where(F.col("quarter").isNotNull()).join(broadcast_if_small(sums), "quarter")
    above = F.col("amount").isNotNull() & (F.col("_n") > 0) & (F.col("amount") * F.col("_n") > F.col("_s"))
    return rows.select(
        "operator_id",
        "year",
        "quarter",
        "amount",
        F.try_divide(F.col("_s").cast("double"), F.col("_n")).alias("mean"),
        F.when(above, F.lit(1)).otherwise(F.lit(0)).alias("flag"),
    )


FLAG_ABOVE_MARKET_SQL = """
WITH m AS (SELECT quarter, SUM(amount) AS s, COUNT(amount) AS n FROM claim_expenses GROUP BY quarter)
SELECT e.operator_id, e.year, e.quarter, e.amount,
       CAST(m.s AS DOUBLE) / m.n AS mean,
       CASE WHEN e.amount IS NOT NULL AND m.n > 0 AND e.amount * m.n > m.s THEN 1 ELSE 0 END AS flag
FROM claim_expenses e JOIN m ON e.quarter = m.quarter
"""


def above_market_operators(expenses: DataFrame, operators: DataFrame, minimum: int = 2) -> DataFrame:
    """Registered operators with at least ``minimum`` expense rows above their quarter's mean.

    Rows are counted, not quarters: two large rows in one quarter qualify.
    """
    flags = flag_above_market(expenses)
    dim = operators.select("operator_id", "legal_name")
    return (
        flags.join(dim, "operator_id")
        .groupBy("operator_id", "legal_name")
        .agg(F.sum("flag").cast("bigint").alias("above"))
        .where(F.col("above") >= minimum)
    )


ABOVE_MARKET_OPERATORS_SQL = f"""
WITH f AS ({FLAG_ABOVE_MARKET_SQL})
SELECT f.operator_id, o.legal_name, CAST(SUM(f.flag) AS BIGINT) AS above
FROM f JOIN plan_operators o ON f.operator_id = o.operator_id
GROUP BY f.operator_id, o.legal_name HAVING SUM(f.flag) >= 2
"""


def above_market_quarters(expenses: DataFrame, operators: DataFrame, minimum: int = 2) -> DataFrame:
    """Registered operators above the market mean in at least ``minimum`` distinct
    (year, quarter) periods, with the number of such periods and of flagged rows.

    The distinct count runs as two aggregations (per period, then per operator), so every
    step is a partial aggregation.
    """
    flagged = flag_above_market(expenses).where(F.col("flag") == 1)
    dim = operators.select("operator_id", "legal_name")
    per_period = (
        flagged.join(dim, "operator_id")
        .groupBy("operator_id", "legal_name", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    return (
        per_period.groupBy("operator_id", "legal_name")
        .agg(F.count(F.lit(1)).alias("quarters"), F.sum("_r").cast("bigint").alias("rows"))
        .where(F.col("quarters") >= minimum)
    )


ABOVE_MARKET_QUARTERS_SQL = f"""
WITH f AS ({FLAG_ABOVE_MARKET_SQL})
SELECT f.operator_id, o.legal_name,
       COUNT(DISTINCT (f.year, f.quarter)) AS quarters, COUNT(*) AS rows
FROM f JOIN plan_operators o ON f.operator_id = o.operator_id
WHERE f.flag = 1
GROUP BY f.operator_id, o.legal_name HAVING COUNT(DISTINCT (f.year, f.quarter)) >= 2
"""


def overall_stats(expenses: DataFrame) -> DataFrame:
    """Grand total and mean expense row over every fact row, orphans and negatives included."""
    return expenses.agg(total().alias("total"), row_mean().alias("mean"))


OVERALL_STATS_SQL = """
SELECT CAST(SUM(amount) AS DECIMAL(38,2)) AS total, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean
FROM claim_expenses
"""


def dashboard_summary(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """One record: grand total, mean row, the top states as (state, total) pairs in rank order
    and the leading state (NULL when there is none or it is the NULL state)."""
    ranked = top_states(expenses, operators, k)
    listed = ranked.agg(F.sort_array(F.collect_list(F.struct("rank", "state", "total"))).alias("l"))
    pairs = listed.select(
        F.struct(
            F.transform("l", lambda x: F.struct(x["state"].alias("state"), x["total"].alias("total"))).alias("top"),
            F.try_element_at("l", F.lit(1))["state"].alias("lead"),
        ).alias("s")
    )
    summary = overall_stats(expenses).select("total", "mean", pairs.scalar().alias("_s"))
    return summary.select(
        "total", "mean", F.col("_s.top").alias("top_states"), F.col("_s.lead").alias("leading_state")
    )


DASHBOARD_SUMMARY_SQL = f"""
WITH o AS ({OVERALL_STATS_SQL}), t AS ({TOP_STATES_SQL})
SELECT o.total, o.mean,
       (SELECT COALESCE(LIST({{'state': state, 'total': total}} ORDER BY rank), []) FROM t) AS top_states,
       (SELECT state FROM t WHERE rank = 1) AS leading_state
FROM o
"""


def state_quarter_matrix(expenses: DataFrame, operators: DataFrame, year: int = 2023) -> DataFrame:
    """Per state of registered operators, one total column per quarter label of a year.

    Conditional sums give fixed columns in a single aggregation; labels other than
    ``1T`` .. ``4T`` count in none.
    """
    j = join_operators(expenses.where(F.col("year") == year), operators)
    cols = [
        F.coalesce(F.sum(F.when(F.col("quarter") == q, F.col("amount"))), F.lit(0)).cast(TOTAL_TYPE).alias(f"q{i}")
        for i, q in enumerate(QUARTER_LABELS, start=1)
    ]
    return j.groupBy("state").agg(*cols)


STATE_QUARTER_MATRIX_SQL = """
SELECT o.state,
""" + ",\n".join(
    f"       CAST(COALESCE(SUM(CASE WHEN e.quarter = '{q}' THEN e.amount END), 0) AS DECIMAL(38,2)) AS q{i}"
    for i, q in enumerate(QUARTER_LABELS, start=1)
) + """
FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
WHERE e.year = 2023
GROUP BY o.state
"""


def modality_distribution(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per kind of operator: distinct registered operators, rows, total and row mean."""
    j = join_operators(expenses, operators)
    per_op = j.groupBy("modality", "operator_id").agg(
        F.count(F.lit(1)).alias("_r"), F.sum("amount").alias("_s"), F.count("amount").alias("_c")
    )
    return per_op.groupBy("modality").agg(
        F.count(F.lit(1)).alias("operators"),
        F.sum("_r").cast("bigint").alias("rows"),
        F.sum("_s").cast(TOTAL_TYPE).alias("total"),
        F.try_divide(F.sum("_s").cast("double"), F.sum("_c")).alias("mean"),
    )


MODALITY_DISTRIBUTION_SQL = """
SELECT o.modality, COUNT(DISTINCT e.operator_id) AS operators, COUNT(*) AS rows,
       CAST(SUM(e.amount) AS DECIMAL(38,2)) AS total,
       CAST(SUM(e.amount) AS DOUBLE) / COUNT(e.amount) AS mean
FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
GROUP BY o.modality
"""


def period_totals(expenses: DataFrame) -> DataFrame:
    """Per (year, quarter text): rows, total, total of positive amounts and active operators.

    Operators are counted in a first aggregation per (period, operator), so the distinct
    count never gathers a period's raw rows in one task.
    """
    per_op = expenses.groupBy("year", "quarter", "operator_id").agg(
        F.count(F.lit(1)).alias("_r"),
        F.sum("amount").alias("_s"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("_p"),
    )
    return per_op.groupBy("year", "quarter").agg(
        F.sum("_r").cast("bigint").alias("rows"),
        F.sum("_s").cast(TOTAL_TYPE).alias("total"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast(TOTAL_TYPE).alias("claims_total"),
        F.count("operator_id").alias("operators"),
    )


PERIOD_TOTALS_SQL = """
SELECT year, quarter, COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(38,2)) AS total,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(38,2)) AS claims_total,
       COUNT(DISTINCT operator_id) AS operators
FROM claim_expenses GROUP BY year, quarter
"""


def orphan_expenses(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Expenses whose id is NULL or missing from the dimension, per id: rows and total."""
    ids = operators.select("operator_id").where(F.col("operator_id").isNotNull())
    orphans = expenses.join(ids, "operator_id", "left_anti")
    return orphans.groupBy("operator_id").agg(F.count(F.lit(1)).alias("rows"), total().alias("total"))


ORPHAN_EXPENSES_SQL = """
SELECT operator_id, COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM claim_expenses e
WHERE operator_id IS NULL OR NOT EXISTS (SELECT 1 FROM plan_operators o WHERE o.operator_id = e.operator_id)
GROUP BY operator_id
"""


def duplicate_operator_ids(operators: DataFrame) -> DataFrame:
    """Dimension ids on more than one row, with their row count and distinct attribute sets."""
    attrs = ["tax_id", "legal_name", "state", "modality"]
    per_variant = (
        operators.where(F.col("operator_id").isNotNull())
        .groupBy("operator_id", *attrs)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_variant.groupBy("operator_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_OPERATOR_IDS_SQL = """
SELECT operator_id, SUM(n)::BIGINT AS copies, COUNT(*) AS variants
FROM (SELECT operator_id, tax_id, legal_name, state, modality, COUNT(*) AS n
      FROM plan_operators WHERE operator_id IS NOT NULL
      GROUP BY operator_id, tax_id, legal_name, state, modality)
GROUP BY operator_id HAVING SUM(n) > 1
"""


def top_operators(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` operator names with the largest registered totals; names shared by several
    operators merge, and the state shown is the smallest non-NULL one."""
    j = join_operators(expenses, operators)
    g = j.groupBy("legal_name").agg(F.min("state").alias("state"), total().alias("total"))
    ranked = top_k(g, [F.col("total").desc_nulls_last(), F.col("legal_name").asc()], k)
    return ranked.select("rank", "legal_name", "state", "total")


TOP_OPERATORS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, legal_name) AS INTEGER) AS rank,
       legal_name, state, total
FROM (SELECT o.legal_name, MIN(o.state) AS state, CAST(SUM(e.amount) AS DECIMAL(38,2)) AS total
      FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
      GROUP BY o.legal_name)
QUALIFY rank <= 5
"""


def operator_rank_in_state(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` registered operators with the largest totals within each state.

    The window runs over one row per (state, operator, name), a table bounded by the
    operator universe, so a large state is still a small partition.
    """
    j = join_operators(expenses, operators)
    g = j.groupBy("state", "operator_id", "legal_name").agg(total().alias("total"))
    w = Window.partitionBy("state").orderBy(
        F.col("total").desc_nulls_last(), F.col("operator_id").asc(), F.col("legal_name").asc()
    )
    return (
        g.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("state", "rank", "operator_id", "legal_name", "total")
    )


OPERATOR_RANK_IN_STATE_SQL = """
SELECT state, CAST(ROW_NUMBER() OVER (PARTITION BY state ORDER BY total DESC NULLS LAST, operator_id, legal_name) AS INTEGER) AS rank,
       operator_id, legal_name, total
FROM (SELECT o.state, e.operator_id, o.legal_name, CAST(SUM(e.amount) AS DECIMAL(38,2)) AS total
      FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id
      GROUP BY o.state, e.operator_id, o.legal_name)
QUALIFY rank <= 5
"""


def quarter_over_quarter_growth(expenses: DataFrame) -> DataFrame:
    """Per operator and calendar quarter, the total, the previous quarter's total and the
    growth in percent (when the previous total is positive).

    Only exact labels ``1T`` .. ``4T`` count. The previous quarter is found by joining the
    per-quarter totals to themselves shifted by one period index, a table bounded by
    operators times periods.
    """
    e = expenses.where(F.col("operator_id").isNotNull() & F.col("quarter").isin(*QUARTER_LABELS))
    g = e.groupBy("operator_id", "year", "quarter").agg(total().alias("total"))
    g = g.withColumn("_idx", period_index("year", "quarter"))
    prev = g.select("operator_id", (F.col("_idx") + 1).alias("_idx"), F.col("total").alias("prev_total"))
    j = g.join(prev, ["operator_id", "_idx"], "left")
    growth = F.when(
        (F.col("prev_total") > 0) & F.col("total").isNotNull(),
        (F.col("total") - F.col("prev_total")).cast("double") / F.col("prev_total").cast("double") * F.lit(100.0),
    )
    return j.select("operator_id", "year", "quarter", "total", "prev_total", growth.alias("growth"))


QUARTER_OVER_QUARTER_GROWTH_SQL = """
WITH g AS (
  SELECT operator_id, year, quarter, CAST(SUM(amount) AS DECIMAL(38,2)) AS total,
         year * 4 + CAST(substr(quarter, 1, 1) AS INTEGER) - 1 AS idx
  FROM claim_expenses
  WHERE operator_id IS NOT NULL AND quarter IN ('1T', '2T', '3T', '4T')
  GROUP BY operator_id, year, quarter)
SELECT g.operator_id, g.year, g.quarter, g.total, p.total AS prev_total,
       CASE WHEN p.total > 0 AND g.total IS NOT NULL
            THEN CAST(g.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) * 100.0 END AS growth
FROM g LEFT JOIN g p ON p.operator_id = g.operator_id AND p.idx = g.idx - 1
"""


def operator_quarterly_mean(expenses: DataFrame) -> DataFrame:
    """Per operator, the mean and sample spread of its per-quarter totals (not of rows)."""
    e = expenses.where(F.col("operator_id").isNotNull() & F.col("amount").isNotNull())
    per_q = e.groupBy("operator_id", "year", "quarter").agg(F.sum("amount").alias("_qt"))
    return per_q.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.sum("_qt").cast(TOTAL_TYPE).alias("total"),
        (F.sum("_qt").cast("double") / F.count(F.lit(1))).alias("quarterly_mean"),
        F.stddev_samp("_qt").alias("quarterly_stddev"),
    )


OPERATOR_QUARTERLY_MEAN_SQL = """
SELECT operator_id, COUNT(*) AS quarters, CAST(SUM(qt) AS DECIMAL(38,2)) AS total,
       CAST(SUM(qt) AS DOUBLE) / COUNT(*) AS quarterly_mean, STDDEV_SAMP(qt) AS quarterly_stddev
FROM (SELECT operator_id, year, quarter, SUM(amount) AS qt FROM claim_expenses
      WHERE operator_id IS NOT NULL AND amount IS NOT NULL GROUP BY operator_id, year, quarter)
GROUP BY operator_id
"""


def flag_outlier_expenses(expenses: DataFrame, threshold: float = 3.0, min_rows: int = 3) -> DataFrame:
    """Rows more than ``threshold`` sample deviations above their operator's mean amount.

    Per-operator statistics are one partial aggregation (one row per operator) joined back to
    the rows; operators with fewer than ``min_rows`` amounts or no spread flag nothing.
    """
    e = expenses.where(F.col("operator_id").isNotNull() & F.col("amount").isNotNull())
    stats = e.groupBy("operator_id").agg(
        F.count("amount").alias("_n"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("mean"),
        F.stddev_samp("amount").alias("stddev"),
    )
    j = e.join(broadcast_if_small(stats.where((F.col("_n") >= min_rows) & (F.col("stddev") > 0))), "operator_id")
    z = (F.col("amount").cast("double") - F.col("mean")) / F.col("stddev")
    return j.select("operator_id", "year", "quarter", "amount", "mean", "stddev", z.alias("z")).where(
        F.col("z") > threshold
    )


FLAG_OUTLIER_EXPENSES_SQL = """
WITH e AS (SELECT * FROM claim_expenses WHERE operator_id IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT operator_id, COUNT(amount) AS n, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean,
             STDDEV_SAMP(amount) AS stddev FROM e GROUP BY operator_id)
SELECT * FROM (
  SELECT e.operator_id, e.year, e.quarter, e.amount, s.mean, s.stddev,
         (CAST(e.amount AS DOUBLE) - s.mean) / s.stddev AS z
  FROM e JOIN s ON e.operator_id = s.operator_id
  WHERE s.n >= 3 AND s.stddev > 0)
WHERE z > 3
"""


def operator_stats(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Total, row mean and sample spread of positive expenses per (legal name, state).

    Facts left join the dimension (NULL ids match nothing); a missing name or state takes the
    unknown labels, also on matched rows, and equal names with equal states merge.
    """
    e = expenses.where(F.col("amount") > 0)
    dim = operators.select("operator_id", "legal_name", "state")
    j = e.join(dim, "operator_id", "left")
    labelled = j.select(
        F.coalesce("legal_name", F.lit(UNKNOWN_NAME)).alias("legal_name"),
        F.coalesce("state", F.lit(UNKNOWN_STATE)).alias("state"),
        "amount",
    )
    return labelled.groupBy("legal_name", "state").agg(
        total().alias("total"), row_mean().alias("mean"), F.stddev_samp("amount").alias("stddev")
    )


OPERATOR_STATS_SQL = """
SELECT COALESCE(o.legal_name, 'OPERADORA DESCONHECIDA') AS legal_name, COALESCE(o.state, 'ND') AS state,
       CAST(SUM(e.amount) AS DECIMAL(38,2)) AS total,
       CAST(SUM(e.amount) AS DOUBLE) / COUNT(e.amount) AS mean,
       STDDEV_SAMP(e.amount) AS stddev
FROM claim_expenses e LEFT JOIN plan_operators o ON e.operator_id = o.operator_id
WHERE e.amount > 0
GROUP BY 1, 2
"""


def rank_operator_stats(stats: DataFrame, k: int | None = None) -> DataFrame:
    """Per-operator statistics ranked by total descending (ties by name, then state), the
    first ``k`` when given. The groups are bounded by registry names."""
    order = [F.col("total").desc_nulls_last(), F.col("legal_name").asc_nulls_last(), F.col("state").asc_nulls_last()]
    ranked = top_k(stats, order, k) if k is not None else rank_bounded(stats, order)
    return ranked.select("rank", "legal_name", "state", "total", "mean", "stddev")


RANK_OPERATOR_STATS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, legal_name ASC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
       legal_name, state, total, mean, stddev
FROM ({OPERATOR_STATS_SQL})
"""


def filter_positive(expenses: DataFrame) -> DataFrame:
    """Expense rows with an amount strictly above zero, as the report path keeps them."""
    return expenses.where(F.col("amount") > 0)


FILTER_POSITIVE_SQL = "SELECT * FROM claim_expenses WHERE amount > 0"
