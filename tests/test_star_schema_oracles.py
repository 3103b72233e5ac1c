"""Star-schema jobs against their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.operators import analytics, lookup
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "join_operators": (jobs.join_operators, analytics.JOIN_OPERATORS_SQL),
    "quarter_totals": (jobs.quarter_totals, analytics.QUARTER_TOTALS_SQL),
    "top_growth": (jobs.top_growth, analytics.TOP_GROWTH_SQL),
    "state_distribution": (jobs.state_distribution, analytics.STATE_DISTRIBUTION_SQL),
    "top_states": (jobs.top_states, analytics.TOP_STATES_SQL),
    "market_mean": (jobs.market_mean, analytics.MARKET_MEAN_SQL),
    "flag_above_market": (jobs.flag_above_market, analytics.FLAG_ABOVE_MARKET_SQL),
    "above_market_operators": (jobs.above_market_operators, analytics.ABOVE_MARKET_OPERATORS_SQL),
    "above_market_quarters": (jobs.above_market_quarters, analytics.ABOVE_MARKET_QUARTERS_SQL),
    "overall_stats": (jobs.overall_stats, analytics.OVERALL_STATS_SQL),
    "dashboard_summary": (jobs.dashboard_summary, analytics.DASHBOARD_SUMMARY_SQL),
    "state_quarter_matrix": (jobs.state_quarter_matrix, analytics.STATE_QUARTER_MATRIX_SQL),
    "modality_distribution": (jobs.modality_distribution, analytics.MODALITY_DISTRIBUTION_SQL),
    "period_totals": (jobs.period_totals, analytics.PERIOD_TOTALS_SQL),
    "orphan_expenses": (jobs.orphan_expenses, analytics.ORPHAN_EXPENSES_SQL),
    "duplicate_operator_ids": (jobs.duplicate_operator_ids, analytics.DUPLICATE_OPERATOR_IDS_SQL),
    "top_operators": (jobs.top_operators, analytics.TOP_OPERATORS_SQL),
    "operator_rank_in_state": (jobs.operator_rank_in_state, analytics.OPERATOR_RANK_IN_STATE_SQL),
    "quarter_over_quarter_growth": (jobs.quarter_over_quarter_growth, analytics.QUARTER_OVER_QUARTER_GROWTH_SQL),
    "operator_quarterly_mean": (jobs.operator_quarterly_mean, analytics.OPERATOR_QUARTERLY_MEAN_SQL),
    "flag_outlier_expenses": (jobs.flag_outlier_expenses, analytics.FLAG_OUTLIER_EXPENSES_SQL),
    "operator_stats": (jobs.operator_stats, analytics.OPERATOR_STATS_SQL),
    "rank_operator_stats": (jobs.rank_operator_stats, analytics.RANK_OPERATOR_STATS_SQL),
    "search_operators": (jobs.search_operators, lookup.SEARCH_OPERATORS_SQL),
    "page_operators": (jobs.page_operators, lookup.PAGE_OPERATORS_SQL),
    "lookup_operator": (jobs.lookup_operator, lookup.LOOKUP_OPERATOR_SQL),
    "operator_history": (jobs.operator_history, lookup.OPERATOR_HISTORY_SQL),
    "order_history": (jobs.order_history, lookup.ORDER_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_root, name, size):
    folder = f"{data_root}/{size}"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_root, name):
    """Nulls, repeated rows and repeated keys."""
    folder = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck_for(folder), sql)
