"""Statement-file jobs against their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.operators import coverage, cube
from ledgerlake.plans import balances, development, loss_ratio
from ledgerlake.plans import consolidate_sql as q
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "select_period_archives": (jobs.select_period_archives, q.SELECT_PERIOD_ARCHIVES_SQL),
    "expand_archives": (jobs.expand_archives, q.EXPAND_ARCHIVES_SQL),
    "derive_period_from_file": (jobs.derive_period_from_file, q.DERIVE_PERIOD_FROM_FILE_SQL),
    "normalize_headers": (jobs.normalize_headers, q.NORMALIZE_HEADERS_SQL),
    "select_by_keyword": (jobs.select_by_keyword, q.SELECT_BY_KEYWORD_SQL),
    "scan_ledgers": (jobs.scan_ledgers, q.SCAN_LEDGERS_SQL),
    "tag_source_file": (jobs.tag_source_file, q.TAG_SOURCE_FILE_SQL),
    "filter_claims": (jobs.filter_claims, q.FILTER_CLAIMS_SQL),
    "coerce_numeric": (jobs.coerce_numeric, q.COERCE_NUMERIC_SQL),
    "parse_br_amounts": (jobs.parse_br_amounts, q.PARSE_BR_AMOUNTS_SQL),
    "duplicate_lines_report": (jobs.duplicate_lines_report, q.DUPLICATE_LINES_REPORT_SQL),
    "arrival_lag": (jobs.arrival_lag, q.ARRIVAL_LAG_SQL),
    "consolidate": (jobs.consolidate, q.CONSOLIDATE_SQL),
    "distinct_operator_ids": (jobs.distinct_operator_ids, q.DISTINCT_OPERATOR_IDS_SQL),
    "placeholder_registry": (jobs.placeholder_registry, q.PLACEHOLDER_REGISTRY_SQL),
    "reconcile_report_totals": (jobs.reconcile_report_totals, q.RECONCILE_REPORT_TOTALS_SQL),
    "conform_expenses": (jobs.conform_expenses, q.CONFORM_EXPENSES_SQL),
    "enrich_expenses": (jobs.enrich_expenses, q.ENRICH_EXPENSES_SQL),
    "aggregate_report": (jobs.aggregate_report, q.AGGREGATE_REPORT_SQL),
    "union_ledgers": (jobs.union_ledgers, q.UNION_LEDGERS_SQL),
    "conform_operators": (jobs.conform_operators, q.CONFORM_OPERATORS_SQL),
    "stage_counts": (jobs.stage_counts, q.STAGE_COUNTS_SQL),
    "validate_ledger_lines": (jobs.validate_ledger_lines, q.VALIDATE_LEDGER_LINES_SQL),
    "skipped_statement_files": (jobs.skipped_statement_files, q.SKIPPED_STATEMENT_FILES_SQL),
    "overlong_line_counts": (jobs.overlong_line_counts, q.OVERLONG_LINE_COUNTS_SQL),
    "validation_summary": (jobs.validation_summary, q.VALIDATION_SUMMARY_SQL),
    "line_periods": (jobs.line_periods, q.LINE_PERIODS_SQL),
    "restated_lines_report": (jobs.restated_lines_report, q.RESTATED_LINES_REPORT_SQL),
    "load_dated_warehouse": (jobs.load_dated_warehouse, q.LOAD_DATED_WAREHOUSE_SQL),
    "reload_quarter": (jobs.reload_quarter, q.RELOAD_QUARTER_SQL),
    "restated_lines_booking": (jobs.restated_lines_booking, development.RESTATED_LINES_BOOKING_SQL),
    "claims_development": (jobs.claims_development, development.CLAIMS_DEVELOPMENT_SQL),
    "balance_rollforward": (jobs.balance_rollforward, balances.BALANCE_ROLLFORWARD_SQL),
    "ultimate_claims": (jobs.ultimate_claims, development.ULTIMATE_CLAIMS_SQL),
    "account_tree": (jobs.account_tree, balances.ACCOUNT_TREE_SQL),
    "loss_ratio": (jobs.loss_ratio, loss_ratio.LOSS_RATIO_SQL),
    "expense_cube": (jobs.expense_cube, cube.EXPENSE_CUBE_SQL),
    "missing_quarters": (jobs.missing_quarters, coverage.MISSING_QUARTERS_SQL),
    "claims_by_account_code": (jobs.claims_by_account_code, q.CLAIMS_BY_ACCOUNT_CODE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, size):
    folder = f"{data_root}/{size}"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck_for(folder), sql)
