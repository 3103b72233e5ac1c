"""Physical plans: no Python evaluation, filters reaching the scan, top-k without a global
sort, and the small side of each join being the broadcast one."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlake import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    "quarter_totals", "top_growth", "state_distribution", "flag_above_market", "above_market_quarters",
    "period_totals", "operator_stats", "enrich_expenses", "union_ledgers", "conform_expenses",
    "validate_ledger_lines", "parse_br_amounts", "duplicate_lines_report", "upsert_restatements",
    "order_history", "to_documents", "registry_quality_report", "approx_distinct_operators_by_period",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, name


def test_year_filter_reaches_the_scan(spark, sf0001):
    text = plan(jobs.quarter_totals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2023)" in text


def test_id_lookup_reaches_the_scan(spark, sf0001):
    assert "EqualTo(operator_id,41307)" in plan(jobs.lookup_operator(spark, sf0001))


def test_top_k_has_no_global_sort(spark, sf0001):
    for name in ("top_growth", "top_states", "top_operators", "page_operators"):
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert "TakeOrderedAndProject" in text, name


def test_lines_are_never_the_broadcast_side(spark, sf0001):
    import re

    from ledgerlake.operators import ledger
    from ledgerlake.plans.consolidate import consolidate
    from ledgerlake.tables import Tables

    t = Tables(spark, sf0001)
    frames = {
        "consolidate": consolidate(t.statement_archives, t.statement_files, t.ledger_lines).ledger,
        "filter_claims": jobs.filter_claims(spark, sf0001),
        "validated_lines": ledger.validated_lines(t.statement_files, t.ledger_lines),
        "duplicate_lines_report": jobs.duplicate_lines_report(spark, sf0001),
    }
    for name, df in frames.items():
        text = plan(df)
        inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[([^\]]*)\]", text)
        assert inputs, name
        for cols in inputs:
            assert "fields#" not in cols, name


def test_market_means_are_broadcast(spark, sf0001):
    text = plan(jobs.flag_above_market(spark, sf0001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
