"""Sketch-based and model-based jobs checked against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlake import jobs
from tests.conftest import duck_for

SIZES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
def test_distinct_operators_estimate_within_bounds(spark, data_root, size):
    folder = f"{data_root}/{size}"
    exact = dict(
        ((y, q), n)
        for y, q, n in duck_for(folder).execute(
            "SELECT year, quarter, COUNT(DISTINCT operator_id) FROM claim_expenses "
            "WHERE operator_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {(r.year, r.quarter): r.operators_est for r in jobs.approx_distinct_operators_by_period(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("size", SIZES)
def test_quantiles_rank_within_one_percent(spark, data_root, size):
    folder = f"{data_root}/{size}"
    con = duck_for(folder)
    groups: dict = {}
    for state, amount in con.execute(
        "SELECT o.state, e.amount FROM claim_expenses e JOIN plan_operators o ON e.operator_id = o.operator_id "
        "WHERE e.amount IS NOT NULL"
    ).fetchall():
        groups.setdefault(state, []).append(amount)
    rows = jobs.approx_amount_quantiles_by_state(spark, folder).collect()
    assert {r.state for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.state])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("size", SIZES)
def test_top_operators_by_rows(spark, data_root, size):
    folder = f"{data_root}/{size}"
    counts = dict(
        duck_for(folder).execute(
            "SELECT operator_id, COUNT(*) FROM claim_expenses WHERE operator_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r.operator_id: r.rows_est for r in jobs.approx_top_operators(spark, folder).collect()}
    for op, c in counts.items():
        if c >= 0.02 * n:
            assert op in got
        if c < 0.005 * n:
            assert op not in got
    for op, est in got.items():
        assert abs(est - counts[op]) <= 0.005 * n
    assert 41307 in got


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_matches_least_squares(spark, data_root, size):
    folder = f"{data_root}/{size}"
    rows = duck_for(folder).execute(
        "SELECT operator_id, year * 4 + CAST(substr(quarter, 1, 1) AS INTEGER) - 1 AS idx, CAST(SUM(amount) AS DOUBLE) "
        "FROM claim_expenses WHERE operator_id IS NOT NULL AND amount IS NOT NULL "
        "AND quarter IN ('1T', '2T', '3T', '4T') GROUP BY operator_id, year, quarter"
    ).fetchall()
    series: dict = {}
    for op, idx, total in rows:
        series.setdefault(op, []).append((idx, total))
    got = {r.operator_id: r for r in jobs.forecast_operator_expense(spark, folder).collect()}
    assert got.keys() == series.keys()
    for op, points in series.items():
        points.sort()
        last = points[-1][0]
        fit = [(i - last, t) for i, t in points]
        r = got[op]
        assert r.quarters == len(fit)
        nxt = last + 1
        assert (r.year, r.quarter) == (nxt // 4, f"{nxt % 4 + 1}T")
        if len(fit) == 1:
            assert r.forecast == pytest.approx(fit[0][1])
        else:
            x = np.array([p[0] for p in fit], dtype=float)
            y = np.array([p[1] for p in fit], dtype=float)
            slope, intercept = np.polyfit(x, y, 1)
            assert r.forecast == pytest.approx(intercept + slope, rel=1e-6, abs=1e-3)
