"""Publishing, loading and the resumable refresh: outputs, reruns and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerlake import jobs
from ledgerlake.plans import consolidate_sql as q
from ledgerlake.plans import warehouse
from ledgerlake.plans.refresh import refresh_all
from ledgerlake.session import fresh_dir
from ledgerlake.tables import EXPENSES_SCHEMA, Tables
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for

CASES = {
    "publish_tables": (jobs.publish_tables, q.PUBLISH_TABLES_SQL),
    "load_warehouse": (jobs.load_warehouse, q.LOAD_WAREHOUSE_SQL),
    "refresh_all": (jobs.refresh_all, q.REFRESH_ALL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, size):
    folder = f"{data_root}/{size}"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck_for(folder), sql)


def test_publish_registers_views_and_rerun_is_identical(spark, sf0001):
    first = spark_rows(jobs.publish_tables(spark, sf0001))
    assert spark.sql("SELECT COUNT(*) FROM expenses").first()[0] == Tables(spark, sf0001).claim_expenses.count()
    assert spark_rows(jobs.publish_tables(spark, sf0001)) == first


def test_refresh_resumes_after_a_stop(spark, sf0001):
    t = Tables(spark, sf0001)
    work = fresh_dir(spark, "refresh-test")
    full = spark_rows(refresh_all(spark, t.statement_archives, t.statement_files, t.ledger_lines, t.registry_rows, work))
    # a stop during the last stage: its manifest is gone, earlier outputs are intact
    manifest = os.path.join(work, "_stages", "warehouse")
    for name in os.listdir(manifest):
        os.remove(os.path.join(manifest, name))
    os.rmdir(manifest)
    again = spark_rows(refresh_all(spark, t.statement_archives, t.statement_files, t.ledger_lines, t.registry_rows, work))
    assert again == full
    assert os.path.exists(os.path.join(work, "consolidated"))
    assert os.path.exists(os.path.join(work, "report"))


def test_reloading_quarters_in_either_order_gives_the_same_table(spark):
    others = [" 3T", "3t", "", None]
    old = spark.createDataFrame([(1, 2023, quarter, None, "old", None) for quarter in ["1T", "3T", *others]], EXPENSES_SCHEMA)
    stored = spark.createDataFrame([(2, 2023, quarter, None, "new", None) for quarter in ["1T", "3T", "3T"]], EXPENSES_SCHEMA)
    expected = Counter({(quarter, "old"): 1 for quarter in others} | {("1T", "new"): 1, ("3T", "new"): 2})
    for quarters in (["3T", "1T"], ["1T", "3T", "3T"]):
        target = fresh_dir(spark, "warehouse")
        warehouse.publish_tables(spark, None, old, target)
        for quarter in quarters:
            assert warehouse.reload_quarter(spark, stored, target, 2023, quarter) > 0
        assert warehouse.reload_quarter(spark, stored, target, 2023, "3t") == 0  # nothing stored: its row stays
        rows = warehouse.current_expenses(spark, target).collect()
        assert Counter((r.quarter, r.description) for r in rows) == expected
