"""Registry checks, restatements and incremental claim lines against reference SQL."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.operators import analytics, registry
from ledgerlake.plans import consolidate_sql as q
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "registry_quality_report": (jobs.registry_quality_report, registry.REGISTRY_QUALITY_REPORT_SQL),
    "merge_operator_registry": (jobs.merge_operator_registry, registry.MERGE_OPERATOR_REGISTRY_SQL),
    "operator_identity_groups": (jobs.operator_identity_groups, registry.OPERATOR_IDENTITY_GROUPS_SQL),
    "upsert_restatements": (jobs.upsert_restatements, q.UPSERT_RESTATEMENTS_SQL),
    "filter_positive": (jobs.filter_positive, analytics.FILTER_POSITIVE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, size):
    folder = f"{data_root}/{size}"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck_for(folder), sql)
