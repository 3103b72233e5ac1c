"""Laws of operators without a single reference answer: numbering under skew, paging,
restatement merges, documents and registry round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators.lookup import page_operators
from ledgerlake.operators.numbering import number_rows
from ledgerlake.plans import restatements
from ledgerlake.session import fresh_dir
from ledgerlake.sources.registry import registry_lines, scan_registry, write_registry
from ledgerlake.tables import REGISTRY_COLUMNS, Tables


def test_number_rows_matches_a_window_on_a_hot_key(spark):
    # one group holds most rows, so range partitioning must split it
    rows = [(1, i % 97, f"d{i % 13}") for i in range(6000)] + [(g, i, None) for g in range(2, 40) for i in range(30)]
    rows += [(None, 5, "x"), (None, 5, "x"), (7, None, None)]
    df = spark.createDataFrame(rows, "g int, v int, d string")
    order = [F.col("v").desc_nulls_last(), F.col("d").asc_nulls_first()]
    got = number_rows(df, order, by=["g"], partitions=16)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = ["g", "position"]

    def norm(r):
        return (r.g is None, r.g or 0, r.position, r.v is None, r.v or 0, r.d or "")

    assert sorted(map(norm, got.collect())) == sorted(map(norm, want.collect()))
    assert got.groupBy(*key).count().where("count > 1").count() == 0


def test_pages_concatenate_to_the_full_listing(spark, sf001):
    ops = Tables(spark, sf001).plan_operators
    full = page_operators(ops, None, 1, 100).collect()
    total = ops.where(F.col("legal_name").isNotNull()).count()
    pages = []
    page = 1
    while True:
        rows = page_operators(ops, None, page, 7).collect()
        if not rows:
            break
        pages += rows
        page += 1
    assert len(pages) == total
    assert [r.position for r in pages] == list(range(1, total + 1))
    assert pages[: len(full)] == full


@pytest.mark.parametrize("page, limit", [(0, 10), (1, 0), (1, 101), (-1, 5)])
def test_page_bounds_are_rejected(spark, sf0001, page, limit):
    with pytest.raises(ValueError):
        page_operators(Tables(spark, sf0001).plan_operators, None, page, limit)


def test_restatement_merge_in_two_arrivals_equals_one(spark, sf001):
    t = Tables(spark, sf001)
    files = t.statement_files
    cut = files.select(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    early, late = files.where(F.col("landed_at") <= cut), files.where(F.col("landed_at") > cut)
    first = restatements.restatement_totals(t.statement_archives, early, t.ledger_lines)
    second = restatements.restatement_totals(t.statement_archives, late, t.ledger_lines)
    merged = restatements.upsert_restatements(first, second)
    whole = restatements.restatement_totals(t.statement_archives, files, t.ledger_lines)
    assert sorted(merged.collect()) == sorted(whole.collect())
    again = restatements.upsert_restatements(merged, second)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_documents_hold_every_expense_in_history_order(spark, sf0001):
    docs = {r.operator_id: json.loads(r.document) for r in jobs.to_documents(spark, sf0001).collect()}
    hist = jobs.order_history(spark, sf0001)
    counts = {r.operator_id: r["count"] for r in hist.groupBy("operator_id").count().collect()}
    registered = {r.operator_id for r in Tables(spark, sf0001).plan_operators.where("operator_id IS NOT NULL").collect()}
    assert set(docs) == registered
    for op, doc in docs.items():
        assert set(doc) == {"operadora", "despesas"}
        assert len(doc["despesas"]) == counts.get(op, 0)
        for entry in doc["despesas"]:
            assert set(entry) == {"ano", "trimestre", "valor_despesa", "descricao"}
    op = max(counts, key=counts.get)
    if op in docs:
        ordered = hist.where(F.col("operator_id") == op).orderBy("position").collect()
        got = [(e["ano"], e["trimestre"], e["descricao"]) for e in docs[op]["despesas"]]
        assert got == [(r.year, r.quarter, r.description) for r in ordered]


def test_registry_write_then_scan_round_trip(spark, sf0001):
    reg = Tables(spark, sf0001).registry_rows.select(*REGISTRY_COLUMNS)
    path = fresh_dir(spark, "registry-roundtrip")
    write_registry(reg, path)
    assert registry_lines(spark, path).count() == reg.count()
    back = scan_registry(spark, path)
    blank_to_null = reg.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in REGISTRY_COLUMNS])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, blank_to_null.collect()), key=str)


def test_strict_registry_scan_fails_on_overlong_lines(spark):
    # made-up registry text for the test, with one line holding a surplus field
    path = fresh_dir(spark, "registry-strict")
    spark.createDataFrame([("registro_ans;razao_social",), ("1;A",), ("2;B;extra",)], "v string").coalesce(1).write.text(path)
    assert [r.registro_ans for r in scan_registry(spark, path).collect()] == ["1"]
    with pytest.raises(Exception):
        scan_registry(spark, path, strict=True).collect()


def test_current_totals_rerun_writes_the_same_version(spark, sf0001):
    t = Tables(spark, sf0001)
    updates = restatements.restatement_totals(t.statement_archives, t.statement_files, t.ledger_lines)
    table = fresh_dir(spark, "current-totals-test")
    first = sorted(restatements.upsert_current_table(spark, table, updates).collect())
    second = sorted(restatements.upsert_current_table(spark, table, updates).collect())
    assert first == second
    assert sorted(r.version for r in spark.read.parquet(table).select("version").distinct().collect()) == [0, 1]


def test_merging_the_same_export_again_changes_nothing(spark, sf0001):
    from ledgerlake.operators import registry
    from ledgerlake.plans import warehouse

    t = Tables(spark, sf0001)
    conformed = warehouse.conform_operators(t.registry_rows)
    merge = registry.merge_operator_registry(conformed, t.plan_operators)
    dimension = registry.merged_dimension(merge)
    again = registry.merge_operator_registry(conformed, dimension)
    actions = {r.action for r in again.collect()}
    assert actions <= {"unchanged", "kept", "conflict"}
    conflicts_before = {r.operator_id for r in merge.where("action = 'conflict'").collect()}
    conflicts_after = {r.operator_id for r in again.where("action = 'conflict'").collect()}
    assert conflicts_after <= conflicts_before


def test_facts_can_take_the_period_their_file_declares(spark, sf0001):
    from ledgerlake.plans.consolidate import consolidate
    from ledgerlake.plans.warehouse import conform_expenses
    from ledgerlake.sources.archives import derive_period_from_file

    t = Tables(spark, sf0001)
    c = consolidate(t.statement_archives, t.statement_files, t.ledger_lines)
    periods = derive_period_from_file(t.statement_archives, t.statement_files)
    declared = {r.file_id: (r.year, r.quarter) for r in periods.where("year IS NOT NULL").collect()}
    plain = {(r.file_id, r.line_no): r for r in conform_expenses(c, keep_keys=True).collect()}
    dated = conform_expenses(c, periods, keep_keys=True).collect()
    assert len(dated) == len(plain)
    assert declared
    for r in dated:
        base = plain[(r.file_id, r.line_no)]
        want = declared.get(r.file_id, (base.year, base.quarter))
        assert (r.year, r.quarter) == want
        assert (r.operator_id, r.amount, r.source_file) == (base.operator_id, base.amount, base.source_file)


def test_document_pages_concatenate_to_the_whole_document(spark, sf0001):
    from ledgerlake.operators.lookup import to_document_pages

    t = Tables(spark, sf0001)
    whole = {r.operator_id: json.loads(r.document) for r in jobs.to_documents(spark, sf0001).collect()}
    pages: dict = {}
    for r in to_document_pages(t.claim_expenses, t.plan_operators, page_size=3).collect():
        pages.setdefault(r.operator_id, []).append((r.page, json.loads(r.document)))
    assert pages.keys() == whole.keys()
    for op, parts in pages.items():
        parts.sort(key=lambda p: p[0])
        assert [p for p, _ in parts] == list(range(1, len(parts) + 1))
        assert all(len(d["despesas"]) <= 3 for _, d in parts)
        joined = [e for _, d in parts for e in d["despesas"]]
        assert joined == whole[op]["despesas"]
        assert {d["operadora"] for _, d in parts} == {whole[op]["operadora"]}


def test_no_ledger_file_when_no_file_qualifies(spark, sf0001):
    import os

    from ledgerlake.plans.consolidate import consolidate, write_consolidation

    t = Tables(spark, sf0001)
    none = t.statement_files.where("file_id < 0")
    c = consolidate(t.statement_archives, none, t.ledger_lines)
    out = fresh_dir(spark, "consolidation-empty")
    written = write_consolidation(c, out)
    assert c.file_count == 0 and "ledger" not in written
    assert not os.path.exists(os.path.join(out, "ledger"))
    assert spark.read.parquet(written["periods"]).count() > 0


def test_validation_splits_accepted_and_quarantined_lines(spark, sf0001):
    from ledgerlake.operators import ledger

    t = Tables(spark, sf0001)
    validated = ledger.validated_lines(t.statement_files, t.ledger_lines)
    written = ledger.write_validation(validated, fresh_dir(spark, "validation-test"))
    lines = spark.read.parquet(written["lines"])
    assert lines.where("outcome = 'accepted' AND status <> 'ok'").count() == 0
    assert lines.where("outcome = 'quarantined' AND status = 'ok'").count() == 0
    assert lines.count() == validated.count()
    summary = spark.read.parquet(written["summary"])
    assert summary.agg(F.sum("lines")).first()[0] == lines.count()


def test_identity_groups_match_union_find_on_long_chains(spark):
    from ledgerlake.operators.registry import operator_identity_groups

    # made-up registry rows for the test: a chain of 60 ids linked pair by pair, 150 ids
    # sharing one tax number, ids with blank or missing tax numbers and a repeated row
    rows = [(str(1000 + i), f"{i:014d}") for i in range(60)] + [(str(1000 + i + 1), f"{i:014d}") for i in range(59)]
    rows += [(f" {5000 + i} ", "11.111.111/0001-11") for i in range(150)]
    rows += [("9001", ""), ("9002", None), ("9002", None), ("abc", "22222222000122"), ("9003.0", "22222222000122")]
    schema = "registro_ans string, cnpj string"
    got = {r.operator_id: (r.group_id, r.group_size) for r in operator_identity_groups(spark.createDataFrame(rows, schema)).collect()}

    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_tax: dict = {}
    for reg, cnpj in rows:
        text = reg.strip()
        if not text.replace(".0", "").isdigit():
            continue
        i = int(float(text))
        find(i)
        digits = "".join(ch for ch in (cnpj or "") if ch.isdigit())
        if digits:
            by_tax.setdefault(digits, []).append(i)
    for ids in by_tax.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict = {}
    for i in parent:
        groups.setdefault(find(i), set()).add(i)
    want = {i: (min(groups[find(i)]), len(groups[find(i)])) for i in parent}
    assert got == want


def test_enrichment_keeps_row_count_with_unique_registry_keys(spark, sf0001):
    from ledgerlake.functions.keys import coerce_id
    from ledgerlake.plans.consolidate import consolidate
    from ledgerlake.plans.report import enrich_expenses

    t = Tables(spark, sf0001)
    ledger = consolidate(t.statement_archives, t.statement_files, t.ledger_lines).ledger
    unique = (
        t.registry_rows.withColumn("_k", coerce_id("registro_ans"))
        .dropDuplicates(["_k"])
        .drop("_k")
    )
    assert enrich_expenses(ledger, unique).count() == ledger.count()


@pytest.mark.parametrize(
    "name", ["operator_stats", "period_totals", "above_market_quarters", "consolidate", "aggregate_report", "order_history"]
)
def test_repartitioning_the_inputs_changes_no_result(spark, sf0001, name, monkeypatch):
    from tests.compare import spark_rows

    plain = spark_rows(getattr(jobs, name)(spark, sf0001))
    original = Tables.__getattr__

    def shuffled(self, table):
        return original(self, table).repartition(7)

    monkeypatch.setattr(Tables, "__getattr__", shuffled)
    assert spark_rows(getattr(jobs, name)(spark, sf0001)) == plain
