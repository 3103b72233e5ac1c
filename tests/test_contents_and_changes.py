"""Roles and number formats from contents, loading by changes, the registry over time, and trailing figures."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.functions.keys import coerce_id
from ledgerlake.operators import number_formats
from ledgerlake.plans import by_content, operator_history, sync, trailing, warehouse
from ledgerlake.plans.restatements import claim_lines_per_file
from ledgerlake.session import fresh_dir
from ledgerlake.tables import EXPENSES_SCHEMA, Tables
from tests.compare import assert_same
from tests.conftest import duck_for

FILES = "file_id bigint, archive_id bigint, member_path string, header array<string>, landed_at timestamp"
LINES = "file_id bigint, line_no int, fields array<string>"
ARCHIVES = "archive_id bigint, path string, is_valid boolean"
LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("query, sql", [
    (jobs.amounts_by_evidence, number_formats.AMOUNTS_BY_EVIDENCE_SQL),
    (jobs.trailing_year_stats, trailing.TRAILING_YEAR_STATS_SQL),
])
def test_results_equal_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck_for(sf001), sql)


def test_other_header_names_change_no_role(spark, sf001):
    t = Tables(spark, sf001)
    unnamed = t.statement_files.withColumn("header", F.transform("header", lambda _: F.lit("?")))
    known = t.registry_rows.select(coerce_id("registro_ans").alias("operator_id"))
    roles = by_content.roles_by_content(unnamed, by_content.profile_columns(unnamed, t.ledger_lines, known))
    found = {tuple(r) for r in by_content.consolidate_by_content(unnamed, t.ledger_lines, roles).collect()}
    named = claim_lines_per_file(t.statement_files, t.ledger_lines).select("file_id", "line_no", "registration", "amount")
    expected = {tuple(r) for r in named.collect()}
    assert len(found & expected) >= 0.95 * max(len(found), len(expected))


def test_roles_follow_contents_in_any_order(spark):
    """Made-up lines: the column of plan kinds is text too, years are no amounts, and codes are no registrations."""
    rows = [("Evento - terapias" if i % 2 else "Tributos", "INDIVIDUAL", "2023", str(400000 + i), "411111", f"{i}.000,{i:02}") for i in range(10, 40)]
    files, lines = [(9, None, "notes.csv", ["A", "B"], LANDED), (10, None, "empty.csv", ["A"], LANDED)], [(9, 1, ["1", "2"]), (9, 2, ["", "3"])]
    orders = [(0, 1, 2, 3, 4, 5), (5, 4, 3, 2, 1, 0), (1, 3, 5, 0, 2, 4)]
    for n, order in enumerate(orders):
        files.append((n, None, "x.csv", ["?"] * 6, LANDED))
        lines += [(n, i, [row[c] for c in order]) for i, row in enumerate(rows)]
    files, lines = spark.createDataFrame(files, FILES), spark.createDataFrame(lines, LINES)
    known = spark.createDataFrame([(400000 + i,) for i in range(60)], "operator_id bigint")
    roles = {r.file_id: r for r in by_content.roles_by_content(files, by_content.profile_columns(files, lines, known)).collect()}
    for n, order in enumerate(orders):
        assert (roles[n].desc_pos, roles[n].reg_pos, roles[n].amount_pos) == tuple(order.index(c) + 1 for c in (0, 3, 5))
    assert not roles[9].fits and not roles[10].fits


def test_swapped_marks_swap_the_evidence_and_keep_totals(spark, sf0001):
    t = Tables(spark, sf0001)
    swapped = t.ledger_lines.withColumn("fields", F.transform("fields", lambda text: F.translate(text, ".,", ",.")))
    here, there = ({(r.file_id, r.position): r for r in number_formats.amount_formats(t.statement_files, lines).collect()} for lines in (t.ledger_lines, swapped))
    assert here.keys() == there.keys()
    for key, own in here.items():
        assert (own.comma, own.point, own.unread) == (there[key].point, there[key].comma, there[key].unread)
        assert own.comma == own.point or own.total == there[key].total
    formats = number_formats.amount_formats(t.statement_files, t.ledger_lines)
    read = number_formats.amounts_by_format(t.statement_files, t.ledger_lines, formats).groupBy("file_id", "position").agg(F.sum("amount").alias("total"))
    assert {(r.file_id, r.position): r.total for r in read.collect()} == {key: own.total for key, own in here.items()}


def stored_files(spark, contents: dict[int, tuple[str, list[list[str]]]]):
    """Made-up storage: per file id its name and lines."""
    files = [(i, None, name, ["REG_ANS", "DESCRICAO", "VALOR"], LANDED) for i, (name, _) in contents.items()]
    lines = [(i, n, fields) for i, (_, own) in contents.items() for n, fields in enumerate(own, 1)]
    return spark.createDataFrame([], ARCHIVES), spark.createDataFrame(files, FILES), spark.createDataFrame(lines, LINES)


def test_only_changed_quarters_are_rewritten(spark):
    def claims(*amounts: str) -> list[list[str]]:
        return [["41307", "Evento", amount] for amount in amounts]

    def contents_of(target):
        facts = warehouse.current_expenses(spark, target).groupBy("year", "quarter").agg(F.sort_array(F.collect_list("amount")).alias("amounts"))
        return {(r.year, r.quarter): [str(a) for a in r.amounts] for r in facts.collect()}

    storage = {1: ("1T2023.csv", claims("1,00", "2,00")), 2: ("2T2023.csv", claims("3,00")), 3: ("3T2023.csv", claims("4,00")), 4: ("4T2023.csv", claims("5,00", "5,00"))}
    target = fresh_dir(spark, "warehouse")
    first = sync.sync_warehouse(spark, *stored_files(spark, storage), target).collect()
    assert [(r.added, r.changed, r.removed, r.rewritten) for r in first] == [(1, 0, 0, True)] * 4
    before = {os.path.join(folder, name) for folder, _, names in os.walk(os.path.join(target, "expenses")) for name in names}
    times = {path: os.stat(path).st_mtime_ns for path in before}

    storage |= {1: ("1T2023.csv", claims("1,00", "2,50")), 5: ("2T2023 b.csv", claims("", "7,00"))}
    del storage[3]
    changes = {r.quarter: tuple(r)[2:] for r in sync.sync_warehouse(spark, *stored_files(spark, storage), target).collect()}
    assert changes == {
        "1T": (0, 1, 0, True, 2, Decimal("3.50")),
        "2T": (1, 0, 0, True, 3, Decimal("10.00")),
        "3T": (0, 0, 1, True, 0, None),
        "4T": (0, 0, 0, False, 2, Decimal("10.00")),
    }
    assert contents_of(target) == {(2023, "1T"): ["1.00", "2.50"], (2023, "2T"): ["3.00", "7.00"], (2023, "4T"): ["5.00", "5.00"]}
    assert {path: os.stat(path).st_mtime_ns for path in before} == times
    version = warehouse.current_version(spark, target, "expenses")
    again = sync.sync_warehouse(spark, *stored_files(spark, storage), target)
    assert again.where("rewritten").count() == 0 and warehouse.current_version(spark, target, "expenses") == version
    del storage[1], storage[2], storage[5]  # all that is left of the touched quarters is nothing
    sync.sync_warehouse(spark, *stored_files(spark, storage), target)
    assert contents_of(target) == {(2023, "4T"): ["5.00", "5.00"]}


def test_expenses_meet_the_registry_of_their_quarter(spark):
    rng = random.Random(6)
    schema = "operator_id bigint, tax_id string, legal_name string, state string, modality string"
    exports = {
        start: [(rng.choice([None, *range(8)]), None, rng.choice(["A", "B", None]), rng.choice(["SP", None]), "m") for _ in range(8)] for start in (8076, 8080, 8081, 8090)
    }
    target, seen = fresh_dir(spark, "warehouse"), {}
    for start, rows in exports.items():
        history = operator_history.merge_into_history(spark, target, spark.createDataFrame(rows, schema), start)
        for operator in {r[0] for r in rows} - {None}:
            entries = [(r[2], r[1], r[3], r[4]) for r in rows if r[0] == operator]
            seen[operator, start] = min(entries, key=lambda e: [(x is not None, x or "") for x in e])
    runs = sorted(map(str, history.collect()))
    again = operator_history.merge_into_history(spark, target, spark.createDataFrame(exports[8090], schema), 8090)
    assert sorted(map(str, again.collect())) == runs
    expenses = [(rng.choice([None, *range(10)]), rng.randint(2018, 2023), rng.choice(["1T", "2T", "3T", "4T", " 2t", None]), Decimal(f"{i}.00")) for i in range(200)]
    facts = spark.createDataFrame(expenses, "operator_id bigint, year int, quarter string, amount decimal(18,2)")
    expected = []
    for operator, year, quarter, amount in expenses:
        index = year * 4 + (int(quarter[0]) - 1 if quarter in ("1T", "2T", "3T", "4T") else 0)
        valid = [start for start in exports if start <= index and (operator, start) in seen]
        name, _, state, _ = seen[operator, max(valid)] if valid else (None,) * 4
        expected.append((operator, year, quarter, amount, name or "OPERADORA DESCONHECIDA", state or "ND"))
    assert sorted(map(str, map(tuple, operator_history.expenses_as_registered(facts, history).collect()))) == sorted(map(str, expected))


def test_reloading_a_quarter_recomputes_only_its_figures(spark):
    def facts(rows):
        return spark.createDataFrame([(1, y, q, Decimal(a), "d", None) for y, q, a in rows], EXPENSES_SCHEMA)

    rows = [(2022, "4T", "10.00"), (2023, "1T", "20.00"), (2023, "1T", "40.00"), (2023, "3T", "5.00")]
    target = fresh_dir(spark, "warehouse")
    trailing.store_quarter_figures(spark, target, facts(rows))
    rows[1] = (2023, "1T", "80.00")
    figures = trailing.store_quarter_figures(spark, target, facts(rows), [(2023, "1T")])
    newest = warehouse.published_versions(spark, target, trailing.FIGURES)[0]
    assert (newest.year, newest.quarter) == (2023, "1T") and warehouse.read_published(spark, newest.path, trailing.FIGURES).count() == 1
    last = {(r.year, r.quarter): r for r in trailing.trailing_year_stats(figures).collect()}[2023, "3T"]
    amounts = [10.0, 80.0, 40.0, 5.0]
    assert (last.rows, float(last.total)) == (4, sum(amounts)) and last.stddev == pytest.approx(statistics.stdev(amounts))
    assert trailing.trailing_year_stats(trailing.quarter_figures(facts([]))).count() == 0
