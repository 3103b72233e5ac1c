"""Golden cases on small hand-written tables: a registry, typed expenses and two raw ledgers
with different layouts, and the values every stage must give for them.

All operator names, registrations, descriptions and amounts below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import analytics, lookup
from ledgerlake.plans.consolidate import consolidate, union_ledgers
from ledgerlake.plans.report import aggregate_report
from ledgerlake.plans.warehouse import conform_expenses, conform_operators

REGISTRY = [
    ("101", "ALFA SAÚDE", "00.000.000/1000-00", "SP", "Cooperativa Médica"),
    ("102", "BETA_MED", "00.000.000/1001-00", "RJ", "Cooperativa Médica"),
    ("103", "ALFA SAÚDE", "00.000.000/1002-00", "MG", "Cooperativa Médica"),
    ("104", "gama 100%", "00.000.000/1003-00", None, "Cooperativa Médica"),
    ("105", "DELTA", "00.000.000/1004-00", "SP", "Cooperativa Médica"),
]
REGISTRY_SCHEMA = "Registro_ANS string, Razao_Social string, CNPJ string, UF string, Modalidade string"

EXPENSES = [
    (101, 2023, "1T", "100.00"), (101, 2023, "1T", "300.00"), (101, 2023, "3T", "600.00"),
    (102, 2023, "1T", "200.00"), (102, 2023, "3T", "100.00"), (102, 2022, "2T", "800.00"),
    (102, 2022, "2T", "900.00"), (103, 2023, "1T", None), (103, 2023, "3T", "50.00"),
    (104, 2023, "1T", "-30.00"), (105, 2023, "1T", "40.00"), (105, 2023, "2T", "10.00"),
    (999, 2023, "1T", "590.00"),
]


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA)


@pytest.fixture(scope="module")
def operators(registry):
    return conform_operators(registry)


@pytest.fixture(scope="module")
def expenses(spark):
    rows = [(o, y, q, None if a is None else Decimal(a), "DESPESA ASSISTENCIAL", None) for o, y, q, a in EXPENSES]
    schema = "operator_id bigint, year int, quarter string, amount decimal(18,2), description string, source_file string"
    return spark.createDataFrame(rows, schema)


def d(x):
    return None if x is None else Decimal(x)


def test_overall_stats(expenses):
    r = analytics.overall_stats(expenses).first()
    assert (r.total, r.mean) == (Decimal("3660.00"), 305.0)


def test_growth(expenses, operators):
    got = [(r.operator_id, r.t1, r.t3, r.growth) for r in analytics.top_growth(expenses, operators).orderBy("rank").collect()]
    assert got == [(101, d("400.00"), d("600.00"), 50.0), (102, d("200.00"), d("100.00"), -50.0), (105, d("40.00"), d("0.00"), -100.0)]


def test_market_mean(expenses):
    got = {r.quarter: r.mean for r in analytics.market_mean(expenses).collect()}
    assert got == {"1T": 200.0, "2T": 570.0, "3T": 250.0}


def test_state_distribution(expenses, operators):
    got = [(r.state, r.total, r.mean) for r in analytics.state_distribution(expenses, operators).orderBy("rank").collect()]
    assert got == [("RJ", d("2000.00"), 500.0), ("SP", d("1050.00"), 210.0), ("MG", d("50.00"), 50.0), (None, d("-30.00"), -30.0)]


def test_above_market_counts_rows_not_quarters(expenses, operators):
    got = sorted((r.operator_id, r.above) for r in analytics.above_market_operators(expenses, operators).collect())
    assert got == [(101, 2), (102, 2)]
    quarters = {r.operator_id: r.quarters for r in analytics.above_market_quarters(expenses, operators).collect()}
    assert quarters == {101: 2}


def test_top_operators_merge_shared_names(expenses, operators):
    got = [(r.legal_name, r.state, r.total) for r in analytics.top_operators(expenses, operators).orderBy("rank").collect()]
    assert got == [
        ("BETA_MED", "RJ", d("2000.00")), ("ALFA SAÚDE", "MG", d("1050.00")),
        ("DELTA", "SP", d("50.00")), ("gama 100%", None, d("-30.00")),
    ]


def test_history_of_an_unregistered_id_is_not_found(expenses, operators):
    assert lookup.operator_history(expenses, operators, 999).count() == 0
    assert lookup.operator_history(expenses, operators, 101).count() == 3


@pytest.mark.parametrize(
    "term, ids",
    [
        ("alfa", [101, 103]), ("SAÚDE", [101, 103]), ("saúde", []), ("_", [101, 103, 102, 105, 104]),
        ("", [101, 103, 102, 105, 104]), ("a%d", [101, 103, 102]), ("\\", []),
    ],
)
def test_search_and_listing(operators, term, ids):
    got = [r.operator_id for r in lookup.page_operators(operators, term, 1, 100).orderBy("position").collect()]
    assert got == ids


def test_second_page(operators):
    assert [r.operator_id for r in lookup.page_operators(operators, None, 2, 2).orderBy("position").collect()] == [102, 105]


# Two raw ledgers with different layouts and a file without a description column.
FIRST = [" reg_ans ", "Descricao", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]
FIRST_LINES = [
    ["101", "Eventos conhecidos", "1.000,00", "9,00"], ["101", "SINISTROS a liquidar", "500,50", "9,00"],
    ["102", "evento médico", "200,00", "9,00"], ["102", "Receita", "999,00", "9,00"], ["103", "", "50,00", "9,00"],
    ["104", "Eventos", "-30,00", "9,00"], ["999", "Eventos", "70,00", "9,00"], ["101", "Eventos", "abc", "9,00"],
    ["101", "Eventos", "1,00", "9,00", "extra"], ["103", "Eventos"],
]
SECOND = ["DESCRICAO", "REG_ANS", "VL_SALDO_INICIAL", "OBS"]
SECOND_LINES = [["Eventos", "101", "3.001,00", "x"], ["Sinistro", "102", "100,00", "y"], ["Eventos", "103", "0,00", "z"]]


@pytest.fixture(scope="module")
def ledger_tables(spark):
    import datetime as dt

    when = dt.datetime(2023, 5, 1)
    files = spark.createDataFrame(
        [
            (1, None, "1T2023.csv", "ISO-8859-1", FIRST, when),
            (2, None, "sub/3T 2023+a.CSV", "ISO-8859-1", SECOND, when),
            (3, None, "notes.csv", "ISO-8859-1", ["A", "B"], when),
        ],
        "file_id bigint, archive_id bigint, member_path string, encoding string, header array<string>, landed_at timestamp",
    )
    rows = [(1, i, f) for i, f in enumerate(FIRST_LINES, 1)] + [(2, i, f) for i, f in enumerate(SECOND_LINES, 1)] + [(3, 1, ["1", "2"])]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, fields array<string>")
    archives = spark.createDataFrame([], "archive_id bigint, path string, size_bytes bigint, is_valid boolean, landed_at timestamp")
    return consolidate(archives, files, lines)


def test_consolidation_rows_and_columns(ledger_tables):
    assert ledger_tables.ledger.count() == 10
    assert ledger_tables.union_columns == ["REG_ANS", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL", "ARQUIVO_ORIGEM", "OBS"]
    files = sorted(r.source_file for r in ledger_tables.ledger.select("source_file").distinct().collect())
    assert files == ["1T2023.csv", "3T 2023+a.CSV"]
    skipped = {r.member_path: r.reason for r in ledger_tables.skipped.collect()}
    assert skipped == {"notes.csv": "no_description"}


def test_amounts_come_from_the_first_saldo_column(ledger_tables):
    r = analytics.overall_stats(ledger_tables.ledger).first()
    assert (r.total, r.mean) == (Decimal("4841.50"), 605.1875)
    assert ledger_tables.ledger.where("amount IS NOT NULL").count() == 8


def test_union_keeps_every_column(ledger_tables):
    rows = union_ledgers(ledger_tables).collect()
    assert len(rows) == 10
    second = [r for r in rows if r.file_id == 2]
    assert all(r.values[4] == "3T 2023+a.CSV" and r.values[3] is None for r in second)


def test_report(ledger_tables, registry):
    got = [
        (r.legal_name, r.state, r.total, r.mean, None if r.stddev is None else round(r.stddev, 4))
        for r in aggregate_report(ledger_tables.ledger, registry).orderBy("rank").collect()
    ]
    assert got == [
        ("ALFA SAÚDE", "SP", d("4501.50"), 1500.5, 1323.2537),
        ("BETA_MED", "RJ", d("300.00"), 150.0, 70.7107),
        ("OPERADORA DESCONHECIDA", "ND", d("70.00"), 70.0, None),
    ]


def test_loaded_facts_default_to_the_first_quarter(ledger_tables, operators):
    facts = conform_expenses(ledger_tables)
    assert {(r.year, r.quarter) for r in facts.collect()} == {(2023, "1T")}
    growth = sorted((r.operator_id, r.growth) for r in analytics.top_growth(facts, operators).collect())
    assert growth == [(101, -100.0), (102, -100.0)]
    above = sorted((r.operator_id, r.above) for r in analytics.above_market_operators(facts, operators).collect())
    assert above == [(101, 2)]


def test_registry_defaults_apply_to_absent_columns(spark, registry):
    no_state = conform_operators(registry.drop("UF")).collect()
    assert {r.state for r in no_state} == {"ND"}
    bare = conform_operators(registry.drop("CNPJ", "Modalidade")).collect()
    assert {(r.tax_id, r.modality) for r in bare} == {("000000", "Desconhecida")}
    assert conform_operators(registry.drop("Razao_Social")) is None


def test_repeated_registry_rows_multiply_report_lines(spark, ledger_tables, registry):
    doubled = registry.unionByName(registry.where("Registro_ANS = '102'"))
    got = {(r.legal_name, r.state): r.total for r in aggregate_report(ledger_tables.ledger, doubled).collect()}
    assert got[("BETA_MED", "RJ")] == Decimal("600.00")


def test_blank_registry_key_matches_blank_ledger_keys_only_in_enrichment(spark, ledger_tables, registry):
    from ledgerlake.functions.keys import coerce_id
    from ledgerlake.plans.report import enrich_expenses

    blank = spark.createDataFrame([(" ", "SEM REGISTRO", None, "SP", None)], REGISTRY_SCHEMA)
    extra = spark.createDataFrame([(1, 99, "1T2023.csv", "", "Eventos", Decimal("5.00"))], ledger_tables.ledger.schema)
    ledger = ledger_tables.ledger.unionByName(extra)
    enriched = enrich_expenses(ledger, registry.unionByName(blank))
    assert enriched.where("line_no = 99").first().legal_name == "SEM REGISTRO"
    facts = ledger.select(coerce_id("registration").alias("operator_id"), "amount")
    dim = conform_operators(registry.unionByName(blank))
    assert analytics.join_operators(
        facts.withColumn("year", F.lit(2023)).withColumn("quarter", F.lit("1T")), dim
    ).where("operator_id IS NULL").count() == 0


def test_archive_choice_per_period(spark):
    from ledgerlake.sources.archives import expand_archives, select_period_archives
    import datetime as dt

    when = dt.datetime(2023, 6, 1)
    archives = spark.createDataFrame(
        [
            (1, "root/2023/1T2023.zip", 10, True, when), (2, "root/2023/1T 2023.zip", 10, True, when),
            (3, "root/2023/3T2023.zip", 10, False, when), (4, "root/2023/Demonstracoes_Contabeis_3T2023.zip", 10, True, when),
        ],
        "archive_id bigint, path string, size_bytes bigint, is_valid boolean, landed_at timestamp",
    )
    got = {r.quarter: (r.path, r.status) for r in select_period_archives(archives, [2023], [1, 2, 3]).collect()}
    assert got == {
        "1T": ("root/2023/1T2023.zip", "chosen"),
        "2T": (None, "missing"),
        "3T": ("root/2023/Demonstracoes_Contabeis_3T2023.zip", "chosen"),
    }
    files = spark.createDataFrame([], "file_id bigint, archive_id bigint, member_path string")
    status = {r.archive_id: r.status for r in expand_archives(archives, files).collect()}
    assert status == {1: "empty", 2: "empty", 3: "corrupt", 4: "empty"}
