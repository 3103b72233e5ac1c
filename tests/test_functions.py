"""Column rules on small rows built here, including odd ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import (
    coerce_id,
    format_br_amount,
    is_claim,
    like_contains,
    normalize_name,
    parse_br_amount,
)
from ledgerlake.functions.periods import archive_period, member_period, quarter_end


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_br_amount(spark):
    values = ["1.234,56", "-0,5", "1234.56", "1,005", "R$ 1,00", "nan", "#N/D", "12,5,0", "", None, " 7,10 ", "+3"]
    got = _one(spark, values, parse_br_amount)
    assert got == [
        Decimal("1234.56"), Decimal("-0.50"), Decimal("123456.00"), Decimal("1.01"),
        None, None, None, None, None, None, Decimal("7.10"), Decimal("3.00"),
    ]


def test_coerce_id(spark):
    values = ["041307", " 41307 ", "41307.0", "00123", "123.0", "1e3", "12.5", "abc", "nan", "N/A", "12d", "", None,
              "99999999999999999999"]
    got = _one(spark, values, coerce_id)
    assert got == [41307, 41307, 41307, 123, 123, 1000, None, None, None, None, None, None, None, None]


def test_only_whole_values_are_ids_however_small_the_rest(spark):
    values = ["1e-20", "5.0000000000000000001", "1.50e1", "1.55e1", "-1.2e1", "100e-2", "10e-2", "1e19", "0e99999999999", "92233720368547758.07e2"]
    assert _one(spark, values, coerce_id) == [None, None, 15, None, -12, 1, None, None, 0, 9223372036854775807]


def test_format_br_amount_examples_and_round_trip(spark):
    values = ["1234567.50", "605.19", "-30.00", "0.00", None, "0.01", "-1234.5"]
    got = _one(spark, values, lambda c: format_br_amount(c.cast("decimal(18,2)")))
    assert got == ["1.234.567,50", "605,19", "-30,00", "0,00", "0,00", "0,01", "-1.234,50"]
    for v, text in zip(values, got):
        if v is not None:
            assert Decimal(text.replace(".", "").replace(",", ".")) == Decimal(v)


def test_format_rounds_third_decimal_half_away_from_zero(spark):
    got = _one(spark, ["605.1875", "-0.0005", "2.0004"], lambda c: format_br_amount(c.cast("decimal(18,4)")))
    assert got == ["605,188", "-0,001", "2,00"]


def test_claims_fold_ascii_case_only(spark):
    # made-up account descriptions for the test
    values = ["Eventos conhecidos", "SINISTROS a liquidar", "eventuais", "SINÍSTROS", "sinistro", None, "Receita",
              "evento médico"]
    assert _one(spark, values, is_claim) == [True, True, False, False, True, False, False, True]


def test_normalize_name_is_idempotent(spark):
    values = [" reg_ans ", "Descrição", "\tVALOR\n", "ANO"]
    once = _one(spark, values, normalize_name)
    assert once == ["REG_ANS", "DESCRIÇÃO", "VALOR", "ANO"]
    assert _one(spark, once, normalize_name) == once


@pytest.mark.parametrize(
    "term, expected",
    [
        ("alfa", ["ALFA SAÚDE", "ALFA SAÚDE"]),
        ("SAÚDE", ["ALFA SAÚDE", "ALFA SAÚDE"]),
        ("saúde", []),
        ("_", ["ALFA SAÚDE", "BETA_MED", "ALFA SAÚDE", "gama 100%", "DELTA"]),
        ("", ["ALFA SAÚDE", "BETA_MED", "ALFA SAÚDE", "gama 100%", "DELTA"]),
        ("a%d", ["ALFA SAÚDE", "BETA_MED", "ALFA SAÚDE"]),
        ("\\", []),
        ("100%", ["gama 100%"]),
    ],
)
def test_like_contains(spark, term, expected):
    # made-up operator names for the test
    names = ["ALFA SAÚDE", "BETA_MED", "ALFA SAÚDE", "gama 100%", "DELTA", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = [r.n for r in df.where(like_contains("n", term)).orderBy("i").collect()]
    assert got == expected


def test_periods_from_names(spark):
    df = spark.createDataFrame(
        [("1T2023.zip", "dados/2T 2022.csv"), ("1T 2023.zip", "x.csv"), ("Demonstracoes_Contabeis_3T2021.zip", "a"),
         ("5T2023.zip", "notas 4T2020_b.CSV"), ("leiame.pdf", "1t2023.csv"), (None, "11T20234.csv")],
        "a string, m string",
    )
    ay, aq = archive_period(F.col("a"))
    my, mq = member_period(F.col("m"))
    got = [tuple(r) for r in df.select(ay, aq, my, mq).collect()]
    assert got == [
        (2023, "1T", 2022, "2T"), (2023, "1T", None, None), (2021, "3T", None, None),
        (None, None, 2020, "4T"), (None, None, None, None), (None, None, 2023, "1T"),
    ]


def test_quarter_end_is_next_quarter_start(spark):
    df = spark.createDataFrame([(2023, "1T"), (2023, "4T")], "y int, q string")
    got = [r[0].isoformat() for r in df.select(quarter_end("y", "q")).collect()]
    assert got == ["2023-04-01T00:00:00", "2024-01-01T00:00:00"]
