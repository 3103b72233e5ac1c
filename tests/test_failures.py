"""What jobs leave behind when part of them fails, and inputs that are damaged or unusual."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import decimal_comma_text
from ledgerlake.operators import registry
from ledgerlake.plans import restatements, warehouse
from ledgerlake.session import fresh_dir
from ledgerlake.sources.delimited import scan_decimal_comma, write_decimal_comma
from ledgerlake.sources.registry import scan_registry
from ledgerlake.sources.storage import ingest_statement_store
from ledgerlake.tables import Tables


def failing(df):
    """``df`` whose rows cannot be computed."""
    return df.withColumn(df.columns[0], F.raise_error(F.lit("broken")).cast(df.schema[0].dataType))


@pytest.mark.parametrize("broken", ["operators", "expenses"])
def test_failed_write_keeps_the_previous_version_and_the_other_table(spark, sf0001, broken):
    t, target = Tables(spark, sf0001), fresh_dir(spark, "warehouse")
    tables = {"operators": t.plan_operators, "expenses": t.claim_expenses}
    warehouse.publish_tables(spark, *tables.values(), target)
    other = {"operators": "expenses", "expenses": "operators"}[broken]
    with pytest.raises(warehouse.PublishError) as failure:
        warehouse.publish_tables(spark, *(tables | {broken: failing(tables[broken])}).values(), target)
    assert set(failure.value.written) == {other}
    assert warehouse.current_version(spark, target, other)[0] == 2
    version, path = warehouse.current_version(spark, target, broken)
    assert version == 1
    assert warehouse.read_published(spark, path, broken).count() == tables[broken].count()
    counts = {r.stage: r.rows for r in warehouse.published_counts(spark, failure.value.written).collect()}
    assert counts[f"{broken}_loaded"] == 0 and counts[f"{other}_loaded"] > 0


def test_empty_and_missing_quarters_stay_apart(spark, sf0001):
    schema = Tables(spark, sf0001).claim_expenses.schema
    rows = [(1, 2023, "", None, "a", None), (1, 2023, None, None, "b", None), (1, 2023, "1T", None, "c", None)]
    path = warehouse.publish_tables(spark, None, spark.createDataFrame(rows, schema), fresh_dir(spark, "warehouse"))["expenses"]
    got = {r.description: r.quarter for r in warehouse.read_published(spark, path, "expenses").collect()}
    assert got == {"a": "", "b": None, "c": "1T"}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_merging_an_export_again_changes_nothing(spark, data_root, size):
    t = Tables(spark, f"{data_root}/{size}")
    conformed = warehouse.conform_operators(t.registry_rows)
    first = registry.merge_operator_registry(conformed, t.plan_operators)
    quarantined = registry.conflicting_rows(first, conformed, t.plan_operators)
    known = registry.known_dimension(registry.merged_dimension(first), quarantined)
    actions = {r.operator_id: r.action for r in first.collect()}
    again = {r.operator_id: r.action for r in registry.merge_operator_registry(conformed, known).collect()}
    assert again == {i: {"insert": "unchanged", "update": "unchanged"}.get(a, a) for i, a in actions.items()}


def test_a_file_found_later_marks_the_total_as_restated(spark):
    names = "operator_id bigint, year int, quarter string, file_id bigint, lines bigint, total decimal(38,2), restated boolean, landed_at timestamp"
    row = spark.createDataFrame([(1, 2023, "1T", 5, 2, None, False, None)], names)
    now = row.withColumn("restated", F.lit(True))  # the same winner, now one of two files
    assert restatements.upsert_restatements(row, now).first().restated is True


def test_line_breaks_and_large_numbers_survive_the_text_export(spark):
    path = fresh_dir(spark, "text")
    rows = [(1, 1, "f", "r", "two\nlines; \"quoted\"", 1.5), (1, 2, "f", "r", "b", 2.0)]
    write_decimal_comma(spark.createDataFrame(rows, "file_id bigint, line_no int, source_file string, registration string, description string, amount double"), path)
    back = scan_decimal_comma(spark, path).orderBy("line_no").collect()
    assert [r.description for r in back] == [r[4] for r in rows]
    texts = spark.range(1).select(decimal_comma_text(F.lit(123456789.25)), decimal_comma_text(F.lit(1e8)), decimal_comma_text(F.lit(0.5))).first()
    assert tuple(texts) == ("123456789,25", "100000000,0", "0,5")


def test_registry_line_with_an_empty_surplus_field_is_skipped(spark, tmp_path):
    (tmp_path / "registry.csv").write_text('REG;NOME\n1;A\n2;B;\n2;B;;\n"2";"B";;\n"2";"B;;b";\n3\n4;"C;;""c"\n', encoding="iso-8859-1")
    read = scan_registry(spark, str(tmp_path / "registry.csv"))
    assert [tuple(r) for r in read.orderBy("REG").collect()] == [("1", "A"), ("3", None), ("4", 'C;;"c')]
    assert sorted(r.REG for r in read.select("REG").collect()) == ["1", "3", "4"]  # also when only some columns are read


def test_damaged_members_and_very_long_fields(spark, tmp_path):
    """A made-up archive with one member whose compressed bytes are overwritten."""
    buffer, long = io.BytesIO(), "x" * 200_000
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("bad.csv", "REG_ANS;DESCRICAO\n" + "1;a\n" * 500)
        z.writestr("good.csv", f"REG_ANS;DESCRICAO\n1;{long}\n")
    data = bytearray(buffer.getvalue())
    data[40:60] = b"\xff" * 20
    (tmp_path / "store" / "2023").mkdir(parents=True)
    (tmp_path / "store" / "2023" / "1T2023.zip").write_bytes(bytes(data))
    paths = ingest_statement_store(spark, str(tmp_path / "store"), str(tmp_path / "out"))
    files = {r.member_path: r.header for r in spark.read.parquet(paths["statement_files"]).collect()}
    assert files == {"bad.csv": None, "good.csv": ["REG_ANS", "DESCRICAO"]}
    assert [r.fields for r in spark.read.parquet(paths["ledger_lines"]).collect()] == [["1", long]]
