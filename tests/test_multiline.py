"""Texts with line breaks in quoted fields give the same rows however they are divided."""

from __future__ import annotations

import csv
import random

import pyarrow as pa
import pytest

from ledgerlake.sources.multiline import scan_multiline_csv, split_record, split_records


@pytest.mark.parametrize("text, fields", [
    ("", [""]),
    (";", ["", ""]),
    ('a;"b;""c""";', ["a", 'b;"c"', ""]),
    ('"x\ny"', ["x\ny"]),
    ('a"b;c', ['a"b', "c"]),
])
def test_fields_of_a_record(text, fields):
    assert split_record(text) == fields


@pytest.mark.parametrize("part", [300, 10_000_000])
def test_rows_do_not_depend_on_the_parts(spark, tmp_path, part):
    rng = random.Random(8)
    pieces = ["a", "é", ";", '"', "\n", "\n\n", " ", "1,5", "x" * 30]
    expected = []
    for name in ("one.csv", "two.csv", "header only.csv"):
        rows = [["".join(rng.choices(pieces, k=rng.randint(0, 4))) for _ in range(rng.choice([1, 2, 3, 3, 4]))] for _ in range(0 if "only" in name else 40)]
        with open(tmp_path / name, "w", encoding="latin-1", newline="") as f:
            csv.writer(f, delimiter=";", lineterminator="\r\n" if name == "two.csv" else "\n").writerows([["A", "B", "C"], *rows])
        expected += [(name, i, row + [None] * (3 - len(row))) for i, row in enumerate(rows, 1) if len(row) <= 3]
    settings = {"spark.sql.files.maxPartitionBytes": str(part), "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = [(r.file.rsplit("/", 1)[1].replace("%20", " "), r.line_no, r["values"]) for r in scan_multiline_csv(spark, str(tmp_path)).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_only_records_with_quotes_are_split_one_by_one(monkeypatch):
    seen = []
    monkeypatch.setattr("ledgerlake.sources.multiline.split_record", lambda text, sep: seen.append(text) or split_record(text, sep))
    texts = ["a;b", '"x;y";1', "", ";", '"x\ny"', "é"]
    assert split_records(pa.array(texts)).to_pylist() == [["a", "b"], ["x;y", "1"], [""], ["", ""], ["x\ny"], ["é"]]
    assert seen == ['"x;y";1', '"x\ny"']
