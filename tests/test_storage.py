"""Raw storage ingestion: ZIP archives and loose CSV files built here from the statement
tables are expanded back into the same tables."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from ledgerlake.session import fresh_dir
from ledgerlake.sources.storage import ingest_statement_store


def _csv_text(header, lines):
    out = io.StringIO()
    w = csv.writer(out, delimiter=";", quotechar='"', lineterminator="\n")
    w.writerow(header)
    for fields in lines:
        w.writerow(fields)
    return out.getvalue()


def _build_store(folder: str, root: str):
    archives = pq.read_table(f"{folder}/statement_archives.parquet").to_pylist()
    files = pq.read_table(f"{folder}/statement_files.parquet").to_pylist()
    lines = pq.read_table(f"{folder}/ledger_lines.parquet").to_pylist()
    by_file: dict = {}
    for r in sorted(lines, key=lambda r: (r["file_id"], r["line_no"])):
        by_file.setdefault(r["file_id"], []).append(r["fields"])
    members: dict = {}
    for f in files:
        members.setdefault(f["archive_id"], []).append(f)

    def content(f) -> bytes:
        if f["header"] is None:
            # made-up unreadable content for the test: binary bytes with NULs
            return b"\x00\x01made-up binary member\x00"
        text = _csv_text(f["header"], by_file.get(f["file_id"], []))
        return text.encode(f["encoding"] or "iso-8859-1", errors="replace")

    def stamp(path, when):
        os.utime(path, (when.timestamp(), when.timestamp()))

    for a in archives:
        path = os.path.join(root, a["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        if a["is_valid"] and a["path"].endswith(".zip"):
            with zipfile.ZipFile(path, "w") as z:
                for f in members.get(a["archive_id"], []):
                    z.writestr(f["member_path"], content(f))
        else:
            with open(path, "wb") as out:
                out.write(b"made-up damaged bytes for the test")
        stamp(path, a["landed_at"])
    for f in members.get(None, []):
        path = os.path.join(root, f["member_path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content(f))
        stamp(path, f["landed_at"])
    return archives, files, lines


def _ms(t):
    t = t.replace(tzinfo=None)
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_storage_round_trip(spark, data_root, size):
    folder = f"{data_root}/{size}"
    root = fresh_dir(spark, "store")
    archives, files, lines = _build_store(folder, root)
    paths = ingest_statement_store(spark, root, fresh_dir(spark, "ingested"))
    got_archives = spark.read.parquet(paths["statement_archives"]).collect()
    got_files = spark.read.parquet(paths["statement_files"]).collect()
    got_lines = spark.read.parquet(paths["ledger_lines"]).collect()

    assert sorted((a.path, a.is_valid, a.landed_at) for a in got_archives) == sorted(
        (a["path"], bool(a["is_valid"] and a["path"].endswith(".zip")), _ms(a["landed_at"])) for a in archives
    )
    path_of = {a["archive_id"]: a["path"] for a in archives}
    got_path_of = {a.archive_id: a.path for a in got_archives}

    def key(archive_path, member):
        return (archive_path or "", member)

    want_files = {key(path_of.get(f["archive_id"]), f["member_path"]): f for f in files}
    have_files = {key(got_path_of.get(f.archive_id), f.member_path): f for f in got_files}
    assert have_files.keys() == want_files.keys()
    for k, f in have_files.items():
        w = want_files[k]
        assert f.header == w["header"]
        assert f.landed_at == _ms(w["landed_at"])
        if w["header"] is not None and w["encoding"] is not None:
            assert f.encoding == w["encoding"]
    want_key_of = {f["file_id"]: key(path_of.get(f["archive_id"]), f["member_path"]) for f in files}
    have_key_of = {f.file_id: key(got_path_of.get(f.archive_id), f.member_path) for f in got_files}
    readable = {f["file_id"] for f in files if f["header"] is not None}
    want_lines = sorted(
        (want_key_of[r["file_id"]], r["line_no"], tuple(r["fields"])) for r in lines if r["file_id"] in readable
    )
    have_lines = sorted((have_key_of[r.file_id], r.line_no, tuple(r.fields)) for r in got_lines)
    assert have_lines == want_lines


def test_archives_go_through_to_the_report(spark, sf0001):
    from ledgerlake.plans.consolidate import consolidate
    from ledgerlake.plans.report import aggregate_report
    from ledgerlake.tables import Tables

    root = fresh_dir(spark, "store")
    _build_store(sf0001, root)
    ingested = os.path.dirname(ingest_statement_store(spark, root, fresh_dir(spark, "ingested"))["ledger_lines"])
    given, stored = Tables(spark, sf0001), Tables(spark, ingested)
    registry = given.registry_rows

    def report(t):
        c = consolidate(t.statement_archives, t.statement_files, t.ledger_lines)
        return sorted(tuple(r) for r in aggregate_report(c.ledger, registry).collect())

    assert report(stored) == report(given)


def test_mapper_loads_where_the_package_is_absent(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from ledgerlake.sources.storage import object_expander

    blob = tmp_path / "mapper.pkl"
    blob.write_bytes(cloudpickle.dumps(object_expander()))
    code = (
        "import pickle, sys; "
        "sys.path = [p for p in sys.path if 'repo' not in p]; "
        f"f = pickle.loads(open({str(blob)!r}, 'rb').read()); print(callable(f))"
    )
    out = subprocess.run([sys.executable, "-c", code], cwd=str(tmp_path), capture_output=True, text=True, timeout=120)
    assert out.stdout.strip() == "True", out.stderr[-500:]
