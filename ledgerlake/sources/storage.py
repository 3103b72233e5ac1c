"""Ingest raw statement storage (ZIP archives and loose CSV files) into the statement tables.

Storage is listed with Spark's ``binaryFile`` source. A ZIP archive is not splittable, so each
object is expanded by one task of a ``mapInPandas`` stage: the task opens the archive, decodes
each CSV member (UTF-8 when it decodes and is not plain ASCII, ISO-8859-1 otherwise), splits its lines at ``;`` with
quoting removed, and yields bounded batches of records. Corrupt archives are recorded, not
raised. The records are written once, and the three statement tables are read from them:

- ``statement_archives``: every object other than a loose CSV (archive_id, path, size_bytes,
  is_valid, landed_at), with arrival times at the millisecond precision of storage listings;
- ``statement_files``: every archive member and loose CSV (file_id, archive_id, member_path,
  encoding, header, landed_at), the header NULL when the member is not a readable CSV (not named ``.csv``, unreadable
  from its archive, or binary content holding NUL bytes);
- ``ledger_lines``: every data line (file_id, line_no, fields).

Ids are 64-bit hashes of the paths, so a rerun over the same storage gives the same ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("object_path", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

# Lines per yielded batch, so one large member never becomes one huge Arrow batch.
LINES_PER_BATCH = 50_000


def object_expander(lines_per_batch: int = LINES_PER_BATCH):
    """The ``mapInPandas`` function that turns stored objects into records.

    It is built here and shipped to the workers by value, with its imports inside, so a
    worker needs only the standard library and pandas, not this package.
    """
    cols = [f.name for f in RECORD_SCHEMA.fields]

    def expand(batches):
        """Records of each stored object: its archive members (or the loose file) and lines."""
        import csv
        import io
        import zipfile
        import zlib

        import pandas as pd

        def decode(raw: bytes):
            if raw.isascii():
                return raw.decode("ascii"), "ISO-8859-1"
            try:
                return raw.decode("utf-8"), "UTF-8"
            except UnicodeDecodeError:
                return raw.decode("iso-8859-1"), "ISO-8859-1"

        def member_records(obj: str, member: str, raw: bytes | None):
            if raw is None or not member.lower().endswith(".csv") or b"\x00" in raw:
                # not a CSV, unreadable, or binary content: listed without a header
                yield [("member", obj, member, True, None, None, None, None)]
                return
            text, encoding = decode(raw)
            csv.field_size_limit(max(len(text) + 1, csv.field_size_limit()))
            rows = csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"')
            header = next(rows, None)
            yield [("member", obj, member, True, encoding if header is not None else None, header, None, None)]
            out = []
            for i, fields in enumerate(rows, start=1):
                out.append(("line", obj, member, None, None, None, i, fields))
                if len(out) >= lines_per_batch:
                    yield out
                    out = []
            if out:
                yield out

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                data = bytes(content) if content is not None else b""
                if path.lower().endswith(".zip"):
                    try:
                        archive = zipfile.ZipFile(io.BytesIO(data))
                        names = [n for n in archive.namelist() if not n.endswith("/")]
                    except zipfile.BadZipFile:
                        yield pd.DataFrame([("object", path, None, False, None, None, None, None)], columns=cols)
                        continue
                    yield pd.DataFrame([("object", path, None, True, None, None, None, None)], columns=cols)
                    for name in names:
                        try:
                            raw = archive.read(name)
                        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError):
                            raw = None
                        for part in member_records(path, name, raw):
                            yield pd.DataFrame(part, columns=cols)
                elif path.lower().endswith(".csv"):
                    yield pd.DataFrame([("object", path, None, True, None, None, None, None)], columns=cols)
                    for part in member_records(path, path, data):
                        yield pd.DataFrame(part, columns=cols)
                else:
                    yield pd.DataFrame([("object", path, None, False, None, None, None, None)], columns=cols)

    return expand


def _qualified_root(objects: DataFrame, root: str) -> str:
    """The storage root as ``binaryFile`` spells paths (with scheme), ending in ``/``."""
    first = objects.select(F.min("path")).first()[0]
    if first is None:
        raise ValueError(f"no objects under {root}")
    plain = root.rstrip("/")
    at = first.find(plain)
    if at < 0:
        raise ValueError(f"object paths under {root} do not contain it: {first}")
    return first[: at + len(plain)] + "/"


def ingest_statement_store(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Expand every object under ``root`` into the three statement tables under ``out_dir``
    and return their paths. Object paths in the tables are relative to ``root``; a loose
    CSV's member path is its relative path and its archive id is NULL."""
    objects = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = _qualified_root(objects, root)

    def relative(c: str) -> F.Column:
        return F.when(F.col(c).startswith(base), F.expr(f"substring({c}, {len(base) + 1})")).otherwise(F.col(c))

    records_path = os.path.join(out_dir, "_records")
    objects.select("path", "content").mapInPandas(object_expander(), RECORD_SCHEMA).write.mode("overwrite").partitionBy(
        "kind"
    ).parquet(records_path)
    records = spark.read.parquet(records_path)
    meta = objects.select(relative("path").alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("landed_at"))

    obj = records.where(F.col("kind") == "object").select(relative("object_path").alias("path"), "valid")
    archives = meta.where(~F.lower("path").endswith(".csv")).join(obj, "path", "left").select(
        F.xxhash64("path").alias("archive_id"),
        "path",
        "size_bytes",
        (F.coalesce("valid", F.lit(False)) & F.lower("path").endswith(".zip")).alias("is_valid"),
        "landed_at",
    )
    members = records.where(F.col("kind") == "member").select(
        relative("object_path").alias("object_path"),
        F.when(F.lower("object_path").endswith(".zip"), F.col("member_path")).otherwise(relative("member_path")).alias("member_path"),
        "encoding",
        "header",
    )
    is_zip = F.lower("object_path").endswith(".zip")
    files = members.join(meta.select(F.col("path").alias("object_path"), "landed_at"), "object_path").select(
        F.xxhash64("object_path", "member_path").alias("file_id"),
        F.when(is_zip, F.xxhash64("object_path")).alias("archive_id"),
        "member_path",
        "encoding",
        "header",
        "landed_at",
    )
    line_rows = records.where(F.col("kind") == "line").select(
        relative("object_path").alias("object_path"),
        F.when(F.lower("object_path").endswith(".zip"), F.col("member_path")).otherwise(relative("member_path")).alias("member_path"),
        "line_no",
        "fields",
    )
    lines = line_rows.select(F.xxhash64("object_path", "member_path").alias("file_id"), "line_no", "fields")
    paths = {name: os.path.join(out_dir, f"{name}.parquet") for name in ("statement_archives", "statement_files", "ledger_lines")}
    archives.write.mode("overwrite").parquet(paths["statement_archives"])
    files.write.mode("overwrite").parquet(paths["statement_files"])
    lines.write.mode("overwrite").parquet(paths["ledger_lines"])
    return paths
