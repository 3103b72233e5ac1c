"""Claim lines as files land, and the current claim total per operator and quarter when later
statements restate earlier ones.

Unlike the batch consolidation (one archive per period, roles bound over the union of
layouts), files arriving one by one are read on their own: each file's roles bind to its own
header, and every ledger file counts, whatever its archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_br_amount
from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.text import is_claim
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.sources.statements import field_at, file_lines, ledger_files, skipped_files

INCREMENTAL_COLUMNS = ["file_id", "line_no", "source_file", "registration", "amount", "landed_at"]
KEY = ["operator_id", "year", "quarter"]


def claim_lines_per_file(files: DataFrame, lines: DataFrame, file_rows: int | None = None) -> DataFrame:
    """Claim lines of the given statement files, each file's roles bound to its own header:
    amount is its leftmost ``SALDO``/``VALOR`` column, registration its leftmost
    ``REG``/``CD_OPS`` column (NULL when absent). ``file_rows`` bounds the number of files
    when the caller knows it."""
    return claim_lines(ledger_files(files).where(F.col("desc_pos").isNotNull()), lines, file_rows)


def claim_lines(bound: DataFrame, lines: DataFrame, file_rows: int | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Claim lines of ledger files whose roles are bound to columns (``desc_pos``, ``reg_pos``, ``amount_pos``),
    with the per-file columns ``also``."""
    j = file_lines(bound, lines, ["desc_pos", "reg_pos", "amount_pos", "source_file", "landed_at", *also], file_rows=file_rows)
    claims = j.where(is_claim(field_at("desc_pos")))
    return claims.select(
        "file_id",
        "line_no",
        "source_file",
        field_at("reg_pos").alias("registration"),
        parse_br_amount(field_at("amount_pos")).alias("amount"),
        "landed_at",
        *also,
    )


def files_skipped_on_arrival(files: DataFrame) -> DataFrame:
    """Arriving files that add no claim lines, with the reason."""
    return skipped_files(files)


def restatement_candidates(archives: DataFrame, files: DataFrame, lines: DataFrame, file_rows: int | None = None) -> DataFrame:
    """Per (operator, year, quarter) and file: that file's claim lines and total for the key,
    over files whose names declare a period and lines with a usable registration. Periods join
    the files, not their lines, so that lines are shuffled once, as partial totals.
    ``file_rows`` is as for ``claim_lines_per_file``."""
    periods = derive_period_from_file(archives, files).where(F.col("year").isNotNull())
    bound = ledger_files(files).where(F.col("desc_pos").isNotNull()).join(periods.select("file_id", "year", "quarter"), "file_id")
    c = claim_lines(bound, lines, file_rows, also=["year", "quarter"])
    totals = c.withColumn("operator_id", coerce_id("registration")).groupBy(*KEY, "file_id", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total"), F.count("operator_id").alias("_usable")
    )
    # told from a count, as a condition on the id itself would convert every registration twice
    return totals.where(F.col("_usable") > 0).drop("_usable")


def current_totals(candidates: DataFrame) -> DataFrame:
    """The winning file per key, the one landed last (ties to the larger file id), with its
    lines and total, whether more than one file held the key, and the winner's arrival."""
    g = candidates.groupBy(*KEY).agg(
        F.max(F.struct("landed_at", "file_id", "lines", "total")).alias("w"),
        F.count(F.lit(1)).alias("_files"),
    )
    return g.select(
        *KEY,
        F.col("w.file_id").alias("file_id"),
        F.col("w.lines").cast("bigint").alias("lines"),
        F.col("w.total").cast("decimal(38,2)").alias("total"),
        (F.col("_files") > 1).alias("restated"),
        F.col("w.landed_at").alias("landed_at"),
    )


def upsert_restatements(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge newly computed per-key totals into the current table.

    New keys are inserted; a key whose winner in ``updates`` landed later (ties to the
    larger file id) replaces the current row and counts as restated when the winning file
    changed; all other keys are kept. Merging the same updates again changes nothing.
    """
    if current is None:
        return updates
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in current.columns])
    new = updates.select(*[F.col(c).alias(f"n_{c}") for c in updates.columns])
    cond = [cur[f"c_{k}"].eqNullSafe(new[f"n_{k}"]) for k in KEY]
    j = cur.join(new, cond, "full")
    take_new = F.col("c_file_id").isNull() | (
        F.col("n_file_id").isNotNull()
        & (F.struct("n_landed_at", "n_file_id") > F.struct("c_landed_at", "c_file_id"))
    )
    changed = F.col("c_file_id").isNotNull() & F.col("n_file_id").isNotNull() & (F.col("c_file_id") != F.col("n_file_id"))
    out = []
    for c in updates.columns:
        if c == "restated":
            known = [F.coalesce(F.col(x), F.lit(False)) for x in ("c_restated", "n_restated")]
            out.append((known[0] | known[1] | changed).alias(c))
        else:
            out.append(F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"c_{c}")).alias(c))
    return j.select(*out)


def restatement_totals(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """The current per-key totals over every statement file with a period."""
    return current_totals(restatement_candidates(archives, files, lines))


def upsert_current_table(spark, table_dir: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the current-totals table kept under ``table_dir`` and return
    the new current version.

    Each merge writes a new ``version=N`` folder next to the previous ones and never
    rewrites a version it reads, so a failed merge leaves the current version intact and a
    rerun with the same updates writes an identical next version.
    """
    import os

    from pyspark.errors import AnalysisException

    try:
        versions = spark.read.parquet(table_dir)
        latest = versions.agg(F.max("version")).first()[0]
    except AnalysisException:
        versions, latest = None, None
    current = None if latest is None else versions.where(F.col("version") == latest).drop("version")
    merged = upsert_restatements(current, updates)
    nxt = 0 if latest is None else latest + 1
    target = os.path.join(table_dir, f"version={nxt}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
