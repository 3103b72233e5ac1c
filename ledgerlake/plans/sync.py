"""Keeping the loaded expenses equal to stored statements by loading only what changed.

The warehouse remembers the files of its last load with a checksum each. The next run compares
them with present storage and rewrites the quarters of files that were added, changed or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_br_amount
from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.text import is_claim
from ledgerlake.plans.restatements import claim_lines_per_file
from ledgerlake.plans.warehouse import FACT_DESCRIPTION, current_version, record_versions, replace_quarters, version_path
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.sources.statements import field_at, file_lines, ledger_files, per_file_side
from ledgerlake.tables import TOTAL_TYPE

LOADED_FILES = "loaded_files"


def file_listing(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per ledger file with a description column and a period: its quarter, a checksum of its header
    and lines, and the number and total of its claim lines.

    Lines are read once; only a few numbers per file are shuffled. The checksum adds up two hashes per
    line, so the order in which lines are read has no influence.
    """
    periods = derive_period_from_file(archives, files).where("year is not null")
    own = ledger_files(files).where("desc_pos is not null").join(per_file_side(periods.select("file_id", "year", "quarter")), "file_id")
    read = file_lines(own, lines, ["desc_pos", "amount_pos"], keep_overlong=True)
    claim = is_claim(field_at("desc_pos")) & (F.size("fields") <= F.col("n_names"))
    line_hashes = [F.sum(F.xxhash64(F.lit(seed), "line_no", "fields").cast("decimal(38,0)")) for seed in (1, 2)]
    sums = read.groupBy("file_id").agg(
        F.concat_ws(":", F.count(F.lit(1)), *line_hashes).alias("of_lines"),
        F.count_if(claim).alias("lines"),
        F.sum(F.when(claim, parse_br_amount(field_at("amount_pos")))).cast(TOTAL_TYPE).alias("total"),
    )
    checksum = F.concat_ws("/", F.xxhash64("header", "source_file"), "of_lines")
    listed = own.select("file_id", "year", "quarter", "header", "source_file").join(sums, "file_id", "left")
    return listed.select("file_id", "year", "quarter", checksum.alias("checksum"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "total")


def compare_listings(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """Per quarter of a file seen in either listing: how many files were ``added``, ``changed`` and ``removed``,
    whether it must be ``rewritten``, and the lines and total it has now."""
    before = now.limit(0) if before is None else before
    old = before.select("file_id", "year", "quarter", F.col("checksum").alias("old_checksum"))
    both = now.join(old, ["file_id", "year", "quarter"], "full")
    quarters = both.groupBy("year", "quarter").agg(
        F.count_if(F.col("old_checksum").isNull()).alias("added"),
        F.count_if(F.col("old_checksum") != F.col("checksum")).alias("changed"),
        F.count_if(F.col("checksum").isNull()).alias("removed"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
    )
    rewritten = F.col("added") + F.col("changed") + F.col("removed") > 0
    return quarters.select("year", "quarter", "added", "changed", "removed", rewritten.alias("rewritten"), "lines", "total")


def dated_claims(archives: DataFrame, files: DataFrame, lines: DataFrame, quarters: list[tuple[int, str]]) -> DataFrame:
    """Expense rows of the ledger files of some quarters; lines of other files are not read beyond their file id."""
    chosen = files.sparkSession.createDataFrame(quarters, "year int, quarter string")
    periods = derive_period_from_file(archives, files).join(F.broadcast(chosen), ["year", "quarter"]).select("file_id", "year", "quarter")
    claims = claim_lines_per_file(files.join(per_file_side(periods.select("file_id")), "file_id", "semi"), lines)
    dated = claims.join(per_file_side(periods), "file_id")
    return dated.select(coerce_id("registration").alias("operator_id"), "year", "quarter", "amount", F.lit(FACT_DESCRIPTION).alias("description"), "source_file")


def sync_warehouse(spark: SparkSession, archives: DataFrame, files: DataFrame, lines: DataFrame, warehouse: str) -> DataFrame:
    """Bring the published expenses under ``warehouse`` up to date with stored statements and report per quarter.

    The first run loads everything; a run without changes writes nothing. The new listing is recorded last, so
    after a failure the next run finds the same changes and writes the same quarters again.
    """
    version, path = current_version(spark, warehouse, LOADED_FILES)
    listing = version_path(warehouse, LOADED_FILES, version + 1)
    file_listing(archives, files, lines).write.parquet(listing)
    before = spark.read.parquet(path) if path else None
    report = compare_listings(before, spark.read.parquet(listing))
    quarters = [(row.year, row.quarter) for row in report.where("rewritten").collect()]  # one row per calendar quarter
    if quarters or not path:
        rows = dated_claims(archives, files, lines, quarters)
        replace_quarters(spark, warehouse, "expenses", rows, quarters if path else None)
        record_versions(spark, warehouse, LOADED_FILES, [(version + 1, listing, None, None)])
    return report
