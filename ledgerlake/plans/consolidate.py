"""Consolidation: stored statement archives and loose CSV files into one ledger of claim lines.

Plan: choose one archive per period, keep loose files and members of chosen archives that
are CSV ledgers with a description column, align every line to its own header, keep claim
lines, and parse amounts. Files are grouped by layout implicitly: each line is read through
per-file column positions, so files whose headers differ in order or naming never have their
values swapped. The only driver-side step is reading the distinct header names (schema
metadata) to fix the union column order; lines never reach the driver and the line plan has
no shuffle beyond the file-table join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_br_amount
from ledgerlake.functions.text import (
    LEDGER_AMOUNT_KEYWORDS,
    QUARTER_KEYWORDS,
    REGISTRATION_KEYWORDS,
    YEAR_KEYWORDS,
    is_claim,
)
from ledgerlake.sources.archives import DEFAULT_QUARTERS, DEFAULT_YEARS, expand_archives, select_period_archives
from ledgerlake.sources.statements import field_at, file_lines, ledger_files, position_of, skipped_files

SOURCE_COLUMN = "ARQUIVO_ORIGEM"
LEDGER_COLUMNS = ["file_id", "line_no", "source_file", "registration", "description", "amount"]


def first_with(names: list[str], keywords: Iterable[str]) -> str | None:
    """The first name containing any keyword, in the given column order."""
    kws = tuple(keywords)
    for n in names:
        if any(k in n for k in kws):
            return n
    return None


@dataclass
class Consolidation:
    """Result of a consolidation run.

    ``lines`` holds one row per claim line with the ledger columns plus the raw text under
    the union's year and quarter columns (for loading) and per-file metadata;
    ``union_columns`` is the column list of the consolidated file; ``periods`` the archive
    choice per period (with ``missing`` and ``corrupt`` periods); ``skipped`` the files that
    add nothing and why; ``corrupt_archives`` the archives that could not be read.
    """

    lines: DataFrame
    union_columns: list[str]
    files: DataFrame
    periods: DataFrame
    skipped: DataFrame
    corrupt_archives: DataFrame
    file_count: int
    raw_lines: DataFrame

    @property
    def ledger(self) -> DataFrame:
        return self.lines.select(*LEDGER_COLUMNS)


def selected_files(
    archives: DataFrame,
    files: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
    quarters: Iterable[int] = DEFAULT_QUARTERS,
) -> tuple[DataFrame, DataFrame]:
    """The consolidation file set and the period choice it came from.

    The ledgers of ``chosen_ledgers`` with a description column, each with its archive path
    and its sort key (archive path + '/' + member path, or the member path of a loose file).
    """
    ledgers, periods = chosen_ledgers(archives, files, years, quarters)
    sort_key = F.when(F.col("archive_path").isNull(), F.col("member_path")).otherwise(
        F.concat(F.col("archive_path"), F.lit("/"), F.col("member_path"))
    )
    return ledgers.where(F.col("desc_pos").isNotNull()).withColumn("sort_key", sort_key), periods


def chosen_ledgers(
    archives: DataFrame,
    files: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
    quarters: Iterable[int] = DEFAULT_QUARTERS,
) -> tuple[DataFrame, DataFrame]:
    """Loose CSV ledgers and those of the archive chosen per period, and the period choice."""
    periods = select_period_archives(archives, years, quarters)
    chosen = periods.where(F.col("status") == "chosen").select("archive_id", F.col("path").alias("archive_path"))
    lf = ledger_files(files).join(chosen, "archive_id", "left")
    return lf.where(F.col("archive_id").isNull() | F.col("archive_path").isNotNull()), periods


def union_columns(files: DataFrame) -> tuple[list[str], int]:
    """Normalised header names in first-seen order over the sorted files, with the source
    column after the first file's names; also the number of files.

    Only distinct header names reach the driver, one row each.
    """
    first = (
        files.select("sort_key", "file_id", F.posexplode("names").alias("pos", "name"))
        .where(F.col("name") != SOURCE_COLUMN)
        .groupBy("name")
        .agg(F.min(F.struct("sort_key", "file_id", "pos")).alias("first"))
    )
    meta = first.agg(
        F.sort_array(F.collect_list(F.struct("first", "name"))).alias("names"),
        F.min("first").alias("head"),
    )
    counted = files.agg(F.count(F.lit(1)))
    row = meta.select("*", counted.scalar().alias("n")).first()
    n_files = int(row["n"])
    if not row["names"]:
        return [], n_files
    head = (row["head"]["sort_key"], row["head"]["file_id"])
    ordered = [r["name"] for r in row["names"]]
    in_first = sum(1 for r in row["names"] if (r["first"]["sort_key"], r["first"]["file_id"]) == head)
    return ordered[:in_first] + [SOURCE_COLUMN] + ordered[in_first:], n_files


def consolidate(
    archives: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
    quarters: Iterable[int] = DEFAULT_QUARTERS,
) -> Consolidation:
    """Consolidate stored archives and loose files into claim lines with parsed amounts.

    The amount is read from the first union column containing ``SALDO`` or ``VALOR`` and the
    registration from the first containing ``REG`` or ``CD_OPS``; a file that names its amount
    differently contributes NULL amounts, as the consolidated file would. The description is
    each file's own leftmost description column. Repeated lines stay.
    """
    sel, periods = selected_files(archives, files, years, quarters)
    # one row per selected file: kept for the union-column read, the line join and the reports
    sel = sel.persist()
    cols, n_files = union_columns(sel)
    reg_name = first_with(cols, REGISTRATION_KEYWORDS)
    amount_name = first_with(cols, LEDGER_AMOUNT_KEYWORDS)
    year_name = first_with(cols, YEAR_KEYWORDS)
    quarter_name = first_with(cols, QUARTER_KEYWORDS)
    per_file = sel.select(
        "file_id",
        "n_names",
        "desc_pos",
        "source_file",
        "member_path",
        "archive_path",
        "landed_at",
        position_of(reg_name).alias("_reg"),
        position_of(amount_name).alias("_amt"),
        position_of(year_name).alias("_yr"),
        position_of(quarter_name).alias("_qt"),
    )
    aligned = file_lines(per_file, lines, per_file.columns, file_rows=n_files)
    desc = field_at("desc_pos")
    claims = aligned.where(is_claim(desc))
    amount_text = field_at("_amt")
    out = claims.select(
        "file_id",
        "line_no",
        "source_file",
        field_at("_reg").alias("registration"),
        desc.alias("description"),
        parse_br_amount(amount_text).alias("amount"),
        amount_text.alias("amount_text"),
        field_at("_yr").alias("year_text"),
        field_at("_qt").alias("quarter_text"),
        "member_path",
        "archive_path",
        "landed_at",
    )
    not_selected = (
        ledger_files(files)
        .join(sel.select("file_id"), "file_id", "left_anti")
        .where(F.col("desc_pos").isNotNull())
        .select("file_id", "archive_id", "member_path", F.lit("archive_not_selected").alias("reason"))
    )
    skipped = skipped_files(files).unionByName(not_selected)
    corrupt = expand_archives(archives, files).where(F.col("status") == "corrupt")
    return Consolidation(
        lines=out,
        union_columns=cols,
        files=sel,
        periods=periods,
        skipped=skipped,
        corrupt_archives=corrupt,
        file_count=n_files,
        raw_lines=lines,
    )


def union_ledgers(consolidation: Consolidation) -> DataFrame:
    """Claim lines of files with different layouts stacked by column name.

    Every row carries the union column list and its values aligned to it: the line's field
    under that name (a file repeating a name gives its leftmost occurrence), NULL where its
    file lacks the name, and the base file name under the source column. Each file maps the
    union names to its own positions once; lines only look fields up.
    """
    cols = consolidation.union_columns
    positions = F.array(
        *[F.lit(-1) if c == SOURCE_COLUMN else position_of(c) for c in cols]
    ) if cols else F.array().cast("array<int>")
    per_file = consolidation.files.select("file_id", "n_names", "desc_pos", "source_file", positions.alias("_upos"))
    aligned = file_lines(per_file, consolidation.raw_lines, per_file.columns, file_rows=consolidation.file_count)
    claims = aligned.where(is_claim(field_at("desc_pos")))
    values = F.transform(
        "_upos",
        lambda p: F.when(p == -1, F.col("source_file")).when(p.isNotNull(), F.get(F.col("fields"), p - 1)),
    )
    names = F.array(*[F.lit(c) for c in cols]) if cols else F.array().cast("array<string>")
    return claims.select("file_id", "line_no", names.alias("columns"), values.alias("values"))



def write_consolidation(consolidation: Consolidation, out_dir: str) -> dict[str, str]:
    """Write a consolidation run's outputs under ``out_dir``.

    The claim lines are computed once and stored as Parquet (``ledger_parquet``); the
    consolidated ledger text (``;``-separated UTF-8 with decimal commas, ``ledger``) is
    derived from that copy, and nothing is written when no file qualified. The period
    choice, the skipped files and the corrupt archives are written as Parquet reports.
    """
    import os

    from ledgerlake.sources.delimited import write_decimal_comma

    spark = consolidation.lines.sparkSession
    paths = {
        "periods": os.path.join(out_dir, "periods"),
        "skipped_files": os.path.join(out_dir, "skipped_files"),
        "corrupt_archives": os.path.join(out_dir, "corrupt_archives"),
    }
    if consolidation.file_count > 0:
        paths["ledger_parquet"] = os.path.join(out_dir, "ledger_parquet")
        paths["ledger"] = os.path.join(out_dir, "ledger")
        consolidation.ledger.write.mode("overwrite").parquet(paths["ledger_parquet"])
        write_decimal_comma(spark.read.parquet(paths["ledger_parquet"]), paths["ledger"])
    consolidation.periods.write.mode("overwrite").parquet(paths["periods"])
    consolidation.skipped.write.mode("overwrite").parquet(paths["skipped_files"])
    consolidation.corrupt_archives.write.mode("overwrite").parquet(paths["corrupt_archives"])
    return paths
