"""Statement files and their lines as they land in storage.

A statement file is a CSV member of a quarterly archive, or a loose file already extracted.
``statement_files`` holds one row per file with its header split at ``;`` (NULL when the file
is not a readable CSV); ``ledger_lines`` holds one row per data line with its fields. The file
table is small next to the lines, so per-file work (normalising the header, binding columns to
roles) is done once per file and joined to the lines. The file side is broadcast when a bounded
count shows at most ``MAX_BROADCAST_FILES`` files; otherwise both sides shuffle on ``file_id``,
with adaptive execution splitting a file that holds a large share of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import (
    DESCRIPTION_KEYWORDS,
    LEDGER_AMOUNT_KEYWORDS,
    REGISTRATION_KEYWORDS,
    base_name,
    contains_any,
    first_position,
    normalize_name,
)


def is_ledger_file() -> Column:
    """A readable CSV statement: a header was read and the name ends in ``.csv``, any case."""
    return F.col("header").isNotNull() & F.lower(F.col("member_path")).endswith(".csv")


def with_names(files: DataFrame) -> DataFrame:
    """Add ``names``: the header names trimmed and upper-cased."""
    return files.withColumn("names", F.transform("header", normalize_name))


def ledger_files(files: DataFrame) -> DataFrame:
    """The statement files that are ledgers, with normalised header names and the roles every
    ledger job needs: registration, description and amount positions (1-based, NULL if none),
    and the base file name."""
    return (
        with_names(files.where(is_ledger_file()))
        .withColumn("reg_pos", first_position("names", REGISTRATION_KEYWORDS))
        .withColumn("desc_pos", first_position("names", DESCRIPTION_KEYWORDS))
        .withColumn("amount_pos", first_position("names", LEDGER_AMOUNT_KEYWORDS))
        .withColumn("source_file", base_name("member_path"))
        .withColumn("n_names", F.size("names"))
    )


def field_at(pos: Column | str) -> Column:
    """The line's field at a 1-based position; NULL when the position is NULL or the line is
    shorter (a padded field)."""
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.when(p.isNotNull(), F.get(F.col("fields"), p - 1))


def position_of(name: str | None) -> Column:
    """Per file: 1-based position of the leftmost header called ``name``; NULL when absent."""
    if name is None:
        return F.lit(None).cast("int")
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.when(pos > 0, pos)


# Largest per-file table that is broadcast to every task; beyond it lines and files are
# shuffled on file_id, with adaptive execution splitting files that hold many lines.
MAX_BROADCAST_FILES = 250_000


def per_file_side(files: DataFrame, max_rows: int = MAX_BROADCAST_FILES, rows: int | None = None) -> DataFrame:
    """The per-file table marked for broadcast when its row count is within ``max_rows``.

    The count (``rows`` when the caller already knows it) is one small job over file
    metadata; it keeps the line table, which may be small in a test but is the large side in
    production, from ever being the broadcast one.
    """
    n = rows if rows is not None else files.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(files)
    return files


def file_lines(
    files: DataFrame,
    lines: DataFrame,
    file_columns: Sequence[str],
    keep_overlong: bool = False,
    file_rows: int | None = None,
) -> DataFrame:
    """Lines of the given ledger files with the listed per-file columns attached.

    Lines with more fields than their header are dropped unless ``keep_overlong``; shorter
    lines stay, their missing fields reading as NULL. Per-file values (header size, role
    positions) are computed once per file, so each line carries a few integers rather than
    the header.
    """
    wanted = ["file_id", "n_names", *file_columns]
    cols = list(dict.fromkeys(wanted))
    joined = lines.join(per_file_side(files.select(*cols), rows=file_rows), "file_id")
    if keep_overlong:
        return joined
    return joined.where(F.size("fields") <= F.col("n_names"))


def skipped_files(files: DataFrame) -> DataFrame:
    """Files that add no lines, with the reason: ``unreadable`` (no header could be read),
    ``not_csv`` (the name does not end in ``.csv``) or ``no_description`` (no header names a
    description)."""
    named = with_names(files)
    desc = first_position("names", DESCRIPTION_KEYWORDS)
    reason = (
        F.when(F.col("header").isNull(), F.lit("unreadable"))
        .when(~F.lower(F.col("member_path")).endswith(".csv"), F.lit("not_csv"))
        .when(desc.isNull(), F.lit("no_description"))
    )
    return named.select("file_id", "archive_id", "member_path", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def dropped_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per ledger file, the number of lines dropped for having more fields than the header."""
    lf = ledger_files(files)
    over = file_lines(lf, lines, [], keep_overlong=True).where(F.size("fields") > F.col("n_names"))
    return over.groupBy("file_id").agg(F.count(F.lit(1)).alias("dropped_lines"))


def role_flags(names: Column, keywords: Sequence[str]) -> Column:
    """Per header position, whether its name contains one of the keywords."""
    return F.transform(names, lambda n: F.coalesce(contains_any(n, keywords), F.lit(False)))
