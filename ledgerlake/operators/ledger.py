"""Line-level jobs over statement files: headers, roles, claims, numbers, copies and arrival.

Every job here is a projection or filter of lines joined to a per-file table (no shuffle of
lines while that table is broadcast), except the copy report, the per-period summaries and the
per-account totals, which aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import is_plain_number, parse_br_amount
from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.periods import quarter_end
from ledgerlake.functions.text import (
    AMOUNT_KEYWORDS,
    DESCRIPTION_KEYWORDS,
    LEDGER_AMOUNT_KEYWORDS,
    QUARTER_KEYWORDS,
    REGISTRATION_KEYWORDS,
    YEAR_KEYWORDS,
    first_position,
    is_claim,
    normalize_name,
)
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.sources.statements import field_at, file_lines, ledger_files, per_file_side, role_flags, with_names

# Roles a statement column can play, with the header keywords that bind it.
ROLES = (
    ("registration", REGISTRATION_KEYWORDS),
    ("description", DESCRIPTION_KEYWORDS),
    ("amount", AMOUNT_KEYWORDS),
    ("year", YEAR_KEYWORDS),
    ("quarter", QUARTER_KEYWORDS),
)


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per header position of every file with a header: raw and canonical name."""
    exploded = files.where(F.col("header").isNotNull()).select(
        "file_id", F.posexplode("header").alias("pos", "raw_name")
    )
    return exploded.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), "raw_name", normalize_name("raw_name").alias("name")
    )


def select_by_keyword(files: DataFrame) -> DataFrame:
    """Per file and role, the leftmost column whose canonical name contains a keyword of the
    role (position and name, both NULL when none does)."""
    named = with_names(files.where(F.col("header").isNotNull()))
    per_role = F.array(
        *[F.struct(F.lit(role).alias("role"), first_position("names", kws).alias("position")) for role, kws in ROLES]
    )
    exploded = named.select("file_id", "names", F.explode(per_role).alias("r"))
    return exploded.select(
        "file_id",
        F.col("r.role").alias("role"),
        F.col("r.position").alias("position"),
        F.when(F.col("r.position").isNotNull(), F.get(F.col("names"), F.col("r.position") - 1)).alias("name"),
    )


def scan_ledgers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every CSV ledger, aligned to its own header: overlong lines dropped,
    short ones padded with NULLs, empty fields kept as ``''``."""
    lf = ledger_files(files)
    j = file_lines(lf, lines, ["names"])
    pad = F.array_repeat(F.lit(None).cast("string"), (F.col("n_names") - F.size("fields")).cast("int"))
    return j.select("file_id", "line_no", F.col("names").alias("header"), F.concat("fields", pad).alias("values"))


def tag_source_file(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each ledger line with the base name of its file and the path of its archive (NULL for
    loose files)."""
    lf = ledger_files(files).join(archives.select("archive_id", F.col("path").alias("archive_path")), "archive_id", "left")
    j = file_lines(lf, lines, ["source_file", "archive_path"])
    return j.select("file_id", "line_no", "source_file", "archive_path")


def filter_claims(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger lines whose description names an insured event or claim, description as
    written. Files without a description column add nothing."""
    lf = ledger_files(files).where(F.col("desc_pos").isNotNull())
    j = file_lines(lf, lines, ["desc_pos"])
    desc = field_at("desc_pos")
    return j.where(is_claim(desc)).select("file_id", "line_no", desc.alias("description"))


def coerce_numeric(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Registration text of every ledger line turned leniently into an integer id."""
    lf = ledger_files(files).where(F.col("reg_pos").isNotNull())
    j = file_lines(lf, lines, ["reg_pos"])
    text = field_at("reg_pos")
    return j.select("file_id", "line_no", text.alias("text"), coerce_id(text).alias("operator_id"))


def parse_br_amounts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every amount field (header containing ``SALDO`` or ``VALOR``) of every ledger line,
    parsed into an exact decimal; junk parses to NULL and the row stays."""
    lf = ledger_files(files)
    idx = F.sequence(F.lit(1), F.col("n_names"))
    flags = role_flags(F.col("names"), LEDGER_AMOUNT_KEYWORDS)
    lf = lf.withColumn("_amount_positions", F.filter(idx, lambda i: F.get(flags, i - 1)))
    j = file_lines(lf.where(F.size("_amount_positions") > 0), lines, ["_amount_positions"])
    e = j.select("file_id", "line_no", "fields", F.explode("_amount_positions").alias("position"))
    text = field_at("position")
    return e.select("file_id", "line_no", F.col("position").cast("int"), text.alias("text"), parse_br_amount(text).alias("amount"))


def validate_ledger_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The first failing check of every ledger line, or ``ok`` (file_id, line_no, status)."""
    return validated_lines(files, lines).select("file_id", "line_no", "status")


def validated_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every ledger line with its fields and the first failing check, or ``ok``.

    Checks in order: ``too_many_fields`` and ``too_few_fields`` against the header,
    ``bad_registration`` (no registration column or its text is not a whole number),
    ``bad_amount`` (a non-blank amount field that is not a number once its marks are
    converted). Blank amounts pass.
    """
    lf = ledger_files(files)
    idx = F.sequence(F.lit(1), F.col("n_names"))
    flags = role_flags(F.col("names"), LEDGER_AMOUNT_KEYWORDS)
    lf = lf.withColumn("_amount_positions", F.filter(idx, lambda i: F.get(flags, i - 1)))
    j = file_lines(lf, lines, ["reg_pos", "_amount_positions"], keep_overlong=True)
    bad_amount = F.exists(
        "_amount_positions",
        lambda p: (F.trim(F.get(F.col("fields"), p - 1)) != "") & ~is_plain_number(F.get(F.col("fields"), p - 1)),
    )
    status = (
        F.when(F.size("fields") > F.col("n_names"), F.lit("too_many_fields"))
        .when(F.size("fields") < F.col("n_names"), F.lit("too_few_fields"))
        .when(F.col("reg_pos").isNull() | coerce_id(field_at("reg_pos")).isNull(), F.lit("bad_registration"))
        .when(F.coalesce(bad_amount, F.lit(False)), F.lit("bad_amount"))
        .otherwise(F.lit("ok"))
    )
    return j.select("file_id", "line_no", "fields", status.alias("status"))


def files_with_period(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger files with the period their names declare; files without one are left out."""
    periods = derive_period_from_file(archives, files).where(F.col("year").isNotNull())
    return ledger_files(files).join(periods.select("file_id", "year", "quarter"), "file_id")


def duplicate_lines_report(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Field lists delivered on more than one line of the same period, within a file or
    across archives: the number of lines and of distinct files per copy.

    Counting runs as two partial aggregations (per period, fields and file, then per period
    and fields), so a file repeating one line many times stays a single partial row.
    """
    lf = files_with_period(archives, files)
    j = lines.select("file_id", "fields").join(per_file_side(lf.select("file_id", "year", "quarter")), "file_id")
    per_file = j.groupBy("year", "quarter", "fields", "file_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy("year", "quarter", "fields")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") > 1)
    )


def arrival_lag(archives: DataFrame, files: DataFrame, late_days: int = 90) -> DataFrame:
    """Per statement period: files, first and last arrival, the largest lag in whole days
    after the quarter ended and the files landing more than ``late_days`` after it.

    Counts every statement file whose name declares a period.
    """
    periods = derive_period_from_file(archives, files).where(F.col("year").isNotNull())
    j = files.select("file_id", "landed_at").join(periods, "file_id")
    j = j.withColumn("_end", quarter_end("year", "quarter"))
    late = F.col("landed_at") > F.col("_end") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    g = j.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min("_end").alias("_end"),
        F.count(F.when(late, F.lit(1))).alias("late_files"),
    )
    lag_us = F.unix_micros("last_landed_at") - F.unix_micros("_end")
    return g.select(
        "year",
        "quarter",
        "files",
        "first_landed_at",
        "last_landed_at",
        F.floor(lag_us / F.lit(86_400_000_000)).cast("int").alias("max_lag_days"),
        "late_files",
    )


def validation_summary(statuses: DataFrame) -> DataFrame:
    """Lines per file and status, as the quarantine step counts them."""
    return statuses.groupBy("file_id", "status").agg(F.count(F.lit(1)).alias("lines"))


def write_validation(validated: DataFrame, out_dir: str) -> dict[str, str]:
    """Write validated lines under ``out_dir`` in one pass, split into ``outcome=accepted``
    and ``outcome=quarantined`` (the latter keeping its status), then the per-file counts
    by status, read from what was written."""
    import os

    lines_path = os.path.join(out_dir, "lines")
    outcome = F.when(F.col("status") == "ok", F.lit("accepted")).otherwise(F.lit("quarantined"))
    validated.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(lines_path)
    written = validated.sparkSession.read.parquet(lines_path)
    summary_path = os.path.join(out_dir, "summary")
    validation_summary(written).write.mode("overwrite").parquet(summary_path)
    return {"lines": lines_path, "summary": summary_path}


DATE_COLUMN = "DATA"


def _quarter_of(date: F.Column) -> F.Column:
    return F.concat(F.quarter(date).cast("string"), F.lit("T"))


def written_date(text: F.Column) -> F.Column:
    """A real date written as ``2023-01-01`` or ``01/01/2023``, else NULL."""
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    br = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
    return F.coalesce(iso, br)


def line_periods(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each ledger line's period read from its ``DATA`` field (``2023-01-01`` or
    ``01/01/2023``), next to the period its file's name declares.

    Lines of ledger files with a column named ``DATA`` (overlong lines dropped). ``relation``
    is ``same`` when both periods agree, ``previous`` when the date falls in the quarter
    before the file's (a restated line), ``other`` for any other quarter, ``no_date`` when
    the field is not a real date and ``no_file_period`` when the file's name declares none.
    """
    from ledgerlake.functions.periods import period_index

    periods = derive_period_from_file(archives, files).select(
        "file_id", F.col("year").alias("file_year"), F.col("quarter").alias("file_quarter")
    )
    lf = ledger_files(files).withColumn("_date_pos", F.array_position("names", F.lit(DATE_COLUMN)).cast("int"))
    lf = lf.where(F.col("_date_pos") > 0).join(periods, "file_id", "left")
    j = file_lines(lf, lines, ["_date_pos", "reg_pos", "amount_pos", "file_year", "file_quarter"])
    text = field_at("_date_pos")
    date = written_date(text)
    dy, dq = F.year(date), _quarter_of(date)
    gap = period_index(F.col("file_year"), F.col("file_quarter")) - period_index(dy, dq)
    relation = (
        F.when(F.col("file_year").isNull(), F.lit("no_file_period"))
        .when(date.isNull(), F.lit("no_date"))
        .when(gap == 0, F.lit("same"))
        .when(gap == 1, F.lit("previous"))
        .otherwise(F.lit("other"))
    )
    return j.select(
        "file_id",
        "line_no",
        text.alias("date_text"),
        dy.alias("data_year"),
        F.when(date.isNotNull(), dq).alias("data_quarter"),
        "file_year",
        "file_quarter",
        relation.alias("relation"),
        field_at("reg_pos").alias("registration"),
        parse_br_amount(field_at("amount_pos")).alias("amount"),
    )


def restated_lines_report(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per operator (coerced registration) and file period, the lines whose date names the
    quarter before the file's, and their amount total: the restatements a load would book in
    the wrong quarter."""
    lp = line_periods(archives, files, lines).where(F.col("relation") == "previous")
    return lp.groupBy(coerce_id("registration").alias("operator_id"), "file_year", "file_quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(38,2)").alias("total"),
    )


ACCOUNT_KEYWORDS = ("CD_CONTA",)


def claims_by_account_code(archives: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Claim lines and totals per account code and file period, over ledger files that carry
    an account code column (leftmost header containing ``CD_CONTA``) and whose names declare
    a period. Amounts come from each file's leftmost ``SALDO``/``VALOR`` column."""
    lf = files_with_period(archives, files)
    lf = lf.withColumn("_acct_pos", first_position("names", ACCOUNT_KEYWORDS)).where(
        F.col("_acct_pos").isNotNull() & F.col("desc_pos").isNotNull()
    )
    j = file_lines(lf, lines, ["_acct_pos", "desc_pos", "amount_pos", "year", "quarter"])
    claims = j.where(is_claim(field_at("desc_pos")))
    return claims.groupBy(field_at("_acct_pos").alias("account_code"), "year", "quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_br_amount(field_at("amount_pos"))).cast("decimal(38,2)").alias("total"),
    )
