"""Quarterly statement archives in storage: which archive to ingest per period, what each
archive holds, and which period a statement file belongs to.

Archives are few next to statement lines (one or a few per period and storage root), so
these jobs are small aggregations; none reads ZIP bytes, since ``statement_files`` already
lists every member of every valid archive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.periods import archive_period, member_period
from ledgerlake.functions.text import base_name

DEFAULT_YEARS = tuple(range(2019, 2025))
DEFAULT_QUARTERS = (1, 2, 3, 4)

# Archive names for year y and quarter q, in the order they are tried.
CANDIDATE_NAMES = ("{q}T{y}.zip", "{q}T {y}.zip", "Demonstracoes_Contabeis_{q}T{y}.zip")
_CANDIDATE_PATTERNS = (
    r"^([1-4])T([0-9]{4})\.zip$",
    r"^([1-4])T ([0-9]{4})\.zip$",
    r"^Demonstracoes_Contabeis_([1-4])T([0-9]{4})\.zip$",
)


def _split_path(archives: DataFrame) -> DataFrame:
    """ROOT/YEAR/NAME: ROOT is everything before the last two ``/``."""
    return archives.select(
        "*",
        F.regexp_extract("path", r"^(.*)/[^/]*/[^/]*$", 1).alias("root"),
        F.regexp_extract("path", r"/([^/]*)/[^/]*$", 1).alias("dir_year"),
        base_name("path").alias("name"),
    )


def select_period_archives(
    archives: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
    quarters: Iterable[int] = DEFAULT_QUARTERS,
) -> DataFrame:
    """For each storage root and period, the archive to ingest and a status.

    Candidates for year y and quarter q are ``ROOT/y/{q}Ty.zip``, ``ROOT/y/{q}T y.zip`` and
    ``ROOT/y/Demonstracoes_Contabeis_{q}Ty.zip`` in that priority, matched exactly. The first
    candidate with a valid row wins (its smallest valid ``archive_id``): status ``chosen``.
    Otherwise the status is ``corrupt`` when some candidate exists and ``missing`` when none
    does. The period list is a parameter.
    """
    periods = [(int(y), int(q)) for y in years for q in quarters]
    a = _split_path(archives).where(F.col("root") != "")
    prio = F.lit(None).cast("int")
    cand_q = F.lit(None).cast("string")
    cand_y = F.lit(None).cast("string")
    for i, pat in reversed(list(enumerate(_CANDIDATE_PATTERNS, start=1))):
        hit = F.col("name").rlike(pat)
        prio = F.when(hit, F.lit(i)).otherwise(prio)
        cand_q = F.when(hit, F.regexp_extract("name", pat, 1)).otherwise(cand_q)
        cand_y = F.when(hit, F.regexp_extract("name", pat, 2)).otherwise(cand_y)
    cands = (
        a.select("root", "archive_id", "path", "is_valid", "dir_year", prio.alias("prio"),
                 cand_q.cast("int").alias("q"), cand_y.alias("y_text"))
        .where(F.col("prio").isNotNull() & (F.col("dir_year") == F.col("y_text")))
        .withColumn("year", F.col("y_text").cast("int"))
    )
    best = cands.groupBy("root", "year", "q").agg(
        F.min(F.when(F.col("is_valid"), F.struct("prio", "archive_id", "path"))).alias("best"),
        F.count(F.lit(1)).alias("candidates"),
    )
    period_type = T.ArrayType(T.StructType([T.StructField("year", T.IntegerType()), T.StructField("q", T.IntegerType())]))
    grid = (
        a.select("root").distinct()
        .withColumn("p", F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.lit(q).alias("q")) for y, q in periods]).cast(period_type)))
        .select("root", "p.year", "p.q")
    )
    j = grid.join(best, ["root", "year", "q"], "left")
    status = (
        F.when(F.col("best").isNotNull(), F.lit("chosen"))
        .when(F.col("candidates") > 0, F.lit("corrupt"))
        .otherwise(F.lit("missing"))
    )
    return j.select(
        "root",
        "year",
        F.concat(F.col("q").cast("string"), F.lit("T")).alias("quarter"),
        F.col("best.archive_id").alias("archive_id"),
        F.col("best.path").alias("path"),
        status.alias("status"),
    )


def expand_archives(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Every member of every stored ZIP archive, with corrupt and empty archives reported.

    One row per member of a valid archive (status ``ok``), one row with NULL member for a
    valid archive without members (``empty``) and for an invalid one (``corrupt``). Members
    of different archives with equal names stay apart, keyed by archive.
    """
    zips = archives.where(F.col("path").endswith(".zip")).select("archive_id", "path", "is_valid")
    members = files.where(F.col("archive_id").isNotNull()).select("archive_id", "file_id", "member_path")
    valid = zips.where(F.col("is_valid")).join(members, "archive_id", "left").select(
        "archive_id",
        "path",
        "file_id",
        "member_path",
        F.when(F.col("file_id").isNull(), F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
    )
    corrupt = zips.where(~F.col("is_valid")).select(
        "archive_id",
        "path",
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("string").alias("member_path"),
        F.lit("corrupt").alias("status"),
    )
    return valid.unionByName(corrupt)


def derive_period_from_file(archives: DataFrame, files: DataFrame) -> DataFrame:
    """The (year, quarter) each statement file's name declares, and where it was read.

    The archive's name wins when it is a period archive name (``origin = 'archive'``);
    otherwise the first ``{q}T{yyyy}`` or ``{q}T {yyyy}`` in the member's base name is used
    (``'member'``); otherwise all three are NULL. Matching is case-sensitive.
    """
    a = archives.select("archive_id", base_name("path").alias("_archive_name"))
    j = files.select("file_id", "archive_id", "member_path").join(a, "archive_id", "left")
    ay, aq = archive_period(F.col("_archive_name"))
    my, mq = member_period(base_name("member_path"))
    from_archive = ay.isNotNull()
    from_member = my.isNotNull()
    return j.select(
        "file_id",
        F.when(from_archive, ay).when(from_member, my).alias("year"),
        F.when(from_archive, aq).when(from_member, mq).alias("quarter"),
        F.when(from_archive, F.lit("archive")).when(from_member, F.lit("member")).alias("origin"),
    )
