"""Incremental consolidation as statement files land, with Structured Streaming.

The stream is the landing folder of statement-file records (one row per arriving file, as
``statement_files``). Spark's file source remembers which landing files it has taken, and the
offsets of every micro-batch are logged in the checkpoint folder before the batch runs, so
after a stop the query resumes where it was and re-runs an unfinished batch with exactly the
same files. Each batch writes its output under its own ``batch_id`` folder in overwrite mode,
so a re-run replaces what the interrupted attempt wrote: no file is lost or counted twice.

Per batch, the lines of the arriving files are read from the line store with the files' ids,
or their range, as a pushed-down filter, so a batch skips row groups that cannot hold lines of
its files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans.restatements import INCREMENTAL_COLUMNS, claim_lines_per_file, files_skipped_on_arrival
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.sources.statements import per_file_side

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("archive_id", T.LongType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Largest number of file ids pushed into the line scan as a literal filter. Bigger batches push the
# range of their ids, which skips the same row groups and does not make every plan list the ids.
MAX_PUSHED_IDS = 100


class IncrementalConsolidation:
    """Consolidates claim lines of statement files as they land.

    ``lines`` is the line store (``ledger_lines``) and ``archives`` the archive listing used
    to name each file's period. Output under ``output``: ``lines`` (claim lines with the
    file's arrival time), ``skipped`` (arriving files that add nothing, with the reason),
    ``file_totals`` (per file with a period: claim lines, total, arrival) and ``periods``
    (the per-period state after each batch, the previous state plus the batch's files).
    """

    def __init__(self, spark: SparkSession, archives: DataFrame, lines: DataFrame, output: str, checkpoint: str):
        self.spark = spark
        self.archives = archives
        self.lines = lines
        self.output = output
        self.checkpoint = checkpoint
        # batch id of the period state this process wrote last; None until a batch runs
        self._last_state: int | None = None

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.output, name)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def _lines_of(self, files: DataFrame) -> tuple[DataFrame, int]:
        """The lines to join to the batch's files, and its number of files."""
        n_files, first, last = files.agg(F.count("file_id"), F.min("file_id"), F.max("file_id")).first()
        if n_files > MAX_PUSHED_IDS:
            return self.lines.where(F.col("file_id").between(first, last)), n_files
        ids = files.select("file_id").where(F.col("file_id").isNotNull())
        return self.lines.where(F.col("file_id").isin([r.file_id for r in ids.collect()])), n_files

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's claim lines, skipped files and period totals."""
        files = batch.persist()
        try:
            lines, n_files = self._lines_of(files)
            claims = claim_lines_per_file(files, lines, file_rows=n_files)
            claims.write.mode("overwrite").parquet(self._path("lines", batch_id))
            files_skipped_on_arrival(files).write.mode("overwrite").parquet(self._path("skipped", batch_id))
            written = self.spark.read.parquet(self._path("lines", batch_id))
            totals = totals_per_file(written, derive_period_from_file(self.archives, files), n_files)
            totals.write.mode("overwrite").parquet(self._path("file_totals", batch_id))
            batch_totals = period_totals(self.spark.read.parquet(self._path("file_totals", batch_id)))
            previous = self._state_before("periods", batch_id)
            state = batch_totals if previous is None else merge_period_totals(previous, batch_totals)
            state.write.mode("overwrite").parquet(self._path("periods", batch_id))
            self._last_state = batch_id
        finally:
            files.unpersist()

    def _state_before(self, name: str, batch_id: int) -> DataFrame | None:
        """The state ``name`` written by the latest batch before ``batch_id``, if any: the one
        this process wrote last, or after a restart the latest found in the output."""
        if self._last_state is not None and self._last_state < batch_id:
            return self.spark.read.parquet(self._path(name, self._last_state))
        states = self._read(name)
        if states is None:
            return None
        earlier = states.where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return earlier.where(F.col("batch_id") == last).drop("batch_id")

    def start(self, landing: str, files_per_trigger: int | None = None, available_now: bool = True):
        """Start the stream over ``landing``; with ``available_now`` it stops once every file
        present at start has been processed."""
        reader = self.spark.readStream.schema(FILES_SCHEMA)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        stream = reader.parquet(landing)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run(self, landing: str, files_per_trigger: int | None = None) -> None:
        """Process every file now in ``landing`` and return."""
        self.start(landing, files_per_trigger, available_now=True).awaitTermination()

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException:
            return None

    def claim_lines(self) -> DataFrame:
        """Every claim line consolidated so far."""
        df = self._read("lines")
        if df is None:
            return self.spark.createDataFrame([], "file_id bigint, line_no int, source_file string, registration string, amount decimal(18,2), landed_at timestamp")
        return df.select(*INCREMENTAL_COLUMNS)

    def skipped(self) -> DataFrame | None:
        return self._read("skipped")

    def file_totals(self, up_to: int | None = None) -> DataFrame:
        df = self._read("file_totals")
        if df is None:
            return self.spark.createDataFrame([], "file_id bigint, year int, quarter string, lines bigint, total decimal(28,2), landed_at timestamp, batch_id int")
        return df if up_to is None else df.where(F.col("batch_id") <= up_to)

    def current_periods(self) -> DataFrame:
        """Claim counts and totals per period after the latest processed batch."""
        periods = self._read("periods")
        if periods is None:
            return period_totals(self.file_totals())
        last = periods.agg(F.max("batch_id")).first()[0]
        return periods.where(F.col("batch_id") == last).drop("batch_id")


def totals_per_file(claims: DataFrame, periods: DataFrame, file_rows: int | None = None) -> DataFrame:
    """Claim lines, total and arrival of each file with a period. The files are the small side of
    the join, whatever sizes are estimated, so that claim lines are not copied to every task."""
    known = per_file_side(periods.where(F.col("year").isNotNull()), rows=file_rows)
    return claims.join(known, "file_id").groupBy("file_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("total"),
        F.max("landed_at").alias("landed_at"),
    )


def merge_period_totals(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold one batch's per-period totals into the state after the previous batch. Every
    figure is additive (counts and sums add, the latest arrival is a maximum) and each file
    arrives in exactly one batch, so the state never needs the files of earlier batches."""
    both = previous.select(*batch.columns).unionByName(batch)
    return both.groupBy("year", "quarter").agg(
        F.sum("files").cast("bigint").alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("total").cast("decimal(38,2)").alias("total"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def period_totals(file_totals: DataFrame) -> DataFrame:
    """Per (year, quarter): files with claim lines, claim lines, total and latest arrival,
    from per-file totals (one row per file, so the file count is a plain count)."""
    return file_totals.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("total").cast("decimal(38,2)").alias("total"),
        F.max("landed_at").alias("last_landed_at"),
    )
