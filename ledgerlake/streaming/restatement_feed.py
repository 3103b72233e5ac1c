"""A feed of restated claim totals, as statement files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.restatements import KEY, restatement_candidates
from ledgerlake.streaming.incremental import IncrementalConsolidation
from ledgerlake.tables import TOTAL_TYPE

FEED_COLUMNS = [*KEY, "file_id", "landed_at", "lines", "total", "previous_file_id", "previous_total", "change"]


def follow_totals(previous: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """``arrived`` totals per operator, quarter and file, each with the file and total that it replaces.

    ``previous`` has the last row per operator and quarter of what came before.
    """
    rows = arrived.select(*FEED_COLUMNS[:6], F.col("total").cast(TOTAL_TYPE).alias("total"), F.lit(True).alias("_new"))
    if previous is not None:
        rows = rows.unionByName(previous.select(*FEED_COLUMNS[:7], F.lit(False).alias("_new")))
    in_order = Window.partitionBy(*KEY).orderBy("_new", "landed_at", "file_id")
    rows = rows.withColumns({f"previous_{c}": F.lag(c).over(in_order) for c in ("file_id", "total")})
    return rows.withColumn("change", (F.col("total") - F.col("previous_total")).cast(TOTAL_TYPE)).where("_new").select(*FEED_COLUMNS)


class RestatementFeed(IncrementalConsolidation):
    """Appends a row whenever a landed file has a claim total for an operator and quarter.

    Each batch writes its rows (``feed``) and the last row per operator and quarter so far
    (``latest``) in folders of its own, so that a batch repeated after a stop replaces its own
    rows. The state has one row per operator and quarter, however many files restate it.
    """

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's totals and the new state."""
        files = batch.persist()
        try:
            lines, n_files = self._lines_of(files)
            previous = self._state_before("latest", batch_id)
            follow_totals(previous, restatement_candidates(self.archives, files, lines, n_files)).write.mode("overwrite").parquet(self._path("feed", batch_id))
            rows = self.spark.read.parquet(self._path("feed", batch_id))
            # within a batch later files come last; any of them comes after what was known
            known = rows.withColumn("_new", F.lit(True))
            if previous is not None:
                known = known.unionByName(previous.withColumn("_new", F.lit(False)))
            last = F.max_by(F.struct(*FEED_COLUMNS[3:]), F.struct("_new", "landed_at", "file_id")).alias("last")
            known.groupBy(*KEY).agg(last).select(*KEY, "last.*").write.mode("overwrite").parquet(self._path("latest", batch_id))
            self._last_state = batch_id
        finally:
            files.unpersist()

    def restatements(self) -> DataFrame:
        """Every row of the feed so far."""
        feed = self._read("feed")
        if feed is None:
            feed = self.spark.createDataFrame(
                [],
                "operator_id bigint, year int, quarter string, file_id bigint, landed_at timestamp, lines bigint, total decimal(38,2), "
                "previous_file_id bigint, previous_total decimal(38,2), change decimal(38,2)",
            )
        return feed.select(*FEED_COLUMNS)
