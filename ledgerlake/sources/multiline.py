"""Large CSV texts whose quoted fields contain line breaks, read in parts.

A line break ends a record only outside quotes, and whether a part of a text begins inside quotes
depends on all parts before it. So the lines of every part are first numbered for both cases. The
number of quotes in each part then tells which case holds, and each line knows its record. Only
lines of records that hold a line break are brought together; all others are complete as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.session import fresh_dir
from ledgerlake.sources.statements import per_file_side

NUMBERED = "file string, part bigint, place bigint, text string, inside boolean, ended bigint, ended_inside bigint"


def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line of a part, were the part to begin outside quotes: is the end of the line ``inside`` quotes?
    And how many lines up to it end a record, if the part begins outside quotes (``ended``) or inside them?"""
    at, place, inside, counts = None, 0, 0, [0, 0]
    for batch in batches:
        parts = batch.column("part").to_numpy()
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        first = (None if not batch.num_rows else (batch.column("file")[0].as_py(), parts[0]))
        edges = np.flatnonzero((np.diff(parts) != 0) | (np.diff(files) != 0)) + 1
        quotes = pc.fill_null(pc.count_substring(batch.column("text"), '"'), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            if start == end:
                continue
            if start or first != at:
                place, inside, counts = 0, 0, [0, 0]
            open_ = (inside + np.cumsum(quotes[start:end])) % 2
            ended = [counts[0] + np.cumsum(open_ == 0), counts[1] + np.cumsum(open_ == 1)]
            rows = batch.slice(start, end - start)
            columns = [*rows.columns[:2], pa.array(place + np.arange(end - start)), rows.column("text"), pa.array(open_ == 1), *map(pa.array, ended)]
            yield pa.RecordBatch.from_arrays(columns, ["file", "part", "place", "text", "inside", "ended", "ended_inside"])
            at = (rows.column("file")[0].as_py(), parts[start])
            place, inside, counts = place + end - start, int(open_[-1]), [int(ended[0][-1]), int(ended[1][-1])]


def records(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """The first record of each text under ``path``, and all others: ``file``, ``record`` (from 0) and ``text`` with its line breaks.

    Numbered lines are kept under the shared folder, so that later steps see the same parts whatever
    happens to executors. Beside them only one row per part is broadcast.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.decode(F.col("value").cast("binary"), encoding).alias("text"),
    )
    kept = fresh_dir(spark, "numbered-lines")
    lines.mapInArrow(number_lines, NUMBERED).write.parquet(kept)
    numbered = spark.read.schema(NUMBERED).parquet(kept)

    last = F.max_by(F.struct("inside", "ended", "ended_inside"), "place").alias("last")
    parts = numbered.groupBy("file", "part").agg(last)
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("begins_inside", F.coalesce(F.sum(F.col("last.inside").cast("int")).over(earlier), F.lit(0)) % 2 == 1)
    own = F.when(F.col("begins_inside"), F.col("last.ended_inside")).otherwise(F.col("last.ended"))
    parts = parts.withColumn("own", own).withColumn("before", F.coalesce(F.sum("own").over(earlier), F.lit(0)))

    parts = parts.select("file", "part", "begins_inside", "before").persist()
    # at most one record has ended where a first record lies, so other lines need not be placed to find it
    first = numbered.where("ended <= 1 or ended_inside <= 1")
    return _joined(first, parts).where("record = 0"), _joined(numbered, parts).where("record > 0")


def _joined(numbered: DataFrame, parts: DataFrame) -> DataFrame:
    """The records that numbered lines make up, given how each part begins."""
    placed = numbered.join(F.broadcast(parts), ["file", "part"])
    goes_on = F.col("inside") != F.col("begins_inside")
    ended = F.col("before") + F.when(F.col("begins_inside"), F.col("ended_inside")).otherwise(F.col("ended"))
    placed = placed.select("file", "part", "place", "text", goes_on.alias("goes_on"), (ended - F.when(goes_on, 0).otherwise(1)).alias("record"))
    # a line without an odd quote that does not go on is a whole record, unless it ends one begun before
    odd = F.pmod(F.length("text") - F.length(F.replace("text", F.lit('"'))), F.lit(2)) == 1
    whole = placed.where(~F.col("goes_on") & ~odd).select("file", "record", "text")
    pieces = placed.where(F.col("goes_on") | odd).groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("part", "place", "text"))).alias("pieces"))
    return whole.unionByName(pieces.select("file", "record", F.array_join("pieces.text", "\n").alias("text")))


def split_record(text: str, sep: str = ";") -> list[str]:
    """The fields of a record, quoting removed; a doubled quote inside quotes is one quote."""
    if '"' not in text:
        return text.split(sep)
    fields = []
    for match in re.finditer(rf'(?:"((?:[^"]++|"")*+)"([^{sep}]*+)|([^{sep}]*+))({sep}|\Z)', text):
        quoted, rest, plain, end = match.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + rest)
        if not end:
            break
    return fields


def split_records(texts: pa.Array, sep: str = ";") -> pa.Array:
    """The fields of each record; only records that hold quotes are looked at one by one."""
    quoted = pc.match_substring(texts, '"')
    plain = pc.split_pattern(texts.filter(pc.invert(quoted)), sep)
    if len(plain) == len(texts):
        return plain
    others = pa.array([split_record(text, sep) for text in texts.filter(quoted).to_pylist()], plain.type)
    order = np.argsort(quoted.to_numpy(zero_copy_only=False), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return pa.concat_arrays([plain, others]).take(pa.array(place))


def scan_multiline_csv(spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1") -> DataFrame:
    """The data lines of all CSV texts under ``path``: ``file``, ``line_no`` (from 1, after the header) and ``values``.

    Lines with more fields than the header are left out but keep their number; missing fields are NULL. A text
    of any size is read by as many tasks as it has parts, and the rows do not depend on how it is divided.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], split_records(batch.column("text"), sep)], ["file", "record", "fields"])

    schema = "file string, record bigint, fields array<string>"
    text = F.regexp_replace("text", r"\r\z", "").alias("text")
    first, others = (read.select("file", "record", text).mapInArrow(split, schema) for read in records(spark, path, encoding))
    headers = first.select("file", F.size("fields").alias("columns")).persist()
    rows = others.join(per_file_side(headers), "file")
    padded = F.concat("fields", F.array_repeat(F.lit(None).cast("string"), F.col("columns") - F.size("fields")))
    return rows.where("size(fields) <= columns").select("file", F.col("record").cast("int").alias("line_no"), padded.alias("values"))
