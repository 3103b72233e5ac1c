"""Working through Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

import ledgerlake

#: Characters handled at once; bounds the word lists a task holds, not the length of a text.
SLICE_CHARS = 1 << 20

_shared_with: set[str] = set()


def map_batches(df: DataFrame, each: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package sent to the workers first.

    Workers import the package rather than receive functions by value, so what they have learnt
    of frequent words outlives a task. Spark hands the archive from the driver to each executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.applicationId not in _shared_with:
        package = Path(ledgerlake.__file__).parent
        path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="run-")), "ledgerlake.zip")
        with zipfile.ZipFile(path, "w") as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        sc.addPyFile(path)
        _shared_with.add(sc.applicationId)
    return df.mapInArrow(each, schema)


def text_slices(batch: pa.RecordBatch, column: str | int = "text", chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive rows of ``batch`` with their texts (null: empty), about ``chars`` characters at a time.

    A longer text is a slice of its own; no text is cut.
    """
    start, size, texts = 0, 0, []
    for i, value in enumerate(batch.column(column)):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= chars:
            yield batch.slice(start, i + 1 - start), texts
            start, size, texts = i + 1, 0, []
    if texts:
        yield batch.slice(start), texts


def map_texts(
    docs: DataFrame,
    rows: Callable[[pa.RecordBatch, list[str]], pa.RecordBatch],
    schema: str,
    columns: tuple[str, ...] = ("doc_id", "text"),
    chars: int = SLICE_CHARS,
) -> DataFrame:
    """``rows(slice, texts)`` over every slice of ``columns``, the last of which holds the texts; other columns of ``docs`` are not read."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch, columns[-1], chars):
                yield rows(piece, texts)

    return map_batches(docs.select(*columns), each, schema)
