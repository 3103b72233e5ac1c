"""Exact search for the largest inner products, in buckets of vectors of like length.

Vectors are sorted by length and cut into buckets, and a task takes a block of queries through a run
of buckets, longest vectors first. The k-th best score so far, divided by the lengths of the query
and of the bucket's longest vector, is a cosine threshold of the bucket's own: above 1 the bucket is
skipped; a high one bounds single coordinates of the unit vectors, a low one only their lengths.
What is left is verified by its exact product. A task returns k results per query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.batches import map_batches
from ledgerlake.llm.storage import stored

#: Vectors per bucket and, on average, buckets per run and queries per block.
BUCKET, RUN, BLOCK = 2048, 16, 1024
#: Cosine from which coordinates are bounded, and how many of the query's largest are used.
HIGH_COSINE, COORDINATES = 0.5, 3

BUCKETS = "bucket bigint, dim int, longest double, ids array<bigint>, vectors binary"


def _packed(df: DataFrame, size: int) -> DataFrame:
    """``id``, ``dim`` and ``vector`` (bigints) in rows of up to ``size`` vectors of one dimension, as they come."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = TaskContext.get().partitionId() << 33
        for batch in batches:
            dims = batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)]
            for start, end in ((a, min(a + size, e)) for s, e in zip(cuts, cuts[1:]) for a in range(s, e, size)):
                rows = batch.slice(start, end - start)
                vectors = rows.column(2).flatten().to_numpy().reshape(end - start, -1)
                longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1)).max())
                values = [[bucket], [int(dims[start])], [longest], [rows.column(0)], [vectors.astype("<i8").tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)
                bucket += 1

    names = [field.split()[0] for field in BUCKETS.split(", ")]
    types = [pa.int64(), pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.binary()]
    return map_batches(df.select("id", "dim", "vector"), each, BUCKETS)


def _coordinate_bounds(cosine: float, threshold: float) -> tuple[float, float]:
    """The range of a unit vector's coordinate when its cosine with a unit query, whose own value there
    is ``cosine``, is at least ``threshold``."""
    between, reach = np.arccos(np.clip(cosine, -1, 1)), np.arccos(threshold)
    return np.cos(min(np.pi, between + reach)) - 1e-9, np.cos(max(0.0, between - reach)) + 1e-9


def best_of_bucket(
    query_id: int, query: np.ndarray, least: float, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, units: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors for a query that score at least ``least``; ties go to smaller ids.

    ``lengths`` fall from first to last.
    """
    length = float(np.sqrt((query.astype(float) ** 2).sum()))
    at = np.arange(len(ids))
    if least > 0:
        if length * lengths[0] < least * (1 - 1e-12):
            return ids[:0], ids[:0]
        threshold = min(1.0, least * (1 - 1e-12) / (length * lengths[0]))
        if threshold >= HIGH_COSINE:
            unit = query / length
            for f in np.argsort(-np.abs(unit))[:COORDINATES]:
                low, high = _coordinate_bounds(unit[f], threshold)
                at = at[(units[at, f] >= low) & (units[at, f] <= high)]
        else:
            at = at[: np.searchsorted(-lengths, -least * (1 - 1e-12) / length, "right")]
    at = at[ids[at] != query_id]
    if length * lengths[0] < 2**53:  # doubles hold every partial sum
        scores = (vectors[at].astype(float) @ query.astype(float)).astype(np.int64)
    else:
        scores = vectors[at] @ query
    at, scores = at[scores >= least], scores[scores >= least]
    if len(at) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        at, scores = at[enough], scores[enough]
    order = np.lexsort((ids[at], -scores))[:k]
    return ids[at[order]], scores[order]


class _Best:
    """The ``k`` best results so far of a block of queries, as buckets come by."""

    def __init__(self, k: int):
        self.k = k
        self.queries: list[tuple[int, np.ndarray]] = []
        self.ids: list[np.ndarray] = []
        self.scores: list[np.ndarray] = []

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.queries.extend(zip(ids.tolist(), vectors))
        self.ids.extend([np.empty(0, np.int64)] * len(ids))
        self.scores.extend([np.empty(0, np.int64)] * len(ids))

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        for i, (query_id, query) in enumerate(self.queries):
            least = float(self.scores[i][-1]) if len(self.scores[i]) == self.k else float("-inf")
            found, scores = best_of_bucket(query_id, query, least, ids, vectors, lengths, units, self.k)
            if len(found):
                found, scores = np.concatenate([self.ids[i], found]), np.concatenate([self.scores[i], scores])
                order = np.lexsort((found, -scores))[: self.k]
                self.ids[i], self.scores[i] = found[order], scores[order]

    def results(self) -> pa.RecordBatch:
        query_ids = np.repeat([q for q, _ in self.queries], list(map(len, self.ids))).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(query_ids), pa.array(np.concatenate(self.ids)), pa.array(np.concatenate(self.scores))], ["query_id", "vec_id", "score"]
        )


def _searched(rows: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of up to ``k`` results for each query of each (dim, block, run).

    Of each such group the rows that ask come first, then the buckets.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, best = None, _Best(k)
        for batch in batches:
            for dim, block, run, asks, ids, vectors in zip(*batch.columns):
                if place != (dim, block, run):
                    if best.queries:
                        yield best.results()
                    place, best = (dim, block, run), _Best(k)
                values = np.frombuffer(vectors.as_py(), "<i8").reshape(len(ids), dim.as_py())
                (best.ask if asks.as_py() else best.search)(ids.values.to_numpy(), values)
        if best.queries:
            yield best.results()

    group = ["dim", "block", "run"]
    in_order = rows.repartition(*group).sortWithinPartitions(*group, F.desc("asks"), F.desc("longest"))
    return map_batches(in_order.select(*group, "asks", "ids", "vectors"), each, "query_id bigint, vec_id bigint, score bigint")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x becomes floor(scale * x). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to smaller ids; a query with
    fewer than ``k`` others gets them all. Only vectors of equal dimension meet. Rows without an id,
    without a vector, or with null or non-finite components take no part; of rows that repeat an id
    the smallest vector counts. An empty table gives an empty result; other columns are ignored.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    whole = (
        vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & usable)
        .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("bigint")).alias("vector"), is_query.alias("asks"))
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumns({"dim": F.size("vector"), "length": F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)})
    )
    whole = stored(whole, "vectors")
    by_length = [F.col("dim"), F.col("length").desc(), F.col("id")]
    buckets = _packed(whole.repartitionByRange(*by_length).sortWithinPartitions(*by_length), BUCKET)
    asking = _packed(whole.where("asks").repartitionByRange(*by_length).sortWithinPartitions(*by_length), min(BLOCK, 256))
    # every block of queries meets every run of buckets of its dimension; one row per dimension says how many there are
    sizes = whole.groupBy("dim").agg(
        F.ceil(F.count_if("asks") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count("*") / (BUCKET * RUN)).cast("int").alias("runs")
    )
    sizes = stored(sizes.where("blocks > 0"), "sizes")

    def spread(packed: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        placed = packed.join(F.broadcast(sizes), "dim").withColumn("asks", F.lit(asks))
        numbers = {own: F.pmod(F.xxhash64("bucket"), F.col(f"{own}s")).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))}
        return placed.withColumn(own, numbers[own]).withColumn(other, numbers[other]).select("dim", "block", "run", "asks", "longest", "ids", "vectors")

    rows = spread(asking, "block", "run", True).unionByName(spread(buckets, "run", "block", False))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = _searched(rows, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
