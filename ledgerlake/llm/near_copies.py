"""Near-copies by SimHash: fingerprints within a few bits of each other belong together.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of their 8 bytes.
An inverted index over byte positions and values finds them: every fingerprint is entered under
combinations of three positions chosen so that any four positions hold one of them, pairs that
meet there are tallied by the bytes they share, those below the guaranteed minimum are dropped,
and the rest are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_batches, map_texts
from ledgerlake.llm.components import connected_roots
from ledgerlake.llm.simhash import fingerprints
from ledgerlake.llm.storage import stored

#: Fingerprints under one index entry that a task compares at once; larger entries are dealt out
#: as pairs of parts.
PART = 8192
#: Fingerprints under one index entry up to which all its pairs are compared.
SMALL = 8


def index_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which at least one lies in any ``shared`` of the 8 positions.

    For four shared bytes, 20 triples do: with the positions in a ring of three blocks, those
    within a block and those with two in one block and one in the next. For more shared bytes
    the same triples hold too; for fewer, every set of that many positions is used.
    """
    if shared < 4:
        return list(combinations(range(8), shared))
    block = [0, 0, 0, 1, 1, 1, 2, 2]
    return [
        c
        for c in combinations(range(8), 3)
        if len({block[p] for p in c}) == 1
        or any(sorted(block[p] for p in c) == sorted((x, x, (x + 1) % 3)) for x in range(3))
    ]


def _entry(positions: tuple[int, ...], slot: int) -> Column:
    """The index key of a fingerprint under some byte positions: which positions, and their bytes."""
    key = F.lit(slot).cast("bigint")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned("fp", 8 * p).bitwiseAND(F.lit(255)))
    return key


def _near(a: np.ndarray, b: np.ndarray, shared: int, bits: int) -> np.ndarray:
    """Which fingerprints of ``a`` lie near those of ``b``: enough bytes in common, then few enough bits apart."""
    differing = a ^ b
    unequal = differing | (differing >> np.uint64(4))  # fold each byte's bits into its lowest one
    unequal |= unequal >> np.uint64(2)
    unequal |= unequal >> np.uint64(1)
    near = np.bitwise_count(unequal & np.uint64(0x0101010101010101)) <= 8 - shared
    near[near] = np.bitwise_count(differing[near]) <= bits
    return near


def _links_of_entry(fps: np.ndarray, sides: np.ndarray, shared: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one index entry: each row is reached once at most."""
    left = np.arange(len(fps))
    while len(left):
        waiting, left = [int(left[-1])], left[:-1]
        while waiting and len(left):
            i = waiting.pop()
            reached = _near(fps[left], fps[i], shared, bits)
            if sides[i]:
                reached &= sides[left] != sides[i]
            if reached.any():
                found, left = left[reached], left[~reached]
                yield fps[found], np.full(len(found), fps[i])
                waiting.extend(found.tolist())


def _links_of(work: np.ndarray, fps: np.ndarray, sides: np.ndarray, shared: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among rows with equal ``work`` (sorted), connecting all that any near pair connects.

    ``sides`` is 0 for rows that meet every other, 1 and 2 for the two parts of a divided entry,
    which only meet each other. Small entries are compared pair by pair, all of them at once.
    """
    starts = np.flatnonzero(np.r_[True, work[1:] != work[:-1]])
    sizes = np.diff(np.r_[starts, len(work)])
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        yield from _links_of_entry(fps[start : start + size], sides[start : start + size], shared, bits)
    at = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
    for step in range(1, SMALL):
        at = at[at < len(work) - step]
        at = at[work[at] == work[at + step]]
        pairs = at[(sides[at] == 0) | (sides[at] != sides[at + step])]
        pairs = pairs[_near(fps[pairs], fps[pairs + step], shared, bits)]
        yield fps[pairs], fps[pairs + step]


def link_fingerprints(distinct: DataFrame, bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints (``fp`` bigint, each once) that differ in at most ``bits`` bits.

    The links connect exactly the fingerprints that all such pairs connect, without listing all
    pairs of a dense group. An index entry with more than ``PART`` fingerprints is divided into
    parts, and every pair of parts is work of its own.
    """
    shared = 8 - bits
    if not 1 <= shared <= 8:
        raise ValueError("between 0 and 7 differing bits leave a byte in common")
    slots = F.array(*[_entry(p, n) for n, p in enumerate(index_positions(shared))])
    index = distinct.select("fp", F.explode(slots).alias("key"))
    crowded = index.groupBy("key").count().where(F.col("count") > PART)
    crowded = crowded.select("key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(
            F.least(own, other).alias("p"),
            F.greatest(own, other).alias("q"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    alone = F.array(F.struct(F.lit(0).alias("p"), F.lit(0).alias("q"), F.lit(0).alias("side")))
    dealt = (
        index.join(crowded, "key", "left")
        .select("key", "fp", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(partners)).alias("to"))
        .select(F.xxhash64("key", "to.p", "to.q").alias("work"), "key", "fp", F.col("to.side").alias("side"))
        .repartition("work")
        .sortWithinPartitions("work", "key")
        .select("work", "fp", "side")
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def links() -> pa.RecordBatch:
            a, b = map(np.concatenate, zip(*_links_of(*map(np.concatenate, zip(*held)), shared, bits)))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            work, fp, side = (batch.column(i).to_numpy() for i in range(3))
            last = int(np.searchsorted(work, work[-1])) if len(work) else 0  # the last entry may go on
            rows = (work, fp.view(np.uint64), side)
            if last:
                held.append(tuple(x[:last] for x in rows))
                yield links()
                held = []
            held.append(tuple(x[last:] for x in rows))
        if held:
            yield links()

    return map_batches(dealt, each, "a bigint, b bigint")


def fingerprint_documents(docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and the SimHash ``fp`` (64 bits as a bigint) per row; a null text counts as empty."""

    def rows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        fp = fingerprints(texts, words_per_shingle).view(np.int64)
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fp)], [*batch.schema.names[:-1], "fp"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, rows, f"`{id_col}` {id_type}, fp bigint", (id_col, "text"))


def near_copy_groups(docs: DataFrame, words_per_shingle: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` per row: the smallest doc_id of the row's group.

    Rows belong together when a chain of fingerprints, each within ``bits`` bits of the next,
    connects them; texts without words share the fingerprint zero. A null text counts as empty.
    Null ids are never the smallest id, unless their group has no other. Repeated rows each get
    their row; an empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprint_documents(docs, words_per_shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_roots(link_fingerprints(distinct.select("fp"), bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one with the smallest ``doc_id``.

    All columns stay as they are. A repeated row stays once. Rows without an id are kept only
    where their group has no row with an id, one per group.
    """
    names = docs.columns
    row_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("of_text"))
    keyed = docs.select(row_key.alias("doc_id"), "text")
    groups = near_copy_groups(keyed, words_per_shingle, bits)
    kept = groups.select(F.col("component_id").alias("kept_key")).distinct()
    return (
        docs.withColumn("kept_key", row_key)
        .join(kept, "kept_key", "left_semi")
        .dropDuplicates(["kept_key"])
        .select(*[F.col(f"`{c}`") for c in names])
    )
