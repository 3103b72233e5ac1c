"""Document fingerprints from prefix polynomial hashes.

For a text of code points c0, c1, ... the prefix array holds H[i] = c0 + c1 B + ... + c(i-1) B^(i-1)
modulo a prime. The difference of two entries, divided by the power of its start, is the hash of
the span between them wherever it lies. So two spans of any length are compared in constant time,
and the longest common extension from two places is found by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.batches import map_batches
from ledgerlake.llm.storage import stored

#: A prime under 2^31, so that products fit 64 bits, and two bases that together make 62-bit hashes.
PRIME = 2_147_483_647
BASES = (1_000_003, 998_244_353)
#: Code points per window, the values that each kind of window gives, and the texts that all kinds are taken of.
WINDOWS = (16, 8, 4, 2, 1)
VALUES = 64
SHORT = 256

_NONE = np.iinfo(np.uint64).max
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base^0 ... base^(count - 1) modulo ``PRIME``, kept and doubled as longer texts come."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < count:
        step = known[-1] * np.uint64(base) % np.uint64(PRIME)
        known = np.concatenate([known, known * step % np.uint64(PRIME)])
    _powers[base] = known
    return known[:count]


class PrefixHashes:
    """The prefix arrays of one text."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.prefixes, self.inverses = [], []
        for base in BASES:
            prefix = np.zeros(self.length + 1, np.uint64)
            np.cumsum(points * powers(base, self.length) % np.uint64(PRIME), out=prefix[1:])
            self.prefixes.append(prefix % np.uint64(PRIME))
            self.inverses.append(powers(pow(base, -1, PRIME), self.length + 1))

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """The hash of ``length`` code points from ``start``."""
        return tuple(
            (int(p[start + length]) - int(p[start])) * int(inverse[start]) % PRIME
            for p, inverse in zip(self.prefixes, self.inverses)
        )

    def windows(self, length: int) -> np.ndarray:
        """The hashes of all spans of ``length`` code points, in order."""
        result = np.zeros(self.length - length + 1, np.uint64)
        for p, inverse in zip(self.prefixes, self.inverses):
            value = p[length:] + np.uint64(PRIME) - p[: len(result)]
            result = result << np.uint64(31) | value % np.uint64(PRIME) * inverse[: len(result)] % np.uint64(PRIME)
        return result


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points from ``i`` in ``a`` and from ``j`` in ``b`` agree before the first difference."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, middle) == b.span(j, middle):
            low = middle
        else:
            high = middle - 1
    return low


def common_window(length: int) -> int:
    """Code points per window when the shorter of two texts has ``length``: the largest of ``WINDOWS`` up
    to an eighth of it, so that half a text still holds nearly half of its windows, and 2 or 1 for the shortest."""
    return max(w for w in WINDOWS if w <= max(length // 8, 2 if length >= 4 else 1))


def smallest_of_classes(hashes: PrefixHashes, window: int) -> np.ndarray:
    """``VALUES`` 16-bit values: window hashes fall into as many classes, each giving its smallest, 0 without windows.

    A text shorter than a window is one window.
    """
    smallest = np.full(VALUES, _NONE, np.uint64)
    if hashes.length:
        mixed = hashes.windows(min(window, hashes.length)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum.at(smallest, (mixed & np.uint64(VALUES - 1)).astype(np.int64), mixed)
    return np.where(smallest == _NONE, 0, 1 + (smallest >> np.uint64(8)) % np.uint64(0xFFFF)).astype(">u2")


def fingerprint(hashes: PrefixHashes) -> np.ndarray:
    """The values of a text's longest windows; for a text under ``SHORT`` code points also its length and
    the values of all shorter windows.

    Equal texts have equal fingerprints, and the more windows two texts share, the more values agree.
    """
    if hashes.length >= SHORT:
        return smallest_of_classes(hashes, WINDOWS[0])
    return np.concatenate([*(smallest_of_classes(hashes, w) for w in WINDOWS), [hashes.length]]).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of windows that two texts have in common (0 to 1), from their fingerprints.

    Two short texts are compared by windows that suit the shorter one, others by the longest windows. The
    share of agreeing values estimates common windows against all windows of both; it is turned into
    common windows against the mean of either. Two texts without characters are alike.
    """
    kind = 0
    if min(len(a), len(b)) > VALUES:
        kind = WINDOWS.index(common_window(int(min(a[-1], b[-1]))))
    a, b = (x[kind * VALUES : (kind + 1) * VALUES] for x in (a, b))
    used = (a != 0) | (b != 0)
    if not used.any():
        return 1.0
    agreeing = float(((a == b) & used).sum() / used.sum())
    return 2 * agreeing / (1 + agreeing)


def replace_ending(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shared_start bigint"
)


def _compared(doc_id: int | None, text: str, own: tuple[PrefixHashes, np.ndarray], following: str, other: tuple[PrefixHashes, np.ndarray]) -> tuple:
    edited = replace_ending(text, following)
    hashes, print_ = _hashed(edited)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited.encode("utf-8")).hexdigest(),
        own[1].tobytes().hex(),
        print_.tobytes().hex(),
        likeness(own[1], print_),
        likeness(own[1], other[1]),
        common_extension(own[0], 0, hashes, 0),
    )


def _hashed(text: str) -> tuple[PrefixHashes, np.ndarray]:
    hashes = PrefixHashes(text)
    return hashes, fingerprint(hashes)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text, and how alike they are.

    The edited text ends with the start of the next document, in descending ``doc_id`` order, the
    first following the last. ``near_edited`` and ``near_next`` are the likeness of a document to its
    edited text and to the next document, by shorter windows where one is short; ``shared_start`` is how many
    leading code points text and edited text have in common. A null text counts as empty. Null ids
    come last and repeated ids lie side by side; a single row is its own next document; an empty
    table gives an empty result; other columns are ignored.

    Documents are sorted once, in ranges of ``doc_id``. Each range is read in order and keeps back
    its first and last text; these few are matched across ranges afterwards.
    """
    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
    edges = [("shard", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple], shard: int | None = None, first: str | None = None, last: str | None = None) -> pa.RecordBatch:
            columns = [[row[i] for row in found] for i in range(len(names))] + [[x] * len(found) for x in (shard, first, last)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [*types, *(t for _, t in edges)])], [*names, *(n for n, _ in edges)]
            )

        first, held = None, None
        for batch in batches:
            found = []
            for doc_id, value in zip(*batch.columns):
                text = value.as_py() or ""
                own = _hashed(text)
                if held is None:
                    first = text
                else:
                    found.append(_compared(*held, text, own))
                held = (doc_id.as_py(), text, own)
            yield rows(found)
        if held is not None:
            yield rows([(held[0], *[None] * (len(names) - 1))], TaskContext.get().partitionId(), first, held[1])

    order = F.col("doc_id").desc_nulls_last()
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(order)
    ordered = ordered.sortWithinPartitions(order, F.col("text").desc_nulls_last())
    compared = stored(map_batches(ordered, each, f"{RESULT}, shard int, first_text string, last_text string"), "compared")

    shards = compared.where("shard is not null").select("shard")  # one row per range
    in_order = Window.orderBy("shard")
    around = shards.select(
        "shard",
        F.coalesce(F.lead("shard").over(in_order), F.min("shard").over(Window.partitionBy(F.lit(0)))).alias("next_shard"),
    )
    firsts = compared.where("shard is not null").select(F.col("shard").alias("next_shard"), F.col("first_text").alias("next_text"))
    lasts = compared.where("shard is not null").select("shard", "doc_id", "last_text")
    pairs = lasts.join(around, "shard").join(firsts, "next_shard").select("doc_id", "last_text", "next_text")

    def last_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_compared(i, t, _hashed(t), n, _hashed(n)) for i, t, n in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], names)

    return compared.where("shard is null").select(*names).union(map_batches(pairs, last_ones, RESULT))
