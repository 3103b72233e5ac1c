"""Collocated phrases from weighted acyclic automata.

Every task turns the n-grams of its texts, sorted, into a count transducer: an acyclic automaton
that reads a phrase word by word and returns how often it occurs. Phrases with a common beginning
share its states. Transducers are cut at common bounds in phrase order; those of one prefix range
meet in one task, whose union sums their weights. Phrases that are frequent enough then become
rows, and composing the parts of each candidate with these counts scores it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.batches import SLICE_CHARS, map_batches
from ledgerlake.llm.storage import stored
from ledgerlake.operators.common import broadcast_if_small

#: Words whose n-grams a task sorts at once.
BLOCK_WORDS = 3_000_000
#: To place the bounds between ranges, every so many words of some texts are looked at: texts per range, words
#: from one place to the next, and places in a text at most.
TEXTS_PER_RANGE = 10
APART = 50
PLACES = 10_000

#: Characters that end a piece become line feeds and tabs become spaces. No UTF-8 text holds the byte END.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
END = b"\xff"

TRANSDUCER = "lang string, part int, words binary, ends binary, levels array<struct<parents: binary, labels: binary, weights: binary>>"

#: The states of one depth, each reached by one arc: the state it leaves, its word, and the count of the phrase that ends there.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def split_words(text: str) -> Iterator[list[bytes]]:
    """The words of a text, A-Z in lower case, with ``END`` after every piece, about a million characters at a time."""
    start = 0
    while start < len(text):
        end = start + SLICE_CHARS
        if end < len(text):  # go on to the end of the word
            ends = [found for found in (text.find(space, end) for space in " \n") if found >= 0]
            end = min(ends, default=len(text))
        yield text[start:end].encode("utf-8").lower().translate(BREAKS).replace(b"\n", b" \xff ").split(b" ")
        start = end
    yield [END]


class _Codes(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def count_ngrams(codes: np.ndarray, longest: int) -> list[Level]:
    """A transducer of all n-grams of up to ``longest`` words. Each depth extends the sorted n-grams of the one before.

    ``codes`` numbers words from 0 on without gaps; -1 parts them and comes last.
    """
    at = np.flatnonzero(codes >= 0)
    state = codes[at]
    weights = np.bincount(state)
    levels = [(np.zeros(len(weights), np.int64), np.arange(len(weights)), weights)]
    for depth in range(1, longest):
        inside = codes[at + depth] >= 0
        at, state = at[inside], state[inside]
        keys, state, weights = np.unique(state.astype(np.int64) << 32 | codes[at + depth], return_inverse=True, return_counts=True)
        levels.append((keys >> 32, keys & 0xFFFFFFFF, weights))
    return levels


def cut_places(words: list[bytes], levels: list[Level], bound: tuple[bytes, ...]) -> list[int]:
    """For each depth, how many states hold phrases that come before ``bound``, which has as many words as there are depths."""
    first, exact, places = 0, True, []
    for depth, ((parents, labels, _), word) in enumerate(zip(levels, bound)):
        low, high = np.searchsorted(parents, [first, first + 1])
        if exact:
            place = bisect_left(words, word)
            low += np.searchsorted(labels[low:high], place)
            exact = bool(low < high and labels[low] == place and words[place] == word)
        first = int(low)
        places.append(first + (exact and depth + 1 < len(levels)))  # the beginning of a phrase comes before it
    return places


def cut(words: pa.Array, levels: list[Level], bounds: list[tuple[bytes, ...]]) -> Iterator[tuple[int, pa.Array, list[Level]]]:
    """The transducer in parts, by sorted ``bounds``: the number of each part, its words and its states.

    A part that begins within the phrases of one beginning has that beginning's states with weight 0.
    """
    listed = words.to_pylist()
    places = [[0] * len(levels), *(cut_places(listed, levels, bound) for bound in bounds), [len(labels) for _, labels, _ in levels]]
    for part, (starts, ends) in enumerate(zip(places, places[1:])):
        if starts == ends:
            continue
        own: list[Level] = []
        first = None  # the state that the first one of the next depth leaves
        for (parents, labels, weights), start, end in zip(reversed(levels), reversed(starts), reversed(ends)):
            low = start if first is None else min(start, first)
            kept = weights[low:end].copy()
            kept[: start - low] = 0
            if own:
                own[-1] = (own[-1][0] - low, *own[-1][1:])
            own.append((parents[low:end], labels[low:end], kept))
            first = int(parents[low]) if low < end else None
        own.reverse()
        used = np.unique(np.concatenate([labels for _, labels, _ in own]))
        yield part, words.take(pa.array(used)), [(parents, np.searchsorted(used, labels), weights) for parents, labels, weights in own]


def union(parts: list[tuple[pa.Array, list[Level]]]) -> tuple[pa.Array, list[Level]]:
    """One transducer that returns the sum of what ``parts`` return."""
    coded = pa.concat_arrays([words for words, _ in parts]).dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    renamed = np.split(rank[coded.indices.to_numpy()], np.cumsum([len(words) for words, _ in parts])[:-1])
    states, levels = None, []
    for depth in range(len(parts[0][1])):
        own = [levels_of[depth] for _, levels_of in parts]
        parents = np.concatenate([parent if states is None else known[parent] for (parent, _, _), known in zip(own, states or own)])
        labels = np.concatenate([names[label] for (_, label, _), names in zip(own, renamed)])
        keys, merged = np.unique(parents.astype(np.int64) << 32 | labels, return_inverse=True)
        weights = np.bincount(merged, np.concatenate([weight for _, _, weight in own]), len(keys)).astype(np.int64)
        levels.append((keys >> 32, keys & 0xFFFFFFFF, weights))
        states = np.split(merged, np.cumsum([len(label) for _, label, _ in own])[:-1])
    return coded.dictionary.take(order), levels


def phrases_of(words: pa.Array, levels: list[Level], least: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each depth its phrases with a count of ``least`` or more, and these counts."""
    for depth, (_, _, weights) in enumerate(levels):
        found = state = np.flatnonzero(weights >= least)
        spelt = []
        for parents, labels, _ in reversed(levels[: depth + 1]):
            spelt.append(words.take(pa.array(labels[state])))
            state = parents[state]
        yield depth + 1, pc.binary_join_element_wise(*reversed(spelt), b" ").cast(pa.string()), weights[found]


def _pressed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^31, compressed with all their lowest bytes first, then all second ones, and so on."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _numbers(pressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(pressed), np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(-1)


def _packed(words: pa.Array, levels: list[Level]) -> tuple[bytes, bytes, list[dict[str, bytes]]]:
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int32, len(words) + 1)
    # parents only rise, so their steps take fewer bytes
    shown = [{"parents": np.diff(parents, prepend=0), "labels": labels, "weights": weights} for parents, labels, weights in levels]
    packed = [{name: _pressed(numbers) for name, numbers in level.items()} for level in shown]
    return zstandard.compress(memoryview(data)[: ends[-1]], 1), _pressed(np.diff(ends)), packed


def _unpacked(words: bytes, ends: bytes, levels: list[dict[str, bytes]]) -> tuple[pa.Array, list[Level]]:
    places = np.cumsum(np.append(0, _numbers(ends)), dtype=np.int32)
    own = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(zstandard.decompress(words))])
    return own, [(np.cumsum(_numbers(level["parents"]), dtype=np.int64), _numbers(level["labels"]), _numbers(level["weights"])) for level in levels]


def range_bounds(texts: DataFrame, longest: int, ranges: int) -> list[tuple[str, tuple[bytes, ...]]]:
    """Sorted bounds that part the phrases of all languages into at most ``ranges`` ranges of like size.

    They come from phrases of some texts, as many as grow with ``ranges``, and only decide which task counts what.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = [word for part in split_words(text) for word in part if word and word != END]
                starts = range(len(words) % APART, len(words) - longest, max(APART, len(words) // PLACES))
                found = [words[start : start + longest] for start in starts]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.list_(pa.binary()))], ["lang", "words"])

    share = min(1.0, ranges * TEXTS_PER_RANGE / max(1, texts.count()))
    seen = map_batches(texts.sample(share, seed=1), look, "lang string, words array<binary>").toArrow()
    found = sorted(zip(seen["lang"].to_pylist(), map(tuple, seen["words"].to_pylist())))
    return sorted({found[i * len(found) // ranges] for i in range(1, ranges)}) if found else []


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``size`` (words), ``phrase`` and ``f`` of every phrase of up to ``longest`` words that occurs ``least`` times.

    Rows of size 0 hold, without a phrase, word occurrences of all words; a language may have several.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = range_bounds(texts, longest, ranges)
    bounds = docs.sparkSession.sparkContext.broadcast(chosen)

    def transducers(codes: _Codes, seen: list[np.ndarray], lang: str) -> Iterator[pa.RecordBatch]:
        named = pa.array(codes, pa.binary())
        order = pc.array_sort_indices(named).to_numpy()
        rank = np.empty(len(order) + 1, np.int64)
        rank[order] = np.arange(len(order))
        rank[-1] = -1  # the end of a piece
        before = bisect_left(bounds.value, (lang,))
        own_bounds = [words for other, words in bounds.value[before:] if other == lang]
        for part, words, levels in cut(named.take(pa.array(order)), count_ngrams(rank[np.concatenate(seen)], longest), own_bounds):
            columns = [[lang], [before + part], *([x] for x in _packed(words, levels))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[_Codes, list[np.ndarray]]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                codes, seen = held.setdefault(lang.as_py(), (_Codes(), []))
                codes_of = codes.__getitem__
                for words in split_words(text.as_py()):
                    own = np.fromiter((-1 if w == END else codes_of(w) for w in words if w), np.int32)
                    seen.append(own)
                    size += len(own)
                if size >= BLOCK_WORDS:
                    for name, (codes, seen) in held.items():
                        if codes:
                            yield from transducers(codes, seen, name)
                    held, size = {}, 0
        for name, (codes, seen) in held.items():
            if codes:
                yield from transducers(codes, seen, name)

    def merge(pieces: pa.Table) -> pa.Table:
        rows = pieces.select(["words", "ends", "levels"]).to_pylist()
        words, levels = union([_unpacked(**row) for row in rows])
        lang = pieces["lang"][0].as_py()
        found = [(0, pa.array([None], pa.string()), levels[0][2].sum(keepdims=True)), *phrases_of(words, levels, least)]
        return pa.concat_tables(
            pa.table([pa.array([lang] * len(f), pa.string()), pa.array(np.full(len(f), size, np.int32)), phrases, pa.array(f, pa.int64())], ["lang", "size", "phrase", "f"])
            for size, phrases, f in found
        )

    level = pa.struct([("parents", pa.binary()), ("labels", pa.binary()), ("weights", pa.binary())])
    names = ["lang", "part", "words", "ends", "levels"]
    types = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.list_(level)]
    pieces = map_batches(texts, count, TRANSDUCER).repartitionById(len(chosen) + 1, "part")
    return pieces.groupBy("part", "lang").applyInArrow(merge, "lang string, size int, phrase string, f bigint")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language whose words occur together most for their frequency.

    Columns: ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a`` (its occurrences, ``least`` or more), ``l`` and ``r``
    (those of the two parts of the cut that scores lowest), ``n`` (all words of the language) and ``score``, a million
    times ``a * a / (l * r)``, rounded down. A phrase is left out if a longer candidate holds it and occurs in
    ``covered`` percent of its places. Repeated rows count as often as they occur; null texts count as empty; an
    empty table gives an empty result; other columns are ignored.
    """
    counts = stored(count_phrases(docs, longest, least), "phrase_counts")
    known = counts.where("size > 0")
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    candidates = known.where("size > 1").withColumnRenamed("f", "a")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    for name, part in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - size)")):
        of_parts = known.where(F.col("size") < longest).select("lang", F.col("phrase").alias("part"), F.col("f").alias(name))
        cuts = cuts.withColumn("part", F.expr(part)).join(broadcast_if_small(of_parts), ["lang", "part"]).drop("part")
    # decimals keep the products exact
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    cuts = cuts.withColumns(wide).withColumn("score", F.expr("(a * a * 1000000) div (l * r)"))
    lowest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k"))
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(lowest.alias("cut")).select("lang", "phrase", "size", "a", "cut.*")
    inner = "flatten(transform(sequence(2, size - 1), w -> transform(sequence(0, size - w), i -> array_join(slice(split(phrase, ' '), i + 1, w), ' '))))"
    holders = candidates.where("size > 2").select("lang", "a", F.explode(F.expr(inner)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(holders, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).join(broadcast_if_small(totals), "lang")
    return ranked.select("lang", "rank", "phrase", *(F.col(name).cast("bigint") for name in ("a", "l", "r", "n", "score")))
