"""Spelling variants: words that differ by one letter, grouped under their commonest form.

Two words of at most n letters differ by a single edit if and only if their common beginning and
their common ending together reach n - 1 letters. Words are dealt into blocks that agree outside a
gap of a few letters, so every such pair meets in the one block whose gap holds the first letter
that differs. Within a block, padded matrices of code points are compared tile against tile.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_batches, text_slices
from ledgerlake.llm.storage import stored
from ledgerlake.operators.common import broadcast_if_small

#: Letters of a gap, and the most gaps a word has: gaps of words with more letters than ``GAP * GAPS`` are wider.
#: With two letters a block holds at most all words of two letters and of one, whatever the texts.
GAP = 2
GAPS = 32
#: Letters compared at once, and words a task counts before it passes them on.
TILE = 1 << 22
COUNTED = 500_000

#: A pseudo-random 64-bit number per code point, for checksums of beginnings and endings.
NUMBERS = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def letters_of(words: list[str], length: int) -> np.ndarray:
    """Words of at most ``length`` letters as a matrix of code points, padded with zeros."""
    return np.array([word.encode("latin-1") for word in words], f"S{length}").view(np.uint8).reshape(len(words), length)


def gaps_of(length: int) -> np.ndarray:
    """Where the gaps begin that pairs of words, the longer of ``length`` letters, are compared by."""
    return np.arange(0, length, max(GAP, -(-length // GAPS)))


def block_keys(letters: np.ndarray, longer: int) -> np.ndarray:
    """For words of one length, a row per word with its block for each gap, among pairs whose longer word has ``longer`` letters."""
    count, length = letters.shape
    powers = np.multiply.accumulate(np.full(length + 1, STEP))
    values = NUMBERS[letters]
    zero = np.zeros((count, 1), np.uint64)
    begun = np.concatenate([zero, np.cumsum(values * powers[:length], axis=1)], axis=1)
    ended = np.concatenate([zero, np.cumsum(values[:, ::-1] * powers[:length], axis=1)], axis=1)
    starts = gaps_of(longer)
    after = longer - np.append(starts[1:], longer)  # letters behind each gap
    keys = (begun[:, starts] ^ (begun[:, starts] >> np.uint64(29))) * STEP + ended[:, after] * np.uint64(0xBF58476D1CE4E5B9)
    return (keys ^ (keys >> np.uint64(32))) * STEP + starts.astype(np.uint64) * powers[1]


def near_pairs(words: list[str], keys: np.ndarray, gaps: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs a single edit apart, the longer word of ``longer`` letters, that share a block and
    first differ within its gap. Rows of a block lie side by side."""
    ahead = letters_of(words, longer)
    lengths = (ahead > 0).sum(axis=1)
    behind = ahead[:, ::-1].copy()
    short = np.flatnonzero(lengths < longer)
    behind[short, : longer - 1], behind[short, longer - 1] = behind[short, 1:], 0
    width = max(GAP, -(-longer // GAPS))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    left = np.arange(len(words))
    rows = max(1, TILE // longer)
    for shift in range(1, len(words)):
        left = left[left < len(words) - shift]
        left = left[keys[left] == keys[left + shift]]
        if not len(left):
            break
        for start in range(0, len(left), rows):
            a = left[start : start + rows]
            a = a[(lengths[a] == longer) | (lengths[a + shift] == longer)]
            b = a + shift
            # a column of differences ends the search where all letters agree
            common = (ahead[a] != ahead[b]).argmax(axis=1)
            ending = (behind[a] != behind[b]).argmax(axis=1)
            near = (common + ending >= longer - 1) & (common >= gaps[a]) & (common < gaps[a] + width)
            found.append((a[near], b[near]))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *side]) for side in zip(*found)) if found else (none, none)


def count_words(docs: DataFrame, shortest: int, damaged: int | None) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters with ``shortest`` or more letters that occur twice or more.

    With ``damaged``, one (document, run) pair in so many, by a checksum, has lost a letter.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for rows, texts in text_slices(batch):
                for doc_id, text in zip(rows.column(0), texts):
                    own = Counter(runs.findall(text.encode("utf-8").lower().decode("utf-8")))
                    if damaged:
                        begun = zlib.crc32(f"{doc_id}:".encode())
                        for word in [w for w in own if zlib.crc32(w.encode("utf-8"), begun) % damaged == 0]:
                            place = zlib.crc32(word.encode("utf-8"), begun) % len(word)
                            n, shorter = own[word], word[:place] + word[place + 1 :]
                            own[word] = 0
                            if len(shorter) >= shortest:
                                counts[shorter] += n
                    counts.update(own)
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return map_batches(docs.select("doc_id", "text"), count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word once per block it belongs to."""
    for batch in batches:
        lengths = np.array([len(word) for word in batch.column("word").to_pylist()])
        for length in np.unique(lengths):
            length = int(length)
            same = np.flatnonzero(lengths == length)
            step = max(1, TILE // (length * min(length, GAPS)))
            for start in range(0, len(same), step):
                part = batch.take(pa.array(same[start : start + step]))
                letters = letters_of(part.column("word").to_pylist(), length)
                for longer in (length, length + 1):
                    keys, gaps = block_keys(letters, longer), gaps_of(longer)
                    row = pa.array(np.repeat(np.arange(len(letters)), len(gaps)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(keys.size, longer, np.int32)),
                            pa.array(keys.reshape(-1).view(np.int64)),
                            pa.array(np.tile(gaps, len(letters)).astype(np.int32)),
                            part.column("word").take(row),
                            part.column("n").take(row),
                        ],
                        ["longer", "key", "gap", "word", "n"],
                    )


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and tile, how many words are near it and which of them is the commonest, from rows sorted by block."""

    def compare(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        longer, words, n = rows.column("longer").to_numpy(), rows.column("word").to_pylist(), rows.column("n").to_numpy()
        keys, gaps = rows.column("key").to_numpy(), rows.column("gap").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(longer)) + 1).tolist(), len(longer)]
        for start, end in zip(edges, edges[1:]):
            a, b = near_pairs(words[start:end], keys[start:end], gaps[start:end], int(longer[start]))
            if len(a):
                of, near = np.concatenate([a, b]) + start, np.concatenate([b, a]) + start
                yield pa.RecordBatch.from_arrays(
                    [rows.column("word").take(pa.array(of)), rows.column("word").take(pa.array(near)), pa.array(n[near])], ["word", "near", "n"]
                )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])  # the last block may go on in the next batch
        if last or (held and held[-1].column("key")[-1].as_py() != keys[0]):
            yield from compare(pa.concat_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from compare(pa.concat_batches(held))


def spelling_variants(docs: DataFrame, shortest: int = 7, times: int = 10, damaged: int | None = None) -> DataFrame:
    """Every word of ``shortest`` or more Latin letters that occurs twice or more, with the form it is a variant of.

    Columns: ``word``, ``form`` (the commonest word one inserted, deleted or replaced letter away, ties to the smallest
    in code-point order, if ``times`` as common as the word; else null), ``root`` (from the word, forms followed to the
    last), ``n`` (occurrences), ``n_near`` (words a single edit away) and ``form_n``. Only A-Z are lower-cased.

    Null and empty texts hold no words; repeated rows count as often as they occur; an empty table gives an empty
    result; other columns are ignored. ``damaged`` removes letters from some words, as a test of recovery.
    ``times`` is 2 or more, so that no form leads back to its word.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    words = stored(count_words(docs, shortest, damaged), "words")
    blocks = map_batches(words, _blocks, "longer int, key bigint, gap int, word string, n bigint")
    sorted_blocks = blocks.repartition("longer", "key").sortWithinPartitions("longer", "key")
    pairs = map_batches(sorted_blocks, _near, "word string, near string, n bigint")
    best = F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    formed = F.expr(f"-best.less >= {times} * n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n")
    )
    known = stored(known, "word_forms")
    # each form is ``times`` as common as its word, so this many links reach the last one
    most = known.agg(F.max("form_n")).first()[0] or 0
    links = known.where("form is not null").select("word", F.col("form").alias("root"))
    reached, steps = 1, 0
    while 2 * times**steps <= most:
        steps += 1
    while reached < steps:
        onward = broadcast_if_small(links.select(F.col("word").alias("root"), F.col("root").alias("further")))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word_roots")
        reached *= 2
    found = known.join(links, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
