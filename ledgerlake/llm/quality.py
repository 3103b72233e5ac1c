"""Quality scores by naive Bayes support vectors.

A text is the set of its byte n-grams, hashed to a fixed number of features, and of its n-grams of
marks that say whether a word repeats the one before, since repetition is poor whatever the word. Each indicator is
scaled by its class log-count ratio: how much commoner the n-gram is in good labelled texts than in
poor ones, counted over all labelled rows. A linear machine with hinge loss is then fitted to the
scaled indicators of a bounded number of these rows by dual coordinate descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_batches, map_texts, text_slices
from ledgerlake.operators.common import broadcast_if_small

#: Features that n-grams are hashed to, as a power of two, and the n-gram lengths in bytes.
BITS = 18
LENGTHS = (1, 2, 3, 4)
#: Successive words whose marks of repetition form one n-gram.
MARKS = 8
#: Documents of each label that the machine is fitted to, about.
TRAINING_DOCUMENTS = 2_000

_last = np.zeros(1 << BITS, np.int32)  # for each feature, where the text at hand had it last


def features(text: str) -> np.ndarray:
    """The distinct features of a text, each once."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8).astype(np.uint32)
    found, grams = [], np.zeros(len(data), np.uint32)
    for length in range(1, min(LENGTHS[-1], len(data)) + 1):
        grams = grams[: len(data) - length + 1] << np.uint32(8) | data[length - 1 :]
        if length in LENGTHS:
            found.append((grams + np.uint32(length)) * np.uint32(2654435761) >> np.uint32(32 - BITS))
    if not found:
        return np.zeros(0, np.uint32)
    words = text.split()
    if len(words) > 1:
        marks = np.fromiter(map(eq, words[1:], words), np.uint32, len(words) - 1)
        padded = np.concatenate([marks, np.zeros(MARKS - 1, np.uint32)])
        found.append(sum(padded[k : k + len(marks)] << np.uint32(k) for k in range(MARKS)))
    hashed = np.concatenate(found)
    places = np.arange(len(hashed), dtype=np.int32)
    _last[hashed] = places
    return hashed[_last[hashed] == places]


def log_count_ratios(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """How much commoner each feature is among good texts than among poor ones, as a logarithm, with one
    text of each label added that has every feature."""
    return np.log((good + 1) / (good + 1).sum()) - np.log((poor + 1) / (poor + 1).sum())


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: float = 1.0, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """Weights that minimise ``|w|^2 / 2 + cost * sum(max(0, 1 - sign * w.x))`` by dual coordinate descent.

    Example ``i`` has ``values[i]`` at places ``rows[i]`` and zero elsewhere. The dual variables of examples are
    changed one at a time, each to its best value, until none moves any more or ``rounds`` are over.
    """
    random, weights, dual = np.random.default_rng(seed), np.zeros(size), np.zeros(len(rows))
    squares = np.array([v @ v for v in values])
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(np.flatnonzero(squares)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i])
            changed = min(max(dual[i] + slack / squares[i], 0.0), cost)
            if changed != dual[i]:
                weights[rows[i]] += (changed - dual[i]) * signs[i] * values[i]
                moved = max(moved, abs(changed - dual[i]))
                dual[i] = changed
        if moved < 1e-3 * cost:
            break
    return weights


def fit_logistic(decisions: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn decision values into probabilities, by Newton's method on smoothed labels."""
    aims = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    design, found = np.stack([decisions, np.ones(len(decisions))], axis=1), np.zeros(2)
    for _ in range(50):
        chances = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (chances - aims) + 1e-3 * found
        step = np.linalg.solve((design * (chances * (1 - chances))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
        found -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


@dataclass
class QualityModel:
    """Scaled weights per feature and their log-count ratios; the slope and offset of the score."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def decision(self, found: np.ndarray) -> float:
        """The machine's value for a text with these features; scaled indicators have length one."""
        scaled = self.ratios[found]
        return float(self.weights[found] @ scaled / max(np.sqrt(scaled @ scaled), 1e-12))

    def scores(self, texts: list[str]) -> np.ndarray:
        decisions = np.array([self.decision(features(text)) for text in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * decisions + self.offset, -30, 30)))


def train(ratios: np.ndarray, examples: list[np.ndarray], good: np.ndarray, seed: int = 0) -> QualityModel:
    """A model from the features of labelled texts; a fifth of them only set the scale of the score."""
    apart = np.random.default_rng(seed).random(len(examples)) < 0.2
    model = QualityModel(ratios.astype(np.float32), np.zeros(len(ratios), np.float32))
    rows, values = [], []
    for i in np.flatnonzero(~apart):
        scaled = ratios[examples[i]]
        rows.append(examples[i])
        values.append(scaled / max(np.sqrt(scaled @ scaled), 1e-12))
    model.weights = fit_hinge(rows, values, np.where(good[~apart], 1.0, -1.0), len(ratios)).astype(np.float32)
    decisions = np.array([model.decision(examples[i]) for i in np.flatnonzero(apart)])
    model.slope, model.offset = fit_logistic(decisions, good[apart])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Count n-grams in every labelled text and fit the machine to about ``most`` of each label.

    ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null); ``usable`` selects among its rows. The fitted rows
    are drawn by a hash of ``doc_id``. Only counts per feature and the drawn rows' feature sets, both of bounded
    size, come to the driver. Without rows of both labels every text scores the share of good ones.
    """
    own = labels.where("quality in (0, 1) and doc_id is not null")
    own = (own if usable is None else own.where(usable)).select("doc_id", "quality")
    texts = docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for rows, own_texts in text_slices(batch):
                for quality, text in zip(rows.column("quality").to_pylist(), own_texts):
                    counts[quality, features(text)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["feature", "poor", "good"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own_texts in text_slices(batch):
                flags = np.zeros((len(own_texts), 1 << BITS), bool)
                for flag, text in zip(flags, own_texts):
                    flag[features(text)] = True
                packed = [zlib.compress(np.packbits(flag).tobytes(), 1) for flag in flags]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(packed, pa.binary())], ["doc_id", "quality", "packed"])

    labelled = texts.join(broadcast_if_small(own), "doc_id").select("doc_id", "quality", "text")
    sums = map_batches(labelled, count, "feature bigint, poor bigint, good bigint").groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toArrow()
    counts = np.zeros((2, 1 << BITS))
    counts[:, sums["feature"].to_numpy()] = sums["poor"].to_numpy(), sums["good"].to_numpy()
    of_label = {row["quality"]: row["count"] for row in own.groupBy("quality").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    limits = [most * 1_000_000 // max(1, of_label.get(quality, 0)) for quality in (0, 1)]
    drawn = F.broadcast(own.where(place < F.when(F.col("quality") == 1, limits[1]).otherwise(limits[0])))  # about twice ``most`` ids
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fitted = map_batches(texts.join(drawn, "doc_id").select("doc_id", "quality", "text"), pack, f"doc_id {id_type}, quality int, packed binary").toArrow()
    rows = sorted(zip(fitted["packed"].to_pylist(), fitted["quality"].to_pylist()))
    examples = [np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))) for packed, _ in rows]
    return train(log_count_ratios(counts[1], counts[0]), examples, np.array([quality == 1 for _, quality in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on) per row.

    A null text is scored as an empty one. Repeated rows and null ids stay as they are; an empty table gives an
    empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        scores = shared.value.scores(texts)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores.astype(float)), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"]
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, rows, f"doc_id {id_type}, score double, predicted int")
