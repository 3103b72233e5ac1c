"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares words by the three-letter subsequences they share, gaps allowed: a subsequence
that spans s letters weighs ``DECAY ** s``, up to ``SPAN`` letters. So a word keeps most of its
likeness to an insult when letters are inserted, left out or inflected. Words are marked at both ends,
and spelt-out words (``i d i o t``) are read as one.

Training sees labelled documents sentence by sentence. Sentences of clean documents are clean; of a
toxic document only some are toxic, and the words that tell them are those that occur in too many
toxic documents for chance and hardly in clean ones. Nyström landmarks, taken from those words and from
the clean words most like them, turn the kernel into a linear machine.

Where insults are inflected, no form of theirs may be frequent enough to tell, and one form may be
chance. Then several forms of one stem in the same document tell, and a second machine learns them. A
document is as toxic as its worst word, or as the second worst of its inflected ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_batches, map_texts, text_slices

DECAY, SPAN = 0.7, 5
#: Places of a subsequence's second and third letter after its first.
GAPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
#: Letters that tell words apart; the edge of a word is 1, any other character 0.
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789àáâäãåæçèéêëìíîïñòóôöœùúûüß"
EDGE, KINDS = 1, 2 + len(LETTERS)
_CODES = np.zeros(0x250, np.int32)
_CODES[[ord(c) for c in LETTERS if ord(c) < 0x250]] = [2 + i for i, c in enumerate(LETTERS) if ord(c) < 0x250]
_SPELT = re.compile(r"(?<![^\W_])(?:[^\W_][\s.*_-]){2,}[^\W_](?![^\W_])")
_SENTENCES = re.compile(r"(?<=[.!?])\s+|\n+")
_INSIDE = re.compile(r"[#$%&*_'`~^+=<>@{}\\-]+")
_BREAKS = re.compile(r"[\s.,;:!?\"()\[\]|/]+")

#: Most labelled documents of each label that training reads, and most landmarks.
TRAINING_DOCUMENTS, LANDMARKS = 2000, 240
#: How many letters the stem of an inflected insult may have.
STEM_LETTERS = range(5, 13)
#: Words compared with landmarks or scored at once; bounds memory only.
WORDS_AT_ONCE = 8000


def words_of(text: str) -> list[str]:
    """Lower-cased words of a text, without signs inside them and with spelt-out ones put together."""
    text = text.lower()
    if _SPELT.search(text):
        text = _SPELT.sub(lambda m: re.sub(r"[\s.*_-]", "", m[0]), text)
    return _BREAKS.split(_INSIDE.sub("", text))


def _norms(lengths: np.ndarray) -> np.ndarray:
    """What a word of so many letters is divided by: the weight of its subsequences."""
    n = lengths + 2
    squares = sum(np.maximum(n - k, 0) * DECAY ** (2 * (k + 1)) for _, k in GAPS)
    return np.sqrt(np.maximum(squares, 1e-9))


def responses(words: list[str], table: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """For every word the weighted sum over its subsequences of their entries in ``table``, normalised.

    ``rows`` gives the row of ``table`` for each possible subsequence; without it the table has them all.
    """
    most = WORDS_AT_ONCE if table.ndim == 1 else WORDS_AT_ONCE // 8
    if len(words) > most:
        parts = (words[i : i + most] for i in range(0, len(words), most))
        return np.concatenate([responses(part, table, rows) for part in parts])
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], 0)
    edges = np.flatnonzero(points == 32)
    codes[edges] = EDGE
    passed = np.cumsum(points == 32)
    sums = np.zeros((len(points), *table.shape[1:]), np.float32)
    for j, k in GAPS:
        key = (codes[:-k] * KINDS + codes[j : j - k or None]) * KINDS + codes[k:]
        inside = np.flatnonzero(passed[k - 1 : -1] == passed[:-k])  # no edge between the first letter and the last
        key = key[inside] if rows is None else rows[key[inside]]
        sums[inside] += np.float32(DECAY ** (k + 1)) * table[key]
    lengths = np.diff(edges) - 1
    totals = np.add.reduceat(sums, edges[:-1], axis=0)
    return totals / _norms(lengths).astype(np.float32).reshape(-1, *[1] * (table.ndim - 1))


def _columns(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A table with a column per word, its normalised subsequences, and the table's row per subsequence."""
    weights: dict[int, dict[int, float]] = {}
    for column, word in enumerate(words):
        codes = [EDGE, *(int(_CODES[ord(c)]) if ord(c) < len(_CODES) else 0 for c in word), EDGE]
        for j, k in GAPS:
            for i in range(len(codes) - k):
                of_word = weights.setdefault((codes[i] * KINDS + codes[i + j]) * KINDS + codes[i + k], {})
                of_word[column] = of_word.get(column, 0.0) + DECAY ** (k + 1)
    weights.pop(0, None)
    table, rows = np.zeros((len(weights) + 1, len(words)), np.float32), np.zeros(KINDS**3, np.int32)
    for row, (key, of_word) in enumerate(weights.items(), start=1):
        rows[key] = row
        table[row, list(of_word)] = list(of_word.values())
    return table / _norms(np.array([len(w) for w in words])).astype(np.float32), rows


def _new_words(texts: list[str], toxic: list[bool]) -> Iterator[tuple[bool, set[str]]]:
    """Label and words of every document, from the sentences that occur in it first: copies tell nothing new."""
    seen: set[str] = set()
    for text, label in zip(texts, toxic):
        new = [s for s in _SENTENCES.split(text) if s not in seen]
        seen.update(new)
        yield label, {w for sentence in new for w in words_of(sentence)}


def _telling(marks: Iterable[tuple[bool, Iterable[str]]], purity: int) -> list[str]:
    """The marks of toxic documents, most frequent first.

    A mark tells when it occurs in so many toxic documents that none of all marks would do so by
    chance, and in clean ones at most once for ``purity`` toxic ones.
    """
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    documents = [0, 0]
    for label, own in marks:
        documents[label] += 1
        counts[label].update(own)
    clean, insults = counts
    share = max(documents[1], 1) / max(sum(documents), 2)
    least = max(3.0, np.log(100 * (len(clean) + len(insults) + 1)) / -np.log(min(share, 0.9)))
    return [m for m, n in sorted(insults.items(), key=lambda x: (-x[1], x[0])) if n >= least and clean[m] * purity <= n]


def telling_words(texts: list[str], toxic: list[bool]) -> list[str]:
    """The words that mark a sentence as toxic, most frequent first."""
    marks = ((label, [w for w in words if len(w) > 2]) for label, words in _new_words(texts, toxic) if words)
    return _telling(marks, purity=50)


def _stems(word: str) -> list[str]:
    """The beginnings of a word that may be its stem; endings have at least one letter."""
    return [word[:n] for n in STEM_LETTERS if n < len(word)]


def telling_stems(texts: list[str], toxic: list[bool]) -> list[str]:
    """The stems of which several forms in one document mark it as toxic, most frequent first."""

    def repeated(words: set[str]) -> list[str]:
        return [stem for stem, n in Counter(stem for w in words for stem in _stems(w)).items() if n > 1]

    return _telling(((label, repeated(words)) for label, words in _new_words(texts, toxic) if words), purity=10)


def _machine(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """Weights, the last one the bias, of a linear machine with squared hinge loss and classes of equal weight."""
    x = np.c_[features, np.ones(len(features))]
    y, share = np.where(labels, 1.0, -1.0), np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum()))
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn decision values into probabilities, fitted to softened labels."""
    yes, no = labels.sum(), (~labels).sum()
    target = np.where(labels, (yes + 1) / (yes + 2), 1 / (no + 2))
    x, w = np.c_[values, np.ones(len(values))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * w)
    return float(w[0]), float(w[1])


@dataclass
class ToxicityModel:
    """Weights per three-letter subsequence and a bias, for insults and for inflected ones, and the scale
    from decision values to probabilities."""

    table: np.ndarray | None = None
    bias: np.ndarray | None = None
    slope: float = 1.0
    offset: float = 0.0

    def decisions(self, texts: list[str]) -> np.ndarray:
        """The decision value of each text: that of its worst word, or of its second worst inflected one."""
        places: dict[str, int] = {}
        documents = [np.array(list({places.setdefault(w, len(places)) for w in words_of(t)})) for t in texts]
        values = responses(list(places), self.table) + self.bias
        worst = [values[own, 0].max() for own in documents]
        second = [np.partition(values[own, 1], -2)[-2] if len(own) > 1 else -np.inf for own in documents]
        # far outside the machines' margin a value says no more, and a wrong label there would flatten the scale
        return np.clip(np.maximum(worst, second), 0, 3)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic; 0 for a model that has seen no toxic documents."""
        if self.table is None or not texts:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * self.decisions(texts) + self.offset, -30, 30)))


def _word_weights(insults: list[str], clean: list[str], random: np.random.Generator) -> tuple[np.ndarray, float]:
    """Weight per subsequence, and bias, of a machine that tells insults, most frequent first, from clean words."""
    sample = [clean[i] for i in random.choice(len(clean), min(len(clean), 12_000), replace=False)]
    # insults with one more letter somewhere inside are insults too
    inserted = [w[:i] + LETTERS[random.integers(36)] + w[i:] for w in insults if len(w) > 4 for i in random.integers(1, len(w), 2)]
    known = set(clean)
    positives = insults + [w for w in inserted if w not in known]
    table, rows = _columns(insults[: LANDMARKS // 2])
    alike = responses(clean, table.sum(axis=1), rows)
    negatives = [clean[i] for i in np.argsort(-alike, kind="stable")[:2000]]
    landmarks = insults[: LANDMARKS // 2] + negatives[: LANDMARKS // 4] + sample[: LANDMARKS // 4]
    table, rows = _columns(landmarks)
    values, vectors = np.linalg.eigh(responses(landmarks, table, rows).astype(float))
    kept = values > 1e-4 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    examples = positives + negatives + sample
    for _ in range(3):
        features = responses(examples, table, rows) @ root
        weights = _machine(features, np.arange(len(examples)) < len(positives))
        per_subsequence = (table @ (root @ weights[:-1])).astype(np.float32)[rows]
        wrong = np.argsort(-responses(clean, per_subsequence), kind="stable")[:1000]  # the clean words it gets most wrong
        examples = examples + [clean[i] for i in wrong]
    return per_subsequence, float(weights[-1])


def train(texts: list[str], toxic: list[bool], seed: int = 0) -> ToxicityModel:
    """A model from labelled texts. Without telling words, or one of the labels, it calls nothing toxic."""
    labels = np.array(toxic, bool)
    random = np.random.default_rng(seed)
    apart = random.random(len(texts)) < 0.2  # these only set the scale: their words are new to the machine
    fitted = [(t, x) for t, x, a in zip(texts, toxic, apart) if not a]
    fitted_texts, fitted_labels = [t for t, _ in fitted], [x for _, x in fitted]
    stems = set(telling_stems(fitted_texts, fitted_labels))
    clean = sorted(set().union(*(words_of(t) for t, x in fitted if not x)) - {""})
    forms = Counter(w for t, x in fitted if x for w in set(words_of(t)) if stems.intersection(_stems(w)))
    kinds = [telling_words(fitted_texts, fitted_labels), [w for w, _ in sorted(forms.items(), key=lambda x: (-x[1], x[0]))]]
    if not clean or not any(kinds):
        return ToxicityModel()
    others = [w for w in clean if not stems.intersection(_stems(w))]  # one form of a stem in a clean document is chance
    machines = [_word_weights(k, c, random) if k and c else (np.zeros(KINDS**3, np.float32), -1.0) for k, c in zip(kinds, (clean, others))]
    model = ToxicityModel(np.stack([m[0] for m in machines], axis=1), np.array([m[1] for m in machines]))
    decisions = np.concatenate([np.zeros(0), *(model.decisions([t]) for t, a in zip(texts, apart) if a)])
    model.slope, model.offset = _logistic(decisions, labels[apart])
    return model


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on up to about ``most`` documents of each label, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null); ``usable`` selects among its rows. Only the drawn
    documents, a bounded number, come to the driver.
    """
    own = labels.where("toxic in (0, 1) and doc_id is not null")
    own = own.select("doc_id", "toxic") if usable is None else own.where(usable).select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in own.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    limits = F.when(F.col("toxic") == 1, most * 1_000_000 // max(1, counts.get(1, 0))).otherwise(most * 1_000_000 // max(1, counts.get(0, 0)))
    drawn = F.broadcast(own.where(place < limits))  # about twice ``most`` ids
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic").toArrow()
    order = sorted(zip((t or "" for t in rows["text"].to_pylist()), rows["toxic"].to_pylist()))
    return train([t for t, _ in order], [bool(x) for _, x in order])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) per row.

    A null text is scored as an empty one. Repeated rows and null ids stay as they are; an empty table
    gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        scores = shared.value.scores(texts)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores.astype(float)), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"]
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, rows, f"doc_id {id_type}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, column):
                yield rows.filter(pa.array(shared.value.scores(texts) < threshold))

    return map_batches(docs, each, docs.schema)
