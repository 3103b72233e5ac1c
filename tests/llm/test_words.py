"""Quality, phrases and spelling variants against brute force and held-out labels."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm.phrases import collocations
from ledgerlake.llm.quality import features, fit_hinge, learn_quality, score_quality
from ledgerlake.llm.spelling import spelling_variants


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def labelled(count: int, seed: int) -> list[tuple[str, int]]:
    """Made-up documents; every fourth one is poor: shouted, full of signs, or the same words again and again."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter san du vel ors pin gra".split()
    found = []
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 80))]
        spoilt = [[w.upper() + "!!" for w in words], [w + "%%%" for w in words], [w for w in words for _ in range(5)]]
        found.append((" ".join(words if i % 4 else rng.choice(spoilt)) + ".", int(i % 4 > 0)))
    return found


def test_quality_on_documents_kept_apart(spark, odd_documents, no_documents):
    rows = labelled(800, 1)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)] + [(9000, None), (None, 1)], "doc_id bigint, quality int")
    model = learn_quality(docs, labels, most=300)
    test = labelled(400, 2)
    assert sum((s >= 0.7) == bool(x) for s, (_, x) in zip(model.scores([t for t, _ in test]), test)) >= 392
    scored = score_quality(odd_documents, model)
    assert scored.count() == odd_documents.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    assert score_quality(no_documents, model).count() == 0
    unlabelled = learn_quality(no_documents, labels)
    assert 0 <= unlabelled.scores(["any text", ""]).min() <= 1


def test_features_are_distinct_and_repetition_is_one():
    assert len(features("")) == 0
    found = features("naïve naïve naïve")
    assert len(set(found.tolist())) == len(found)
    assert set(features("a a a a")) & set(features("zz zz zz zz")) - set(features("a b c d"))


def test_hinge_fit_reaches_the_least_loss():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60, 3))
    signs = np.where(points @ [1.0, -2.0, 0.5] + rng.normal(size=60) > 0, 1.0, -1.0)

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - signs * (points @ w)).sum()

    found = fit_hinge([np.arange(3)] * 60, list(points), signs, 3, rounds=2000)
    assert all(loss(found) <= loss(found + rng.normal(size=3) * scale) + 1e-3 for scale in (0.001, 0.01, 0.1, 1) for _ in range(50))


def expected_collocations(rows, longest, least, top, covered):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {phrase: c for phrase, c in f.items() if len(phrase) > 1 and c >= least}
        held = {
            inner
            for phrase, c in candidates.items()
            for size in range(2, len(phrase))
            for inner in (phrase[i : i + size] for i in range(len(phrase) - size + 1))
            if 100 * c >= covered * candidates[inner]
        }
        ranked = []
        for phrase in candidates.keys() - held:
            a = f[phrase]
            parts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


@pytest.mark.parametrize("longest, least, top, covered", [(3, 10, 2000, 50), (4, 3, 25, 70)])
def test_collocations_equal_brute_force(spark, longest, least, top, covered):
    rng = random.Random(3)
    words = ["the", "The", "of", "a", "bb", "é", "x\x01", "x", "ZZ", "\xa0q", "c1", "c2", "c3"]
    marks = [" ", " ", " ", "  ", "\t", ".", "\n", ", "]
    rows = [("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), ("a b c", "fr"), ("one two " * 200_000, "long")]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(5)
    found = [tuple(r) for r in collocations(docs, longest, least, top, covered).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_collocations(rows, longest, least, top, covered)


def test_no_documents_have_no_phrases_or_words(spark, no_documents):
    assert collocations(no_documents).count() == 0
    assert spelling_variants(no_documents).count() == 0


def expected_variants(rows, shortest, times, damaged):
    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if damaged and h % damaged == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= shortest:
                counts[word] += 1
    n = {word: c for word, c in counts.items() if c > 1}

    def single_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1 :])

    near = {a: [b for b in n if abs(len(a) - len(b)) < 2 and single_edit(a, b)] for a in n}
    best = {a: min(found, key=lambda b: (-n[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if n[b] >= times * n[a]}
    rows = set()
    for word, count in n.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, count, len(near[word]), n.get(form.get(word))))
    return rows


@pytest.mark.parametrize("shortest, times, damaged", [(7, 10, 31), (3, 2, None)])
def test_spelling_variants_equal_brute_force(spark, shortest, times, damaged):
    rng = random.Random(3)
    known = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(shortest - 1, 12))) for _ in range(40)] + ["x" * 3000 + "abcdefgh", "q" * 90]

    def misspelt(word):
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abñÿ") + word[i:], word[:i] + "z" + word[i + 1 :]])
        return word

    rows = [(i, " ".join(misspelt(rng.choice(known[:8] if rng.random() < 0.7 else known)) for _ in range(50))) for i in range(300)]
    rows += [(None, "Abcdefghij abcdefghij"), (7, None), (8, ""), (9, "1 2 3"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, word string, n int").repartition(5)
    found = [tuple(r) for r in spelling_variants(docs, shortest, times, damaged).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_variants(rows, shortest, times, damaged)
