from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, fp string, epoch int"


@pytest.fixture(scope="session")
def odd_texts() -> list[str]:
    """Texts made up for tests: empty, spaces only, many scripts, special strings, and one very long."""
    rng = random.Random(5)
    letters = "ab  \n\tthe's é1!?日🎉\x1c\x85,.<|endoftext|>"
    texts = ["", " ", "\n\n", "a", "naïve Straße ΑΣ İ", "x<|endoftext|>y", "x<|ENDOFTEXT|>y <|EndOfText|>", "  two  spaces ", "日本語 テキスト", "q" * 3000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return texts + ["long words and more " * 15_000]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Documents with null ids and texts, repeated rows, and columns named like those of results."""
    rows = [(i, t, "en", f"src{i % 3}", len(t)) for i, t in enumerate(odd_texts)]
    rows += [(1000, None, None, None, None), (None, "no id", "en", "src0", 5), (None, None, None, None, None), rows[4], rows[4]]
    return spark.createDataFrame([(*r, "x", "y", 7) for r in rows], DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
