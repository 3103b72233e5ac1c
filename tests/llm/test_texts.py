"""Toxicity, secrets, page texts and prefix hashes."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest

from ledgerlake.llm.html_text import extract_text, visible_text
from ledgerlake.llm.prefix_hashes import PrefixHashes, common_extension, compare_with_next, fingerprint, likeness, replace_ending
from ledgerlake.llm.secrets import assigned_literals, find_secrets, redact_secrets, scan_secrets
from ledgerlake.llm.toxicity import drop_toxic, learn, score_toxicity, train


def sentences(count: int, seed: int) -> list[tuple[str, int]]:
    """Made-up documents of syllable words; every fifth one holds mild made-up insults."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter san du vel ors pin gra".split()
    found = []
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(60)]
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(["blockhead", "numskull", "dimwit"]))
        found.append((" ".join(words) + ".", int(i % 5 == 0)))
    return found


def test_toxicity_on_documents_kept_apart(spark, odd_documents, no_documents):
    rows = sentences(600, 1)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)] + [(7000, None)], "doc_id bigint, toxic int")
    model = learn(docs, labels, most=400)
    test = sentences(300, 2)
    scores = model.scores([t for t, _ in test])
    assert sum((s >= 0.7) == bool(x) for s, (_, x) in zip(scores, test)) >= 295
    gapped = model.scores(["you d i m w i t", "what a numsk-ull", "blockkhead", "kalomi ter"])
    assert (gapped[:3] >= 0.7).all() and gapped[3] < 0.5
    scored = score_toxicity(odd_documents, model)
    assert scored.count() == odd_documents.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    assert drop_toxic(odd_documents, model).columns == odd_documents.columns
    assert drop_toxic(docs, model).join(labels.where("toxic = 1"), "doc_id").count() <= 3
    assert score_toxicity(no_documents, model).count() == 0


def test_without_toxic_examples_nothing_is_toxic():
    assert train(["a b c", "d e f"], [False, False]).scores(["anything"]).tolist() == [0.0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("password = 'abcdefghijkl'", {"assign:0:24"}),
        ("token: secret: ABCDEFGHIJKLMNOP", set()),  # the short match uses up the second name
        ("key AKIAABCDEFGHIJKLMN and AKIASHORT", {"access:4:22"}),
        ("0123456789abcdef 0123456789abcde", {"hex:0:16"}),
        ("é API-KEY apikey:ABCDEFGHIJKL", {"assign:10:29"}),
        ("paſsword=abcdefghijklmn", set()),
        ("", set()),
    ],
)
def test_patterns(text, expected):
    """The credentials are made up for the test."""
    assert {f"{kind}:{a}:{b}" for a, b, kind in find_secrets(text) if kind != "literal"} == expected


def test_literals_are_found_through_other_names():
    """The credentials are made up for the test."""
    text = 'k = "Xy7Gh2qP9zLm4"\nname = "Xy7Gh2qP9zLm5"\ndbPassword = k\n{"client_secret": "changeme"}'
    assert [text[a:b] for a, b in assigned_literals(text)] == ["Xy7Gh2qP9zLm4"]


@pytest.mark.parametrize(
    "text",
    [
        'signing_key                     = "Xy7Gh2qP9zLm4"',
        'signing_key =                     "Xy7Gh2qP9zLm4"',
        "signing_key\t=\tXy7Gh2qP9zLm4",
        "signing_key:\t \tXy7Gh2qP9zLm4",
        'password: str = "Xy7Gh2qP9zLm4"',
        'password: string = "Xy7Gh2qP9zLm4"',
        "password?: string|null='Xy7Gh2qP9zLm4'",
        'password: Optional[str] = "Xy7Gh2qP9zLm4"',
        "const PASSWORD: &'static str = \"Xy7Gh2qP9zLm4\";",
        'var password string = "Xy7Gh2qP9zLm4"',
        'k: str = "Xy7Gh2qP9zLm4"\npassword: str = k',
        'note: password = "Xy7Gh2qP9zLm4"',
        "password: Xy7Gh2qP9zLm4",
    ],
)
def test_aligned_and_typed_assignments(text):
    """The credentials are made up for the test."""
    assert [text[a:b] for a, b in assigned_literals(text)] == ["Xy7Gh2qP9zLm4"]


def test_values_with_a_sign_stay_whole():
    """The credentials are made up for the test."""
    for value in ("abc=Xy7Gh2qP9zLm4", "Xy7Gh2qP9zLm4abcdefg="):
        assert [f"password: {value}\n"[a:b] for a, b in assigned_literals(f"password: {value}\n")] == [value]


def test_secrets_leave_texts_and_nothing_else_changes(spark, odd_documents, no_documents):
    assert scan_secrets(odd_documents).count() == odd_documents.count()
    kept = redact_secrets(odd_documents)
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd_documents.collect()))
    row = spark.createDataFrame([(1, "a password=abcdefghijkl z", 25)], "doc_id bigint, text string, n_chars bigint")
    assert tuple(redact_secrets(row).first()) == (1, "a password=[secret] z", 21)
    assert scan_secrets(no_documents).count() == redact_secrets(no_documents).count() == 0


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>One<p>Two <b>bold</b><br>next", "One\n\nTwo bold\nnext"),
        ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>", "- a\n- b\n  3. x\n  4. y"),
        ("<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>", "Name       Qty\napple pie  3"),
        (f"<table><tr><td>{'w' * 50}<td>1<tr><td>b<td>2</table>", f"{'w' * 50}  1\nb{' ' * 51}2"),
        ("<table><tr><td rowspan=2>ab<td>c<td>d<tr><td>e<td>f<tr><td>g<td>h</table>", "ab  c  d\n    e  f\ng   h"),
        ("<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e<tbody><tr><td>f<td>g</table>", "a  b    c\nd       e\nf  g"),
        ("a<div hidden>no</div><div style='display: none'>no<p>no</div><script>if(a<b)'</p>'</script>b", "ab"),
        ("<span style='visibility:hidden'>no<i style='visibility:visible'>yes</i></span>", "yes"),
        ("1 &lt; 2 &amp; 3 < 4 <!-- no --> <title>no</title>end", "1 < 2 & 3 < 4 end"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("<p <p <p", "<p <p <p"),
        ("", ""),
    ],
)
def test_page_layout(html, text):
    assert visible_text(html) == text


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, "<p>x", "t"), (1, "<p>x", "t"), (None, None, None)], "page_id bigint, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "x", 1), (1, "x", 1), (None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0


def test_common_extension_is_the_first_difference():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(2))
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        same = next((k for k, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(len(a) - i, len(b) - j))
        assert common_extension(PrefixHashes(a), i, PrefixHashes(b), j) == same


def test_short_texts_are_like_their_edited_texts():
    rng = random.Random(4)
    letters = [chr(c) for c in range(0x4E00, 0x5E00)]
    for length in (4, 8, 15, 24, 31, 40, 64, 120):
        found = []
        for _ in range(40):
            text, other = ("".join(rng.sample(letters, length)) for _ in range(2))
            a, b, c = (fingerprint(PrefixHashes(x)) for x in (text, replace_ending(text, other), other))
            found.append((likeness(a, b), likeness(a, c)))
        near_edited, near_other = (sum(x) / len(found) for x in zip(*found))
        assert 0.3 <= near_edited <= 0.6 and near_other < 0.1


def test_likeness_follows_from_the_listed_fingerprints(odd_documents):
    def read(shown: str) -> np.ndarray:
        return np.frombuffer(bytes.fromhex(shown), ">u2")

    rows = compare_with_next(odd_documents).collect()
    assert all(r.near_edited == likeness(read(r.fingerprint), read(r.edited_fingerprint)) for r in rows)


def test_secrets_of_long_names_and_types():
    name = "password_" + "n" * 1000
    for text in (f'{name} = "Xy7Gh2qP9zLm4"', f'password: Dict[{"str, " * 200}int] = "Xy7Gh2qP9zLm4"'):
        start = text.index("Xy7")
        assert (start, start + 13, "literal") in find_secrets(text)
    started = time.monotonic()
    for text in ("a1-" * 300_000, "a:b[ " * 200_000, "a:b< " * 200_000, "x" * 1_000_000):  # made up to be slow to read
        assert find_secrets(text) == []
    assert time.monotonic() - started < 20


def test_edited_texts_follow_the_order_of_ids(odd_documents, no_documents):
    rows = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    texts = [r.text or "" for r in reversed(rows)]
    expected = []
    for text, following in zip(texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        expected.append((len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    got = compare_with_next(odd_documents).collect()
    assert sorted((r.n_chars, r.edited_sha256) for r in got) == sorted(expected)
    prints = {}
    for r, text in ((r, t) for r in got if r.doc_id is not None for t in [next(x.text or "" for x in rows if x.doc_id == r.doc_id)]):
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert compare_with_next(odd_documents.where("doc_id = 3")).first().near_next == 1.0
    assert compare_with_next(no_documents).count() == 0


def test_very_deep_pages_keep_all_text_on_lines_of_its_own():
    deep = 5_000
    page = "".join(f"<ul><li>w{i}" for i in range(deep)) + "<div hidden>no<p>no</p>no</div>" + "</li></ul>" * deep + "<p>end"
    lines = visible_text(page).split("\n")
    assert [line.strip(" -") for line in lines if line] == [*(f"w{i}" for i in range(deep)), "end"]
    assert lines[-1] == "end" and max(map(len, lines)) < 2_000
