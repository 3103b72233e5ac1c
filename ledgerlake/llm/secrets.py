"""Secrets in texts: fixed patterns, and literals assigned to names that sound like secrets.

The lexer reads the assignments of source code and configuration files (``name = "x"``,
``name: x``, ``"name": "x"``, ``name => 'x'``, ``NAME=x``, ``name: str = "x"``) as pairs of a name
and a literal, with any run of spaces and tabs around the sign. A value that is itself a name
stands for the literal that name was last given, so ``k = "..."; password = k`` marks the literal
behind ``k``. A literal is a secret when the words of a name it reaches, and its own make-up,
score high enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import map_batches, map_texts, text_slices

#: Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: A type as written after a name, such as ``str``, ``Optional[str]``, ``&'static str`` or ``string | null``.
_WORD = r"[A-Za-z_]++\d{0,3}+(?!\w)"
_TYPE = rf"""(?:&(?:'\w++[ \t]++)?+)?+{_WORD}(?:(?:\.|::){_WORD})*+(?:\[(?:[^\]:="'\n]|::)*+\]|<(?:[^:=>"'\n]|::|>(?=[ \t]*+[>,]))*+>)*+\??+"""
#: A name, a type if there is one, an assignment sign, and a quoted or bare value. A type without a
#: space before the sign needs a quoted value, as ``key: ab=cd`` may also be a value with a sign in it.
#: Names are read from where their run of characters starts, so that a long run is read once.
_PAIR = re.compile(
    r"""(?<![\w.-])(?:[^\WA-Za-z_]|[.-])*+(?P<name>[A-Za-z_][\w.-]*+)["'\]]{0,2}[ \t]*+"""
    rf"""(?:(?P<type>[?!]?+:[ \t]*+{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+|string)(?:[ \t]++=(?!=)|=(?=[ \t]*+["']))|:=|=>|[:=](?!=))[ \t]*+"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>[^\s"'`,;(){}\[\]<>]++))"""
)
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: How strongly a word of a name speaks for a secret.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.8, "credentials": 0.8, "private": 0.5, "auth": 0.5, "key": 0.5, "api": 0.4, "access": 0.4,
    "signing": 0.4, "encryption": 0.4, "session": 0.3, "salt": 0.5,
}
#: Values that stand in for a secret.
PLACEHOLDERS = re.compile(r"(?i)^(?:none|null|true|false|changeme|example|placeholder|redacted|[x*.]+|<.*>|\$\{?.*)$")


def name_score(name: str) -> float:
    """How much a name sounds like one that holds a secret, 0 to 1."""
    return min(1.0, sum(NAME_SCORES.get(word.lower(), 0.0) for word in set(_WORDS.findall(name))))


def literal_score(value: str) -> float:
    """How much a literal looks like a random secret, 0 to 1: length, kinds of characters, evenness."""
    if len(value) < 8 or PLACEHOLDERS.match(value) or any(c.isspace() for c in value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, entropy / 4) * (0.4 + 0.2 * kinds)


def assigned_literals(text: str, threshold: float = 0.45) -> list[tuple[int, int]]:
    """Spans of the literals that reach a secret's name, directly or through other names."""
    if ":" not in text and "=" not in text:
        return []
    holds: dict[str, tuple[int, int]] = {}
    found = set()
    for match in _PAIR.finditer(text):
        group = match.lastgroup
        value, span = match[group], match.span(group)
        if group == "bare" and value in holds:
            span = holds[value]  # a constant: what its name was last given
            value = text[span[0] : span[1]]
        holds[match["name"]] = span
        score = name_score(f"{match['name']} {match['type'] or ''}")
        if score > 0 and score * literal_score(value) >= threshold:
            found.add(span)
    return sorted(found)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, in order; ends are exclusive, places are code points.

    Patterns are matched from the left without overlaps within a kind, and too short matches are
    dropped afterwards: assigned values under 12 characters, access keys under 18, and runs of
    hexadecimal digits under 16.
    """
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    spans += [(*span, "literal") for span in assigned_literals(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """``text`` with every span replaced by ``mark``; overlapping spans become one mark.

    Of a match that starts with a name, only the value goes.
    """
    parts, at = [], 0
    for start, end, kind in spans:
        if kind == "assign":
            start = _ASSIGN.match(text, start).start(2)
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def joined(spans: list[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every text.

    ``n_assign``, ``n_access`` and ``n_hex`` count pattern matches, ``base_sha256`` digests their
    places, ``spans`` lists all places and adds the literals found by their names. A null text
    counts as empty. Repeated rows and null ids stay as they are; an empty table gives an empty
    result; other columns are ignored.
    """

    def rows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        found = list(map(find_secrets, texts))
        base = [[s for s in spans if s[2] != "literal"] for spans in found]
        counts = [pa.array([sum(s[2] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS[:3]]
        digests = pa.array([hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base], pa.string())
        names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        return pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, pa.array(map(joined, found), pa.string())], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_texts(docs, rows, schema)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay.

    Where a text changes and the table has ``n_chars``, that becomes the new length.
    """
    column = docs.columns.index("text")

    def each(batches):
        for batch in batches:
            for rows, texts in text_slices(batch):
                spans = list(map(find_secrets, texts))
                changed = [redact(t, s) if s else v.as_py() for t, s, v in zip(texts, spans, rows.column(column))]
                arrays = list(rows.columns)
                arrays[column] = pa.array(changed, rows.schema.field(column).type)
                if "n_chars" in rows.schema.names:
                    at = rows.schema.names.index("n_chars")
                    sizes = [len(t) if s else v.as_py() for t, s, v in zip(changed, spans, rows.column(at))]
                    arrays[at] = pa.array(sizes, rows.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(arrays, schema=rows.schema)

    return map_batches(docs, each, docs.schema)
