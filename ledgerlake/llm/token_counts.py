"""Token counts of whole texts under a byte-level byte-pair vocabulary, without building ids.

A piece of text starts as one symbol per UTF-8 byte. A heap yields the adjacent pair of lowest
merge rank (the leftmost first on ties) and a doubly linked list joins it, so a piece of n bytes
takes O(n log n) steps whatever its length. Each merge removes one symbol: the count is the
initial symbols minus the merges.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import map_texts

#: How a byte-level vocabulary of this family splits text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: White space with the run of other characters after it. No piece crosses such a boundary, so
#: these runs are counted on their own and their counts reused.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
RUNS = regex.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Counts a worker remembers before it starts anew, and the longest run worth remembering.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64


class _Remembered(dict):
    """A dict that computes missing values and never grows past ``REMEMBERED`` entries."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> int:
        value = self.compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PairMergeCounter:
    """Counts the tokens of texts under the byte-pair vocabulary in ``path`` (a tokenizer .json file).

    Special strings of the vocabulary found inside a text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        self.initial = [ids[c] for c in byte_symbols()]
        self.width = len(ids)  # left * width + right names a pair of symbols
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[ids[left] * self.width + ids[right]] = rank
            self.merged.append(ids[left + right])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = _Remembered(self.count_piece)
        self.runs = _Remembered(lambda run: sum(map(self.pieces.__getitem__, PIECES.findall(run))))

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece: its bytes minus the merges that apply."""
        symbols = list(map(self.initial.__getitem__, piece.encode("utf-8")))
        n, width, rank_of = len(symbols), self.width, self.rank.get
        # an entry is rank * n + position: the smallest is the lowest rank, then the leftmost
        heap = []
        for i in range(n - 1):
            if (r := rank_of(symbols[i] * width + symbols[i + 1])) is not None:
                heap.append(r * n + i)
        heapify(heap)
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        tokens = n
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = following[i]
            if j == n or rank_of(symbols[i] * width + symbols[j]) != rank:
                continue  # one of the two was merged since
            left = symbols[i] = self.merged[rank]
            symbols[j] = -width  # a pair with it has no rank
            k = following[i] = following[j]
            tokens -= 1
            if k < n:
                preceding[k] = i
                if (r := rank_of(left * width + symbols[k])) is not None:
                    heappush(heap, r * n + i)
            h = preceding[i]
            if h >= 0 and (r := rank_of(symbols[h] * width + left)) is not None:
                heappush(heap, r * n + h)
        return tokens

    def count(self, text: str) -> int:
        if self.special is None:
            return sum(map(self.runs.__getitem__, RUNS.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.runs.__getitem__, RUNS.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def counter(path: str) -> PairMergeCounter:
    """The counter of a vocabulary file, loaded once per worker."""
    return PairMergeCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``vocabulary`` is a tokenizer .json file that every worker can open. A null text counts as
    empty: no bytes, no tokens. Repeated rows and null ids stay as they are; an empty table gives
    an empty result; other columns of ``docs`` are ignored, whatever their names.
    """

    def rows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        tokens = list(map(counter(vocabulary).count, texts))
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(t.encode("utf-8")) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
            ],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, rows, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")
