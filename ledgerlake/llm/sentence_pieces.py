"""SentencePiece encoding and decoding in numpy, for byte-pair models with byte fallback.

Distinct words of equal length advance together, one character at a time, in a Viterbi search.
For every place in a word, the hashes of the substrings that end there are looked up among the
sorted keys of the pieces; each piece found is a candidate, and the maximum over the candidates
that may follow the segmentation up to their start gives the back pointer.

A byte-pair model joins pieces in order of priority. A segmentation is its result exactly when each
two neighbours are, so a candidate may follow when no join across the border would have come
before those that made the two pieces. One candidate passes at each place at most, and the search
finds the ids the model itself gives.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.id_lists import IdLists

SPACE = "▁"
#: Words with the spaces before them; line ends stand alone. No piece reaches across.
UNITS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Characters of a very long word that one of its parts settles.
PART = 512

_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.int64(1) << 40


class SortedKeys:
    """Values by 64-bit key: a table of key hashes rules out most absent keys, a binary search finds the rest."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, absent: int):
        order = np.argsort(keys)
        self.keys, self.values, self.absent = keys[order], values[order], absent
        self.some = np.zeros(1 << 22, bool)
        self.some[self._short(keys)] = True

    @staticmethod
    def _short(keys: np.ndarray) -> np.ndarray:
        return (keys * _BASE >> np.uint64(42)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(keys.shape, self.absent, np.int64)
        maybe = self.some[self._short(keys)]
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found[maybe] = np.where(self.keys[at] == wanted, self.values[at], self.absent)
        return found


def _points(words: list[str]) -> np.ndarray:
    """The code points of words of equal length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


class PieceEncoder:
    """Encodes and decodes with the model in ``path`` (a SentencePiece .model file)."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i] for i in plain):
            raise ValueError("a model whose pieces reach across spaces or line ends can't be encoded word by word")
        # runs of spaces share one priority, so the model itself encodes words with several before them
        plain = [i for i in plain if SPACE * 2 not in pieces[i]]
        self._learn_joins({pieces[i]: i for i in plain}, size)
        self.longest = max(len(p) for p in self.ids)
        self.pieces = SortedKeys(
            np.array([self._hashes(_points([p]))[0, -1] for p in self.ids], np.uint64), np.array(list(self.ids.values())), -1
        )
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words = IdLists()
        self.written = IdLists()  # the UTF-8 bytes that every id stands for
        values = [p.replace(SPACE, " ").encode("utf-8") for p in pieces]
        for b, i in enumerate(self.bytes):
            values[i] = bytes([b])
        for i in range(size):
            if model.is_control(i):
                values[i] = b""
        lengths = np.array(list(map(len, values)))
        self.written.add(pieces, np.frombuffer(b"".join(values), np.uint8).astype(np.uint32), lengths)

    @staticmethod
    def _hashes(points: np.ndarray) -> np.ndarray:
        """Polynomial hashes of every prefix, a row per word."""
        hashes = np.zeros((len(points), points.shape[1] + 1), np.uint64)
        for i in range(points.shape[1]):
            hashes[:, i + 1] = hashes[:, i] * _BASE + points[:, i] + np.uint64(1)
        return hashes

    def _learn_joins(self, ids: dict[str, int], size: int) -> None:
        """For each piece its priority and the two pieces it is made of; for each two pieces, what they make."""
        scores = {p: self.model.get_score(i) for p, i in ids.items()}
        order = {p: n for n, p in enumerate(sorted((p for p in ids if len(p) > 1), key=lambda p: -scores[p]))}
        self.priority = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.ids = {}
        for piece, i in ids.items():
            parts, last = list(piece), None
            while len(parts) > 1:
                best = min(range(len(parts) - 1), key=lambda k: order.get(parts[k] + parts[k + 1], size))
                if parts[best] + parts[best + 1] not in order:
                    break
                last = parts[best], parts[best + 1]
                parts[best : best + 2] = ["".join(last)]
            if len(parts) == 1:  # else joins never lead to it
                self.ids[piece] = i
                if last:
                    self.priority[i] = order[piece]
                    self.left[i], self.right[i] = ids[last[0]], ids[last[1]]
        made = [(ids[p[:k]] * size + ids[p[k:]], order[p]) for p in self.ids for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        self.size = np.int64(size)
        self.joins = SortedKeys(np.array([k for k, _ in made], np.uint64), np.array([v for _, v in made]), int(_NEVER))

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` may stand after piece ``a``.

        The joins that made both are undone, latest first. Whenever what then lies at the border
        could itself be joined, that join must not come before the ones undone (at equal
        priority the left one comes first).
        """
        result, at = np.ones(len(a), bool), np.arange(len(a))
        joined_a, joined_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(at):
            across = self.joins.find((a * self.size + b).astype(np.uint64))
            broken = (across < joined_a) & (across <= joined_b) & (across < _NEVER)
            result[at[broken]] = False
            undo_a = self.priority[a] > self.priority[b]
            going = ~broken & (np.maximum(self.priority[a], self.priority[b]) >= 0)
            joined_a, joined_b = np.where(undo_a, self.priority[a], joined_a), np.where(undo_a, joined_b, self.priority[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, joined_a, joined_b = (x[going] for x in (at, a, b, joined_a, joined_b))
        return result

    def _forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For every place in words of equal length the last piece up to there (-1: none) and its length, a column per word."""
        points = _points(words)
        count, length = points.shape
        hashes, reach = self._hashes(points), min(length, self.longest)
        found = np.full((reach, length + 1, count), -1, np.int64)  # [l - 1, end]: the piece of l characters up to end
        for l in range(1, reach + 1):
            power = np.uint64(pow(int(_BASE), l, 1 << 64))
            found[l - 1, l:] = self.pieces.find((hashes[:, l:] - hashes[:, :-l] * power).T)
        last = np.full((length + 1, count), -1, np.int64)
        step = np.ones((length + 1, count), np.int64)
        for end in range(1, length + 1):
            most = min(end, reach)
            candidates = found[:most, end].copy()
            before = last[end - 1 - np.arange(most)]
            l, word = np.nonzero((candidates >= 0) & (before >= 0))
            refused = ~self._may_follow(before[l, word], candidates[l, word])
            candidates[l[refused], word[refused]] = -1
            chosen = candidates.argmax(axis=0)  # the one that is left; none: a single character without a piece
            last[end], step[end] = candidates[chosen, np.arange(count)], chosen + 1
        return last, step

    def _advance(self, words: list[str]) -> list[list[int]]:
        """Ids of words of equal length; a character without a piece is the negative of its place."""
        last, step = self._forward(words)
        ids, at, rows = [], np.full(len(words), len(words[0])), np.arange(len(words))
        while (at > 0).any():
            ids.append(np.where(at > 0, np.where(last[at, rows] >= 0, last[at, rows], -at - 1), -1))
            at = np.maximum(at - np.where(at > 0, step[at, rows], 0), 0)
        return [[i for i in own if i != -1] for own in np.array(ids[::-1]).T.tolist()]

    def _long(self, word: str) -> list[int]:
        """``_advance`` for one long word, whose overlapping parts advance together.

        The last piece at a place follows from those at the ``longest`` places before it. So once
        two parts agree on that many places, the later one goes on as the whole word would.
        """
        size = PART + 8 * self.longest
        starts = [*range(0, len(word) - size, PART), len(word) - size]
        last, step = np.empty(len(word) + 1, np.int64), np.empty(len(word) + 1, np.int64)
        last[0], done = -1, 0
        for i in range(0, len(starts), 256):
            own = starts[i : i + 256]
            for start, pieces, lengths in zip(own, *(x.T for x in self._forward([word[s : s + size] for s in own]))):
                seen = done - start  # places of this part that the parts before have settled
                agreed = slice(seen - self.longest + 1, seen + 1)
                if start and (pieces[agreed] != last[start:][agreed]).any():
                    # a repeating word may never agree; the model encodes it, after a line end that no piece crosses
                    return self.model.encode("\n" + word)[len(self.model.encode("\n")) :]
                last[done + 1 : start + size + 1], step[done + 1 : start + size + 1] = pieces[seen + 1 :], lengths[seen + 1 :]
                done = start + size
        ids, at, last, step = [], len(word), last.tolist(), step.tolist()
        while at > 0:
            ids.append(last[at] if last[at] >= 0 else -at - 1)
            at -= step[at]
        return ids[::-1]

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        results: dict[str, list[int]] = {}
        for word in words:
            if SPACE * 2 in word:
                results[word] = self.model.encode(word[1:])  # the model puts the first space itself
            elif len(word) > 4 * PART:
                results[word] = self._long(word)
            else:
                by_length.setdefault(len(word), []).append(word)
        for length, own in by_length.items():
            part = max(1, 200_000 // length)
            for i in range(0, len(own), part):
                results.update(zip(own[i : i + part], self._advance(own[i : i + part])))
        for word, ids in results.items():
            if ids and min(ids) < 0:
                results[word] = [x for i in ids for x in ([i] if i >= 0 else [self.bytes[b] for b in word[-i - 2].encode("utf-8")])]
        lengths = np.fromiter(map(len, results.values()), np.int64, len(results))
        self.words.add(list(results), np.fromiter((i for ids in results.values() for i in ids), np.uint32, lengths.sum()), lengths)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and the ids per text."""
        if len(self.words.codes) > REMEMBERED:
            self.words = IdLists()
        units = [UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = set().union(*units).difference(self.words.codes)
        if new:
            self._learn(list(new))
        known = self.words.codes.__getitem__
        codes = np.concatenate([np.fromiter(map(known, own), np.int64, len(own)) for own in units])
        ids, lengths = self.words.of(codes)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([len(own) for own in units])]
        return ids, np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts whose ids lie end to end in ``ids``, ``counts`` of them each."""
        written, lengths = self.written.of(ids.astype(np.int64))
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)].tolist()
        data = written.astype(np.uint8).tobytes()
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends))
        return [text[1:] if text.startswith(" ") else text for text in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per worker."""
    return PieceEncoder(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded``, the text read back from the ids.

    ``model`` is a SentencePiece .model file that every worker can open. A null or empty text has no
    ids and decodes to an empty text. A text decodes to itself, but for the character U+2581,
    which stands for a space in such models. Repeated rows and null ids stay as they are; an empty table
    gives an empty result; other columns are ignored.
    """

    def rows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        ids, counts = encoder(model).encode(texts)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids, pa.int32()))
        decoded = pa.array(encoder(model).decode(ids, counts), pa.string())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), lists, decoded], ["doc_id", "n_tokens", "token_ids", "decoded"]
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, rows, f"doc_id {id_type}, n_tokens bigint, token_ids array<int>, decoded string", chars=1 << 22)
