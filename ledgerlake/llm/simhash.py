"""SimHash fingerprints of documents, native links between near-equal fingerprints, and their groups."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

#: Seed of the shingle hash.
SEED = 42


def shingle_hashes(text: str, words_per_shingle: int) -> list[int]:
    """Hashes of a text's word shingles, repeats included; of all its words when it has fewer.

    Words are what white space (ASCII) separates, with A-Z lower-cased and all else as written.
    """
    words = text.encode("utf-8").lower().split()
    if len(words) <= words_per_shingle:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-words_per_shingle] + 1).tolist()]
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[words_per_shingle - 1 :].tolist())]


def fingerprints(texts: list[str], words_per_shingle: int) -> np.ndarray:
    """One unsigned 64-bit SimHash per text: a bit is set when over half of the shingle hashes set it."""
    hashes = [shingle_hashes(t, words_per_shingle) for t in texts]
    counts = np.fromiter(map(len, hashes), np.int64, len(texts))
    result = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        flat = np.fromiter((h for own in hashes for h in own), np.uint64, counts.sum())
        starts = np.cumsum(counts[some]) - counts[some]
        ones = np.zeros((len(some), 64), np.int64)
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        result[some] = np.packbits(2 * ones > counts[some, None], axis=1).reshape(-1).view(np.uint64)
    return result
