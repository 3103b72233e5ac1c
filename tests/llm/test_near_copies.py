"""SimHash groups against a comparison of all pairs, and one document kept of each."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerlake.llm import near_copies
from ledgerlake.llm.components import connected_roots
from ledgerlake.llm.near_copies import index_positions, keep_one_of_each_group, link_fingerprints, near_copy_groups


def simhash(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked) -> dict:
    """Smallest node reachable from every node, by trying all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


@pytest.mark.parametrize("shared", range(1, 9))
def test_index_positions_meet_every_set_of_shared_bytes(shared):
    entries = index_positions(shared)
    assert all(any(set(e) <= set(s) for e in entries) for s in combinations(range(8), shared))


@pytest.mark.parametrize("part", [16, 8192])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, part):
    """A dense ball of fingerprints, a chain, and unrelated ones; small parts make entries divide."""
    monkeypatch.setattr(near_copies, "PART", part)
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    points = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(200)}
    points |= {rng.getrandbits(64) for _ in range(100)} | {((1 << 4 * i) - 1) for i in range(8)} | {0}
    signed = [int(np.uint64(p).view(np.int64)) for p in points]
    pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    links = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint"), 4)
    found = {r.node: r.root for r in connected_roots(links).collect()}
    assert {p: found.get(p, p) for p in signed} == roots(signed, pairs)


def test_long_chain_has_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(3, 3), (5, 4)], "a bigint, b bigint")
    assert {r.node: r.root for r in connected_roots(links).collect()} == dict.fromkeys(range(1, 61), 0)


def test_groups_and_kept_documents(spark, odd_documents, no_documents):
    rows = odd_documents.collect()
    prints = {r.text or "": simhash(r.text) for r in rows}
    linked = [(a, b) for a, b in combinations(set(prints.values()), 2) if (a ^ b).bit_count() <= 4]
    root = roots(set(prints.values()), linked)
    smallest = {}
    for r in rows:
        if r.doc_id is not None:
            own = root[prints[r.text or ""]]
            smallest[own] = min(smallest.get(own, r.doc_id), r.doc_id)
    got = near_copy_groups(odd_documents).collect()
    expected = [(r.doc_id, prints[r.text or ""], smallest.get(root[prints[r.text or ""]])) for r in rows]
    assert sorted(((r.doc_id, r.fp & (2**64 - 1), r.component_id) for r in got), key=str) == sorted(expected, key=str)

    kept = keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    groups = {root[prints[r.text or ""]] for r in rows}
    kept_rows = kept.collect()
    assert len(kept_rows) == len(groups)
    assert {r.doc_id for r in kept_rows if r.doc_id is not None} == set(smallest.values())
    assert keep_one_of_each_group(no_documents).count() == near_copy_groups(no_documents).count() == 0
