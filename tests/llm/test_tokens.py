"""Token counts, token files and SentencePiece against the libraries that own the vocabularies."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm.sentence_pieces import encode_and_decode, encoder
from ledgerlake.llm.token_counts import count_tokens
from ledgerlake.llm.token_files import pack, read_ids, read_token_files, unpack, write_token_files
from ledgerlake.session import fresh_dir


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_are_those_of_the_library(odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = []
    for r in odd_documents.collect():
        text = r.text or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        expected.append((r.doc_id, len(text.encode()), n, n > 512))
    got = [tuple(r) for r in count_tokens(odd_documents, path("byte_bpe_50k.json")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert count_tokens(no_documents, path("byte_bpe_50k.json")).count() == 0


def test_pieces_are_those_of_the_library_and_decode_to_the_text(odd_documents, no_documents):
    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in odd_documents.where("doc_id is not null").collect()}
    got = encode_and_decode(odd_documents, path("piece_bpe_32k.model")).collect()
    assert len(got) == odd_documents.count()
    for r in got:
        if r.doc_id is not None:
            assert r.token_ids == model.encode(texts[r.doc_id]) and r.decoded == texts[r.doc_id]
            assert r.n_tokens == len(r.token_ids)
    assert encode_and_decode(no_documents, path("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("letters", ["ACGT", "etaoinshrdlucmfwyp", "的一是不了人我", "a", "ab\U0001f600Zé"])
def test_very_long_words_are_encoded_in_parts(letters):
    model, rng = encoder(path("piece_bpe_32k.model")), np.random.default_rng(3)
    for length in (2048, 2049, 2600, 150_000):
        for before in ("", "x\n"):
            text = before + "".join(rng.choice(list(letters), length))
            ids, counts = model.encode([text])
            assert ids.tolist() == model.model.encode(text) and model.decode(ids, counts) == [text]


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 32])
def test_packed_ids_are_read_from_any_place(width):
    ids = np.random.default_rng(1).integers(0, 2**width, 101, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == -(-101 * width // 8)
    for start in (0, 1, 50, 101):
        assert (unpack(packed, width, start, 101 - start) == ids[start:]).all()


def test_token_files_hold_every_document_in_order(spark, odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for docs, wanted in ((odd_documents, expected), (no_documents, [])):
        target = fresh_dir(spark, "token_files")
        write_token_files(docs, path("word_bpe_49k.json"), target)
        assert [tuple(r) for r in read_token_files(spark, target).orderBy("start").collect()] == wanted


def test_ids_are_read_from_any_place_of_the_files(spark, odd_documents):
    tokenizer, target = Tokenizer.from_file(path("word_bpe_49k.json")), fresh_dir(spark, "token_files")
    rows = odd_documents.where("doc_id < 100").orderBy("doc_id", "text").collect()
    write_token_files(odd_documents.where("doc_id < 100"), path("word_bpe_49k.json"), target, end_id=1)
    ids = [i for r in rows for i in [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]]
    for start, count in ((0, 1), (17, 400), (len(ids) - 3, 10), (0, len(ids)), (len(ids), 5)):
        found = sorted(map(tuple, read_ids(spark, target, start, count).collect()))
        assert [i for _, own in found for i in own] == ids[start : start + count]
        assert not found or found[0][0] == start
