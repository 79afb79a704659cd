"""SentencePiece ids and decoded texts equal the library's own."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from riffle.llm.piece_tokens import PieceEncoder, decode_pieces, encode_and_decode_documents, encode_pieces, piece_encoder
from riffle.llm.tokenizing import held_by_worker, tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
ENCODER = PieceEncoder(MODEL)
PIECES = [LIBRARY.id_to_piece(i).replace("▁", " ") for i in range(len(LIBRARY))]


def ids(text: str) -> list[int]:
    return np.frombuffer(ENCODER.encode(text), dtype="<i4").tolist()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=6), st.text("aehinorst. ,\n", max_size=12)), max_size=8))
def test_ids_equal_the_library(parts):
    text = "".join(parts).encode(errors="ignore").decode()
    assert ids(text) == LIBRARY.encode(text)


@pytest.mark.parametrize("text", [
    "", " ", "  ", " a", "a ", "▁x ▁", "<s> </s> <unk> <0x0A>", "ﬁ²　x", "a\x00b", "\ttab\r\n", "😀 é́", "日本語", "ab" * 5000,
    "x" * 20_000, " " * 3000 + "x", "1234567890" * 40,
])
def test_odd_texts(text):
    assert ids(text) == LIBRARY.encode(text)


def test_last_tokens_end_every_prefix():
    word = "▁international"
    for length, token in enumerate(PieceEncoder(MODEL).last_tokens(word)[0]):
        if token:
            assert ids(word[1:length])[-1] == token


def test_documents_round_trip(spark, documents, no_documents):
    encoded = encode_pieces(documents, MODEL)
    found = {}
    for row in decode_pieces(encoded, MODEL).collect():
        found.setdefault(row.doc_id, []).append((row.ids, row.text))
    expected = {}
    for row in documents.select("doc_id", "text").collect():
        own = [*LIBRARY.encode(row.text or ""), LIBRARY.eos_id()]
        expected.setdefault(row.doc_id, []).append((own, LIBRARY.decode(own)))
    assert found == expected
    assert decode_pieces(encode_pieces(no_documents, MODEL), MODEL).collect() == []
    assert [r.text for r in decode_pieces(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), MODEL).collect()] == [""]


def test_digests_of_a_folder(spark, documents, tmp_path):
    documents.where("doc_id < 12").write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in documents.where("doc_id < 12").collect()}
    rows = encode_and_decode_documents(spark, str(tmp_path)).collect()
    assert len(rows) == documents.where("doc_id < 12").count()
    for r in rows:
        own = [*LIBRARY.encode(texts[r.doc_id]), LIBRARY.eos_id()]
        assert r.n_tokens == len(own)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(LIBRARY.decode(own).encode()).hexdigest()


def test_a_worker_keeps_one_table():
    first = piece_encoder(MODEL)
    assert piece_encoder(MODEL) is first
    assert held_by_worker(("another",), dict) == {}
    assert piece_encoder(MODEL) is not first
