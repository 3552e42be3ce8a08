"""Encoding against the tiktoken library, and exact round trips."""

import base64
import os

import numpy as np
import pytest
import tiktoken

from railpulse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents

TEXTS = [
    None, "", " ", "\n\n  \t x", "The trains don't stop here, it's 12:45!", "Éçouter l'été — überall; ¿qué?",
    "漢字とカナ 🚇🚇", "\x00\x01 á   end ", "aaaa" * 300, "ab" * 2000 + " " * 500 + "1234567890" * 90,
    "The trains", "The trains", "<|endoftext|>", "supercalifragilistic " * 3000,
]


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_same_ids_as_tiktoken_and_round_trip(spark, rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    tokens = encode_documents(docs, rank_path, decode=True).cache()
    for row in tokens.collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.n_tokens == len(row.ids) // 4
        assert row.decoded == text.encode()
    again = {r.doc_id: bytes(r.decoded) for r in decode_documents(tokens, rank_path).collect()}
    assert again == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_no_documents(spark, rank_path):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), rank_path).count() == 0


def test_decoding_needs_no_query(rank_path):
    with open(rank_path, "rb") as file:
        bpe = ByteBpe(file.read())
    ids = bpe.encode(["The trains, été", ""])
    bpe.db.close()
    assert bpe.decode([*ids, np.array([10**6])]) == ["The trains, été".encode(), b"", b""]
