"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from vigia.llm import tokens


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choice("abe é\u4e2d\U0001f600'1 \n\t.ñß") for _ in range(rng.randrange(400))) for _ in range(200)]
    return ["", " ", "a", "I'll don't 'RE", "<|endoftext|>", "a" * 3000, "abcab" * 200, " " * 700, "\U0001f468\u200d\U0001f469" * 90,
            "the " * 500, *mixed]


def test_ids_equal_the_library(vocabulary, library):
    bpe = tokens.ByteBpe.from_text(vocabulary)
    texts = odd_texts()
    ids = bpe.encode(texts)
    assert ids == [library.encode_ordinary(t) for t in texts]
    assert [bpe.decode(x).decode() for x in ids] == texts
    bpe.LONG, bpe.known = 0, {}
    assert bpe.encode(texts) == ids


def test_documents_round_trip(spark, data_root, vocabulary, library):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in tokens.encode_texts(docs, vocabulary).collect():
        assert bytes(r.decoded).decode() == texts[r.doc_id]
        assert r.tokens == library.encode_ordinary(texts[r.doc_id])


def test_null_and_repeated_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "a", 0)], "doc_id long, text string, tokens int")
    assert sorted((str(r.doc_id), r.n_tokens) for r in tokens.token_digests(docs, vocabulary).collect()) == [
        ("1", 0), ("1", 0), ("None", 1)]
    assert tokens.encode_texts(docs.limit(0), vocabulary).collect() == []
