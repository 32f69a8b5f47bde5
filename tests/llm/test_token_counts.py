"""Compiled token counts against the tokenizer library, on texts made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierwatch.llm import token_counts

FRAGMENTS = [
    "'s", "'re", "'ve", "'ll", "'l", "'r", "'", '"', " ", "  ", "\n", "\t", " the", "The", "ing", "123", "4", "é", "日本", "!!",
    "<|endoftext|>", "<|endof", "text|>", "a", "r", "e", "l", "s", "'S", "\x1c", "\x85", " ", "🙂", "aaaa", "́",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_counts.default_tokenizer())


@pytest.fixture(scope="module")
def counter():
    with open(token_counts.default_tokenizer(), encoding="utf-8") as file:
        return token_counts.TokenCounter(file.read())


def _counts(tokenizer, texts):
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(counter, tokenizer):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(20_000)]
    texts += [None, "", "a" * 70_000, "'" * 999, " " * 5_000, " word" * 50_000, "x" + "ab1" * 9_000]
    assert counter.count(pa.array(texts)).tolist() == _counts(tokenizer, texts)
    assert counter.count(pa.array([], pa.string())).tolist() == []


def test_every_character_is_cut_like_the_library_does(counter, tokenizer):
    texts = [f"a{c}1{c} {c}! \n{c}" for c in map(chr, (*range(0xD800), *range(0xE000, 0x20000)))]
    assert counter.count(pa.array(texts)).tolist() == _counts(tokenizer, texts)


def test_composed_chunk_maps_equal_one_walk():
    kinds = np.random.default_rng(1).integers(0, 2 * token_counts.CLASSES, (7, 40)).astype(np.uint8)
    state, walked = token_counts.START, []
    for chunk in kinds.T:
        walked.append(state)
        for kind in chunk.tolist():
            state = int(token_counts.NEXT[kind * token_counts.STATES + state])
    assert token_counts.chunk_entries(kinds).tolist() == walked


def test_a_full_transducer_is_compiled_anew(counter, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 10)
    for text in ("some words", "other ones", "some words"):
        assert counter.count(pa.array([text])).tolist() == _counts(tokenizer, [text])


def test_documents(spark, tokenizer):
    texts = [None, "", "it's\n\n  fine", "word " * 513, "word " * 513]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    got = token_counts.count_tokens(docs, token_counts.default_tokenizer()).collect()
    want = _counts(tokenizer, texts)
    assert [tuple(r) for r in got] == [(i, len((t or "").encode()), n, n > 512) for (i, t), n in zip(rows, want)]
    assert token_counts.count_tokens(docs.limit(0), token_counts.default_tokenizer()).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_counts.TokenCounter(file.read())
