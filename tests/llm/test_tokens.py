"""Token ids and counts equal those of the tokenizer libraries, for whole texts and for every prefix."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import regex
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from budgetscope.llm import byte_pairs, token_counts
from budgetscope.llm.pieces import split_texts
from tests.llm.odd import no_documents, odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [" ", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'v", "a", "the", "é", "漢", "😀", "1", "½", "!", "_", "\x85", "e", "ing", "<|endoftext|>", "<|en", "\0"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    chosen = random.Random(3)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 12))) for _ in range(2000)] + ["", "ab" * 300, " " * 90 + "x", "é" * 200]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    known = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("multi", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def test_pieces_follow_the_pattern(texts):
    pieces = split_texts(texts)
    places = pieces.text_places()
    for k, text in enumerate(texts):
        assert [pieces.distinct[i].decode() for i in pieces.index[places[k]:places[k + 1]]] == regex.findall(PATTERN, text)


def test_ids_equal_the_library(texts, ranks, library):
    for text, ids in zip(texts, byte_pairs.encode_texts(texts, ranks)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, disallowed_special=())


def test_every_prefix_count_equals_the_library(texts):
    path = tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    counter = token_counts.PrefixCounter(token_counts.read_tokenizer(path))
    for text, counts in zip(texts[:800], counter.prefix_counts(texts[:800])):
        encoded = library.encode_batch([text[:i + 1] for i in range(len(text))], add_special_tokens=False)
        assert counts.tolist() == [len(e.ids) for e in encoded]


def test_long_unbroken_runs(texts):
    path = tokenizer("byte_bpe_50k.json")
    library, counter = tokenizers.Tokenizer.from_file(path), token_counts.PrefixCounter(token_counts.read_tokenizer(path))
    runs = ["".join(random.Random(5).choices("abcdeé", k=1_000_000)), "-" * 3000, "漢" * 500]
    for text, counts in zip(runs, counter.prefix_counts(runs)):
        assert len(counts) == len(text) and counts[-1] == len(library.encode(text, add_special_tokens=False).ids)
        assert [counts[i] for i in (70, 300)] == [len(library.encode(text[:i + 1], add_special_tokens=False).ids) for i in (70, 300)]


def test_odd_rows_round_trip(spark, ranks):
    docs = odd_documents(spark).withColumn("ids", byte_pairs.token_ids(F.col("text"), ranks))
    rows = docs.select("text", byte_pairs.token_bytes(F.col("ids"), ranks).alias("back"), byte_pairs.token_count(F.col("ids")).alias("n")).collect()
    assert len(rows) == 11
    for row in rows:
        assert bytes(row["back"]).decode() == (row["text"] or "")
        assert (row["n"] == 0) == (not row["text"])


def test_budget_of_odd_rows(spark):
    content = token_counts.read_tokenizer(tokenizer("byte_bpe_50k.json"))
    library = tokenizers.Tokenizer.from_str(content)
    answer = token_counts.token_budget(F.col("text"), content, 5)
    for row in odd_documents(spark).select("text", answer.alias("a"), token_counts.prefix_token_counts(F.col("text"), content).alias("p")).collect():
        text, fits = row["text"] or "", row["a"]["fitting_chars"]
        assert row["a"]["n_tokens"] == len(library.encode(text).ids) == (row["p"] or [0])[-1]
        assert len(library.encode(text[:fits]).ids) <= 5
        assert all(n > 5 for n in row["p"][fits:])
    assert no_documents(spark).select(answer).count() == 0
