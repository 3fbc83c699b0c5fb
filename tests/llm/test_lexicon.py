"""Ids by way of the lexicon equal those of the tokenizer library, whatever words the lexicon has."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from budgetscope.llm import lexicon
from budgetscope.llm.token_counts import read_tokenizer
from tests.llm.odd import no_documents, odd_documents

PARTS = [" ", " ", "  ", "\n", "'", "'s", "'re", "a", "the", "é", "漢", "😀", "1", "½", "!", "\x85", "e", "ing", "aaa", "<|endoftext|>", "<|en", "\0"]


@pytest.fixture(scope="module")
def content() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain(tokenizer: str, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizers.Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]


def test_places_and_shared_states():
    words = sorted({b"".join(random.Random(i).choices([b"a", b"b", b"ing", b"ed"], k=1 + i % 6)) for i in range(2000)})
    found = lexicon.Transducer(lexicon.compile_words(words, [np.array([i, i]) for i in range(len(words))]))
    others = [b"", b"ax", b"xa", words[0] + b"ingingingingingingingingb"]
    assert found.places(words).tolist() == list(range(len(words))) and found.places(others).tolist() == [-1] * 4
    ending = lambda state: (found.ends[state], tuple((found.arcs[i] & 255, ending(found.targets[i])) for i in np.flatnonzero(found.arcs >> 8 == state)))
    endings = [ending(s) for s in range(len(found.ends) - 1)]
    assert len(set(endings)) == len(endings)


@pytest.mark.parametrize("share", [0, 2, 1])
def test_ids_equal_the_library(content, share):
    chosen = random.Random(share)
    texts = ["".join(chosen.choices(PARTS, k=chosen.randint(0, 12))) for _ in range(2000)] + ["a" * 50_000, "", "".join(chosen.choices("abcdefg", k=20_000))]
    words = sorted(set(lexicon.split_texts(texts).distinct))[::share] if share else []
    encoder = lexicon.Encoder(content, lexicon.Transducer(lexicon.compile_words(words, encoder_ids(content, words))))
    assert [ids.tolist() for ids in encoder.encode(texts)] == plain(content, texts)


def encoder_ids(content: str, words: list[bytes]) -> list[np.ndarray]:
    return lexicon.Merges(content).merge(words)


def test_odd_rows_round_trip(spark, content):
    for docs in (odd_documents(spark), no_documents(spark)):
        learnt = lexicon.learn_lexicon(docs, content)
        ids = docs.select("text", lexicon.encoded(F.col("text"), learnt).alias("ids"), lexicon.round_trip(F.col("text"), learnt).alias("t"))
        rows = ids.select("text", "ids", lexicon.decoded(F.col("ids"), content).alias("back"), "t").collect()
        assert all((r["t"]["ids"], r["t"]["text"]) == (r["ids"], r["back"]) for r in rows)
        assert len(rows) == docs.count() and all(r["back"] == (r["text"] or "") for r in rows)
        assert [r["ids"] for r in rows] == plain(content, [r["text"] or "" for r in rows])


def test_frequent_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("the the cat",)] * 50 + [("a dog",)] * 20, "text string").repartition(5)
    assert lexicon.frequent_words(docs, words=2) == [b" cat", b" the"]
