"""Shards, chat windows and digests of made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from budgetscope.llm import chat, fingerprints, ranked, sharding
from tests.llm.odd import no_documents, odd_documents


def test_shards_are_contiguous_and_even(spark):
    chosen = random.Random(8)
    rows = [(i, chosen.randrange(1000), 1) for i in range(5000)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, size long, slot int"), 7).orderBy("shard", "slot").collect()
    assert [r["doc_id"] for r in found] == list(range(5000))
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) <= 2000 and len(sizes) == 7
    assert all(s == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_rows(spark):
    rows = odd_documents(spark).withColumn("size", F.octet_length("text"))
    found = sharding.balanced_shards(rows, 3).collect()
    assert len(found) == 11 and {r["shard"] for r in found} <= {0, 1, 2}
    assert len({(r["shard"], r["slot"]) for r in found}) == 11
    assert sharding.balanced_shards(no_documents(spark).withColumn("size", F.lit(1)), 3).count() == 0


def test_shards_by_text_keys(spark):
    rows = spark.createDataFrame([(f"k{i:03}", 1) for i in range(300)] + [(None, 1)], "doc_id string, size long")
    found = sharding.balanced_shards(rows, 3).orderBy("shard", "slot").collect()
    assert [r["doc_id"] for r in found] == [None] + [f"k{i:03}" for i in range(300)]


def test_next_row(spark):
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(200)], "doc_id long, text string")
    found = {r["text"]: r["next"] for r in ranked.with_next(docs, "doc_id", "text", "next").collect()}
    assert found == {str(i): str((i + 1) % 200) for i in range(200)}
    assert ranked.with_next(odd_documents(spark), "doc_id", "text", "next").count() == 11
    assert ranked.with_next(docs.limit(1), "doc_id", "text", "next").first()["next"] == "0"
    assert ranked.with_next(docs.limit(0), "doc_id", "text", "next").count() == 0


def test_digests_show_shared_text(spark):
    chosen = random.Random(9)
    text = lambda n: " ".join(str(chosen.getrandbits(40)) for _ in range(n))
    pairs = [(a + b, a + c) for a, b, c in ((text(n), text(n), text(n)) for n in (5, 50, 500, 5000))]
    docs = spark.createDataFrame([(x, y) for x, y in pairs] + [("same", "same"), ("", ""), ("", "a"), (None, "")], "one string, other string")
    ranks = fingerprints.entropy_ranks(docs, "one")
    digests = docs.select(fingerprints.fingerprint(F.col("one"), ranks).alias("one"), fingerprints.fingerprint(F.col("other"), ranks).alias("other"))
    found = [r[0] for r in digests.select(fingerprints.likeness(F.col("one"), F.col("other"))).collect()]
    assert all(0.3 < x < 0.75 for x in found[:4]) and found[4:] == [1, 1, 0, 1]


def test_entropy_levels_equal_their_definition():
    import numpy as np
    data = np.frombuffer(random.Random(1).randbytes(50) + b"aaaaaaaaaaaaaaaaaaaabbbb" + b"abc" * 20, np.uint8)
    for at, level in enumerate(fingerprints.entropy_levels(data)):
        p = np.bincount(data[at:at + 16]) / 16
        bits = -(p[p > 0] * np.log2(p[p > 0])).sum()
        assert abs(level - bits * 64) <= 1.01


def read_back(windows) -> tuple[list, list]:
    """Turns and learnt texts of a conversation, in order."""
    turns, learnt = [], []
    rows = windows.select("window", "n_repeated", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss(F.col("text"), F.col("loss")).alias("loss")).orderBy("window").collect()
    for r in rows:
        turns += [tuple(t) for t in r["turns"][r["n_repeated"]:]]
        learnt += r["loss"]
    return turns, learnt


def test_windows_hold_each_turn_once(spark):
    chosen = random.Random(10)
    says = lambda: " ".join(chosen.choices(["hello", "<|end|>", "&amp;", "|>", "<|user|>", "\n", "漢😀", "word"], k=chosen.randint(0, 60)))
    turns = [(1, 0, "system", "Be <|brief|>.")] + [(1, i, "assistant" if i % 2 else "user", says()) for i in range(1, 60)]
    windows = chat.budgeted_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget=256)
    rows = windows.collect()
    assert len(rows) > 3 and all(r["n_tokens"] <= 256 for r in rows)
    assert all(r["text"].startswith("<|system|>Be &lt;|brief|&gt;.<|end|>") for r in rows)
    assert any(r["n_repeated"] > 1 for r in rows)
    assert read_back(windows) == ([t[2:] for t in turns], [t[3] for t in turns if t[2] == "assistant"])


def test_windows_of_odd_conversations(spark):
    schema = "conv_id long, turn int, role string, text string, window string"
    rows = [(1, None, None, None, "w"), (1, 0, "assistant", "word " * 3000, "w"), (1, 0, "assistant", "a", "w"), (1, 0, "assistant", "a", "w"),
            (1, 2, "system", "late", "w"), (2, 0, "system", "only", "w"), (None, 1, "user", "x", "w")]
    windows = chat.budgeted_windows(spark.createDataFrame(rows, schema), budget=64)
    assert read_back(windows.where("conv_id = 1")) == (
        [("", ""), ("assistant", "a"), ("assistant", "a"), ("assistant", "word " * 3000), ("system", "late")], ["a", "a", "word " * 3000])
    assert read_back(windows.where("conv_id = 2")) == ([("system", "only")], [])
    assert windows.where("conv_id is null").count() == 1
    assert chat.budgeted_windows(spark.createDataFrame([], schema)).count() == 0
