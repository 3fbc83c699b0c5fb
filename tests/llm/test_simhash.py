"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from budgetscope.llm.components import connected_components
from budgetscope.llm.simhash import COMPARED_DIRECTLY, near_duplicate_groups, near_links, simhash_text
from tests.llm.odd import no_documents, odd_documents


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def groups(nodes: set[int], links) -> set[frozenset[int]]:
    own = {n: {n} for n in nodes}
    for a, b in links:
        if own[a] is not own[b]:
            own[a] |= own[b]
            for n in own[b]:
                own[n] = own[a]
    return {frozenset(g) for g in own.values()}


def test_links_connect_what_all_pairs_connect(spark):
    chosen = random.Random(5)
    centres = [chosen.getrandbits(64) for _ in range(30)]
    prints = {signed(c ^ sum(1 << b for b in chosen.sample(range(64), k))) for c in centres for k in (0, 1, 2, 3, 4)}
    crowd = {signed(centres[0] ^ sum(1 << b for b in chosen.sample(range(32), 3))) for _ in range(20 * COMPARED_DIRECTLY)}
    prints |= crowd
    found = near_links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    near = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 2
    assert all(near(r["a"], r["b"]) for r in found)
    every = [(a, b) for a in prints for b in prints if a < b and near(a, b)]
    assert groups(prints, [(r["a"], r["b"]) for r in found]) == groups(prints, every)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {found[i] for i in range(1, 51)} == {0}
    assert {found[100 + i] for i in range(1, 40)} == {100}
    assert found[201] == 200


def test_odd_rows(spark):
    rows = near_duplicate_groups(odd_documents(spark), 3).collect()
    assert len(rows) == 11
    found = {r["doc_id"]: (r["fp"], r["component_id"]) for r in rows}
    assert found[0] == found[1] == found[2] == (0, 0)
    assert found[6] == found[7] and found[7][1] == 6
    assert found[5][1] == 5
    assert near_duplicate_groups(no_documents(spark), 3).count() == 0


def test_only_ascii_letters_change_case():
    assert simhash_text("A B\x0bC É", 3) == simhash_text("a b c É", 3) != simhash_text("a b c é", 3)


def test_near_copies_share_a_group(spark):
    chosen = random.Random(1)
    words = [f"w{chosen.randrange(10 ** 6)}" for _ in range(4000)]
    copy = " ".join(words[:-1] + ["changed"])
    docs = spark.createDataFrame([(3, " ".join(words)), (9, copy), (1, " ".join(reversed(words)))], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs, 3).select("doc_id", F.col("component_id")).collect()}
    assert found == {1: 1, 3: 3, 9: 3}
