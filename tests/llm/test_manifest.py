"""Hash trees against a plain computation of every node."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from budgetscope.llm import manifest
from tests.llm.odd import no_documents, odd_documents


def joint(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, for each leaf, its siblings from the bottom up."""
    level, at, ways = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, place in enumerate(at):
            ways[k] += level[place ^ 1:(place ^ 1) + 1]
            at[k] = place // 2
        level = [joint(level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


@pytest.mark.parametrize("levels", range(1, 8))
def test_addresses_are_recursive_halves(levels):
    def visit(depth: int, number: int, height: int) -> list[tuple[int, int]]:
        if height == 1:
            return [(depth, number)]
        top = height // 2
        order = visit(depth, number, top)
        for child in range(number << top, (number + 1) << top):
            order += visit(depth + top, child, height - top)
        return order

    found = {(d, i): int(a) for d, level in enumerate(manifest.addresses(levels)) for i, a in enumerate(level)}
    assert sorted(found, key=found.get) == visit(0, 0, levels)


def test_proofs_equal_a_plain_tree(spark):
    chosen = random.Random(2)
    sizes = {None: 1, "de": 4225, "en": 64, "fr": 65, "xx": 3, **{f"l{i}": 1 + i % 3 for i in range(70)}}
    rows = [(i, lang, joint([str(chosen.random())]), "clash") for i, lang in enumerate(sorted((k for k, n in sizes.items() for _ in range(n)), key=lambda _: chosen.random()))]
    table = spark.createDataFrame(rows, "id long, lang string, digest string, place string").withColumn("digest", F.unhex("digest"))
    proven = manifest.proven_rows(table, "lang", "id", "digest")
    text = lambda c: F.lower(F.hex(c))
    back = manifest.folded(F.col("digest"), F.col("proof.siblings"), F.col("proof.sides"))
    found = {r["id"]: r for r in proven.select("id", text("proof.subroot").alias("subroot"), text("proof.root").alias("root"), text("proof.siblings").alias("way"), text(back).alias("back")).collect()}
    parts = {lang: [r for r in rows if r[1] == lang] for lang in sizes}
    trees = {lang: plain_tree([r[2] for r in part]) for lang, part in parts.items()}
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    root, above = plain_tree([trees[k][0] for k in order])
    assert len(found) == len(rows)
    for lang, way in zip(order, above):
        for row, own in zip(parts[lang], trees[lang][1]):
            r = found[row[0]]
            assert (r["subroot"], r["root"], r["back"], r["way"]) == (trees[lang][0], root, root, "".join(own + way))


def test_a_changed_row_has_another_root(spark):
    rows = odd_documents(spark).withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    proven = manifest.proven_rows(rows, "lang", "doc_id", "leaf")
    way = F.col("proof.siblings"), F.col("proof.sides")
    other = manifest.row_digest(F.col("doc_id"), F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    found = proven.select("proof.root", manifest.folded(F.col("leaf"), *way).alias("same"), manifest.folded(other, *way).alias("changed")).collect()
    assert len(found) == 11 and all(r["same"] == r["root"] != r["changed"] for r in found)
    assert manifest.proven_rows(no_documents(spark).withColumn("leaf", F.lit(b"")), "lang", "doc_id", "leaf").count() == 0


def test_digest_of_values(spark):
    row = spark.createDataFrame([(12, "é:1", None)], "a long, b string, c string")
    expected = sha256("2:124:é:1-".encode()).digest()
    assert bytes(row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]) == expected
