"""Test items that occur inside documents.

A document is far longer than an item, so a MinHash of the whole document
would hardly ever agree with that of the item.  Items are therefore parted by
size, and each size looks at windows of documents that are about twice as
long as the item; every passage of the item's length lies in one window as a
whole.  A window and an item that agree in any of the minima are a candidate,
and candidates are kept if the document holds enough of the item's shingles.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
MINIMA = 32
# Item signatures up to this number of rows are sent to every task.
BROADCAST_ROWS = 1_000_000

_seeds = random.Random(7)
# All 64 bits, the sign too: otherwise negative hashes would be the least under every mask.
MASKS = [_seeds.getrandbits(64) - (1 << 63) for _ in range(MINIMA)]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; of all words if there are fewer; none without words.

    Words are runs of letters and digits in lower case.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    # In a function of its own, so that the hashes are made once and not for every run.
    runs = lambda h: F.slice(F.transform(h, lambda _, i: F.xxhash64(F.slice(h, i + 1, SHINGLE_WORDS))),
                             1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.least(F.size(h), F.lit(1))))
    return F.transform(F.array(hashed), runs)[0]


def _minima(hashed: str | None = None) -> list[Column]:
    """Under each mask, another element of a set is the least, and equal sets have equal ones."""
    return [F.min(F.col(hashed).bitwiseXOR(F.lit(m)) if hashed else F.col(f"m{k}")).alias(f"m{k}") for k, m in enumerate(MASKS)]


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with ``containment``, the part (0.8 or more) of the item's distinct
    five-word shingles that the document has.

    Items and documents without words match nothing; an item of fewer than five
    words matches documents that consist of it.  Rows that share an id count as
    one text with the shingles of all; those without an id match nothing.
    """
    asked = items.select(F.col(item_id).alias("item_id"), F.explode(F.array_distinct(shingles(F.col(text)))).alias("shingle")).distinct()
    sizes = asked.groupBy("item_id").agg(F.count("*").alias("n"), *_minima("shingle")) \
        .withColumn("size", F.ceil(F.log2("n")).cast("int"))
    minima = F.posexplode(F.array(*(f"m{k}" for k in range(MINIMA)))).alias("k", "least")
    signatures = sizes.select("item_id", "size", minima)
    levels = sorted(r["size"] for r in sizes.select("size").distinct().collect()) or [0]
    if signatures.count() <= BROADCAST_ROWS:
        signatures = F.broadcast(signatures)

    # One shuffle brings each document to its place; all that follows stays there.
    placed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartition("doc_id")
    blocks = placed.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("at", "shingle")) \
        .groupBy("doc_id", F.shiftright("at", levels[0]).alias("block")).agg(*_minima("shingle"))
    # Items of size s have up to 2 ** s shingles.  Their windows are twice as long, and each begins half way into the one before.
    windows = [F.struct(F.lit(s).alias("size"), (F.shiftright("block", s - levels[0]) - back).alias("window")) for s in levels for back in (0, 1)]
    windows = blocks.withColumn("w", F.explode(F.array(*windows))) \
        .groupBy("doc_id", "w").agg(*_minima())
    candidates = windows.select("doc_id", F.col("w.size").alias("size"), minima) \
        .join(signatures, ["size", "k", "least"]).select("doc_id", "item_id").distinct()

    suspects = candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    held = placed.join(suspects, "doc_id").select("doc_id", "items", F.explode(F.array_distinct(shingles(F.col("text")))).alias("shingle"))
    asked = asked.join(sizes.select("item_id", "n"), "item_id")
    return held.join(asked, "shingle").where(F.array_contains("items", F.col("item_id"))) \
        .groupBy("doc_id", "item_id").agg((F.count_distinct("shingle") / F.first("n")).alias("containment")) \
        .where(F.col("containment") >= LEAST_CONTAINED)
