"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, each set if most shingles of the document have it
set in their hash.  Documents whose fingerprints differ in at most two bits
are linked, and linked documents form groups.

Finding the links: cut in two halves, fingerprints within two bits have a half
that differs by one bit at most.  So each half is indexed 32 times, each time
with another bit left out, and equal entries are compared.  Where many
different fingerprints share an entry, as in a large group of near copies,
comparing them all would take the square of their number.  These fingerprints
are indexed by all values that one changed bit can give them: two that differ
in at most two bits have such a value in common, and no value belongs to more
than 65.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetscope.llm.components import connected_components
from budgetscope.llm.storage import written

MAX_BITS = 2
HASH_SEED = 42
# Entries of the index that more fingerprints share are taken apart further.
COMPARED_DIRECTLY = 16


def simhash_text(text: str, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text: A-Z in lower case, words parted by ASCII white space,
    every run of ``shingle_words`` words counted as often as it occurs.  Null is like an empty text."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash_text(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(F.coalesce(text, F.lit("")))


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct longs in column ``fp`` that connect all those within two bits.

    Fingerprints within two bits are linked directly or through others that
    are, so the pairs give the right groups without listing every pair of a
    crowded one.
    """
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    entries = [half.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit))) + F.lit((32 * side + bit) << 32)
               for side, half in enumerate((low, high)) for bit in range(32)]
    index = fingerprints.select("fp", F.explode(F.array(*entries)).alias("entry")).repartition("entry")
    shared = index.join(index.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1"), "entry")

    few = shared.where(F.col("n") <= COMPARED_DIRECTLY).groupBy("entry").agg(F.collect_list("fp").alias("fps"))
    compared = few.select("fps", F.explode("fps").alias("a")) \
        .select("a", F.explode(F.filter("fps", lambda b: (b < F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= MAX_BITS))).alias("b"))

    crowded = shared.where(F.col("n") > COMPARED_DIRECTLY).select("fp").distinct()
    changed = [F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit((1 << bit) - (bit == 63) * (1 << 64))) for bit in range(64))]
    around = crowded.select("fp", F.explode(F.array(*changed)).alias("value")).groupBy("value") \
        .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    through = around.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a > b")
    return compared.union(through).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``fp`` and ``component_id``, the smallest id it is linked to, itself included.

    Every row of ``docs`` gives a row.  Documents without words have
    fingerprint 0 and are linked like any other.  Rows without an id take part,
    but their id names a group only if no row of the group has one.
    """
    prints = written(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fp")), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    known = connected_components(near_links(first.select("fp")))
    groups = first.join(known, first["fp"] == known["node"], "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(least, "component").select("fp", "component_id"), "fp") \
        .select("doc_id", "fp", "component_id")
