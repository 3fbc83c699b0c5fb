"""A Merkle manifest: proof that a row belongs to a dataset and hasn't changed.

Each row has a digest.  The rows of a part of the dataset (such as a language)
are the leaves of a hash tree, and the roots of all parts are the leaves of
one more tree, whose root stands for the whole dataset.  A row's proof is the
siblings on its way up.

A tree is stored in blocks: aligned subtrees of up to BLOCK_LEAVES leaves, whose
roots are the leaves of the next level of blocks.  Within a block the nodes are
in van Emde Boas order: the upper half of the levels first, then each subtree
below it, every one laid out in the same way.  So a way up touches few
neighbouring stretches whatever the size of a cache line or page, and a node's
address follows from its level and number alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from budgetscope.llm.ranked import numbered
from budgetscope.llm.storage import written

BLOCK_LEVELS = 6
BLOCK_LEAVES = 1 << BLOCK_LEVELS
DIGEST_BYTES = 32


def row_digest(*values: Column) -> Column:
    """SHA-256 of these values: each as its length in bytes, a colon and the value, or as a dash if it is null."""
    texts = (v.cast("string") for v in values)
    parts = (F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joint_digest(nodes: list[bytes]) -> bytes:
    """The digest of neighbouring nodes, which are hashed as hexadecimal text."""
    return sha256(b"".join(nodes).hex().encode()).digest()


@lru_cache(maxsize=None)
def addresses(levels: int) -> list[np.ndarray]:
    """For each level of a full binary tree, from the root down: where its nodes stand in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    above, below = addresses(top), addresses(levels - top)
    # As many subtrees hang below the upper half as its last level has children.
    starts = (1 << top) - 1 + np.arange(1 << top) * ((1 << levels - top) - 1)
    return above + [np.add.outer(starts, level).ravel() for level in below]


def _steps(n: int) -> int:
    """How many levels lie above the leaves of a block of a tree with n leaves."""
    return min(BLOCK_LEVELS, (n - 1).bit_length())


def store_block(leaves: list[bytes], n: int) -> bytes:
    """The nodes of a block in van Emde Boas order; places without a node hold zeros.

    Two neighbours make up one node, and a last one without a neighbour is hashed alone.
    """
    steps = _steps(n)
    stored, level = np.zeros(((2 << steps) - 1, DIGEST_BYTES), np.uint8), leaves
    for at in reversed(addresses(steps + 1)):
        stored[at[:len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, DIGEST_BYTES)
        level = [joint_digest(level[i:i + 2]) for i in range(0, len(level), 2)]
    return stored.tobytes()


def leaf_ways(stored: bytes, leaves: int) -> Iterator[tuple[bytes, str]]:
    """For each leaf of a block: its siblings on the way to the block's root, and on which side each stands.

    The side is L or R, or - where a node has no sibling.
    """
    nodes = np.frombuffer(stored, np.uint8).reshape(-1, DIGEST_BYTES)
    levels = addresses(len(nodes).bit_length())[:0:-1]
    for leaf in range(leaves):
        siblings, sides, own, count = [], "", leaf, leaves
        for at in levels:
            if own ^ 1 < count:
                siblings.append(at[own ^ 1])
                sides += "L" if own & 1 else "R"
            else:
                sides += "-"
            own, count = own >> 1, (count + 1) >> 1
        yield nodes[siblings].tobytes(), sides


@dataclass
class HashTrees:
    """One tree for each value of a column ``tree``."""

    leaves: DataFrame  # the rows, with place and n
    levels: list[DataFrame]  # the blocks: tree, block, n, leaves, nodes, root

    def roots(self) -> DataFrame:
        """``tree`` and ``root``."""
        tops = [blocks.where(F.col("n") <= BLOCK_LEAVES).select("tree", "root") for blocks in self.levels]
        return _union(tops)

    def ways(self, above: DataFrame | None = None) -> DataFrame:
        """``tree``, ``place``, ``siblings``, ``sides`` and the tree's ``subroot`` of each leaf.

        ``above`` has the columns ``tree``, ``siblings``, ``sides`` and ``subroot`` and says how each root goes on in another tree.
        """
        rest = ("siblings", "sides", "subroot")
        tops = [] if above is None else [above.select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_block"), F.lit(True).alias("_top"), *rest)]
        found = None
        for blocks in reversed(self.levels):
            inner = [] if found is None else [found.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.lit(False).alias("_top"), *rest)]
            if tops or inner:
                blocks = blocks.join(_union(tops + inner), F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
                                     & ((F.col("n") <= BLOCK_LEAVES) == F.col("_top")), "left")
            else:
                blocks = blocks.withColumns({"siblings": F.lit(b""), "sides": F.lit(""), "subroot": F.col("root")})
            found = blocks.select("tree", "block", *rest, F.posexplode(_leaf_ways(F.col("nodes"), F.col("leaves"))).alias("leaf", "way")).select(
                "tree", (F.col("block") * BLOCK_LEAVES + F.col("leaf")).alias("place"), F.concat("way.siblings", F.coalesce("siblings", F.lit(b""))).alias("siblings"),
                F.concat("way.sides", F.coalesce("sides", F.lit(""))).alias("sides"), "subroot")
        return found


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


@F.pandas_udf(BinaryType())
def _stored(leaves: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([store_block(list(block), size) for block, size in zip(leaves, n)], dtype=object)


@F.pandas_udf(ArrayType(StructType().add("siblings", BinaryType()).add("sides", StringType())))
def _leaf_ways(nodes: pd.Series, leaves: pd.Series) -> pd.Series:
    return pd.Series([[{"siblings": s, "sides": d} for s, d in leaf_ways(block, n)] for block, n in zip(nodes, leaves)], dtype=object)


def hash_trees(rows: DataFrame, tree: str, key: str, digest: str) -> HashTrees:
    """A tree over the ``digest`` of the rows of each ``tree``, in the order of ``key``."""
    leaves = written(numbered(rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                          F.struct(*(rows[c] for c in rows.columns)).alias("row")), "tree", "key", "digest"), "leaves")
    largest = leaves.agg(F.max("n")).first()[0] or 0
    level, levels = leaves, []
    while True:
        grouped = level.groupBy("tree", F.floor(F.col("place") / BLOCK_LEAVES).alias("block"), "n") \
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests"))
        stored = grouped.select("tree", "block", "n", F.size("digests").alias("leaves"), _stored("digests", "n").alias("nodes"))
        levels.append(written(stored.withColumn("root", F.substring("nodes", 1, DIGEST_BYTES)), "blocks"))
        if largest <= BLOCK_LEAVES:
            return HashTrees(leaves, levels)
        largest = -(-largest // BLOCK_LEAVES)
        level = levels[-1].where(F.col("n") > BLOCK_LEAVES).select(
            "tree", F.col("block").alias("place"), F.col("root").alias("digest"), F.ceil(F.col("n") / BLOCK_LEAVES).alias("n"))


def proven_rows(rows: DataFrame, part: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``proof``, a struct of ``subroot``, ``root``, ``siblings`` (32 bytes each) and ``sides``.

    Every value of ``part`` has its own tree, whose leaves are in the order of
    ``key`` (rows without one come first; rows that share one are ordered by
    their digest).  ``root`` covers the roots of all parts, in their order,
    null first.  A column named ``proof`` is replaced.  Without rows there is no root.
    """
    parts = hash_trees(rows, part, key, digest)
    whole = hash_trees(parts.roots().withColumn("all", F.lit(0)), "all", "tree", "root")
    root = whole.roots().first()
    above = whole.leaves.join(whole.ways(), "place").select("row.tree", "siblings", "sides", F.col("row.root").alias("subroot"))
    ways = parts.ways(above).withColumnsRenamed({"tree": "_tree", "place": "_place"})
    proven = parts.leaves.join(ways, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")))
    proof = F.struct("subroot", F.lit(root["root"] if root else None).cast("binary").alias("root"), "siblings", "sides").alias("proof")
    return proven.select(*(F.col("row")[c].alias(c) for c in rows.columns if c != "proof"), proof)


def folded(leaf: Column, siblings: Column, sides: Column) -> Column:
    """The root that follows from a row's digest and its siblings; it differs from the true one if any of them has changed."""

    @F.pandas_udf("binary")
    def roots(leaves: pd.Series, siblings: pd.Series, sides: pd.Series) -> pd.Series:
        return pd.Series([fold(*way) for way in zip(leaves, siblings, sides)], dtype=object)

    return roots(leaf, siblings, sides)


def fold(node: bytes, siblings: bytes, sides: str) -> bytes:
    at = 0
    for side in sides:
        sibling = siblings[at:at + DIGEST_BYTES] if side != "-" else b""
        node = joint_digest([sibling, node] if side == "L" else [node, sibling])
        at += len(sibling)
    return node
