"""Digests of texts that show how much two texts have in common.

Every window of 16 bytes is a feature.  Of each stretch of neighbouring
windows, the most improbable one is kept: its entropy is of a kind that few
windows of the corpus have.  The kept features go into Bloom filters of fixed
size, a new one whenever the last is full, and the overlap of their bits,
less what chance gives, is the likeness of two texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 16  # bytes of a feature
STRETCH = 32  # neighbouring windows of which one is kept
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 128, 4
LEVELS = 257  # of entropy, from 0 to 4 bits
# Windows of less entropy are runs and fillers that unrelated texts share.
LEAST_BITS = 2.0
BLOCK_BYTES = 1 << 20

_SCALE = 1 << 20
_SUMS = np.array([0, *(round(c * np.log2(c) * _SCALE) for c in range(1, WINDOW + 1))])
_STEPS = np.diff(_SUMS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of each window; ``data`` has at least one window of bytes.

    A step to the next window drops a byte and takes one up, so the sum of
    c log c over the byte counts changes by what the counts of these two say.
    """
    n = len(data)
    earlier, later = np.zeros(n, np.uint8), np.zeros(n, np.uint8)  # equal bytes among the 15 before and after
    for gap in range(1, min(WINDOW, n)):
        same = data[gap:] == data[:-gap]
        earlier[gap:] += same
        later[:-gap] += same
    first = _SUMS[np.bincount(data[:WINDOW])].sum()
    sums = np.cumsum(np.append(first, _STEPS[earlier[WINDOW:]] - _STEPS[later[:n - WINDOW]]))
    return (WINDOW * 4 * _SCALE - sums) * (LEVELS - 1) // (WINDOW * 4 * _SCALE)


def _blocks(text: str, overlap: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").ljust(WINDOW if text else 0, b"\0"), np.uint8)
    for at in range(0, max(1, len(data) - overlap), BLOCK_BYTES) if text else ():
        yield data[at:at + BLOCK_BYTES + overlap]


def entropy_ranks(docs: DataFrame, text: str = "text") -> list[int]:
    """For each entropy level, its place from rare (0) to frequent among all windows of all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                for block in _blocks(value or "", WINDOW - 1):
                    counts += np.bincount(entropy_levels(block), minlength=LEVELS)
        yield pd.DataFrame({"level": np.arange(LEVELS), "n": counts})

    counts = np.zeros(LEVELS, np.int64)
    for row in docs.select(F.col(text).alias("text")).mapInPandas(counted, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect():
        counts[row["level"]] = row["n"]
    ranks = np.minimum(np.argsort(np.argsort(counts, kind="stable"), kind="stable"), 254)
    ranks[:int(LEAST_BITS / 4 * (LEVELS - 1))] = 255
    return ranks.tolist()


def features(text: str, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the kept windows in the order in which they first appear."""
    kept = []
    for data in _blocks(text, WINDOW + STRETCH - 2):
        n = len(data) - WINDOW + 1
        words = np.ndarray(n + WINDOW - 8, "<u8", data, strides=(1,))
        hashes = words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        least = ranks[entropy_levels(data)] << np.uint64(56) | hashes >> np.uint64(8)
        reach = 1
        while reach < STRETCH and len(text) and n >= STRETCH:  # the least of 2, 4, ... windows
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        kept.append(least[np.flatnonzero(np.append(True, least[1:] != least[:-1]))])
    if not kept:
        return np.zeros(0, np.uint64)
    found = np.concatenate(kept)
    return found[np.sort(np.unique(found, return_index=True)[1])]


def digest(text: str, ranks: np.ndarray) -> str:
    """The filters in base64, one after the other; empty for an empty text."""
    found = features(text, ranks)
    filters = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    number = np.arange(len(found)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        filters[number, (found >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def _filters(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, FILTER_BITS // 8)


def digest_likeness(one: str, other: str) -> float:
    """0 to 1: how far each filter's bits lie in the best filter of the other digest, over both directions."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = _filters(one), _filters(other)
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    size_a, size_b = np.bitwise_count(a).sum(1, dtype=np.float32), np.bitwise_count(b).sum(1, dtype=np.float32)
    for i in range(0, len(a), 512):
        bits_a = np.unpackbits(a[i:i + 512], axis=1).astype(np.float32)
        for j in range(0, len(b), 512):
            shared = bits_a @ np.unpackbits(b[j:j + 512], axis=1).astype(np.float32).T
            chance = np.outer(size_a[i:i + 512], size_b[j:j + 512]) / FILTER_BITS
            most = np.minimum.outer(size_a[i:i + 512], size_b[j:j + 512])
            score = np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1)
            best_a[i:i + 512] = np.maximum(best_a[i:i + 512], score.max(1))
            best_b[j:j + 512] = np.maximum(best_b[j:j + 512], score.max(0))
    return float(np.average(best_a, weights=size_a) + np.average(best_b, weights=size_b)) / 2


def fingerprint(text: Column, ranks: list[int]) -> Column:
    """The digest of a text, given the ranks of entropy_ranks.  Null is like an empty text.

    Digests can be compared if they were made with the same ranks, so keep the
    ranks with the digests.  A text of under 16 bytes is one feature.
    """

    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        table = np.array(ranks, np.uint64)
        return pd.Series([digest(t, table) for t in texts], dtype=object)

    return digests(F.coalesce(text, F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """How alike two digests are, from 0 to 1; 1 for equal ones, 0 if only one is empty."""

    @F.pandas_udf("double")
    def compared(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series(list(map(digest_likeness, ones, others)), dtype="float64")

    return compared(one, other)
