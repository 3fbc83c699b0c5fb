"""Language of a text by its nearest centroid.

A text is a vector of how often runs of one to three letters occur in it,
weighted by how few training texts have them.  Each language has several
centroids, found by clustering its training texts, and a text gets the
language of the centroid at the smallest angle.  A text much farther from it
than texts of that language and length are is rejected.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetscope.llm.pieces import LETTER, char_classes, code_points

DIMENSIONS = 4096
# About how many texts of a language the centroids are learnt from, picked by a hash of the text; as many others set the cutoffs.
TEXTS_PER_LANGUAGE = 500
# With fewer texts than this, all of them serve both ends.
LEAST_TO_PART = 40
# Cutoffs are set for beginnings of 1, 2, 4, ... characters, and hold for longer texts up to the next one.  The last is that
# of whole texts of at least LONG_TEXT characters.
LENGTHS = 14
LONG_TEXT = 1 << LENGTHS - 1
# A text is rejected below this part of the cosine that all but a hundredth of its language's texts reach.
MARGIN = 0.75
CENTROIDS = 3
UNDETERMINED = "und"


def letter_runs(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs; all that aren't letters count as one blank."""
    chars = code_points(text.lower())
    chars = np.where(char_classes()[chars] == LETTER, chars, 32).astype(np.uint64)
    runs, total = chars + np.uint64(1), np.zeros(DIMENSIONS)
    for length in (1, 2, 3):
        total += np.bincount((runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64), minlength=DIMENSIONS)
        runs = runs[:-1] * np.uint64(0x110001) + chars[length:]
    total[int(np.uint64(33 * 0x9E3779B97F4A7C15 % 2**64) >> np.uint64(52))] = 0
    return np.log1p(total).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray
    cutoffs: np.ndarray  # for each centroid and length; texts at a smaller cosine are rejected

    def nearest(self, text: str) -> tuple[str, float, bool]:
        if not self.languages or not (char_classes()[code_points(text)] == LETTER).any():
            return UNDETERMINED, 0.0, False
        cosines = self.centroids @ _unit(letter_runs(text) * self.weights)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= self.cutoffs[best, _length(text)])


def _length(text: str) -> int:
    return min(len(text).bit_length(), LENGTHS) - 1


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from about twice TEXTS_PER_LANGUAGE texts of each language; rows without text or language are left out.

    The texts are picked by their hash, so the same rows give the same model.
    Half of them give the centroids, and beginnings of the others show how near
    texts of each length come, so that short texts aren't rejected for being short.
    One task learns each language, and only weights, centroids and cutoffs are collected.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # Copies of a text are picked together and count once.
    counts = {r["lang"]: r["count"] for r in known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    nothing = LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS), np.zeros((0, LENGTHS)))
    if not counts:
        return nothing

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        # Most runs don't occur in a text, so that a vector takes little room once compressed.
        return pd.Series([zlib.compress(letter_runs(t).tobytes(), 1) for t in texts], dtype=object)

    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, 2 * TEXTS_PER_LANGUAGE / n)))[F.col("lang")]
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    rows = picked.select("lang", F.xxhash64("text").alias("at"), F.left("text", F.lit(LONG_TEXT)).alias("begin"), vector("text").alias("vector")).persist()
    try:
        found = rows.groupBy("lang").applyInPandas(_occurrences, "lang string, texts int, halves array<binary>").orderBy("lang").collect()
        found = [r for r in found if r["texts"]]
        if not found:
            return nothing
        # Every other text of all languages that are parted gives centroids, so a language may start with either half.
        first, parted, learnt, having = {}, 0, 0, np.zeros(DIMENSIONS, np.int64)
        for r in found:
            halves = [np.frombuffer(h, np.int64) for h in r["halves"]]
            if r["texts"] < LEAST_TO_PART:
                learnt, having = learnt + r["texts"], having + halves[0] + halves[1]
                continue
            first[r["lang"]] = start = parted % 2
            parted, learnt, having = parted + r["texts"], learnt + (r["texts"] + 1 - start) // 2, having + halves[start]
        weights = np.log((1 + learnt) / (1 + having)).astype(np.float32) + 1

        def learn(texts: pd.DataFrame) -> pd.DataFrame:
            return _learnt(texts, first.get(texts["lang"].iloc[0]), weights)

        models = rows.groupBy("lang").applyInPandas(learn, "lang string, centroids binary, cutoffs binary").orderBy("lang").collect()
    finally:
        rows.unpersist()
    centroids = [np.frombuffer(r["centroids"], np.float32).reshape(-1, DIMENSIONS) for r in models]
    return LanguageModel([r["lang"] for r, own in zip(models, centroids) for _ in own], np.concatenate(centroids), weights,
                         np.array([np.frombuffer(r["cutoffs"]) for r, own in zip(models, centroids) for _ in own]))


def _vector(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.float32)


def _with_letters(texts: pd.DataFrame) -> list[tuple[str, bytes]]:
    """Beginnings and packed vectors of the texts that have letters, in the order of their hashes."""
    texts = texts.sort_values("at")
    return [(begin, packed) for begin, packed in zip(texts["begin"], texts["vector"]) if _vector(packed).any()]


def _occurrences(texts: pd.DataFrame) -> pd.DataFrame:
    """The number of a language's texts, and how many of every other one, from the first and from the second, have each run."""
    rows, halves = _with_letters(texts), np.zeros((2, DIMENSIONS), np.int64)
    for k, (_, packed) in enumerate(rows):
        halves[k % 2] += _vector(packed) > 0
    return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "texts": [len(rows)], "halves": [[h.tobytes() for h in halves]]})


def _learnt(texts: pd.DataFrame, first: int | None, weights: np.ndarray) -> pd.DataFrame:
    """Centroids and cutoffs of one language; every other text from ``first`` gives centroids, or all where it is None."""
    rows = _with_letters(texts)
    if not rows:
        return pd.DataFrame({"lang": [], "centroids": [], "cutoffs": []})
    own, shown = (rows, rows) if first is None else (rows[first::2], rows[1 - first::2])
    units = np.stack([_unit(_vector(packed) * weights) for _, packed in own])
    centroids = _clusters(units, min(CENTROIDS, len(units)))
    cutoffs = _cutoffs(shown, centroids, weights)
    return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "centroids": [centroids.astype(np.float32).tobytes()], "cutoffs": [cutoffs.tobytes()]})


def _cutoffs(texts: list[tuple[str, bytes]], centroids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each length, a part of the cosine that nearly all texts cut to it reach; where no text is so long, that of the length before."""
    out = np.zeros(LENGTHS)
    for k in range(LENGTHS):
        long = [t for t in texts if len(t[0]) >= 1 << k]
        runs = (_vector(packed) if 1 << k == LONG_TEXT else letter_runs(begin[:1 << k]) for begin, packed in long)
        nearest = [float((centroids @ _unit(r * weights)).max()) for r in runs]
        out[k] = MARGIN * np.quantile(nearest, 0.01) if nearest else out[k - 1]
    return out


def _clusters(vectors: np.ndarray, n: int) -> np.ndarray:
    """Centroids of unit vectors by cosine; starts from texts that are far from each other."""
    chosen = [0]
    while len(chosen) < n:
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids = vectors[chosen]
    for _ in range(20):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = _unit(np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else centroids[k] for k in range(n)]))
    return centroids


def language(text: Column, model: LanguageModel) -> Column:
    """A struct: ``lang`` (``und`` for null and texts without letters), ``score``, the cosine to its
    nearest centroid, and ``accepted``, false for texts without a language or too far from all."""

    @F.pandas_udf("lang string, score double, accepted boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.nearest(t) for t in texts], columns=["lang", "score", "accepted"])

    return judged(F.coalesce(text, F.lit("")))
