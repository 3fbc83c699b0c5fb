"""Toxic texts by a support vector machine on a string kernel.

Two words are alike if they have runs of three letters in common, in the same
order but with gaps allowed, each letter skipped making the match worth less.
So an insult with letters put in, left out or changed is still close to the
insult.  A sentence is described by how close its words come to each of some
landmark words (Nystroem's approximation of the kernel), and a linear machine
learnt from labelled sentences judges it.  A text is as toxic as its worst
sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetscope.llm.pieces import ranges, split_words, text_blocks
from budgetscope.llm.storage import written

# About how many labelled texts are learnt from.
LEARNT_TEXTS = 6000
# Letters that stand one by one are read as a word if there are so many.
LEAST_LETTERS = 4
GAP = 0.6  # what a match keeps for each letter skipped
# Longer words are compared in parts of this length that overlap by half, shorter ones than RUN_LETTERS with signs behind them.
PART_LETTERS = 24
RUN_LETTERS = 3
FILLER = "\1"
REMEMBERED_WORDS = 1 << 18
# Texts are compared in blocks of about this many characters, so that little stands in memory besides them.
COMPARED_CHARS = 1 << 18
# Powers of a kernel are kernels; this one sets near matches apart from loose ones.
SHARPNESS = 6
# Runs of letters that are looked up at once, however long the words are.
COMPARED_RUNS = 1 << 17
# Similarities are learnt from in steps of this size, so that sentences that differ little count as one.
STEP = 0.05
# Low, so that an insult of few sentences keeps its weight among all the others.
PENALTY = 1e-6


def _plain(word: str) -> str:
    word = word.lower()
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def _codes(words: list[str], width: int, blank: int) -> np.ndarray:
    """Code points as a matrix, filled up with ``blank``."""
    joined = "".join(w.ljust(width, "\0") for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<i4").reshape(-1, width)
    return np.where(codes == 0, blank, codes)


@lru_cache(maxsize=None)
def _decay(n: int) -> np.ndarray:
    """What a match at each place is worth to one at each later place."""
    skipped = np.subtract.outer(np.arange(n), np.arange(n)) - 1
    return np.tril(GAP ** np.maximum(skipped, 0), -1).astype(np.float32)


@lru_cache(maxsize=None)
def _places(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all runs of three letters, gaps allowed, in a word of n letters, and what each is worth."""
    places = np.array(list(combinations(range(n), 3)), np.int64).reshape(-1, 3).T
    return places, (GAP ** (places[2] - places[0] - 2)).astype(np.float32)


class Landmarks:
    """Words that others are compared with, as a table of their runs of three letters.

    A word is looked up by its own runs, so one that shares none costs little
    however many landmarks there are.
    """

    def __init__(self, words: list[str]):
        self.words = words
        self.own = np.array([_self_runs([w])[0] for w in words])
        self.letters = np.unique(np.concatenate([_codes([w], len(w), -1)[0] for w in words]))
        runs, owner, worth = [], [], []
        for k, w in enumerate(words):
            places, value = _places(len(w))
            runs.append(self._numbers([w])[0][places].T)
            owner.append(np.full(len(value), k))
            worth.append(value)
        runs = np.concatenate(runs)
        # Number 0 stands for letters, pairs and runs that no landmark has.
        pairs, pair = np.unique(runs[:, :2], axis=0, return_inverse=True)
        self.pair = np.zeros((len(self.letters) + 1,) * 2, np.int32)
        self.pair[pairs[:, 0], pairs[:, 1]] = np.arange(1, len(pairs) + 1)
        ends, run = np.unique(np.column_stack((pair.ravel() + 1, runs[:, 2])), axis=0, return_inverse=True)
        self.run = np.zeros((len(pairs) + 1, len(self.letters) + 1), np.int32)
        self.run[ends[:, 0], ends[:, 1]] = np.arange(1, len(ends) + 1)
        # The landmarks that have a run, and what it is worth there, stand together.
        entries, entry = np.unique((run.ravel() + 1) * len(words) + np.concatenate(owner), return_inverse=True)
        self.owner = entries % len(words)
        self.worth = np.bincount(entry.ravel(), np.concatenate(worth))
        self.starts = np.searchsorted(entries // len(words), np.arange(len(ends) + 2))
        # The most that a run can add to the similarity to any landmark.
        self.most = np.zeros(len(ends) + 1, np.float32)
        np.maximum.at(self.most, entries // len(words), self.worth / np.sqrt(self.own[self.owner]))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Letters as their number among those of the landmarks; all words have the same length."""
        codes = _codes(words, len(words[0]), -1)
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[at] == codes, at + 1, 0)

    def _runs(self, words: list[str]) -> np.ndarray:
        """The numbers of all runs of these words, which have the same length."""
        first, second, third = _places(len(words[0]))[0]
        letters = self._numbers(words)
        return self.run[self.pair[letters[:, first], letters[:, second]], letters[:, third]]

    def _common(self, runs: np.ndarray, value: np.ndarray) -> np.ndarray:
        word, place = np.nonzero(runs)
        run = runs[word, place]
        owners = self.starts[run + 1] - self.starts[run]
        entry = ranges(self.starts[run], owners)
        cell = np.repeat(word * len(self.words), owners) + self.owner[entry]
        shared = np.bincount(cell, np.repeat(value[place], owners) * self.worth[entry], len(runs) * len(self.words))
        return shared.reshape(len(runs), -1)

    def common_runs(self, words: list[str]) -> np.ndarray:
        """For each of these words, which have the same length, and each landmark: all shared runs, weighted by their gaps."""
        return self._common(self._runs(words), _places(len(words[0]))[1])

    def similarity(self, words: list[str], least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Which of these words, which have the same length, may be as similar as ``least`` to a landmark, and how similar they are to each.

        The others are ruled out by a bound that takes, for each run, the landmark to which it adds most.
        """
        runs, value = self._runs(words), _places(len(words[0]))[1]
        near = np.flatnonzero(self.most[runs] @ value >= least * np.sqrt(value @ value) * (1 - 1e-4))
        return near, self._common(runs[near], value) / np.sqrt(np.outer(_self_runs([words[i] for i in near]), self.own)) if len(near) else np.zeros((0, len(self.words)))


def similarity(words: list[str], landmarks: Landmarks, least: float = 0.0) -> np.ndarray:
    """The kernel between words of at most PART_LETTERS letters and landmarks, from 0 to 1; values under ``least`` may be given as 0."""
    out = np.zeros((len(words), len(landmarks.words)), np.float32)
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths[lengths >= 3]).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, COMPARED_RUNS // len(_places(length)[1]))
        for at in range(0, len(places), step):
            chosen = places[at:at + step]
            near, found = landmarks.similarity([words[i] for i in chosen], least ** (1 / SHARPNESS))
            out[chosen[near]] = found ** SHARPNESS
    return out


def _self_runs(words: list[str]) -> np.ndarray:
    """The shared runs of each word with itself; all words have the same length."""
    n = len(words[0])
    codes = _codes(words, n, -1)
    same = (codes[:, :, None] == codes[:, None, :]).astype(np.float32)
    found = same
    for _ in range(2):
        found = same * (_decay(n) @ found @ _decay(n).T)
    return found.sum(axis=(1, 2))


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: list[float] = field(default_factory=list)  # of the similarity to each landmark
    bias: float = 0.0
    slope: float = 0.0  # from the worst sentence's margin to the log-odds of the text
    shift: float = 0.0


class SentenceFeatures:
    """The similarity of sentences to landmarks, in steps of STEP; remembers that of words."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = Landmarks(landmarks)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {"": 0}
        # Row 0 is that of all words that are like no landmark.
        self.known = np.zeros((1024, len(self.landmarks.words)), np.uint8)
        self.count = 1

    def _word_rows(self, words: list[str]) -> np.ndarray:
        """Where the similarities of these different words stand in ``known``."""
        if len(self.rows) + len(words) > REMEMBERED_WORDS:
            self._forget()
        plain = {w: _plain(w) for w in words if w not in self.rows}
        new = sorted({p for p in plain.values() if p not in self.rows})
        for at in range(0, len(new), 8192):
            self._remember(new[at:at + 8192])
        self.rows.update((w, self.rows[p]) for w, p in plain.items())
        return np.array([self.rows[w] for w in words], np.int64)

    def _remember(self, new: list[str]) -> None:
        parts = [(k, p[at:at + PART_LETTERS].ljust(RUN_LETTERS, FILLER)) for k, p in enumerate(new)
                 for at in range(0, max(1, len(p) - PART_LETTERS // 2), PART_LETTERS // 2)]
        # What is nearer to 0 than to the first step needn't be computed.
        steps = np.round(similarity([p for _, p in parts], self.landmarks, STEP / 2) / STEP).astype(np.uint8)
        near = np.flatnonzero(steps.any(1))
        word = np.array([k for k, _ in parts])[near]
        alike = np.zeros(len(new), bool)
        alike[word] = True
        found = np.maximum.reduceat(steps[near], np.flatnonzero(np.append(True, word[1:] != word[:-1])), axis=0) if len(near) else steps[:0]
        end = self.count + int(alike.sum())
        if end > len(self.known):
            self.known = np.concatenate((self.known, np.zeros((end, self.known.shape[1]), np.uint8)))
        self.known[self.count:end] = found
        self.rows.update(zip(new, np.where(alike, self.count + np.cumsum(alike) - 1, 0).tolist()))
        self.count = end

    def sentences(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row of similarities for each sentence, and the number of its text."""
        words = split_words(texts)
        if not len(words.index):
            return np.zeros((0, len(self.landmarks.words)), np.uint8), np.zeros(0, np.int64)
        lengths = np.array([len(w) for w in words.distinct])[words.index]
        rows = self._word_rows(words.distinct)[words.index]
        opens = np.append(True, (words.sentence[1:] != words.sentence[:-1]) | (words.text[1:] != words.text[:-1]))
        starts, sentence = np.flatnonzero(opens), np.cumsum(opens) - 1
        found = np.zeros((len(starts), self.known.shape[1]), np.uint8)
        alike = np.flatnonzero(rows)
        if len(alike):
            first = np.flatnonzero(np.append(True, np.diff(sentence[alike]) != 0))
            found[sentence[alike[first]]] = np.maximum.reduceat(self.known[rows[alike]], first, axis=0)

        # Letters that stand one by one: together they may be a word.
        single = np.flatnonzero(lengths == 1)
        for run in np.split(single, np.flatnonzero(np.diff(single) != 1) + 1) if len(single) else ():
            if len(run) >= LEAST_LETTERS:
                row = self._word_rows(["".join(words.distinct[words.index[i]] for i in run)])[0]
                found[sentence[run[0]]] = np.maximum(found[sentence[run[0]]], self.known[row])
        return found, words.text[starts]


def worst_margins(texts: list[str], model: ToxicityModel, features: SentenceFeatures | None = None) -> np.ndarray:
    """The largest margin of any sentence of each text; that of no words for an empty text."""
    features = features or SentenceFeatures(model.landmarks)
    out, at = np.full(len(texts), model.bias), 0
    for block in text_blocks(texts, COMPARED_CHARS):
        rows, text = features.sentences(block)
        np.maximum.at(out, at + text, rows @ np.array(model.weights, np.float32) * STEP + model.bias)
        at += len(block)
    return out


def _parts(word: Column) -> Column:
    """The parts of a word that are compared with others."""
    half = PART_LETTERS // 2
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(word) - half), F.lit(half))
    parts = F.transform(starts, lambda at: F.substring(word, at, F.lit(PART_LETTERS)))
    return F.when(F.length(word) < RUN_LETTERS, F.array(F.rpad(word, RUN_LETTERS, FILLER))).otherwise(parts)


def _landmarks(sample: DataFrame) -> list[str]:
    """All words that stand in toxic texts more often than chance explains, and for each the most similar harmless word.

    Chance explains a word if, among as many words as there are, one with its
    counts is to be expected (Chernoff's bound).  A word counts once with each
    word that follows it, so that copies of a text, which share its label,
    aren't taken for so many witnesses.
    """
    words = sample.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("words"))
    pairs = words.select("toxic", F.inline(F.arrays_zip(F.col("words").alias("word"), F.slice("words", F.lit(2), F.size("words")).alias("next"))))
    counts = written(pairs.where("word != ''").withColumn("word", F.explode(_parts(F.col("word")))).groupBy("word", "next").agg(F.avg("toxic").alias("toxic"))
                     .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")), "words")
    share = sample.agg(F.avg("toxic")).first()[0]
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0)
    evidence = term(F.col("toxic"), F.col("n") * share) + term(F.col("n") - F.col("toxic"), F.col("n") * (1 - share))
    toxic = [r["word"] for r in counts.where((F.col("toxic") > F.col("n") * share) & (evidence > float(np.log(max(1, counts.count())))))
             .orderBy("word").collect()]
    if not toxic:
        return []

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        landmarks = Landmarks(toxic)
        for batch in batches:
            found = similarity(batch["word"].tolist(), landmarks)
            yield pd.DataFrame({"landmark": toxic, "alike": found.max(0), "word": batch["word"].to_numpy()[found.argmax(0)]})

    harmless = counts.where(F.col("toxic") <= F.col("n") * share).select("word").mapInPandas(alike, "landmark string, alike float, word string")
    nearest = harmless.groupBy("landmark").agg(F.max_by("word", F.struct("alike", "word")).alias("word"))
    return toxic + [r["word"] for r in nearest.select("word").distinct().orderBy("word").collect()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learns from about LEARNT_TEXTS labels of 0 or 1, picked by a hash of their ``doc_id``, and their texts.

    A sentence has the label of its text.  Without both labels, or without
    words that tell them apart, the model gives every text the share of toxic
    ones.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    share = LEARNT_TEXTS / max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    sample = written(texts.join(F.broadcast(picked), "id").select("text", "toxic").distinct(), "labelled")
    n, positive = sample.agg(F.count("*"), F.sum("toxic")).first()
    landmarks = _landmarks(sample) if positive and positive < n else []
    if not landmarks:
        odds = ((positive or 0) + 0.5) / (n - (positive or 0) + 0.5)
        return ToxicityModel(["none"], [0.0], 0.0, 0.0, float(np.log(odds)))

    values, vectors = np.linalg.eigh(similarity(landmarks, Landmarks(landmarks)).astype(float))
    kept = values > 1e-3
    root = vectors[:, kept] / np.sqrt(values[kept])

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = SentenceFeatures(landmarks)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows, text = features.sentences(part["text"].tolist())
                yield pd.DataFrame({"toxic": part["toxic"].to_numpy()[text], "steps": [r.tobytes() for r in rows]})

    sentences = sample.mapInPandas(described, "toxic int, steps binary").groupBy("toxic", "steps").count().toPandas()
    rows = np.stack([np.frombuffer(r, np.uint8) for r in sentences["steps"]]) * STEP
    weights = _support_vector_machine(rows @ root, sentences["toxic"].to_numpy() * 2 - 1, sentences["count"].to_numpy())
    model = ToxicityModel(landmarks, (root @ weights[:-1]).tolist(), float(weights[-1]))
    margins = sample.select("toxic", _margin(F.col("text"), model).alias("margin")).toPandas()
    model.slope, model.shift = _log_odds(margins["margin"].to_numpy(), margins["toxic"].to_numpy())
    return model


def _support_vector_machine(rows: np.ndarray, sides: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights and bias that minimise the squared hinge loss, by Newton's method."""
    x = np.column_stack((rows, np.ones(len(rows))))
    penalty = PENALTY * counts.sum() * np.diag(np.append(np.ones(rows.shape[1]), 0.0)) + 1e-6 * np.eye(x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        inside = np.where(sides * (x @ weights) < 1, counts, 0)
        new = np.linalg.solve((x.T * inside) @ x + penalty, x.T @ (inside * sides))
        if np.allclose(new, weights, atol=1e-9):
            break
        weights = new
    return weights


def _log_odds(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels."""
    x, fit = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (toxic - p) - 1e-3 * fit)
        fit = fit + np.clip(step, -2, 2)
    return float(fit[0]), float(fit[1])


def _margin(text: Column, model: ToxicityModel) -> Column:
    # Each task gets its own copy, so the words it remembers go with it and later jobs have the memory.
    features: list[SentenceFeatures] = []

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        if not features:
            features.append(SentenceFeatures(model.landmarks))
        return pd.Series(worst_margins(texts.tolist(), model, features[0]), dtype="float64")

    return margin(F.coalesce(text, F.lit("")))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic.  Null is like an empty text."""
    return 1 / (1 + F.exp(-(_margin(text, model) * model.slope + model.shift)))
