"""Byte-level BPE with a lexicon of frequent words.

The words that a corpus uses most are encoded once and compiled into a minimal
acyclic transducer: an automaton in which words share their beginnings and
their endings.  Each arc carries a number, and the numbers on a word's way add
up to its place in the lexicon, where its ids stand.  Executors map the file
into memory, so all Python workers of a machine share one copy.  Words that it
lacks are merged pair by pair, so ids never depend on the lexicon.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetscope.llm.pieces import ranges, split_texts, text_blocks
from budgetscope.llm.storage import shared_file
from budgetscope.llm.token_counts import byte_of_sign

# Frequent words are those with this share of the words of some block of texts; the commonest of them are compiled.
LEAST_SHARE = 2.0 ** -16
LEXICON_WORDS = 1 << 17
# Merged words that a Python worker remembers.
REMEMBERED_WORDS = 1 << 17
NO_MERGE = 1 << 40


class Merges:
    """The vocabulary and the ranked merges of a tokenizer file in JSON."""

    def __init__(self, tokenizer: str):
        loaded, signs = json.loads(tokenizer), byte_of_sign()
        added = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        ids = {bytes(signs[c] for c in t): i for t, i in loaded["model"]["vocab"].items() if t not in added}
        self.tokens = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in added.items()}
        self.special = {t: np.array([i], np.int32) for t, i in added.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.bytes = np.array([ids[bytes([b])] for b in range(256)])
        pairs = [[ids[bytes(signs[c] for c in part)] for part in (m.split(" ") if isinstance(m, str) else m)] for m in loaded["model"]["merges"]]
        keys = np.array([a << 32 | b for a, b in pairs] or [-1])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.unions = np.array([ids[self.tokens[a] + self.tokens[b]] for a, b in pairs] or [0])

    def _rank(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of each token at ``at`` with the next one of its word, or NO_MERGE."""
        after = np.minimum(at + 1, len(ids) - 1)
        wanted = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[found] == wanted) & (word[at] == word[after]) & (after > at), self.ranks[found], NO_MERGE)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word.

        All words are merged side by side.  A step takes the pair of lowest
        rank in each word wherever it stands, from left to right: what it makes
        can only be part of later merges.
        """
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        rank = self._rank(ids, word, np.arange(len(ids)))
        done = []
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            if (ready := lowest == NO_MERGE).any():
                done.append((word[ready], ids[ready]))
                ids, word, rank, lowest = (a[~ready] for a in (ids, word, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            # In a run such as aaa, where pairs overlap, every other one is taken.
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
            at = at[(place - run) % 2 == 0]
            ids[at] = self.unions[rank[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, word, rank = ids[kept], word[kept], rank[kept]
            at = at - np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            rank[changed] = self._rank(ids, word, changed)
        if not done:
            return [np.zeros(0, np.int32) for _ in words]
        owner, ids = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(owner, kind="stable")
        ids, ends = ids[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(words) + 1)).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _merges(tokenizer: str) -> Merges:
    return Merges(tokenizer)


def compile_words(words: list[bytes], ids: list[np.ndarray]) -> np.ndarray:
    """The transducer of distinct sorted words with their ids, as one array: the sizes of its parts, then the parts.

    The parts are the arcs (state and byte in one number, ascending), where they
    lead, their numbers, whether each state ends a word, and the ids.
    """
    states: dict[tuple, int] = {}  # finished states, by whether they end a word and their arcs
    path: list[tuple[bool, list]] = [(False, [])]  # those of the last word, which may still get arcs

    def finish(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            # A state with the same arcs is the same state: here words come to share their endings.
            path[-1][1].append((word[len(path) - 1], states.setdefault((ends, tuple(arcs)), len(states))))

    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        finish(common, last)
        path += [(False, []) for _ in word[common:]]
        path[-1] = (True, path[-1][1])
        last = word
    finish(0, last)
    states[path[0][0], tuple(path[0][1]), "start"] = len(states)

    below, arcs = [], []  # words that can be completed from each state
    for state, (ends, leads, *_) in enumerate(states):
        number = int(ends)
        for byte, target in leads:
            arcs.append((state << 8 | byte, target, number))
            number += below[target]
        below.append(number)
    parts = [*np.array(arcs or [(-1, 0, 0)], np.int64).T, np.array([ends for ends, *_ in states], np.int64),
             np.cumsum([0] + [len(i) for i in ids]), np.concatenate([np.zeros(0, np.int64), *ids])]
    return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64)


class Transducer:
    def __init__(self, compiled: np.ndarray):
        sizes = compiled[:6]
        self.arcs, self.targets, self.numbers, self.ends, self.id_starts, self.ids = np.split(compiled[6:], np.cumsum(sizes)[:-1])

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words), np.uint8)
        out, going = np.full(len(words), -1), np.flatnonzero(lengths)
        state, place = np.full(len(going), len(self.ends) - 1), np.zeros(len(going), np.int64)
        step = 0
        while len(going):
            wanted = state << 8 | data[starts[going] + step]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[at] == wanted
            going, at, step = going[known], at[known], step + 1
            state, place = self.targets[at], place[known] + self.numbers[at]
            over = lengths[going] == step
            found = over & (self.ends[state] == 1)
            out[going[found]] = place[found]
            going, state, place = going[~over], state[~over], place[~over]
        return out


class Encoder:
    def __init__(self, tokenizer: str, transducer: Transducer):
        self.merges, self.transducer = _merges(tokenizer), transducer
        self.known: dict[bytes, bytes] = {}

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, four bytes each."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, (ids.tobytes() for ids in self.merges.merge(new))))
        return [self.known[w] for w in words]

    def _plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of texts without special tokens."""
        lexicon = self.transducer
        for block in text_blocks(texts):
            pieces = split_texts(block)
            place = lexicon.places(pieces.distinct)
            unseen = np.flatnonzero(place < 0)
            merged = self._merged([pieces.distinct[i] for i in unseen])
            # Ids of the lexicon, and behind them those of the words it lacks.
            ids = np.concatenate((lexicon.ids, np.frombuffer(b"".join(merged), np.int32)))
            starts, lengths = lexicon.id_starts[place], lexicon.id_starts[place + 1] - lexicon.id_starts[place]
            lengths[unseen] = [len(m) // 4 for m in merged]
            starts[unseen] = len(lexicon.ids) + np.cumsum(lengths[unseen]) - lengths[unseen]
            taken = lengths[pieces.index]
            found = ids[ranges(starts[pieces.index], taken)].astype(np.int32)
            ends = np.append(0, np.cumsum(taken))[pieces.text_places()]
            yield from (found[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the strings of special tokens inside a text become those tokens."""
        marks, special = self.merges.marks, self.merges.special
        parts = [marks.split(t) if marks and any(s in t for s in special) else [t] for t in texts]
        plain = self._plain([p for text in parts for p in text[::2]])
        return [next(plain) if len(text) == 1 else np.concatenate([special[p] if i % 2 else next(plain) for i, p in enumerate(text)]) for text in parts]


@dataclass(frozen=True)
class Lexicon:
    """What encodes texts: a tokenizer and the file of a transducer that every executor has."""

    tokenizer: str
    file: str


def frequent_words(texts: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> list[bytes]:
    """The words that these texts use most, sorted.

    All texts are counted, in blocks.  A word with LEAST_SHARE of all words has that
    share of some block too, so none is missed; and a block has no more than
    1 / LEAST_SHARE such words, which bounds what is shuffled.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in text_blocks(batch["text"].tolist()):
                pieces = split_texts(block)
                n = np.bincount(pieces.index, minlength=len(pieces.distinct))
                often = np.flatnonzero(n >= LEAST_SHARE * len(pieces.index))
                yield pd.DataFrame({"word": [pieces.distinct[i] for i in often], "n": n[often]})

    counts = texts.select(F.col(text).alias("text")).where("text != ''").mapInPandas(counted, "word binary, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return sorted(bytes(r["word"]) for r in top.select("word").collect())


def learn_lexicon(texts: DataFrame, tokenizer: str, text: str = "text") -> Lexicon:
    """Compiles the frequent words of these texts and gives the file to all executors.

    ``tokenizer`` is the content of a tokenizer file in JSON.
    """
    words = frequent_words(texts, text)
    content = io.BytesIO()
    np.save(content, compile_words(words, Merges(tokenizer).merge(words)))
    return Lexicon(tokenizer, shared_file(texts.sparkSession, "lexicon", content.getvalue()))


@lru_cache(maxsize=1)
def _encoder(lexicon: Lexicon) -> Encoder:
    return Encoder(lexicon.tokenizer, Transducer(np.load(SparkFiles.get(lexicon.file), mmap_mode="r")))


@lru_cache(maxsize=1)
def _tokens(tokenizer: str) -> pa.Array:
    tokens = _merges(tokenizer).tokens
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def decode(rows: list[np.ndarray], tokenizer: str) -> Iterator[str]:
    """The text of each row of ids; bytes that form no character become U+FFFD."""
    tokens = _tokens(tokenizer)
    for at in range(0, len(rows), 512):
        part = rows[at:at + 512]
        ends = np.cumsum([0] + [len(r) for r in part])
        found = tokens.take(pa.array(np.concatenate(part).astype(np.int32)))
        _, offsets, data = found.buffers()
        places = np.frombuffer(offsets, np.int64)[ends] if len(found) else ends
        yield from (data[a:b].to_pybytes().decode("utf-8", "replace") if b > a else "" for a, b in zip(places.tolist(), places[1:].tolist()))


def encoded(text: Column, lexicon: Lexicon) -> Column:
    """The token ids of a text (null: of the empty text)."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(_encoder(lexicon).encode(texts.tolist()), dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text that token ids stand for, special tokens included; null for null."""

    @F.pandas_udf("string")
    def texts(rows: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(rows), dtype=object)
        known = np.flatnonzero(rows.notna())
        out.iloc[known] = list(decode(rows.iloc[known].to_list(), tokenizer))
        return out

    return texts(ids)


def round_trip(text: Column, lexicon: Lexicon) -> Column:
    """A struct of ``ids``, as of ``encoded``, and ``text``, what they decode to: each text is encoded once for both."""

    @F.pandas_udf("ids array<int>, text string")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids = _encoder(lexicon).encode(texts.tolist())
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series(list(decode(ids, lexicon.tokenizer)), dtype=object)})

    return both(F.coalesce(text, F.lit("")))
