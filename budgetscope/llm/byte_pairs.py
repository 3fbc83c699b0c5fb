"""Byte-level BPE: texts to token ids and back.

Each piece of a text (see pieces.py) is encoded by itself: its bytes are
folded together pair by pair, always the pair whose union has the lowest
rank.  A batch holds each different piece once, so the fold runs over
distinct words and the ids are then laid out in reading order.  Decoding
concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from budgetscope.llm.pieces import ranges, split_texts, text_blocks

# Encoded pieces that a Python worker remembers.
REMEMBERED_PIECES = 1 << 18
# Texts are encoded in blocks of about this many characters.
ENCODED_CHARS = 1_000_000
# Longer pieces are merged one by one.
LONG_PIECE = 64
NO_TOKEN = 1 << 40


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(content).items()}


class _Merges:
    """The ranked merges of one vocabulary, as arrays that many words are looked up in at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        splits = ((ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t)))
        pairs = np.array([(a << 32 | b, r) for a, b, r in splits if a is not None and b is not None] or [(-1, 0)])
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pairs, self.unions = pairs[:, 0].copy(), pairs[:, 1].copy()
        self.known: dict[bytes, bytes] = {}

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two neighbours make up, or NO_TOKEN."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.unions[at], NO_TOKEN)

    def fold(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of words of the same length: each step merges the best pair of every word."""
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        counts, rows = np.full(len(ids), ids.shape[1]), np.arange(len(ids))
        done = ids.astype("<u4")
        ranks = self._union(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1:
            best = ranks.argmin(axis=1)
            union = ranks[np.arange(len(ids)), best]
            more = union < NO_TOKEN
            done[rows[~more], :ids.shape[1]] = ids[~more]
            counts[rows[~more]] = ids.shape[1]
            rows, ids, ranks, best, union = rows[more], ids[more], ranks[more], best[more, None], union[more]
            # The token after the pair goes, and those behind it move up.
            place, each = np.arange(ids.shape[1] - 1), np.arange(len(ids))
            ids = np.where(place > best, ids[:, 1:], ids[:, :-1])
            best = best[:, 0]
            ids[each, best] = union
            ranks = np.where(place[:-1] > best[:, None], ranks[:, 1:], ranks[:, :-1])
            before, after = best > 0, best < ids.shape[1] - 1
            ranks[each[before], best[before] - 1] = self._union(ids[each[before], best[before] - 1], union[before])
            ranks[each[after], best[after]] = self._union(union[after], ids[each[after], best[after] + 1])
        done[rows, :1] = ids[:, :1]
        counts[rows] = 1
        return [row[:n].tobytes() for row, n in zip(done, counts.tolist())]

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece."""
        if len(self.known) + len(pieces) > REMEMBERED_PIECES:
            self.known = {}
        by_length = defaultdict(list)
        for piece in pieces:
            if piece not in self.known:
                by_length[len(piece)].append(piece)
        for length, words in by_length.items():
            for at in range(0, len(words), 4096):
                group = words[at:at + 4096]
                folded = self.fold(group) if length <= LONG_PIECE else [
                    np.array([self.ranks[t] for t in merge_long(w, self.ranks)], "<u4").tobytes() for w in group]
                self.known.update(zip(group, folded))
        return [self.known[p] for p in pieces]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same merges for one long piece, with a heap of pairs: the time doesn't grow with the square of the length."""
    end = list(range(1, len(piece) + 1))  # where the part that starts here ends; 0: no part starts here
    before = list(range(-1, len(piece)))
    heap: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and end[at] < len(piece):
            stop = end[end[at]]
            if (rank := ranks.get(piece[at:stop])) is not None:
                heapq.heappush(heap, (rank, at, stop))

    for i in range(len(piece) - 1):
        offer(i)
    while heap:
        _, at, stop = heapq.heappop(heap)
        middle = end[at]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two parts has been merged since
        end[middle] = 0
        end[at] = stop
        before[stop] = at
        offer(at)
        offer(before[at])
    parts, at = [], 0
    while at < len(piece):
        parts.append(piece[at:end[at]])
        at = end[at]
    return parts


@lru_cache(maxsize=2)
def _merges(content: bytes) -> _Merges:
    return _Merges(_ranks(content))


def encode_texts(texts: list[str], content: bytes) -> list[bytes]:
    """The token ids of each text, packed as little-endian unsigned 32-bit integers."""
    merges, out = _merges(content), []
    for block in text_blocks(texts, ENCODED_CHARS):
        pieces = split_texts(block)
        known = merges.encode(pieces.distinct)
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), "<u4")
        taken = lengths[pieces.index]
        ids = flat[ranges((np.cumsum(lengths) - lengths)[pieces.index], taken)]
        ends = np.append(0, np.cumsum(taken))[pieces.text_places()]
        out += [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return out


def token_ids(text: Column, ranks: bytes) -> Column:
    """The token ids of a text (null: of the empty text) as binary, four little-endian bytes each."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(encode_texts(texts.tolist(), ranks), dtype=object)

    return encoded(F.coalesce(text, F.lit("")))


def token_bytes(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for.  An id without a token raises an error."""

    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        token = _tokens(ranks).__getitem__
        return pd.Series([None if p is None else b"".join(map(token, np.frombuffer(p, "<u4").tolist())) for p in packed], dtype=object)

    return decoded(ids)


def token_count(ids: Column) -> Column:
    """How many ids a binary from token_ids holds."""
    return (F.octet_length(ids) / 4).cast("long")
