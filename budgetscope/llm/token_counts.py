"""Exact token counts of every prefix of a text.

The count at each position of a word follows from the counts before it: the
encoding of a prefix ends in one token, namely the one that byte-pair merging
keeps apart from the last token before it.  So one pass over a word gives the
count at all its prefixes, and running sums over the words give those of the
whole text.  The answers that follow from them (does a text fit a budget,
where must it be cut) need no second encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from budgetscope.llm.pieces import Pieces, ranges, split_texts, text_blocks

# Prefixes of words and pairs of tokens whose result a Python worker remembers.
REMEMBERED = 1 << 19
REMEMBERED_PAIRS = 1 << 18
# Of words with more bytes, prefixes aren't remembered: they would take memory with the square of the length.
LONG_WORD = 64


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file in JSON (byte-level BPE)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write a byte as a printable sign: itself, or else the next free one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts the tokens at every prefix, for one tokenizer."""

    def __init__(self, content: str):
        loaded = json.loads(content)
        signs = byte_of_sign()
        as_bytes = lambda token: bytes(signs[c] for c in token)
        self.specials = [t["content"] for t in loaded["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"])
        self.merges = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.merges}
        # Each token that merging arrives at, with the merge that makes it: its rank and both parts.
        self.made = {t: (-1, t, t) for t in self.tokens if len(t) == 1}
        for token in self.tokens - self.made.keys():
            if (made := self._last_merge(token)) is not None:
                self.made[token] = made
        self.tokens = set(self.made)
        self.longest = max(map(len, self.tokens))
        self.apart = lru_cache(maxsize=REMEMBERED_PAIRS)(self._apart)
        # Of words: the last token, the count, and the counts at the end of each character.
        self.prefixes = {b"": (b"", 0, b"")}

    def _last_merge(self, data: bytes) -> tuple[int, bytes, bytes] | None:
        """The merge that turns these bytes into one token; None if they stay several."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            rank, at = min((self.merges.get((parts[i], parts[i + 1]), 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                return None
            if len(parts) == 2:
                return rank, parts[0], parts[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves these two neighbours as they are.

        Their merges are taken back, the latest first.  The parts that meet then
        stood side by side until that merge, and had to have none of a lower rank.
        Of merges of equal rank, the left one comes first.
        """
        merges, made, before = self.merges, self.made, 1 << 60
        while True:
            if merges.get((left, right), 1 << 60) < before:
                return False
            left_rank, _, end = made[left]
            right_rank, start, _ = made[right]
            if left_rank > right_rank:
                left, before = end, left_rank
            elif right_rank >= 0:
                right, before = start, right_rank + 1
            else:
                return True

    def _word(self, word: bytes) -> bytes:
        """The token count at the end of each character of a word, as packed 32-bit integers.

        Words that begin alike share the results of their common prefixes.
        """
        prefixes, n = self.prefixes, len(word)
        if word in prefixes:
            return prefixes[word][2]
        if n > LONG_WORD:
            return self._long_word(word)
        if len(prefixes) > REMEMBERED:
            self.prefixes = prefixes = {b"": (b"", 0, b"")}
        known = n - 1
        while word[:known] not in prefixes:
            known -= 1
        packed, tokens, apart, longest = prefixes[word[:known]][2], self.tokens, self.apart, self.longest
        for end in range(known + 1, n + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = word[start:end]
                if token in tokens:
                    last, count, _ = prefixes[word[:start]]
                    if not start or apart(last, token):
                        break
            if end == n or word[end] & 0xC0 != 0x80:
                packed += (count + 1).to_bytes(4, "little")
            prefixes[word[:end]] = token, count + 1, packed
        return packed

    def _long_word(self, word: bytes) -> bytes:
        """The same counts, with one token and one count for each position."""
        tokens, apart, longest, n = self.tokens, self.apart, self.longest, len(word)
        lasts, counts = [b""], np.zeros(n + 1, np.int32)
        for end in range(1, n + 1):
            # Just one token fits, and it is mostly short.
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = word[start:end]
                if token in tokens and (not start or apart(lasts[start], token)):
                    break
            lasts.append(token)
            counts[end] = counts[start] + 1
        follows = np.append(np.frombuffer(word, np.uint8)[1:] & 0xC0 == 0x80, False)
        return counts[1:][~follows].astype("<i4").tobytes()

    def _plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token counts at the end of each character of texts without special tokens."""
        for block in text_blocks(texts):
            pieces = split_texts(block)
            known = [self._word(p) for p in pieces.distinct]
            lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
            flat = np.frombuffer(b"".join(known), np.int32)
            taken, ends = lengths[pieces.index], np.cumsum(lengths)
            whole = flat[ends - 1][pieces.index] if len(known) else np.zeros(0, np.int32)
            before = np.cumsum(whole, dtype=np.int64) - whole
            counts = np.repeat(before, taken) + flat[ranges((ends - lengths)[pieces.index], taken)]
            self._mend(counts, before, pieces, "".join(block))
            sums = np.append(before, before[-1] + whole[-1] if len(before) else 0)[pieces.text_places()]
            for a, b, base in zip(pieces.text_starts[:-1].tolist(), pieces.text_starts[1:].tolist(), sums.tolist()):
                yield counts[a:b] - base

    def _mend(self, counts: np.ndarray, before: np.ndarray, pieces: Pieces, joined: str) -> None:
        """Two kinds of prefix are split otherwise than the text they begin.

        White space at the end is one piece, though a following word cuts it in
        two; and an apostrophe with half of a contraction is two pieces.
        """
        places = np.searchsorted(pieces.starts, pieces.gaps[:, 0])
        for (start, stop), place in zip(pieces.gaps.tolist(), places.tolist()):
            counts[stop - 1] = before[place] + np.frombuffer(self._word(joined[start:stop].encode()), np.int32)[-1]
        halves = [i for i, p in enumerate(pieces.distinct) if p in (b"'re", b"'ve", b"'ll")]
        for place in np.flatnonzero(np.isin(pieces.index, halves)).tolist() if halves else ():
            counts[pieces.starts[place] + 1] = before[place] + 2

    def prefix_counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the token count of its prefix of 1, 2, ... code points.

        A special token inside a text counts as one token.  A prefix that ends
        within it holds only the beginning of its signs, as ordinary text.
        """
        if not any(s in t for s in self.specials for t in texts):
            yield from self._plain(texts)
            return
        for text in texts:
            parts, base, at = [], 0, 0
            for found in self.special.finditer(text):
                begun = next(self._plain([text[at:found.end() - 1]]))
                body = found.start() - at
                parts.append(base + begun)
                base += (int(begun[body - 1]) if body else 0) + 1
                parts.append(np.array([base]))
                at = found.end()
            parts.append(base + next(self._plain([text[at:]])))
            yield np.concatenate(parts)


@lru_cache(maxsize=2)
def _counter(content: str) -> PrefixCounter:
    return PrefixCounter(content)


def prefix_token_counts(text: Column, tokenizer: str) -> Column:
    """The token count of every prefix: entry i holds that of the first i + 1 code points (null: no entries)."""

    @F.pandas_udf("array<int>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([c.astype(np.int32) for c in _counter(tokenizer).prefix_counts(texts.tolist())], dtype=object)

    return counted(F.coalesce(text, F.lit("")))


def token_budget(text: Column, tokenizer: str, budget: int) -> Column:
    """A struct read off the prefix counts: ``n_tokens`` of the whole text (null: 0), and
    ``fitting_chars``, the length in code points of its longest prefix of at most ``budget`` tokens."""

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def answered(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for counts in _counter(tokenizer).prefix_counts(texts.tolist()):
            total = int(counts[-1]) if len(counts) else 0
            fits = len(counts) if total <= budget else int((np.flatnonzero(counts <= budget)[-1:] + 1).sum())
            rows.append((total, fits))
        return pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"])

    return answered(F.coalesce(text, F.lit("")))
