"""Splits texts into the pieces that byte-level BPE encodes one by one.

The pieces are those of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found with array operations over the code points of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

# Texts are worked on in blocks of about this many code points, so that memory
# doesn't depend on how many rows a batch has.
BLOCK_CHARS = 2_000_000

OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(0x110000, np.uint8)
    # Decoded at once: a string for each code point would take over 80 MB in every worker.
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            table[run.start():run.end()] = kind
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def text_blocks(texts: Sequence[str], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, about ``limit`` code points at a time; one text is never cut."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


@dataclass
class Pieces:
    """The pieces of several texts."""

    distinct: list[bytes]  # every different piece once
    index: np.ndarray  # for each place, which of them stands there
    starts: np.ndarray  # for each place, its first code point in the joined texts; then their end
    text_starts: np.ndarray  # for each text, its first code point; then the end
    gaps: np.ndarray  # first and last code point + 1 of white space that a following word cuts in two

    def text_places(self) -> np.ndarray:
        """For each text, its first place; then the end."""
        return np.searchsorted(self.starts[:-1], self.text_starts)


def split_texts(texts: Sequence[str]) -> Pieces:
    joined = "".join(texts)
    chars = code_points(joined)
    n = len(chars)
    text_starts = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    if not n:
        return Pieces([], np.zeros(0, np.int64), np.zeros(1, np.int64), text_starts, np.zeros((0, 2), np.int64))
    kinds = char_classes()[chars]
    opens = np.zeros(n + 1, bool)  # the first code point of each text
    opens[text_starts] = True
    first = opens[:-1].copy()
    first[1:] |= kinds[1:] != kinds[:-1]

    # White space before a word: its last character goes with the word if it is
    # a blank, and else stands alone.
    after = np.flatnonzero(first[1:] & ~opens[1:-1] & (kinds[:-1] == SPACE)) + 1
    run_starts = np.flatnonzero(first)
    gaps = np.stack((run_starts[np.searchsorted(run_starts, after) - 1], after), axis=1)
    gaps = gaps[gaps[:, 1] - gaps[:, 0] > 1]
    first[after - 1] = True
    first[after[chars[after - 1] == ord(" ")]] = False

    # Contractions: an apostrophe that starts a piece, and the letters after it.
    quotes = np.flatnonzero((chars[:-1] == ord("'")) & first[:-1] & (kinds[1:] == LETTER) & ~opens[1:-1])
    for at in quotes.tolist():
        ending = "".join(map(chr, chars[at + 1:at + 3].tolist()))
        if ending[0] in "stmd":
            stop = at + 2
        elif ending in ("re", "ve", "ll") and not opens[at + 2]:
            stop = at + 3
        else:
            continue
        first[at + 1:stop] = False
        if stop < n:
            first[stop] = True

    distinct, index = _distinct(joined, chars, starts := np.flatnonzero(first))
    return Pieces(distinct, index, np.append(starts, n), text_starts, gaps)


def _distinct(joined: str, chars: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The different strings that begin at ``starts`` and end at the next one, and which of them each is."""
    n, data = len(chars), joined.encode("utf-8", "surrogatepass")
    if len(data) == n:
        offsets = np.append(starts, n)
    else:
        widths = 1 + (chars >= 0x80).astype(np.uint8) + (chars >= 0x800) + (chars >= 0x10000)
        offsets = np.append((np.cumsum(widths, dtype=np.int64) - widths)[starts], len(data))
    found = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    return found.dictionary.to_pylist(), found.indices.to_numpy()


@dataclass
class Words:
    """The words of several texts, as white space parts them."""

    distinct: list[str]  # every different word once
    index: np.ndarray  # for each place, which of them stands there
    text: np.ndarray  # for each place, the number of its text
    sentence: np.ndarray  # for each place, a number that changes from sentence to sentence


def split_words(texts: Sequence[str]) -> Words:
    """Words in reading order; a sentence ends after a word with . ! or ? in it, or with its line or text."""
    joined = "\n".join(texts)
    chars = code_points(joined)
    if not len(chars):
        return Words([], *(np.zeros(0, np.int64) for _ in range(3)))
    space = char_classes()[chars] == SPACE
    starts = np.flatnonzero(np.append(True, space[1:] != space[:-1]))
    distinct, index = _distinct(joined, chars, starts)
    word = ~space[starts]
    ends = np.cumsum(np.isin(chars, [ord(c) for c in ".!?\n"]))
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    at = starts[word]
    return Words([w.decode("utf-8", "surrogatepass") for w in distinct], index[word],
                 np.searchsorted(text_starts, at, "right") - 1, ends[at])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
