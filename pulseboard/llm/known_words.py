"""Encode each distinct word of many texts once, with a tokenizer of the tokenizers library.

Byte-level tokenizers first cut a text into pre-tokens and never join bytes
across their bounds.  Some of these bounds can be seen from two neighbouring
characters, whatever the rest of the text is.  Texts are cut there into words;
a word's hash says whether it has been encoded before.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from pulseboard.llm.textbytes import BLOCK, SpanHashes

LETTER, OTHER, BLANK = (np.zeros(256, bool) for _ in range(3))
LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
OTHER[:128] = ~LETTER[:128]
BLANK[[*range(9, 14), *range(28, 33)]] = True
#: The last bytes of white space beyond ASCII, as numbers of three bytes; the first byte of the two-byte ones is left out.
WIDE_BLANKS = np.array([0xC285, 0xC2A0, *(int.from_bytes(chr(c).encode()) for c in (
    0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))])


def word_starts(data: np.ndarray, offsets: np.ndarray, spaces_only: bool = False) -> np.ndarray:
    """Where the words of joined texts begin: each text's begin, and places where a pre-token surely ends.

    These are spaces behind anything but white space and, unless
    ``spaces_only``, other ASCII characters behind an ASCII letter.
    """
    start = np.zeros(len(data), bool)
    space = np.flatnonzero(data[1:] == 32) + 1
    before = data[space - 1]
    wide = before > 127
    behind = space[wide].astype(np.int64)
    last = [data[np.maximum(behind - i, 0)].astype(np.int64) for i in (1, 2, 3)]
    two = last[1] << 8 | last[0]
    start[space[~BLANK[before] & ~wide]] = True
    start[behind[~np.isin(two, WIDE_BLANKS) & ~np.isin(last[2] << 16 | two, WIDE_BLANKS)]] = True
    if not spaces_only:
        start[1:] |= LETTER[data[:-1]] & OTHER[data[1:]]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of each word, from its begin to the next one's."""
    ends, hashes, first = np.append(starts[1:], len(data)), [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + 4 * BLOCK)))
        at, to = int(starts[first]), int(ends[last - 1])
        hashes.append(SpanHashes(data[at:to])(starts[first:last] - at, ends[first:last] - at))
        first = last
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


class WordNumbers:
    """Numbers distinct words in the order in which they are first seen."""

    def __init__(self):
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, and the places of the words that are new, by number."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        numbers = np.zeros(len(distinct), np.int64)
        numbers[~new] = self.numbers[at[~new]]
        numbers[new] = len(self) + np.arange(new.sum())
        self.numbers = np.insert(self.numbers, at[new], numbers[new])
        self.hashes = np.insert(self.hashes, at[new], distinct[new])
        return numbers[inverse], first[new]


class Lists:
    """Lists of numbers that stand one behind the other."""

    def __init__(self, kind: type):
        self.flat, self.starts, self.sizes = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(sizes) - sizes))
        self.flat, self.sizes = np.concatenate((self.flat, flat)), np.concatenate((self.sizes, sizes))

    def joined(self, which: np.ndarray) -> np.ndarray:
        """The lists with these numbers, one behind the other."""
        sizes = self.sizes[which]
        behind = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[which] - behind + sizes, sizes) + np.arange(behind[-1] if len(behind) else 0)]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file; the strings of special tokens count as ordinary text."""
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


#: Texts that the byte-level pattern leaves in one piece.
_ONE_PIECE = regex.compile(r" ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)")
#: Byte-level vocabularies write a byte as the character of that number if it is visible, others as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_LETTERS = {b: chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256)}
LETTER_BYTES = {letter: b for b, letter in BYTE_LETTERS.items()}


def encode_words(encoder: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one behind the other, and how many each word has."""
    ids, sizes, model = [], np.zeros(len(words), np.int64), encoder.model
    pieces, texts = [], []
    for i, word in enumerate(words):
        (pieces if _ONE_PIECE.fullmatch(word) else texts).append(i)
    found: list[list[int]] = [[]] * len(words)
    for i in pieces:  # needs no further cut, so the model alone encodes it
        found[i] = [t.id for t in model.tokenize(words[i].encode().decode("latin-1").translate(BYTE_LETTERS))]
    for i, encoded in zip(texts, encoder.encode_batch_fast([words[i] for i in texts], add_special_tokens=False)):
        found[i] = encoded.ids
    for i, word in enumerate(found):
        ids += word
        sizes[i] = len(word)
    return np.array(ids, np.int32), sizes


class EncodedWords:
    """The ids of all words seen so far; starts anew when they take up too much memory."""

    MOST = 4_000_000

    def __init__(self, path: str):
        self.encoder, self.numbers, self.ids = tokenizer(path), WordNumbers(), Lists(np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of joined texts, given by their bytes and the bounds of each, and the bounds of each text's ids."""
        if len(self.ids.flat) > self.MOST:
            self.numbers, self.ids = WordNumbers(), Lists(np.int32)
        starts = word_starts(data, offsets)
        which, new = self.numbers.of(span_hashes(data, starts))
        self.ids.add(*encode_words(self.encoder, words_at(data, starts, new)))
        behind = np.concatenate(([0], np.cumsum(self.ids.sizes[which])))
        return self.ids.joined(which), behind[np.searchsorted(starts, offsets)]


def words_at(data: np.ndarray, starts: np.ndarray, which: np.ndarray) -> list[str]:
    ends = np.append(starts[1:], len(data))
    return [data[a:b].tobytes().decode() for a, b in zip(starts[which].tolist(), ends[which].tolist())]
