"""Token ids of whole texts from a byte-level BPE tokenizer file.

Such a tokenizer first cuts a text into short stretches (a word with the space
before it, a number, punctuation, white space) and encodes each on its own. A
corpus repeats most of its stretches, so each distinct one is encoded once per
worker by the tokenizers library and its ids are copied to every place where
it occurs. Strings that name special tokens are ordinary text here.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from edgewise.llm.text import Hashes, utf8

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
# The characters with the Unicode property White_Space.
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_KNOWN_LIMIT = 1_500_000
_LEARN_AT_ONCE = 10_000


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    major = [unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)]
    table = np.array([LETTER if m == "L" else NUMBER if m == "N" else OTHER for m in major], np.uint8)
    table[_WHITE_SPACE] = SPACE
    return table


def stretch_starts(chars: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Where the tokenizer's stretches begin; none crosses the start of a row.

    A stretch is an English contraction ending, or letters, digits or other
    signs with at most one space before them, or white space up to the last
    character before the next word.
    """
    n = len(chars)
    kind = _classes()[chars]
    first = np.zeros(n + 1, bool)
    first[row_starts] = True
    first[n] = True
    begins = first[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # The last white space before other text stands alone; a plain space joins that text.
    last = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n]
    begins[:-1] |= last
    joins = last & (chars[:-1] == 32)
    begins[1:] &= ~joins
    for at in np.flatnonzero((chars == 39) & begins):
        ending = "".join(map(chr, chars[at + 1 : at + 3]))
        size = 1 if ending[:1] in ("s", "t", "m", "d") and ending else 2 if ending in ("re", "ve", "ll") else 0
        if size and not first[at + 1 : at + 1 + size].any():
            begins[at + 1 : at + 1 + size] = False
            if at + 1 + size < n:
                begins[at + 1 + size] = True
                after = at + 1 + size
                # A space there may already belong to the stretch that follows it.
                if after + 1 < n and joins[after]:
                    begins[after + 1] = False
    return np.flatnonzero(begins)


class TextEncoder:
    """Encodes columns of texts; keeps the ids of the distinct stretches it has met."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._ids: np.ndarray = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, stretches: list[str]) -> None:
        if len(self._keys) > _KNOWN_LIMIT:
            self._forget()
        # The library's result for a stretch takes far more memory than its ids, so take few at a time.
        counts, ids = [], [self._ids]
        for i in range(0, len(stretches), _LEARN_AT_ONCE):
            few = self._tokenizer.encode_batch_fast(stretches[i : i + _LEARN_AT_ONCE], add_special_tokens=False)
            found = [e.ids for e in few]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(counts[-1].sum())))
        count = np.concatenate(counts)
        first = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate(ids)
        at = np.searchsorted(self._keys, keys)
        self._first, self._count = np.insert(self._first, at, first), np.insert(self._count, at, count)
        self._keys = np.insert(self._keys, at, keys)

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._keys, keys), max(0, len(self._keys) - 1))
        return np.flatnonzero(self._keys[at] != keys) if len(self._keys) else np.arange(len(keys))

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column as one array, and where each row's ids begin (one more entry at the end)."""
        data, offsets = utf8(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text = data.tobytes().decode("utf-8")
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        rows = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        start = stretch_starts(chars, rows)
        end = np.append(start[1:], len(chars))
        keys, sample, which = np.unique(Hashes(chars).of(start, end), return_index=True, return_inverse=True)
        if len(new := self._missing(keys)):
            self._learn(keys[new], [text[start[i] : end[i]] for i in sample[new]])
            if len(new := self._missing(keys)):  # the older ones were just forgotten
                self._learn(keys[new], [text[start[i] : end[i]] for i in sample[new]])
        at = np.searchsorted(self._keys, keys)[which]
        count = self._count[at]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(self._first[at] - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.searchsorted(start, rows)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file, so later tasks reuse what earlier ones learned."""
    return TextEncoder(path)
