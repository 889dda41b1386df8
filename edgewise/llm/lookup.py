"""A table of numbers that tasks look up by key, handed out in parts of bounded size."""

from __future__ import annotations

import numpy as np

from edgewise.llm.text import mix

# Rows of one part: about 60 MB with its index.
SHARD_ROWS = 1 << 22


class Lookup:
    """Finds values by 64-bit keys in a few steps each, for very many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        mixed = mix(keys.astype(np.uint64))
        order = np.argsort(mixed)
        # The first bits of a mixed key tell where it stands; the last entry stops every search.
        bits = max(1, int(len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(mixed[order], np.uint64((1 << 64) - 1))
        self._values = np.append(values[order], np.float32(np.nan)).astype(np.float32)
        self._start = np.searchsorted(self._keys[:-1] >> self._shift, np.arange(1 << bits)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; NaN for a key that is not in the table."""
        mixed = mix(keys)
        at = self._start[mixed >> self._shift]
        behind = np.flatnonzero(self._keys[at] < mixed)
        while len(behind):
            at[behind] += 1
            behind = behind[self._keys[at[behind]] < mixed[behind]]
        found = self._values[at]
        found[self._keys[at] != mixed] = np.nan
        return found
