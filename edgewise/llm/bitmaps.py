"""A bitmap of fixed size that tells which keys surely are not in a table.

The bitmap keeps rows out of a shuffle that would find no partner. It never
keeps out one that would; with very many keys it only lets more through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def bitmap_of(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of well-mixed 64-bit keys; the first 27 bits of a key name its bit."""
    word, bit = f"shiftrightunsigned({column}, {64 - BITS + 6})", f"shiftrightunsigned({column}, {64 - BITS}) & 63"
    # At most 2**21 rows, whatever the number of keys.
    rows = keys.groupBy(F.expr(word).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, cast({bit} as int)))").alias("bits"))
    rows = rows.toArrow()
    bitmap = np.zeros(1 << (BITS - 6), np.uint64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the table: False is certain, True is not."""
    bit = (keys >> np.uint64(64 - BITS)) & np.uint64(63)
    return (bitmap[keys >> np.uint64(64 - BITS + 6)] >> bit & np.uint64(1)) > 0
