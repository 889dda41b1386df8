"""Deterministic folds of rows by a checksum of their id, for learning and held-out rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``; NULL for a NULL id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))
