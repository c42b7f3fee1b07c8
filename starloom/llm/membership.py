"""A bitmap of fixed size that tells tasks which keys can be skipped.

It answers "maybe" or "no" for 64-bit keys, like a Bloom filter with one hash. Its size does not
grow with the keys, so it can be broadcast whatever their number; a fuller bitmap only lets more
keys pass to the exact join that must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 24


def key_bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """The bitmap of the ``key`` values (bigint), 2 MB as 64-bit words."""
    slot = F.shiftrightunsigned(key, 64 - SLOT_BITS)
    bit = F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")
    words = (keys.select(slot.alias("slot")).where("slot IS NOT NULL")
             .groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")))
    bitmap = np.zeros(1 << (SLOT_BITS - 6), np.int64)
    found = words.toArrow()
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys.view(np.uint64) >> np.uint64(64 - SLOT_BITS)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
