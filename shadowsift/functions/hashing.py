"""Deterministic pseudo-random values derived from the row key.

`rand()` depends on partitioning and row order, so a retried task can produce different values. Hashing
the key gives each row the same value on every run, and gives duplicate rows the same value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def salted_hash(salt: str, *columns: Column | str) -> Column:
    """Return a 64-bit hash of `columns`. Different salts give independent hashes."""
    # Spark codegen inlines numeric literals but not strings, so a string salt lets
    # all seeds and trials reuse one compiled class.
    return F.xxhash64(F.lit(salt), *columns)


def uniform_draw(salt: str, key: Column) -> Column:
    """Map `key` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        salted_hash(salt, key), 64 - _DOUBLE_PRECISION_BITS
    ) / float(2**_DOUBLE_PRECISION_BITS)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to a uint64 array. Used for hashing in NumPy code inside tasks."""
    mixed = values ^ (values >> 32)
    for _ in range(2):
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> 32
    return mixed
