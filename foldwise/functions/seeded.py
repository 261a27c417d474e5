"""Deterministic pseudo-random values derived from a seed and a row's key columns.

Unlike ``rand()``, these values do not depend on partitioning or row order, so they are reproducible
across task retries, reruns and clusters. ``salt`` keeps the values used by different steps
independent of each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5, shiftrightunsigned, xxhash64


def shuffle_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return the MD5 hex of '<seed>:<salt>:<key_cols>', a sort key any SQL engine can reproduce."""
    return md5(concat_ws(":", lit(f"{seed}:{salt}"), *key_cols))


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 random bits. Cheaper than ``shuffle_key`` when only Spark must reproduce them."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def uniform(
    low: Column | float,
    high: Column | float,
    seed: int,
    salt: str,
    *key_cols: Column | str,
) -> Column:
    """Sample from the uniform distribution on [low, high)."""
    fraction = shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)
    return low + (high - low) * fraction


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to unsigned 64-bit values, for use on executors."""
    values = values + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
