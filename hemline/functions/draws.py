"""Deterministic pseudo-random values derived by hashing a seed and a row key.

Unlike ``rand()``, the results are stable across partitioning, row order and task retries. Use a different
``salt`` for each independent draw on the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_sort_key(key: Column | str, salt: str, seed: int) -> Column:
    """Return a 64-bit hash that sorts the keys in pseudo-random order."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), key)


def draw(num_choices: Column | int, key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed integer from 0 to ``num_choices - 1``."""
    return F.pmod(random_sort_key(key, salt, seed), F.lit(num_choices))


def uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    num_buckets = 1 << 52
    return (draw(num_buckets, key, salt, seed) + 0.5) / num_buckets


def in_validation_split(key: Column | str, seed: int) -> Column:
    return draw(5, key, "validation", seed) == 0
