"""Seeded random values that depend on a row's key alone.

A value is a hash of seed, field and key. So the same key always gets the same values, in any order or
partitioning of the rows and whatever other rows there are, and no generator state has to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_HALF = (1 << 32) - 1
ROUNDS = 6


def random_long(key: Column, seed: int, field: str) -> Column:
    """A random number of 64 bits, negative ones included."""
    return F.xxhash64(F.lit(seed).cast("long"), F.lit(field), key.cast("long"))


def random_below(key: Column, seed: int, field: str, limit: int) -> Column:
    """A random whole number from 0 to below ``limit``, each equally likely."""
    return F.pmod(random_long(key, seed, field), F.lit(limit).cast("long"))


def random_choice(key: Column, seed: int, field: str, choices: list[str]) -> Column:
    """One of the ``choices``, each equally likely."""
    return F.element_at(F.array(*map(F.lit, choices)), (random_below(key, seed, field, len(choices)) + 1).cast("int"))


def shuffled_key(key: Column, seed: int, field: str) -> Column:
    """A number of 64 bits that looks random and differs for different keys.

    A Feistel network: in every round one half is changed by a hash of the other, which can be undone. So no two
    keys can meet, and no comparison between rows is needed.
    """
    key = key.cast("long")
    left, right = F.shiftrightunsigned(key, 32), key.bitwiseAND(F.lit(LOW_HALF))
    for number in range(ROUNDS):
        changed = left.bitwiseXOR(random_long(right, seed, f"{field}/{number}").bitwiseAND(F.lit(LOW_HALF)))
        left, right = right, changed
    return F.shiftleft(left, 32).bitwiseOR(right)
