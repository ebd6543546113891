"""Deterministic pseudorandom values that depend only on a row's key and a seed.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def _seeded_hash(key_col: str, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(salt), F.lit(seed), F.col(key_col))


def uniform(key_col: str, seed: int, salt: str) -> Column:
    """Return a uniform sample from [0, 1). Different salts give independent samples."""
    return F.shiftrightunsigned(
        _seeded_hash(key_col, seed, salt), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def choice(key_col: str, seed: int, salt: str, num_choices: int) -> Column:
    """Return a pseudorandom integer from 1 to ``num_choices``, inclusive."""
    return F.pmod(_seeded_hash(key_col, seed, salt), F.lit(num_choices)) + 1
