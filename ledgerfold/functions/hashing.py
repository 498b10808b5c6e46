"""Portable seeded hashing.

``seeded_hash(seed, id)`` is the first 15 hex digits of
md5("<seed>:<id>") read as a non-negative 60-bit integer. It depends only on
the seed and the key, never on partitioning or row order, and other SQL
engines can reproduce it (md5 plus a hex-to-integer conversion).
"""

from __future__ import annotations

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPACE = float(1 << HASH_BITS)


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) derived from the seeded hash."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(HASH_SPACE)


def seeded_normal(seed: int, *keys: Column | str) -> Column:
    """A draw from the standard normal distribution that depends on the seed and the keys alone (Box-Muller)."""
    def uniform(which: int) -> Column:  # inside (0, 1), from the upper 53 bits of a hash
        return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(which), *keys), 11) + 0.5) / float(1 << 53)

    return F.sqrt(-2 * F.log(uniform(0))) * F.cos(2 * pi * uniform(1))
