"""Joins that keep a very frequent key from filling one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, by_key: DataFrame, key: str, spread: str, ways: int = 16) -> DataFrame:
    """Attach the one row that ``by_key`` has for each ``key`` to all ``rows`` with that key.

    Rows of one key go to up to ``ways`` tasks, chosen by a hash of the column
    ``spread``; ``by_key`` is repeated as often, so it should be narrow. Rows whose key has no match, or is
    null, are left out.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(spread), F.lit(ways)).cast("int"))
    copies = by_key.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return dealt.join(copies, [key, "_way"]).drop("_way")
