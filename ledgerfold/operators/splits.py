"""Folds, holdouts, permutations and samples that do not depend on partitioning.

Every assignment is a function of a seed and the row key: the key is hashed
with ``seeded_hash`` and rows are ranked by that hash (within a class where
one is given) using ``hash_positions``, which numbers rows without ever
gathering a class into one task. Dealing positions round-robin into folds
keeps fold sizes within one row of each other inside every class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.hashing import seeded_hash, seeded_uniform
from ledgerfold.operators.ordering import hash_positions


def positions(
    df: DataFrame, key: str, seed: int, class_cols: Sequence[str] = (), out_col: str = "_pos"
) -> DataFrame:
    """0-based position of each row within its class in seeded-hash order
    (ties on the hash broken by the key)."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    return hash_positions(hashed, "_h", class_cols, [key], out_col).drop("_h")


def stratified_folds(
    df: DataFrame, key: str, class_cols: Sequence[str], k: int = 5, seed: int = 0, fold_col: str = "fold"
) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that every class is spread evenly over the folds."""
    ranked = positions(df, key, seed, class_cols)
    return ranked.withColumn(fold_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_pos")


def group_folds(df: DataFrame, group: str, k: int = 5, seed: int = 0, fold_col: str = "fold") -> DataFrame:
    """One fold per distinct group value, fold group counts within one of each
    other; returns ``(group, fold)``."""
    groups = df.select(group).where(F.col(group).isNotNull()).distinct()
    return stratified_folds(groups, group, [], k, seed, fold_col)


def holdout(
    df: DataFrame, key: str, fraction: float, seed: int = 0, split_col: str = "split",
    valid_label: str = "valid", train_label: str = "train",
) -> DataFrame:
    """Mark a row for validation when its seeded uniform draw is below
    ``fraction``. The choice of a row depends only on the seed and its key."""
    u = seeded_uniform(seed, key)
    return df.withColumn(split_col, F.when(u < F.lit(fraction), valid_label).otherwise(train_label))


def seeded_permutation(df: DataFrame, key: str, seed: int = 0, pos_col: str = "position") -> DataFrame:
    """Positions 1..n forming a permutation that depends only on the seed and keys."""
    ranked = positions(df, key, seed)
    return ranked.withColumn(pos_col, (F.col("_pos") + 1).cast("bigint")).drop("_pos")


def sample_per_class(
    df: DataFrame, key: str, label: str, counts: dict, seed: int = 0, rank_col: str = "_rank"
) -> DataFrame:
    """Exactly ``min(counts[c], class size)`` rows of each class ``c``, drawn
    without replacement in seeded-hash order. Keeps a 0-based ``rank_col``
    (draw order within the class) for nested samples."""
    ranked = positions(df.where(F.col(label).isin(list(counts))), key, seed, [label], rank_col)
    limit = F.lit(None).cast("bigint")
    for value, n in counts.items():
        limit = F.when(F.col(label) == F.lit(value), F.lit(n)).otherwise(limit)
    return ranked.where(F.col(rank_col) < limit)


def oversample(df: DataFrame, label: str, minority, copies: int, copy_col: str = "copy") -> DataFrame:
    """Every majority row once (copy 1) and every minority row ``copies``
    times (copy 1..copies). Rows are generated where they are, no shuffle."""
    n = F.when(F.col(label) == F.lit(minority), F.lit(copies)).otherwise(F.lit(1))
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), n)))


def balance_copies(n_majority: int, n_minority: int) -> int:
    """max(1, round(n_majority / n_minority)) with halves rounding up."""
    if n_minority == 0:
        return 1
    return max(1, (2 * n_majority + n_minority) // (2 * n_minority))
