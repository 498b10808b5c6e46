"""Repairs of raw values: rules over several columns, single-cell corrections and range trimming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_rules(df: DataFrame, rules: Sequence[tuple[str, Mapping[str, str]]]) -> DataFrame:
    """Apply ``(condition, {column: new value})`` rules in order, all in SQL text.

    Each rule sees what the rules before it left, and sets its columns where the condition
    is true; a condition that is unknown because of a null changes nothing.
    """
    for condition, changes in rules:
        where, types = F.expr(condition), dict(df.dtypes)
        df = df.withColumns({c: F.when(where, F.expr(value).cast(types[c])).otherwise(F.col(c)) for c, value in changes.items()})
    return df


def patch_cells(df: DataFrame, patches: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite single cells. ``patches`` has ``key``, ``column_name`` and ``value`` (text, null to empty the cell).

    Of several patches of one cell the largest value counts; patches of other columns or keys are ignored.
    """
    types = dict(df.dtypes)
    cells = [F.max(F.when(F.col("column_name") == c, F.struct(F.lit(1), F.col("value").alias("value")))).alias(f"_{c}") for c in columns]
    by_key = patches.where(F.col("column_name").isin(*columns)).groupBy(F.col(key).alias("_key")).agg(*cells)
    joined = df.join(by_key, F.col(key) == F.col("_key"), "left")
    patched = {c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value").cast(types[c])).otherwise(F.col(c)).alias(c) for c in columns}
    return joined.select(*[patched.get(c, F.col(c)) for c in df.columns])


def trim_outliers(df: DataFrame, value: str, least: float, most: float) -> DataFrame:
    """Leave out rows whose ``value`` (SQL text) lies outside the limits; rows without a value stay."""
    return df.where(f"coalesce({value} between {least} and {most}, true)")
