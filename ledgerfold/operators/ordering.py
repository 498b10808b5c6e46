"""Global positions and running sums without a single-partition window.

A window with no PARTITION BY sends every row to one task. These helpers
reduce the problem to many independent slices instead:

* ``hash_positions`` ranks rows within a class by a seeded hash. The top bits
  of the hash cut each class into equal buckets; bucket sizes (a table of
  classes x buckets rows) give each bucket its start offset, and a window
  per (class, bucket) numbers the rows inside it.
* ``ordered_running`` numbers rows (and accumulates sums) in an arbitrary
  total order. A global sort range-partitions the rows; the partition index is
  materialised once, per-partition totals give offsets, and a window per
  partition finishes the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.hashing import HASH_BITS
from ledgerfold.session import cut_lineage


def hash_positions(
    df: DataFrame,
    hash_col: str,
    class_cols: Sequence[str] = (),
    tiebreak_cols: Sequence[str] = (),
    out_col: str = "_pos",
    bucket_bits: int = 20,
) -> DataFrame:
    """Add ``out_col``: 0-based position of the row within its class, ordered
    by (hash, tiebreak columns).

    With 2^20 buckets a class of 10^11 rows is numbered in windows of about
    10^5 rows each, while the bucket-offset table stays at most about a
    million rows per class."""
    class_cols = list(class_cols)
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits)
    with_bucket = df.withColumn("_hbucket", bucket)
    sizes = with_bucket.groupBy(*class_cols, "_hbucket").agg(F.count(F.lit(1)).alias("_hsize"))
    offset_window = Window.partitionBy(*class_cols).orderBy("_hbucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *class_cols, "_hbucket", F.coalesce(F.sum("_hsize").over(offset_window), F.lit(0)).alias("_hoffset")
    )
    inner = Window.partitionBy(*class_cols, "_hbucket").orderBy(hash_col, *tiebreak_cols)
    numbered = with_bucket.withColumn("_hinner", F.row_number().over(inner) - 1)
    return (
        numbered.join(offsets, [*class_cols, "_hbucket"], "inner")
        .withColumn(out_col, (F.col("_hoffset") + F.col("_hinner")).cast("bigint"))
        .drop("_hbucket", "_hoffset", "_hinner")
    )


def ordered_running(
    df: DataFrame,
    order_cols: Sequence[Column],
    sums: dict[str, Column] | None = None,
    pos_col: str = "_pos",
) -> DataFrame:
    """Add a 0-based global position in the given total order, and for each
    ``name -> expr`` in ``sums`` a column ``name`` with the inclusive running
    sum of ``expr`` in that order.

    The order must be total (break ties with a unique key) for the result to
    be deterministic.
    """
    sums = sums or {}
    base = df
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", expr)
    sorted_df = cut_lineage(base.orderBy(*order_cols).withColumn("_part", F.spark_partition_id()))
    totals = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums],
    )
    inner = Window.partitionBy("_part").orderBy(*order_cols)
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = sorted_df.withColumn("_inner", F.row_number().over(inner) - 1)
    for n in sums:
        out = out.withColumn(f"_r_{n}", F.sum(f"_v_{n}").over(running))
    out = out.join(offsets, "_part", "inner").withColumn(pos_col, (F.col("_off_n") + F.col("_inner")).cast("bigint"))
    for n in sums:
        out = out.withColumn(n, F.col(f"_off_{n}") + F.col(f"_r_{n}"))
    drop = ["_part", "_inner", "_off_n"] + [f"_v_{n}" for n in sums] + [f"_r_{n}" for n in sums] + [f"_off_{n}" for n in sums]
    return out.drop(*drop)


def grouped_running_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column, out_col: str,
) -> DataFrame:
    """Inclusive running sum of ``value`` within each group, in the given
    order (which must be total within a group).

    A global sort by (group, order) spreads even a very large group over
    many partitions; the group's starting offset is the smallest
    "running total before the row" among its rows, a plain aggregation.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    run = ordered_running(
        df.withColumn("_rv", F.coalesce(value.cast("double"), F.lit(0.0))),
        [F.col(c) for c in group_cols + order_cols],
        {"_rs": F.col("_rv")},
        pos_col="_rpos",
    )
    base = run.groupBy(*group_cols).agg(F.min(F.col("_rs") - F.col("_rv")).alias("_rbase"))
    return run.join(base, group_cols).withColumn(out_col, F.col("_rs") - F.col("_rbase")).drop(
        "_rv", "_rs", "_rbase", "_rpos"
    )
