"""Exact quantiles of one column over a whole table, without one big task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which does not scale for a table-wide quantile. Here values
are first counted per distinct value (map-side combined), the distinct values
are range-sorted with running counts by ``ordered_running``, and only the
rows holding the two order statistics around each requested rank are
brought back (at most two small rows per probability).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.ordering import ordered_running


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Linearly interpolated quantiles (the usual "type 7" definition)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    run = ordered_running(counts, [F.col("_v")], {"_cum": F.col("_n")})
    n = run.agg(F.max("_cum")).first()[0]
    if not n:
        return {p: None for p in probs}
    wanted = set()
    for p in probs:
        h = (n - 1) * p
        wanted.update({math.floor(h), min(math.floor(h) + 1, n - 1)})
    # A distinct value covers 0-based ranks [_cum - _n, _cum - 1].
    conds = [(F.col("_cum") - F.col("_n") <= r) & (F.col("_cum") - 1 >= r) for r in sorted(wanted)]
    any_cond = conds[0]
    for c in conds[1:]:
        any_cond = any_cond | c
    rows = run.where(any_cond).select("_v", "_n", "_cum").collect()

    def at(rank: int) -> float:
        for r in rows:
            if r["_cum"] - r["_n"] <= rank <= r["_cum"] - 1:
                return r["_v"]
        raise ValueError(rank)

    out = {}
    for p in probs:
        h = (n - 1) * p
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        out[p] = at(lo) + (h - lo) * (at(hi) - at(lo))
    return out


def grouped_quantiles(df: DataFrame, group_cols: Sequence[str], col: str, probs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated quantiles per group, as rows
    (groups..., p, value); groups with no non-null value get no rows.

    Values are counted per (group, distinct value), sorted once by
    ``ordered_running`` (a range-partitioned sort) to get running counts,
    and each group's two order statistics per probability are found with an
    equi-join on the group key against a small table of wanted ranks.
    """
    group_cols = list(group_cols)
    counts = df.where(F.col(col).isNotNull()).groupBy(*group_cols, F.col(col).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col("_v")]
    run = ordered_running(counts, order, {"_cum": F.col("_n")})
    run = run.withColumn("_first", F.col("_cum") - F.col("_n"))
    sizes = run.groupBy(*group_cols).agg(F.min("_first").alias("_base"), F.sum("_n").alias("_size"))
    ps = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    wanted = sizes.select(*group_cols, "_base", "_size", ps).select(
        *group_cols, "_base", "p", ((F.col("_size") - 1) * F.col("p")).alias("_h"), (F.col("_size") - 1).alias("_last")
    ).select(
        *group_cols, "_base", "p", "_h", F.floor("_h").cast("bigint").alias("_lo"),
        F.least(F.floor("_h").cast("bigint") + 1, F.col("_last")).alias("_hi"),
    )
    local = run.select(*group_cols, "_v", (F.col("_first")).alias("_start"), (F.col("_cum") - 1).alias("_end"))
    keys = [F.col(f"w.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group_cols]
    cond = keys[0] if keys else F.lit(True)
    for k in keys[1:]:
        cond = cond & k
    lo_rank = F.col("w._base") + F.col("w._lo")
    hi_rank = F.col("w._base") + F.col("w._hi")
    covers_lo = (F.col("r._start") <= lo_rank) & (F.col("r._end") >= lo_rank)
    covers_hi = (F.col("r._start") <= hi_rank) & (F.col("r._end") >= hi_rank)
    hits = wanted.alias("w").join(local.alias("r"), cond & (covers_lo | covers_hi), "inner").select(
        *[F.col(f"w.{g}").alias(g) for g in group_cols], F.col("w.p").alias("p"), F.col("w._h").alias("_h"),
        F.col("w._lo").alias("_lo"),
        F.when(covers_lo, F.col("r._v")).alias("_vlo"), F.when(covers_hi, F.col("r._v")).alias("_vhi"),
    )
    agg = hits.groupBy(*group_cols, "p").agg(
        F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.first("_h").alias("_h"), F.first("_lo").alias("_lo")
    )
    return agg.select(
        *group_cols, "p", (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("value")
    )
