"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Day offsets in the credit tables use this value for "no date".
NO_DATE_SENTINEL = 365243


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def div_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den, 0 when the divisor is 0, null when the numerator is null."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return F.when(n.isNull(), F.lit(None).cast("double")).when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))


def null_if_sentinel(c: Column | str, sentinel=NO_DATE_SENTINEL) -> Column:
    """Null out a sentinel value ("no date" in the credit tables)."""
    return F.nullif(col_(c), F.lit(sentinel))


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing: turn it into SQL null so comparisons skip it."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored from the exact time difference.

    Works on timestamps without zone, so no session time zone is involved.
    """
    diff = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def month_start_ts(d: Column | str) -> Column:
    """A date as a timestamp without zone at midnight."""
    return F.to_timestamp_ntz(F.date_format(col_(d), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def yyyymmdd_to_date(c: Column | str) -> Column:
    """An integer yyyyMMdd value as a date."""
    return F.to_date(col_(c).cast("string"), "yyyyMMdd")


def epoch_seconds_to_ntz(c: Column | str) -> Column:
    """Epoch seconds as a timestamp without zone, read in UTC."""
    return F.timestamp_add("SECOND", col_(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def circular_distance(a: Column | str, b: Column | str, period: int = 24) -> Column:
    """Distance on a clock face: hours 23 and 1 are 2 apart."""
    d = F.abs(col_(a) - col_(b))
    return F.least(d, F.lit(period) - d)


def excess_kurtosis(cols: Sequence[Column | str]) -> Column:
    """Bias-corrected sample excess kurtosis across columns of one row.

    The values must be non-null. Constant rows give 0, as the usual
    data-frame libraries report.
    """
    xs = [col_(c).cast("double") for c in cols]
    n = float(len(xs))
    mean = sum(xs[1:], xs[0]) / F.lit(n)
    dev = [x - mean for x in xs]
    s2 = sum([d * d for d in dev[1:]], dev[0] * dev[0])
    s4 = sum([d * d * d * d for d in dev[1:]], dev[0] * dev[0] * dev[0] * dev[0])
    adj = 3.0 * (n - 1) ** 2 / ((n - 2) * (n - 3))
    kurt = F.lit(n * (n + 1) * (n - 1)) * s4 / (F.lit((n - 2) * (n - 3)) * s2 * s2) - F.lit(adj)
    return F.when(s2 == 0, F.lit(0.0)).otherwise(kurt)


def mean_of_present(cols: Sequence[Column | str]) -> Column:
    """Mean of the non-null values among the columns; null when all are null."""
    xs = [col_(c).cast("double") for c in cols]
    total = sum([F.coalesce(x, F.lit(0.0)) for x in xs[1:]], F.coalesce(xs[0], F.lit(0.0)))
    count = sum([F.when(x.isNotNull(), 1).otherwise(0) for x in xs[1:]], F.when(xs[0].isNotNull(), 1).otherwise(0))
    return F.when(count > 0, total / count)


def product_all(cols: Sequence[Column | str]) -> Column:
    """Product of the columns; null if any is null."""
    xs = [col_(c).cast("double") for c in cols]
    out = xs[0]
    for x in xs[1:]:
        out = out * x
    return out
