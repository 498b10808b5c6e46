"""Payment cards and their transactions: per-card features and reports.

Transactions are the largest table and one merchant holds about a tenth of
them. Jobs therefore (a) remove exact repeats with a ``distinct`` over all
columns, which hashes on every column and so spreads the heavy merchant;
(b) aggregate per card or per merchant with algebraic aggregates that
combine map-side before the shuffle; and (c) count distinct values of small
domains with ``size(collect_set)`` instead of Spark's distinct rewrite,
which would copy the input once per distinct column.

The ``*_SQL`` constants state the same results in plain SQL; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions.scalars import MICROS_PER_DAY, elapsed_days, month_start_ts, safe_div
from ledgerfold.operators.aggregate import mode_lowest
from ledgerfold.operators.joins import spread_join
from ledgerfold.operators.metrics import regression_report
from ledgerfold.operators.splits import holdout, seeded_permutation, stratified_folds
from ledgerfold.sources.tables import Tables

# Installment codes that mean "unknown" rather than a number of instalments.
JUNK_INSTALLMENTS = [-1, 999]
OUTLIER_CUTOFF = -30.0


def unique_rows(tx: DataFrame) -> DataFrame:
    """Transactions with exact repeats counted once."""
    return tx.distinct()


def lag_suffix(lag: int) -> str:
    """Column-name suffix of a month offset: m13..m1, 0, p1, p2."""
    if lag < 0:
        return f"m{-lag}"
    return "0" if lag == 0 else f"p{lag}"


# ---------------------------------------------------------------- card features

def card_rollup(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """One feature row per card from history (month_lag <= 0) and new
    (month_lag >= 1) transactions."""
    t = unique_rows(tx)
    hist = F.col("month_lag") <= 0
    new = F.col("month_lag") >= 1
    amt = F.col("purchase_amount")
    inst = F.col("installments")
    per_card = t.groupBy("card_id").agg(
        F.count_if(hist).alias("h_count"),
        F.sum(F.when(hist, amt)).alias("h_amount_sum"),
        F.avg(F.when(hist, amt)).alias("h_amount_mean"),
        F.max(F.when(hist, amt)).alias("h_amount_max"),
        F.stddev_samp(F.when(hist, amt)).alias("h_amount_std"),
        F.avg(F.when(hist, F.when(F.col("authorized_flag") == "Y", 1.0).otherwise(0.0))).alias("h_authorized_share"),
        F.size(F.collect_set(F.when(hist, F.col("merchant_category_id")))).cast("bigint").alias("h_categories"),
        F.avg(F.when(hist & ~inst.isin(JUNK_INSTALLMENTS), inst)).alias("h_installments_mean"),
        F.min(F.when(hist, F.col("purchase_date"))).alias("h_first"),
        F.max(F.when(hist, F.col("purchase_date"))).alias("h_last"),
        F.count_if(new).alias("n_count"),
        F.sum(F.when(new, amt)).alias("n_amount_sum"),
    )
    # Distinct merchants per card in two steps: (card, merchant) pairs are
    # hashed on both keys, so a card with very many merchants is spread over
    # tasks, and the per-card step only counts.
    pairs = t.where(F.col("merchant_id").isNotNull()).groupBy("card_id", "merchant_id").agg(
        F.max(hist.cast("int")).alias("_h"), F.max(new.cast("int")).alias("_n")
    )
    merchants = pairs.groupBy("card_id").agg(
        F.count_if(F.col("_h") == 1).alias("h_merchants"), F.count_if(F.col("_n") == 1).alias("n_merchants")
    )
    c = cards.select("card_id", "feature_1", "feature_2", "feature_3", "first_active_month")
    j = c.join(per_card, "card_id", "left").join(merchants, "card_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "card_id", "feature_1", "feature_2", "feature_3",
        F.coalesce("h_count", zero).alias("h_count"), "h_amount_sum", "h_amount_mean", "h_amount_max",
        "h_amount_std", "h_authorized_share",
        F.coalesce("h_merchants", zero).alias("h_merchants"), F.coalesce("h_categories", zero).alias("h_categories"),
        "h_installments_mean", "h_first", "h_last",
        F.coalesce("n_count", zero).alias("n_count"), "n_amount_sum", F.coalesce("n_merchants", zero).alias("n_merchants"),
        elapsed_days(month_start_ts("first_active_month"), "h_first").alias("first_delay_days"),
    )


def card_transaction_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return card_rollup(t.cards, t.card_transactions)


CARD_TRANSACTION_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions),
a AS (
  SELECT card_id,
    count(*) FILTER (WHERE month_lag <= 0) h_count,
    sum(purchase_amount) FILTER (WHERE month_lag <= 0) h_amount_sum,
    avg(purchase_amount) FILTER (WHERE month_lag <= 0) h_amount_mean,
    max(purchase_amount) FILTER (WHERE month_lag <= 0) h_amount_max,
    stddev_samp(purchase_amount) FILTER (WHERE month_lag <= 0) h_amount_std,
    avg(CASE WHEN authorized_flag = 'Y' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month_lag <= 0) h_authorized_share,
    count(DISTINCT merchant_id) FILTER (WHERE month_lag <= 0) h_merchants,
    count(DISTINCT merchant_category_id) FILTER (WHERE month_lag <= 0) h_categories,
    avg(installments) FILTER (WHERE month_lag <= 0 AND installments NOT IN (-1, 999)) h_installments_mean,
    min(purchase_date) FILTER (WHERE month_lag <= 0) h_first,
    max(purchase_date) FILTER (WHERE month_lag <= 0) h_last,
    count(*) FILTER (WHERE month_lag >= 1) n_count,
    sum(purchase_amount) FILTER (WHERE month_lag >= 1) n_amount_sum,
    count(DISTINCT merchant_id) FILTER (WHERE month_lag >= 1) n_merchants
  FROM t GROUP BY card_id
)
SELECT c.card_id, c.feature_1, c.feature_2, c.feature_3, coalesce(h_count, 0) h_count, h_amount_sum, h_amount_mean,
  h_amount_max, h_amount_std, h_authorized_share, coalesce(h_merchants, 0) h_merchants,
  coalesce(h_categories, 0) h_categories, h_installments_mean, h_first, h_last, coalesce(n_count, 0) n_count,
  n_amount_sum, coalesce(n_merchants, 0) n_merchants,
  floor(epoch_us(h_first - c.first_active_month::TIMESTAMP) / 86400000000.0)::INT first_delay_days
FROM cards c LEFT JOIN a USING (card_id)
"""


# ---------------------------------------------------------------- month pivot

MONTH_LAGS = list(range(-13, 3))


def month_pivot(tx: DataFrame) -> DataFrame:
    """Purchase count and amount per month offset spread into columns, in one
    conditional aggregation (the offsets are fixed, so the schema is too)."""
    t = unique_rows(tx)
    lag, amt = F.col("month_lag"), F.col("purchase_amount")
    counts = [F.count_if(lag == L).alias(f"cnt_{lag_suffix(L)}") for L in MONTH_LAGS]
    sums = [F.coalesce(F.sum(F.when(lag == L, amt)), F.lit(0.0)).alias(f"amt_{lag_suffix(L)}") for L in MONTH_LAGS]
    return t.groupBy("card_id").agg(*counts, *sums)


def card_month_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return month_pivot(Tables(spark, sf_dir).card_transactions)


CARD_MONTH_PIVOT_SQL = "WITH t AS (SELECT DISTINCT * FROM card_transactions) SELECT card_id, " + ", ".join(
    [f"count(*) FILTER (WHERE month_lag = {L}) cnt_{lag_suffix(L)}" for L in MONTH_LAGS]
    + [f"coalesce(sum(purchase_amount) FILTER (WHERE month_lag = {L}), 0.0) amt_{lag_suffix(L)}" for L in MONTH_LAGS]
) + " FROM t GROUP BY card_id"


# ---------------------------------------------------------------- momentum

MOMENTUM_LAGS = list(range(-5, 1))


def merchant_momentum(tx: DataFrame) -> DataFrame:
    """Monthly spend change per (card, merchant) over the last six history
    months, averaged per card."""
    t = unique_rows(tx).where(F.col("month_lag").between(-5, 0) & F.col("merchant_id").isNotNull())
    lag, amt = F.col("month_lag"), F.col("purchase_amount")
    pair = t.groupBy("card_id", "merchant_id").agg(
        *[F.coalesce(F.sum(F.when(lag == L, amt)), F.lit(0.0)).alias(f"s{-L}") for L in MOMENTUM_LAGS]
    )
    diffs = [F.col(f"s{-L}") - F.col(f"s{-(L - 1)}") for L in range(-4, 1)]
    pair = pair.select("card_id", (sum(diffs[1:], diffs[0]) / 5.0).alias("pair_mean"), diffs[-1].alias("d0"))
    return pair.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("pair_mean").alias("momentum"),
        F.avg("d0").alias("last_change"),
        F.count_if(F.col("d0") > 0).alias("growing"),
    )


def merchant_month_momentum(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merchant_momentum(Tables(spark, sf_dir).card_transactions)


MERCHANT_MONTH_MOMENTUM_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions),
p AS (
  SELECT card_id, merchant_id,
""" + ",\n".join(
    f"    coalesce(sum(purchase_amount) FILTER (WHERE month_lag = {L}), 0.0) s{-L}" for L in MOMENTUM_LAGS
) + """
  FROM t WHERE month_lag BETWEEN -5 AND 0 AND merchant_id IS NOT NULL GROUP BY 1, 2
),
d AS (SELECT card_id, ((s4 - s5) + (s3 - s4) + (s2 - s3) + (s1 - s2) + (s0 - s1)) / 5 pm, s0 - s1 d0 FROM p)
SELECT card_id, count(*) pairs, avg(pm) momentum, avg(d0) last_change, count(*) FILTER (WHERE d0 > 0) growing
FROM d GROUP BY card_id
"""


# ---------------------------------------------------------------- merchant gap

def merchant_gap(tx: DataFrame) -> DataFrame:
    """Gaps in months between consecutive active months of a card at a merchant."""
    months = tx.where(F.col("merchant_id").isNotNull()).select("card_id", "merchant_id", "month_lag").distinct()
    w = Window.partitionBy("card_id", "merchant_id").orderBy("month_lag")
    gaps = months.withColumn("_gap", F.col("month_lag") - F.lag("month_lag").over(w))
    pair = gaps.groupBy("card_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("_months"), F.count("_gap").alias("_gaps"),
        F.sum("_gap").alias("_gap_sum"), F.max("_gap").alias("_gap_max"),
    )
    card = pair.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("merchants"),
        F.count_if(F.col("_months") >= 2).alias("repeat_merchants"),
        F.sum("_gaps").cast("bigint").alias("gaps"),
        F.sum("_gap_sum").alias("_sum"),
        F.max("_gap_max").cast("int").alias("max_gap"),
    )
    return card.select(
        "card_id", "merchants", "repeat_merchants", "gaps",
        F.when(F.col("gaps") > 0, F.col("_sum") / F.col("gaps")).alias("mean_gap"), "max_gap",
    )


def card_merchant_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merchant_gap(Tables(spark, sf_dir).card_transactions)


CARD_MERCHANT_GAP_SQL = """
WITH m AS (SELECT DISTINCT card_id, merchant_id, month_lag FROM card_transactions WHERE merchant_id IS NOT NULL),
g AS (SELECT *, month_lag - lag(month_lag) OVER (PARTITION BY card_id, merchant_id ORDER BY month_lag) gap FROM m),
p AS (SELECT card_id, merchant_id, count(*) n FROM m GROUP BY 1, 2)
SELECT card_id, (SELECT count(*) FROM p WHERE p.card_id = g.card_id) merchants,
  (SELECT count(*) FROM p WHERE p.card_id = g.card_id AND n >= 2) repeat_merchants,
  count(gap) gaps, avg(gap) mean_gap, max(gap)::INT max_gap
FROM g GROUP BY card_id
"""


# ---------------------------------------------------------------- lag check

def month_lag_check(tx: DataFrame) -> DataFrame:
    """Infer each card's reference month from purchase dates and offsets, and
    count rows that contradict it."""
    month = F.trunc(F.col("purchase_date").cast("date"), "month")
    implied = F.add_months(month, -F.col("month_lag"))
    per = tx.select("card_id", implied.alias("implied"), month.alias("_m")).groupBy("card_id", "implied").agg(
        F.count(F.lit(1)).alias("n"), F.max("_m").alias("_latest")
    )
    card = per.groupBy("card_id").agg(
        F.sum("n").alias("rows"),
        F.min_by("implied", F.struct((-F.col("n")).alias("a"), F.col("implied").alias("b"))).alias("ref_month"),
        F.count(F.lit(1)).alias("implied_months"),
        F.max("n").alias("_ref_n"),
        F.max("_latest").alias("_latest"),
    )
    return card.select(
        "card_id", F.col("rows").cast("bigint").alias("rows"), "ref_month", "implied_months",
        (F.col("rows") - F.col("_ref_n")).cast("bigint").alias("mismatched"),
        (months_of(F.col("_latest")) - months_of(F.col("ref_month"))).cast("int").alias("latest_offset"),
    )


def months_of(c):
    """A date as a count of months since year 0, for whole-month differences."""
    return F.year(c) * 12 + F.month(c)


def card_month_lag_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return month_lag_check(Tables(spark, sf_dir).card_transactions)


CARD_MONTH_LAG_CHECK_SQL = """
WITH t AS (
  SELECT card_id, (date_trunc('month', purchase_date) - to_months(month_lag))::DATE implied, purchase_date FROM card_transactions
),
c AS (SELECT card_id, implied, count(*) n FROM t GROUP BY 1, 2),
r AS (SELECT card_id, arg_min(implied, (-n, implied)) ref, count(*) im FROM c GROUP BY 1),
a AS (SELECT card_id, count(*) rows, max(purchase_date) latest FROM t GROUP BY 1)
SELECT a.card_id, a.rows, r.ref ref_month, r.im implied_months,
  (SELECT count(*) FROM t WHERE t.card_id = a.card_id AND t.implied <> r.ref) mismatched,
  ((year(latest) * 12 + month(latest)) - (year(r.ref) * 12 + month(r.ref)))::INT latest_offset
FROM a JOIN r USING (card_id)
"""


# ---------------------------------------------------------------- target means

def category_target_means(cards: DataFrame, features=("feature_1", "feature_2", "feature_3")) -> DataFrame:
    """Each categorical feature replaced by the mean training target of cards
    sharing its value (the card's own target included)."""
    train = cards.where(F.col("target").isNotNull())
    out = cards.select("card_id", *features)
    names = []
    for i, f in enumerate(features, start=1):
        means = train.groupBy(f).agg(F.avg("target").alias(f"f{i}_mean"))
        out = out.join(means, f, "left")
        names.append(f"f{i}_mean")
    return out.select("card_id", *names)


def card_category_target_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    return category_target_means(Tables(spark, sf_dir).cards)


CARD_CATEGORY_TARGET_MEANS_SQL = """
WITH t AS (SELECT * FROM cards WHERE target IS NOT NULL),
m1 AS (SELECT feature_1, avg(target) m FROM t GROUP BY 1),
m2 AS (SELECT feature_2, avg(target) m FROM t GROUP BY 1),
m3 AS (SELECT feature_3, avg(target) m FROM t GROUP BY 1)
SELECT c.card_id, m1.m f1_mean, m2.m f2_mean, m3.m f3_mean FROM cards c
LEFT JOIN m1 USING (feature_1) LEFT JOIN m2 USING (feature_2) LEFT JOIN m3 USING (feature_3)
"""


# ---------------------------------------------------------------- folds and splits

def outlier_folds(cards: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    train = cards.where(F.col("target").isNotNull()).select(
        "card_id", F.when(F.col("target") < OUTLIER_CUTOFF, 1).otherwise(0).alias("outlier")
    )
    return stratified_folds(train, "card_id", ["outlier"], k, seed).select("card_id", "outlier", "fold")


def card_outlier_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outlier_folds(Tables(spark, sf_dir).cards)


def card_holdout_split(spark: SparkSession, sf_dir: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    train = Tables(spark, sf_dir).cards.where(F.col("target").isNotNull()).select("card_id")
    return holdout(train, "card_id", fraction, seed)


def card_rows_shuffle(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    cards = Tables(spark, sf_dir).cards.select("card_id")
    return seeded_permutation(cards, "card_id", seed)


# ---------------------------------------------------------------- merchants

def merchant_rollup(tx: DataFrame) -> DataFrame:
    """One attribute row per merchant; conflicting attributes resolved by the
    most frequent value (ties to the lowest).

    Cards are counted apart: beside a distinct count, Spark would keep and
    shuffle every other aggregate per merchant and card.
    """
    t = tx.where(F.col("merchant_id").isNotNull())
    cards = t.groupBy("merchant_id").agg(F.count_distinct("card_id").alias("cards"))
    attrs = ["merchant_category_id", "subsector_id", "city_id", "state_id"]
    varies = [F.min(a) != F.max(a) for a in attrs]
    any_varies = varies[0] | varies[1] | varies[2] | varies[3]
    merchants = t.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        mode_lowest("merchant_category_id").alias("category"),
        mode_lowest("subsector_id").alias("subsector"),
        mode_lowest("city_id").alias("city"),
        mode_lowest("state_id").alias("state"),
        F.when(any_varies, 1).otherwise(0).alias("conflicting"),
        F.sum("purchase_amount").alias("amount_sum"),
        F.avg(F.when(F.col("authorized_flag") == "Y", 1.0).otherwise(0.0)).alias("authorized_share"),
    )
    return merchants.join(cards, "merchant_id").select(
        "merchant_id", "rows", "cards", "category", "subsector", "city", "state", "conflicting", "amount_sum", "authorized_share"
    )


def merchant_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merchant_rollup(Tables(spark, sf_dir).card_transactions)


def _mode_sql(col: str) -> str:
    return (
        f"(SELECT arg_min(v, (-n, v)) FROM (SELECT {col} v, count(*) n FROM t t2 "
        f"WHERE t2.merchant_id = t.merchant_id GROUP BY 1))"
    )


MERCHANT_DIMENSION_SQL = f"""
WITH t AS (SELECT * FROM card_transactions WHERE merchant_id IS NOT NULL),
modes AS (
  SELECT DISTINCT merchant_id, {_mode_sql('merchant_category_id')} category, {_mode_sql('subsector_id')} subsector,
    {_mode_sql('city_id')} city, {_mode_sql('state_id')} state FROM t
)
SELECT merchant_id, count(*) rows, count(DISTINCT card_id) cards, any_value(modes.category) category,
  any_value(modes.subsector) subsector, any_value(modes.city) city, any_value(modes.state) state,
  CASE WHEN count(DISTINCT (merchant_category_id, subsector_id, city_id, state_id)) > 1 THEN 1 ELSE 0 END conflicting,
  sum(purchase_amount) amount_sum, avg(CASE WHEN authorized_flag = 'Y' THEN 1.0 ELSE 0.0 END) authorized_share
FROM t JOIN modes USING (merchant_id) GROUP BY merchant_id
"""


# ---------------------------------------------------------------- activity span

def activity_span(cards: DataFrame, tx: DataFrame, as_of: str = "2018-05-01 00:00:00") -> DataFrame:
    ref = F.lit(as_of).cast("timestamp_ntz")
    per = unique_rows(tx).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    j = per.join(cards.select("card_id", "first_active_month"), "card_id", "left")
    span = elapsed_days("first_purchase", "last_purchase")
    return j.select(
        "card_id", "rows", "first_purchase", "last_purchase", span.alias("span_days"),
        elapsed_days(F.col("last_purchase"), ref).alias("recency_days"),
        elapsed_days(month_start_ts("first_active_month"), ref).alias("tenure_days"),
        F.when(span != 0, F.col("rows") / (span / 30.0)).alias("per_30_days"),
    )


def card_activity_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return activity_span(t.cards, t.card_transactions)


CARD_ACTIVITY_SPAN_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions),
a AS (SELECT card_id, count(*) rows, min(purchase_date) fp, max(purchase_date) lp FROM t GROUP BY 1),
b AS (
  SELECT a.*, floor(epoch_us(lp - fp) / 86400000000.0)::INT span,
    floor(epoch_us(TIMESTAMP '2018-05-01 00:00:00' - lp) / 86400000000.0)::INT rec,
    floor(epoch_us(TIMESTAMP '2018-05-01 00:00:00' - c.first_active_month::TIMESTAMP) / 86400000000.0)::INT ten
  FROM a LEFT JOIN cards c USING (card_id)
)
SELECT card_id, rows, fp first_purchase, lp last_purchase, span span_days, rec recency_days, ten tenure_days,
  CASE WHEN span = 0 THEN NULL ELSE rows / (span / 30.0) END per_30_days FROM b
"""


# ---------------------------------------------------------------- duplicates

CARD_FEATURES = ["first_active_month", "feature_1", "feature_2", "feature_3"]


def collapse_duplicates(cards: DataFrame) -> DataFrame:
    """Training cards with identical features become one row with their mean
    target and the smallest card id (nulls group together)."""
    train = cards.where(F.col("target").isNotNull())
    return train.groupBy(*CARD_FEATURES).agg(
        F.min("card_id").alias("card_id"), F.count(F.lit(1)).alias("n"), F.avg("target").alias("target")
    )


def card_duplicate_collapse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return collapse_duplicates(Tables(spark, sf_dir).cards)


CARD_DUPLICATE_COLLAPSE_SQL = """
SELECT first_active_month, feature_1, feature_2, feature_3, min(card_id) card_id, count(*) n, avg(target) target
FROM cards WHERE target IS NOT NULL GROUP BY ALL
"""


def duplicate_report(tx: DataFrame) -> DataFrame:
    """Transactions stored more than once, with their number of copies."""
    groups = tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return groups.select("card_id", "purchase_date", "merchant_id", "purchase_amount", "month_lag", "copies")


def transaction_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_report(Tables(spark, sf_dir).card_transactions)


TRANSACTION_DUPLICATE_REPORT_SQL = """
SELECT card_id, purchase_date, merchant_id, purchase_amount, month_lag, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY authorized_flag, card_id, city_id, category_1, installments, category_3,
      merchant_category_id, merchant_id, month_lag, purchase_amount, purchase_date, category_2, state_id,
      subsector_id) copies,
    row_number() OVER (PARTITION BY authorized_flag, card_id, city_id, category_1, installments, category_3,
      merchant_category_id, merchant_id, month_lag, purchase_amount, purchase_date, category_2, state_id,
      subsector_id) rn
  FROM card_transactions
) WHERE copies > 1 AND rn = 1
"""


# ---------------------------------------------------------------- histogram

def equal_width_histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts between the column's min and max; bin b covers
    [lo + (b-1)w, lo + bw) and the maximum falls in the last bin. Empty bins
    are kept."""
    spark = df.sparkSession
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"),
        )
    w = (hi - lo) / bins
    v = F.col(col)
    if w == 0:
        b = F.lit(1)
    else:
        guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)) + 1, F.lit(1)), F.lit(bins))
        b = (F.when(v < F.lit(lo) + (guess - 1) * F.lit(w), guess - 1)
             .when((guess < bins) & (v >= F.lit(lo) + guess * F.lit(w)), guess + 1)
             .otherwise(guess))
    counts = df.where(v.isNotNull()).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).cast("double").alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).cast("double").alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def purchase_amount_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return equal_width_histogram(Tables(spark, sf_dir).card_transactions, "purchase_amount", 20)


PURCHASE_AMOUNT_HISTOGRAM_SQL = """
WITH s AS (SELECT min(purchase_amount) lo, max(purchase_amount) hi FROM card_transactions),
g AS (SELECT b::INT bin, lo + (b - 1) * (hi - lo) / 20 lower, lo + b * (hi - lo) / 20 upper FROM s, range(1, 21) r(b))
SELECT bin, lower, upper,
  (SELECT count(*) FROM card_transactions t WHERE (t.purchase_amount >= g.lower AND t.purchase_amount < g.upper)
     OR (g.bin = 20 AND t.purchase_amount = (SELECT hi FROM s))) AS count
FROM g
"""


# ---------------------------------------------------------------- regression report

def feature_mean_baseline(cards: DataFrame, feature: str = "feature_1") -> DataFrame:
    """Baseline card score: mean training target of cards sharing the feature."""
    train = cards.where(F.col("target").isNotNull())
    means = train.groupBy(feature).agg(F.avg("target").alias("prediction"))
    return train.join(means, feature, "left")


def card_regression_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    scored = feature_mean_baseline(Tables(spark, sf_dir).cards)
    return regression_report(scored, "target", "prediction", n_features=1)


CARD_REGRESSION_REPORT_SQL = """
WITH t AS (SELECT * FROM cards WHERE target IS NOT NULL),
m AS (SELECT feature_1, avg(target) p FROM t GROUP BY 1),
j AS (SELECT t.target y, m.p FROM t JOIN m USING (feature_1)),
s AS (SELECT count(*) n, avg((y - p) ^ 2) mse, sqrt(avg(y * y)) zero_rmse, avg(abs(y - p)) mae,
        1 - sum((y - p) ^ 2) / sum((y - (SELECT avg(y) FROM j)) ^ 2) r2 FROM j)
SELECT n, mse, sqrt(mse) rmse, zero_rmse, mae, r2, CASE WHEN n > 2 THEN 1 - (1 - r2) * (n - 1) / (n - 2) END adj_r2 FROM s
"""


def oof_category_target_means(cards: DataFrame, features=("feature_1", "feature_2", "feature_3"),
                              k: int = 5, seed: int = 0) -> DataFrame:
    """Target encoding without leakage: a training card's category mean uses
    only training cards of the other folds; test cards use all training
    cards. Per-(value, fold) sums and counts are small tables, so each
    encoding is a group-by and a join, with the card's own fold subtracted
    from the value's totals."""
    folds = outlier_folds(cards, k, seed).select("card_id", "fold")
    rows = cards.select("card_id", "target", *features).join(folds, "card_id", "left")
    train = rows.where(F.col("target").isNotNull())
    out = rows.select("card_id", "fold", *features)
    names = []
    for i, f in enumerate(features, start=1):
        per_fold = train.groupBy(f, "fold").agg(F.sum("target").alias("_s"), F.count(F.lit(1)).alias("_n"))
        totals = per_fold.groupBy(f).agg(F.sum("_s").alias(f"_ts{i}"), F.sum("_n").alias(f"_tn{i}"))
        own = per_fold.select(f, "fold", F.col("_s").alias(f"_os{i}"), F.col("_n").alias(f"_on{i}"))
        out = out.join(totals, f, "left").join(own, [f, "fold"], "left")
        s = F.col(f"_ts{i}") - F.coalesce(F.col(f"_os{i}"), F.lit(0.0))
        n = F.col(f"_tn{i}") - F.coalesce(F.col(f"_on{i}"), F.lit(0))
        out = out.withColumn(f"f{i}_oof", F.when(n > 0, s / n))
        names.append(f"f{i}_oof")
    return out.select("card_id", "fold", *names)


def card_category_oof_target_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    return oof_category_target_means(Tables(spark, sf_dir).cards)


def _oof_sql(i: int) -> str:
    return f"""(SELECT avg(t.target) FROM f t WHERE t.target IS NOT NULL AND t.feature_{i} = c.feature_{i}
        AND (c.fold IS NULL OR t.fold <> c.fold)) f{i}_oof"""


CARD_CATEGORY_OOF_TARGET_MEANS_SQL = f"""
WITH h AS (
  SELECT card_id, CASE WHEN target < -30 THEN 1 ELSE 0 END outlier,
    ('0x' || substr(md5('0:' || card_id), 1, 15))::BIGINT hv FROM cards WHERE target IS NOT NULL
), fo AS (
  SELECT card_id, ((row_number() OVER (PARTITION BY outlier ORDER BY hv, card_id) - 1) % 5)::INT fold FROM h
), f AS (SELECT c.*, fo.fold FROM cards c LEFT JOIN fo USING (card_id))
SELECT c.card_id, c.fold, {_oof_sql(1)}, {_oof_sql(2)}, {_oof_sql(3)} FROM f c
"""


# ---------------------------------------------------------------- merchants of a card

MERCHANT_ATTRIBUTES = ["active_months", "monthly_purchases", "mean_amount"]


def merchant_profile(tx: DataFrame) -> DataFrame:
    """Per card and period (history or new-merchant), how its merchants trade: each
    purchase carries its merchant's attributes, so a merchant weighs as often as the card bought there."""
    t = unique_rows(tx).where(F.col("merchant_id").isNotNull()).select(
        "card_id", "merchant_id", "purchase_date", "purchase_amount",
        F.when(F.col("month_lag") <= 0, "history").otherwise("new").alias("period"))
    months = t.groupBy("merchant_id", F.trunc("purchase_date", "month").alias("_month")).agg(
        F.count("*").alias("_n"), F.sum("purchase_amount").alias("_amount"))
    merchants = months.groupBy("merchant_id").agg(
        F.count("_month").alias("active_months"), (F.sum("_n") / F.count("_month")).alias("monthly_purchases"),
        (F.sum("_amount") / F.sum("_n")).alias("mean_amount"))
    figures = []
    for name in MERCHANT_ATTRIBUTES:
        figures += [F.avg(name).alias(f"{name}_mean"), F.min(name).alias(f"{name}_min"), F.max(name).alias(f"{name}_max"),
                    F.stddev_samp(name).alias(f"{name}_std")]
    return spread_join(t.select("card_id", "merchant_id", "period"), merchants, "merchant_id", "card_id").groupBy("card_id", "period").agg(
        F.count("*").alias("purchases"), F.count_distinct("merchant_id").alias("merchants"), *figures)


def card_merchant_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merchant_profile(Tables(spark, sf_dir).card_transactions)


_MERCHANT_FIGURES_SQL = ", ".join(
    f"avg({c}) {c}_mean, min({c}) {c}_min, max({c}) {c}_max, stddev_samp({c}) {c}_std" for c in MERCHANT_ATTRIBUTES)

CARD_MERCHANT_PROFILE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM card_transactions WHERE merchant_id IS NOT NULL),
m AS (
  SELECT merchant_id, count(DISTINCT date_trunc('month', purchase_date)) active_months,
    count(*) / count(DISTINCT date_trunc('month', purchase_date)) monthly_purchases, avg(purchase_amount) mean_amount
  FROM t GROUP BY 1
)
SELECT card_id, CASE WHEN month_lag <= 0 THEN 'history' ELSE 'new' END period, count(*) purchases,
  count(DISTINCT merchant_id) merchants, {_MERCHANT_FIGURES_SQL}
FROM t JOIN m USING (merchant_id) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- offset from the latest purchase

PERIOD_DAYS = 30


def latest_offset(tx: DataFrame) -> DataFrame:
    """Every history purchase with its card's latest one and the number of 30-day steps
    between them (1 for the latest, 0 up to 30 days before, ...), beside the stored month offset."""
    history = tx.where(F.col("month_lag") <= 0).select("card_id", "merchant_id", "purchase_date", "month_lag")
    latest = history.groupBy("card_id").agg(F.max("purchase_date").alias("latest"))
    apart = F.timestamp_diff("MICROSECOND", F.col("latest"), F.col("purchase_date"))
    offset = (F.floor(apart / F.lit(PERIOD_DAYS * MICROS_PER_DAY)) + 1).cast("int")
    return spread_join(history, latest, "card_id", "purchase_date").select(
        "card_id", "merchant_id", "purchase_date", "month_lag", "latest", offset.alias("offset"),
        F.when(offset == F.col("month_lag"), 1).otherwise(0).alias("agrees"))


def transaction_latest_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_offset(Tables(spark, sf_dir).card_transactions)


TRANSACTION_LATEST_OFFSET_SQL = """
WITH h AS (
  SELECT card_id, merchant_id, purchase_date, month_lag, max(purchase_date) OVER (PARTITION BY card_id) latest
  FROM card_transactions WHERE month_lag <= 0
),
o AS (SELECT *, (floor(epoch_us(purchase_date - latest) / 2592000000000.0) + 1)::INT "offset" FROM h)
SELECT *, CASE WHEN "offset" = month_lag THEN 1 ELSE 0 END agrees FROM o
"""
