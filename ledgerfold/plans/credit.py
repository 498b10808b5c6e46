"""Credit applications and their histories: one feature row per applicant.

Each child table (other lenders' loans, their monthly status, earlier
applications, monthly balances, instalments) is rolled up to the applicant
key in a single aggregation, so each costs one shuffle with map-side
combining. Segments such as active or refused loans are conditional
aggregates inside that same pass. The wide matrix then joins blocks that are
already hash-partitioned on ``sk_id_curr``.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.scalars import (
    NO_DATE_SENTINEL,
    excess_kurtosis,
    mean_of_present,
    product_all,
    safe_div,
)
from ledgerfold.operators.aggregate import seg_avg, seg_count, seg_max, seg_sum, share
from ledgerfold.operators.quantiles import grouped_quantiles
from ledgerfold.sources.tables import Tables

DOCUMENT_FLAGS = [f"flag_document_{i}" for i in range(2, 22)]


def kept_applicants(applicants: DataFrame) -> DataFrame:
    """Applicants of known gender; the rare 'XNA' rows are dropped."""
    return applicants.where(~F.col("code_gender").eqNullSafe("XNA"))


def base_features(applicants: DataFrame) -> DataFrame:
    """Cleaned application row with ratio, score and group-income features."""
    kept = kept_applicants(applicants)
    means = kept.agg(F.avg("ext_source_1").alias("m1"), F.avg("ext_source_3").alias("m3")).first()
    # Exact median per organisation from a distributed sort of value counts,
    # so a very large organisation is not held in one aggregation buffer.
    income_by_org = grouped_quantiles(kept, ["organization_type"], "amt_income_total", [0.5]).select(
        "organization_type", F.col("value").alias("income_by_org")
    )
    days_employed = F.nullif(F.col("days_employed"), F.lit(NO_DATE_SENTINEL))
    ext1 = F.coalesce(F.col("ext_source_1"), F.lit(means["m1"]).cast("double"))
    ext3 = F.coalesce(F.col("ext_source_3"), F.lit(means["m3"]).cast("double"))
    scored = kept.select(
        "sk_id_curr",
        "organization_type",
        days_employed.cast("int").alias("days_employed"),
        safe_div("amt_annuity", "amt_credit").alias("payment_rate"),
        safe_div("amt_credit", "amt_income_total").alias("credit_to_income"),
        safe_div("amt_annuity", F.lit(1) + F.col("amt_income_total")).alias("annuity_to_income"),
        safe_div("amt_credit", "amt_goods_price").alias("credit_to_goods"),
        safe_div("amt_income_total", F.lit(1) + F.col("cnt_children")).alias("income_per_child"),
        safe_div(days_employed, "days_birth").alias("employ_to_birth"),
        ext1.alias("ext1"),
        ext3.alias("ext3"),
        mean_of_present([ext1, F.col("ext_source_2"), ext3]).alias("ext_mean"),
        product_all([ext1, F.col("ext_source_2"), ext3]).alias("ext_prod"),
        excess_kurtosis(DOCUMENT_FLAGS).alias("doc_kurt"),
    )
    return scored.join(income_by_org, "organization_type", "left").select(
        "sk_id_curr", "days_employed", "payment_rate", "credit_to_income", "annuity_to_income",
        "credit_to_goods", "income_per_child", "employ_to_birth", "ext1", "ext3", "ext_mean",
        "ext_prod", "income_by_org", "doc_kurt",
    )


def applicant_base_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return base_features(Tables(spark, sf_dir).applicants)


APPLICANT_BASE_FEATURES_SQL = """
WITH kept AS (SELECT * FROM applicants WHERE code_gender IS DISTINCT FROM 'XNA'),
m AS (SELECT avg(ext_source_1) m1, avg(ext_source_3) m3 FROM kept),
org AS (SELECT organization_type, median(amt_income_total) income_by_org FROM kept GROUP BY 1),
b AS (
  SELECT k.*, CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END de,
         coalesce(ext_source_1, m.m1) e1, coalesce(ext_source_3, m.m3) e3,
         (flag_document_2+flag_document_3+flag_document_4+flag_document_5+flag_document_6+flag_document_7
          +flag_document_8+flag_document_9+flag_document_10+flag_document_11+flag_document_12+flag_document_13
          +flag_document_14+flag_document_15+flag_document_16+flag_document_17+flag_document_18+flag_document_19
          +flag_document_20+flag_document_21)::DOUBLE / 20 AS fm
  FROM kept k, m
),
d AS (
  SELECT *, [flag_document_2,flag_document_3,flag_document_4,flag_document_5,flag_document_6,flag_document_7,
             flag_document_8,flag_document_9,flag_document_10,flag_document_11,flag_document_12,flag_document_13,
             flag_document_14,flag_document_15,flag_document_16,flag_document_17,flag_document_18,flag_document_19,
             flag_document_20,flag_document_21] AS flags FROM b
),
k AS (
  SELECT *, list_sum(list_transform(flags, lambda x: (x - fm) * (x - fm))) s2,
            list_sum(list_transform(flags, lambda x: (x - fm) * (x - fm) * (x - fm) * (x - fm))) s4 FROM d
)
SELECT sk_id_curr, de::INT AS days_employed,
  CASE WHEN amt_credit = 0 THEN NULL ELSE amt_annuity / amt_credit END payment_rate,
  CASE WHEN amt_income_total = 0 THEN NULL ELSE amt_credit / amt_income_total END credit_to_income,
  CASE WHEN 1 + amt_income_total = 0 THEN NULL ELSE amt_annuity / (1 + amt_income_total) END annuity_to_income,
  CASE WHEN amt_goods_price = 0 THEN NULL ELSE amt_credit / amt_goods_price END credit_to_goods,
  CASE WHEN 1 + cnt_children = 0 THEN NULL ELSE amt_income_total / (1 + cnt_children) END income_per_child,
  CASE WHEN days_birth = 0 THEN NULL ELSE de / days_birth END employ_to_birth,
  e1 AS ext1, e3 AS ext3,
  (coalesce(e1, 0) + coalesce(ext_source_2, 0) + coalesce(e3, 0))
    / nullif((e1 IS NOT NULL)::INT + (ext_source_2 IS NOT NULL)::INT + (e3 IS NOT NULL)::INT, 0) ext_mean,
  e1 * ext_source_2 * e3 AS ext_prod,
  org.income_by_org,
  CASE WHEN s2 = 0 THEN 0.0 ELSE 20.0 * 21 * 19 * s4 / (18.0 * 17 * s2 * s2) - 3.0 * 19 * 19 / (18.0 * 17) END doc_kurt
FROM k LEFT JOIN org USING (organization_type)
"""


def bureau_loan_rollup(loans: DataFrame) -> DataFrame:
    """Other lenders' loans per applicant: all, active, closed and recent loans."""
    segments = {
        "all": F.lit(True),
        "active": F.col("credit_active") == "Active",
        "closed": F.col("credit_active") == "Closed",
        "recent": F.col("days_credit") >= -800,
    }
    aggs = []
    for name, cond in segments.items():
        cond = F.coalesce(cond, F.lit(False))
        aggs += [
            seg_count(cond).alias(f"{name}_loans"),
            seg_avg("days_credit", cond).alias(f"{name}_days_credit_mean"),
            seg_sum("amt_credit_sum", cond).cast("double").alias(f"{name}_credit_sum"),
            seg_sum("amt_credit_sum_debt", cond).cast("double").alias(f"{name}_debt_sum"),
            seg_max("amt_credit_sum_debt", cond).alias(f"{name}_debt_max"),
        ]
    aggs += [
        F.var_samp("days_credit").alias("all_days_credit_var"),
        F.avg(safe_div("amt_credit_sum_debt", F.lit(1) + F.col("amt_credit_sum"))).alias("all_debt_rate_mean"),
        share(F.col("credit_active") == "Active").alias("active_share"),
    ]
    return loans.where(F.col("sk_id_curr").isNotNull()).groupBy("sk_id_curr").agg(*aggs)


def bureau_loan_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bureau_loan_rollup(Tables(spark, sf_dir).bureau_loans)


def _bureau_segment_sql() -> str:
    parts = []
    for name, cond in [("all", "TRUE"), ("active", "credit_active = 'Active'"),
                       ("closed", "credit_active = 'Closed'"), ("recent", "days_credit >= -800")]:
        parts.append(
            f"count(*) FILTER (WHERE {cond}) AS {name}_loans, "
            f"avg(days_credit) FILTER (WHERE {cond}) AS {name}_days_credit_mean, "
            f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN coalesce(sum(amt_credit_sum) FILTER (WHERE {cond}), 0) END AS {name}_credit_sum, "
            f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN coalesce(sum(amt_credit_sum_debt) FILTER (WHERE {cond}), 0) END AS {name}_debt_sum, "
            f"max(amt_credit_sum_debt) FILTER (WHERE {cond}) AS {name}_debt_max"
        )
    return ",\n  ".join(parts)


BUREAU_LOAN_FEATURES_SQL = f"""
SELECT sk_id_curr,
  {_bureau_segment_sql()},
  var_samp(days_credit) AS all_days_credit_var,
  avg(CASE WHEN 1 + amt_credit_sum = 0 THEN NULL ELSE amt_credit_sum_debt / (1 + amt_credit_sum) END) AS all_debt_rate_mean,
  avg(CASE WHEN credit_active = 'Active' THEN 1.0 ELSE 0.0 END) AS active_share
FROM bureau_loans WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""


def bureau_month_rollup(loans: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly bureau status summarised per loan, then per applicant.

    The month table (the largest credit table) is reduced to one row per loan
    before it meets the loan table, so the join moves one row per loan.
    """
    status = F.col("status")
    late = status.isin("1", "2", "3", "4", "5")
    per_loan = months.groupBy("sk_id_bureau").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("months_balance").alias("earliest"),
        F.count_if(late).alias("late_rows"),
        F.count_if(status == "C").alias("closed_rows"),
        F.count_if(status == "X").alias("unknown_rows"),
        F.count_if(late & (F.col("months_balance") >= -11)).alias("late_last12"),
        F.max(F.when(status.isin("0", "1", "2", "3", "4", "5"), status)).alias("worst"),
    )
    joined = per_loan.join(loans.select("sk_id_bureau", "sk_id_curr"), "sk_id_bureau", "inner").where(
        F.col("sk_id_curr").isNotNull()
    )
    total = F.sum("months")
    return joined.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("loans_with_history"),
        F.avg("months").alias("months_mean"),
        F.min("earliest").alias("earliest_month"),
        (F.sum("late_rows") / total).alias("late_share"),
        (F.sum("closed_rows") / total).alias("closed_share"),
        (F.sum("unknown_rows") / total).alias("unknown_share"),
        F.sum("late_last12").cast("bigint").alias("late_months_last12"),
        F.max("worst").alias("worst_status"),
    )


def bureau_month_status_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return bureau_month_rollup(t.bureau_loans, t.bureau_months)


BUREAU_MONTH_STATUS_FEATURES_SQL = """
WITH m AS (
  SELECT l.sk_id_curr, b.* FROM bureau_months b JOIN bureau_loans l USING (sk_id_bureau)
  WHERE l.sk_id_curr IS NOT NULL
), per_loan AS (
  SELECT sk_id_curr, sk_id_bureau, count(*) n_months, min(months_balance) earliest FROM m GROUP BY 1, 2
), a AS (
  SELECT sk_id_curr, count(*) loans_with_history, avg(n_months) months_mean, min(earliest) earliest_month
  FROM per_loan GROUP BY 1
), s AS (
  SELECT sk_id_curr,
    avg(CASE WHEN status IN ('1','2','3','4','5') THEN 1.0 ELSE 0.0 END) late_share,
    avg(CASE WHEN status = 'C' THEN 1.0 ELSE 0.0 END) closed_share,
    avg(CASE WHEN status = 'X' THEN 1.0 ELSE 0.0 END) unknown_share,
    count(*) FILTER (WHERE status IN ('1','2','3','4','5') AND months_balance >= -11) late_months_last12,
    max(status) FILTER (WHERE status IN ('0','1','2','3','4','5')) worst_status
  FROM m GROUP BY 1
)
SELECT a.*, s.late_share, s.closed_share, s.unknown_share, s.late_months_last12, s.worst_status
FROM a JOIN s USING (sk_id_curr)
"""


def prior_application_rollup(prev: DataFrame) -> DataFrame:
    """Earlier applications per applicant, for all, approved and refused ones."""
    cleaned = prev.select(
        "sk_id_curr",
        "name_contract_status",
        "amt_credit",
        "days_decision",
        F.nullif(F.col("days_last_due"), F.lit(float(NO_DATE_SENTINEL))).alias("days_last_due"),
        safe_div("amt_application", "amt_credit").alias("app_credit_ratio"),
    )
    segments = {
        "all": F.lit(True),
        "approved": F.col("name_contract_status") == "Approved",
        "refused": F.col("name_contract_status") == "Refused",
    }
    aggs = []
    for name, cond in segments.items():
        cond = F.coalesce(cond, F.lit(False))
        aggs += [
            seg_count(cond).alias(f"{name}_count"),
            seg_avg("app_credit_ratio", cond).alias(f"{name}_ratio_mean"),
            seg_sum("amt_credit", cond).cast("double").alias(f"{name}_credit_sum"),
            seg_max("days_decision", cond).cast("int").alias(f"{name}_decision_max"),
        ]
    rolled = cleaned.where(F.col("sk_id_curr").isNotNull()).groupBy("sk_id_curr").agg(
        *aggs, F.max("days_last_due").alias("last_due_max")
    )
    return rolled.select(
        *[c for c in rolled.columns if c != "last_due_max"],
        safe_div("approved_count", "all_count").alias("approved_share"),
        safe_div("refused_count", "all_count").alias("refused_share"),
        F.col("last_due_max").cast("double").alias("last_due_max"),
    )


def prior_application_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prior_application_rollup(Tables(spark, sf_dir).prior_applications)


def _prior_segment_sql() -> str:
    parts = []
    for name, cond in [("all", "TRUE"), ("approved", "name_contract_status = 'Approved'"),
                       ("refused", "name_contract_status = 'Refused'")]:
        parts.append(
            f"count(*) FILTER (WHERE {cond}) AS {name}_count, "
            f"avg(r) FILTER (WHERE {cond}) AS {name}_ratio_mean, "
            f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN coalesce(sum(amt_credit) FILTER (WHERE {cond}), 0) END AS {name}_credit_sum, "
            f"max(days_decision) FILTER (WHERE {cond}) AS {name}_decision_max"
        )
    return ",\n  ".join(parts)


PRIOR_APPLICATION_FEATURES_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN amt_credit = 0 THEN NULL ELSE amt_application / amt_credit END r,
         CASE WHEN days_last_due = 365243 THEN NULL ELSE days_last_due END dld
  FROM prior_applications WHERE sk_id_curr IS NOT NULL
), a AS (
  SELECT sk_id_curr, {_prior_segment_sql()}, max(dld) last_due_max FROM p GROUP BY sk_id_curr
)
SELECT sk_id_curr, all_count, all_ratio_mean, all_credit_sum, all_decision_max,
  approved_count, approved_ratio_mean, approved_credit_sum, approved_decision_max,
  refused_count, refused_ratio_mean, refused_credit_sum, refused_decision_max,
  approved_count / all_count AS approved_share, refused_count / all_count AS refused_share, last_due_max
FROM a
"""


def balance_month_rollup(balance: DataFrame) -> DataFrame:
    """Monthly balances per applicant: days past due, card utilisation, trend.

    Exact repeats are removed first (spread over all columns, so a heavy
    applicant does not land in one task); the rollup then combines map-side.
    """
    rows = balance.distinct().where(F.col("sk_id_curr").isNotNull())
    util = F.when(
        (F.col("source") == "credit_card") & (F.col("amt_credit_limit_actual") > 0) & F.col("amt_balance").isNotNull(),
        F.col("amt_balance") / F.col("amt_credit_limit_actual"),
    )
    return rows.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("sk_dpd").alias("dpd_max"),
        F.avg("sk_dpd").alias("dpd_mean"),
        F.avg("sk_dpd_def").alias("dpd_def_mean"),
        F.max(F.when(F.col("months_balance") >= -6, F.col("sk_dpd"))).alias("dpd_last6_max"),
        share(F.col("sk_dpd") > 0).alias("late_share"),
        F.avg(util).alias("util_mean"),
        F.max(util).alias("util_max"),
        F.regr_slope(F.col("sk_dpd").cast("double"), F.col("months_balance").cast("double")).alias("dpd_slope"),
    )


def balance_month_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return balance_month_rollup(Tables(spark, sf_dir).balance_months)


BALANCE_MONTH_FEATURES_SQL = """
WITH b AS (SELECT DISTINCT * FROM balance_months WHERE sk_id_curr IS NOT NULL),
u AS (SELECT *, CASE WHEN source = 'credit_card' AND amt_credit_limit_actual > 0 AND amt_balance IS NOT NULL
                     THEN amt_balance / amt_credit_limit_actual END util FROM b)
SELECT sk_id_curr, count(*) AS "months", max(sk_dpd) dpd_max, avg(sk_dpd) dpd_mean, avg(sk_dpd_def) dpd_def_mean,
  max(sk_dpd) FILTER (WHERE months_balance >= -6) dpd_last6_max,
  avg(CASE WHEN sk_dpd > 0 THEN 1.0 ELSE 0.0 END) late_share,
  avg(util) util_mean, max(util) util_max,
  CASE WHEN var_pop(months_balance) = 0 THEN NULL ELSE regr_slope(sk_dpd, months_balance) END dpd_slope
FROM u GROUP BY sk_id_curr
"""


def instalment_rollup(inst: DataFrame, horizon: int = 1100, with_trend: bool = False) -> DataFrame:
    """Paid share, shortfall and lateness of instalments due in the last
    ``horizon`` days, with 400- and 800-day lateness variants.

    With ``with_trend`` the same aggregation also returns the lateness
    slopes of ``instalment_trend`` (``regr_slope`` skips rows without a
    payment day), so the table is scanned and shuffled once."""
    kept = inst.where((F.col("days_instalment") >= -horizon) & F.col("sk_id_curr").isNotNull())
    late = F.col("days_entry_payment") - F.col("days_instalment")
    dpd = F.greatest(late, F.lit(0.0))
    dbd = F.greatest(-late, F.lit(0.0))
    rows = kept.select(
        "sk_id_curr",
        "num_instalment_version",
        "amt_payment",
        F.when(F.col("amt_payment").isNull(), F.lit(None).cast("double"))
        .when(F.col("amt_instalment") == 0, F.lit(0.0))
        .otherwise(F.col("amt_payment") / F.col("amt_instalment"))
        .alias("perc"),
        (F.col("amt_instalment") - F.col("amt_payment")).alias("diff"),
        dpd.alias("dpd"),
        F.col("days_entry_payment").alias("_x"),
        F.greatest(late, F.lit(0.0)).alias("_late"),
        dbd.alias("dbd"),
        F.when(F.col("days_instalment") >= -400, dpd).otherwise(0.0).alias("dpd_400"),
        F.when(F.col("days_instalment") >= -800, dpd).otherwise(0.0).alias("dpd_800"),
    )
    return rows.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("num_instalment_version").alias("versions"),
        F.max("dpd").alias("dpd_max"),
        F.avg("dpd").alias("dpd_mean"),
        F.sum("dpd").alias("dpd_sum"),
        F.avg("dbd").alias("dbd_mean"),
        F.sum("dpd_400").alias("dpd_400_sum"),
        F.sum("dpd_800").alias("dpd_800_sum"),
        F.avg("perc").alias("perc_mean"),
        F.coalesce(F.sum("diff"), F.lit(0.0)).alias("diff_sum"),
        F.var_samp("diff").alias("diff_var"),
        F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("paid_sum"),
        *([F.regr_slope("_late", "_x").alias("dpd_slope"), F.regr_slope("_x", "_late").alias("reverse_slope")]
          if with_trend else []),
    )


def instalment_payment_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return instalment_rollup(Tables(spark, sf_dir).instalments)


INSTALMENT_PAYMENT_FEATURES_SQL = """
WITH k AS (
  SELECT *, CASE WHEN amt_payment IS NULL THEN NULL WHEN amt_instalment = 0 THEN 0.0 ELSE amt_payment / amt_instalment END perc,
    amt_instalment - amt_payment diff,
    CASE WHEN days_entry_payment IS NULL THEN 0.0 ELSE greatest(days_entry_payment - days_instalment, 0.0) END dpd,
    CASE WHEN days_entry_payment IS NULL THEN 0.0 ELSE greatest(days_instalment - days_entry_payment, 0.0) END dbd
  FROM instalments WHERE days_instalment >= -1100 AND sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, count(*) rows, count(DISTINCT num_instalment_version) versions,
  max(dpd) dpd_max, avg(dpd) dpd_mean, sum(dpd) dpd_sum, avg(dbd) dbd_mean,
  sum(CASE WHEN days_instalment >= -400 THEN dpd ELSE 0 END) dpd_400_sum,
  sum(CASE WHEN days_instalment >= -800 THEN dpd ELSE 0 END) dpd_800_sum,
  avg(perc) perc_mean, coalesce(sum(diff), 0) diff_sum, var_samp(diff) diff_var, coalesce(sum(amt_payment), 0) paid_sum
FROM k GROUP BY sk_id_curr
"""


def instalment_trend(inst: DataFrame, horizon: int = 1100) -> DataFrame:
    """Least-squares slope of days past due against payment day per applicant,
    plus the reverse orientation (payment day on days past due)."""
    rows = inst.where(
        (F.col("days_instalment") >= -horizon) & F.col("days_entry_payment").isNotNull() & F.col("sk_id_curr").isNotNull()
    ).select(
        "sk_id_curr",
        F.col("days_entry_payment").alias("x"),
        F.greatest(F.col("days_entry_payment") - F.col("days_instalment"), F.lit(0.0)).alias("dpd"),
    )
    return rows.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("dpd", "x").alias("dpd_slope"),
        F.regr_slope("x", "dpd").alias("reverse_slope"),
    )


def instalment_lateness_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return instalment_trend(Tables(spark, sf_dir).instalments)


INSTALMENT_LATENESS_TREND_SQL = """
WITH r AS (
  SELECT sk_id_curr, days_entry_payment x, greatest(days_entry_payment - days_instalment, 0.0) dpd
  FROM instalments WHERE days_instalment >= -1100 AND days_entry_payment IS NOT NULL AND sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, count(*) n,
  CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_slope(dpd, x) END dpd_slope,
  CASE WHEN var_pop(dpd) = 0 THEN NULL ELSE regr_slope(x, dpd) END reverse_slope
FROM r GROUP BY sk_id_curr
"""

# (child table, key column, parent table) pairs checked by the coverage report.
KEY_PAIRS = [
    ("bureau_loans", "sk_id_curr", "applicants"),
    ("bureau_months", "sk_id_bureau", "bureau_loans"),
    ("prior_applications", "sk_id_curr", "applicants"),
    ("balance_months", "sk_id_prev", "prior_applications"),
    ("instalments", "sk_id_prev", "prior_applications"),
]


def key_coverage(child: DataFrame, parent: DataFrame, key: str, child_name: str) -> DataFrame:
    """Keys a child table shares with, or misses from, its parent (one row)."""
    child_keys = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parent_keys = parent.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_in_parent", F.lit(True))
    both = child_keys.join(parent_keys, key, "full_outer")
    in_child = F.col("_rows").isNotNull()
    in_parent = F.col("_in_parent").isNotNull()
    return both.agg(
        F.count_if(in_child).alias("child_keys"),
        F.count_if(in_child & in_parent).alias("matched"),
        F.count_if(in_child & ~in_parent).alias("orphan"),
        F.coalesce(F.sum(F.when(in_child & ~in_parent, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(in_parent & ~in_child).alias("parent_without_child"),
    ).select(F.lit(child_name).alias("child"), F.lit(key).alias("parent_key"), "*")


def credit_key_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    out = None
    for child, key, parent in KEY_PAIRS:
        part = key_coverage(getattr(t, child), getattr(t, parent), key, child)
        out = part if out is None else out.unionByName(part)
    return out


CREDIT_KEY_COVERAGE_SQL = " UNION ALL ".join(
    f"""
SELECT '{child}' child, '{key}' parent_key,
  (SELECT count(DISTINCT {key}) FROM {child}) child_keys,
  (SELECT count(DISTINCT c.{key}) FROM {child} c WHERE c.{key} IN (SELECT {key} FROM {parent})) matched,
  (SELECT count(DISTINCT c.{key}) FROM {child} c WHERE c.{key} IS NOT NULL AND c.{key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) orphan,
  (SELECT count(*) FROM {child} c WHERE c.{key} IS NOT NULL AND c.{key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) orphan_rows,
  (SELECT count(DISTINCT p.{key}) FROM {parent} p WHERE p.{key} IS NOT NULL AND p.{key} NOT IN (SELECT {key} FROM {child} WHERE {key} IS NOT NULL)) parent_without_child
"""
    for child, key, parent in KEY_PAIRS
)


def _prefixed(df: DataFrame, prefix: str, key: str = "sk_id_curr") -> DataFrame:
    return df.select(key, *[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c != key])


def feature_matrix(t: Tables) -> DataFrame:
    """One wide row per kept applicant: raw application columns, the base
    features, every history roll-up (prefixed by its table) and cross-table
    ratios. Blocks absent for an applicant stay null."""
    apps = kept_applicants(t.applicants)
    raw = apps.select(
        "sk_id_curr", "target", "name_contract_type", "code_gender", "flag_own_car", "cnt_children",
        "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "name_income_type",
        "name_education_type", "occupation_type", "organization_type", "days_birth",
        "region_rating_client", "ext_source_2",
    )
    base = base_features(t.applicants)
    blocks = [
        _prefixed(bureau_loan_rollup(t.bureau_loans), "bur_"),
        _prefixed(bureau_month_rollup(t.bureau_loans, t.bureau_months), "bm_"),
        _prefixed(prior_application_rollup(t.prior_applications), "prev_"),
        _prefixed(balance_month_rollup(t.balance_months), "bal_"),
        _prefixed(instalment_rollup(t.instalments, with_trend=True), "ins_"),
    ]
    wide = raw.join(base, "sk_id_curr", "left")
    for block in blocks:
        wide = wide.join(block, "sk_id_curr", "left")
    return wide.select(
        "*",
        safe_div("bur_all_debt_sum", "amt_income_total").alias("x_bureau_debt_to_income"),
        safe_div("bur_active_credit_sum", "amt_credit").alias("x_bureau_active_to_credit"),
        safe_div("prev_all_credit_sum", "amt_credit").alias("x_prior_credit_to_credit"),
        safe_div("ins_paid_sum", "amt_credit").alias("x_paid_to_credit"),
        safe_div("ins_diff_sum", "amt_annuity").alias("x_shortfall_to_annuity"),
    )


def applicant_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feature_matrix(Tables(spark, sf_dir))


# Contract states of monthly balance rows, each counted in its own column;
# any other value is counted under ``other``.
BALANCE_STATUSES = ["Active", "Completed", "Demand", "Returned to the store", "Signed"]


def balance_status_rollup(balance: DataFrame, statuses=BALANCE_STATUSES) -> DataFrame:
    """Monthly balance rows per contract status for each applicant, zero
    filled, in one conditional aggregation (exact repeats count once)."""
    rows = balance.distinct().where(F.col("sk_id_curr").isNotNull())
    status = F.col("name_contract_status")
    names = [re.sub(r"[^a-z0-9]+", "_", s.lower()).strip("_") for s in statuses]
    counts = [F.count_if(status == s).alias(n) for s, n in zip(statuses, names)]
    other = F.count_if(~F.coalesce(status.isin(statuses), F.lit(False))).alias("other")
    agg = rows.groupBy("sk_id_curr").agg(F.count(F.lit(1)).alias("months"), *counts, other)
    return agg.withColumn("completed_share", F.col("completed") / F.col("months"))


def balance_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return balance_status_rollup(Tables(spark, sf_dir).balance_months)


BALANCE_STATUS_COUNTS_SQL = """
SELECT sk_id_curr, count(*) "months",
  count(*) FILTER (WHERE name_contract_status = 'Active') active,
  count(*) FILTER (WHERE name_contract_status = 'Completed') completed,
  count(*) FILTER (WHERE name_contract_status = 'Demand') demand,
  count(*) FILTER (WHERE name_contract_status = 'Returned to the store') returned_to_the_store,
  count(*) FILTER (WHERE name_contract_status = 'Signed') signed,
  count(*) FILTER (WHERE name_contract_status IS NULL OR name_contract_status NOT IN
    ('Active', 'Completed', 'Demand', 'Returned to the store', 'Signed')) other,
  count(*) FILTER (WHERE name_contract_status = 'Completed') / count(*) completed_share
FROM (SELECT DISTINCT * FROM balance_months) WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""
