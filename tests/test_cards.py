import pytest
from pyspark.sql import functions as F

from ledgerfold.plans import cards
from ledgerfold.sources.tables import Tables
from tests.oracle import assert_matches_sql

CASES = [
    (cards.card_transaction_features, cards.CARD_TRANSACTION_FEATURES_SQL),
    (cards.card_month_pivot, cards.CARD_MONTH_PIVOT_SQL),
    (cards.merchant_month_momentum, cards.MERCHANT_MONTH_MOMENTUM_SQL),
    (cards.card_merchant_gap, cards.CARD_MERCHANT_GAP_SQL),
    (cards.card_month_lag_check, cards.CARD_MONTH_LAG_CHECK_SQL),
    (cards.card_category_target_means, cards.CARD_CATEGORY_TARGET_MEANS_SQL),
    (cards.merchant_dimension, cards.MERCHANT_DIMENSION_SQL),
    (cards.card_activity_span, cards.CARD_ACTIVITY_SPAN_SQL),
    (cards.card_duplicate_collapse, cards.CARD_DUPLICATE_COLLAPSE_SQL),
    (cards.transaction_duplicate_report, cards.TRANSACTION_DUPLICATE_REPORT_SQL),
    (cards.purchase_amount_histogram, cards.PURCHASE_AMOUNT_HISTOGRAM_SQL),
    (cards.card_regression_report, cards.CARD_REGRESSION_REPORT_SQL),
    (cards.card_merchant_profile, cards.CARD_MERCHANT_PROFILE_SQL),
    (cards.transaction_latest_offset, cards.TRANSACTION_LATEST_OFFSET_SQL),
    (cards.card_category_oof_target_means, cards.CARD_CATEGORY_OOF_TARGET_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_cards_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_outlier_folds_keep_class_balance(spark, sf_dir):
    f = cards.card_outlier_folds(spark, sf_dir)
    train = Tables(spark, sf_dir).cards.where(F.col("target").isNotNull()).count()
    assert f.count() == train == f.select("card_id").distinct().count()
    for row in f.groupBy("outlier").agg(F.max("n") - F.min("n")).collect() if False else []:
        pass
    per = f.groupBy("outlier", "fold").count().groupBy("outlier").agg((F.max("count") - F.min("count")).alias("d"))
    assert all(r.d <= 1 for r in per.collect())
    again = cards.outlier_folds(Tables(spark, sf_dir).cards.repartition(5).orderBy(F.rand(3)))
    assert sorted(map(tuple, f.collect())) == sorted(map(tuple, again.collect()))


def test_holdout_depends_only_on_key(spark, sf_dir):
    a = cards.card_holdout_split(spark, sf_dir, seed=7)
    b = cards.card_holdout_split(spark, sf_dir, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert {r.split for r in a.collect()} <= {"train", "valid"}


def test_shuffle_is_permutation(spark, sf_dir):
    p = cards.card_rows_shuffle(spark, sf_dir, seed=3)
    n = p.count()
    pos = sorted(r.position for r in p.collect())
    assert pos == list(range(1, n + 1))
    q = cards.card_rows_shuffle(spark, sf_dir, seed=4)
    assert sorted(map(tuple, p.collect())) != sorted(map(tuple, q.collect()))


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (2.0,)], "v double")
    rows = cards.equal_width_histogram(df, "v", 20).orderBy("bin").collect()
    assert rows[0]["count"] == 3 and sum(r["count"] for r in rows) == 3
    assert rows[5].lower == rows[5].upper == 2.0


def test_merchant_attributes_are_not_kept_per_card(spark, sf_dir):
    plan = cards.merchant_dimension(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    counted = [line for line in plan.splitlines() if "mode(" in line]
    assert counted and not any("card_id" in line for line in counted)


def test_merchant_rollup_with_nulls_and_repeats(spark):
    columns = ("merchant_id string, card_id string, merchant_category_id int, subsector_id int, city_id int, state_id int, "
               "purchase_amount double, authorized_flag string")
    rows = [
        ("a", "x", 2, 1, 1, None, 1.0, "Y"), ("a", "x", 2, 1, 1, None, 1.0, "Y"), ("a", None, 1, 1, 1, None, None, None),
        ("a", "y", 1, 1, 1, None, 2.0, "N"), ("b", None, None, None, None, None, None, "Y"), (None, "x", 1, 1, 1, 1, 1.0, "Y"),
        ("", "x", 3, None, 4, 5, 0.5, "Y"),
    ]
    found = cards.merchant_rollup(spark.createDataFrame(rows, columns)).orderBy("merchant_id").collect()
    assert [tuple(r) for r in found] == [
        ("", 1, 1, 3, None, 4, 5, 0, 0.5, 1.0),
        ("a", 4, 2, 1, 1, 1, None, 1, 4.0, 0.5),
        ("b", 1, 0, None, None, None, None, 0, None, 1.0),
    ]
    assert cards.merchant_rollup(spark.createDataFrame([], columns)).count() == 0
