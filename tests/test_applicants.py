import bisect
import math

import pytest
from pyspark.sql import functions as F

from ledgerfold.functions.stats import chi2_sf
from ledgerfold.plans import applicants as A
from ledgerfold.sources.tables import Tables
from tests.conftest import duck_for
from tests.oracle import assert_matches_sql

CASES = [
    (A.applicant_oversample, A.APPLICANT_OVERSAMPLE_SQL),
    (A.applicant_class_weights, A.APPLICANT_CLASS_WEIGHTS_SQL),
    (A.default_rate_by_category, A.DEFAULT_RATE_BY_CATEGORY_SQL),
    (A.applicant_column_profile, A.APPLICANT_COLUMN_PROFILE_SQL),
    (A.sparse_constant_columns, A.SPARSE_CONSTANT_COLUMNS_SQL),
    (A.applicant_describe_by_target, A.APPLICANT_DESCRIBE_BY_TARGET_SQL),
    (A.applicant_correlations, A.APPLICANT_CORRELATIONS_SQL),
    (A.ext_score_group_impute, A.EXT_SCORE_GROUP_IMPUTE_SQL),
    (A.applicant_label_codes, A.APPLICANT_LABEL_CODES_SQL),
    (A.misclassified_review_table, A.MISCLASSIFIED_REVIEW_TABLE_SQL),
    (A.default_binary_report, A.DEFAULT_BINARY_REPORT_SQL),
    (A.default_roc_by_segment, A.DEFAULT_ROC_BY_SEGMENT_SQL),
    (A.default_best_f1_threshold, A.DEFAULT_BEST_F1_THRESHOLD_SQL),
    (A.default_prediction_blend, A.DEFAULT_PREDICTION_BLEND_SQL),
    (A.default_prediction_switch, A.DEFAULT_PREDICTION_SWITCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_applicants_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_stratified_folds_laws(spark, sf_dir):
    f = A.applicant_stratified_folds(spark, sf_dir)
    train = Tables(spark, sf_dir).applicants.where("target IS NOT NULL").count()
    assert f.count() == train == f.select("sk_id_curr").distinct().count()
    spread = f.groupBy("target", "fold").count().groupBy("target").agg((F.max("count") - F.min("count")).alias("d"))
    assert all(r.d <= 1 for r in spread.collect())
    again = A.default_folds(Tables(spark, sf_dir).applicants.repartition(3))
    assert sorted(map(tuple, f.collect())) == sorted(map(tuple, again.collect()))
    other = A.default_folds(Tables(spark, sf_dir).applicants, seed=9)
    assert sorted(map(tuple, f.collect())) != sorted(map(tuple, other.collect()))


def test_dev_sample_exact_sizes(spark, sf_dir):
    apps = Tables(spark, sf_dir).applicants
    s = A.dev_sample(apps, {1: 20, 0: 100}, review=5, seed=3)
    got = {(r.target, r.in_review): r["count"] for r in s.groupBy("target", "in_review").count().collect()}
    assert got == {(1, 1): 5, (1, 0): 15, (0, 1): 5, (0, 0): 95}
    assert s.select("sk_id_curr").distinct().count() == 120
    full = A.applicant_dev_sample(spark, sf_dir)
    sizes = {r.target: r["count"] for r in apps.where("target IS NOT NULL").groupBy("target").count().collect()}
    assert full.count() == min(5000, sizes[1]) + min(50000, sizes[0])


def test_chi_square_matches_direct_computation(spark, sf_dir):
    row = A.gender_default_chi_square(spark, sf_dir).first()
    con = duck_for(sf_dir)
    cells = con.execute(
        "SELECT code_gender, target, count(*) FROM applicants WHERE target IS NOT NULL GROUP BY 1, 2").fetchall()
    genders = sorted({c[0] for c in cells})
    obs = {(g, t): 0 for g in genders for t in (0, 1)}
    for g, t, n in cells:
        obs[(g, t)] = n
    n = sum(obs.values())
    rt = {g: obs[(g, 0)] + obs[(g, 1)] for g in genders}
    ct = {t: sum(obs[(g, t)] for g in genders) for t in (0, 1)}
    c = 0.5 if len(genders) == 2 else 0.0
    chi2 = sum((abs(obs[(g, t)] - rt[g] * ct[t] / n) - c) ** 2 / (rt[g] * ct[t] / n) for g in genders for t in (0, 1))
    assert row.genders == len(genders) and row.n == n and row.dof == len(genders) - 1
    assert math.isclose(row.chi2, chi2, rel_tol=1e-9)
    assert math.isclose(row.p_value, chi2_sf(chi2, len(genders) - 1), rel_tol=1e-9)


def test_chi2_tail_known_values():
    assert math.isclose(chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-12)
    assert math.isclose(chi2_sf(1.0, 1), math.erfc(math.sqrt(0.5)), rel_tol=1e-9)
    assert math.isclose(chi2_sf(30.0, 3), 1.380e-06, rel_tol=1e-3)


def test_one_hot_shares_schema_and_flags(spark, sf_dir):
    oh = A.applicant_one_hot(spark, sf_dir)
    assert oh.count() == Tables(spark, sf_dir).applicants.count()
    cols = [c for c in oh.columns if c.startswith("code_gender__")]
    assert cols and oh.select(sum(F.col(c) for c in cols).alias("s")).distinct().collect()[0].s == 1
    assert all(c == c.lower() and all(ch.isalnum() or ch == "_" for ch in c) for c in oh.columns)


def test_split_drift_against_plain_counts(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        table = Tables(spark, folder).applicants
        rows = table.collect()
        got = {r.column_name: r for r in A.split_drift(table).collect()}
        assert set(got) == set(table.columns) - {"sk_id_curr", "target"}
        for name, r in got.items():
            sides = [[x[name] for x in rows if (x.target is None) == test] for test in (False, True)]
            a, b = ([v for v in side if v is not None] for side in sides)
            assert math.isclose(r.train_null_share, 1 - len(a) / len(sides[0]), abs_tol=1e-9)
            assert math.isclose(r.test_null_share, 1 - len(b) / len(sides[1]), abs_tol=1e-9)
            values = set(a + b)
            if isinstance(next(iter(values)), str):
                want = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in values) / 2
            else:
                want = max(abs(bisect.bisect(sorted_a, v) / len(a) - bisect.bisect(sorted_b, v) / len(b))
                           for sorted_a, sorted_b in [(sorted(a), sorted(b))] for v in values)
            assert math.isclose(r.distance, want, abs_tol=1e-9), name


def test_split_drift_is_symmetric_and_handles_empty_sides(spark):
    rows = [(1, 1, 5.0, "a"), (2, 0, 7.0, None), (3, None, 7.0, "b"), (4, None, None, "b")]
    df = spark.createDataFrame(rows, "sk_id_curr bigint, target int, x double, s string")
    swapped = df.withColumn("target", F.when(F.col("target").isNull(), 1))
    one, two = ({r.column_name: r.distance for r in A.split_drift(d).collect()} for d in (df, swapped))
    assert one == two == {"x": 0.5, "s": 1.0}
    assert {tuple(r)[1:] for r in A.split_drift(df.limit(0)).collect()} == {(None, None, None)}
    assert {r.distance for r in A.split_drift(df.where("target is null")).collect()} == {None}
