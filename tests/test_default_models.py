import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ledgerfold.operators.models import oof_scores
from ledgerfold.plans import default_models as M
from ledgerfold.sources.tables import Tables


def test_calibration_mean_matches_target_and_is_monotone(spark, sf_dir):
    apps = Tables(spark, sf_dir).applicants
    out = M.score_calibration(spark, sf_dir)
    fit = out.join(apps.where("target IS NOT NULL").select("sk_id_curr", "target"), "sk_id_curr")
    m = fit.agg(F.avg("calibrated"), F.avg("target")).first()
    assert abs(m[0] - m[1]) < 1e-4
    pts = sorted((r.raw, r.calibrated) for r in out.collect())
    slopes = {np.sign(b[1] - a[1]) for a, b in zip(pts, pts[1:]) if b[0] > a[0]}
    assert len(slopes - {0.0}) <= 1


def test_pca_ratios_sum_to_one(spark, sf_dir):
    rows = M.applicant_pca(spark, sf_dir).orderBy("component").collect()
    assert [r.component for r in rows] == list(range(1, 7))
    assert abs(sum(r.explained_ratio for r in rows) - 1) < 1e-9
    assert all(a.explained_ratio >= b.explained_ratio for a, b in zip(rows, rows[1:]))
    assert abs(rows[-1].cumulative - 1) < 1e-9


def test_kmeans_laws(spark, sf_dir):
    out = M.applicant_kmeans_clusters(spark, sf_dir)
    z, _ = M.standardized(Tables(spark, sf_dir).applicants, M.PCA_COLUMNS)
    pdf = z.join(out, "sk_id_curr").toPandas()
    x = pdf[M.PCA_COLUMNS].to_numpy()
    labels = pdf["cluster"].to_numpy()
    assert set(labels) == set(range(8))
    cents = np.array([x[labels == k].mean(axis=0) for k in range(8)])
    d = np.sqrt(((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    assert np.allclose(own, pdf["distance"].to_numpy(), atol=1e-9)
    assert (own ** 2).sum() <= ((x - x.mean(axis=0)) ** 2).sum()


def test_saved_model_survives_missing_and_extra_columns(spark, sf_dir):
    apps = Tables(spark, sf_dir).applicants
    pipe, fields = M.scoring_pipeline(apps)
    model = pipe.fit(apps.where("target IS NOT NULL"))
    from ledgerfold.operators.models import align_columns, positive_probability
    table = apps.drop("amt_annuity").withColumn("unexpected", F.lit("x"))
    aligned = align_columns(table, [("sk_id_curr", "bigint")] + fields)
    scored = positive_probability(model.transform(aligned)).select("sk_id_curr", "score")
    assert scored.count() == apps.count()
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    full = M.saved_model_apply(spark, sf_dir)
    assert full.count() == apps.count()


def test_cross_validation_report_shape(spark, sf_dir):
    rows = M.default_cross_validation_report(spark, sf_dir).collect()
    folds = [r for r in rows if r.fold is not None]
    mean = [r for r in rows if r.fold is None][0]
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert abs(mean.valid_auc - np.mean([r.valid_auc for r in folds])) < 1e-12


def test_default_scoring_covers_every_kept_applicant(spark, sf_dir):
    out = M.applicant_default_scoring(spark, sf_dir)
    kept = Tables(spark, sf_dir).applicants.where(~F.col("code_gender").eqNullSafe("XNA"))
    assert out.count() == kept.count() == out.select("sk_id_curr").distinct().count()
    assert out.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert out.where("(split = 'test') <> (fold IS NULL)").count() == 0


def test_nearest_centre_computes_each_distance_once(spark):
    """Eight centres once took eight nested comparisons, which repeated the distances over and over."""
    nearest, distance = M._nearest(["x"], np.array([[float(i)] for i in range(8)]))
    row = spark.range(1).select(F.lit(2.5).alias("x")).select(nearest.alias("k"), distance.alias("d"))
    assert row.first() == (2, 0.5)  # the first of two equally near centres
    assert str(nearest).lower().count("sqrt") == 8


def test_scores_out_of_fold_are_stored(spark):
    """Readers of the scores must not apply all models again."""
    rows = spark.createDataFrame([(i, i % 2, i % 3 if i < 50 else None, Vectors.dense([float(i % 2), float(i)])) for i in range(60)],
                                 ["id", "y", "fold", "features"])
    scores, _ = oof_scores(rows, "id", "y", "fold", lambda: M.forest(trees=2, depth=2).setLabelCol("y"), 3, M.positive_probability)
    assert scores.count() == 60
    assert "UDF" not in scores._jdf.queryExecution().optimizedPlan().toString()
