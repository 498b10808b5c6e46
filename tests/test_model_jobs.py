"""Row coverage and protocol of the model jobs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerfold.operators.neighbors import knn
from ledgerfold.plans import card_models, default_models, masks, revenue_models, sessions
from ledgerfold.sources.sinks import WORK_DIR_SETTING
from ledgerfold.sources.tables import read_table


@pytest.mark.parametrize("job", [default_models.contract_type_segment_models, default_models.default_stacked_scores])
def test_every_applicant_is_scored(spark, sf_dir, job):
    got = job(spark, sf_dir).select("sk_id_curr", "score").collect()
    ids = [r[0] for r in read_table(spark, sf_dir, "applicants").select("sk_id_curr").collect()]
    assert sorted(r.sk_id_curr for r in got) == sorted(ids)
    assert all(0 <= r.score <= 1 for r in got)


def test_two_stage_scores_the_holdout(spark, sf_dir):
    got = revenue_models.revenue_two_stage_model(spark, sf_dir)
    assert got.select("start_date").distinct().count() == 1
    assert got.where(~F.col("buy_probability").between(0, 1) | (F.col("prediction") < 0)).count() == 0
    assert got.count() == got.select("full_visitor_id").distinct().count() > 0


def test_far_points_all_get_neighbours(spark):
    rows = [(i, float(10 ** (i % 12)) * (-1) ** i, 1.0) for i in range(40)]
    points = spark.createDataFrame(rows, "id bigint, x double, value double")
    got = knn(points, points.select("id", "x"), "id", ["x"], 3, "value", exclude_self=True).collect()
    assert len(got) == 40 and all(len(r.neighbors) == 3 for r in got)


def test_jobs_write_their_files(spark, sf_dir, tmp_path):
    spark.conf.set(WORK_DIR_SETTING, str(tmp_path))
    try:
        photos = masks.photo_top_classes(spark, sf_dir).count()
        small = masks.mask_small_removal(spark, sf_dir).count()
        flat = sessions.session_json_flatten(spark, sf_dir).count()
    finally:
        spark.conf.unset(WORK_DIR_SETTING)

    def written(job, part):
        return os.path.join(tmp_path, job, os.listdir(tmp_path / job)[0], part)

    csv = spark.read.option("header", True).csv(written("photo_top_classes", "predictions"))
    assert csv.count() == photos and all(len(v.split(".")[1]) == 6 for v in csv.first()[1:])
    assert spark.read.option("header", True).csv(written("mask_small_removal", "submission")).count() == small
    assert spark.read.parquet(written("session_json_flatten", "sessions")).count() == flat == read_table(spark, sf_dir, "web_sessions").count()


def test_cutoff_errors_follow_from_the_predictions(spark):
    rows = [(i % 7 / 10, 0.0 if i % 5 else 1.0) for i in range(90)]
    got, plain = revenue_models.cutoff_errors(spark.createDataFrame(rows, "prediction double, target double"))
    got = got.orderBy("percentile").collect()
    assert [r.percentile for r in got] == list(range(20, 100)) and sum(r.chosen for r in got) == 1
    assert math.isclose(plain, np.sqrt(np.mean([(p - t) ** 2 for p, t in rows])))
    for r in got:
        assert math.isclose(r.threshold, np.percentile([p for p, _ in rows], r.percentile), abs_tol=1e-12)
        assert r.zeroed == sum(p < r.threshold for p, _ in rows)
        assert math.isclose(r.rmse, np.sqrt(np.mean([((p if p >= r.threshold else 0) - t) ** 2 for p, t in rows])))
    best = min(got, key=lambda r: (r.rmse, r.percentile))
    assert best.chosen == 1


def test_cutoff_search_and_feature_sweep(spark, sf_dir):
    cutoffs = revenue_models.revenue_cutoff_search(spark, sf_dir).orderBy("percentile").collect()
    assert len(cutoffs) == 80 and all(a.threshold <= b.threshold and a.zeroed <= b.zeroed for a, b in zip(cutoffs, cutoffs[1:]))
    sweep = card_models.card_feature_count_sweep(spark, sf_dir).orderBy("n").collect()
    assert [(r.n, len(r.features)) for r in sweep] == [(n, n) for n in (5, 10, 15, 16)] and sum(r.chosen for r in sweep) == 1
    assert all(a.features == b.features[: a.n] for a, b in zip(sweep, sweep[1:]))
    assert min(r.rmse for r in sweep) == next(r.rmse for r in sweep if r.chosen)
