"""Boosted trees with early stopping, on rows made up for the tests and on the credit tables."""

import os
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from ledgerfold.operators.boosting import fit_boosted
from ledgerfold.plans import default_models
from ledgerfold.sources.sinks import WORK_DIR_SETTING
from ledgerfold.sources.tables import Tables


def table(spark, label, n=1500):
    pick = random.Random(7)
    rows = [(i, x, y, float(label(x, y, pick))) for i in range(n) for x, y in [(pick.random(), pick.random())]]
    df = spark.createDataFrame(rows, "id int, x double, y double, label double")
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df).checkpoint()


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))


def test_boosting_stops_on_noise(spark):
    model = fit_boosted(table(spark, lambda x, y, pick: pick.random() < 0.3, 600), "id", "label", most_rounds=40, patience=3)
    assert len(model.watched_auc) == len(model.trees) + 3 < 40


def test_rows_of_one_label_and_no_rows(spark):
    rows = table(spark, lambda x, y, pick: 0, 50)
    assert 0 < fit_boosted(rows, "id", "label").score(rows).agg(F.max("score")).first()[0] < 0.05
    assert fit_boosted(rows.limit(0), "id", "label").score(rows).agg(F.max("score")).first()[0] == 0.5


def test_more_rounds_do_not_read_the_rows_again(spark):
    rows, read = table(spark, lambda x, y, pick: pick.random() < x, 300), []
    for rounds in (2, 5):
        seen = spark.sparkContext.accumulator(0)

        def counted(label, seen=seen):
            seen.add(1)
            return label

        model = fit_boosted(rows.withColumn("label", F.udf(counted, "double")("label")), "id", "label", most_rounds=rounds, patience=9)
        assert len(model.watched_auc) == rounds
        read.append(seen.value)
    assert read[0] == read[1] > 0


def test_every_applicant_gets_both_scores(spark, odd_dir, tmp_path):
    spark.conf.set(WORK_DIR_SETTING, str(tmp_path))
    try:
        got = default_models.default_boosted_scores(spark, odd_dir).collect()
    finally:
        spark.conf.unset(WORK_DIR_SETTING)
    rows = {r.sk_id_curr: r.target for r in Tables(spark, odd_dir).applicants.collect()}
    assert sorted(r.sk_id_curr for r in got) == sorted(rows)
    assert all(0 <= r.boosted <= 1 and 0 <= r.forest <= 1 for r in got)
    assert all((r.split, r.fold is None) == (("test", True) if rows[r.sk_id_curr] is None else ("train", False)) for r in got)
    run = next(d for d in (tmp_path / "default_boosted_scores").iterdir() if d.name != "run_log")
    assert spark.read.option("header", True).csv(os.path.join(run, "predictions")).count() == sum(t is None for t in rows.values())
    assert spark.read.parquet(os.path.join(run, "folds")).count() == sum(t is not None for t in rows.values())
