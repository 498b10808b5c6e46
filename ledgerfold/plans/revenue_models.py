"""Future visitor revenue: monthly snapshots, a revenue regressor, a
two-stage variant, and predictions for the latest window.

Snapshots come from ``sessions.revenue_snapshots`` (one scan for all start
months). The most recent complete snapshot is held out for validation.
Predictions are shrunk toward zero by a factor chosen on the training
snapshots, because most visitors never buy and an all-zero prediction is a
strong baseline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.models import oof_scores, positive_probability
from ledgerfold.operators.quantiles import exact_quantiles
from ledgerfold.plans.sessions import revenue_snapshots, snapshot_starts
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sessions import total, visit_date, write_flat_sessions
from ledgerfold.sources.sinks import log_run, materialize, run_dir, write_csv
from ledgerfold.sources.tables import Tables

FEATURES = ["sessions", "hits_sum", "revenue_log_past"]
SHRINK_GRID = [i / 10 for i in range(11)]


def window_rows(sessions: DataFrame, start: dt.date, days: int = 168) -> DataFrame:
    """Feature-window aggregates for one start date (the scoring window)."""
    d = visit_date()
    end = start + dt.timedelta(days=days - 1)
    rows = sessions.distinct().where(d.between(F.lit(start), F.lit(end))).select(
        "full_visitor_id", F.coalesce(total("hits"), F.lit(0).cast("bigint")).alias("_h"),
        F.coalesce(total("transactionRevenue"), F.lit(0).cast("bigint")).alias("_r"),
    )
    return rows.groupBy("full_visitor_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_h").cast("bigint").alias("hits_sum"),
        F.log1p(F.sum("_r").cast("double")).alias("revenue_log_past"),
    )


def _rmse(df: DataFrame, pred: str) -> float:
    return df.agg(F.sqrt(F.avg((F.col("target") - F.col(pred)) ** 2))).first()[0]


def forecast(sessions: DataFrame, seed: int = 0) -> DataFrame:
    spark = sessions.sparkSession
    out = run_dir(spark, "visitor_revenue_forecast")
    write_flat_sessions(sessions, f"{out}/flat_sessions")
    snaps = materialize(revenue_snapshots(sessions), f"{out}/snapshots")
    starts = sorted(r[0] for r in snaps.select("start_date").distinct().collect())
    holdout = starts[-1]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(snaps.where(F.col("start_date") < F.lit(holdout)))
    valid = assembler.transform(snaps.where(F.col("start_date") == F.lit(holdout)))
    model = RandomForestRegressor(labelCol="target", numTrees=60, maxDepth=6, minInstancesPerNode=20, seed=seed, cacheNodeIds=True).fit(train)
    fitted = model.transform(train)
    best_a = min(SHRINK_GRID, key=lambda a: (_rmse(fitted.withColumn("_p", F.col("prediction") * a), "_p"), a))
    scored_valid = model.transform(valid).withColumn("_p", F.greatest(F.col("prediction") * best_a, F.lit(0.0)))
    valid_rmse = _rmse(scored_valid, "_p")
    zero_rmse = _rmse(scored_valid.withColumn("_z", F.lit(0.0)), "_z")
    log_run(spark, "visitor_revenue_forecast", [{"holdout_start": str(holdout), "rmse": valid_rmse,
                                                 "zero_rmse": zero_rmse, "shrink": best_a}], {"model": "random_forest"})
    last = sessions.agg(F.max(visit_date())).first()[0]
    month = dt.date(2016, 8, 1)
    score_start = month
    while month + dt.timedelta(days=167) <= last:
        score_start = month
        month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    scoring = assembler.transform(window_rows(sessions, score_start))
    preds = model.transform(scoring).select(
        "full_visitor_id", F.greatest(F.col("prediction") * best_a, F.lit(0.0)).alias("prediction")
    )
    write_csv(preds, f"{out}/predictions")
    return preds


def visitor_revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    return forecast(Tables(spark, sf_dir).web_sessions)


VISITOR_FOLDS = 5


def two_stage(sessions: DataFrame, seed: int = 0) -> DataFrame:
    """First stage: probability that a visitor buys in the label window;
    second stage: log revenue regressed on the features plus that
    probability. Both are fitted on training snapshots, where the probabilities
    are out of fold, with all snapshots of a visitor in one fold. Returns holdout
    snapshot rows with both predictions and the label."""
    snaps = revenue_snapshots(sessions).withColumn("buys", (F.col("target") > 0).cast("int"))
    starts = sorted(r[0] for r in snaps.select("start_date").distinct().collect())
    holdout = starts[-1]
    fold = F.when(F.col("start_date") < F.lit(holdout), F.pmod(F.xxhash64("full_visitor_id"), F.lit(VISITOR_FOLDS)).cast("int"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        snaps.withColumn("row", F.concat_ws("|", "start_date", "full_visitor_id")).withColumn("fold", fold))
    scores, _ = oof_scores(
        rows, "row", "buys", "fold", lambda: RandomForestClassifier(labelCol="buys", numTrees=60, maxDepth=6, seed=seed, cacheNodeIds=True), VISITOR_FOLDS,
        positive_probability)
    staged = cut_lineage(rows.drop("features").join(scores.select("row", F.col("score").alias("buy_probability")), "row"))
    second = VectorAssembler(inputCols=FEATURES + ["buy_probability"], outputCol="features").transform(staged)
    reg = RandomForestRegressor(labelCol="target", numTrees=60, maxDepth=6, seed=seed, cacheNodeIds=True).fit(second.where("fold is not null"))
    out = reg.transform(second.where("fold is null"))
    return out.select("start_date", "full_visitor_id", "buy_probability",
                      F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"), "target")


def revenue_two_stage_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return two_stage(Tables(spark, sf_dir).web_sessions)


CUTOFF_PERCENTILES = range(20, 100)


def out_of_fold_revenue(snapshots: DataFrame, k: int = VISITOR_FOLDS, seed: int = 0) -> DataFrame:
    """Every snapshot row with a revenue prediction from a model that never saw its visitor."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        snapshots.withColumn("row", F.concat_ws("|", "start_date", "full_visitor_id"))
        .withColumn("fold", F.pmod(F.xxhash64("full_visitor_id"), F.lit(k)).cast("int")))
    scores, _ = oof_scores(
        rows, "row", "target", "fold", lambda: RandomForestRegressor(labelCol="target", numTrees=60, maxDepth=6, minInstancesPerNode=20, seed=seed, cacheNodeIds=True), k,
        lambda df: df.withColumn("score", F.greatest(F.col("prediction"), F.lit(0.0))))
    return rows.select("row", "start_date", "full_visitor_id", "target").join(scores.select("row", F.col("score").alias("prediction")), "row").drop("row")


def cutoff_errors(predictions: DataFrame, percentiles=CUTOFF_PERCENTILES) -> tuple[DataFrame, float | None]:
    """Error of setting predictions below each percentile to zero, and the error without any cutoff.

    Predictions are counted and their squared errors summed between neighbouring cutoffs,
    in one pass; running sums over these few rows then give every cutoff's figures.
    """
    spark = predictions.sparkSession
    found = exact_quantiles(predictions, "prediction", [p / 100 for p in percentiles])
    cutoffs = [found[p / 100] for p in percentiles]
    passed = F.size(F.filter(F.array(*[F.lit(c).cast("double") for c in cutoffs]), lambda c: c <= F.col("prediction")))
    parts = {r["passed"]: r for r in predictions.groupBy(passed.alias("passed")).agg(
        F.count("*").alias("n"), F.sum((F.col("prediction") - F.col("target")) ** 2).alias("kept"), F.sum(F.col("target") ** 2).alias("zeroed")).collect()}
    n = sum(r["n"] for r in parts.values())
    rows = []
    for p, cutoff in zip(percentiles, cutoffs):
        if not n:
            rows.append((p, None, 0, None))
            continue
        reached = sum(c <= cutoff for c in cutoffs)  # equal cutoffs have equal figures
        below = [r for i, r in parts.items() if i < reached]
        error = sum(r["zeroed"] for r in below) + sum(r["kept"] for i, r in parts.items() if i >= reached)
        rows.append((p, cutoff, sum(r["n"] for r in below), (error / n) ** 0.5))
    best = min(rows, key=lambda r: (r[3] or 0.0, r[0]))[0]
    plain = (sum(r["kept"] for r in parts.values()) / n) ** 0.5 if n else None
    return spark.createDataFrame([(*r, int(r[0] == best)) for r in rows], "percentile int, threshold double, zeroed bigint, rmse double, chosen int"), plain


def cutoff_search(sessions: DataFrame, seed: int = 0) -> DataFrame:
    """Which share of the smallest revenue predictions to set to zero, judged on unseen visitors."""
    spark = sessions.sparkSession
    out = run_dir(spark, "revenue_cutoff_search")
    snapshots = materialize(revenue_snapshots(sessions), f"{out}/snapshots")
    predictions = materialize(out_of_fold_revenue(snapshots, seed=seed), f"{out}/predictions")
    table, plain = cutoff_errors(predictions)
    log_run(spark, "revenue_cutoff_search", [{"rmse_without_cutoff": plain}], {"seed": seed, "folds": VISITOR_FOLDS})
    return table


def revenue_cutoff_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cutoff_search(Tables(spark, sf_dir).web_sessions)


__all__ = ["cutoff_search", "forecast", "two_stage", "snapshot_starts"]
