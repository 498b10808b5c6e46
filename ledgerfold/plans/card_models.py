"""Card loyalty-score models: out-of-fold regression, greedy forward
feature selection and a random-subspace ensemble for stacking.

The per-card feature table joins roll-ups that are each one aggregation of
the transactions keyed by card; it is written once and every model reads
the stored rows. Folds keep the share of outlier cards (target < -30).
"""

from __future__ import annotations

import random

from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.metrics import rmse_value
from ledgerfold.operators.models import feature_pipeline, fill_numeric, numeric_columns, oof_scores
from ledgerfold.plans.cards import activity_span, card_rollup, merchant_momentum, month_pivot, outlier_folds
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sinks import log_run, materialize, run_dir, write_csv
from ledgerfold.sources.tables import Tables

KEY, LABEL = "card_id", "target"


def card_feature_table(t: Tables) -> DataFrame:
    """One row per card: transaction roll-ups, monthly pivot, merchant
    momentum and activity span, plus the card's own features and target."""
    cards, tx = t.cards, t.card_transactions
    base = card_rollup(cards, tx).drop("h_first", "h_last")
    pivot = month_pivot(tx)
    momentum = merchant_momentum(tx)
    span = activity_span(cards, tx).select(KEY, "span_days", "recency_days", "tenure_days", "per_30_days")
    return (
        base.join(pivot, KEY, "left").join(momentum, KEY, "left").join(span, KEY, "left")
        .join(cards.select(KEY, LABEL), KEY, "left")
    )


def prediction_of(df: DataFrame) -> DataFrame:
    return df.withColumn("score", F.col("prediction"))


def card_scores(t: Tables, k: int = 5, seed: int = 0) -> DataFrame:
    spark = t.spark
    out = run_dir(spark, "card_score_regression")
    table = materialize(card_feature_table(t), f"{out}/features")
    folds = materialize(outlier_folds(t.cards, k, seed), f"{out}/folds")
    rows = table.join(folds.select(KEY, "fold"), KEY, "left")
    numeric = numeric_columns(rows, (KEY, LABEL, "fold"))
    filled = fill_numeric(rows, numeric)
    prepared = cut_lineage(feature_pipeline(numeric, []).fit(filled).transform(filled).select(KEY, LABEL, "fold", "features"))

    def forest():
        return RandomForestRegressor(labelCol=LABEL, numTrees=100, maxDepth=6, minInstancesPerNode=20, seed=seed,
                                     featureSubsetStrategy="onethird")

    scores, _ = oof_scores(prepared, KEY, LABEL, "fold", forest, k, prediction_of)
    scores = materialize(scores, f"{out}/scores")
    labelled = scores.join(rows.select(KEY, LABEL), KEY).where(F.col("fold").isNotNull())
    mean_target = labelled.agg(F.avg(LABEL)).first()[0]
    per_fold = [
        {"fold": f, "rmse": rmse_value(labelled.where(F.col("fold") == f), LABEL, "score")} for f in range(k)
    ]
    overall = rmse_value(labelled, LABEL, "score")
    baseline = rmse_value(labelled.withColumn("_m", F.lit(mean_target)), LABEL, "_m")
    log_run(spark, "card_score_regression", per_fold + [{"fold": None, "rmse": overall, "mean_baseline_rmse": baseline}],
            {"model": "random_forest", "k": k, "seed": seed})
    write_csv(scores.where(F.col("fold").isNull()).select(KEY, F.col("score").alias("target")), f"{out}/predictions")
    return scores.select(
        KEY, F.when(F.col("fold").isNull(), "test").otherwise("train").alias("split"),
        F.col("fold").cast("int").alias("fold"), F.col("score").alias("prediction"),
    )


def card_score_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    return card_scores(Tables(spark, sf_dir))


# Candidate features tried by forward selection, in the order tried.
SELECTION_CANDIDATES = [
    "h_count", "h_amount_sum", "h_amount_mean", "h_amount_max", "h_amount_std", "h_authorized_share",
    "h_merchants", "h_categories", "h_installments_mean", "n_count", "n_amount_sum", "n_merchants",
    "first_delay_days", "momentum", "last_change", "span_days", "recency_days", "per_30_days",
]
BASE_FEATURES = ["feature_1", "feature_2", "feature_3"]


def oof_adjusted_r2(data: DataFrame, features: list[str], k: int) -> float:
    """Adjusted R-squared of out-of-fold linear predictions over all training
    cards (n cards, p features)."""
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    scores, _ = oof_scores(vec, KEY, LABEL, "fold", lambda: LinearRegression(labelCol=LABEL, regParam=0.0), k, prediction_of)
    j = scores.join(data.select(KEY, LABEL), KEY)
    row = j.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col(LABEL) - F.col("score")) ** 2).alias("sse"),
                (F.var_pop(LABEL) * F.count(F.lit(1))).alias("sst")).first()
    n, p = row["n"], len(features)
    r2 = 1 - row["sse"] / row["sst"]
    return 1 - (1 - r2) * (n - 1) / (n - p - 1)


def forward_selection(t: Tables, candidates=SELECTION_CANDIDATES, k: int = 5, seed: int = 0) -> DataFrame:
    """One greedy pass: a candidate is kept when it raises the out-of-fold
    adjusted R-squared of a linear model over the running best."""
    spark = t.spark
    table = card_feature_table(t).where(F.col(LABEL).isNotNull())
    folds = outlier_folds(t.cards, k, seed).select(KEY, "fold")
    cols = BASE_FEATURES + list(candidates)
    data = cut_lineage(fill_numeric(table.join(folds, KEY), cols, 0.0).select(KEY, LABEL, "fold", *cols))
    chosen = list(BASE_FEATURES)
    best = oof_adjusted_r2(data, chosen, k)
    rows = []
    for step, cand in enumerate(candidates, start=1):
        score = oof_adjusted_r2(data, chosen + [cand], k)
        kept = score > best
        if kept:
            chosen.append(cand)
            best = score
        rows.append((step, cand, float(score), 1 if kept else 0))
    log_run(spark, "card_forward_selection", [{"step": r[0], "feature": r[1], "adj_r2": r[2], "kept": r[3]} for r in rows],
            {"base": BASE_FEATURES, "k": k, "seed": seed})
    return spark.createDataFrame(rows, "step int, feature string, adj_r2 double, kept int")


def card_forward_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return forward_selection(Tables(spark, sf_dir))


FEATURE_COUNTS = (5, 10, 15, 16)


def feature_count_sweep(t: Tables, counts=FEATURE_COUNTS, k: int = 5, seed: int = 0) -> DataFrame:
    """Out-of-fold error of forests on the n most important transaction features, for several n.

    Features are ranked once, so each set begins with the smaller one. All sets are cut
    from the same stored vectors and judged on the same folds.
    """
    spark = t.spark
    table = t.cards.where(F.col(LABEL).isNotNull()).select(KEY, LABEL).join(card_rollup(t.cards, t.card_transactions), KEY, "left")
    names = numeric_columns(table, (KEY, LABEL))
    filled = fill_numeric(table.join(outlier_folds(t.cards, k, seed).select(KEY, "fold"), KEY), names)
    rows = cut_lineage(feature_pipeline(names, []).fit(filled).transform(filled).select(KEY, LABEL, "fold", "features"))

    def forest():
        return RandomForestRegressor(labelCol=LABEL, numTrees=40, maxDepth=5, minInstancesPerNode=20, seed=seed)

    importance = forest().fit(rows).featureImportances.toArray()
    ranked = sorted(range(len(names)), key=lambda i: (-importance[i], names[i]))
    log_run(spark, "card_feature_count_sweep", [{"feature": names[i], "importance": float(importance[i])} for i in ranked], {"k": k, "seed": seed})
    errors = []
    for n in counts:
        cut = VectorSlicer(inputCol="features", outputCol="some", indices=ranked[:n]).transform(rows)
        scores, _ = oof_scores(cut.select(KEY, LABEL, "fold", F.col("some").alias("features")), KEY, LABEL, "fold", forest, k, prediction_of)
        errors.append(float(rmse_value(scores.join(rows.select(KEY, LABEL), KEY), LABEL, "score")))
    best = errors.index(min(errors))
    return spark.createDataFrame(
        [(n, [names[i] for i in ranked[:n]], e, int(j == best)) for j, (n, e) in enumerate(zip(counts, errors))],
        "n int, features array<string>, rmse double, chosen int")


def card_feature_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feature_count_sweep(Tables(spark, sf_dir))


def subspace_ensemble(t: Tables, models: int = 6, k: int = 5, seed: int = 0) -> DataFrame:
    """Forests on random feature subsets with random depths; their
    out-of-fold (training cards) and fold-averaged (test cards) scores are
    kept as a long table for stacking."""
    spark = t.spark
    out = run_dir(spark, "card_subspace_ensemble")
    table = card_feature_table(t)
    folds = outlier_folds(t.cards, k, seed).select(KEY, "fold")
    rows = table.join(folds, KEY, "left")
    numeric = numeric_columns(rows, (KEY, LABEL, "fold"))
    filled = fill_numeric(rows, numeric)
    prepared = cut_lineage(feature_pipeline(numeric, []).fit(filled).transform(filled).select(KEY, LABEL, "fold", "features"))
    rng = random.Random(seed)
    parts = []
    for m in range(models):
        subset = sorted(rng.sample(range(len(numeric)), max(3, len(numeric) // 3)))
        depth = rng.choice([3, 5, 7])
        sliced = VectorSlicer(inputCol="features", outputCol="sub_features", indices=subset).transform(prepared)
        sliced = sliced.drop("features").withColumnRenamed("sub_features", "features")

        def forest(depth=depth, m=m):
            return RandomForestRegressor(labelCol=LABEL, numTrees=40, maxDepth=depth, seed=seed + m)

        scores, _ = oof_scores(sliced, KEY, LABEL, "fold", forest, k, prediction_of)
        parts.append(scores.select(F.lit(m).alias("model"), KEY, F.col("fold").cast("int").alias("fold"), "score",
                                   F.lit(",".join(numeric[i] for i in subset)).alias("features"),
                                   F.lit(depth).alias("max_depth")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return materialize(long, f"{out}/oof_scores")


def card_subspace_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    return subspace_ensemble(Tables(spark, sf_dir))
