"""Default-risk models: out-of-fold scoring, validation reports, stacking,
importance, per-segment models, saved models, calibration and unsupervised
views of the application table.

Folds are the seeded stratified folds of ``applicants.default_folds``;
models are Spark MLlib estimators fitted once per fold. Everything a model
needs is prepared on all rows at once (fitted without labels), so training
and scoring rows share one schema.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.boosting import fit_boosted, fit_folds
from ledgerfold.operators.metrics import auc_value
from ledgerfold.operators.models import (
    MISSING,
    align_columns,
    classifiers,
    feature_pipeline,
    fill_numeric,
    for_folds,
    load_pipeline,
    numeric_columns,
    oof_scores,
    positive_probability,
    save_pipeline,
    string_columns,
)
from ledgerfold.operators.neighbors import knn
from ledgerfold.operators.splits import stratified_folds
from ledgerfold.plans.applicants import default_folds
from ledgerfold.plans.credit import feature_matrix, kept_applicants
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sinks import log_run, materialize, run_dir, write_csv
from ledgerfold.sources.tables import Tables

KEY, LABEL = "sk_id_curr", "target"
K = 5


def forest(seed: int = 0, trees: int = 120, depth: int = 7) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed,
        subsamplingRate=0.8, featureSubsetStrategy="sqrt", minInstancesPerNode=5, cacheNodeIds=True,
    )


def logistic(features: str = "features") -> LogisticRegression:
    return LogisticRegression(labelCol=LABEL, featuresCol=features, regParam=0.01, elasticNetParam=0.0, maxIter=100)


def sparse_logistic(features: str = "lin_features") -> LogisticRegression:
    """L1-penalised logistic regression: keeps the few informative columns
    of a wide table and drops the rest."""
    return LogisticRegression(labelCol=LABEL, featuresCol=features, regParam=0.01, elasticNetParam=1.0, maxIter=100)


def forest_and_linear(seed: int = 0) -> list:
    """A forest on tree features and a sparse logistic model on linear
    features, averaged (the forest captures interactions, the linear model
    the additive signal of the external scores)."""
    return classifiers(forest(seed), sparse_logistic())


def both_features(df: DataFrame, exclude=(KEY, LABEL, "fold")) -> tuple[DataFrame, list[str]]:
    """Tree features in ``features`` and linear features in ``lin_features``."""
    trees, sources = tree_features(df, exclude)
    lin = linear_features(df, exclude).select(KEY, F.col("features").alias("lin_features"))
    return trees.join(lin, KEY), sources


def tree_features(df: DataFrame, exclude=(KEY, LABEL, "fold")) -> tuple[DataFrame, list[str]]:
    """Assemble features for tree models: numeric nulls become a sentinel,
    strings are indexed. Returns the frame and the source column of each
    vector slot."""
    numeric = numeric_columns(df, exclude)
    categorical = string_columns(df, exclude)
    filled = fill_numeric(df, numeric)
    prepared = feature_pipeline(numeric, categorical).fit(filled).transform(filled)
    return prepared, numeric + categorical


def linear_features(df: DataFrame, exclude=(KEY, LABEL, "fold")) -> DataFrame:
    """Assemble features for linear models: mean-imputed and standardised
    numbers plus one-hot categories (all fitted without labels)."""
    numeric = numeric_columns(df, exclude)
    categorical = string_columns(df, exclude)
    cast = df.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in df.columns])
    imp = [f"{c}__imp" for c in numeric]
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    stages = [Imputer(inputCols=numeric, outputCols=imp, strategy="mean")]
    if categorical:
        stages += [
            StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"),
        ]
    stages += [
        VectorAssembler(inputCols=imp + ohe, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ]
    return Pipeline(stages=stages).fit(cast).transform(cast)


def application_rows(applicants: DataFrame, k: int = K, seed: int = 0) -> DataFrame:
    """All applicants with their fold (null for test rows)."""
    folds = default_folds(applicants, k, seed).select(KEY, "fold")
    return applicants.join(folds, KEY, "left")


def fold_auc_rows(rows: DataFrame, fitted: list[dict], scores: DataFrame) -> list[dict]:
    """Train AUC (on each model's fitting folds) and validation AUC per fold."""
    labelled = cut_lineage(scores.join(rows.select(KEY, LABEL), KEY))

    def aucs(f: int) -> dict:
        fit_rows = rows.where(F.col("fold").isNotNull() & (F.col("fold") != f))
        train_auc = auc_value(fitted[f]["score"](fit_rows), LABEL, "score")
        valid_auc = auc_value(labelled.where(F.col("fold") == f), LABEL, "score")
        return {"fold": f, "train_auc": train_auc, "valid_auc": valid_auc}

    return for_folds(len(fitted), aucs)


def scored_output(scores: DataFrame) -> DataFrame:
    return scores.select(
        KEY, F.when(F.col("fold").isNull(), "test").otherwise("train").alias("split"), F.col("fold").cast("int").alias("fold"),
        "score",
    )


# ---------------------------------------------------------------- end to end

def default_scoring(t: Tables, k: int = K, seed: int = 0) -> DataFrame:
    """Wide feature table -> stratified folds -> one forest per fold ->
    out-of-fold scores for training rows, fold-averaged scores for test rows."""
    spark = t.spark
    out = run_dir(spark, "applicant_default_scoring")
    wide = materialize(feature_matrix(t), f"{out}/features")
    folds = materialize(default_folds(kept_applicants(t.applicants), k, seed), f"{out}/folds")
    rows = wide.join(folds.select(KEY, "fold"), KEY, "left")
    prepared, _ = both_features(rows)
    prepared = cut_lineage(prepared.select(KEY, LABEL, "fold", "features", "lin_features"))
    scores, fitted = oof_scores(prepared, KEY, LABEL, "fold", lambda: forest_and_linear(seed), k)
    scores = materialize(scores, f"{out}/scores")
    per_fold = fold_auc_rows(prepared, fitted, scores)
    overall = auc_value(scores.join(wide.select(KEY, LABEL), KEY).where(F.col("fold").isNotNull()), LABEL, "score")
    summary = {
        "fold": None,
        "train_auc": float(np.mean([r["train_auc"] for r in per_fold])),
        "valid_auc": float(np.mean([r["valid_auc"] for r in per_fold])),
        "oof_auc": overall,
    }
    log_run(spark, "applicant_default_scoring", per_fold + [summary], {"model": "forest+sparse_logistic", "k": k, "seed": seed})
    write_csv(scores.where(F.col("fold").isNull()).select(KEY, F.col("score").alias("TARGET")), f"{out}/predictions")
    return scored_output(scores)


def applicant_default_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    return default_scoring(Tables(spark, sf_dir))


def cross_validation_report(applicants: DataFrame, k: int = K, seed: int = 0) -> DataFrame:
    """Train and validation AUC per fold of a forest on application columns,
    and a mean row (fold null), appended to the run log."""
    spark = applicants.sparkSession
    rows = application_rows(applicants, k, seed).where(F.col(LABEL).isNotNull())
    prepared, _ = both_features(rows)
    prepared = cut_lineage(prepared.select(KEY, LABEL, "fold", "features", "lin_features"))
    scores, fitted = oof_scores(prepared, KEY, LABEL, "fold", lambda: forest_and_linear(seed), k)
    per_fold = fold_auc_rows(prepared, fitted, scores)
    mean = {"fold": None, "train_auc": float(np.mean([r["train_auc"] for r in per_fold])),
            "valid_auc": float(np.mean([r["valid_auc"] for r in per_fold]))}
    log_run(spark, "default_cross_validation_report", per_fold + [mean],
            {"model": "forest+sparse_logistic", "k": k, "seed": seed})
    return spark.createDataFrame(
        [(r["fold"], r["train_auc"], r["valid_auc"]) for r in per_fold + [mean]], "fold int, train_auc double, valid_auc double"
    )


def default_cross_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cross_validation_report(Tables(spark, sf_dir).applicants)


# ---------------------------------------------------------------- stacking

def stacked_scores(applicants: DataFrame, k: int = K, seed: int = 0) -> DataFrame:
    """Forest and logistic base models with the same folds; a logistic meta
    model on their out-of-fold scores (and their mean), itself out of fold."""
    spark = applicants.sparkSession
    out = run_dir(spark, "default_stacked_scores")
    rows = application_rows(applicants, k, seed)
    tree_rows, _ = tree_features(rows)
    lin_rows = linear_features(rows)
    base = {
        "forest": oof_scores(tree_rows, KEY, LABEL, "fold", lambda: forest(seed), k, positive_probability)[0],
        "logistic": oof_scores(lin_rows, KEY, LABEL, "fold", lambda: sparse_logistic("features"), k, positive_probability)[0],
    }
    long = None
    for name, sc in base.items():
        part = sc.select(KEY, "fold", F.lit(name).alias("model"), "score")
        long = part if long is None else long.unionByName(part)
    long = materialize(long, f"{out}/base_scores")
    wide = long.groupBy(KEY).agg(
        F.first("fold", ignorenulls=True).alias("fold"),
        *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"s_{m}") for m in base],
    )
    labels = rows.select(KEY, LABEL)
    meta_in = wide.join(labels, KEY).withColumn("s_mean", sum([F.col(f"s_{m}") for m in base]) / len(base))
    assembled = VectorAssembler(inputCols=[f"s_{m}" for m in base] + ["s_mean"], outputCol="features").transform(meta_in)
    meta_model = LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=0.0, maxIter=100)
    meta, _ = oof_scores(assembled, KEY, LABEL, "fold", lambda: meta_model.copy(), k, positive_probability)
    return scored_output(meta).select(KEY, "split", "score")


def default_stacked_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stacked_scores(Tables(spark, sf_dir).applicants)


# ---------------------------------------------------------------- boosting

def boosted_scores(t: Tables, k: int = K, seed: int = 0) -> DataFrame:
    """Boosted trees with early stopping beside a forest, on the wide feature
    table and the same stratified folds.

    A training applicant's fold serves neither for fitting nor for stopping the
    models that score it; a test applicant gets the mean over the fold models.
    The run log holds each fold's number of trees and both AUCs.
    """
    spark = t.spark
    out = run_dir(spark, "default_boosted_scores")
    everyone = Tables(spark, t.base_dir)
    # The wide table leaves out applicants of gender XNA; with an unknown gender they stay and are scored too.
    everyone.applicants = t.applicants.withColumn("code_gender", F.nullif("code_gender", F.lit("XNA")))
    folds = materialize(default_folds(everyone.applicants, k, seed).select(KEY, "fold"), f"{out}/folds")
    prepared, _ = tree_features(feature_matrix(everyone).join(folds, KEY, "left"))
    rows = materialize(prepared.select(KEY, LABEL, "fold", "features"), f"{out}/features")
    train, test = rows.where("fold is not null"), rows.where("fold is null")
    models = fit_folds(k, lambda f: fit_boosted(train.where(F.col("fold") != f), KEY, LABEL, seed=seed))
    boosted = None
    for f, model in enumerate(models):
        part = model.score(train.where(F.col("fold") == f).unionAll(test), "boosted").select(KEY, "fold", "boosted")
        boosted = part if boosted is None else boosted.unionAll(part)
    boosted = boosted.groupBy(KEY, "fold").agg(F.avg("boosted").alias("boosted"))
    trees, _ = oof_scores(rows, KEY, LABEL, "fold", lambda: forest(seed), k, positive_probability)
    scores = materialize(boosted.join(trees.select(KEY, F.col("score").alias("forest")), KEY), f"{out}/scores")
    labelled = scores.join(rows.select(KEY, LABEL), KEY)
    log_run(spark, "default_boosted_scores", [
        {"fold": f, "trees": len(model.trees), "rounds": len(model.watched_auc),
         "boosted_auc": auc_value(labelled.where(F.col("fold") == f), LABEL, "boosted"),
         "forest_auc": auc_value(labelled.where(F.col("fold") == f), LABEL, "forest")}
        for f, model in enumerate(models)], {"k": k, "seed": seed})
    write_csv(scores.where("fold is null").select(KEY, "boosted"), f"{out}/predictions")
    split = F.when(F.col("fold").isNull(), "test").otherwise("train").alias("split")
    return scores.select(KEY, split, "fold", "boosted", "forest")


def default_boosted_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return boosted_scores(Tables(spark, sf_dir))


# ---------------------------------------------------------------- importance

def feature_importance(applicants: DataFrame, k: int = K, seed: int = 0, threshold: float = 0.01) -> DataFrame:
    """Mean normalised forest importance per source column over k folds."""
    spark = applicants.sparkSession
    rows = application_rows(applicants, k, seed).where(F.col(LABEL).isNotNull())
    prepared, sources = tree_features(rows)
    prepared = cut_lineage(prepared.select(KEY, LABEL, "fold", "features"))
    totals = np.zeros(len(sources))
    for f in range(k):
        model = forest(seed).fit(prepared.where(F.col("fold") != f))
        imp = model.featureImportances.toArray()
        s = imp.sum()
        totals += imp / s if s > 0 else imp
    mean = totals / k
    ranked = sorted(zip(sources, mean), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame(
        [(name, float(v), i + 1, 1 if v > threshold else 0) for i, (name, v) in enumerate(ranked)],
        "feature string, importance double, rank int, kept int",
    )


def default_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feature_importance(Tables(spark, sf_dir).applicants)


# ---------------------------------------------------------------- segments

def segment_models(applicants: DataFrame, segment: str = "name_contract_type", k: int = K, seed: int = 0) -> DataFrame:
    """Separate forests per segment value, each with its own stratified folds.
    Every applicant is scored, also in a segment whose training rows hold one class."""
    train = applicants.where(F.col(LABEL).isNotNull()).select(KEY, LABEL, segment)
    folds = stratified_folds(train, KEY, [segment, LABEL], k, seed).select(KEY, "fold")
    rows = applicants.join(folds, KEY, "left")
    prepared, _ = tree_features(rows, exclude=(KEY, LABEL, "fold", segment))
    prepared = cut_lineage(prepared.select(KEY, LABEL, "fold", segment, "features"))
    values = [r[0] for r in prepared.select(segment).distinct().collect()]
    out = None
    for v in values:
        part = prepared.where(F.col(segment).eqNullSafe(F.lit(v)))
        scores, _ = oof_scores(part, KEY, LABEL, "fold", lambda: forest(seed), k, positive_probability)
        scores = scored_output(scores).withColumn(segment, F.lit(v))
        out = scores if out is None else out.unionByName(scores)
    return out.select(KEY, F.col(segment).alias("segment"), "split", "score")


def contract_type_segment_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    return segment_models(Tables(spark, sf_dir).applicants)


# ---------------------------------------------------------------- saved model

def scoring_pipeline(df: DataFrame, exclude=(KEY, LABEL)) -> tuple[Pipeline, list[tuple[str, str]]]:
    """A self-contained pipeline: null filling, indexing, assembling and a
    forest, so a saved copy scores raw tables on its own."""
    numeric = numeric_columns(df, exclude)
    categorical = string_columns(df, exclude)
    fills = ", ".join(f"coalesce(CAST({c} AS DOUBLE), {MISSING}) AS {c}__f" for c in numeric)
    sql = SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")
    idx = [f"{c}__idx" for c in categorical]
    stages = [sql]
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"))
    stages += [
        VectorAssembler(inputCols=[f"{c}__f" for c in numeric] + idx, outputCol="features", handleInvalid="keep"),
        forest(),
    ]
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name not in exclude]
    return Pipeline(stages=stages), fields


def saved_model_scores(applicants: DataFrame) -> DataFrame:
    spark = applicants.sparkSession
    out = run_dir(spark, "saved_model_apply")
    train = applicants.where(F.col(LABEL).isNotNull())
    pipe, fields = scoring_pipeline(applicants)
    model = pipe.fit(train)
    save_pipeline(model, f"{out}/model")
    reloaded = load_pipeline(f"{out}/model")
    table = applicants.select(KEY, *[n for n, _ in fields])
    aligned = align_columns(table, [(KEY, "bigint")] + fields)
    return positive_probability(reloaded.transform(aligned)).select(KEY, "score")


def saved_model_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    return saved_model_scores(Tables(spark, sf_dir).applicants)


# ---------------------------------------------------------------- calibration

def calibrate(df: DataFrame, raw: str, label: str = LABEL) -> tuple[float, float]:
    """Unregularised one-feature logistic fit: (intercept, slope)."""
    rows = df.where(F.col(label).isNotNull() & F.col(raw).isNotNull())
    data = VectorAssembler(inputCols=[raw], outputCol="features").transform(rows.select(F.col(raw).cast("double").alias(raw), label))
    lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.0, standardization=False, maxIter=200, tol=1e-12)
    m = lr.fit(data)
    return float(m.intercept), float(m.coefficients[0])


def calibrated(df: DataFrame, raw: str, a: float, b: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) + F.lit(b) * F.col(raw))))


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = Tables(spark, sf_dir).applicants
    a, b = calibrate(apps, "ext_source_2")
    return apps.where(F.col("ext_source_2").isNotNull()).select(
        KEY, F.col("ext_source_2").alias("raw"), calibrated(apps, "ext_source_2", a, b).alias("calibrated")
    )


# ---------------------------------------------------------------- unsupervised

PCA_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity", "days_birth", "ext_source_2", "cnt_children"]


def standardized(df: DataFrame, cols: list[str], key: str = KEY) -> tuple[DataFrame, dict]:
    """Rows with all columns present, each centred and divided by its
    population standard deviation (statistics from those rows)."""
    rows = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols)))
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = [((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in cols]
    return rows.select(key, *z), stats.asDict()


def principal_components(df: DataFrame, cols: list[str] = PCA_COLUMNS) -> DataFrame:
    """Eigenvalues of the correlation matrix (the covariance of standardised
    columns) from one aggregation of cross products; the small matrix is
    decomposed on the driver."""
    spark = df.sparkSession
    z, _ = standardized(df, cols)
    prods = [F.avg(F.col(a) * F.col(b)).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = z.agg(*prods).first()
    n = len(cols)
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    total = vals.sum()
    out, cum = [], 0.0
    for rank, idx in enumerate(order, start=1):
        ratio = float(vals[idx] / total)
        cum += ratio
        loads = np.abs(vecs[:, idx])
        top = cols[int(np.flatnonzero(loads == loads.max())[0])]
        out.append((rank, ratio, cum, top))
    return spark.createDataFrame(out, "component int, explained_ratio double, cumulative double, top_column string")


def applicant_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    return principal_components(Tables(spark, sf_dir).applicants)


def _nearest(cols: list[str], centers: np.ndarray) -> tuple[Column, Column]:
    """(index of the nearest centre, distance to it) as column expressions
    over the literal centres (k x d numbers)."""
    dists = [
        F.sqrt(sum([(F.col(c) - F.lit(float(centers[k][i]))) ** 2 for i, c in enumerate(cols)]))
        for k in range(len(centers))
    ]
    # The least of (distance, index); nested comparisons would compute each distance many times.
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(k).alias("k")) for k, d in enumerate(dists)]))
    return best["k"], best["d"]


def kmeans_clusters(df: DataFrame, cols: list[str] = PCA_COLUMNS, k: int = 8, seed: int = 0) -> DataFrame:
    """K-means on standardised columns: MLlib's k-means|| start, then Lloyd
    rounds until assignments are stable, so every centroid is exactly the
    mean of its members and every row sits with its nearest centroid."""
    z, _ = standardized(df, cols)
    z = cut_lineage(z)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(vec)
    centers = np.array([c for c in model.clusterCenters()])
    while True:  # every round lowers the summed distance, so the means come to rest
        label, _ = _nearest(cols, centers)
        cur = z.select(*cols, label.alias("cluster"))
        means = {r["cluster"]: r for r in cur.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
        new = np.array([[means[i][c] for c in cols] if i in means else centers[i] for i in range(k)])
        if np.allclose(new, centers, rtol=0, atol=1e-12):
            centers = new
            break
        centers = new
    label, dist = _nearest(cols, centers)
    return z.select(KEY, label.cast("int").alias("cluster"), dist.alias("distance"))


def applicant_kmeans_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kmeans_clusters(Tables(spark, sf_dir).applicants)


# ---------------------------------------------------------------- search

def hyperparameter_search(applicants: DataFrame, trials: int = 6, k: int = 3, seed: int = 0) -> DataFrame:
    """Seeded random search over forest parameters, ranked by mean
    validation log loss across stratified folds (AUC reported too)."""
    spark = applicants.sparkSession
    rng = random.Random(seed)
    space = {"trees": [40, 80, 120], "depth": [4, 6, 8], "min_rows": [1, 5, 20]}
    cands = [{p: rng.choice(v) for p, v in space.items()} for _ in range(trials)]
    rows = application_rows(applicants, k, seed).where(F.col(LABEL).isNotNull())
    prepared, _ = tree_features(rows)
    prepared = cut_lineage(prepared.select(KEY, LABEL, "fold", "features"))
    results = []
    for i, c in enumerate(cands):
        def make(c=c):
            return RandomForestClassifier(labelCol=LABEL, numTrees=c["trees"], maxDepth=c["depth"],
                                          minInstancesPerNode=c["min_rows"], seed=seed, featureSubsetStrategy="sqrt", cacheNodeIds=True)
        scores, _ = oof_scores(prepared, KEY, LABEL, "fold", make, k, positive_probability)
        j = scores.join(prepared.select(KEY, LABEL), KEY)
        p = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15))
        loss = j.agg(F.avg(-(F.col(LABEL) * F.log(p) + (1 - F.col(LABEL)) * F.log(1 - p)))).first()[0]
        results.append((i, c["trees"], c["depth"], c["min_rows"], float(loss), auc_value(j, LABEL, "score")))
    results.sort(key=lambda r: (r[4], r[0]))
    log_run(spark, "default_hyperparameter_search", [dict(zip(["trial", "trees", "depth", "min_rows", "log_loss", "auc"], r)) for r in results])
    return spark.createDataFrame(
        [(rank + 1, *r) for rank, r in enumerate(results)],
        "rank int, trial int, num_trees int, max_depth int, min_instances int, cv_log_loss double, cv_auc double",
    )


def default_hyperparameter_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hyperparameter_search(Tables(spark, sf_dir).applicants)



# ---------------------------------------------------------------- neighbours

KNN_COLUMNS = ["ext_source_2", "amt_credit", "days_birth"]


def knn_target(applicants: DataFrame, cols: list[str] = KNN_COLUMNS, k: int = 5) -> DataFrame:
    """Mean target of the k nearest training applicants (standardised with
    training statistics) for every test applicant with all columns present."""
    complete = applicants.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols)))
    train = complete.where(F.col(LABEL).isNotNull())
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()

    def scale(df: DataFrame) -> DataFrame:
        return df.select(KEY, LABEL, *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c)
                                       for c in cols])

    ref = scale(train)
    queries = scale(complete.where(F.col(LABEL).isNull()))
    nb = knn(ref, queries, KEY, cols, k, value_col=LABEL)
    return nb.select(
        KEY,
        F.aggregate("neighbors", F.lit(0.0), lambda acc, n: acc + n["value"]) / F.size("neighbors"),
        F.get("neighbors", k - 1)["dist"],
    ).toDF(KEY, "knn_mean", "kth_distance")


def applicant_knn_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    return knn_target(Tables(spark, sf_dir).applicants)


APPLICANT_KNN_TARGET_SQL = """
WITH c AS (SELECT * FROM applicants WHERE ext_source_2 IS NOT NULL AND amt_credit IS NOT NULL AND days_birth IS NOT NULL),
s AS (SELECT avg(ext_source_2) m1, stddev_pop(ext_source_2) s1, avg(amt_credit) m2, stddev_pop(amt_credit) s2,
             avg(days_birth) m3, stddev_pop(days_birth) s3 FROM c WHERE target IS NOT NULL),
z AS (SELECT sk_id_curr, target, (ext_source_2 - m1) / s1 a, (amt_credit - m2) / s2 b, (days_birth - m3) / s3 d FROM c, s),
p AS (
  SELECT q.sk_id_curr qid, r.target, sqrt((q.a - r.a) ^ 2 + (q.b - r.b) ^ 2 + (q.d - r.d) ^ 2) dist,
    row_number() OVER (PARTITION BY q.sk_id_curr ORDER BY sqrt((q.a - r.a) ^ 2 + (q.b - r.b) ^ 2 + (q.d - r.d) ^ 2), r.sk_id_curr) rn
  FROM z q, z r WHERE q.target IS NULL AND r.target IS NOT NULL
)
SELECT qid sk_id_curr, avg(target) knn_mean, max(dist) kth_distance FROM p WHERE rn <= 5 GROUP BY qid
"""


def smote(applicants: DataFrame, cols: list[str] = KNN_COLUMNS, k: int = 5, seed: int = 0) -> DataFrame:
    """Synthetic defaulted applicants between each defaulted training row and
    one of its k nearest defaulted neighbours (standardised space), enough
    to bring the classes to equal size. Columns come back in original units."""
    from ledgerfold.functions.hashing import seeded_hash, seeded_uniform

    complete = applicants.where(F.col(LABEL).isNotNull() & F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols)))
    sizes = {r[LABEL]: r["count"] for r in complete.groupBy(LABEL).count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    need = max(n0 - n1, 0)
    minority = complete.where(F.col(LABEL) == 1)
    if need == 0 or n1 < 2:
        return minority.limit(0).select(F.lit(None).cast("bigint").alias("synthetic_id"), KEY,
                                        F.lit(None).cast("bigint").alias("neighbour_id"), *cols, LABEL)
    stats = minority.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = minority.select(KEY, *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in cols])
    nb = knn(z, z, KEY, cols, k, exclude_self=True)
    per_row, extra = divmod(need, n1)
    ranked = positions_by_hash(minority.select(KEY), seed)
    copies = F.lit(per_row) + F.when(F.col("_pos") < extra, 1).otherwise(0)
    plan = ranked.select(KEY, F.explode(F.sequence(F.lit(1), copies)).alias("_j")).where(copies > 0)
    orig = minority.select(KEY, *[F.col(c).cast("double").alias(c) for c in cols])
    j = plan.join(nb, KEY).join(orig, KEY)
    pick = (F.pmod(seeded_hash(seed, KEY, "_j"), F.size("neighbors"))).cast("int")
    j = j.withColumn("neighbour_id", F.get(F.col("neighbors"), pick)["id"]).withColumn("_u", seeded_uniform(seed + 1, KEY, "_j"))
    other = orig.select(F.col(KEY).alias("neighbour_id"), *[F.col(c).alias(f"_n_{c}") for c in cols])
    j = j.join(other, "neighbour_id")
    return j.select(
        (F.col(KEY) * 1000 + F.col("_j")).alias("synthetic_id"), KEY, "neighbour_id",
        *[(F.col(c) + F.col("_u") * (F.col(f"_n_{c}") - F.col(c))).alias(c) for c in cols],
        F.lit(1).alias(LABEL),
    )


def positions_by_hash(df: DataFrame, seed: int) -> DataFrame:
    from ledgerfold.operators.splits import positions

    return positions(df, KEY, seed)


def applicant_smote(spark: SparkSession, sf_dir: str) -> DataFrame:
    return smote(Tables(spark, sf_dir).applicants)
