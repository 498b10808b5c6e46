"""Model fitting over folds with Spark MLlib.

Fitting is MLlib's distributed training; the Python side only loops over
folds (a handful) and collects bounded metadata (categories, importances,
coefficients). Feature preparation is fitted once on all rows, training and
scoring together, so both share one schema: strings are indexed by
``StringIndexer`` and numeric nulls become a constant sentinel (trees split
it off) plus nothing else, so no information leaks from labels.

The training frame is checkpointed once, so the k fits read stored rows
rather than replaying the feature plan k times. Forests keep the node that each
row has reached (``cacheNodeIds``) instead of sending it down every tree again
at each level; the trees are the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ledgerfold.session import cut_lineage

MISSING = -999999.0


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str], out: str = "features") -> Pipeline:
    """Index categoricals (unseen and null values get their own index) and
    assemble everything into one vector."""
    stages = []
    idx_cols = [f"{c}__idx" for c in categorical]
    if categorical:
        # One indexer for all columns: their categories are found in one pass.
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx_cols, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    stages.append(VectorAssembler(inputCols=list(numeric) + idx_cols, outputCol=out, handleInvalid="keep"))
    return Pipeline(stages=stages)


def fill_numeric(df: DataFrame, numeric: Sequence[str], value: float = MISSING) -> DataFrame:
    """Numeric nulls and NaN become a sentinel value, as doubles."""
    return df.select(
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(value)).alias(c)
          if c in numeric else F.col(c) for c in df.columns]
    )


def positive_probability(df: DataFrame, col: str = "probability", out: str = "score") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(col)).getItem(1))


def blend_score(models: Sequence, df: DataFrame, out: str = "score") -> DataFrame:
    """Apply several fitted classifiers in a chain (each writes its own
    probability column) and average their positive-class probabilities."""
    cur = df
    names = []
    for i, m in enumerate(models):
        names.append(f"_prob{i}")
        cur = m.transform(cur)
    probs = [vector_to_array(F.col(n)).getItem(1) for n in names]
    return cur.withColumn(out, sum(probs[1:], probs[0]) / len(probs))


def classifiers(*estimators) -> list:
    """Give each estimator distinct output columns so several can be chained."""
    out = []
    for i, e in enumerate(estimators):
        out.append(e.copy().setPredictionCol(f"_pred{i}").setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}"))
    return out


Result = TypeVar("Result")
#: Folds handled at the same time: one fills the cores that the other leaves idle, and each keeps its rows in memory.
FOLDS_AT_ONCE = 2


def for_folds(k: int, work: Callable[[int], Result]) -> list[Result]:
    """The results of ``work`` for the folds 0 to ``k`` - 1, in this order."""
    with ThreadPoolExecutor(FOLDS_AT_ONCE) as pool:
        return list(pool.map(work, range(k)))


#: Score of a fold that leaves no rows to fit on.
NO_TRAINING_SCORE = 0.5


def oof_scores(
    rows: DataFrame,
    key: str,
    label: str,
    fold_col: str,
    make_estimator: Callable[[], object],
    k: int,
    score_of: Callable[[DataFrame], DataFrame] | None = None,
    features: str = "features",
) -> tuple[DataFrame, list[dict]]:
    """Out-of-fold protocol.

    ``rows`` holds training rows (fold set) and scoring rows (fold null),
    with assembled feature vectors. For each fold f, a model fitted on the
    other training folds scores fold f and every scoring row. Training rows
    keep the score of the one model that did not see them; scoring rows get
    the mean over the k models. ``make_estimator`` returns one estimator
    (scored by ``score_of``) or a list of classifiers from ``classifiers``
    whose probabilities are averaged. When the fitting rows of a fold hold one
    label, that label is the score; without fitting rows it is
    ``NO_TRAINING_SCORE``. Returns (key, fold, score) and the fitted models per fold.
    """
    vectors = [c for c in rows.columns if c.endswith(features) or c == features]
    data = cut_lineage(rows.select(key, label, fold_col, *vectors))
    train = data.where(F.col(fold_col).isNotNull())
    test = data.where(F.col(fold_col).isNull())

    def fit(f: int) -> dict:
        est = make_estimator()
        fit_rows = train.where(F.col(fold_col) != f)
        labels = [r[0] for r in fit_rows.select(label).distinct().limit(2).collect()]
        if len(labels) < 2:
            models, constant = None, float(labels[0]) if labels else NO_TRAINING_SCORE

            def scorer(df):
                return df.withColumn("score", F.lit(constant))
        elif isinstance(est, list):
            models = [e.fit(fit_rows) for e in est]

            def scorer(df):
                return blend_score(models, df)
        else:
            models = est.fit(fit_rows)

            def scorer(df):
                return score_of(models.transform(df))
        return {"fold": f, "model": models, "score": scorer}

    fitted = for_folds(k, fit)
    held_parts = [m["score"](train.where(F.col(fold_col) == m["fold"])).select(key, fold_col, "score") for m in fitted]
    test_parts = [m["score"](test).select(key, "score") for m in fitted]
    held = held_parts[0]
    for p in held_parts[1:]:
        held = held.unionByName(p)
    tests = test_parts[0]
    for p in test_parts[1:]:
        tests = tests.unionByName(p)
    test_mean = tests.groupBy(key).agg(F.avg("score").alias("score")).withColumn(fold_col, F.lit(None).cast("int"))
    # Stored, as callers read the scores several times and each reading would apply all models again.
    return cut_lineage(held.unionByName(test_mean)), fitted


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def align_columns(df: DataFrame, schema_fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Conform a scoring table to training columns: missing ones are added as
    typed nulls, extra ones dropped, order as in training."""
    have = set(df.columns)
    return df.select(*[F.col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in schema_fields])
