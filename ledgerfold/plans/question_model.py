"""Question insincerity classifier: clean, encode, fit, threshold, label.

Texts are cleaned with the basic profile and tokenised; hashed term
frequencies with IDF weights (fitted on training texts only) feed a
logistic regression. Labelled texts are split by a seeded hash of the
document id; the threshold is the first grid value (0.10 to 0.50) with the
best validation F1.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.hashing import seeded_uniform
from ledgerfold.functions.text import clean_basic, clean_tokens
from ledgerfold.operators.metrics import threshold_f1
from ledgerfold.operators.models import positive_probability
from ledgerfold.plans.questions import encode_tokens, vocabulary
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sinks import log_run, materialize, run_dir, write_csv
from ledgerfold.sources.tables import Tables

GRID = [k / 100 for k in range(10, 51)]


def classify_questions(docs: DataFrame, labels: DataFrame, seed: int = 0, valid_share: float = 0.2) -> DataFrame:
    spark = docs.sparkSession
    out = run_dir(spark, "question_insincerity_classifier")
    vocab = vocabulary(docs)
    encoded = encode_tokens(docs, vocab, 30).join(docs.select("doc_id", clean_basic(F.col("text")).alias("clean")), "doc_id")
    materialize(encoded, f"{out}/encoded_texts")
    lab = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("double").alias("label"))
    rows = docs.select("doc_id", F.coalesce(clean_tokens(F.col("text")), F.array().cast("array<string>")).alias("tokens"))
    rows = rows.join(lab, "doc_id", "left").withColumn(
        "split",
        F.when(F.col("label").isNull(), "unlabelled")
        .when(seeded_uniform(seed, "doc_id") < F.lit(valid_share), "valid").otherwise("train"),
    )
    # Stored, as weighting, fitting and scoring would each clean all texts again.
    tf = cut_lineage(HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18).transform(rows).drop("tokens"))
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(tf.where(F.col("split") == "train"))
    feats = idf.transform(tf)
    # Balanced class weights: the rare positive class counts as much as the
    # common one, which spreads scores over the threshold grid.
    counts = {r.label: r["count"] for r in feats.where(F.col("split") == "train").groupBy("label").count().collect()}
    n = sum(counts.values())
    weight = F.lit(1.0)
    for c, nc in counts.items():
        weight = F.when(F.col("label") == c, F.lit(n / (2.0 * nc))).otherwise(weight)
    feats = feats.withColumn("weight", weight)
    model = LogisticRegression(labelCol="label", weightCol="weight", regParam=0.05, elasticNetParam=0.0,
                               maxIter=100).fit(feats.where(F.col("split") == "train"))
    scored = materialize(positive_probability(model.transform(feats)).select("doc_id", "split", "label", "score"),
                         f"{out}/scores")
    grid = threshold_f1(scored.where(F.col("split") == "valid"), "label", "score", GRID).collect()
    best = [r for r in grid if r.best == 1]
    t = best[0].threshold if best else 0.5
    log_run(spark, "question_insincerity_classifier", [{"threshold": r.threshold, "f1": r.f1} for r in grid],
            {"model": "tfidf_logistic", "seed": seed})
    result = scored.select("doc_id", "split", "score", F.when(F.col("score") > F.lit(t), 1).otherwise(0).alias("predicted"))
    write_csv(result.select("doc_id", "predicted"), f"{out}/predictions")
    return result


def question_insincerity_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return classify_questions(t.documents.select("doc_id", "text"), t.labels)
