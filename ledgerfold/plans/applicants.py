"""Credit applications: profiling, encoding, splits, samples and score reports.

Profiles over many columns unpivot the table into (column, value) rows and
aggregate those, so the cost is one scan and one shuffle whatever the
number of columns (Spark's own multi-column distinct count would copy the
input once per column). Folds and samples rank applicants by a seeded
hash inside each class without gathering a class in one task. Score reports
use an external score as a baseline predictor (1 - ext_source_2: a higher
external score means lower risk).

The ``*_SQL`` constants state the same results in plain SQL; the tests
compare both.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerfold.functions.stats import chi2_sf
from ledgerfold.operators.metrics import binary_report, roc_auc, threshold_f1
from ledgerfold.operators.ordering import ordered_running
from ledgerfold.operators.quantiles import grouped_quantiles
from ledgerfold.operators.splits import balance_copies, oversample, sample_per_class, stratified_folds
from ledgerfold.sources.tables import Tables

CATEGORY_COLUMNS = [
    "name_contract_type", "code_gender", "name_income_type", "name_education_type", "occupation_type",
    "organization_type",
]
DESCRIBED_COLUMNS = [
    "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth", "days_employed",
    "ext_source_1", "ext_source_2", "ext_source_3",
]
CORRELATED_COLUMNS = DESCRIBED_COLUMNS


def training(applicants: DataFrame) -> DataFrame:
    return applicants.where(F.col("target").isNotNull())


def external_score(applicants: DataFrame) -> DataFrame:
    """Baseline default score from the external score: 1 - ext_source_2."""
    return applicants.withColumn("score", F.lit(1.0) - F.col("ext_source_2"))


def unpivot_as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, position, value) rows, value cast to text (null kept)."""
    pos = {c: i + 1 for i, c in enumerate(df.columns)}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(pos[c]).alias("position"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return df.select(F.explode(cells).alias("_c")).select("_c.*")


# ---------------------------------------------------------------- folds and samples

def default_folds(applicants: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    train = training(applicants).select("sk_id_curr", "target")
    return stratified_folds(train, "sk_id_curr", ["target"], k, seed)


def applicant_stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return default_folds(Tables(spark, sf_dir).applicants)


def dev_sample(applicants: DataFrame, counts: dict | None = None, review: int = 500, seed: int = 0) -> DataFrame:
    """Exact-size sample per class with a nested review sample: the first
    ``review`` draws of each class."""
    counts = counts or {1: 5000, 0: 50000}
    train = training(applicants).select("sk_id_curr", "target")
    chosen = sample_per_class(train, "sk_id_curr", "target", counts, seed, "_rank")
    return chosen.select("sk_id_curr", "target", F.when(F.col("_rank") < review, 1).otherwise(0).alias("in_review"))


def applicant_dev_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dev_sample(Tables(spark, sf_dir).applicants)


def oversampled(applicants: DataFrame) -> DataFrame:
    train = training(applicants).select("sk_id_curr", "target")
    sizes = {r.target: r["count"] for r in train.groupBy("target").count().collect()}
    r = balance_copies(sizes.get(0, 0), sizes.get(1, 0))
    return oversample(train, "target", 1, r)


def applicant_oversample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return oversampled(Tables(spark, sf_dir).applicants)


APPLICANT_OVERSAMPLE_SQL = """
WITH t AS (SELECT sk_id_curr, target FROM applicants WHERE target IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE target = 0) n0, count(*) FILTER (WHERE target = 1) n1 FROM t),
r AS (SELECT CASE WHEN n1 = 0 THEN 1 ELSE greatest(1, floor((2 * n0 + n1) / (2 * n1)))::INT END r FROM c)
SELECT t.sk_id_curr, t.target, k.copy::INT copy FROM t, r, LATERAL (SELECT unnest(range(1, CASE WHEN t.target = 1 THEN r.r ELSE 1 END + 1)) copy) k
"""


def class_weights(applicants: DataFrame) -> DataFrame:
    train = training(applicants).select("sk_id_curr", "target")
    sizes = {r.target: r["count"] for r in train.groupBy("target").count().collect()}
    n = sum(sizes.values())
    w = F.lit(None).cast("double")
    for c, nc in sizes.items():
        w = F.when(F.col("target") == c, F.lit(n / (2.0 * nc))).otherwise(w)
    return train.select("sk_id_curr", "target", w.alias("weight"))


def applicant_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return class_weights(Tables(spark, sf_dir).applicants)


APPLICANT_CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT sk_id_curr, target FROM applicants WHERE target IS NOT NULL)
SELECT sk_id_curr, target, (SELECT count(*) FROM t) / (2.0 * count(*) OVER (PARTITION BY target)) weight FROM t
"""


# ---------------------------------------------------------------- profiles

def category_rates(applicants: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    train = training(applicants)
    cells = train.select(
        "target",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c"),
    ).select("_c.column_name", "_c.value", "target")
    agg = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 1).alias("defaults")
    )
    return agg.withColumn("rate", F.col("defaults") / F.col("rows"))


def default_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return category_rates(Tables(spark, sf_dir).applicants)


DEFAULT_RATE_BY_CATEGORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' column_name, {c} value, count(*) rows, count(*) FILTER (WHERE target = 1) defaults, "
    f"count(*) FILTER (WHERE target = 1) / count(*) rate FROM applicants WHERE target IS NOT NULL GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)


def chi_square(applicants: DataFrame, row_col: str = "code_gender", col_col: str = "target") -> DataFrame:
    """Chi-square independence test of two categorical columns over training
    rows (Yates' correction on 2x2 tables), with the upper-tail p-value.

    The contingency table is one pivot (a row per ``row_col`` value, a zero
    filled column per ``col_col`` value); only the handful of column totals
    are brought to the driver.
    """
    train = training(applicants).where(F.col(row_col).isNotNull())
    col_totals = {r[col_col]: r["count"] for r in train.groupBy(col_col).count().collect()}
    levels = sorted(col_totals)
    n = sum(col_totals.values())
    table = train.groupBy(row_col).pivot(col_col, levels).count().na.fill(0)
    r = sum([F.col(str(v)) for v in levels[1:]], F.col(str(levels[0])))
    n_rows = table.count()
    corr = 0.5 if (n_rows == 2 and len(levels) == 2) else 0.0
    terms = []
    for v in levels:
        e = r * F.lit(float(col_totals[v])) / F.lit(float(n))
        terms.append(F.pow(F.abs(F.col(str(v)) - e) - F.lit(corr), 2) / e)
    stat = table.agg(F.sum(sum(terms[1:], terms[0])).alias("chi2"))
    dof = (n_rows - 1) * (len(levels) - 1)

    @F.pandas_udf("double")
    def p_value(x: pd.Series) -> pd.Series:
        return x.map(lambda v: chi2_sf(float(v), dof))

    return stat.select(
        F.lit(n_rows).cast("int").alias("genders"), F.lit(n).cast("bigint").alias("n"), "chi2",
        F.lit(dof).cast("int").alias("dof"), p_value("chi2").alias("p_value"),
    )


def gender_default_chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    return chi_square(Tables(spark, sf_dir).applicants)


def column_profile(df: DataFrame) -> DataFrame:
    """Null count, null share and distinct non-null values of every column."""
    cells = unpivot_as_text(df, df.columns)
    per_value = cells.groupBy("column_name", "position", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy("column_name", "position").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct"),
    )
    return per_col.select(
        "column_name", F.col("position").cast("int").alias("position"), F.col("rows").cast("bigint").alias("rows"),
        "nulls", (F.col("nulls") / F.col("rows")).alias("null_share"), "distinct",
    )


def applicant_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return column_profile(Tables(spark, sf_dir).applicants)


def _profile_sql(columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' column_name, {i + 1} position, count(*) rows, count(*) - count({c}) nulls, "
        f"(count(*) - count({c})) / count(*) null_share, count(DISTINCT {c}) \"distinct\" FROM applicants"
        for i, c in enumerate(columns)
    )


def sparse_constant(df: DataFrame, exclude=("sk_id_curr", "target"), max_null: float = 0.4) -> DataFrame:
    """Per column: null share, distinct values counting null as one, and a
    verdict: 'sparse' above ``max_null``, else 'constant' with one value."""
    prof = column_profile(df.select([c for c in df.columns if c not in exclude]))
    values = F.col("distinct") + F.when(F.col("nulls") > 0, 1).otherwise(0)
    verdict = F.when(F.col("null_share") > max_null, "sparse").when(values == 1, "constant").otherwise("keep")
    return prof.select("column_name", "null_share", values.cast("bigint").alias("values"), verdict.alias("verdict"))


def sparse_constant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sparse_constant(Tables(spark, sf_dir).applicants)


def describe_by_target(applicants: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of numeric
    columns per target class (test rows form the null class)."""
    cells = applicants.select(
        F.col("target").cast("int").alias("target"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_c"),
    ).select("_c.column_name", "target", "_c.v")
    basic = cells.groupBy("column_name", "target").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    q = grouped_quantiles(cells, ["column_name", "target"], "v", [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name", "target").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]]
    )
    keys = [F.col("b.column_name").eqNullSafe(F.col("q.column_name")), F.col("b.target").eqNullSafe(F.col("q.target"))]
    j = basic.alias("b").join(qw.alias("q"), keys[0] & keys[1], "left")
    return j.select(
        F.col("b.column_name").alias("column_name"), F.col("b.target").alias("target"), "count", "mean", "std", "min",
        "q25", "median", "q75", "max",
    )


def applicant_describe_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    return describe_by_target(Tables(spark, sf_dir).applicants)


APPLICANT_DESCRIBE_BY_TARGET_SQL = " UNION ALL ".join(
    f"SELECT '{c}' column_name, target, count({c}) \"count\", avg({c}::DOUBLE) mean, stddev_samp({c}::DOUBLE) std, "
    f"min({c}::DOUBLE) \"min\", quantile_cont({c}::DOUBLE, 0.25) q25, quantile_cont({c}::DOUBLE, 0.5) median, "
    f"quantile_cont({c}::DOUBLE, 0.75) q75, max({c}::DOUBLE) \"max\" FROM applicants GROUP BY target"
    for c in DESCRIBED_COLUMNS
)


def split_drift(applicants: DataFrame, exclude=("sk_id_curr", "target")) -> DataFrame:
    """Null shares of every column among training and test applicants, and how far apart their values lie.

    The distance is the largest gap between the two cumulative distributions for
    numbers and half the summed differences of the values' shares for text. All columns are counted
    value by value at once, and one sort gives the running shares of all of them.
    """
    columns = [c for c in applicants.columns if c not in exclude]
    text = set(string_columns(applicants))
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(c in text).alias("is_text"), (F.lit(None) if c in text else F.col(c)).cast("double").alias("number"),
                 (F.col(c) if c in text else F.lit(None)).cast("string").alias("word"))
        for c in columns])
    test = F.col("target").isNull()
    counts = applicants.select(test.alias("_test"), F.explode(cells).alias("_c")).groupBy("_c").agg(
        F.count_if(~F.col("_test")).alias("a"), F.count_if(F.col("_test")).alias("b")).select("_c.*", "a", "b")
    present = F.col("number").isNotNull() | F.col("word").isNotNull()
    run = ordered_running(
        counts, [F.col("column_name"), F.col("number"), F.col("word")],
        {"up_a": F.when(present, F.col("a")).otherwise(0), "up_b": F.when(present, F.col("b")).otherwise(0)})
    totals = run.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("a")).otherwise(0)).alias("has_a"), F.sum(F.when(present, F.col("b")).otherwise(0)).alias("has_b"),
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b"), F.max("up_a").alias("end_a"), F.max("up_b").alias("end_b"))

    def share(part: Column, whole: str) -> Column:
        return F.try_divide(part.cast("double"), F.col(whole))

    # A column's running counts begin where the column before it ended.
    gap = F.abs(share(F.col("up_a") - F.col("end_a") + F.col("has_a"), "has_a") - share(F.col("up_b") - F.col("end_b") + F.col("has_b"), "has_b"))
    apart = F.abs(share(F.col("a"), "has_a") - share(F.col("b"), "has_b"))
    found = run.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.first(share(F.col("all_a") - F.col("has_a"), "all_a")).alias("train_null_share"),
        F.first(share(F.col("all_b") - F.col("has_b"), "all_b")).alias("test_null_share"),
        F.max(F.when(present & ~F.col("is_text"), gap)).alias("_gap"), (F.sum(F.when(present & F.col("is_text"), apart)) / 2).alias("_apart"))
    names = applicants.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", "train_null_share", "test_null_share", F.coalesce("_gap", "_apart").alias("distance"))


def applicant_split_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_drift(Tables(spark, sf_dir).applicants)


def correlations(df: DataFrame, columns=CORRELATED_COLUMNS) -> DataFrame:
    """Pearson correlation of every column pair over pairwise-complete rows,
    all pairs in one aggregation pass."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").alias("n"),
                 F.when(F.isnan(F.col(f"r{i}")), F.lit(None)).otherwise(F.col(f"r{i}")).alias("r"))
        for i, (a, b) in enumerate(pairs)
    ])).alias("_p")).select("_p.*")


def applicant_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return correlations(Tables(spark, sf_dir).applicants)


APPLICANT_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' col_a, '{b}' col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL ELSE corr({a}::DOUBLE, {b}::DOUBLE) END r "
    f"FROM applicants"
    for i, a in enumerate(CORRELATED_COLUMNS) for b in CORRELATED_COLUMNS[i + 1:]
)


# ---------------------------------------------------------------- imputation and encoding

def group_impute(applicants: DataFrame, col: str = "ext_source_3",
                 groups=("organization_type", "name_income_type")) -> DataFrame:
    """Fill a column from the mean of the first group level that has values,
    then the overall mean; ``source`` names the level used."""
    overall = applicants.agg(F.avg(col)).first()[0]
    out = applicants.select("sk_id_curr", col, *groups)
    names = []
    for i, g in enumerate(groups):
        means = applicants.groupBy(g).agg(F.avg(col).alias(f"_m{i}")).where(F.col(g).isNotNull())
        out = out.join(means, g, "left")
        names.append(f"_m{i}")
    labels = ["organization", "income_type"] if list(groups) == ["organization_type", "name_income_type"] else list(groups)
    filled = F.coalesce(F.col(col), *[F.col(n) for n in names], F.lit(overall).cast("double"))
    source = F.when(F.col(col).isNotNull(), "own")
    for n, lab in zip(names, labels):
        source = source.when(F.col(n).isNotNull(), lab)
    source = source.otherwise("overall")
    return out.select("sk_id_curr", filled.alias("filled"), source.alias("source"))


def ext_score_group_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    return group_impute(Tables(spark, sf_dir).applicants)


EXT_SCORE_GROUP_IMPUTE_SQL = """
WITH o AS (SELECT organization_type, avg(ext_source_3) m FROM applicants GROUP BY 1),
i AS (SELECT name_income_type, avg(ext_source_3) m FROM applicants GROUP BY 1),
a AS (SELECT avg(ext_source_3) m FROM applicants)
SELECT sk_id_curr, coalesce(ext_source_3, o.m, i.m, a.m) filled,
  CASE WHEN ext_source_3 IS NOT NULL THEN 'own' WHEN o.m IS NOT NULL THEN 'organization'
       WHEN i.m IS NOT NULL THEN 'income_type' ELSE 'overall' END source
FROM applicants p LEFT JOIN o ON o.organization_type = p.organization_type
LEFT JOIN i ON i.name_income_type = p.name_income_type, a
"""


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def label_codes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Integer codes per categorical column: distinct values in byte order
    numbered from 0, null coded -1 where the column has nulls."""
    columns = columns or string_columns(df)
    cells = unpivot_as_text(df, columns).select("column_name", "value").distinct()
    values = cells.where(F.col("value").isNotNull())
    # Positions from one range-partitioned sort of (column, value), so even a
    # column with very many distinct values is numbered by many tasks; each
    # column's codes start from its smallest position.
    ranked = ordered_running(values, [F.col("column_name"), F.col("value")])
    base = ranked.groupBy("column_name").agg(F.min("_pos").alias("_base"))
    coded = ranked.join(base, "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_base")).cast("int").alias("code"))
    nulls = cells.where(F.col("value").isNull()).select("column_name", "value", F.lit(-1).alias("code"))
    return coded.unionByName(nulls)


def applicant_label_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return label_codes(Tables(spark, sf_dir).applicants)


def _label_codes_sql(columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' column_name, v value, (row_number() OVER (ORDER BY v::BLOB) - 1)::INT code "
            f"FROM (SELECT DISTINCT {c} v FROM applicants WHERE {c} IS NOT NULL)"
        )
        parts.append(f"SELECT '{c}', NULL, -1 WHERE EXISTS (SELECT 1 FROM applicants WHERE {c} IS NULL)")
    return " UNION ALL ".join(parts)


def safe_name(text: str) -> str:
    """Lowercase [a-z0-9_] column-name fragment."""
    s = re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")
    return s or "blank"


def one_hot(df: DataFrame, key: str, columns: list[str], null_category: bool = True) -> DataFrame:
    """One 0/1 column per observed value of each column (values fitted over
    the whole frame, so train and test share one schema), plus one for null
    when ``null_category`` and the column has nulls."""
    cats = unpivot_as_text(df, columns).select("column_name", "value").distinct().collect()
    by_col: dict[str, list] = {}
    for r in cats:
        by_col.setdefault(r.column_name, []).append(r.value)
    out_cols: list[Column] = []
    used: set[str] = set()
    for c in columns:
        vals = sorted(by_col.get(c, []), key=lambda v: (v is None, (v or "").encode()))
        for v in vals:
            if v is None and not null_category:
                continue
            base = f"{c}__{'null' if v is None else safe_name(v)}"
            name, k = base, 2
            while name in used:
                name, k = f"{base}_{k}", k + 1
            used.add(name)
            hit = F.col(c).isNull() if v is None else F.col(c).cast("string").eqNullSafe(F.lit(v))
            out_cols.append(F.when(hit, 1).otherwise(0).alias(name))
    return df.select(key, *out_cols)


def applicant_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = Tables(spark, sf_dir).applicants
    return one_hot(apps, "sk_id_curr", CATEGORY_COLUMNS + ["flag_own_car"], null_category=True)


# ---------------------------------------------------------------- score reports

def misclassified(applicants: DataFrame, low: float = 0.3, high: float = 0.7) -> DataFrame:
    s = external_score(training(applicants)).where(F.col("score").isNotNull())
    wrong = ((F.col("target") == 1) & (F.col("score") < low)) | ((F.col("target") == 0) & (F.col("score") > high))
    return s.where(wrong).select(
        "sk_id_curr", "target", "score", F.abs(F.col("target") - F.col("score")).alias("error"),
        "amt_income_total", "amt_credit", "name_income_type", "occupation_type",
    )


def misclassified_review_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return misclassified(Tables(spark, sf_dir).applicants)


MISCLASSIFIED_REVIEW_TABLE_SQL = """
SELECT sk_id_curr, target, 1 - ext_source_2 score, abs(target - (1 - ext_source_2)) error, amt_income_total, amt_credit,
  name_income_type, occupation_type
FROM applicants WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL
  AND ((target = 1 AND 1 - ext_source_2 < 0.3) OR (target = 0 AND 1 - ext_source_2 > 0.7))
"""


def default_binary_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = external_score(training(Tables(spark, sf_dir).applicants)).where(F.col("score").isNotNull())
    return binary_report(s, "target", "score", 0.5, by="name_contract_type")


DEFAULT_BINARY_REPORT_SQL = """
WITH s AS (SELECT target, name_contract_type, (1 - ext_source_2 > 0.5)::INT p FROM applicants WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL),
c AS (
  SELECT name_contract_type grp, count(*) FILTER (WHERE target = 1 AND p = 1) tp, count(*) FILTER (WHERE target = 0 AND p = 1) fp,
    count(*) FILTER (WHERE target = 0 AND p = 0) tn, count(*) FILTER (WHERE target = 1 AND p = 0) fn FROM s GROUP BY ROLLUP (name_contract_type)
)
SELECT grp, tp, fp, tn, fn, (tp + tn) / nullif(tp + fp + tn + fn, 0) accuracy, tp / nullif(tp + fp, 0) "precision",
  tp / nullif(tp + fn, 0) recall, 2 * tp / nullif(2 * tp + fp + fn, 0) f1, fp / nullif(fp + tn, 0) fpr FROM c
"""


def default_roc_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = external_score(training(Tables(spark, sf_dir).applicants)).where(F.col("score").isNotNull())
    return roc_auc(s, "target", "score", by="name_income_type")


def _auc_sql(seg: str) -> str:
    return f"""
SELECT g segment, count(*) FILTER (WHERE target = 1) positives, count(*) FILTER (WHERE target = 0) negatives,
  CASE WHEN count(*) FILTER (WHERE target = 1) = 0 OR count(*) FILTER (WHERE target = 0) = 0 THEN NULL ELSE
  (sum(rk) FILTER (WHERE target = 1) - count(*) FILTER (WHERE target = 1) * (count(*) FILTER (WHERE target = 1) + 1) / 2.0)
  / (count(*) FILTER (WHERE target = 1) * count(*) FILTER (WHERE target = 0)) END auc
FROM (
  SELECT *, (rank() OVER w + (count(*) OVER (PARTITION BY g, score) - 1) / 2.0) rk FROM (
    SELECT {seg} g, target, 1 - ext_source_2 score, name_income_type FROM applicants WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL
  ) WINDOW w AS (PARTITION BY g ORDER BY score)
) GROUP BY g"""


DEFAULT_ROC_BY_SEGMENT_SQL = _auc_sql("name_income_type") + " UNION ALL " + _auc_sql("NULL::VARCHAR")

F1_GRID = [k / 100 for k in range(10, 51)]


def default_best_f1_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = external_score(training(Tables(spark, sf_dir).applicants)).where(F.col("score").isNotNull())
    return threshold_f1(s, "target", "score", F1_GRID).select("threshold", "tp", "fp", "fn", "f1", "best")


DEFAULT_BEST_F1_THRESHOLD_SQL = """
WITH s AS (SELECT target, 1 - ext_source_2 score FROM applicants WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL),
g AS (SELECT k / 100 threshold FROM range(10, 51) r(k)),
c AS (
  SELECT threshold, count(*) FILTER (WHERE target = 1 AND score > threshold) tp, count(*) FILTER (WHERE target = 0 AND score > threshold) fp,
    count(*) FILTER (WHERE target = 1 AND NOT score > threshold) fn FROM g, s GROUP BY threshold
),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END f1 FROM c)
SELECT threshold, tp, fp, fn, f1, CASE WHEN threshold = (SELECT min(threshold) FROM f WHERE f1 = (SELECT max(f1) FROM f)) THEN 1 ELSE 0 END best FROM f
"""


def blend(scores: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Mean and weighted mean of several models' scores per id, over ids that
    every model scored (a long table id, model, score)."""
    n = len(weights)
    agg = scores.where(F.col("score").isNotNull()).groupBy("sk_id_curr").agg(
        F.count_distinct("model").alias("models"),
        F.avg("score").alias("mean_score"),
        sum([F.sum(F.when(F.col("model") == m, F.col("score") * w)) for m, w in list(weights.items())[1:]],
            F.sum(F.when(F.col("model") == list(weights)[0], F.col("score") * list(weights.values())[0]))).alias("weighted_score"),
    )
    return agg.where(F.col("models") == n).select("sk_id_curr", "mean_score", "weighted_score", F.col("models").cast("int").alias("models"))


def external_score_models(applicants: DataFrame) -> DataFrame:
    """Long table of three baseline models, one per external score."""
    models = [("a", "ext_source_1"), ("b", "ext_source_2"), ("c", "ext_source_3")]
    return applicants.select(
        "sk_id_curr",
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), (F.lit(1.0) - F.col(c)).alias("score")) for m, c in models])).alias("_m"),
    ).select("sk_id_curr", "_m.model", "_m.score").where(F.col("score").isNotNull())


def default_prediction_blend(spark: SparkSession, sf_dir: str) -> DataFrame:
    scores = external_score_models(Tables(spark, sf_dir).applicants)
    return blend(scores, {"a": 0.2, "b": 0.5, "c": 0.3})


DEFAULT_PREDICTION_BLEND_SQL = """
SELECT sk_id_curr, ((1 - ext_source_1) + (1 - ext_source_2) + (1 - ext_source_3)) / 3 mean_score,
  0.2 * (1 - ext_source_1) + 0.5 * (1 - ext_source_2) + 0.3 * (1 - ext_source_3) weighted_score, 3 models
FROM applicants WHERE ext_source_1 IS NOT NULL AND ext_source_2 IS NOT NULL AND ext_source_3 IS NOT NULL
"""


def switch_predictions(df: DataFrame, first: Column, second: Column, cutoff: float) -> DataFrame:
    use_second = (first > F.lit(cutoff)) & second.isNotNull()
    return df.select(
        "sk_id_curr", F.when(use_second, second).otherwise(first).alias("final"),
        F.when(F.coalesce(use_second, F.lit(False)), 1).otherwise(0).alias("switched"),
    )


def default_prediction_switch(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = Tables(spark, sf_dir).applicants
    return switch_predictions(apps, F.lit(1.0) - F.col("ext_source_2"), F.lit(1.0) - F.col("ext_source_3"), 0.8)


DEFAULT_PREDICTION_SWITCH_SQL = """
SELECT sk_id_curr, CASE WHEN 1 - ext_source_2 > 0.8 AND ext_source_3 IS NOT NULL THEN 1 - ext_source_3 ELSE 1 - ext_source_2 END final,
  CASE WHEN 1 - ext_source_2 > 0.8 AND ext_source_3 IS NOT NULL THEN 1 ELSE 0 END switched
FROM applicants
"""


# Columns of the applicants table, in stored order.
APPLICANT_COLUMNS = ['sk_id_curr', 'target', 'name_contract_type', 'code_gender', 'flag_own_car', 'cnt_children', 'amt_income_total', 'amt_credit', 'amt_annuity', 'amt_goods_price', 'name_income_type', 'name_education_type', 'occupation_type', 'organization_type', 'days_birth', 'days_employed', 'region_rating_client', 'ext_source_1', 'ext_source_2', 'ext_source_3', 'flag_document_2', 'flag_document_3', 'flag_document_4', 'flag_document_5', 'flag_document_6', 'flag_document_7', 'flag_document_8', 'flag_document_9', 'flag_document_10', 'flag_document_11', 'flag_document_12', 'flag_document_13', 'flag_document_14', 'flag_document_15', 'flag_document_16', 'flag_document_17', 'flag_document_18', 'flag_document_19', 'flag_document_20', 'flag_document_21']
APPLICANT_STRING_COLUMNS = ['name_contract_type', 'code_gender', 'flag_own_car', 'name_income_type', 'name_education_type', 'occupation_type', 'organization_type']

_kept = [c for c in APPLICANT_COLUMNS if c not in ("sk_id_curr", "target")]

APPLICANT_COLUMN_PROFILE_SQL = _profile_sql(APPLICANT_COLUMNS)

SPARSE_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' column_name, (count(*) - count({c})) / count(*) null_share, "
    f"(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END)::BIGINT \"values\", "
    f"CASE WHEN (count(*) - count({c})) / count(*) > 0.4 THEN 'sparse' "
    f"WHEN count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END = 1 THEN 'constant' ELSE 'keep' END verdict "
    f"FROM applicants" for c in _kept
)

APPLICANT_LABEL_CODES_SQL = _label_codes_sql(APPLICANT_STRING_COLUMNS)
