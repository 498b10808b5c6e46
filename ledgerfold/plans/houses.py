"""House sales with the macro series: cleaned features and a price forecast.

Sales and the daily macro series are joined by date. Values that contradict each other are
emptied or repaired by ordered rules, priced sales with an impossible price per square metre
are left out, and sales volumes, ratios and text codes are added.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.scalars import safe_div
from ledgerfold.operators.models import feature_pipeline, fill_numeric, numeric_columns
from ledgerfold.operators.quantiles import exact_quantiles
from ledgerfold.operators.repair import apply_rules, patch_cells, trim_outliers
from ledgerfold.plans.applicants import label_codes
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sinks import log_run, materialize, run_dir, write_csv
from ledgerfold.sources.tables import Tables

#: What makes a value impossible, and what becomes of it, in the order in which the rules apply.
REPAIRS = [
    ("life_sq > full_sq", {"life_sq": "null"}),
    ("life_sq < 5", {"life_sq": "null"}),
    ("full_sq < 5", {"full_sq": "null"}),
    ("kitch_sq >= life_sq", {"kitch_sq": "null"}),
    ("kitch_sq in (0, 1)", {"kitch_sq": "null"}),
    ("full_sq > 210 and life_sq / full_sq < 0.3", {"full_sq": "null"}),
    ("life_sq > 300", {"life_sq": "null", "full_sq": "null"}),
    ("build_year not between 1500 and 2100", {"build_year": "null"}),
    ("num_room = 0", {"num_room": "null"}),
    ("floor = 0", {"floor": "null"}),
    ("max_floor = 0", {"max_floor": "null"}),
    ("floor > max_floor", {"max_floor": "null"}),
    ("state = 33", {"state": "null"}),
]
#: Prices per square metre outside these limits are booking errors.
LEAST_UNIT_PRICE, MOST_UNIT_PRICE = 10_000, 600_000
MACRO = ["oil_price", "usd_rate", "eur_rate", "gdp", "gdp_growth", "cpi", "ppi", "trade_balance"]
TEXT = ["product_type", "sub_area"]


def misplaced_years(sales: DataFrame) -> DataFrame:
    """Cell corrections for sales whose kitchen area holds the building year."""
    found = sales.where("kitch_sq between 1500 and 2100")
    year = F.struct(F.lit("build_year").alias("column_name"), F.col("kitch_sq").cast("int").cast("string").alias("value"))
    area = F.struct(F.lit("kitch_sq").alias("column_name"), F.lit(None).cast("string").alias("value"))
    return found.select("id", F.explode(F.array(year, area)).alias("_c")).select("id", "_c.*")


def price_features(sales: DataFrame, macro: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """One row per sale, but for priced ones with an impossible unit price.

    ``corrections`` are further cells to overwrite (id, column_name, value). Volumes count the sales of the same
    month and week among the priced or the unpriced ones. A sale on a day without macro values keeps nulls there. Text is
    coded in byte order, -1 for null.
    """
    patches = misplaced_years(sales)
    if corrections is not None:
        patches = patches.unionByName(corrections)
    areas = ["full_sq", "life_sq", "kitch_sq", "floor", "max_floor", "build_year", "num_room", "state"]
    repaired = apply_rules(patch_cells(sales, patches, "id", areas), REPAIRS)
    kept = trim_outliers(repaired, "price / full_sq", LEAST_UNIT_PRICE, MOST_UNIT_PRICE)
    rows = kept.select("*", F.trunc("timestamp", "month").alias("_month"), F.trunc("timestamp", "week").alias("_week"), F.col("price").isNotNull().alias("_priced"))
    for unit in ("month", "week"):
        # One row for each period, so a busy one is summed before it is attached.
        volume = rows.groupBy("_priced", f"_{unit}").agg(F.count("*").alias(f"{unit}_sales"))
        rows = rows.join(F.broadcast(volume), ["_priced", f"_{unit}"])
    codes = label_codes(kept, TEXT)
    for name in TEXT:
        own = codes.where(F.col("column_name") == name).select(F.col("value").alias(f"_{name}"), F.col("code").alias(f"{name}_code"))
        rows = rows.join(own, F.col(name).eqNullSafe(F.col(f"_{name}")), "left")
    series = macro.groupBy(F.col("timestamp").alias("_day")).agg(*[F.max(c).alias(c) for c in MACRO])
    rows = rows.join(series, F.col("timestamp") == F.col("_day"), "left")
    return rows.select(
        "id", "timestamp", "price", *areas, "month_sales", "week_sales",
        F.month("timestamp").alias("month"), F.dayofweek("timestamp").alias("day_of_week"),
        safe_div("floor", "max_floor").alias("relative_floor"), safe_div("kitch_sq", "full_sq").alias("kitchen_share"),
        safe_div("life_sq", "full_sq").alias("living_share"), safe_div("life_sq", "num_room").alias("room_size"),
        safe_div("life_sq", "max_floor").alias("living_per_floor"), (F.year("timestamp") - F.col("build_year")).alias("age"),
        (F.col("life_sq") * F.col("state")).alias("living_by_state"), (F.col("floor") * F.col("state")).alias("floor_by_state"),
        *[f"{name}_code" for name in TEXT], *MACRO)


def listing_price_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return price_features(t.house_sales, t.macro)


def _repaired_sql() -> str:
    """The repairs as one step after the other."""
    steps, last = [], "patched"
    for i, (condition, changes) in enumerate(REPAIRS):
        new = ", ".join(f"CASE WHEN {condition} THEN NULL ELSE {c} END AS {c}" for c in changes)
        steps.append(f"s{i} AS (SELECT * REPLACE ({new}) FROM {last})")
        last = f"s{i}"
    return ",\n".join(steps) + f",\nkept AS (SELECT * FROM {last} WHERE coalesce(price / full_sq BETWEEN {LEAST_UNIT_PRICE} AND {MOST_UNIT_PRICE}, true))"


def _code_sql(name: str) -> str:
    return f"CASE WHEN {name} IS NULL THEN -1 ELSE (SELECT count(DISTINCT o.{name}) FROM kept o WHERE o.{name} < k.{name}) END::INT {name}_code"


LISTING_PRICE_FEATURES_SQL = f"""
WITH patched AS (
  SELECT * REPLACE (CASE WHEN kitch_sq BETWEEN 1500 AND 2100 THEN kitch_sq::INT ELSE build_year END AS build_year,
    CASE WHEN kitch_sq BETWEEN 1500 AND 2100 THEN NULL ELSE kitch_sq END AS kitch_sq) FROM house_sales
),
{_repaired_sql()}
SELECT id, k."timestamp", price, full_sq, life_sq, kitch_sq, floor, max_floor, build_year, num_room, state,
  count(*) OVER (PARTITION BY price IS NULL, date_trunc('month', k."timestamp")) month_sales,
  count(*) OVER (PARTITION BY price IS NULL, date_trunc('week', k."timestamp")) week_sales,
  month(k."timestamp")::INT "month", (dayofweek(k."timestamp") + 1)::INT day_of_week,
  floor / max_floor relative_floor, kitch_sq / full_sq kitchen_share, life_sq / full_sq living_share, life_sq / num_room room_size,
  life_sq / max_floor living_per_floor, (year(k."timestamp") - build_year)::INT age, life_sq * state living_by_state, floor * state floor_by_state,
  {", ".join(_code_sql(c) for c in TEXT)}, {", ".join(MACRO)}
FROM kept k LEFT JOIN macro m ON m."timestamp" = k."timestamp"
"""


# ---------------------------------------------------------------- prices

NOT_FEATURES = ("id", "timestamp", "price", "log_price", "score")


def log_error(df: DataFrame, score: str) -> float | None:
    """Root mean squared error of log prices."""
    return df.agg(F.sqrt(F.avg((F.col("log_price") - F.col(score)) ** 2))).first()[0]


def price_forecast(sales: DataFrame, macro: DataFrame, seed: int = 0) -> DataFrame:
    """Prices of the unpriced sales: the mean of boosted trees with the macro series and a forest without it.

    Both learn log prices. The last fifth of the priced sales in time is held out first, to log each model's
    error on sales later than those it learned from; the final models then learn from all priced sales.
    """
    spark = sales.sparkSession
    out = run_dir(spark, "house_price_regression")
    table = materialize(price_features(sales, macro).withColumn("log_price", F.log1p("price")), f"{out}/features")
    priced = table.where("price is not null")
    days = priced.select(F.unix_date("timestamp").alias("day"))
    border = exact_quantiles(days, "day", [0.8])[0.8]
    if border is None:
        return table.select("id", F.lit(None).cast("double").alias("price")).where("id is null")
    later = F.unix_date("timestamp") > border
    every = numeric_columns(table, NOT_FEATURES)
    learners = {
        "boosted": (every, GBTRegressor(labelCol="log_price", maxIter=40, maxDepth=5, stepSize=0.1, subsamplingRate=0.7, seed=seed)),
        "forest": ([c for c in every if c not in MACRO], RandomForestRegressor(labelCol="log_price", numTrees=60, maxDepth=8, seed=seed)),
    }
    errors, forecasts = {}, None
    for name, (columns, learner) in learners.items():
        filled = fill_numeric(table, columns)
        rows = cut_lineage(feature_pipeline(columns, []).fit(filled).transform(filled).select("id", "timestamp", "price", "log_price", "features"))
        known = rows.where("price is not null")
        earlier = known.where(~later)
        errors[name] = log_error(learner.fit(earlier).transform(known.where(later)), "prediction")
        scored = learner.fit(known).transform(rows.where("price is null")).select("id", F.col("prediction").alias("score"))
        forecasts = scored if forecasts is None else forecasts.unionAll(scored)
    mean = known.where(~later).agg(F.avg("log_price")).first()[0]
    errors["mean_only"] = log_error(known.where(later).withColumn("mean", F.lit(mean)), "mean")
    log_run(spark, "house_price_regression", [errors], {"held_out_from_day": border, "seed": seed})
    prices = materialize(forecasts.groupBy("id").agg(F.expm1(F.avg("score")).alias("price")), f"{out}/prices")
    write_csv(prices, f"{out}/submission")
    return prices


def house_price_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return price_forecast(t.house_sales, t.macro)
