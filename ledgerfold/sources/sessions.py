"""Raw web sessions: declared schemas for the JSON columns and flattening.

The export stores device, location, totals and traffic source as JSON object
strings, totals numbers as JSON strings with absent keys meaning zero, and
custom dimensions as a Python-literal list. Parsing uses ``from_json`` with
declared schemas, so no schema is inferred and every task parses its own
rows; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerfold.functions.scalars import yyyymmdd_to_date

RAW_SESSION_SCHEMA = StructType([
    StructField("full_visitor_id", StringType()),
    StructField("channel_grouping", StringType()),
    StructField("date", IntegerType()),
    StructField("visit_id", LongType()),
    StructField("visit_number", LongType()),
    StructField("visit_start_time", LongType()),
    StructField("device", StringType()),
    StructField("geo_network", StringType()),
    StructField("custom_dimensions", StringType()),
    StructField("totals", StringType()),
    StructField("traffic_source", StringType()),
])

DEVICE = StructType([
    StructField("browser", StringType()),
    StructField("operatingSystem", StringType()),
    StructField("isMobile", BooleanType()),
    StructField("deviceCategory", StringType()),
])

GEO = StructType([
    StructField(n, StringType()) for n in ("continent", "subContinent", "country", "city", "networkDomain")
])

# Keys of the totals object; values are JSON strings holding integers.
TOTALS_KEYS = [
    "visits", "hits", "pageviews", "bounces", "newVisits", "timeOnSite", "sessionQualityDim",
    "transactions", "transactionRevenue", "totalTransactionRevenue",
]
TOTALS = StructType([StructField(k, StringType()) for k in TOTALS_KEYS])

TRAFFIC = StructType([
    StructField("campaign", StringType()),
    StructField("source", StringType()),
    StructField("medium", StringType()),
    StructField("keyword", StringType()),
    StructField("referralPath", StringType()),
    StructField("isTrueDirect", BooleanType()),
])

CUSTOM_DIMENSIONS = ArrayType(StructType([StructField("index", StringType()), StructField("value", StringType())]))


def total(name: str) -> Column:
    """A totals number as bigint, null when the key is absent."""
    return F.from_json("totals", TOTALS).getField(name).cast("bigint")


def device(name: str) -> Column:
    return F.from_json("device", DEVICE).getField(name)


def geo(name: str) -> Column:
    return F.from_json("geo_network", GEO).getField(name)


def traffic(name: str) -> Column:
    return F.from_json("traffic_source", TRAFFIC).getField(name)


def visit_date() -> Column:
    return yyyymmdd_to_date("date")


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """Typed flat session table: one row per raw row, repeats kept."""
    dev = F.from_json("device", DEVICE)
    g = F.from_json("geo_network", GEO)
    tot = F.from_json("totals", TOTALS)
    ts = F.from_json("traffic_source", TRAFFIC)
    return sessions.select(
        "full_visitor_id", "visit_id", "visit_number", "visit_start_time", "channel_grouping",
        visit_date().alias("visit_date"),
        dev.getField("browser").alias("device_browser"),
        dev.getField("deviceCategory").alias("device_category"),
        dev.getField("isMobile").alias("device_is_mobile"),
        g.getField("continent").alias("geo_continent"),
        g.getField("country").alias("geo_country"),
        tot.getField("hits").cast("bigint").alias("totals_hits"),
        tot.getField("pageviews").cast("bigint").alias("totals_pageviews"),
        tot.getField("bounces").cast("bigint").alias("totals_bounces"),
        tot.getField("newVisits").cast("bigint").alias("totals_new_visits"),
        tot.getField("timeOnSite").cast("bigint").alias("totals_time_on_site"),
        tot.getField("transactions").cast("bigint").alias("totals_transactions"),
        tot.getField("transactionRevenue").cast("bigint").alias("totals_transaction_revenue"),
        ts.getField("source").alias("ts_source"),
        ts.getField("medium").alias("ts_medium"),
        ts.getField("keyword").alias("ts_keyword"),
        ts.getField("referralPath").alias("ts_referral_path"),
        ts.getField("isTrueDirect").alias("ts_is_true_direct"),
    )


def read_raw_sessions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw sessions with the declared schema; the visitor id stays text."""
    reader = spark.read.schema(RAW_SESSION_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return reader.format(fmt).load(path)


def write_flat_sessions(sessions: DataFrame, path: str) -> None:
    """Write the flat session table as Parquet partitioned by visit month,
    so later date-window jobs prune whole months."""
    flat = flatten_sessions(sessions).withColumn("visit_month", F.trunc("visit_date", "month"))
    flat.write.mode("overwrite").partitionBy("visit_month").parquet(path)

