"""Streaming ingest of card transactions into a clean, deduplicated table.

Files arriving in a landing folder are read with a declared schema by
Structured Streaming. Each micro-batch (``foreachBatch``):

1. drops exact repeats inside the batch;
2. splits rows into passing and failing ones; failing rows are appended to a
   quarantine table with the reason;
3. removes passing rows already present in the clean table (a null-safe anti
   join restricted to the purchase months the batch touches, so only those
   partitions are read);
4. appends the rest to the clean table, partitioned by purchase month.

Step 3 makes a replayed batch harmless: if a batch was written but its
offset not yet committed when the job stopped, the rows it wrote are found
and skipped on restart. No streaming state grows with the data, so late
rows of any age are handled the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_SCHEMA = StructType([
    StructField("authorized_flag", StringType()),
    StructField("card_id", StringType()),
    StructField("city_id", IntegerType()),
    StructField("category_1", StringType()),
    StructField("installments", IntegerType()),
    StructField("category_3", StringType()),
    StructField("merchant_category_id", IntegerType()),
    StructField("merchant_id", StringType()),
    StructField("month_lag", IntegerType()),
    StructField("purchase_amount", DoubleType()),
    StructField("purchase_date", TimestampNTZType()),
    StructField("category_2", DoubleType()),
    StructField("state_id", IntegerType()),
    StructField("subsector_id", IntegerType()),
])
COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]


def failure_reason(known_card: Column) -> Column:
    """First failed check of a row, or null when it passes."""
    yn = ["Y", "N"]
    return (
        F.when(~F.coalesce(F.col("authorized_flag").isin(yn), F.lit(False)), "bad authorized_flag")
        .when(~F.coalesce(F.col("category_1").isin(yn), F.lit(False)), "bad category_1")
        .when(~known_card, "unknown card_id")
        .when(F.col("purchase_date").isNull(), "missing purchase_date")
        .when(F.col("purchase_amount").isNull(), "missing purchase_amount")
    )


def clean_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *COLUMNS, (F.col("month_lag") >= 1).alias("is_new"),
        F.trunc(F.col("purchase_date").cast("date"), "month").alias("purchase_month"),
    )


def process_batch(batch: DataFrame, batch_id: int, cards: DataFrame, clean_path: str, quarantine_path: str) -> None:
    spark = batch.sparkSession
    rows = batch.select(*COLUMNS).distinct()
    known = cards.select("card_id").distinct().withColumn("_known", F.lit(True))
    checked = rows.join(known, "card_id", "left").withColumn(
        "_reason", failure_reason(F.coalesce(F.col("_known"), F.lit(False)))
    )
    checked = checked.persist()
    try:
        bad = checked.where(F.col("_reason").isNotNull())
        bad.select(*COLUMNS, F.col("_reason").alias("reason"), F.lit(batch_id).alias("batch_id")).write.mode(
            "append").parquet(quarantine_path)
        good = clean_columns(checked.where(F.col("_reason").isNull()))
        fresh = good
        if _exists(spark, clean_path):
            months = [r[0] for r in good.select("purchase_month").distinct().collect()]
            existing = spark.read.parquet(clean_path).where(F.col("purchase_month").isin(months))
            cond = None
            for c in COLUMNS:
                e = F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
                cond = e if cond is None else cond & e
            fresh = good.alias("n").join(existing.alias("o"), cond, "left_anti")
        fresh.write.mode("append").partitionBy("purchase_month").parquet(clean_path)
    finally:
        checked.unpersist()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def start_ingest(spark: SparkSession, source: str, cards: DataFrame, clean_path: str, quarantine_path: str,
                 checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume, from ``checkpoint``) the ingest stream."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(df, bid, cards, clean_path, quarantine_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
