"""Revenue and sessions per day and channel, maintained from a session stream.

Each micro-batch (``foreachBatch``):

1. keeps one copy of each exact row and drops rows already recorded by
   earlier batches (anti join on a row hash against the store of unique rows,
   restricted to the days the batch touches);
2. writes the new unique rows to that store under (day, ``batch_id``)
   partitions, overwriting those partitions, so a replayed batch rewrites the
   same rows instead of adding them twice;
3. recomputes the totals of every touched day from the store and overwrites
   only those day partitions of the output (dynamic partition overwrite).

Totals are always recomputed from stored unique rows, never incremented,
so restarts and replays cannot lose or double-count sessions, and late
rows of any age simply touch an older day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.sources.sessions import RAW_SESSION_SCHEMA, total, visit_date
from ledgerfold.streaming.ingest import _exists

RAW_COLUMNS = [f.name for f in RAW_SESSION_SCHEMA.fields]


def row_hash() -> F.Column:
    """Hash of the whole raw row (nulls distinguished from empty text)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS])), 256)


def slim_rows(batch: DataFrame) -> DataFrame:
    """One copy of each raw row, reduced to what the totals need."""
    return batch.select(*RAW_COLUMNS).distinct().select(
        row_hash().alias("row_hash"), visit_date().alias("visit_date"), "channel_grouping",
        F.coalesce(total("transactions") >= 1, F.lit(False)).alias("buying"),
        F.coalesce(total("transactionRevenue"), F.lit(0).cast("bigint")).alias("revenue"),
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("visit_date", "channel_grouping").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("buying").alias("buying_sessions"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def by_day(rows: DataFrame) -> DataFrame:
    """Gather each day's rows before they are written, so that a day gets a file or a few rather than one from every task."""
    return rows.hint("rebalance", "visit_date")


def process_batch(batch: DataFrame, batch_id: int, store_path: str, output_path: str) -> None:
    spark = batch.sparkSession
    rows = slim_rows(batch).persist()
    try:
        days = [r[0] for r in rows.select("visit_date").distinct().collect()]
        if not days:
            return
        fresh = rows
        if _exists(spark, store_path):
            seen = spark.read.parquet(store_path).where(
                F.col("visit_date").isin(days) & (F.col("batch_id") != batch_id)
            ).select("row_hash")
            fresh = rows.join(seen, "row_hash", "left_anti")
        by_day(fresh).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("visit_date", "batch_id").parquet(store_path)
        stored = spark.read.parquet(store_path).where(F.col("visit_date").isin(days))
        by_day(daily_totals(stored)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "visit_date").parquet(output_path)
    finally:
        rows.unpersist()


def start_daily_revenue(spark: SparkSession, source: str, store_path: str, output_path: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume, from ``checkpoint``) the daily revenue stream."""
    reader = spark.readStream.schema(RAW_SESSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(df, bid, store_path, output_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_revenue(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("visit_date", "channel_grouping", "sessions", "buying_sessions", "revenue")
