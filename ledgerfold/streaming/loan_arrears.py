"""What each loan owes and has paid, kept up to date while repayment rows arrive.

Each micro-batch (``foreachBatch``) stores its rows under its ``batch_id``,
overwriting that partition, so a replayed batch stores the same rows again. The
totals of the loans that it touches are then computed anew from all their stored
rows, each exact row once, and written under the same ``batch_id``. A loan's
current totals are those of its latest batch, so late and repeated rows, restarts
and replays cannot lose or double-count anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Payments this far below an instalment's amount still settle it.
TOLERANCE = 0.01
TOTALS = ["instalments", "due", "paid", "short", "late", "last_payment"]


def loan_totals(rows: DataFrame) -> DataFrame:
    """Totals per loan from distinct repayment rows; an instalment paid in parts has several rows."""
    per_instalment = rows.groupBy("sk_id_prev", "num_instalment_number").agg(
        F.max("amt_instalment").alias("amount"), F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("paid"),
        F.max(F.coalesce(F.col("days_entry_payment") > F.col("days_instalment"), F.lit(False))).alias("late"),
        F.max("days_entry_payment").cast("double").alias("last"))
    return per_instalment.groupBy("sk_id_prev").agg(
        F.count("*").alias("instalments"), F.sum("amount").alias("due"), F.sum("paid").alias("paid"),
        F.count_if(F.col("amount") - F.col("paid") > TOLERANCE).alias("short"), F.count_if("late").alias("late"), F.max("last").alias("last_payment"))


def process_batch(batch: DataFrame, batch_id: int, store_path: str, output_path: str) -> None:
    spark = batch.sparkSession

    def write(df: DataFrame, path: str) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    write(batch.distinct(), store_path)
    stored = spark.read.parquet(store_path)
    touched = stored.where(F.col("batch_id") == batch_id).select("sk_id_prev").distinct()
    rows = stored.where(F.col("batch_id") <= batch_id).join(touched, "sk_id_prev", "left_semi").drop("batch_id").distinct()
    write(loan_totals(rows), output_path)


def start_loan_arrears(spark: SparkSession, source: str, schema: StructType, store_path: str, output_path: str, checkpoint: str,
                       available_now: bool = True):
    """Start (or resume, from ``checkpoint``) the stream over the Parquet files that match ``source``."""
    writer = spark.readStream.schema(schema).parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, store_path, output_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loan_arrears(spark: SparkSession, output_path: str) -> DataFrame:
    """The current totals of every loan."""
    latest = spark.read.parquet(output_path).groupBy("sk_id_prev").agg(F.max_by(F.struct(*TOTALS), "batch_id").alias("now"))
    return latest.select("sk_id_prev", "now.*")
