"""Streaming jobs run over a folder of tables: card transaction ingest, daily
session revenue and loan arrears.

Each job starts its stream with an available-now trigger (process what has
arrived, then stop) and a checkpoint, so calling it again resumes where it
stopped; the result is the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.sinks import run_dir
from ledgerfold.sources.tables import Tables, table_path


def stream_source(sf_dir: str, name: str) -> str:
    """A glob matching a table's stored path, as the file stream source needs
    a folder or a pattern rather than a single file path."""
    path = table_path(sf_dir, name)
    return path[:-1] + "[" + path[-1] + "]"
from ledgerfold.streaming.daily_revenue import read_daily_revenue, start_daily_revenue
from ledgerfold.streaming.ingest import start_ingest
from ledgerfold.streaming.loan_arrears import read_loan_arrears, start_loan_arrears


def run_card_ingest(spark: SparkSession, source: str, cards: DataFrame, out: str, runs: int = 1) -> DataFrame:
    """Run the ingest ``runs`` times against one checkpoint (later runs find
    nothing new) and return the clean table."""
    for _ in range(runs):
        q = start_ingest(spark, source, cards, f"{out}/clean", f"{out}/quarantine", f"{out}/checkpoint")
        q.awaitTermination()
    return spark.read.parquet(f"{out}/clean")


def card_transaction_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "card_transaction_stream_ingest")
    return run_card_ingest(spark, stream_source(sf_dir, "card_transactions"), Tables(spark, sf_dir).cards, out)


CARD_TRANSACTION_STREAM_INGEST_SQL = """
SELECT DISTINCT t.*, t.month_lag >= 1 is_new, date_trunc('month', t.purchase_date)::DATE purchase_month
FROM card_transactions t
WHERE t.authorized_flag IN ('Y', 'N') AND t.category_1 IN ('Y', 'N') AND t.card_id IN (SELECT card_id FROM cards)
  AND t.purchase_date IS NOT NULL AND t.purchase_amount IS NOT NULL
"""


def run_daily_revenue(spark: SparkSession, source: str, out: str, runs: int = 1) -> DataFrame:
    for _ in range(runs):
        q = start_daily_revenue(spark, source, f"{out}/unique_rows", f"{out}/daily", f"{out}/checkpoint")
        q.awaitTermination()
    return read_daily_revenue(spark, f"{out}/daily")


def session_stream_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "session_stream_daily_revenue")
    return run_daily_revenue(spark, stream_source(sf_dir, "web_sessions"), out)


SESSION_STREAM_DAILY_REVENUE_SQL = """
SELECT strptime(date::VARCHAR, '%Y%m%d')::DATE visit_date, channel_grouping, count(*) sessions,
  count(*) FILTER (WHERE coalesce(json_extract_string(totals, '$.transactions')::BIGINT >= 1, false)) buying_sessions,
  sum(coalesce(json_extract_string(totals, '$.transactionRevenue')::BIGINT, 0))::BIGINT revenue
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY 1, 2
"""


def run_loan_arrears(spark: SparkSession, source: str, out: str, runs: int = 1) -> DataFrame:
    schema = spark.read.parquet(source).schema
    for _ in range(runs):
        q = start_loan_arrears(spark, source, schema, f"{out}/rows", f"{out}/totals", f"{out}/checkpoint")
        q.awaitTermination()
    return read_loan_arrears(spark, f"{out}/totals")


def loan_arrears_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each prior loan owes and has paid, from repayment rows read as a stream."""
    return run_loan_arrears(spark, stream_source(sf_dir, "instalments"), run_dir(spark, "loan_arrears_stream"))


LOAN_ARREARS_STREAM_SQL = """
WITH i AS (
  SELECT sk_id_prev, num_instalment_number, max(amt_instalment) amount, coalesce(sum(amt_payment), 0) paid,
    coalesce(bool_or(days_entry_payment > days_instalment), false) late, max(days_entry_payment)::DOUBLE last
  FROM (SELECT DISTINCT * FROM instalments) GROUP BY 1, 2
)
SELECT sk_id_prev, count(*) instalments, sum(amount) due, sum(paid) paid, count(*) FILTER (WHERE amount - paid > 0.01) short,
  count(*) FILTER (WHERE late) late, max(last) last_payment FROM i GROUP BY 1
"""
