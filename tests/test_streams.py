import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerfold.plans import streams
from ledgerfold.sources.sessions import RAW_SESSION_SCHEMA
from ledgerfold.sources.tables import table_path
from ledgerfold.streaming.daily_revenue import process_batch
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_card_ingest_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(streams.card_transaction_stream_ingest(spark, d), streams.CARD_TRANSACTION_STREAM_INGEST_SQL, d)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_daily_revenue_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(streams.session_stream_daily_revenue(spark, d), streams.SESSION_STREAM_DAILY_REVENUE_SQL, d)


def test_restart_and_late_batches_do_not_double_count(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(base, "landing")
    rows = spark.read.parquet(table_path(odd_dir, "web_sessions"))
    # Write the table as three files; the later files repeat earlier rows.
    a, b = rows.randomSplit([0.5, 0.5], seed=1)
    a.write.parquet(os.path.join(landing, "p1"))
    out = os.path.join(base, "out")
    first = streams.run_daily_revenue(spark, os.path.join(landing, "*"), out).collect()
    b.write.parquet(os.path.join(landing, "p2"))
    a.limit(50).write.parquet(os.path.join(landing, "p3"))
    again = streams.run_daily_revenue(spark, os.path.join(landing, "*"), out, runs=2)
    assert_matches_sql(again, streams.SESSION_STREAM_DAILY_REVENUE_SQL, odd_dir)
    assert first


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_loan_arrears_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(streams.loan_arrears_stream(spark, d), streams.LOAN_ARREARS_STREAM_SQL, d)


def test_loan_arrears_after_each_batch_and_a_restart(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(table_path(odd_dir, "instalments"))
    a, b = rows.randomSplit([0.5, 0.5], seed=2)
    a.write.parquet(f"{tmp_path}/landing/p1")
    first = streams.run_loan_arrears(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out")
    assert first.count() == a.select("sk_id_prev").distinct().count()
    b.write.parquet(f"{tmp_path}/landing/p2")
    a.limit(50).write.parquet(f"{tmp_path}/landing/p3")
    again = streams.run_loan_arrears(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", runs=2)
    assert_matches_sql(again, streams.LOAN_ARREARS_STREAM_SQL, odd_dir)


def test_daily_revenue_stores_each_day_in_one_file(spark, tmp_path):
    """Else every task writes a file for every day, and their number grows with the tasks."""
    values = {"date": F.lit(20170801) + F.col("id") % 3, "full_visitor_id": F.col("id")}
    sessions = spark.range(300).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SESSION_SCHEMA])
    process_batch(sessions, 0, f"{tmp_path}/rows", f"{tmp_path}/daily")
    assert len(list(tmp_path.glob("rows/*/*/*.parquet"))) == 3
    assert len(list(tmp_path.glob("daily/*/*.parquet"))) == 3
