"""Where jobs write their intermediate tables, predictions and run logs.

Outputs go under one base folder: the session setting
``spark.ledgerfold.workDir`` when set, else a ``ledgerfold`` folder inside
the session's checkpoint folder (which a cluster names in
``spark.checkpoint.dir`` and every executor can reach). Each run of a job
gets its own new sub-folder, so nothing written earlier is overwritten or
removed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.session import checkpoint_dir

WORK_DIR_SETTING = "spark.ledgerfold.workDir"


def work_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WORK_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ledgerfold"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a stage as Parquet and return a frame reading it back, so later
    steps (and retries after a lost executor) start from stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).csv(path)


def log_run(spark: SparkSession, job: str, rows: list[dict], params: dict | None = None) -> str:
    """Append metric rows (one per fold or summary) with the run's parameters
    to the job's run log table; returns the log path."""
    path = f"{work_root(spark)}/{job}/run_log"
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    records = [
        (stamp, json.dumps(params or {}, sort_keys=True, default=str), json.dumps(r, sort_keys=True, default=str))
        for r in rows
    ]
    df = spark.createDataFrame(records, "logged_at timestamp_ntz, params string, metrics string")
    df.write.mode("append").parquet(path)
    return path


def read_run_log(spark: SparkSession, job: str) -> DataFrame:
    return spark.read.parquet(f"{work_root(spark)}/{job}/run_log").select(
        "logged_at", "params", F.col("metrics")
    )


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(path.replace("file:", "")), exist_ok=True)
