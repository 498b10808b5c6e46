"""Reading the raw tables.

Tables are Parquet files named ``<table>.parquet`` under one folder. Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).applicants``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
