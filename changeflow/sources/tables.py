"""Readers for the tables the jobs consume, by name, from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.schemas import LOG_COLUMNS

TABLES = (
    "change_log",
    "change_history",
    "offset_commits",
    "offset_snapshots",
    "offset_samples",
    "load_jobs",
    "send_log",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with the columns a log source delivers, in log-source order."""
    return read_table(spark, data_dir, "change_log").select(*LOG_COLUMNS)
