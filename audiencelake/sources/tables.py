"""Read the project's Parquet tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelake.functions.sizing import spread
from audiencelake.schema import DAILY_PROFILE_SCHEMA, PROFILE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit records, spread over the cluster when the table scans as few partitions."""
    return spread(read_table(spark, data_dir, "visit_log"))


def read_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "visit_lines"))


def read_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(table_path(data_dir, "lifetime_profiles"))


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DAILY_PROFILE_SCHEMA).parquet(table_path(data_dir, "daily_profiles"))
