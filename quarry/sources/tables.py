"""Access to the Parquet tables a job reads: one folder holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
