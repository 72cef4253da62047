"""Stored tables: one Parquet dataset per table under a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` whole; Catalyst prunes columns and pushes filters
    into the Parquet scan from whatever the caller selects."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
