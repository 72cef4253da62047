"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to a fresh shared folder and reads it back.

    This cuts the lineage: later steps read files that outlive any executor
    instead of computing `df` again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
