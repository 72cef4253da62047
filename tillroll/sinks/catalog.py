"""Catalog tables written by the jobs.

A stored table is written to a fresh folder under the shared folder (see
``tillroll.session.shared_dir``) and the catalog name is then pointed at it.
Replacing a table never depends on what an earlier process left in the
warehouse, and readers of the old folder are not disturbed while the new one
is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_dir

STATEMENTS_AT_ONCE = 16


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def at_once(statement: Callable, tables: Iterable) -> list:
    """Calls ``statement``, which issues catalog statements, for every table; the results, in
    order. Such a statement mostly waits for the table's folder, so several run at a time."""
    with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
        return list(pool.map(statement, tables))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _write_fresh(df: DataFrame, name: str, fmt: str, **options: str) -> str:
    location = run_dir(df.sparkSession, f"table-{name}")
    df.write.mode("errorifexists").format(fmt).options(**options).save(location)
    return location


def replace_tables(tables: dict[str, DataFrame], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Store each DataFrame as the catalog table of its name, replacing earlier
    contents, and return the stored tables. All are written before any name
    changes, so a row that fails the job leaves every table as it was."""
    locations = {name: _write_fresh(df, name, fmt) for name, df in tables.items()}
    stored = {}
    for name, location in locations.items():
        spark = tables[name].sparkSession
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
        spark.sql(f"CREATE TABLE {quote_name(name)} USING {fmt} LOCATION {quote_path(location)}")
        stored[name] = spark.table(name)
    return stored


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing earlier contents, and
    return the stored table."""
    return replace_tables({name: df}, fmt)[name]


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for rows that
    several parts of a plan use: they are computed once, and survive the loss
    of executors."""
    return df.sparkSession.read.schema(df.schema).parquet(_write_fresh(df, name, "parquet", compression="zstd"))


def create_table_if_absent(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as ``name`` only when no such table exists; return the
    stored table either way. Reruns never duplicate rows."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        location = _write_fresh(df, name, fmt)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} USING {fmt} "
                  f"LOCATION {quote_path(location)}")
    return spark.table(name)
