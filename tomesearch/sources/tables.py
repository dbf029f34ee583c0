"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "lake_files",
    "fetch_attempts",
    "work_list",
    "ledger_lines",
    "indexed_list",
    "catalog_payloads",
    "catalog_snapshot",
    "index_snapshot",
    "search_log",
    "documents",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))
