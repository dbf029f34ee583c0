"""The ledger of finished ids, stored per status so each list reads alone.

Appends add files; existing lines are never rewritten or de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomesearch.sources.storage import path_exists

LEDGER_SCHEMA = "raw_id string, reason string, status string"


def append_ledger(rows: DataFrame, root: str) -> None:
    """Append (raw_id, status, reason) rows under status=downloaded / status=failed."""
    rows.select("raw_id", "reason", "status").write.mode("append").partitionBy("status").parquet(root)


def read_ledger(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    """All ledger lines, or one status list; a missing ledger is empty."""
    if not path_exists(spark, root):
        df = spark.createDataFrame([], LEDGER_SCHEMA)
    else:
        df = spark.read.schema(LEDGER_SCHEMA).parquet(root)
    if status is not None:
        df = df.filter(df["status"] == status)
    return df.select("raw_id", "status", "reason")
