"""Loading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a data folder holds for the transaction jobs.
TRANSACTION_TABLES = ["txn_history", "txn_topic", "flagged_store", "upload_lines", "ask_log", "table_index"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, read as Parquet."""
    return spark.read.parquet(table_path(folder, name))
