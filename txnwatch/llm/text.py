"""Words, batches and written intermediates that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import ship_package, work_dir

# Java's \s is exactly the six ASCII white-space characters.
SPACE = r"\s+"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    """How many words the text has, as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back.

    Later steps then read files instead of repeating the work, also after
    executors are lost, and Spark knows the table's real size when it chooses
    a join.
    """
    path = work_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def shared(spark: SparkSession, value):
    """A value of bounded size sent once to every executor."""
    return spark.sparkContext.broadcast(value)
