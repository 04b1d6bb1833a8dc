"""Row-level cleaning and shaping of transaction tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.schema import TXN_FIELDS


def decode_envelope(df: DataFrame) -> DataFrame:
    """Replace the binary key and value of messages with text ``key_str`` and ``value_str``."""
    return (
        df.withColumn("key_str", F.col("key").cast("string"))
        .withColumn("value_str", F.col("value").cast("string"))
        .drop("key", "value")
    )


def project(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Keep the named columns; a mapping renames them (old name to new name)."""
    if isinstance(columns, dict):
        return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
    return df.select(*columns)


def rename_by_position(df: DataFrame, names: Sequence[str] = TXN_FIELDS) -> DataFrame:
    """Name the first ``len(names)`` columns by position, whatever the header said."""
    rest = df.columns[len(names):]
    return df.toDF(*names, *rest)


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of a struct column to top-level columns, keeping ``keep`` beside them."""
    return df.select(*keep, f"{column}.*")


def drop_missing(df: DataFrame, columns: Sequence[str] = ("Amount",)) -> DataFrame:
    """Remove rows whose given columns are null, or NaN for floating columns."""
    return df.dropna(subset=list(columns))


def training_rows(history: DataFrame) -> DataFrame:
    """Rows of the training file that carry a usable amount."""
    return drop_missing(history, ["Amount"])


def arranged(df: DataFrame, *keys: str, together: int = 100_000) -> DataFrame:
    """The rows in partitions and an order that follow from the ``keys`` (all columns by default) alone.

    Algorithms that draw or add up by partition then give the same result
    however the table was read, and on any number of cores.
    """
    keys = keys or tuple(df.columns)
    return df.repartition(df.count() // together + 8, *keys).sortWithinPartitions(*keys)


def abs_residual(actual: Column | str, predicted: Column | str) -> Column:
    """Absolute difference between an amount and a prediction, as a double."""
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.abs(a.cast("double") - p.cast("double"))


def residual_filter(df: DataFrame, actual: str, predicted: str, threshold: float = 50.0,
                    output: str = "residual") -> DataFrame:
    """Rows whose absolute residual is at least ``threshold``; 0 keeps every scored row."""
    return df.withColumn(output, abs_residual(actual, predicted)).filter(F.col(output) >= F.lit(float(threshold)))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` ascending with nulls last, so the preview repeats."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def percentile_outliers(df: DataFrame, score: str, q: float = 0.95, exact: bool = True) -> DataFrame:
    """Rows whose score is strictly above one global percentile of it (rows at the cut-off stay out)."""
    from txnwatch.operators.stats import score_percentile

    cutoff = score_percentile(df, score, q, exact=exact)
    if cutoff is None:
        return df.limit(0)
    return df.where(F.col(score) > F.lit(cutoff))
