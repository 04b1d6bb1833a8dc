"""Feature stages: category indexes, one-hot blocks, assembled vectors, z-scores and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.schema import CATEGORY_FIELDS


def category_stages(columns: Sequence[str] = CATEGORY_FIELDS) -> list:
    """Index each category by falling frequency (ties by text) and one-hot encode it.

    Null and unseen values get the extra index ``n`` and encode as all zeros,
    so a column with ``n`` known values gives a block of ``n`` slots.
    """
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_index" for c in columns],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in columns],
        outputCols=[f"{c}_encoded" for c in columns],
        dropLast=True,
    )
    return [indexer, encoder]


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors, in order, into one feature vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def feature_pipeline(numeric: Sequence[str] = ("Amount",), categories: Sequence[str] = CATEGORY_FIELDS,
                     output: str = "features") -> Pipeline:
    """Amount (or other numbers) followed by one one-hot block per category."""
    stages = category_stages(categories) if categories else []
    stages.append(assembler([*numeric, *[f"{c}_encoded" for c in categories]], output))
    return Pipeline(stages=stages)


def assemble_features(df: DataFrame, numeric: Sequence[str] = ("Amount",),
                      categories: Sequence[str] = CATEGORY_FIELDS) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature stages on ``df`` and add ``features`` as an array of doubles."""
    model = feature_pipeline(numeric, categories).fit(df)
    out = model.transform(df).withColumn("features", vector_to_array("features"))
    helper = [f"{c}_index" for c in categories] + [f"{c}_encoded" for c in categories]
    return model, out.drop(*helper)


def index_report(df: DataFrame, columns: Sequence[str] = CATEGORY_FIELDS) -> DataFrame:
    """The index each category value gets, with its count; one null row per column.

    Values are numbered from 0 by falling count, ties by ascending code point
    order.  The null row holds the column's null count and the index that null
    and unseen values share, the number of distinct non-null values.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, value)"))
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("count"))
    known = counts.where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    indexed = known.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    nulls = (
        counts.groupBy("column_name")
        .agg(
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("count"),
            F.count("value").cast("int").alias("index"),
        )
        .select("column_name", F.lit(None).cast("string").alias("value"), "count", "index")
    )
    return indexed.select("column_name", "value", "count", "index").unionByName(nulls)


def fit_standardizer(df: DataFrame, column: str) -> tuple[float, float]:
    """Mean and population standard deviation of a column, in one aggregation."""
    row = df.agg(F.avg(column).alias("m"), F.stddev_pop(column).alias("s")).first()
    return row["m"], row["s"]


def apply_standardizer(df: DataFrame, column: str, mean: float, std: float, output: str = "z") -> DataFrame:
    """z-scores from fitted statistics; a constant column gives 0."""
    if std is None or std == 0 or mean is None:
        return df.withColumn(output, F.lit(0.0))
    return df.withColumn(output, (F.col(column).cast("double") - F.lit(mean)) / F.lit(std))


def standardize(df: DataFrame, column: str = "Amount", output: str = "z") -> DataFrame:
    """z = (x - mean) / population standard deviation, beside the original columns."""
    mean, std = fit_standardizer(df, column)
    return apply_standardizer(df, column, mean, std, output)


def train_test_split(df: DataFrame, key: Sequence[str], test: float = 0.2, seed: int = 42,
                     output: str = "side") -> DataFrame:
    """Label rows 'train' or 'test' from a seeded hash of their key columns.

    Rows with equal keys land on the same side, and the split does not depend on
    partitioning or row order.  Side sizes are approximate.
    """
    parts = []
    for c in key:
        dtype = df.schema[c].dataType.typeName()
        # -0.0 equals 0.0, so it must hash like it: adding 0.0 turns -0.0 into 0.0.
        parts.append(F.col(c) + F.lit(0.0) if dtype in ("double", "float") else F.col(c))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1_000_000))
    return df.withColumn(output, F.when(bucket < F.lit(int(round(test * 1_000_000))), "test").otherwise("train"))
