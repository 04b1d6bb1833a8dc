"""Jobs over the training file: cleaning, features, fixed-centre scoring and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.parsing import parse_timestamp, to_money
from txnwatch.operators import stats
from txnwatch.operators.features import (
    apply_standardizer,
    assemble_features,
    fit_standardizer,
    index_report,
    train_test_split,
)
from txnwatch.operators.transforms import percentile_outliers, preview, training_rows
from txnwatch.plans.tables import load
from txnwatch.schema import TXN_FIELDS

# Fixed centres on the standardized amount for the two-cluster detector.
FIXED_CENTRES = [-0.4, 1.6]


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The training file's seven fields."""
    return load(spark, folder, "txn_history").select(*TXN_FIELDS)


def drop_missing_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows without a usable amount (null or NaN) removed; all else unchanged."""
    return training_rows(history(spark, folder))


def preview_first_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first rows in a stated order, so a preview repeats."""
    order = ["TransactionID", "Timestamp", "AccountID", "Amount", "Merchant", "TransactionType", "Location"]
    return preview(history(spark, folder), n, order)


def to_money_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct double amount converts to two-place money."""
    return (
        history(spark, folder)
        .groupBy(F.col("Amount").alias("amount"))
        .agg(F.count("*").alias("rows"))
        .select("amount", to_money("amount").alias("money"), "rows")
    )


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct text time converts to a timestamp; unreadable text gives null."""
    return (
        history(spark, folder)
        .groupBy(F.col("Timestamp").alias("ts_text"))
        .agg(F.count("*").alias("rows"))
        .select("ts_text", parse_timestamp("ts_text").alias("event_time"), "rows")
    )


def standardized(spark: SparkSession, folder: str) -> DataFrame:
    rows = training_rows(history(spark, folder))
    mean, std = fit_standardizer(rows, "Amount")
    return apply_standardizer(rows, "Amount", mean, std, "z")


def standardize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with z-scores of the amount under the population deviation."""
    return standardized(spark, folder)


def assign_fixed(df: DataFrame, value: str = "z", centres=FIXED_CENTRES) -> DataFrame:
    """Nearest of fixed one-dimensional centres (lower index on a tie) and the distance to it."""
    dists = F.array(*[F.abs(F.col(value) - F.lit(c)) for c in centres])
    best = F.array_min(dists)
    return df.withColumn("distance", best).withColumn("cluster", (F.array_position(dists, best) - 1).cast("int"))


def far_from_cluster_fixed(spark: SparkSession, folder: str, q: float = 0.95) -> DataFrame:
    """Training rows strictly farther from the nearer fixed centre than the exact q-th percentile."""
    scored = assign_fixed(standardized(spark, folder))
    cutoff = stats.score_percentile(scored, "distance", q)
    return scored.where(F.col("distance") > F.lit(cutoff)).select(*TXN_FIELDS, "z", "cluster", "distance")


def amount_percentile_exact(spark: SparkSession, folder: str, qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """Exact percentiles of the usable amounts, interpolated linearly."""
    values = stats.exact_percentiles(training_rows(history(spark, folder)), "Amount", qs)
    return spark.createDataFrame([(float(q), values[q]) for q in qs], "q double, value double")


def amount_percentile_approx(spark: SparkSession, folder: str, qs=(0.5, 0.95, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Percentiles of the usable amounts within a rank error of n / accuracy."""
    return stats.approx_percentiles(training_rows(history(spark, folder)), "Amount", qs, accuracy)


def percentile_outliers_amount(spark: SparkSession, folder: str, q: float = 0.95) -> DataFrame:
    """Training rows whose amount is strictly above the exact q-th percentile."""
    return percentile_outliers(training_rows(history(spark, folder)), "Amount", q)


def silhouette_squared_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-distance silhouette of the fixed two-centre assignment."""
    scored = assign_fixed(standardized(spark, folder)).persist()
    n = scored.count()
    value = stats.silhouette_squared(scored.withColumn("f", F.array("z")), "f", "cluster") if n else None
    scored.unpersist()
    return spark.createDataFrame([(n, value)], "rows bigint, silhouette double")


def silhouette_euclidean_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Mean plain-distance silhouette of the fixed two-centre assignment, over every pair."""
    scored = assign_fixed(standardized(spark, folder))
    n, value = stats.silhouette_euclidean_1d(scored, "z", "cluster")
    return spark.createDataFrame([(n, value)], "rows bigint, silhouette double")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every category value by falling frequency, with the shared null/unseen index."""
    return index_report(training_rows(history(spark, folder)))


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with amount plus one-hot merchant, type and location as an array."""
    _, out = assemble_features(training_rows(history(spark, folder)))
    return out.select(*TXN_FIELDS, "features")


def seeded_split(spark: SparkSession, folder: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Training rows labelled train or test from a seeded hash of all seven fields."""
    return train_test_split(training_rows(history(spark, folder)), TXN_FIELDS, test, seed)


# SQL (DuckDB dialect) stating what the jobs above return, over the tables as views; the tests compare them.
_USABLE = "Amount IS NOT NULL AND NOT isnan(Amount)"
_SEVEN = "Timestamp, TransactionID, AccountID, Amount, Merchant, TransactionType, Location"

ROWS_WITH_USABLE_AMOUNT_SQL = f"SELECT {_SEVEN} FROM txn_history WHERE {_USABLE}"

FIRST_ROWS_IN_ORDER_SQL = f"""
SELECT {_SEVEN} FROM txn_history
ORDER BY TransactionID NULLS LAST, Timestamp NULLS LAST, AccountID NULLS LAST, Amount NULLS LAST,
         Merchant NULLS LAST, TransactionType NULLS LAST, Location NULLS LAST
LIMIT 20
"""

MONEY_OF_EACH_AMOUNT_SQL = """
SELECT Amount AS amount, TRY_CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) AS money, count(*) AS rows
FROM txn_history GROUP BY Amount
"""

TIMESTAMP_OF_EACH_TEXT_SQL = r"""
SELECT Timestamp AS ts_text,
       CASE WHEN regexp_full_match(Timestamp, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
            THEN try_strptime(Timestamp, '%d-%m-%Y %H:%M') END AS event_time,
       count(*) AS rows
FROM txn_history GROUP BY Timestamp
"""

Z_SCORES_SQL = f"""
WITH t AS (SELECT {_SEVEN} FROM txn_history WHERE {_USABLE}),
     s AS (SELECT avg(Amount) AS m, stddev_pop(Amount) AS sd FROM t)
SELECT t.*, CASE WHEN s.sd = 0 THEN 0.0 ELSE (Amount - s.m) / s.sd END AS z FROM t, s
"""

FAR_FROM_FIXED_CENTRES_SQL = f"""
WITH z AS ({Z_SCORES_SQL}),
     d AS (SELECT *, CASE WHEN abs(z - 1.6) < abs(z + 0.4) THEN 1 ELSE 0 END AS cluster,
                  least(abs(z + 0.4), abs(z - 1.6)) AS distance FROM z),
     c AS (SELECT quantile_cont(distance, 0.95) AS cut FROM d)
SELECT {_SEVEN}, z, CAST(cluster AS INTEGER) AS cluster, distance FROM d, c WHERE distance > c.cut
"""

EXACT_AMOUNT_PERCENTILES_SQL = f"""
SELECT unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q, unnest(quantile_cont(Amount, [0.5, 0.95, 0.99])) AS value
FROM txn_history WHERE {_USABLE}
"""

ABOVE_95TH_PERCENTILE_SQL = f"""
WITH t AS (SELECT {_SEVEN} FROM txn_history WHERE {_USABLE})
SELECT t.* FROM t, (SELECT quantile_cont(Amount, 0.95) AS cut FROM t) c WHERE Amount > c.cut
"""

CATEGORY_INDEX_SQL = f"""
WITH t AS (SELECT * FROM txn_history WHERE {_USABLE}),
     long AS (
       SELECT 'Merchant' AS column_name, Merchant AS value FROM t
       UNION ALL SELECT 'TransactionType', TransactionType FROM t
       UNION ALL SELECT 'Location', Location FROM t),
     counts AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS index
FROM counts WHERE value IS NOT NULL
UNION ALL
SELECT column_name, NULL, sum(CASE WHEN value IS NULL THEN count ELSE 0 END),
       CAST(count(value) AS INTEGER)
FROM counts GROUP BY column_name
"""
