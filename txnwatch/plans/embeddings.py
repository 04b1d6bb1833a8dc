"""Jobs over embedding vectors: k-means, nearest neighbours, sampled silhouette, table retrieval."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.vectors import centroid_distance, is_clean_vector
from txnwatch.operators import stats
from txnwatch.operators.similarity import clean_vectors, cosine_top_k, most_common_length
from txnwatch.operators.transforms import arranged
from txnwatch.plans.tables import load


def kmeans_embeddings(spark: SparkSession, folder: str, k: int = 10, seed: int = 123) -> DataFrame:
    """k-means of the embedding vectors: each vector's cluster and distance to its cluster's mean.

    Clusters are numbered by their smallest member id.  Vectors that are null,
    hold a null or NaN, or differ from the most common length are left out.
    """
    emb = load(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    length = most_common_length(emb, "v")
    data = arranged(emb.where(is_clean_vector("v", length)), "vec_id").withColumn("features", array_to_vector("v")).persist()
    model = KMeans(featuresCol="features", predictionCol="raw", k=k, seed=seed, maxIter=20, tol=1e-4).fit(data)
    assigned = model.transform(data).persist()
    summary = assigned.groupBy("raw").agg(
        Summarizer.mean(F.col("features")).alias("mean"), F.min("vec_id").alias("first_id")
    ).collect()
    ordered = sorted(summary, key=lambda r: r["first_id"])
    renumber = {r["raw"]: i for i, r in enumerate(ordered)}
    means = [list(map(float, r["mean"])) for r in ordered]
    mapping = F.create_map(*[v for raw, new in renumber.items() for v in (F.lit(raw), F.lit(new))])
    assigned.unpersist()
    data.unpersist()
    out = model.transform(data).withColumn("cluster", F.element_at(mapping, F.col("raw")).cast("int"))
    return out.select("vec_id", "cluster", centroid_distance("v", "cluster", means).alias("distance"))


def nearest_embeddings_top3(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each clean vector's three most cosine-similar other vectors, over the whole table."""
    emb = load(spark, folder, "embeddings").select("vec_id", "embedding")
    clean = clean_vectors(emb, "embedding", most_common_length(emb, "embedding"))
    top = cosine_top_k(clean, clean, "vec_id", "embedding", "vec_id", "embedding", k=k, exclude_self=True)
    return top.select(F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("neighbour_id"), "similarity")


def silhouette_euclidean_sampled(spark: SparkSession, folder: str, sample_size: int = 4000,
                                 seed: int = 42) -> DataFrame:
    """Mean Euclidean silhouette of the vectors grouped by label, estimated from a seeded sample."""
    emb = load(spark, folder, "embeddings")
    n, value = stats.silhouette_euclidean_sampled(emb, "embedding", "label", "vec_id", sample_size, seed)
    return spark.createDataFrame([(n, value)], "rows bigint, silhouette double")


def retrieve_tables_for_questions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each question with a clean embedding, the three most similar catalog tables."""
    index = load(spark, folder, "table_index").select("table_name", "embedding")
    length = most_common_length(index, "embedding")
    tables = clean_vectors(index, "embedding", length)
    asks = clean_vectors(load(spark, folder, "ask_log").select("ask_id", "embedding"), "embedding", length)
    top = cosine_top_k(asks, tables, "ask_id", "embedding", "table_name", "embedding", k=k)
    return top.select(F.col("qid").alias("ask_id"), "rank", F.col("cid").alias("table_name"), "similarity")



# SQL (DuckDB dialect) stating the results: brute-force cosine neighbours over clean vectors.
_CLEAN = """(SELECT {id} AS id, CAST(embedding AS DOUBLE[]) AS v FROM {table}
   WHERE embedding IS NOT NULL AND len(embedding) = (SELECT len(embedding) FROM {table}
     WHERE embedding IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
   AND list_count(embedding) = len(embedding)
   AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x)))
   AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0)"""

NEAREST_THREE_BY_COSINE_SQL = f"""
WITH e AS {_CLEAN.format(id='vec_id', table='embeddings')},
     p AS (SELECT a.id AS vec_id, b.id AS neighbour_id,
                  list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v)))
                    AS similarity
           FROM e a JOIN e b ON a.id <> b.id),
     r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbour_id) AS rank FROM p)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM r WHERE rank <= 3
"""

TOP_THREE_TABLES_PER_QUESTION_SQL = f"""
WITH t AS {_CLEAN.format(id='table_name', table='table_index')},
     q AS (SELECT ask_id AS id, CAST(embedding AS DOUBLE[]) AS v FROM ask_log
           WHERE embedding IS NOT NULL AND len(embedding) = (SELECT len(v) FROM t LIMIT 1)
             AND list_count(embedding) = len(embedding)
             AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x)))
             AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
     p AS (SELECT q.id AS ask_id, t.id AS table_name,
                  list_dot_product(q.v, t.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(t.v, t.v)))
                    AS similarity
           FROM q JOIN t ON true),
     r AS (SELECT *, row_number() OVER (PARTITION BY ask_id ORDER BY similarity DESC, table_name) AS rank FROM p)
SELECT ask_id, CAST(rank AS INTEGER) AS rank, table_name, similarity FROM r WHERE rank <= 3
"""
