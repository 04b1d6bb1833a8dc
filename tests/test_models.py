"""Least squares, k-means, features and splits: exactness and stated properties."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnwatch.functions.vectors import literal_lookup, literal_vector
from txnwatch.operators.features import index_report, train_test_split
from txnwatch.plans import embeddings, training

ROWS = [
    ("b", "x", 10.0), ("b", "y", 12.0), ("c", "x", 30.0), ("a", None, 5.0), (None, "y", 7.0),
    ("b", "x", 11.0), ("c", "y", 33.0), ("d", "z", 100.0), ("a", "x", 6.0),
]


def _design(rows, vocab):
    cols = []
    for i, values in enumerate(vocab):
        for v in values:
            cols.append([1.0 if r[i] == v else 0.0 for r in rows])
    return np.array(cols).T


def test_index_report_matches_stated_order(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,), ("B",)], "Merchant string")
    rows = {(r.value, r["count"], r["index"]) for r in index_report(df, ["Merchant"]).collect()}
    assert rows == {("b", 2, 0), ("B", 1, 1), ("a", 1, 2), ("c", 1, 3), (None, 1, 4)}


def test_feature_blocks(spark, sf001):
    out = training.assemble_feature_vectors(spark, sf001)
    report = {r.column_name: r["index"] for r in training.index_categories(spark, sf001).collect() if r.value is None}
    width = 1 + sum(report.values())
    lengths = out.select(F.size("features").alias("n")).distinct().collect()
    assert [r.n for r in lengths] == [width]
    bad = out.where(F.col("Amount") != F.col("features")[0]).count()
    assert bad == 0


def test_split_is_repeatable_and_partition_independent(spark, sf001):
    rows = training.drop_missing_amounts(spark, sf001)
    fields = rows.columns
    a = train_test_split(rows.repartition(3), fields, seed=42).groupBy(*fields, "side").count()
    b = train_test_split(rows.repartition(11).orderBy(F.rand(1)), fields, seed=42).groupBy(*fields, "side").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sides = {r.side: r["count"] for r in train_test_split(rows.distinct(), fields, seed=42).groupBy("side").count().collect()}
    share = sides["test"] / (sides["test"] + sides["train"])
    assert 0.18 <= share <= 0.22
    distinct = rows.distinct()
    a42 = train_test_split(distinct, fields, seed=42).withColumnRenamed("side", "s42")
    a7 = train_test_split(distinct, fields, seed=7).withColumnRenamed("side", "s7")
    both = a42.alias("l").join(a7.alias("r"), [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in fields])
    assert both.where(F.col("s42") != F.col("s7")).count() > 0


def test_split_treats_equal_rows_alike(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (None, "a"), (None, "a")], "Amount double, k string")
    sides = train_test_split(df, ["Amount", "k"], seed=3).collect()
    assert sides[0].side == sides[1].side and sides[2].side == sides[3].side


def test_kmeans_of_embeddings_laws(spark, sf001):
    out = embeddings.kmeans_embeddings(spark, sf001).toPandas()
    emb = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).toPandas().set_index("vec_id")
    vecs = np.vstack([np.asarray(emb.loc[i, "embedding"], dtype=float) for i in out.vec_id])
    labels = out.cluster.to_numpy()
    assert sorted(set(labels)) == list(range(10))
    means = np.vstack([vecs[labels == k].mean(axis=0) for k in range(10)])
    dist = np.linalg.norm(vecs - means[labels], axis=1)
    assert np.allclose(out.distance, dist, rtol=1e-6)
    nearest = np.linalg.norm(vecs[:, None, :] - means[None], axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99
    firsts = [out.vec_id[labels == k].min() for k in range(10)]
    assert firsts == sorted(firsts)


def test_long_constants_take_few_calls_and_keep_every_bit(spark, monkeypatch):
    numbers = [*np.random.default_rng(3).normal(0, 1e3, 3000).tolist(), 5e-324, 1e300, -0.0, float("inf")]
    texts = ["", " ", 'quote " and \\', "line\nbreak", "\u00d6stra", "\U0001f600", "null", *[f"v{i}" for i in range(2997)]]
    lit, calls = F.lit, []
    monkeypatch.setattr(F, "lit", lambda value: calls.append(value) or lit(value))
    row = spark.range(1).select(literal_vector(numbers), literal_lookup(list(zip(texts, numbers))), literal_vector([])).first()
    assert len(calls) < 10
    assert [repr(v) for v in row[0]] == [repr(v) for v in numbers]
    assert row[1] == dict(zip(texts, numbers)) and row[2] == []
