import numpy as np
from pyspark.sql import functions as F

from txnwatch.llm import neighbour_quality


def test_held_out_labels_are_predicted(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = neighbour_quality.learn(docs, labels.where(~held_out))
    rows = neighbour_quality.score(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    good, bad = rows[rows.label == 1], rows[rows.label == 0]
    ranks = rows.score.rank()
    auc = (ranks[rows.label == 1].sum() - len(good) * (len(good) + 1) / 2) / (len(good) * len(bad))
    assert auc > 0.95
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.6


def test_votes_match_a_plain_search():
    rng = np.random.default_rng(1)
    rows, labels = rng.random((60, 2304)).astype(np.float32), rng.integers(0, 2, 60)
    model = neighbour_quality.fit(rows, labels)
    for query in rng.random((5, 2304)).astype(np.float32):
        placed = model.place(query[None])[0]
        near = sorted(((float(v @ placed), int(y)) for v, y in zip(model.vectors, labels)), reverse=True)[:15]
        weights = [max(s, 1e-6) for s, _ in near]
        expected = sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights)
        assert abs(model.scores(query[None])[0] - expected) < 1e-4


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents([None, "", "x", "é" * 9, "word " * 50_000])
    none = spark.createDataFrame([], "doc_id long, label int")
    some = spark.createDataFrame([(0, 1), (4, 0), (4, 0), (None, 1), (99, 1)], "doc_id long, label int")
    for labels in (none, some):
        rows = neighbour_quality.score(docs, neighbour_quality.learn(docs, labels)).collect()
        assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert neighbour_quality.score(docs.limit(0), neighbour_quality.learn(docs, some)).count() == 0
