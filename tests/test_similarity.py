"""Exact cosine top-k against brute force, with ties and invalid vectors."""

import numpy as np

from txnwatch.operators.similarity import clean_vectors, cosine_top_k, most_common_length


def test_top_k_equals_brute_force_across_blocks(spark):
    rng = np.random.default_rng(1)
    vecs = np.round(rng.normal(size=(60, 4)), 1)
    vecs[10] = vecs[11]  # an exact tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    rows += [(100, None), (101, [0.0, 0.0, 0.0, 0.0]), (102, [1.0, float("nan"), 0.0, 0.0]), (103, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    clean = clean_vectors(df, "v", most_common_length(df, "v"))
    assert clean.count() == 60
    got = cosine_top_k(clean, clean, "id", "v", "id", "v", k=3, exclude_self=True, block_rows=7).collect()
    norms = np.linalg.norm(vecs, axis=1)
    sims = (vecs @ vecs.T) / np.outer(norms, norms)
    expected = set()
    for i in range(60):
        order = sorted((j for j in range(60) if j != i), key=lambda j: (-sims[i, j], j))[:3]
        expected |= {(i, r + 1, j) for r, j in enumerate(order)}
    assert {(r.qid, r.rank, r.cid) for r in got} == expected


def test_equal_vectors_rank_by_id_across_blocks(spark):
    vecs = np.random.default_rng(2).normal(size=(40, 64))
    copies = np.concatenate([vecs, vecs[:20], vecs[:20], vecs[:20]])
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(copies)], "id long, v array<double>")
    got = cosine_top_k(df.where("id < 20"), df, "id", "v", "id", "v", k=3, block_rows=17).collect()
    assert {(r.qid, r.rank, r.cid) for r in got} == {(i, n + 1, c) for i in range(20) for n, c in enumerate((i, i + 40, i + 60))}


def test_many_queries_against_a_few_named_vectors(spark):
    # As many tasks as partitions, as with much data.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    queries = spark.range(9000).selectExpr("id", "array(cos(id), sin(id)) AS v")
    named = spark.createDataFrame([(f"table {i}", [float(np.cos(i)), float(np.sin(i))]) for i in range(6)],
                                  "name string, v array<double>")
    try:
        got = cosine_top_k(queries, named, "id", "v", "name", "v", k=3).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len(got) == 27000
    first = {r.qid: r.cid for r in got if r.rank == 1}
    assert all(first[i] == f"table {max(range(6), key=lambda j: np.cos(i - j))}" for i in range(9000))


def test_vectors_are_not_shuffled_and_repeated_rows_count(spark):
    vecs = np.random.default_rng(3).normal(size=(30, 8)).tolist()
    df = spark.createDataFrame([(i % 25, v) for i, v in enumerate(vecs + [vecs[0]] * 30)], "id long, v array<double>")
    top = cosine_top_k(df, df, "id", "v", "id", "v", k=3, exclude_self=True, block_rows=8)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert all("qid" in line for line in plan.splitlines() if "Exchange" in line)
    sims, ids = np.array([v for _, v in df.collect()]), np.array([i for i, _ in df.collect()])
    units = sims / np.linalg.norm(sims, axis=1)[:, None]
    for r in top.collect():
        pairs = [(-round(float(units[a] @ units[b]), 9), int(ids[b])) for a in np.flatnonzero(ids == r.qid)
                 for b in np.flatnonzero(ids != r.qid)]
        assert (-round(r.similarity, 9), r.cid) == sorted(pairs)[r.rank - 1]
