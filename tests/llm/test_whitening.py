from fractions import Fraction

import numpy as np

from txnwatch.llm import whitening

SCHEMA = "id long, vector array<float>"


def fixed(vectors):
    return [[int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in v] for v in vectors]


def by_definition(x):
    """Covariance in exact fractions, each entry from products of centred values."""
    n, columns = len(x), list(zip(*x))
    means = [Fraction(sum(c), n) for c in columns]
    centred = [[v - m for v in c] for c, m in zip(columns, means)]
    return np.array([[float(sum(a * b for a, b in zip(p, q)) / n) for q in centred] for p in centred])


def test_whitened_values_equal_a_direct_calculation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 0.2).astype("f4").tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), SCHEMA).repartition(5)
    # Made-up faults: these rows are left out.
    faults = [(900, None), (901, [0.1, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    rows = whitening.fixed_point(table.union(spark.createDataFrame(faults, SCHEMA)), 1024, 100_000)
    got = whitening.whiten(rows, 4).collect()
    x = fixed(vectors)
    matrix = by_definition(x)
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert np.array_equal(whitening.covariance(rows, n, np.array(sums)), matrix)
    variances, directions = np.linalg.eigh(matrix)
    assert len(got) == 4 * n and {r["n"] for r in got} == {n}
    assert max(r["identity_error"] for r in got) < 1e-9
    values = np.zeros((n, 4))
    for r in got:
        assert r["deviation"] == sum((n * v - s) ** 2 for v, s in zip(x[r["id"]], sums))
        assert np.isclose(r["explained"], variances[-r["component"]] / variances.sum(), rtol=1e-12)
        values[r["id"], r["component"] - 1] = r["whitened"]
    expected = (np.array(x) - np.array(sums) / n) @ directions[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-8)
    assert np.allclose(np.abs((values * expected).mean(axis=0)), 1)


def test_long_numbers_add_up_exactly(spark):
    x = [[10**9 * i % 999_983, -i * 10**5, i % 3] for i in range(50)]
    rows = spark.createDataFrame(list(enumerate(x)), "id long, x array<long>").repartition(3)
    sums = np.array(x).sum(axis=0)
    assert np.array_equal(whitening.covariance(rows, 50, sums), by_definition(x))
    far = spark.createDataFrame([(0, [0]), (1, [10**10])], "id long, x array<long>")
    assert [r["deviation"] for r in whitening.whiten(far, 1).collect()] == [None, None]


def test_directions_without_variance_and_tables_without_rows(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), SCHEMA)
    white = lambda df: whitening.whiten(whitening.fixed_point(df, 1024, 100_000), 8).collect()
    assert white(table((1, [1.0, 2.0]), (1, [2.0, 4.0]), (2, [2.0, 4.0]))) and {
        r["component"] for r in white(table((1, [1.0, 2.0]), (1, [2.0, 4.0]), (2, [2.0])))} == {1, 2}
    assert {r["component"] for r in white(table((1, [1.0, 2.0]), (None, [2.0, 4.0])))} == {1}
    for rows in ([(1, [1.0])] * 3, [(1, None)], [(1, [])]):
        assert white(table(*rows)) == []
    assert white(table((1, [1.0])).limit(0)) == []
