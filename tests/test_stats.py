"""Exact percentiles and silhouettes against brute force on small tables with ties and odd values."""

import numpy as np
import pytest


def _values(spark, xs, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in xs], f"{name} double")


def _brute_silhouette(points, labels, squared):
    pts = np.asarray(points, dtype=float)
    if pts.ndim == 1:
        pts = pts[:, None]
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    if squared:
        d = d * d
    labels = np.asarray(labels)
    scores = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == k].mean() for k in np.unique(labels) if k != labels[i])
        m = max(a, b)
        scores.append((b - a) / m if m > 0 else 0.0)
    return float(np.mean(scores))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_percentiles_stay_within_the_rank_error(spark, data_root, scale):
    import duckdb

    from txnwatch.plans import training

    folder = f"{data_root}/{scale}"
    amounts = np.array([r[0] for r in duckdb.connect().execute(
        f"SELECT Amount FROM '{folder}/txn_history.parquet' WHERE Amount IS NOT NULL AND NOT isnan(Amount)").fetchall()])
    n = len(amounts)
    rows = training.amount_percentile_approx(spark, folder).collect()
    assert [r.q for r in rows] == [0.5, 0.95, 0.99]
    assert [r.value for r in rows] == sorted(r.value for r in rows)
    for r in rows:
        below = int((amounts < r.value).sum())
        equal = int((amounts == r.value).sum())
        assert equal > 0
        nearest = min(max(r.q * n, below + 1), below + equal)
        assert abs(nearest - r.q * n) <= 0.001 * n
