"""Whitening embeddings from variances alone.

The covariance of two dimensions follows from three variances: those of each
dimension and that of their sum.  So one pass adds up squared centred values for
every dimension and every sum of two dimensions.  All of it is done in whole
numbers, so the sums are exact whatever the order of rows and tasks, and the
only rounding is that of the final division.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import map_batches, shared, written

# Squares are added up in three parts of this many bits each, which lets so many rows meet in 64 bits.
PART_BITS = 24
ADDED_TOGETHER = 8_192
# The largest whole number that a vector's entry may become before the offset is added.
LARGEST = 2**24
# Directions with less than this share of the largest variance hold rounding errors only.
LEAST_SHARE = 1e-12


def fixed_point(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """Vectors as whole numbers, floor(scale * entry) + offset, from a table of (id, vector).

    Vectors that are null or hold a null, an entry that is not finite or one of
    2**24 / scale or more are left out.
    """
    entries = F.col("vector").cast("array<double>")
    usable = F.forall(entries, lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "id", F.transform(entries, lambda x: F.floor(x * scale) + offset).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors as rows of a matrix; short ones are filled up with zeros."""
    for batch in batches:
        for start in range(0, len(batch), ADDED_TOGETHER):
            some = batch.slice(start, ADDED_TOGETHER)
            lists = some.column(some.schema.get_field_index("x"))
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            x = np.zeros((len(some), dimensions), np.int64)
            x[np.arange(dimensions) < lengths[:, None]] = lists.flatten().to_numpy()
            yield some, x


def _added_up(rows: DataFrame, dimensions: int, parts: Callable[[np.ndarray], np.ndarray], n_parts: int) -> np.ndarray:
    """Exact column sums over all rows of what ``parts`` makes of a matrix, as Python integers.

    ``parts`` gives sums of one matrix as (places, n_parts); Spark adds them up,
    and as many rows as there are places come back.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _matrices(batches, dimensions):
            sums = parts(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(sums))), *(pa.array(c) for c in sums.T)], ["at", *(f"s{i}" for i in range(n_parts))])

    columns = [f"s{i}" for i in range(n_parts)]
    partial = map_batches(rows.select("x"), add, "at long, " + ", ".join(f"{c} long" for c in columns))
    totals = partial.groupBy("at").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns]).collect()
    return np.array([[int(v) for v in r[1:]] for r in sorted(totals, key=lambda r: r["at"])], object)


def covariance(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix of all rows (divisor n), each entry rounded once.

    Centred values times ``n`` must stay below 2**47.
    """
    dimensions = len(sums)
    first, second = np.triu_indices(dimensions)

    def squares(x: np.ndarray) -> np.ndarray:
        centred, totals = n * x - sums, np.empty((len(first), 3), np.int64)
        at = 0
        for i in range(dimensions):
            # The dimension itself, then its sums with all later ones.
            values = centred[:, i:] + centred[:, i:i + 1]
            values[:, 0] = centred[:, i]
            high, low = values >> PART_BITS, values & ((1 << PART_BITS) - 1)
            for part, product in enumerate((high * high, high * low, low * low)):
                totals[at:at + dimensions - i, part] = product.sum(axis=0)
            at += dimensions - i
        return totals

    totals = _added_up(rows, dimensions, squares, 3)
    squared = (totals[:, 0] << 2 * PART_BITS) + (totals[:, 1] << PART_BITS + 1) + totals[:, 2]
    variances = squared[first == second]
    twice = np.where(first == second, 2 * squared, squared - variances[first] - variances[second])
    matrix = np.zeros((dimensions, dimensions))
    matrix[first, second] = matrix[second, first] = [int(v) / (2 * n**3) for v in twice]
    return matrix


def whiten(rows: DataFrame, components: int) -> DataFrame:
    """Each vector's coordinates along the main directions, scaled to variance 1.

    ``rows`` holds (id, x) with whole numbers, as ``fixed_point`` makes them.
    Returned are, for every row and component numbered from 1 by falling
    variance: the number of rows ``n``; ``deviation``, the exact sum of squares of
    n times the vector less the sum of all vectors (null if it needs more than 64
    bits); ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, by how much the covariance of all whitened values differs
    from the identity at most.

    Directions without variance are left out, so equal rows or a single one give
    no result, as does an empty table.  Missing entries of short vectors count as
    0.  Repeated rows and ids count each time.
    """
    rows = written(rows, "vectors")
    n, dimensions, spread = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0)), F.max(F.array_max("x")) - F.least(F.min(F.array_min("x")), F.lit(0)),
    ).first()
    if spread and n * spread >= 2**47:
        raise ValueError("the vectors spread too far for exact sums over so many rows; use a smaller scale")
    schema = "id long, deviation long, whitened array<double>"
    directions, explained = np.zeros((dimensions, 0)), np.zeros(0)
    if n and dimensions:
        sums = _added_up(rows, dimensions, lambda x: x.sum(axis=0)[:, None], 1)[:, 0].astype(np.int64)
        matrix = covariance(rows, n, sums)
        variances, vectors = np.linalg.eigh(matrix)
        chosen = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * variances[-1]]
        directions, explained = vectors[:, chosen] / np.sqrt(variances[chosen]), variances[chosen] / np.trace(matrix)
    if not len(explained):
        return rows.sparkSession.createDataFrame(
            [], "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    fitted = shared(rows.sparkSession, (sums, directions))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, directions = fitted.value
        for batch, x in _matrices(batches, dimensions):
            centred = n * x - sums
            # Where the sum fits 64 bits, wrapping on the way does no harm.
            too_long = (centred.astype(float) ** 2).sum(axis=1) >= 2.0**63
            values = (centred / n) @ directions
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((centred * centred).sum(axis=1), mask=too_long),
                 pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())],
                ["id", "deviation", "whitened"])

    projected = written(map_batches(rows, project, schema), "whitened")
    pairs = [(i, j) for i in range(len(explained)) for j in range(i + 1)]
    value = lambda i: F.col("whitened")[i]
    found = projected.agg(*[F.covar_pop(value(i), value(j)) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    shares = F.array(*[F.lit(float(e)) for e in explained])
    return projected.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
