"""Exact top-k cosine search between two tables of vectors.

Both sides are packed into blocks of at most ``block_rows`` vectors and written
once.  Spark pairs every query block with every candidate block straight from
those files, so no vector is shuffled, however many blocks it meets.  A task
multiplies two blocks at a time with NumPy and keeps the best ``k`` candidates
of each query while its query block stays the same.  A final window per query
chooses among what its tasks found.  No pair of rows is ever materialised as a
row, and the work is the unavoidable all-pairs product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.vectors import is_clean_vector, norm
from txnwatch.session import ship_package, work_dir


# More than a matrix product can be off by.
ROUNDING = 1e-9
# So many similarities, and so many exact sums, are held at once.
TOGETHER = 1 << 22
SUMMED_TOGETHER = 1 << 17


def most_common_length(df: DataFrame, vector: str) -> int | None:
    row = (
        df.where(F.col(vector).isNotNull())
        .groupBy(F.size(vector).alias("d"))
        .count()
        .orderBy(F.desc("count"), "d")
        .first()
    )
    return None if row is None else row["d"]


def clean_vectors(df: DataFrame, vector: str, length: int | None) -> DataFrame:
    """Rows whose vector has the given length, no null or NaN element, and a non-zero norm."""
    if length is None:
        return df.limit(0)
    v = F.col(vector).cast("array<double>")
    return df.where(is_clean_vector(v, length)).where(norm(v) > 0)


def _first_of_each(sorted_groups: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` members of every run of equal numbers."""
    places = np.arange(len(sorted_groups))
    starts = np.r_[True, sorted_groups[1:] != sorted_groups[:-1]][:len(places)]
    return np.flatnonzero(places - np.maximum.accumulate(np.where(starts, places, 0)) < n)


def _id_order(ids: pa.Array) -> np.ndarray:
    """A number for each id that sorts as Spark does, equal for equal ids and 0 for null."""
    values = pc.unique(ids.drop_null())
    ranks = np.empty(len(values), np.int64)
    ranks[pc.sort_indices(values).to_numpy()] = np.arange(1, len(values) + 1)
    return pa.array(ranks).take(pc.index_in(ids, values)).fill_null(0).to_numpy(zero_copy_only=False)


def _thinned(ids: pa.Array, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the vectors that can be among the best ``k``.

    Equal vectors are equally similar to any query, so the smallest ids decide.
    ``k`` rows of an id and 2 ``k`` of a vector leave enough when a query leaves out its own id.
    """
    same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    number = _id_order(ids)
    order = np.lexsort((number, same))
    order = order[_first_of_each(same[order] * (len(ids) + 1) + number[order], k)]
    return np.sort(order[_first_of_each(same[order], 2 * k)])


def _packed(df: DataFrame, id_type: str, names: tuple[str, str], block_rows: int, thin: int | None = None) -> DataFrame:
    """One row per block of vectors, with all its ids and its vectors as bytes, written to the shared folder."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def block(rows: pa.Table) -> pa.RecordBatch:
            ids, lists = (rows.column(i).combine_chunks() for i in (0, 1))
            vectors = lists.flatten().to_numpy().reshape(len(ids), -1)
            if thin:
                kept = _thinned(ids, vectors, thin)
                ids, vectors = ids.take(pa.array(kept)), vectors[kept]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([vectors.tobytes()], pa.binary())], list(names))

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= block_rows:
                rows = pa.Table.from_batches(held)
                yield block(rows[:block_rows])
                held = rows[block_rows:].to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    path = work_dir(df.sparkSession, "vectors/blocks")
    blocks = df.repartition(math.ceil(df.count() / block_rows) or 1, "id").mapInArrow(
        pack, f"{names[0]} array<{id_type}>, {names[1]} binary")
    blocks.write.parquet(path)
    return df.sparkSession.read.schema(blocks.schema).parquet(path)


class _Best:
    """The best ``k`` candidates so far of each query in a block."""

    def __init__(self, ids: pa.Array, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors, axis=1)
        self.units = vectors / self.norms[:, None]
        self.least = np.full(len(ids), -np.inf)
        self.rows, self.similarity, self.found = np.zeros(0, np.int64), np.zeros(0), None

    def meet(self, ids: pa.Array, vectors: np.ndarray, exclude_self: bool) -> None:
        """Compare every query with a block of candidates."""
        norms = np.linalg.norm(vectors, axis=1)
        units = (vectors / norms[:, None]).T
        places = {}
        if exclude_self:
            shared = pc.index_in(self.ids, pc.unique(ids.drop_null()), skip_nulls=True)
            of_candidate = pc.index_in(ids, pc.unique(ids.drop_null()), skip_nulls=True).fill_null(-1).to_numpy()
            places = {i: of_candidate == n for i, n in enumerate(shared.to_pylist()) if n is not None}
        parts = [(self.rows, self.similarity)]
        found = [ids[:0] if self.found is None else self.found]
        step = max(1, TOGETHER // len(ids))
        for start in range(0, len(self.ids), step):
            alike = self.units[start:start + step] @ units
            alike[np.isnan(alike)] = -np.inf
            for i in range(start, min(start + step, len(self.ids))) if places else ():
                if i in places:
                    alike[i - start, places[i]] = -np.inf
            least = self.least[start:start + step]
            if len(ids) > self.k and np.isinf(least).any():
                least = np.maximum(least, np.partition(alike, -self.k, axis=1)[:, -self.k])
            # A matrix product may give equal vectors different last bits; sums in one order do not.
            rows, columns = np.nonzero((alike >= least[:, None] - ROUNDING) & (alike > -np.inf))
            rows += start
            for at in range(0, len(rows), SUMMED_TOGETHER):
                r, c = rows[at:at + SUMMED_TOGETHER], columns[at:at + SUMMED_TOGETHER]
                parts.append((r, (vectors[c] * self.vectors[r]).sum(axis=1) / (norms[c] * self.norms[r])))
                found.append(ids.take(pa.array(c)))
        if len(parts) == 1:
            return
        rows, similarity = map(np.concatenate, zip(*parts))
        found = pa.concat_arrays(found)
        order = np.lexsort((_id_order(found), -similarity, rows))
        order = order[_first_of_each(rows[order], self.k)]
        self.rows, self.similarity, self.found = rows[order], similarity[order], found.take(pa.array(order))
        full = np.flatnonzero(np.bincount(self.rows, minlength=len(self.ids)) == self.k)
        last = np.searchsorted(self.rows, full, side="right") - 1
        self.least[full] = self.similarity[last]

    def batches(self) -> Iterator[pa.RecordBatch]:
        if self.found is not None:
            yield pa.RecordBatch.from_arrays(
                [self.ids.take(pa.array(self.rows)), self.found, pa.array(self.similarity)], ["qid", "cid", "similarity"])


def _search(k: int, exclude_self: bool):
    """A mapInArrow body over pairs of blocks."""
    def block(batch: pa.RecordBatch, i: int, column: int) -> tuple[pa.Array, np.ndarray]:
        ids = batch.column(column)[i].values
        return ids, np.frombuffer(batch.column(column + 1)[i].as_py(), np.float64).reshape(len(ids), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = current = None
        for batch in batches:
            for i, number in enumerate(batch.column(4).to_pylist()):
                if number != current:
                    if best:
                        yield from best.batches()
                    best, current = _Best(*block(batch, i, 0), k), number
                best.meet(*block(batch, i, 2), exclude_self)
        if best:
            yield from best.batches()

    return run


def cosine_top_k(queries: DataFrame, candidates: DataFrame, query_id: str, query_vec: str, cand_id: str,
                 cand_vec: str, k: int = 3, exclude_self: bool = False, block_rows: int = 4096) -> DataFrame:
    """For each query row, its ``k`` most cosine-similar candidates: ``qid, rank, cid, similarity``.

    Ties go to the smaller candidate id.  Vectors are compared in double
    precision; callers pass only clean vectors of one length.
    """
    ship_package(queries.sparkSession)
    qid_type, cid_type = (df.schema[c].dataType.simpleString() for df, c in ((queries, query_id), (candidates, cand_id)))
    vectors = lambda df, name, vector: df.select(F.col(name).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    q = _packed(vectors(queries, query_id, query_vec), qid_type, ("qids", "qv"), block_rows)
    c = _packed(vectors(candidates, cand_id, cand_vec), cid_type, ("cids", "cv"), block_rows, thin=k)
    partial = q.withColumn("block", F.monotonically_increasing_id()).crossJoin(c.hint("shuffle_replicate_nl")).select(
        *q.columns, *c.columns, "block").mapInArrow(
        _search(k, exclude_self), f"qid {qid_type}, cid {cid_type}, similarity double")
    w = Window.partitionBy("qid").orderBy(F.desc("similarity"), F.asc("cid"))
    return partial.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "qid", "rank", "cid", "similarity"
    )
