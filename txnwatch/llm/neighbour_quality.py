"""Document quality from the labels of the most similar labelled documents.

Texts become counts of character pairs, over an alphabet that merges digits,
capitals and letters beyond ASCII.  A bounded, balanced sample of labelled
documents gives a latent space of few dimensions, and its vectors go to every
executor, where each document is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import map_batches, shared

# At most so many labelled documents of each label are compared with.
SAMPLE_PER_LABEL = 1500
DIMENSIONS = 48
NEIGHBOURS = 15
SEED = 11
# A score from here on counts as good.
GOOD = 0.3
BLOCK = 512

_KINDS = 48


def _alphabet() -> np.ndarray:
    """Each byte's kind: capitals 1, digits 2, beyond ASCII 3, white space 4, small letters and signs their own."""
    kinds = np.zeros(256, dtype=np.int32)
    kinds[ord("A"):ord("Z") + 1], kinds[ord("0"):ord("9") + 1], kinds[128:] = 1, 2, 3
    kinds[[9, 10, 11, 12, 13, 32]] = 4
    kinds[ord("a"):ord("z") + 1] = range(5, 31)
    for i, sign in enumerate(b".,!?|#$%&*<>\"'-=/"):
        kinds[sign] = 31 + i
    return kinds


_KIND_OF = _alphabet()


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of character pairs; zeros for texts without a pair."""
    kinds = _KIND_OF[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    counts = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS**2).astype(np.float32)
    return np.sqrt(counts / max(len(kinds) - 1, 1))


class Neighbours(NamedTuple):
    """A latent space with labelled unit vectors in it."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        placed = (rows - self.mean) @ self.axes
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The nearest labels' mean, weighted by cosine similarity; one half without any neighbour."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.place(rows) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(near, chosen, axis=1), 1e-6).astype(np.float64)
        return (weights * self.labels[chosen]).sum(axis=1) / weights.sum(axis=1)


def fit(rows: np.ndarray, labels: np.ndarray) -> Neighbours:
    """The leading singular directions of the centred rows, by randomized range finding."""
    if not len(rows):
        return Neighbours(np.zeros(_KINDS**2, np.float32), np.zeros((_KINDS**2, 1), np.float32), np.zeros((0, 1)), labels)
    mean = rows.mean(axis=0)
    centred = rows - mean
    start = np.random.default_rng(SEED).normal(size=(rows.shape[1], DIMENSIONS + 16)).astype(np.float32)
    span = np.linalg.qr(centred @ start)[0]
    for _ in range(3):
        span = np.linalg.qr(centred @ (centred.T @ span))[0]
    axes = np.linalg.svd(span.T @ centred, full_matrices=False)[2][:DIMENSIONS].T
    model = Neighbours(mean, np.ascontiguousarray(axes), np.zeros((0, 0)), labels)
    return model._replace(vectors=model.place(rows))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text.as_py()).tobytes() for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], names=["label", "vector"])


def learn(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """Fit to labelled documents (doc_id, label), at most SAMPLE_PER_LABEL of each label, chosen by hash."""
    known = labels.where("doc_id is not null")
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL)
              for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = map_batches(sample.select("text", F.col("label").cast("int").alias("label")), _vectors,
                       "label int, vector binary").collect()
    # In a fixed order, so that a refit gives the same model.
    rows = sorted((bytes(r["vector"]), r["label"]) for r in rows)
    vectors = np.array([np.frombuffer(v, dtype=np.float32) for v, _ in rows], dtype=np.float32)
    return fit(vectors, np.array([label for _, label in rows], dtype=np.int64))


def score(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` for each document; null texts count as empty."""
    sent = shared(docs.sparkSession, model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                scores = near.scores(np.array([features(text.as_py()) for text in part.column(1)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores), pa.array((scores >= GOOD).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return map_batches(docs.select("doc_id", "text"), judge, "doc_id long, score double, predicted int")
