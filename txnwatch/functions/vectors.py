"""Vector maths on array columns, as higher-order SQL functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_vector(values: Sequence[float]) -> Column:
    """The numbers as one constant, however many there are."""
    if not len(values):
        return F.array().cast("array<double>")
    return F.split(F.lit(" ".join(repr(float(v)) for v in values)), " ").cast("array<double>")


def literal_lookup(pairs: Sequence[tuple[str, float]]) -> Column:
    """A map from texts to numbers as one constant, however many there are."""
    texts = F.from_json(F.lit(json.dumps([text for text, _ in pairs])), "array<string>")
    return F.map_from_arrays(texts, literal_vector([number for _, number in pairs]))


def literal_matrix(rows: Sequence[Sequence[float]]) -> Column:
    return F.array(*[literal_vector(r) for r in rows])


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def centroid_distance(features: Column | str, cluster: Column | str, centres: Sequence[Sequence[float]]) -> Column:
    """Euclidean distance from each row's vector to the centre of its own cluster."""
    centre = F.element_at(literal_matrix(centres), _col(cluster) + 1)
    return F.sqrt(squared_distance(features, centre))


def is_clean_vector(a: Column | str, length: int | Column) -> Column:
    """Not null, of the given length, with no null or NaN element."""
    a = _col(a)
    length = F.lit(length) if isinstance(length, int) else length
    bad = F.exists(a, lambda x: x.isNull() | F.isnan(x))
    return F.coalesce(a.isNotNull() & (F.size(a) == length) & ~bad, F.lit(False))
