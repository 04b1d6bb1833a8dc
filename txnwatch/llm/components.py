"""Connected components of links between documents, worked out by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import written


def _stars(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a document, and the document, to the smallest of them."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every document has one centre, and no centre has another."""
    ends = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), "v"))
    several = ends.groupBy("u").agg(F.min("v").alias("x"), F.max("v").alias("y")).where("x < y")
    return several.agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to ``doc_id`` and ``class_id``, the smallest id it is linked to over any path.

    Larger neighbours and then smaller ones move to the smallest, until every
    component is a star.  The number of rounds grows with the logarithm of the
    longest path, and no component is ever gathered in one place.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _stars(written(large.where("u != v").distinct(), "edges"))
        edges = written(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v"))).where("u != v").distinct(), "edges")
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("class_id")).union(
        edges.select("v", "v").distinct())
