"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words.  A document's expected number of copies is
its source's target over its size: whole copies are certain, and the rest is
an inclusion probability.  Documents are ranked by their random odds divided
by their inclusion odds, and a source takes them in that order until its
target is reached, so that sizes are fixed although inclusion is random.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.llm.text import word_count, written
from txnwatch.session import ship_package

# A source's ranks are summed in bins of about this many documents, at most MOST_BINS.
PER_BIN = 200
MOST_BINS = 65_536


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """One row per source: its size and its target, in words.

    Sources take the weights in turn, in code point order with null last.
    Targets add up to ``share`` of all words and stop at ``most`` times their
    source's size; what is cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    room = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Those with the least room for their weight are full first.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = room.select(
        "*",
        F.sum("source_size").over(Window.partitionBy()).alias("words"),
        F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("open"),
    ).withColumn("level", (share * F.col("words") - F.col("full")) / F.col("open"))
    # Taking the wrong sources for full gives a lower level, never a higher one.
    return levels.withColumn("level", F.max("level").over(Window.partitionBy())).select(
        "source", "source_size", "n_docs", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """In rank order, take what still fits the words left."""
    rows = rows.sort_values(["rank", "doc_id"])
    left, taken = rows["left"].iloc[0], []
    for size in rows["words"]:
        take = size <= left
        left -= size if take else 0
        taken.append(take)
    return rows.assign(fits=taken)[["source", "rank", "fits"]]


def mix(docs: DataFrame, weights: Sequence[int], share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Each document's share of the mix: doc_id, source, size, source_size, target, copies and taken.

    Sizes are words; a null text has none, and takes no copy beyond the whole
    ones.  Draws depend on the seed and the id alone, so reruns agree and rows
    that share an id are drawn together.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, share, most), "targets")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # Rounding in the targets must not turn two whole copies into one and a fraction of almost one.
    whole = F.floor(copies + 1e-9)
    odds = F.col("part") / (1 - F.col("part"))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(float(2**53))
    drawn = (chance / (1 - chance)) / odds
    ranked = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("whole", whole.cast("long"))
        .withColumn("part", F.greatest(copies - whole, F.lit(0.0)))
        .withColumn("rank", F.when(F.col("part") > 0, drawn / (1 + drawn)))
        .withColumn("bins", F.least(F.ceil(F.col("n_docs") / PER_BIN), F.lit(MOST_BINS)))
        .withColumn("bin", F.floor(F.col("rank") * F.col("bins")))
    )
    bins = ranked.where("rank is not null").groupBy("source", "bin").agg(
        F.sum("size").alias("words"), F.first("target").alias("target"),
        F.first("source_size").alias("source_size"), F.first("whole").alias("whole"))
    order = Window.partitionBy("source").orderBy("bin")
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    reached = bins.withColumn("left", rest - F.sum("words").over(order) + F.col("words"))
    # The first bin that does not fit whole.
    cuts = written(
        reached.where(F.col("left") < F.col("words")).groupBy("source")
        .agg(F.min_by(F.struct("bin", "left"), "bin").alias("cut"))
        .select(F.col("source").alias("cut_source"), F.col("cut.bin").alias("cut_bin"), "cut.left"), "cuts")
    placed = ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    at_cut = (
        placed.where(F.col("bin") == F.col("cut_bin")).groupBy("source", "rank", "doc_id")
        .agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    )
    fitted = written(at_cut.groupBy("source").applyInPandas(_fit, "source string, rank double, fits boolean"), "fitted")
    fitted = fitted.where("fits").distinct().select(F.col("source").alias("fit_source"), F.col("rank").alias("fit_rank"))
    by_rank = F.col("source").eqNullSafe(F.col("fit_source")) & (F.col("rank") == F.col("fit_rank"))
    extra = F.when(F.col("rank").isNull(), 0).when(F.col("cut_bin").isNull() | (F.col("bin") < F.col("cut_bin")), 1)
    extra = extra.when(F.col("fit_rank").isNotNull(), 1).otherwise(0)
    return (
        placed.join(fitted, by_rank, "left").withColumn("copies", F.col("whole") + extra)
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame, weights: Sequence[int], share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns."""
    drawn = mix(docs, weights, share, most, seed).groupBy("doc_id", "source").agg(F.max("copies").alias("copies")).where(
        "copies > 0").select(F.struct("doc_id", "source").alias("of"), F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of.doc_id")) & F.col("row.source").eqNullSafe(F.col("of.source"))
    return rows.join(drawn, same).select("row.*")
