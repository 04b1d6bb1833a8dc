"""Quality rules whose thresholds follow each language and source.

Measures of every document go into quantile sketches, one per language and
source, which merge as partitions, and then as sources, are combined.  A
document is rejected when a measure lies far above what is usual where it
comes from.  Everything is built-in Spark SQL, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import words, written

WINDOW = 8
# Each measure is a share of the text, and may pass the group's upper quartile
# by SPREADS times that quartile's distance from the median and the margin here.
MARGINS = {"symbol_share": 0.03, "shout_share": 0.1, "repeated_line_share": 0.5}
SPREADS = 6.0
# A group with fewer documents takes its language's quantiles, then everyone's.
LEAST_DOCUMENTS = 100


def _only(text: Column, characters: str) -> Column:
    """How many characters of a class, given as in a regular expression, the text has."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def with_measures(docs: DataFrame) -> DataFrame:
    """The documents with ``n_symbols``, ``n_dup_lines`` and the shares that thresholds are set for.

    A null text counts as empty, and all of an empty text's measures are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.char_length(text), F.lit(1))
    return (
        docs.withColumn("lines", F.filter(F.split(text, "\n"), _has_word))
        .withColumn("n_lines", F.size("lines"))
        .withColumn("n_dup_lines", (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .drop("lines")
        .withColumn("n_symbols", _only(text, "#*$%&|<>"))
        .withColumn("symbol_share", F.col("n_symbols") / size)
        .withColumn("shout_share", _only(text, r"\p{Lu}!") / size)
        .withColumn("repeated_line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
    )


def thresholds(measured: DataFrame) -> DataFrame:
    """One row per language and source with the highest usual value of each measure."""
    sketches = written(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS]), "quantile-sketches")

    def merged(*keys: str) -> DataFrame:
        # Grouping by a constant gives no row, instead of an unreadable sketch, for an empty table.
        return sketches.groupBy(*(keys or [F.lit("all")])).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MARGINS])

    def limits(groups: DataFrame, *keys: str, suffix: str = "") -> DataFrame:
        quantile = lambda m, rank: F.kll_sketch_get_quantile_double(m, F.lit(rank))
        usual = lambda m: quantile(m, 0.75) + SPREADS * (quantile(m, 0.75) - quantile(m, 0.5))
        enough = F.lit(True) if suffix == "_all" else F.col("n") >= LEAST_DOCUMENTS
        return groups.select(*[F.col(k).alias(f"{k}{suffix}") for k in keys], *[
            F.when(enough, usual(m) + margin).alias(f"{m}{suffix}") for m, margin in MARGINS.items()])

    own = limits(sketches, "lang", "source")
    by_language = limits(merged("lang"), "lang", suffix="_lang")
    joined = own.join(by_language, F.col("lang").eqNullSafe(F.col("lang_lang")), "left").crossJoin(
        F.broadcast(limits(merged(), suffix="_all")))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[
        F.coalesce(m, f"{m}_lang", f"{m}_all").alias(f"most_{m}") for m in MARGINS])


def _judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = [F.col(m) <= F.col(f"most_{m}") for m in MARGINS]
    return measured.join(limits, same, "left").withColumn("usual", usual[0] & usual[1] & usual[2])


def _with_words(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars`` and ``n_repeat_words``.

    The last counts words in eight-word windows that occur twice or more.
    Only texts that repeat a window pay for finding where.
    """
    windows = F.when(F.col("n_words") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.col("n_words") - WINDOW + 1),
        lambda at: F.struct(F.xxhash64(*[F.get("tokens", at + k - 1) for k in range(WINDOW)]).alias("hash"), at.alias("at"))))
    repeats = F.size(F.array_distinct("windows.hash")) < F.size("windows")
    hash_at = lambda i: F.get("sorted", i)["hash"]
    return (
        docs.withColumn("tokens", words(F.col("text")))
        .withColumn("n_words", F.size("tokens").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("tokens", "")).cast("long"))
        .withColumn("windows", windows).drop("tokens")
        .withColumn("sorted", F.when(repeats, F.sort_array("windows"))).drop("windows")
        .withColumn("places", F.sort_array(F.filter(
            "sorted", lambda w, i: (w["hash"] == hash_at(i - 1)).eqNullSafe(True) | (w["hash"] == hash_at(i + 1)).eqNullSafe(True))["at"]))
        .drop("sorted")
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform("places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)).cast("long"))
        .drop("places")
    )


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(docs: DataFrame) -> DataFrame:
    """Every document's measures and verdict.

    ``base_failed`` marks texts under 20 words or with over 30 percent of
    their words in repeated windows; ``kept`` also needs every measure to be
    usual for the document's language and source.  Null languages and sources
    form groups of their own.
    """
    measured = written(_with_words(with_measures(docs.select("doc_id", "lang", "source", "text"))).drop("text"), "measures")
    return (
        _judged(measured, written(thresholds(measured), "thresholds"))
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.col("usual"))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                *MARGINS)
    )


def keep_usual(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    The thresholds are taken in a first pass over the texts; the second pass
    measures again instead of moving texts to where their verdicts are.
    """
    columns = docs.select(F.struct("*").alias("row")).select("row", "row.lang", "row.source", "row.text")
    limits = written(thresholds(with_measures(columns.drop("row"))), "thresholds")
    judged = _judged(_with_words(with_measures(columns)), limits)
    # One sum, because Spark would move a test of the words alone to before they are worked out, and repeat that work.
    broken = (~F.col("usual")).cast("int") + _base_failed().cast("int")
    return judged.where(broken == 0).select("row.*")
