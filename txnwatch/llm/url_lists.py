"""Filtering captured URLs by the block lists that were in force when each was fetched.

Lists change: an entry, a host or domain, is added on one date and may be
removed and added again.  Its changes become intervals of validity, and a
capture is blocked when an interval of its host, or of a domain above it,
covers the time of fetching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port or final dot; null where a URL has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals from dated changes (entry, listed, changed_at): valid_from inclusive, valid_until exclusive.

    An entry stays listed until the next change that removes it, or for good.
    Of changes at the same time, an addition counts.  Changes without an entry
    or a date are left out.
    """
    known = changes.where("entry is not null and changed_at is not null and listed is not null").groupBy(
        F.lower("entry").alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("entry").orderBy("changed_at")
    turns = known.withColumn("before", F.lag("listed").over(order)).where("before is null or before != listed")
    return turns.withColumn("valid_until", F.lead("changed_at").over(order)).where("listed").select(
        "entry", F.col("changed_at").alias("valid_from"), "valid_until")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Each capture (page_id, url, fetched_at) with the entry that blocked it, if any.

    The most specific entry in force counts.  Captures without a host or a
    time are not blocked.  Hosts are looked up once each, however many
    captures they have, and captures then take their host's intervals along.
    """
    captures = captures.select("page_id", "url", "fetched_at").withColumn("host", host_of(F.col("url")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, 253), "."))
    intervals = (
        captures.where("host is not null").select("host").distinct()
        .withColumn("entry", F.explode(above))
        .join(validity(changes), "entry")
        .groupBy("host").agg(F.collect_list(F.struct(
            F.length("entry").alias("length"), "entry", "valid_from", "valid_until")).alias("intervals"))
    )
    now = F.col("fetched_at")
    in_force = F.filter("intervals", lambda i: (i["valid_from"] <= now) & F.coalesce(now < i["valid_until"], F.lit(True)))
    return captures.join(intervals, "host", "left").withColumn("rule", F.array_max(in_force)).select(
        "page_id", "url", "host", "fetched_at", F.col("rule").isNotNull().alias("blocked"),
        F.col("rule.entry").alias("entry"), F.col("rule.valid_from").alias("valid_from"),
        F.col("rule.valid_until").alias("valid_until"))
