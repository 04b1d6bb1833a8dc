"""Patterns over time: what an account did before decides what is unusual now.

One account may hold a tenth of all rows, so no step gathers an account.  Rows
are counted per account and minute first, those counts are added up per day,
and only days, then the minutes of one day, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions.parsing import parse_timestamp
from txnwatch.functions.text import dashboard_key
from txnwatch.plans.tables import load
from txnwatch.schema import TXN_FIELDS


def _before(value: str, group: list[str], order: str) -> Column:
    """The sum of ``value`` over the rows of the group that come earlier."""
    rows = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(rows), F.lit(0))


def rows_before(events: DataFrame) -> DataFrame:
    """For each ``account`` and ``time`` (a minute) that occurs, the account's rows at strictly earlier times."""
    minutes = events.groupBy("account", "time").agg(F.count("*").alias("n")).withColumn("day", F.to_date("time"))
    days = minutes.groupBy("account", "day").agg(F.sum("n").alias("n"))
    earlier_days = days.select("account", "day", _before("n", ["account"], "day").alias("on_earlier_days"))
    same_day = minutes.withColumn("on_same_day", _before("n", ["account", "day"], "time"))
    return same_day.join(earlier_days, ["account", "day"]).select(
        "account", "time", (F.col("on_earlier_days") + F.col("on_same_day")).alias("earlier_rows"))


def first_visits(rows: DataFrame) -> DataFrame:
    """Transactions at a place where their account, though active earlier, never was before.

    Rows without an account, a place or a readable time are left out and count
    nowhere.  Rows of one minute are not earlier than each other, so all of a
    first minute's rows at the place are returned, repeats included.
    """
    events = rows.select(
        *TXN_FIELDS, dashboard_key("AccountID").alias("account"), dashboard_key("Location").alias("place"),
        parse_timestamp("Timestamp").alias("time"),
    ).where("account IS NOT NULL AND place IS NOT NULL AND time IS NOT NULL")
    # A row is a first visit when its time is the first of its account and place.
    first = events.groupBy("account", "place").agg(F.min("time").alias("time"))
    visits = first.join(rows_before(events).where("earlier_rows > 0"), ["account", "time"])
    return events.join(visits, ["account", "place", "time"]).select(*TXN_FIELDS, "earlier_rows")


def new_location_for_account(spark: SparkSession, folder: str) -> DataFrame:
    """Training-file transactions at places new to their account."""
    return first_visits(load(spark, folder, "txn_history"))


# SQL (DuckDB dialect) stating the result: each account and place's first minute, and a running count per account.
FIRST_VISITS_SQL = rf"""
WITH r AS (
  SELECT {', '.join(TXN_FIELDS)}, rtrim(lower(AccountID), ' ') AS account, rtrim(lower(Location), ' ') AS place,
         try_strptime(Timestamp, '%d-%m-%Y %H:%M') AS time
  FROM txn_history
  WHERE AccountID IS NOT NULL AND Location IS NOT NULL
    AND regexp_full_match(Timestamp, '\d{{2}}-\d{{2}}-\d{{4}} \d{{2}}:\d{{2}}')
    AND try_strptime(Timestamp, '%d-%m-%Y %H:%M') IS NOT NULL),
c AS (
  SELECT *, min(time) OVER (PARTITION BY account, place) AS first_there,
         count(*) OVER (PARTITION BY account ORDER BY time RANGE UNBOUNDED PRECEDING)
           - count(*) OVER (PARTITION BY account, time) AS earlier_rows
  FROM r)
SELECT {', '.join(TXN_FIELDS)}, earlier_rows FROM c WHERE time = first_there AND earlier_rows > 0
"""
