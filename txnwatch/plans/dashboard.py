"""Dashboard questions over the result table and activity reports over the training file.

Questions are plain SQL run through ``sql_query``, which accepts read-only
queries only.  Text is grouped the way the dashboard's database compares it:
case and trailing spaces ignored (``rtrim(lower(x))``).  Times are read from
the ``dd-MM-yyyy HH:mm`` text; unreadable times form a group of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.parsing import hour_of_day, parse_timestamp
from txnwatch.functions.text import as_dashboard_compares, dashboard_key
from txnwatch.operators.catalog import answer_statements, describe_tables, query_allowed, sql_query
from txnwatch.plans.tables import TRANSACTION_TABLES, load
from txnwatch.schema import STORE, TXN_FIELDS
from txnwatch.session import work_dir
from txnwatch.sinks.store import JdbcStore, jdbc_append

# The result table's name as the dashboard knows it.
RESULT_TABLE = "fraudtrans"

SHOW_ALL_FLAGGED_SQL = f"SELECT {', '.join(TXN_FIELDS)} FROM {RESULT_TABLE}"

TOP_FLAGGED_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flagged_rows DESC, account) AS INT) AS rank, account, flagged_rows
FROM (
  SELECT rtrim(lower(AccountID)) AS account, count(*) AS flagged_rows
  FROM {RESULT_TABLE} WHERE AccountID IS NOT NULL
  GROUP BY rtrim(lower(AccountID))
  ORDER BY flagged_rows DESC, account
  LIMIT 10
) top
"""

FLAGGED_AMOUNT_BY_MERCHANT_SQL = f"""
SELECT rtrim(lower(Merchant)) AS merchant, count(*) AS flagged_rows, sum(Amount) AS total
FROM {RESULT_TABLE}
GROUP BY rtrim(lower(Merchant))
"""

BIGGEST_FLAGGED_WITHDRAWALS_SQL = f"""
SELECT {', '.join(TXN_FIELDS)}
FROM {RESULT_TABLE}
WHERE rtrim(lower(TransactionType)) = 'withdrawal' AND Amount IS NOT NULL
ORDER BY Amount DESC, TransactionID ASC NULLS LAST, Timestamp ASC NULLS LAST, AccountID ASC NULLS LAST,
         Merchant ASC NULLS LAST, Location ASC NULLS LAST, src_partition ASC NULLS LAST, src_offset ASC NULLS LAST
LIMIT 10
"""


def _result_table(spark: SparkSession, folder: str) -> DataFrame:
    df = load(spark, folder, "flagged_store")
    df.createOrReplaceTempView(RESULT_TABLE)
    return df


def show_all_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """'Show all frauds': every stored row, as stored."""
    _result_table(spark, folder)
    return sql_query(spark, SHOW_ALL_FLAGGED_SQL)


def top_flagged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the most stored rows."""
    _result_table(spark, folder)
    return sql_query(spark, TOP_FLAGGED_ACCOUNTS_SQL)


def flagged_amount_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows and their exact total amount per merchant."""
    _result_table(spark, folder)
    return sql_query(spark, FLAGGED_AMOUNT_BY_MERCHANT_SQL)


def biggest_flagged_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest stored withdrawals."""
    _result_table(spark, folder)
    return sql_query(spark, BIGGEST_FLAGGED_WITHDRAWALS_SQL)


def flags_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per hour of day; unreadable times form the null hour."""
    stored = _result_table(spark, folder)
    return stored.groupBy(hour_of_day("Timestamp").alias("hour")).agg(F.count("*").alias("flagged_rows"))


def flagged_by_account_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and their exact total amount per account and hour of day."""
    return _result_table(spark, folder).groupBy(
        dashboard_key("AccountID").alias("account"), hour_of_day("Timestamp").alias("hour")
    ).agg(F.count("*").alias("flagged_rows"), F.sum("Amount").cast("decimal(28,2)").alias("total"))


def _usable_amount() -> F.Column:
    a = F.col("Amount")
    return F.when(a.isNotNull() & ~F.isnan(a), a)


def activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, amount and distinct accounts per hour of day over the training file."""
    hist = load(spark, folder, "txn_history")
    return hist.groupBy(hour_of_day("Timestamp").alias("hour")).agg(
        F.count("*").alias("txn_count"),
        F.sum(_usable_amount()).alias("amount_total"),
        F.countDistinct("AccountID").alias("accounts"),
    )


def activity_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: transactions, total and largest amount, first and last readable time."""
    hist = load(spark, folder, "txn_history")
    when = parse_timestamp("Timestamp")
    return hist.groupBy(dashboard_key("AccountID").alias("account")).agg(
        F.count("*").alias("txn_count"),
        F.sum(_usable_amount()).alias("amount_total"),
        F.max(_usable_amount()).alias("amount_max"),
        F.min(when).alias("first_time"),
        F.max(when).alias("last_time"),
    )


def _activity_by(spark: SparkSession, folder: str, column: str, name: str) -> DataFrame:
    hist = load(spark, folder, "txn_history")
    return hist.groupBy(dashboard_key(column).alias(name)).agg(
        F.count("*").alias("txn_count"),
        F.sum(_usable_amount()).alias("amount_total"),
        F.avg(_usable_amount()).alias("amount_avg"),
    )


def activity_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant group: transactions, total and average amount."""
    return _activity_by(spark, folder, "Merchant", "merchant")


def activity_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction-type group: transactions, total and average amount."""
    return _activity_by(spark, folder, "TransactionType", "transaction_type")


def activity_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location group: transactions, total and average amount."""
    return _activity_by(spark, folder, "Location", "location")


def guarded_sql_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each dashboard statement, whether it is one read-only query that may run."""
    return load(spark, folder, "ask_log").select("ask_id", query_allowed("sql_text").alias("allowed"))


def dashboard_session(spark: SparkSession, folder: str) -> SparkSession:
    """A session whose views are the dashboard's database: the result table and the training file."""
    database = spark.newSession()
    stored = load(database, folder, "flagged_store").select(*TXN_FIELDS)
    as_dashboard_compares(stored).createOrReplaceTempView(RESULT_TABLE)
    as_dashboard_compares(load(database, folder, "txn_history").select(*TXN_FIELDS)).createOrReplaceTempView("txn_history")
    return database


def answer_dashboard_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every question asked: whether its SQL was refused, failed or was answered, and with how many rows."""
    questions = load(dashboard_session(spark, folder), folder, "ask_log").select("ask_id", "sql_text")
    return answer_statements(questions.sparkSession, questions, work_dir(spark, "answers")).drop("answer")


def describe_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The six transaction tables described column by column, with one context text per table."""
    frames = {}
    for name in TRANSACTION_TABLES:
        frames[name] = load(spark, folder, name)
        frames[name].createOrReplaceTempView(name)
    return describe_tables(frames)


def derby_url(spark: SparkSession, name: str) -> str:
    """An in-process Derby database: a JDBC target that needs no server."""
    return f"jdbc:derby:memory:{work_dir(spark, name).rsplit('/', 1)[-1].replace('-', '_')};create=true"


def read_store_back(spark: SparkSession, folder: str, url: str | None = None, slices: int = 8) -> DataFrame:
    """Write the result table to a database and read it back in even slices on the source offset, or else the amount."""
    store = JdbcStore(url or derby_url(spark, "stores/derby"), "FRAUDTRANS")
    jdbc_append(load(spark, folder, "flagged_store").select(*STORE.fieldNames()), store.url, store.table)
    return store.read(spark, "src_offset", slices, other="Amount")


# SQL (DuckDB dialect) stating what the reports above return, over the tables as views; the tests compare them.
_KEY = "rtrim(lower({c}), ' ')"
_AMT = "CASE WHEN Amount IS NOT NULL AND NOT isnan(Amount) THEN Amount END"
_HOUR = (r"CASE WHEN regexp_full_match(Timestamp, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') "
         r"AND try_strptime(Timestamp, '%d-%m-%Y %H:%M') IS NOT NULL "
         r"THEN CAST(substr(Timestamp, 12, 2) AS INTEGER) END")
_TIME = (r"CASE WHEN regexp_full_match(Timestamp, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') "
         r"THEN try_strptime(Timestamp, '%d-%m-%Y %H:%M') END")

STORED_ROWS_SQL = f"SELECT {', '.join(TXN_FIELDS)} FROM flagged_store"

TOP_ACCOUNTS_BY_FLAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flagged_rows DESC, account) AS INTEGER) AS rank, account, flagged_rows
FROM (SELECT {_KEY.format(c='AccountID')} AS account, count(*) AS flagged_rows FROM flagged_store
      WHERE AccountID IS NOT NULL GROUP BY 1 ORDER BY flagged_rows DESC, account LIMIT 10)
"""

FLAGGED_TOTAL_PER_MERCHANT_SQL = f"""
SELECT {_KEY.format(c='Merchant')} AS merchant, count(*) AS flagged_rows, CAST(sum(Amount) AS DECIMAL(28,2)) AS total
FROM flagged_store GROUP BY 1
"""

LARGEST_WITHDRAWALS_SQL = f"""
SELECT {', '.join(TXN_FIELDS)} FROM flagged_store
WHERE {_KEY.format(c='TransactionType')} = 'withdrawal' AND Amount IS NOT NULL
ORDER BY Amount DESC, TransactionID NULLS LAST, Timestamp NULLS LAST, AccountID NULLS LAST, Merchant NULLS LAST,
         Location NULLS LAST, src_partition NULLS LAST, src_offset NULLS LAST
LIMIT 10
"""

STORED_ROWS_PER_HOUR_SQL = f"SELECT {_HOUR} AS hour, count(*) AS flagged_rows FROM flagged_store GROUP BY 1"

STORED_ROWS_PER_ACCOUNT_AND_HOUR_SQL = f"""
SELECT {_KEY.format(c='AccountID')} AS account, {_HOUR} AS hour, count(*) AS flagged_rows,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total
FROM flagged_store GROUP BY 1, 2
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS txn_count, sum({_AMT}) AS amount_total, count(DISTINCT AccountID) AS accounts
FROM txn_history GROUP BY 1
"""

ACCOUNT_ACTIVITY_SQL = f"""
SELECT {_KEY.format(c='AccountID')} AS account, count(*) AS txn_count, sum({_AMT}) AS amount_total,
       max({_AMT}) AS amount_max, min({_TIME}) AS first_time, max({_TIME}) AS last_time
FROM txn_history GROUP BY 1
"""


def _group_activity_sql(column: str, name: str) -> str:
    return f"""
SELECT {_KEY.format(c=column)} AS {name}, count(*) AS txn_count, sum({_AMT}) AS amount_total,
       avg({_AMT}) AS amount_avg
FROM txn_history GROUP BY 1
"""


MERCHANT_ACTIVITY_SQL = _group_activity_sql("Merchant", "merchant")
TYPE_ACTIVITY_SQL = _group_activity_sql("TransactionType", "transaction_type")
LOCATION_ACTIVITY_SQL = _group_activity_sql("Location", "location")
