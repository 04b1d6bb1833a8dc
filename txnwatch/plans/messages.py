"""Jobs over the message log and the CSV uploads: decoding, parsing, checking, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.functions.parsing import (
    as_text,
    is_json_document,
    is_json_object,
    parse_json,
    parse_money_text,
    parse_timestamp,
    parse_transaction,
    text_field,
)
from txnwatch.operators.transforms import decode_envelope, flatten_struct
from txnwatch.plans.tables import load
from txnwatch.schema import SINGLE_FIELD_MESSAGE, TXN_FIELDS
from txnwatch.sinks.store import FileStore
from txnwatch.sinks.topic import topic_publish
from txnwatch.session import work_dir
from txnwatch.sources.files import csv_lines
from txnwatch.sources.topic import Topic, topic_scan

POSITION = ["topic", "partition", "offset"]


def topic_of(folder: str, name: str = "txn_topic") -> Topic:
    """The message log kept as ``<folder>/<name>.parquet``, one file or a folder of them, read with at least eight partitions."""
    # Spark streams a single file only when its path is a pattern.
    return Topic(path=f"{folder.rstrip('/')}/{{{name}.parquet}}", min_partitions=8)


def parsed_fields(messages: DataFrame, typed: bool = True) -> DataFrame:
    """Messages with the seven parsed fields, keeping their position columns."""
    text = as_text("value")
    parsed = parse_transaction(text, typed).alias("t")
    if typed:
        return flatten_struct(messages.select(*POSITION, parsed), "t", POSITION)
    step = messages.select(*POSITION, parsed, text.alias("text"))
    return step.select(*POSITION, *[text_field(F.col("t"), f, F.col("text")).alias(f) for f in TXN_FIELDS])


def as_store_rows(messages: DataFrame) -> DataFrame:
    """Messages parsed for the result table: seven typed fields and the source position."""
    return parsed_fields(messages, typed=True).select(
        *TXN_FIELDS,
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def parse_messages_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed into the seven fields with a two-place decimal amount."""
    return parsed_fields(topic_scan(spark, topic_of(folder)), typed=True)


def parse_messages_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed into the seven fields, all as text."""
    return parsed_fields(topic_scan(spark, topic_of(folder)), typed=False)


def message_reasons(messages: DataFrame) -> DataFrame:
    """Why each message is not a well-formed transaction, or null when it is one.

    Reasons, the first that applies: ``not_json`` (not valid UTF-8 JSON by the
    standard, so a bare NaN fails), ``not_object``, ``no_fields`` (none of the
    seven names), ``bad_amount`` (present, not null, and neither a number nor
    numeric text within 16 integer digits), ``missing_amount``.
    """
    text = as_text("value")
    keys = F.json_object_keys(text)
    amount_text = F.from_json(text, "Amount string")["Amount"]
    amount = parse_transaction(text, typed=True)["Amount"]
    reason = (
        F.when(~is_json_document(text, strict=True), "not_json")
        .when(~is_json_object(text, strict=True), "not_object")
        .when(~F.arrays_overlap(keys, F.array(*[F.lit(f) for f in TXN_FIELDS])), "no_fields")
        .when(amount_text.isNotNull() & amount.isNull(), "bad_amount")
        .when(amount_text.isNull(), "missing_amount")
    )
    return messages.select(*POSITION, reason.alias("reason"), F.col("value").cast("string").alias("value_str"))


def corrupt_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that is not a well-formed transaction, with its reason."""
    return message_reasons(topic_scan(spark, topic_of(folder))).where(F.col("reason").isNotNull())


def raw_messages(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded to text, unchanged otherwise."""
    return decode_envelope(messages).select(*POSITION, "timestamp", "key_str", "value_str")


def backfill_topic(spark: SparkSession, topic: Topic, store) -> None:
    """Copy every message now in the topic into a raw messages table."""
    store.append(raw_messages(topic_scan(spark, topic)))


RAW_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key_str", T.StringType()),
        T.StructField("value_str", T.StringType()),
    ]
)


def backfill_topic_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw messages table after one backfill of the whole topic."""
    store = FileStore(work_dir(spark, "stores/raw_messages"), RAW_MESSAGES)
    backfill_topic(spark, topic_of(folder), store)
    return store.read(spark)


def publish_history_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every training-file row as one keyless JSON message and read the topic back."""
    target = Topic(path=work_dir(spark, "topics/transactions"), name="transactions")
    topic_publish(load(spark, folder, "txn_history"), target)
    return topic_scan(spark, target).select(
        F.col("key").cast("string").alias("key_str"), F.col("value").cast("string").alias("value_str")
    )


def typed_uploads(lines: DataFrame) -> DataFrame:
    """CSV upload lines as typed training rows, fields taken by position."""
    rows = csv_lines(lines)
    return rows.select(
        "file_name",
        "line_no",
        parse_timestamp("Timestamp").alias("event_time"),
        "TransactionID",
        "AccountID",
        parse_money_text("Amount").alias("Amount"),
        "Merchant",
        "TransactionType",
        "Location",
    )


def ingest_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed training rows from the dropped CSV files, written as a table and read back."""
    typed = typed_uploads(load(spark, folder, "upload_lines"))
    path = work_dir(spark, "stores/uploads")
    typed.write.parquet(path)
    return spark.read.parquet(path)


def single_field(messages: DataFrame) -> DataFrame:
    """The ``transaction`` field of single-field test messages (null when absent)."""
    parsed = parse_json(as_text("value"), SINGLE_FIELD_MESSAGE)
    return messages.select(parsed["transaction"].alias("transaction"))

