"""The transaction record, the message envelope and the result table."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a transaction, in record order.
TXN_FIELDS = ["Timestamp", "TransactionID", "AccountID", "Amount", "Merchant", "TransactionType", "Location"]
# The categorical fields that models encode, in feature order.
CATEGORY_FIELDS = ["Merchant", "TransactionType", "Location"]
# Columns naming the message a stored row came from.
SOURCE_FIELDS = ["src_topic", "src_partition", "src_offset"]
# Text layout of the Timestamp field.
TIME_FORMAT = "dd-MM-yyyy HH:mm"

MONEY = T.DecimalType(18, 2)


def transaction_schema(amount_type: T.DataType) -> T.StructType:
    """The seven fields with text everywhere except the amount."""
    return T.StructType(
        [T.StructField(name, amount_type if name == "Amount" else T.StringType(), True) for name in TXN_FIELDS]
    )


# A message as parsed for storing and scoring: two-place decimal amount.
TYPED_MESSAGE = transaction_schema(MONEY)
# A message with every field as text.
TEXT_MESSAGE = transaction_schema(T.StringType())
# A message as the training file holds it: amount as a double.
HISTORY = transaction_schema(T.DoubleType())
# The single-field test message.
SINGLE_FIELD_MESSAGE = T.StructType([T.StructField("transaction", T.StringType(), True)])

# One row per message, as a log reader sees it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The result table: the stored fields and the message position.
STORE = T.StructType(
    list(TYPED_MESSAGE.fields)
    + [
        T.StructField("src_topic", T.StringType(), True),
        T.StructField("src_partition", T.IntegerType(), True),
        T.StructField("src_offset", T.LongType(), True),
    ]
)
