"""Publishing transactions to a topic as keyless UTF-8 JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from txnwatch.functions.parsing import encode_json, nan_to_null
from txnwatch.schema import ENVELOPE, TXN_FIELDS
from txnwatch.sources.topic import Topic


def message_values(df: DataFrame, columns=TXN_FIELDS) -> DataFrame:
    """One JSON object per row; nulls (and NaN amounts) are written as JSON null."""
    fields = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        fields.append(c.alias(name))
    return df.select(F.lit(None).cast("binary").alias("key"), encode_json(*fields).cast("binary").alias("value"))


def topic_publish(df: DataFrame, topic: Topic, columns=TXN_FIELDS, partitions: int = 8,
                  topic_name: str | None = None) -> None:
    """Publish each row as one keyless message.

    Kafka assigns partitions and offsets itself.  For a file log the rows are
    spread over ``partitions`` partitions, and each publish takes offsets above
    the highest already in the log, unique within a partition.
    """
    values = message_values(df, columns)
    if topic.is_kafka:
        opts = {"kafka.bootstrap.servers": topic.servers, "topic": topic.name, **topic.options}
        values.write.format("kafka").options(**opts).save()
        return
    spark = df.sparkSession
    try:
        top = spark.read.schema(ENVELOPE).parquet(topic.path).agg(F.max("offset")).first()[0]
    except AnalysisException:
        top = None
    base = 0 if top is None else top + 1
    name = topic_name or topic.name or "transactions"
    out = values.select(
        "key",
        "value",
        F.lit(name).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(topic.path)


def topic_publish_stream(sdf: DataFrame, topic: Topic, checkpoint: str, columns=TXN_FIELDS, drain: bool = True):
    """Publish a stream as keyless JSON messages, with its own checkpoint."""
    from txnwatch.streaming.writers import run_to_end

    if topic.is_kafka:
        opts = {"kafka.bootstrap.servers": topic.servers, "topic": topic.name, **topic.options}
        w = message_values(sdf, columns).writeStream.format("kafka").options(**opts)
    else:
        w = sdf.writeStream.foreachBatch(lambda batch, _: topic_publish(batch, topic, columns))
    w = w.option("checkpointLocation", checkpoint)
    query = (w.trigger(availableNow=True) if drain else w).start()
    return run_to_end(query) if drain else query
