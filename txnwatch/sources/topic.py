"""Message topics as bounded tables and as streams.

A topic is either a Kafka topic (``servers`` and ``name``) or a message log
kept as Parquet files with the Kafka envelope schema (``path``, with an
optional file-name ``glob``).  Both give the same envelope columns:
``key, value, topic, partition, offset, timestamp, timestampType``.

Kafka starts a stream at ``latest`` natively.  A file log has no such notion,
so on first start the end offset of every partition is saved beside the
checkpoint and only later offsets are read; a restart reads the saved offsets
back, so it neither skips nor repeats messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnwatch.schema import ENVELOPE


@dataclass(frozen=True)
class Topic:
    path: str | None = None
    glob: str | None = None
    servers: str | None = None
    name: str | None = None
    options: dict = field(default_factory=dict)
    # Spread reads over at least this many partitions: Kafka splits offset ranges
    # itself; a file log with fewer input splits is spread round-robin.
    min_partitions: int | None = None
    # The most messages a stream takes at once. A file log is taken in whole files, one at least.
    messages_per_batch: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def _kafka_options(topic: Topic) -> dict:
    opts = {"kafka.bootstrap.servers": topic.servers, "subscribe": topic.name, **topic.options}
    if topic.min_partitions:
        opts["minPartitions"] = str(topic.min_partitions)
    return opts


def topic_scan(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message now in the topic, read once as a bounded table."""
    if topic.is_kafka:
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **_kafka_options(topic)}
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.schema(ENVELOPE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    df = reader.parquet(topic.path).select(*ENVELOPE.fieldNames())
    if topic.min_partitions and df.rdd.getNumPartitions() < topic.min_partitions:
        df = df.repartition(topic.min_partitions)
    return df


def _start_offsets_path(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "-start-offsets"


def _saved_end_offsets(spark: SparkSession, topic: Topic, checkpoint: str) -> dict[tuple[str, int], int]:
    """End offsets per partition at first start, saved once beside the checkpoint."""
    saved = spark.read.schema("topic string, partition int, end_offset long")
    path = _start_offsets_path(checkpoint)
    try:
        rows = saved.json(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ends = topic_scan(spark, topic).groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))
        ends.coalesce(1).write.json(path)
        # What was saved counts: more messages may have arrived since.
        rows = saved.json(path).collect()
    return {(r["topic"], r["partition"]): r["end_offset"] for r in rows}


def _files_per_batch(spark: SparkSession, topic: Topic) -> int:
    """How many files of the log hold at most ``messages_per_batch`` messages, judged by its largest file."""
    largest = (topic_scan(spark, replace(topic, min_partitions=None)).groupBy(F.input_file_name()).count()
               .agg(F.max("count")).first()[0])
    return max(1, topic.messages_per_batch // (largest or 1))


def topic_stream(spark: SparkSession, topic: Topic, starting: str = "earliest",
                 checkpoint: str | None = None) -> DataFrame:
    """Subscribe to the topic from its ``earliest`` or ``latest`` offsets.

    With ``latest`` a file log needs the stream's ``checkpoint``, beside which
    the starting offsets are kept.  Partitions that appear later are read from
    their first message.
    """
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**_kafka_options(topic)).option("startingOffsets", starting)
        if topic.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", topic.messages_per_batch)
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if topic.messages_per_batch:
        reader = reader.option("maxFilesPerTrigger", _files_per_batch(spark, topic))
    stream = reader.parquet(topic.path).select(*ENVELOPE.fieldNames())
    if starting == "earliest":
        return stream
    if starting != "latest":
        raise ValueError("starting must be 'earliest' or 'latest'")
    if checkpoint is None:
        raise ValueError("a file log read from 'latest' needs the stream's checkpoint")
    ends = _saved_end_offsets(spark, topic, checkpoint)
    if not ends:
        return stream
    pairs = []
    for (name, part), end in ends.items():
        pairs += [F.lit(f"{name}\u0000{part}"), F.lit(end)]
    key = F.concat_ws("\u0000", F.col("topic"), F.col("partition").cast("string"))
    end = F.try_element_at(F.create_map(*pairs), key)
    return stream.where(F.col("offset") > F.coalesce(end, F.lit(-1)))
