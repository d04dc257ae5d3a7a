"""Message topics and landed feed files, stored (batch) or followed (stream).

A topic is either a folder of Parquet files with the columns of a stored
topic (``topic_partition, msg_offset, msg_ts, value``) or a Kafka topic.
Kafka reads map ``partition, offset, timestamp, value`` onto the same columns
and ignore the key.  Batch reads from Kafka never commit offsets: Spark
tracks offsets in the query checkpoint, not in the consumer group.

A feed folder holds landed feed lines (``line_id, received_at, line``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: a Parquet folder (``path``) or Kafka (``servers`` + ``topic``).

    ``partition`` is the Kafka partition that boards are written to.
    """

    path: str | None = None
    servers: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partition: int = 0

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    def for_board(self, name: str, place: int) -> Topic:
        """Where one of several boards goes: a Kafka partition or a folder of its own."""
        return replace(self, partition=place) if self.is_kafka else replace(self, path=f"{self.path}/{name}")


def kafka_read_options(topic: Topic, partitions: list[int] | None = None,
                       starting: str = "earliest") -> dict[str, str]:
    """Reader options for a Kafka topic, whole or restricted to ``partitions``."""
    if not topic.is_kafka or not topic.topic:
        raise ValueError("a Kafka topic needs servers and a topic name")
    opts = {"kafka.bootstrap.servers": topic.servers, "startingOffsets": starting}
    if partitions is None:
        opts["subscribe"] = topic.topic
    else:
        opts["assign"] = json.dumps({topic.topic: list(partitions)})
    opts.update(topic.options)
    return opts


def kafka_write_options(topic: Topic) -> dict[str, str]:
    if not topic.is_kafka or not topic.topic:
        raise ValueError("a Kafka topic needs servers and a topic name")
    return {"kafka.bootstrap.servers": topic.servers, "topic": topic.topic, **topic.options}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("msg_ts"), "value")


def read_topic(spark: SparkSession, topic: Topic, streaming: bool = False,
               partitions: list[int] | None = None, max_files_per_trigger: int | None = None,
               starting: str = "earliest") -> DataFrame:
    """One row per message, unchanged: ``topic_partition, msg_offset, msg_ts, value``.

    ``starting`` applies to Kafka: "earliest" replays the topic, "latest"
    follows only new messages (a restarted stream resumes from its checkpoint
    either way).  Rate limits such as ``maxOffsetsPerTrigger`` go in
    ``Topic.options``.
    """
    if topic.is_kafka:
        reader = spark.readStream if streaming else spark.read
        opts = kafka_read_options(topic, partitions, starting)
        return _from_kafka(reader.format("kafka").options(**opts).load())
    if streaming:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(topic.path)
    else:
        df = spark.read.parquet(topic.path)
    # A folder of keyless messages may hold only ``value``; absent columns read as null.
    present = set(df.columns)
    df = df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                     for f in TOPIC_SCHEMA.fields])
    if partitions is not None:
        df = df.where(F.col("topic_partition").isin(partitions))
    return df


def read_snapshots(spark: SparkSession, topic: Topic, partition: int = 0) -> DataFrame:
    """Every message of one results partition: ``batch_id`` (= offset), ``msg_ts``, ``value`` text."""
    msgs = read_topic(spark, topic, partitions=[partition])
    return msgs.select(F.col("msg_offset").alias("batch_id"), "msg_ts",
                       F.col("value").cast("string").alias("value"))


def read_raw_posts(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw JSON document per landed feed line: ``line_id, received_at, value``."""
    if streaming:
        reader = spark.readStream.schema(FEED_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(path)
    else:
        df = spark.read.parquet(path)
    return df.select("line_id", "received_at", F.col("line").alias("value"))


def read_landed(spark: SparkSession, path: str, schema: T.StructType, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet folder read as a table or followed as a stream."""
    if not streaming:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_feed_text(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files of JSON lines, one raw document per line, unparsed.

    Returns ``value`` (the line), ``file`` and ``received_at`` (the file's
    modification time, when the lines landed).  Empty lines are kept: they
    are feed lines too, and parsing marks them malformed.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"))
