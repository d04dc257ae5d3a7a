"""Sinks: the posts topic, the results topic, quarantine and report folders.

Delivery rules:

* posts are appended as keyless messages holding only ``value``;
* snapshots are keyed by ``batch_id``.  A results folder is partitioned by
  block (``batch_id`` div ``SNAPSHOT_BLOCK``, one day of one-minute batches),
  so a long replay writes one folder per day instead of one per minute.  A
  write merges the new snapshots into the blocks it touches, keeping the
  stored snapshots of every other batch, and overwrites only those blocks
  (dynamic partition overwrite): rewriting a batch replaces exactly its own
  earlier snapshot, and a retried write is idempotent.
* Kafka sinks are at-least-once (a retried batch may publish twice), which is
  harmless for snapshots because each one replaces the last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.sources import fs
from tagtrends.sources.topics import Topic, kafka_write_options

SNAPSHOT_BLOCK = 1440

# Partitions about to be replaced are written here; readers of the folder skip it.
_NEXT, _DONE = "_next", "_in_place"


def write_posts(messages: DataFrame, topic: Topic) -> None:
    """Append one keyless message per row (only ``value`` travels)."""
    values = messages.select("value")
    if topic.is_kafka:
        values.write.format("kafka").options(**kafka_write_options(topic)).save()
    else:
        values.write.mode("append").parquet(topic.path)


def _block(batch: str) -> F.Column:
    return F.floor(F.col(batch) / F.lit(SNAPSHOT_BLOCK)).cast("bigint")


def write_keyed(rows: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Store rows keyed by ``batch_col``, replacing only stored rows of the same batches."""
    spark = rows.sparkSession
    new = rows.withColumn("block", _block(batch_col))
    if fs.has_data(spark, path):
        stored = spark.read.parquet(path)
        touched = new.select("block").distinct()
        kept = (stored.join(touched, "block", "left_semi")
                .join(new.select(batch_col).distinct(), batch_col, "left_anti"))
        merged = kept.unionByName(new.select(*stored.columns))
        # The merge reads the folder it replaces, so it is staged first.
        staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(path))
        fs.delete_own(spark, staging)
    else:
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("block").parquet(path)


def write_snapshots(snapshots: DataFrame, topic: Topic, batch_col: str = "batch_id") -> None:
    """Publish ``batch_id, value`` snapshots, replacing earlier ones of the same batch."""
    if topic.is_kafka:
        (in_batch_order(snapshots, topic.partition, batch_col)
         .write.format("kafka").options(**kafka_write_options(topic)).save())
    else:
        write_keyed(snapshots.select(batch_col, "value"), topic.path, batch_col)


def in_batch_order(snapshots: DataFrame, partition: int = 0, batch_col: str = "batch_id") -> DataFrame:
    """Snapshots as messages of one partition in batch order, where readers look for the latest board.

    A snapshot is a board of k entries, so one task can send them in order.
    """
    return (snapshots.repartition(1).sortWithinPartitions(batch_col)
            .select(F.lit(partition).alias("partition"), F.col("value").cast("binary").alias("value")))


def read_keyed(spark, path: str) -> DataFrame:
    """Rows stored by ``write_keyed`` (without the block column); no snapshots if none were written."""
    if not fs.has_data(spark, path):
        return spark.createDataFrame([], "batch_id bigint, value string")
    return spark.read.parquet(path).drop("block")


def replace_parts(rows: DataFrame, path: str, part: str, *order: str) -> None:
    """Replace the stored partitions that ``rows`` touches, all or none of them.

    ``rows`` may be computed from the partitions it replaces: it is written aside first.
    A run that ends while it replaces them leaves that copy, and ``finish_replacing``
    (call it before reading the folder for the next change) puts it in place.
    """
    rows.write.mode("overwrite").parquet(f"{path}/{_NEXT}")
    finish_replacing(rows.sparkSession, path, part, *order)


def finish_replacing(spark: SparkSession, path: str, part: str, *order: str) -> None:
    """Put partitions in place that an earlier run had written aside; does nothing if there are none.

    A partition is spread over tasks by ``order``, so its size is not bounded by one task.
    """
    aside = f"{path}/{_NEXT}"
    if fs.exists(spark, f"{aside}/_SUCCESS") and not fs.exists(spark, f"{aside}/{_DONE}"):
        (spark.read.parquet(aside).repartitionByRange(part, *order).sortWithinPartitions(part, *order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))
        fs.mark(spark, f"{aside}/{_DONE}")


def overwrite_batch(df: DataFrame, path: str, *parts: str) -> None:
    """Write one micro-batch's rows under their partition (``batch_id`` by default), replacing only that partition.

    Streaming outputs write once per micro-batch; a retried micro-batch
    replaces what its earlier attempt wrote.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(parts or ("batch_id",))).parquet(path))


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
