"""Jobs over stored topics: the posts topic and the results (board) topic.

The posts topic holds ``{"text": ...}`` messages; the results topic holds one
leaderboard snapshot per analysis batch.  Jobs here read a stored copy of a
topic (``post_messages`` / ``board_messages``) as a folder; the same
operators accept a Kafka-backed ``Topic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.config import TOP_K
from tagtrends.functions import json as J
from tagtrends.operators import counts, history, snapshots, stays, tokens
from tagtrends.operators.posts import decode_posts as decode_messages
from tagtrends.session import new_work_dir
from tagtrends.sources import sinks
from tagtrends.sources.tables import BOARD_MESSAGES, POST_MESSAGES, table_path
from tagtrends.sources.topics import Topic, read_snapshots as read_results, read_topic as read_messages


def posts_topic(folder: str) -> Topic:
    return Topic(path=table_path(folder, POST_MESSAGES))


def results_topic(folder: str) -> Topic:
    return Topic(path=table_path(folder, BOARD_MESSAGES))


# ---------------------------------------------------------------- posts topic

def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the posts topic, unchanged."""
    return read_messages(spark, posts_topic(folder))


def decode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every posts-topic message with its decoded text (null when not a valid message)."""
    return decode_messages(read_messages(spark, posts_topic(folder)))


def replay_boards(messages: DataFrame, k: int = TOP_K, key: str = "hashtag",
                  marker: str = "#") -> DataFrame:
    """Board after every one-minute batch of message time, idle batches included."""
    batched = counts.assign_batches(messages, "msg_ts")
    span = history.batch_span(batched.select("batch_id"))
    if span is None:
        return history.empty_board_history(messages.sparkSession, key)
    texts = batched.select("batch_id", J.decode_text_message("value").alias("text"))
    tags = tokens.extract_tags(texts, marker, key, keep=("batch_id",), prefilter=False)
    return history.leaderboard_history(tags, span[0], span[1], key, k)


def replay_snapshots(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The snapshot (``batch_id, value``) published after every replayed batch."""
    return snapshots.encode_snapshots(replay_boards(read_messages(spark, posts_topic(folder)), k))


def trending_hashtags_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the posts topic in one-minute batches and publish every batch's snapshot."""
    results = Topic(path=f"{new_work_dir(spark, 'replay')}/results")
    sinks.write_snapshots(replay_snapshots(spark, folder), results)
    return sinks.read_keyed(spark, results.path).select(F.col("batch_id").cast("bigint"), "value")


def write_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every replayed snapshot twice (a retry) and read the results folder back."""
    results = Topic(path=f"{new_work_dir(spark, 'snapshots')}/results")
    snaps = replay_snapshots(spark, folder)
    staged = f"{results.path}-staged"
    snaps.write.parquet(staged)
    for _ in range(2):
        sinks.write_snapshots(spark.read.parquet(staged), results)
    return sinks.read_keyed(spark, results.path).select(F.col("batch_id").cast("bigint"), "value")


# ---------------------------------------------------------------- results topic

def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of results partition 0 with its offset as sequence number."""
    return read_results(spark, results_topic(folder), partition=0)


def decode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid published board unpacked into ranked rows."""
    return snapshots.decode_snapshots(read_messages(spark, results_topic(folder)))


def latest_series(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid board of results partition 0 as chart arrays."""
    return snapshots.latest_series(read_messages(spark, results_topic(folder), partitions=[0]))


def latest_series_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid board of every results partition as chart arrays."""
    return snapshots.latest_series_per_partition(read_messages(spark, results_topic(folder)))


def board_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken stay of a hashtag on the published boards: when it entered, how long it held, how high it rose."""
    return stays.board_stays(read_messages(spark, results_topic(folder)))


def totals_across_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting hashtag totals from the published boards, although every restart began again at zero."""
    return stays.totals_across_restarts(read_messages(spark, results_topic(folder)))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the same tables that state what the jobs above
# return; the tests compare each job with its statement.

READ_TOPIC_SQL = "SELECT topic_partition, msg_offset, msg_ts, value FROM post_messages"

_DECODED = """decoded AS (
  SELECT topic_partition, msg_offset, msg_ts, try(decode(value)) AS s FROM post_messages),
texts AS (
  SELECT topic_partition, msg_offset, msg_ts,
    CASE WHEN coalesce(try(json_type(s)) = 'OBJECT', false)
      AND json_type(s, '$.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN s->>'$.text' END AS text
  FROM decoded)"""

DECODE_POSTS_SQL = f"WITH {_DECODED} SELECT topic_partition, msg_offset, msg_ts, text FROM texts"

READ_SNAPSHOTS_SQL = """SELECT msg_offset AS batch_id, msg_ts, decode(value) AS value
FROM board_messages WHERE topic_partition = 0"""
