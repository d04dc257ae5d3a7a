"""Leaderboard snapshots: encode boards as JSON objects and decode them back.

A snapshot carries its ranking only as member order: ``{"#a": 5, "#b": 3}``.
Encoding folds the at most k ranked rows of each batch into a map built in
rank order and serializes it; decoding parses the object strictly into a map,
whose entries keep the written order, and numbers the entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import json as J


def encode_snapshots(board: DataFrame, key: str = "hashtag", group: str = "batch_id") -> DataFrame:
    """One JSON object per group from tag to count, members in rank order.

    ``board`` holds ``group, rank, key, frequency`` with at most k rows per
    group, so each collected list is bounded by k.
    """
    entries = F.sort_array(F.collect_list(F.struct("rank", key, "frequency")))
    folded = board.groupBy(group).agg(entries.alias("_e"))
    as_map = F.map_from_entries(F.transform("_e", lambda e: F.struct(e[key], e["frequency"])))
    return folded.select(group, F.to_json(as_map).alias("value"))


def encode_board_arrays(tags: str = "hashtags", counts: str = "counts"):
    """The snapshot JSON of a board given as parallel arrays already in rank order."""
    return F.to_json(F.map_from_arrays(F.col(tags), F.col(counts)))


def board_column(value: str = "value"):
    """The board of a payload (binary or text) as an ordered map, or null."""
    return J.parse_board(J.utf8_text(F.col(value)))


def decode_snapshots(messages: DataFrame, value: str = "value", key: str = "hashtag",
                     keep: tuple[str, ...] = ("topic_partition", "msg_offset", "msg_ts")) -> DataFrame:
    """One row per member of every valid board: ``*keep, rank, key, frequency``.

    Cut-off, non-object or non-integer payloads give no rows, nor does ``{}``.
    """
    boards = messages.select(*keep, board_column(value).alias("_board"))  # parsed before the generator asks for it
    return boards.select(*keep, F.posexplode("_board").alias("_pos", key, "frequency")) \
        .select(*keep, (F.col("_pos") + 1).cast("bigint").alias("rank"), key, "frequency")


def latest_series_per_partition(messages: DataFrame, value: str = "value") -> DataFrame:
    """Per topic partition, the valid board with the highest offset as chart arrays.

    ``max_by`` is an ordinary aggregate with a partial (map-side) step, so each
    task ships one row per partition rather than every board.
    """
    boards = messages.select("topic_partition", "msg_offset", board_column(value).alias("board")) \
        .where(F.col("board").isNotNull())
    latest = boards.groupBy("topic_partition").agg(
        F.max("msg_offset").alias("msg_offset"),
        F.max_by("board", "msg_offset").alias("board"))
    return latest.select("topic_partition", "msg_offset",
                         F.map_keys("board").alias("hashtags"),
                         F.map_values("board").alias("counts"))


def latest_series(messages: DataFrame, partition: int = 0, value: str = "value") -> DataFrame:
    """The latest valid board of one results partition as ``hashtags, counts`` arrays."""
    one = messages.where(F.col("topic_partition") == partition)
    return latest_series_per_partition(one, value).select("hashtags", "counts")
