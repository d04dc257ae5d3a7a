"""Stored tables: one Parquet dataset per table inside a folder.

| table          | one row per                         |
| -------------- | ----------------------------------- |
| feed_lines     | raw JSON line landed from the feed  |
| post_messages  | message of the posts topic          |
| flat_posts     | post already flattened into columns |
| board_messages | published leaderboard snapshot      |

Reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_LINES = "feed_lines"
POST_MESSAGES = "post_messages"
FLAT_POSTS = "flat_posts"
BOARD_MESSAGES = "board_messages"

FLAT_POST_COLUMNS = ("post_id", "created_at", "received_at", "user_id", "screen_name",
                     "lang", "lon", "lat", "text", "full_text")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def flat_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLAT_POSTS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)


def post_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POST_MESSAGES)


def board_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BOARD_MESSAGES)
