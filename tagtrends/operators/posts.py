"""Post-level operators: parse raw feed lines, resolve text, encode and decode messages.

Everything here is a narrow, per-row projection that works unchanged on
batch and streaming DataFrames; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends.functions import json as J
from tagtrends.functions.text import resolved_text

MALFORMED = "malformed"
NO_TEXT = "no_text"
NO_ID = "no_id"
ACCEPTED = "accepted"


def _documents(lines: DataFrame, line_col: str, keep: tuple[str, ...], schema: T.StructType) -> DataFrame:
    """``keep``, the line as ``_line`` and its parsed document as ``_doc`` (null unless it is one strict object).

    Each line is parsed once.  The document is computed in a projection of its own,
    because ``inline`` evaluates its argument for every field it is asked for, and
    passes through ``inline``, because later filters pushed below the projection would
    parse again.
    """
    read = lines.select(*keep, F.col(line_col).alias("_line"), J.parse_object(F.col(line_col), schema).alias("_doc"))
    return read.select(*keep, "_line", F.inline(F.array(F.struct("_doc"))))


def _post_fields() -> list[Column]:
    text = J.string_or_number(F.col("_doc.text"), F.col("_line"), "$.text")
    full_text = J.string_or_number(F.col("_doc.extended_tweet.full_text"), F.col("_line"),
                                   "$.extended_tweet.full_text")
    point = F.col("_doc.coordinates.coordinates")
    return [
        F.col("_doc.id").alias("post_id"),
        F.col("_doc.lang").alias("lang"),
        F.get(point, 0).alias("lon"),
        F.get(point, 1).alias("lat"),
        text.alias("text"),
        full_text.alias("full_text"),
        resolved_text(text, full_text).alias("resolved_text"),
        F.when(F.col("_doc").isNull(), F.lit(MALFORMED))
         .when(resolved_text(text, full_text).isNull(), F.lit(NO_TEXT))
         .alias("reject_reason"),
    ]


def parse_posts(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse raw feed lines into post fields with a reject reason.

    ``reject_reason`` is 'malformed' when the line is empty, blank, or not
    exactly one strict JSON object (single quotes, cut-off records and
    trailing text count); all fields are then null.  It is 'no_text' when
    neither ``text`` nor ``extended_tweet.full_text`` holds a string or number
    (limit and delete notices), else null.  A numeric ``text`` becomes its JSON
    digits; a boolean, object or array counts as no value.
    """
    return _documents(lines, line_col, keep, J.FEED_DOC_SCHEMA).select(*keep, *_post_fields())


def parse_events(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "received_at")) -> DataFrame:
    """``parse_posts`` with author and time of writing, and the id that a delete notice names as ``deleted_id``.

    A post without an integer id is rejected as 'no_id'.  ``created_at`` is the instant
    written in the document (``Mon Mar 02 15:47:31 +0000 2026``), null if unreadable.
    """
    # The weekday follows from the date, and Spark's patterns cannot read one.
    written = F.try_to_timestamp(F.regexp_extract("_doc.created_at", "^[A-Z][a-z]{2} (.*)$", 1), F.lit("MMM dd HH:mm:ss Z yyyy"))
    parsed = _documents(lines, line_col, keep, J.FEED_EVENT_SCHEMA).select(
        *keep, *_post_fields(), written.alias("created_at"), F.col("_doc.user.id").alias("user_id"),
        F.col("_doc.user.screen_name").alias("screen_name"), F.col("_doc.delete.status.id").alias("deleted_id"))
    return parsed.withColumn("reject_reason", F.coalesce("reject_reason", F.when(F.col("post_id").isNull(), F.lit(NO_ID))))


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_posts`` that yield a post."""
    return parsed.where(F.col("reject_reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_posts`` that cannot yield a post."""
    return parsed.where(F.col("reject_reason").isNotNull())


def reject_counts(parsed: DataFrame) -> DataFrame:
    """Lines per outcome: 'accepted', 'malformed' or 'no_text'."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED)).alias("outcome")
    return parsed.groupBy(outcome).agg(F.count(F.lit(1)).alias("n_lines"))


def resolve_text(posts: DataFrame, name: str = "text") -> DataFrame:
    """Replace/add ``name`` with the resolved text (full text when present)."""
    return posts.withColumn(name, resolved_text("text", "full_text"))


def encode_posts(posts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop everything but the text and serialize it as a post-message payload."""
    return (posts.where(F.col(text_col).isNotNull())
            .select(*keep, J.encode_text_message(F.col(text_col)).alias("value")))


def decode_posts(messages: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] = ("topic_partition", "msg_offset", "msg_ts")) -> DataFrame:
    """Decode post messages to their text; anything else decodes to null."""
    return messages.select(*keep, J.decode_text_message(F.col(value_col)).alias("text"))
