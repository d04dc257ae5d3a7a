"""Tokenizer and tag extraction.

``tokenize`` emits every piece with its position.  ``extract_tags`` is the
hot path of every count: it first drops posts whose text lacks the marker
(a cheap substring test Catalyst cannot derive from the tag rule), then
explodes only the pieces that pass the rule.  Both are narrow generators that
stay inside whole-stage codegen and keep other columns (such as ``batch_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.config import HASHTAG, MENTION, MIN_TAG_LENGTH
from tagtrends.functions.text import contains_marker, is_tag, pieces, tags_of


def tokenize(posts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per space-separated piece: ``pos`` (0-based) and ``token``.

    A text with n spaces gives n+1 pieces, empty ones included; a null text
    gives no rows.
    """
    return posts.select(*keep, F.posexplode(pieces(text_col)).alias("pos", "token"))


def filter_tags(tokens: DataFrame, marker: str, out_col: str, token_col: str = "token",
                min_length: int = MIN_TAG_LENGTH) -> DataFrame:
    """Keep the pieces that are tags (rows of ``tokenize``), renamed to ``out_col``."""
    return (tokens.where(is_tag(token_col, marker, min_length))
            .withColumnRenamed(token_col, out_col))


def filter_hashtags(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    return filter_tags(tokens, HASHTAG, "hashtag", token_col)


def filter_mentions(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    return filter_tags(tokens, MENTION, "mention", token_col)


def extract_tags(posts: DataFrame, marker: str = HASHTAG, out_col: str = "hashtag",
                 text_col: str = "text", keep: tuple[str, ...] = (),
                 min_length: int = MIN_TAG_LENGTH, prefilter: bool = True) -> DataFrame:
    """One row per tag occurrence, repeats kept, other ``keep`` columns carried along.

    ``prefilter`` drops texts without the marker before splitting.  Turn it off
    when the text is an expensive expression (a decoded payload): Catalyst
    pushes the filter below the projection by copying the expression, which
    would decode every payload twice.
    """
    src = posts.where(contains_marker(text_col, marker)) if prefilter else posts
    return (src.select(*keep, F.explode(pieces(text_col)).alias(out_col))
            .where(is_tag(out_col, marker, min_length)))


def post_tags(posts: DataFrame, marker: str = HASHTAG, out_col: str = "hashtags",
              text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each post holding tags with the ordered array of its tags."""
    tagged = posts.where(contains_marker(text_col, marker)).select(
        *keep, tags_of(text_col, marker).alias(out_col))
    return tagged.where(F.size(out_col) > 0)


def hashtags(posts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    return extract_tags(posts, HASHTAG, "hashtag", text_col, keep)


def mentions(posts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    return extract_tags(posts, MENTION, "mention", text_col, keep)
