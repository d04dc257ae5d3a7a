"""Every job that has reference SQL returns exactly the rows of its statement.

Runs on the smallest scale and, when present, on the copy of the tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagtrends.plans import ingest, topics, trending
from tests.frames import assert_same, duck, duck_rows, spark_rows

CASES = {
    "resolve_text": (trending.resolve_text, trending.RESOLVE_TEXT_SQL),
    "assign_batches": (trending.assign_batches, trending.ASSIGN_BATCHES_SQL),
    "filter_language": (trending.filter_language, trending.FILTER_LANGUAGE_SQL),
    "filter_keywords": (trending.filter_keywords, trending.FILTER_KEYWORDS_SQL),
    "filter_bbox": (trending.filter_bbox, trending.FILTER_BBOX_SQL),
    "filter_subscription_all": (trending.filter_subscription_all, trending.FILTER_SUBSCRIPTION_ALL_SQL),
    "filter_subscription_any": (trending.filter_subscription_any, trending.FILTER_SUBSCRIPTION_ANY_SQL),
    "filter_has_marker": (trending.filter_has_marker, trending.FILTER_HAS_MARKER_SQL),
    "tokenize": (trending.tokenize, trending.TOKENIZE_SQL),
    "filter_hashtags": (trending.filter_hashtags, trending.FILTER_HASHTAGS_SQL),
    "filter_mentions": (trending.filter_mentions, trending.FILTER_MENTIONS_SQL),
    "post_hashtags": (trending.post_hashtags, trending.POST_HASHTAGS_SQL),
    "batch_counts": (trending.batch_counts, trending.BATCH_COUNTS_SQL),
    "batch_mention_counts": (trending.batch_mention_counts, trending.BATCH_MENTION_COUNTS_SQL),
    "total_counts": (trending.total_counts, trending.TOTAL_COUNTS_SQL),
    "total_mention_counts": (trending.total_mention_counts, trending.TOTAL_MENTION_COUNTS_SQL),
    "running_counts": (trending.running_counts, trending.RUNNING_COUNTS_SQL),
    "posts_per_batch": (trending.posts_per_batch, trending.POSTS_PER_BATCH_SQL),
    "forward_progress": (trending.forward_progress, trending.FORWARD_PROGRESS_SQL),
    "distinct_hashtags": (trending.distinct_hashtags, trending.DISTINCT_HASHTAGS_SQL),
    "top_hashtags": (trending.top_hashtags, trending.TOP_HASHTAGS_SQL),
    "top_mentions": (trending.top_mentions, trending.TOP_MENTIONS_SQL),
    "top_hashtags_subscribed": (trending.top_hashtags_subscribed, trending.TOP_HASHTAGS_SUBSCRIBED_SQL),
    "batch_top_hashtags": (trending.batch_top_hashtags, trending.BATCH_TOP_HASHTAGS_SQL),
    "rising_hashtags": (trending.rising_hashtags, trending.RISING_HASHTAGS_SQL),
    "trending_by_location": (trending.trending_by_location, trending.TRENDING_BY_LOCATION_SQL),
    "related_hashtags": (trending.related_hashtags, trending.RELATED_HASHTAGS_SQL),
    "hashtag_catalogue": (trending.hashtag_catalogue, trending.HASHTAG_CATALOGUE_SQL),
    "board_as_of": (trending.board_as_of, trending.BOARD_AS_OF_SQL),
    "read_raw_posts": (ingest.read_raw_posts, ingest.READ_RAW_POSTS_SQL),
    "parse_posts": (ingest.parse_posts, ingest.PARSE_POSTS_SQL),
    "reject_counts": (ingest.reject_counts, ingest.REJECT_COUNTS_SQL),
    "quarantine_rejects": (ingest.quarantine_rejects, ingest.QUARANTINE_REJECTS_SQL),
    "posts_table_from_feed": (ingest.posts_table_from_feed, ingest.POSTS_TABLE_FROM_FEED_SQL),
    "top_hashtags_from_raw": (ingest.top_hashtags_from_raw, ingest.TOP_HASHTAGS_FROM_RAW_SQL),
    "trending_end_to_end": (ingest.trending_end_to_end, ingest.TRENDING_END_TO_END_SQL),
    "read_topic": (topics.read_topic, topics.READ_TOPIC_SQL),
    "decode_posts": (topics.decode_posts, topics.DECODE_POSTS_SQL),
    "read_snapshots": (topics.read_snapshots, topics.READ_SNAPSHOTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return str(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql), name)


def test_ingest_feed_matches_reference_sql(spark, folder):
    got = ingest.ingest_feed(spark, folder)
    assert_same(spark_rows(got.select("line_id", "received_at", "text")),
                duck_rows(duck(folder), ingest.INGEST_FEED_TEXTS_SQL), "ingest_feed")
    # The payload decodes back to the forwarded text.
    from tagtrends.functions import json as J
    bad = got.where(~F.equal_null(J.decode_text_message("value"), F.col("text"))).count()
    assert bad == 0
