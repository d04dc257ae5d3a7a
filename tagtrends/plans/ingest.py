"""Jobs over raw feed lines: parse, validate, forward, and the end-to-end chain.

Ingest turns landed feed lines into posts-topic messages: parse each line
strictly, prefer the full text, keep posts matching the configured
subscription whose text contains '#', and append one keyless
``{"text": ...}`` message each.  Lines that cannot yield a post are
quarantined with their reason instead of failing the job.

The batch ingest makes a single pass over the raw lines: one write of a
staging table partitioned by outcome holds both the forwarded posts and the
rejected lines, and every sink (posts topic, quarantine, progress report) is
fed from that table.  The write also cuts the lineage, so a lost executor
later on never re-parses the raw input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.config import HASHTAG, TOP_K
from tagtrends.functions import json as J
from tagtrends.operators import counts, ranking, snapshots, tokens
from tagtrends.operators.filters import Subscription
from tagtrends.operators.posts import accepted, parse_posts as parse_lines, reject_counts as count_outcomes
from tagtrends.session import new_work_dir
from tagtrends.sources import post_table, sinks
from tagtrends.sources.tables import feed_lines
from tagtrends.sources.topics import Topic, read_topic

FORWARDED = "forwarded"
REJECTED = "rejected"


def forward_predicate(text: Column, subscription: Subscription = Subscription()) -> Column:
    """A parsed post is forwarded when it matches the subscription and holds '#'."""
    sub = subscription.predicate(text)
    marker = text.contains(HASHTAG)
    return marker if sub is None else sub & marker


def classify(lines: DataFrame, subscription: Subscription = Subscription(),
             keep: tuple[str, ...] = ("line_id", "received_at")) -> DataFrame:
    """Each feed line's outcome in one row with the ``keep`` columns: forwarded message, rejected line, or dropped."""
    parsed = parse_lines(lines, keep=(*keep, "line"))
    text = F.col("resolved_text")
    outcome = (F.when(F.col("reject_reason").isNotNull(), F.lit(REJECTED))
               .when(forward_predicate(text, subscription), F.lit(FORWARDED)))
    return parsed.select(
        *keep,
        F.when(outcome == FORWARDED, text).alias("text"),
        F.when(outcome == FORWARDED, J.encode_text_message(text)).alias("value"),
        F.when(outcome == REJECTED, F.col("line")).alias("line"),
        "reject_reason",
        outcome.alias("outcome"),
    ).where(F.col("outcome").isNotNull())


@dataclass(frozen=True)
class IngestSinks:
    """Folders (or a Kafka topic for posts) an ingest run writes to."""

    posts: Topic
    quarantine: str
    progress: str
    staging: str


def run_ingest(lines: DataFrame, out: IngestSinks, subscription: Subscription = Subscription()) -> DataFrame:
    """Ingest stored feed lines; returns the forwarded rows ``line_id, received_at, text, value``."""
    classified = classify(lines, subscription)
    classified.write.mode("overwrite").partitionBy("outcome").parquet(out.staging)
    staged = lines.sparkSession.read.schema(classified.schema).parquet(out.staging)
    fwd = staged.where(F.col("outcome") == FORWARDED).select("line_id", "received_at", "text", "value")
    rej = staged.where(F.col("outcome") == REJECTED).select("line_id", "received_at", "line", "reject_reason")
    sinks.write_posts(fwd, out.posts)
    sinks.append_rows(rej, out.quarantine)
    per_batch = counts.posts_per_batch(counts.assign_batches(fwd.select("received_at")))
    counts.forward_progress(per_batch).write.mode("overwrite").parquet(out.progress)
    return fwd


def default_sinks(spark: SparkSession, name: str) -> IngestSinks:
    work = new_work_dir(spark, name)
    return IngestSinks(posts=Topic(path=f"{work}/posts"), quarantine=f"{work}/quarantine",
                       progress=f"{work}/progress", staging=f"{work}/staging")


# ---------------------------------------------------------------- jobs

def read_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed feed line, unparsed: ``line_id, received_at, value``."""
    return feed_lines(spark, folder).select("line_id", "received_at", F.col("line").alias("value"))


def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line parsed into post fields with its reject reason."""
    return parse_lines(feed_lines(spark, folder))


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines accepted, malformed, or holding no text."""
    return count_outcomes(parse_lines(feed_lines(spark, folder), keep=()))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines that cannot yield a post, with their reason, to a quarantine folder."""
    lines = feed_lines(spark, folder)
    parsed = parse_lines(lines, keep=("line_id", "received_at", "line"))
    path = f"{new_work_dir(spark, 'quarantine')}/rejects"
    sinks.append_rows(parsed.where(F.col("reject_reason").isNotNull())
                      .select("line_id", "received_at", "line", "reject_reason"), path)
    return spark.read.parquet(path)


def ingest_feed(spark: SparkSession, folder: str, subscription: Subscription = Subscription()) -> DataFrame:
    """Forward subscribed '#' posts as messages; quarantine rejects; report progress."""
    return run_ingest(feed_lines(spark, folder), default_sinks(spark, "ingest"), subscription)


def write_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Append the forwarded messages to a posts folder and read them back decoded."""
    out = default_sinks(spark, "write-posts")
    run_ingest(feed_lines(spark, folder), out)
    msgs = spark.read.parquet(out.posts.path)
    return msgs.select(J.decode_text_message("value").alias("text"), "value")


def top_hashtags_from_raw(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top hashtags straight from raw lines: parse, resolve, skip rejects, count, rank."""
    posts = accepted(parse_lines(feed_lines(spark, folder), keep=()))
    tags = tokens.hashtags(posts.select(F.col("resolved_text").alias("text")))
    return ranking.top_k(counts.total_counts(tags), "hashtag", k)


def trending_end_to_end(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Raw lines -> forwarded posts topic -> running totals -> final board, published."""
    out = default_sinks(spark, "end-to-end")
    run_ingest(feed_lines(spark, folder), out)
    msgs = read_topic(spark, out.posts)
    texts = msgs.select(J.decode_text_message("value").alias("text"))
    tags = tokens.extract_tags(texts, prefilter=False)
    board = ranking.top_k(counts.total_counts(tags), "hashtag", k)
    results = Topic(path=f"{out.staging}-results")
    final = board.withColumn("batch_id", F.lit(0).cast("bigint"))
    sinks.write_snapshots(snapshots.encode_snapshots(final), results)
    return board


def posts_table_from_feed(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the feed lines into a lasting table of posts: one row per post, without replays and deleted posts.

    ``table`` names the table's folder; the next load into it adds only what is new.
    Rejected lines are kept beside it.  By default the table is a new one.
    """
    path = table or f"{new_work_dir(spark, 'posts')}/table"
    post_table.load_feed(feed_lines(spark, folder), path, f"{path}-rejects")
    return post_table.read_posts(spark, path)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the same tables that state what the jobs above
# return; the tests compare each job with its statement.  DuckDB's JSON
# reader is strict on its own (``json_valid`` rejects single quotes, cut-off
# records and trailing text), so it is an independent check of the parse.

_PARSED = """parsed AS (
  SELECT line_id, received_at, line,
    coalesce(try(json_type(line)) = 'OBJECT', false) AS ok,
    CASE WHEN coalesce(try(json_type(line)) = 'OBJECT', false) THEN line END AS doc
  FROM feed_lines),
fields AS (
  SELECT line_id, received_at, line, ok, doc,
    CAST(doc->>'$.id' AS BIGINT) AS post_id,
    doc->>'$.lang' AS lang,
    CAST(doc->>'$.coordinates.coordinates[0]' AS DOUBLE) AS lon,
    CAST(doc->>'$.coordinates.coordinates[1]' AS DOUBLE) AS lat,
    CASE WHEN json_type(doc, '$.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
      THEN doc->>'$.text' END AS text,
    CASE WHEN json_type(doc, '$.extended_tweet.full_text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
      THEN doc->>'$.extended_tweet.full_text' END AS full_text
  FROM parsed),
classified AS (
  SELECT *, coalesce(full_text, text) AS resolved_text,
    CASE WHEN NOT ok THEN 'malformed' WHEN coalesce(full_text, text) IS NULL THEN 'no_text' END AS reject_reason
  FROM fields)"""

PARSE_POSTS_SQL = f"""WITH {_PARSED}
SELECT line_id, post_id, lang, lon, lat, text, full_text, resolved_text, reject_reason FROM classified"""

REJECT_COUNTS_SQL = f"""WITH {_PARSED}
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n_lines FROM classified GROUP BY 1"""

QUARANTINE_REJECTS_SQL = f"""WITH {_PARSED}
SELECT line_id, received_at, line, reject_reason FROM classified WHERE reject_reason IS NOT NULL"""

READ_RAW_POSTS_SQL = "SELECT line_id, received_at, line AS value FROM feed_lines"

TOP_HASHTAGS_FROM_RAW_SQL = f"""WITH {_PARSED},
pieces AS (SELECT unnest(string_split(resolved_text, ' ')) AS token FROM classified WHERE reject_reason IS NULL),
totals AS (SELECT token AS hashtag, count(*) AS frequency FROM pieces
    WHERE starts_with(token, '#') AND length(token) > 2 GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, hashtag) AS BIGINT) AS rank, hashtag, frequency
FROM totals ORDER BY frequency DESC, hashtag LIMIT 10"""

_FORWARDED = f"""{_PARSED},
forwarded AS (SELECT line_id, received_at, resolved_text AS text FROM classified
  WHERE reject_reason IS NULL AND lang IN ('en') AND contains(lower(resolved_text), '#')
    AND lon BETWEEN -122.75 AND -121.75 AND lat BETWEEN 36.8 AND 37.8 AND contains(resolved_text, '#'))"""

TRENDING_END_TO_END_SQL = f"""WITH {_FORWARDED},
pieces AS (SELECT unnest(string_split(text, ' ')) AS token FROM forwarded),
totals AS (SELECT token AS hashtag, count(*) AS frequency FROM pieces
    WHERE starts_with(token, '#') AND length(token) > 2 GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, hashtag) AS BIGINT) AS rank, hashtag, frequency
FROM totals ORDER BY frequency DESC, hashtag LIMIT 10"""

INGEST_FEED_TEXTS_SQL = f"WITH {_FORWARDED} SELECT line_id, received_at, text FROM forwarded"

POSTS_TABLE_FROM_FEED_SQL = f"""WITH {_PARSED},
deleted AS (SELECT CAST(doc->>'$.delete.status.id' AS BIGINT) AS post_id FROM classified),
posts AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, line_id) AS nth FROM classified
  WHERE reject_reason IS NULL AND post_id IS NOT NULL)
SELECT post_id, try_strptime(doc->>'$.created_at', '%a %b %d %H:%M:%S %z %Y') AS created_at, received_at,
  CAST(doc->>'$.user.id' AS BIGINT) AS user_id, doc->>'$.user.screen_name' AS screen_name, lang, lon, lat, text, full_text
FROM posts WHERE nth = 1 AND post_id NOT IN (SELECT post_id FROM deleted WHERE post_id IS NOT NULL)"""
