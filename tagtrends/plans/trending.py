"""Jobs over stored flat posts: counts, rankings, boards over time, filters.

Every job takes a session and the folder holding the tables, reads the whole
``flat_posts`` table and returns a DataFrame; nothing is collected except the
first and last arrival batch that bound a board history.

Shared conventions: the text of a post is its resolved text (full text when
present), arrival batches are whole minutes of ``received_at``, every row
counts (repeated rows included), and boards rank by frequency descending
then tag ascending in code-point order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.config import HASHTAG, MENTION, TOP_K
from tagtrends.functions.batches import utc_day
from tagtrends.functions.text import is_tag, resolved_text, tags_of
from tagtrends.operators import approx, counts, filters, history, influence, ranking, related, snapshots, tokens
from tagtrends.operators.posts import encode_posts as encode_post_messages
from tagtrends.session import cut_lineage
from tagtrends.sources.tables import FLAT_POST_COLUMNS, flat_posts

# The moment board_as_of reports by default.
DEFAULT_AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return flat_posts(spark, folder)


def _texts(posts: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``text`` = the resolved text."""
    return posts.select(*keep, resolved_text("text", "full_text").alias("text"))


def _batched_texts(posts: DataFrame) -> DataFrame:
    return counts.assign_batches(posts).select("batch_id", resolved_text("text", "full_text").alias("text"))


def _tags(posts: DataFrame, marker: str = HASHTAG, key: str = "hashtag", batched: bool = False) -> DataFrame:
    if batched:
        return tokens.extract_tags(_batched_texts(posts), marker, key, keep=("batch_id",))
    return tokens.extract_tags(_texts(posts), marker, key)


# ---------------------------------------------------------------- rows and filters

def resolve_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with the text the trending jobs read."""
    return _texts(_posts(spark, folder), "post_id", "received_at")


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with its one-minute arrival batch."""
    return counts.assign_batches(_posts(spark, folder)).select("post_id", "received_at", "batch_id")


def filter_language(spark: SparkSession, folder: str) -> DataFrame:
    """Posts in the subscribed languages (English)."""
    return filters.filter_language(_posts(spark, folder)).select(*FLAT_POST_COLUMNS)


def filter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose resolved text contains a tracked keyword ('#')."""
    return filters.filter_keywords(_posts(spark, folder)).select(*FLAT_POST_COLUMNS)


def filter_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose point lies in the subscribed box."""
    return filters.filter_bbox(_posts(spark, folder)).select(*FLAT_POST_COLUMNS)


def filter_subscription_all(spark: SparkSession, folder: str) -> DataFrame:
    """Posts matching language, keyword and box."""
    return filters.filter_subscription(_posts(spark, folder), match="all").select(*FLAT_POST_COLUMNS)


def filter_subscription_any(spark: SparkSession, folder: str) -> DataFrame:
    """Posts matching the language and either the keyword or the box."""
    return filters.filter_subscription(_posts(spark, folder), match="any").select(*FLAT_POST_COLUMNS)


def filter_has_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose resolved text contains '#' anywhere: the posts the feed forwards."""
    return filters.filter_has_marker(_posts(spark, folder)).select(*FLAT_POST_COLUMNS)


def subscribed_posts(posts: DataFrame) -> DataFrame:
    """Posts passing the configured subscription (match all) and the '#' test."""
    return filters.filter_has_marker(filters.filter_subscription(posts, match="all"))


def encode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with a text as a posts-topic payload ``{"text": ...}``."""
    return encode_post_messages(_texts(_posts(spark, folder), "post_id", "received_at"),
                                keep=("post_id", "received_at"))


# ---------------------------------------------------------------- tokens and tags

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated piece of every post with its position."""
    return tokens.tokenize(_texts(_posts(spark, folder), "post_id", "received_at"),
                           keep=("post_id", "received_at"))


def filter_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag piece with its post and position."""
    return tokens.filter_hashtags(tokenize(spark, folder))


def filter_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every @mention piece with its post and position."""
    return tokens.filter_mentions(tokenize(spark, folder))


def post_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each post holding hashtags with the ordered list of them."""
    return tokens.post_tags(_texts(_posts(spark, folder), "post_id", "received_at"),
                            keep=("post_id", "received_at"))


# ---------------------------------------------------------------- counts

def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences per arrival batch."""
    return counts.batch_counts(_tags(_posts(spark, folder), batched=True))


def batch_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """@mention occurrences per arrival batch."""
    return counts.batch_counts(_tags(_posts(spark, folder), MENTION, "mention", batched=True), "mention")


def total_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each hashtag's total occurrences."""
    return counts.total_counts(_tags(_posts(spark, folder)))


def total_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each @mention's total occurrences."""
    return counts.total_counts(_tags(_posts(spark, folder), MENTION, "mention"), "mention")


def running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running hashtag totals at every batch where a total changes."""
    return counts.running_counts(batch_counts(spark, folder))


def posts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per arrival batch."""
    return counts.posts_per_batch(counts.assign_batches(_posts(spark, folder)).select("batch_id"))


def forward_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The batch in which each multiple of 100 forwarded ('#'-holding) posts is reached."""
    forwarded = filters.filter_has_marker(counts.assign_batches(_posts(spark, folder)))
    return counts.forward_progress(counts.posts_per_batch(forwarded.select("batch_id")))


def distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of distinct hashtags and of hashtag occurrences."""
    return _tags(_posts(spark, folder)).agg(
        F.count_distinct("hashtag").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_occurrences"))


def approx_distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct hashtags (1% standard error)."""
    return approx.approx_distinct(_tags(_posts(spark, folder)))


# ---------------------------------------------------------------- rankings

def top_hashtags(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k hashtags that occur most often over all posts."""
    return ranking.top_k(total_counts(spark, folder), "hashtag", k)


def top_mentions(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k @mentions that occur most often over all posts."""
    return ranking.top_k(total_mention_counts(spark, folder), "mention", k)


def query_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The top-10 statement run over the totals exposed as table ``hashtags`` (ties at the cut open)."""
    return ranking.query_counts(total_counts(spark, folder))


def top_hashtags_subscribed(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top hashtags among posts matching the configured subscription."""
    kept = filters.filter_subscription(_posts(spark, folder), match="all")
    return ranking.top_k(counts.total_counts(_tags(kept)), "hashtag", k)


def batch_top_hashtags(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent hashtags within each arrival batch alone."""
    return ranking.top_k_per_group(batch_counts(spark, folder), "batch_id", "hashtag", k)


def rising_hashtags(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """For every UTC day of writing, the k hashtags whose use grew most over the day before.

    The first day of the table has nothing to compare with and is left out.
    """
    posts = _posts(spark, folder).withColumn("day", utc_day("created_at"))
    first_day = posts.agg(F.min("day")).first()[0]
    tags = tokens.extract_tags(_texts(posts, "day"), HASHTAG, "hashtag", keep=("day",))
    risen = counts.rises(tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("frequency")))
    best = ranking.top_k_per_group(risen.where(F.col("day") > F.lit(first_day)), "day", "hashtag", k, "rise", ("frequency", "previous"))
    return best.select("day", "rank", "hashtag", "frequency", "previous", "rise")


def trending_by_location(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent hashtags and mentions in every square of one degree.

    ``west`` and ``south`` are its lower edges, which belong to it.  Posts without
    a finite point are left out.  Both kinds come from one scan.
    """
    posts = _posts(spark, folder).where("abs(lon) < double('infinity') and abs(lat) < double('infinity')")
    square = F.struct(F.floor("lon").alias("west"), F.floor("lat").alias("south"))
    pieces = tokens.tokenize(_texts(posts.withColumn("square", square), "square"), keep=("square",))
    kind = F.when(is_tag("token", HASHTAG), "hashtag").when(is_tag("token", MENTION), "mention")
    tags = pieces.select(F.struct("square.*", kind.alias("kind")).alias("place"), F.col("token").alias("tag")).where("place.kind is not null")
    totals = tags.groupBy("place", "tag").agg(F.count(F.lit(1)).alias("frequency"))
    return ranking.top_k_per_group(totals, "place", "tag", k).select("place.*", "rank", "tag", "frequency")


def board_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                k: int = TOP_K) -> DataFrame:
    """The board over posts that arrived strictly before ``as_of``."""
    before = _posts(spark, folder).where(F.col("received_at") < F.lit(as_of))
    return ranking.top_k(counts.total_counts(_tags(before)), "hashtag", k)


def approx_top_hashtags(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top hashtags from a mergeable sketch of bounded size (error <= 0.001 x occurrences)."""
    return approx.approx_top(_tags(_posts(spark, folder)), "hashtag", k)


# ---------------------------------------------------------------- hashtags in relation to each other

def related_hashtags(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """For every hashtag, the k hashtags that most often share a post with it."""
    tagged = tokens.post_tags(_texts(_posts(spark, folder), "post_id"), keep=("post_id",))
    return related.related_tags(related.shared_posts(tagged), "hashtag", k)


def _posts_once(posts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``hashtags`` of every post; of several deliveries, the earliest counts."""
    tagged = posts.select("post_id", "received_at", *columns, tags_of(resolved_text(), HASHTAG).alias("hashtags"))
    return tagged.groupBy("post_id").agg(F.min_by(F.struct(*columns, "hashtags"), "received_at").alias("post")).select("post.*")


def hashtag_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag with its spellings merged: uses, posts, authors, first and last use."""
    return related.catalogue(_posts_once(_posts(spark, folder), "user_id", "created_at"))


def local_hashtags(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """In every square of one degree, the k hashtags used more there than elsewhere, by likelihood ratio."""
    posts = _posts_once(_posts(spark, folder), "lon", "lat")
    located = posts.where("abs(lon) < double('infinity') and abs(lat) < double('infinity')")
    squares = located.select(F.floor("lon").cast("bigint").alias("west"), F.floor("lat").cast("bigint").alias("south"), "hashtags")
    return related.typical_tags(squares, ("west", "south"), k)


# ---------------------------------------------------------------- accounts

def influential_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's weight in the conversation: mentions by much-mentioned accounts count for more."""
    posts = _posts(spark, folder).select("post_id", "received_at", "screen_name", F.coalesce(tags_of(resolved_text(), MENTION), F.array()).alias("mentions"))
    once = posts.groupBy("post_id").agg(F.min_by(F.struct("screen_name", "mentions"), "received_at").alias("post")).select("post.*")
    handles = F.transform("mentions", lambda m: F.lower(F.regexp_extract(m, "^@([A-Za-z0-9_]*)", 1)))
    named = once.where("screen_name is not null").select(F.lower("screen_name").alias("author"), F.filter(handles, lambda h: h != "").alias("named"))
    named = cut_lineage(named)
    accounts = named.select(F.explode(F.array_append("named", F.col("author"))).alias("account")).distinct()
    return influence.influence(accounts, influence.account_links(named))


# ---------------------------------------------------------------- boards over time

def _history(posts: DataFrame, marker: str, key: str, k: int) -> DataFrame:
    span = history.batch_span(counts.assign_batches(posts.select("received_at")))
    if span is None:
        return history.empty_board_history(posts.sparkSession, key)
    tags = _tags(posts, marker, key, batched=True)
    return history.leaderboard_history(tags, span[0], span[1], key, k)


def leaderboard_history(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The cumulative top-k hashtag board after every arrival batch."""
    return _history(_posts(spark, folder), HASHTAG, "hashtag", k)


def mention_leaderboard_history(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The cumulative top-k @mention board after every arrival batch."""
    return _history(_posts(spark, folder), MENTION, "mention", k)


def trending_subscribed_history(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Board history over the subscribed, '#'-holding posts only."""
    return _history(subscribed_posts(_posts(spark, folder)), HASHTAG, "hashtag", k)


def encode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch's board as one JSON object in rank order."""
    return snapshots.encode_snapshots(leaderboard_history(spark, folder))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the same tables (registered as views under their
# names) that state what the jobs above return.  The tests compare each job
# with its statement.  They share the tag rule: split the resolved text on
# single spaces, keep pieces starting with the marker with more than two code
# points.

_TEXTS = """texts AS (SELECT post_id, received_at, coalesce(full_text, text) AS t,
    CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id FROM flat_posts)"""

_PIECES = _TEXTS + """,
pieces AS (SELECT post_id, received_at, batch_id,
    CAST(unnest(range(len(string_split(t, ' ')))) AS INTEGER) AS pos,
    unnest(string_split(t, ' ')) AS token
  FROM texts WHERE t IS NOT NULL)"""

_TAGS = _PIECES + """,
tags AS (SELECT * FROM pieces WHERE starts_with(token, '#') AND length(token) > 2),
mentions AS (SELECT * FROM pieces WHERE starts_with(token, '@') AND length(token) > 2)"""

_FLAT_COLUMNS = "post_id, created_at, received_at, user_id, screen_name, lang, lon, lat, text, full_text"
_IN_BOX = "(lon BETWEEN -122.75 AND -121.75 AND lat BETWEEN 36.8 AND 37.8)"
_HAS_HASH = "contains(lower(coalesce(full_text, text)), '#')"

RESOLVE_TEXT_SQL = "SELECT post_id, received_at, coalesce(full_text, text) AS text FROM flat_posts"

ASSIGN_BATCHES_SQL = """SELECT post_id, received_at,
  CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id FROM flat_posts"""

FILTER_LANGUAGE_SQL = f"SELECT {_FLAT_COLUMNS} FROM flat_posts WHERE lang IN ('en')"
FILTER_KEYWORDS_SQL = f"SELECT {_FLAT_COLUMNS} FROM flat_posts WHERE {_HAS_HASH}"
FILTER_BBOX_SQL = f"SELECT {_FLAT_COLUMNS} FROM flat_posts WHERE {_IN_BOX}"
FILTER_SUBSCRIPTION_ALL_SQL = f"""SELECT {_FLAT_COLUMNS} FROM flat_posts
  WHERE lang IN ('en') AND {_HAS_HASH} AND {_IN_BOX}"""
FILTER_SUBSCRIPTION_ANY_SQL = f"""SELECT {_FLAT_COLUMNS} FROM flat_posts
  WHERE lang IN ('en') AND ({_HAS_HASH} OR coalesce({_IN_BOX}, false))"""
FILTER_HAS_MARKER_SQL = f"SELECT {_FLAT_COLUMNS} FROM flat_posts WHERE contains(coalesce(full_text, text), '#')"

TOKENIZE_SQL = f"WITH {_PIECES} SELECT post_id, received_at, pos, token FROM pieces"
FILTER_HASHTAGS_SQL = f"WITH {_TAGS} SELECT post_id, received_at, pos, token AS hashtag FROM tags"
FILTER_MENTIONS_SQL = f"WITH {_TAGS} SELECT post_id, received_at, pos, token AS mention FROM mentions"

POST_HASHTAGS_SQL = f"""WITH {_TEXTS}, lists AS (
  SELECT post_id, received_at,
    list_filter(string_split(t, ' '), lambda x: starts_with(x, '#') AND length(x) > 2) AS hashtags
  FROM texts WHERE t IS NOT NULL)
SELECT post_id, received_at, hashtags FROM lists WHERE len(hashtags) > 0"""

BATCH_COUNTS_SQL = f"""WITH {_TAGS}
SELECT batch_id, token AS hashtag, count(*) AS frequency FROM tags GROUP BY batch_id, token"""

BATCH_MENTION_COUNTS_SQL = f"""WITH {_TAGS}
SELECT batch_id, token AS mention, count(*) AS frequency FROM mentions GROUP BY batch_id, token"""

TOTAL_COUNTS_SQL = f"""WITH {_TAGS}
SELECT token AS hashtag, count(*) AS frequency FROM tags GROUP BY token"""

TOTAL_MENTION_COUNTS_SQL = f"""WITH {_TAGS}
SELECT token AS mention, count(*) AS frequency FROM mentions GROUP BY token"""

RUNNING_COUNTS_SQL = f"""WITH {_TAGS}, bc AS (
  SELECT batch_id, token AS hashtag, count(*) AS n FROM tags GROUP BY batch_id, token)
SELECT batch_id, hashtag,
  CAST(sum(n) OVER (PARTITION BY hashtag ORDER BY batch_id) AS BIGINT) AS frequency FROM bc"""

POSTS_PER_BATCH_SQL = f"""WITH {_TEXTS}
SELECT batch_id, count(*) AS n_posts FROM texts GROUP BY batch_id"""

FORWARD_PROGRESS_SQL = f"""WITH {_TEXTS},
fwd AS (SELECT batch_id FROM texts WHERE contains(t, '#')),
per AS (SELECT batch_id, count(*) AS n FROM fwd GROUP BY batch_id),
cum AS (SELECT batch_id, sum(n) OVER (ORDER BY batch_id) AS c FROM per),
marks AS (SELECT unnest(range(100, (SELECT count(*) FROM fwd) + 1, 100)) AS m)
SELECT CAST(m AS BIGINT) AS milestone,
  (SELECT min(batch_id) FROM cum WHERE c >= m) AS batch_id FROM marks"""

DISTINCT_HASHTAGS_SQL = f"""WITH {_TAGS}
SELECT count(DISTINCT token) AS n_distinct, count(*) AS n_occurrences FROM tags"""


def _top_sql(source: str, key: str, k: int = TOP_K) -> str:
    return f"""WITH {_TAGS}, totals AS (SELECT token AS {key}, count(*) AS frequency FROM {source} GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, {key}) AS BIGINT) AS rank, {key}, frequency
FROM totals ORDER BY frequency DESC, {key} LIMIT {k}"""


TOP_HASHTAGS_SQL = _top_sql("tags", "hashtag")
TOP_MENTIONS_SQL = _top_sql("mentions", "mention")

TOP_HASHTAGS_SUBSCRIBED_SQL = f"""WITH kept AS (SELECT coalesce(full_text, text) AS t FROM flat_posts
    WHERE lang IN ('en') AND {_HAS_HASH} AND {_IN_BOX}),
pieces AS (SELECT unnest(string_split(t, ' ')) AS token FROM kept WHERE t IS NOT NULL),
totals AS (SELECT token AS hashtag, count(*) AS frequency FROM pieces
    WHERE starts_with(token, '#') AND length(token) > 2 GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, hashtag) AS BIGINT) AS rank, hashtag, frequency
FROM totals ORDER BY frequency DESC, hashtag LIMIT 10"""

BATCH_TOP_HASHTAGS_SQL = f"""WITH {_TAGS}, bc AS (
  SELECT batch_id, token AS hashtag, count(*) AS frequency FROM tags GROUP BY batch_id, token),
ranked AS (SELECT batch_id,
  CAST(row_number() OVER (PARTITION BY batch_id ORDER BY frequency DESC, hashtag) AS BIGINT) AS rank,
  hashtag, frequency FROM bc)
SELECT batch_id, rank, hashtag, frequency FROM ranked WHERE rank <= 10"""

RISING_HASHTAGS_SQL = """WITH texts AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER) AS day, coalesce(full_text, text) AS t FROM flat_posts),
pieces AS (SELECT day, unnest(string_split(t, ' ')) AS token FROM texts WHERE t IS NOT NULL),
daily AS (SELECT day, token AS hashtag, count(*) AS frequency FROM pieces
  WHERE starts_with(token, '#') AND length(token) > 2 GROUP BY day, token),
rises AS (SELECT a.day, a.hashtag, a.frequency, coalesce(b.frequency, 0) AS previous, a.frequency - coalesce(b.frequency, 0) AS rise
  FROM daily a LEFT JOIN daily b ON a.hashtag = b.hashtag AND b.day = a.day - 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag) AS rank
  FROM rises WHERE rise > 0 AND day > (SELECT min(day) FROM texts))
SELECT CAST(day AS DATE) AS day, rank, hashtag, frequency, previous, rise FROM ranked WHERE rank <= 10"""

TRENDING_BY_LOCATION_SQL = """WITH texts AS (
  SELECT CAST(floor(lon) AS BIGINT) AS west, CAST(floor(lat) AS BIGINT) AS south, coalesce(full_text, text) AS t
  FROM flat_posts WHERE isfinite(lon) AND isfinite(lat)),
pieces AS (SELECT west, south, unnest(string_split(t, ' ')) AS tag FROM texts WHERE t IS NOT NULL),
totals AS (SELECT west, south, CASE left(tag, 1) WHEN '#' THEN 'hashtag' ELSE 'mention' END AS kind, tag, count(*) AS frequency
  FROM pieces WHERE (starts_with(tag, '#') OR starts_with(tag, '@')) AND length(tag) > 2 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY west, south, kind ORDER BY frequency DESC, tag) AS rank FROM totals)
SELECT west, south, kind, rank, tag, frequency FROM ranked WHERE rank <= 10"""

BOARD_AS_OF_SQL = f"""WITH {_TAGS}, totals AS (
  SELECT token AS hashtag, count(*) AS frequency FROM tags
  WHERE received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, hashtag) AS BIGINT) AS rank, hashtag, frequency
FROM totals ORDER BY frequency DESC, hashtag LIMIT 10"""

RELATED_HASHTAGS_SQL = f"""WITH {_TAGS}, held AS (SELECT DISTINCT post_id, received_at, token FROM tags),
pairs AS (SELECT a.token AS hashtag, b.token AS related, count(DISTINCT a.post_id) AS posts
  FROM held a JOIN held b ON a.post_id = b.post_id AND a.received_at = b.received_at AND a.token != b.token GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY posts DESC, related) AS rank FROM pairs)
SELECT hashtag, rank, related, posts FROM ranked WHERE rank <= 10"""

HASHTAG_CATALOGUE_SQL = r"""WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(created_at) AS created_at, any_value(coalesce(full_text, text)) AS t
  FROM (SELECT *, rank() OVER (PARTITION BY post_id ORDER BY received_at) AS nth FROM flat_posts) WHERE nth = 1 GROUP BY post_id),
pieces AS (SELECT post_id, user_id, created_at, unnest(string_split(t, ' ')) AS tag FROM posts WHERE t IS NOT NULL),
uses AS (SELECT *, lower(regexp_replace(ltrim(tag, '#'), '[^\P{P}_]+$', '')) AS topic
  FROM pieces WHERE starts_with(tag, '#') AND length(tag) > 2),
spellings AS (SELECT topic, tag, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, tag) AS nth FROM uses GROUP BY topic, tag)
SELECT u.topic, any_value(s.tag) AS spelling, count(*) AS occurrences, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors,
  min(created_at) AS first_used, max(created_at) AS last_used
FROM uses u JOIN spellings s ON u.topic = s.topic AND s.nth = 1 WHERE u.topic != '' GROUP BY u.topic"""

LOCAL_HASHTAGS_SQL = """WITH posts AS (
  SELECT post_id, any_value(lon) AS lon, any_value(lat) AS lat, any_value(coalesce(full_text, text)) AS t
  FROM (SELECT *, rank() OVER (PARTITION BY post_id ORDER BY received_at) AS nth FROM flat_posts) WHERE nth = 1 GROUP BY post_id),
located AS (SELECT post_id, CAST(floor(lon) AS BIGINT) AS west, CAST(floor(lat) AS BIGINT) AS south, t FROM posts WHERE isfinite(lon) AND isfinite(lat)),
held AS (SELECT DISTINCT post_id, west, south, tag FROM (SELECT post_id, west, south, unnest(string_split(t, ' ')) AS tag FROM located WHERE t IS NOT NULL)
  WHERE starts_with(tag, '#') AND length(tag) > 2),
cells AS (SELECT west, south, tag, count(*)::DOUBLE AS n,
    (SELECT count(*) FROM located l WHERE l.west = held.west AND l.south = held.south)::DOUBLE AS here,
    (SELECT count(*) FROM held h WHERE h.tag = held.tag)::DOUBLE AS uses, (SELECT count(*) FROM located)::DOUBLE AS everywhere
  FROM held GROUP BY west, south, tag),
scored AS (SELECT *, 2 * (n * ln(n * everywhere / (here * uses))
    + CASE WHEN here > n THEN (here - n) * ln((here - n) * everywhere / (here * (everywhere - uses))) ELSE 0 END
    + CASE WHEN uses > n THEN (uses - n) * ln((uses - n) * everywhere / ((everywhere - here) * uses)) ELSE 0 END
    + CASE WHEN everywhere - here - uses + n > 0 THEN (everywhere - here - uses + n)
        * ln((everywhere - here - uses + n) * everywhere / ((everywhere - here) * (everywhere - uses))) ELSE 0 END) AS score
  FROM cells WHERE n / here > uses / everywhere)
SELECT west, south, row_number() OVER (PARTITION BY west, south ORDER BY round(score, 9) DESC, tag) AS rank, tag AS hashtag, CAST(n AS BIGINT) AS posts, score
FROM scored QUALIFY rank <= 10"""
