"""The posts behind a trend: the newest of every hashtag, kept at hand while posts stream in.

A post stands once in a hashtag's list, as its latest version that holds the hashtag; of
equal versions the one that arrived first counts.  Versions only get newer, so a post that
k others beat can be forgotten: the stored lists are all the state, and neither the order of
arrival nor a micro-batch that is run again changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.config import HASHTAG, TOP_K
from tagtrends.functions.text import contains_marker, resolved_text, tags_of
from tagtrends.streaming.boards import with_checkpoint
from tagtrends.streaming.jobs import StreamPaths, set_trigger
from tagtrends.streaming.kept import KeptRows

_VERSION = ("post_id", "created_at", "received_at")
_LISTS = "hashtag string, rank bigint, post_id bigint, created_at timestamp, received_at timestamp, screen_name string, text string"


def newest_of(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k newest posts of every hashtag, each in the version that counts."""
    version = Window.partitionBy("hashtag", "post_id").orderBy(F.desc("created_at"), "received_at", "text", "screen_name")
    newest = Window.partitionBy("hashtag").orderBy(F.desc("created_at"), F.desc("post_id"))
    posts = rows.withColumn("_version", F.row_number().over(version)).where("_version = 1").drop("_version")
    return posts.withColumn("rank", F.row_number().over(newest).cast("bigint")).where(F.col("rank") <= k)


class NewestPosts:
    """``foreachBatch`` function: merge a micro-batch of flat posts into the lists.

    Posts without an id, a time of writing or a time of arrival are not listed.
    """

    def __init__(self, path: str, k: int = TOP_K):
        self.lists = KeptRows(path, "hashtag", _LISTS, lambda rows: newest_of(rows, k))

    def __call__(self, posts: DataFrame, _: int) -> None:
        posts = posts.select(*_VERSION, "screen_name", resolved_text("text", "full_text").alias("text"))
        posts = posts.dropna(subset=_VERSION).where(contains_marker("text", HASHTAG))
        # A post's versions meet before its text is repeated for every hashtag, so the text is moved once.
        # After that only the newest posts of each task are moved.  As the repeated texts are sorted,
        # tasks are half as large as usual.
        tasks = 2 * int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tags = F.explode(F.array_distinct(tags_of("text", HASHTAG))).alias("hashtag")
        self.lists.merge(posts.repartition(tasks, "post_id").select(tags, *posts.columns))


def start_newest_posts(posts: DataFrame, paths: StreamPaths, k: int = TOP_K, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep the k newest posts of every hashtag up to date over a stream of flat posts."""
    writer = posts.writeStream.foreachBatch(NewestPosts(paths.out("newest"), k))
    return set_trigger(with_checkpoint(writer, paths.checkpoint), available_now, processing_time).start()


def newest_posts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The lists as last stored: ``hashtag, rank, post_id, created_at, screen_name, text``."""
    return NewestPosts(paths.out("newest")).lists.read(spark).select("hashtag", "rank", "post_id", "created_at", "screen_name", "text")
