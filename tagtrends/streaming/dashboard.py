"""The dashboard job: hashtags and mentions on two boards, refreshed together until stopped.

One stream reads the posts topic once and keeps one total for each tag of either kind.
At each refresh it publishes a board of hashtags and one of mentions: to two folders, or
to partitions 0 and 1 of a Kafka topic.  Spark starts a refresh only when messages have
arrived; without new ones the boards would be the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.config import BATCH_SECONDS, HASHTAG, MENTION, TOP_K
from tagtrends.functions.text import is_tag, pieces
from tagtrends.operators.ranking import top_k_per_group
from tagtrends.sources.topics import Topic
from tagtrends.streaming.boards import BoardPublisher, final_board, with_checkpoint
from tagtrends.streaming.jobs import KINDS, StreamPaths, set_trigger


def tags_of_both_kinds(texts: DataFrame) -> DataFrame:
    """``kind, tag`` for every hashtag and mention of ``text``, repeats kept."""
    tags = texts.select(F.explode(pieces("text")).alias("tag")).where(is_tag("tag", HASHTAG) | is_tag("tag", MENTION))
    return tags.select(F.when(F.col("tag").startswith(HASHTAG), "hashtag").otherwise("mention").alias("kind"), "tag")


class DashboardPublisher:
    """``foreachBatch`` function: publish the board of each kind from the totals that changed.

    Totals live in the stream's state and boards are stored before they are sent, so a
    failed publish loses neither; ``on_error`` tells whether it stops the job.
    """

    def __init__(self, paths: StreamPaths, k: int = TOP_K, results: Topic | None = None, on_error: str = "raise"):
        self.k = k
        self.boards = {kind: BoardPublisher(paths.out(kind), kind, k, results and results.for_board(kind, place), on_error)
                       for place, kind in enumerate(KINDS)}

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        # At most k rows of each kind reach the driver.
        best = top_k_per_group(changed, "kind", "tag", self.k).collect()
        for kind, publish in self.boards.items():
            own = [(r.tag, r.frequency) for r in best if r.kind == kind]
            publish(changed.sparkSession.createDataFrame(own, f"{kind} string, frequency bigint"), batch_id)


def start_dashboard(texts: DataFrame, paths: StreamPaths, k: int = TOP_K, results: Topic | None = None,
                    available_now: bool = False, processing_time: str = f"{BATCH_SECONDS} seconds", on_error: str = "skip") -> StreamingQuery:
    """Start the dashboard over a stream of post texts; it runs until its query is stopped.

    A job started again on the same paths goes on with its totals.
    """
    totals = tags_of_both_kinds(texts).groupBy("kind", "tag").agg(F.count("*").alias("frequency"))
    writer = totals.writeStream.outputMode("update").foreachBatch(DashboardPublisher(paths, k, results, on_error))
    return set_trigger(with_checkpoint(writer, paths.checkpoint), available_now, processing_time).start()


def dashboard_boards(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Both boards as last stored: ``kind, rank, tag, frequency``."""
    hashtags, mentions = (final_board(spark, paths.out(kind), kind).select(F.lit(kind).alias("kind"), "rank", F.col(kind).alias("tag"), "frequency")
                          for kind in KINDS)
    return hashtags.unionByName(mentions)
