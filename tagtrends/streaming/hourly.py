"""What trended in each hour by time of writing, revised by posts that arrive late.

The state holds one total for each hour and hashtag and never expires, so a post counts
in its own hour however late it comes.  A micro-batch hands over only totals that
changed; only the boards of their hours are read, merged and replaced.  Totals never
fall, so an hour's new board is the best of its changed totals and its stored board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.config import TOP_K
from tagtrends.functions.batches import batch_id, batch_start
from tagtrends.functions.text import resolved_text
from tagtrends.operators.ranking import top_k_per_group
from tagtrends.operators.tokens import hashtags
from tagtrends.session import cut_lineage
from tagtrends.sources import fs, sinks
from tagtrends.streaming.boards import with_checkpoint
from tagtrends.streaming.jobs import StreamPaths, set_trigger

HOUR = 3600

_BOARDS = "rank bigint, hashtag string, frequency bigint, hour bigint"


class HourlyBoards:
    """``foreachBatch`` function: revise the stored boards of the hours whose totals changed."""

    def __init__(self, path: str, k: int = TOP_K):
        self.path, self.k = path, k

    def __call__(self, changed: DataFrame, _: int) -> None:
        spark = changed.sparkSession
        sinks.finish_replacing(spark, self.path, "hour", "rank")
        best = cut_lineage(top_k_per_group(changed, "hour", k=self.k).drop("rank"))
        if best.isEmpty():
            return
        stored = _stored(spark, self.path).join(best.select("hour").distinct(), "hour", "left_semi").select(*best.columns)
        merged = stored.unionByName(best).groupBy("hour", "hashtag").agg(F.max("frequency").alias("frequency"))
        sinks.replace_parts(top_k_per_group(merged, "hour", k=self.k), self.path, "hour", "rank")


def start_hourly_trends(posts: DataFrame, paths: StreamPaths, k: int = TOP_K, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep the top k of every hour up to date over a stream of flat posts."""
    written = posts.select(batch_id("created_at", HOUR).alias("hour"), resolved_text("text", "full_text").alias("text"))
    totals = hashtags(written, keep=("hour",)).groupBy("hour", "hashtag").agg(F.count("*").alias("frequency"))
    writer = totals.writeStream.outputMode("update").foreachBatch(HourlyBoards(paths.out("hours"), k))
    return set_trigger(with_checkpoint(writer, paths.checkpoint), available_now, processing_time).start()


def hourly_boards(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current board of every hour: ``hour`` (the instant it begins), ``rank, hashtag, frequency``."""
    return _stored(spark, paths.out("hours")).select(batch_start("hour", HOUR).alias("hour"), "rank", "hashtag", "frequency")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BOARDS).parquet(path) if fs.has_data(spark, path) else spark.createDataFrame([], _BOARDS)
