"""A trending job that goes on from the totals of an archive instead of zero.

The archive's totals are stored once beside the checkpoint and read as a second stream,
whole in the first micro-batch.  From there they are part of the running totals, so a tag
that only the archive holds is ranked too, no later micro-batch reads the archive, and a
restart on the same checkpoint does not add it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.config import TOP_K
from tagtrends.sources import fs
from tagtrends.sources.topics import Topic
from tagtrends.streaming.boards import BoardPublisher, with_checkpoint
from tagtrends.streaming.jobs import StreamPaths, set_trigger

_TOTALS = "{key} string, frequency bigint"


def start_from_archive(tags: DataFrame, archive: DataFrame, paths: StreamPaths, key: str = "hashtag", k: int = TOP_K,
                       results: Topic | None = None, available_now: bool = True, processing_time: str | None = None,
                       on_error: str = "raise") -> StreamingQuery:
    """Publish a board after every micro-batch of ``tags``, counting on from ``archive`` (``key, frequency``).

    The archive is read on the first start only; what it holds later does not matter.
    """
    spark, seed = tags.sparkSession, paths.out("archive")
    if not fs.exists(spark, f"{seed}/_SUCCESS"):
        archive.select(key, F.col("frequency").cast("bigint").alias("frequency")).write.mode("overwrite").parquet(seed)
    before = spark.readStream.schema(_TOTALS.format(key=key)).parquet(seed)
    uses = before.unionByName(tags.select(key, F.lit(1).cast("bigint").alias("frequency")))
    totals = uses.groupBy(key).agg(F.sum("frequency").alias("frequency"))
    publisher = BoardPublisher(paths.out("boards"), key, k, results, on_error)
    writer = totals.writeStream.outputMode("update").foreachBatch(publisher)
    return set_trigger(with_checkpoint(writer, paths.checkpoint), available_now, processing_time).start()
