"""Counting operators: arrival batches, per-batch and total counts, running totals.

All counts are occurrence counts: a tag twice in one post counts twice, and a
repeated post counts every time.  ``groupBy().agg(count)`` compiles to a
partial (map-side) aggregate, a hash exchange on the key and a final
aggregate, so a hot tag is pre-combined in every task before the shuffle and
moves as one row per task rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.config import BATCH_SECONDS, PROGRESS_EVERY
from tagtrends.functions.batches import batch_id
from tagtrends.session import cut_lineage

# Batches per block for two-level scans over the batch axis (one day of minutes).
BLOCK_BATCHES = 1440


def assign_batches(df: DataFrame, ts_col: str = "received_at", seconds: int = BATCH_SECONDS,
                   out_col: str = "batch_id") -> DataFrame:
    """Add the arrival batch of each row: whole ``seconds`` slices since the epoch."""
    return df.withColumn(out_col, batch_id(ts_col, seconds))


def batch_counts(tags: DataFrame, key: str = "hashtag", batch: str = "batch_id") -> DataFrame:
    """Occurrences per (batch, tag): ``batch, key, frequency``."""
    return tags.groupBy(batch, key).agg(F.count(F.lit(1)).alias("frequency"))


def total_counts(tags: DataFrame, key: str = "hashtag") -> DataFrame:
    """Occurrences per tag over all input: ``key, frequency``."""
    return tags.groupBy(key).agg(F.count(F.lit(1)).alias("frequency"))


def running_counts(per_batch: DataFrame, key: str = "hashtag", batch: str = "batch_id") -> DataFrame:
    """Running totals: one row per (batch, tag) where the tag's total changes.

    The window is partitioned by tag; after the per-batch aggregate a tag has
    at most one row per batch, so even the hottest tag's partition is bounded
    by the number of batches, not by its occurrences.
    """
    w = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(batch, key, F.sum("frequency").over(w).cast("bigint").alias("frequency"))


def posts_per_batch(posts: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Rows per batch: ``batch, n_posts``."""
    return posts.groupBy(batch).agg(F.count(F.lit(1)).alias("n_posts"))


def cumulative_per_batch(per_batch: DataFrame, value: str, batch: str = "batch_id",
                         block_batches: int = BLOCK_BATCHES) -> DataFrame:
    """Add ``cumulative``: the running sum of ``value`` over batches in batch order.

    A running sum over the whole batch axis would put every batch in one task.
    Instead the axis is cut into blocks: block sums get a prefix sum (one row
    per block), and each block's own running sum runs in its own partition.
    """
    blk = F.floor(F.col(batch) / F.lit(block_batches)).cast("bigint")
    with_block = per_batch.withColumn("_block", blk)
    block_sums = with_block.groupBy("_block").agg(F.sum(value).alias("_block_sum"))
    offsets = block_sums.select(
        "_block",
        (F.sum("_block_sum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_block_sum")).alias("_offset"))
    inner = Window.partitionBy("_block").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return (with_block.join(offsets, "_block")
            .withColumn("cumulative", (F.col("_offset") + F.sum(value).over(inner)).cast("bigint"))
            .drop("_block", "_offset"))


def forward_progress(per_batch: DataFrame, every: int = PROGRESS_EVERY, batch: str = "batch_id",
                     count_col: str = "n_posts", block_batches: int = BLOCK_BATCHES) -> DataFrame:
    """For every multiple m of ``every`` reached, the first batch whose running count >= m.

    ``per_batch`` has one row per batch with its count.  Each batch emits the
    multiples in (previous running count, running count], so several
    milestones can share a batch.  The counts are used twice, so they are
    stored first and the posts behind them are scanned once.
    """
    cum = cumulative_per_batch(cut_lineage(per_batch), count_col, batch, block_batches)
    before = F.col("cumulative") - F.col(count_col)
    first_m = (F.floor(before / every) + 1).cast("bigint") * every
    milestones = F.when(first_m <= F.col("cumulative"),
                        F.sequence(first_m, F.col("cumulative").cast("bigint"), F.lit(every).cast("bigint")))
    return cum.select(F.explode(milestones).alias("milestone"), F.col(batch).alias("batch_id"))


def rises(daily: DataFrame, key: str = "hashtag") -> DataFrame:
    """Counts that exceed those of the calendar day before: adds ``previous`` (0 if unused then) and ``rise``.

    ``daily`` holds one ``day, key, frequency`` row per day and tag, so the window
    of even the hottest tag has only as many rows as there are days.
    """
    w = Window.partitionBy(key).orderBy("day")
    yesterday = F.lag("day").over(w) == F.date_sub("day", 1)
    previous = F.when(yesterday, F.lag("frequency").over(w)).otherwise(F.lit(0).cast("bigint"))
    return daily.withColumn("previous", previous).withColumn("rise", F.col("frequency") - F.col("previous")).where("rise > 0")
