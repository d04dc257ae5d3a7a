"""Publishing running leaderboards from a stream of changed totals.

The streaming aggregation ``groupBy(tag).count()`` runs in ``update`` mode,
so each micro-batch hands over only the tags whose totals changed, with their
new totals.  Because totals only grow, the new board is exactly

    top k of (changed totals) and (previous board minus the changed tags)

so a micro-batch never rescans the whole state, however many tags it holds
(``complete`` mode would emit every total on every trigger).

The board after each micro-batch is written under its batch id (one
partition per micro-batch, replaced when the batch is retried).  The
publisher keeps the last boards it wrote (k rows each) in memory; it reads
the stored boards only after a restart, to find the board of the latest
earlier batch.  A retried micro-batch therefore starts from the same board
and rewrites the same snapshot.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends.config import TOP_K
from tagtrends.operators import ranking, snapshots
from tagtrends.sources import fs, sinks
from tagtrends.sources.topics import Topic


log = logging.getLogger(__name__)


def with_checkpoint(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Persist a stream's progress and state under ``path``.

    Restarting with the same path resumes the offsets and the running totals;
    a new path starts a fresh job that counts from zero.
    """
    return writer.option("checkpointLocation", path)


def guard_batch(publish: Callable[[DataFrame, int], None], on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` function with an error policy.

    ``on_error="raise"`` (default) fails the query, so the micro-batch is retried
    after a restart; ``"skip"`` logs the error and lets the stream go on, the
    policy of a dashboard feed that prefers a missed board to a stopped job.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError(f"on_error must be 'raise' or 'skip', not {on_error!r}")

    def guarded(df: DataFrame, batch_id: int) -> None:
        try:
            publish(df, batch_id)
        except Exception:
            if on_error == "raise":
                raise
            log.exception("publishing micro-batch %s failed; skipped", batch_id)

    return guarded


def latest_before(spark: SparkSession, path: str, batch_id: int, batch_col: str = "batch_id") -> DataFrame | None:
    """Rows of the latest stored batch strictly before ``batch_id`` (None if there is none)."""
    if not fs.has_data(spark, path):
        return None
    stored = spark.read.parquet(path).where(F.col(batch_col) < batch_id)
    last = stored.agg(F.max(batch_col).alias("b")).first()["b"]
    if last is None:
        return None
    return stored.where(F.col(batch_col) == last)


def board_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField("rank", T.LongType()), T.StructField(key, T.StringType()),
                         T.StructField("frequency", T.LongType())])


def snapshot_of(spark: SparkSession, batch_id: int, ranked: list[tuple[str, int]]) -> DataFrame:
    """One snapshot row ``batch_id, value`` for a board held as (tag, count) pairs in rank order.

    The board is at most k pairs, so it travels as one row of two arrays and
    is serialized by Spark without a shuffle.
    """
    row = spark.createDataFrame([(batch_id, [t for t, _ in ranked], [c for _, c in ranked])],
                                "batch_id bigint, hashtags array<string>, counts array<bigint>")
    return row.select("batch_id", snapshots.encode_board_arrays().alias("value"))


class BoardPublisher:
    """``foreachBatch`` function: merge changed totals into the board and publish it.

    ``boards`` is the folder holding one snapshot per micro-batch (the board
    state, and the published results unless ``results`` names another topic,
    which then receives every snapshot as well).  Nothing is published while
    no total exists.  Merging and storing the board succeeds or raises, so no
    total is lost; ``on_error`` decides only about sending it to ``results``.
    """

    def __init__(self, boards: str, key: str = "hashtag", k: int = TOP_K, results: Topic | None = None,
                 on_error: str = "raise"):
        self.boards = boards
        self.key = key
        self.k = k
        self.results = results
        self._send = guard_batch(lambda snap, _: sinks.write_snapshots(snap, results), on_error)
        self._recent: dict[int, list[tuple[str, int]]] = {}

    def previous_board(self, spark: SparkSession, batch_id: int) -> list[tuple[str, int]] | None:
        earlier = [b for b in self._recent if b < batch_id]
        if earlier:
            return self._recent[max(earlier)]
        prev = latest_before(spark, self.boards, batch_id)
        if prev is None:
            return None
        rows = snapshots.decode_snapshots(prev, key=self.key, keep=()).collect()
        return [(r[self.key], int(r["frequency"])) for r in rows]

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.select(self.key, F.col("frequency").cast("bigint").alias("frequency"))
        # The top k changed totals (a distributed partial top-k; k rows reach the driver).
        best = {r[self.key]: int(r["frequency"]) for r in ranking.top_k(changed, self.key, self.k).collect()}
        # A previous-board tag missing from ``best`` either did not change, or its new
        # total lost to k changed tags -- and then so does its smaller old total.
        for tag, freq in self.previous_board(spark, batch_id) or []:
            best.setdefault(tag, freq)
        ranked = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:self.k]
        if not ranked:
            return
        self._recent = {b: v for b, v in self._recent.items() if b < batch_id}
        self._recent[batch_id] = ranked
        while len(self._recent) > 2:
            self._recent.pop(min(self._recent))
        snap = snapshot_of(spark, batch_id, ranked)
        sinks.overwrite_batch(snap, self.boards)
        if self.results is not None:
            self._send(snap, batch_id)


def final_board(spark: SparkSession, boards: str, key: str = "hashtag") -> DataFrame:
    """The board of the latest stored batch: ``rank, key, frequency`` (empty if none)."""
    last = latest_before(spark, boards, 2 ** 62)
    if last is None:
        return spark.createDataFrame([], board_schema(key))
    return snapshots.decode_snapshots(last, key=key, keep=())
