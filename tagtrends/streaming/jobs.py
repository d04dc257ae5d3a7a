"""Structured Streaming jobs.

Every job reads a source folder (landed files) or a Kafka topic as a stream,
keeps its progress in a checkpoint under ``work_dir`` and writes its outputs
idempotently, so a stopped job restarted on the same ``work_dir`` neither
loses nor repeats anything, and a new ``work_dir`` starts over.

``start_*`` functions return the running ``StreamingQuery``; ``run_*``
functions process everything available (``availableNow``) and return the
job's result as a batch DataFrame read back from its output.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtrends.config import HASHTAG, MENTION, TOP_K
from tagtrends.functions.text import resolved_text
from tagtrends.operators import approx, filters, snapshots, tokens
from tagtrends.operators.filters import Subscription
from tagtrends.operators.posts import decode_posts
from tagtrends.plans.ingest import FORWARDED, REJECTED, classify
from tagtrends.sources import fs, sinks
from tagtrends.sources.tables import FLAT_POST_COLUMNS
from tagtrends.sources.topics import FEED_SCHEMA, Topic, read_feed_text, read_landed, read_topic
from tagtrends.streaming.boards import BoardPublisher, final_board, latest_before, snapshot_of, with_checkpoint

# Tag kinds a trending stream can follow: marker and output column.
KINDS = {"hashtag": HASHTAG, "mention": MENTION}


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job under its work folder."""

    work_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def out(self, name: str) -> str:
        return f"{self.work_dir}/{name}"


def set_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    """Process what is there and end, or start a micro-batch every ``processing_time`` until stopped."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "0 seconds")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- sources as streams

def message_texts(spark: SparkSession, source: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts-topic stream decoded to ``text`` (null for invalid messages)."""
    msgs = read_topic(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return decode_posts(msgs, keep=())


def flat_post_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landed(spark, source, schema, streaming=True, max_files_per_trigger=max_files_per_trigger)


def stream_tags(texts: DataFrame, kind: str = "hashtag", prefilter: bool = False) -> DataFrame:
    return tokens.extract_tags(texts, KINDS[kind], kind, prefilter=prefilter)


# ---------------------------------------------------------------- trending boards

def start_board_stream(tags: DataFrame, paths: StreamPaths, key: str = "hashtag", k: int = TOP_K,
                       results: Topic | None = None, available_now: bool = True,
                       processing_time: str | None = None, on_error: str = "raise") -> StreamingQuery:
    """Running totals per tag (state never expires) with one board published per micro-batch."""
    totals = tags.groupBy(key).agg(F.count(F.lit(1)).alias("frequency"))
    publisher = BoardPublisher(paths.out("boards"), key, k, results, on_error)
    writer = with_checkpoint(totals.writeStream.outputMode("update").foreachBatch(publisher), paths.checkpoint)
    return set_trigger(writer, available_now, processing_time).start()


def run_trending_stream(spark: SparkSession, source: Topic, work_dir: str, kind: str = "hashtag",
                        k: int = TOP_K, results: Topic | None = None,
                        max_files_per_trigger: int | None = None, on_error: str = "raise") -> DataFrame:
    """Follow the posts topic, publish the top-k board after every micro-batch; final board."""
    paths = StreamPaths(work_dir)
    tags = stream_tags(message_texts(spark, source, max_files_per_trigger), kind)
    _run(start_board_stream(tags, paths, kind, k, results, on_error=on_error))
    return final_board(spark, paths.out("boards"), kind)


def run_flat_post_leaderboard(spark: SparkSession, source: str, schema, work_dir: str, k: int = TOP_K,
                              max_files_per_trigger: int | None = None, on_error: str = "raise",
                              subscription: Subscription | None = None) -> DataFrame:
    """The trending board over a stream of flat posts (resolved text), all or those of a subscription; final board."""
    paths = StreamPaths(work_dir)
    posts = flat_post_stream(spark, source, schema, max_files_per_trigger)
    chosen = subscription and subscription.predicate()
    posts = posts if chosen is None else posts.where(chosen)
    tags = stream_tags(posts.select(resolved_text("text", "full_text").alias("text")), "hashtag", prefilter=True)
    _run(start_board_stream(tags, paths, "hashtag", k, on_error=on_error))
    return final_board(spark, paths.out("boards"), "hashtag")


def boards_published(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every snapshot a board stream stored: ``batch_id, value``."""
    return spark.read.parquet(StreamPaths(work_dir).out("boards")).select(
        F.col("batch_id").cast("bigint"), "value")


# ---------------------------------------------------------------- running totals and per-batch counts

class _AppendChanged:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        sinks.overwrite_batch(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.path)


def run_running_counts(spark: SparkSession, source: Topic, work_dir: str, kind: str = "hashtag",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per tag, emitted after each micro-batch; returns the final totals.

    Each micro-batch writes its changed totals under its batch id.  The final totals come
    from the stream's state, so none of the totals written earlier are read again.
    """
    paths = StreamPaths(work_dir)
    tags = stream_tags(message_texts(spark, source, max_files_per_trigger), kind)
    totals = tags.groupBy(kind).agg(F.count(F.lit(1)).alias("frequency"))
    q = (totals.writeStream.outputMode("update").foreachBatch(_AppendChanged(paths.out("totals")))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    _run(q)
    return current_totals(spark, paths, kind)


def current_totals(spark: SparkSession, paths: StreamPaths, key: str = "hashtag") -> DataFrame:
    """The running totals in a stream's state: ``key, frequency``; nothing before its first micro-batch."""
    if not fs.has_data(spark, f"{paths.checkpoint}/commits"):
        return spark.createDataFrame([], f"{key} string, frequency bigint")
    state = spark.read.format("statestore").load(paths.checkpoint)
    return state.select(F.col(f"key.{key}").alias(key), F.col("value.count").cast("bigint").alias("frequency"))


class _BatchCounts:
    def __init__(self, path: str, key: str):
        self.path, self.key = path, key

    def __call__(self, tags: DataFrame, batch_id: int) -> None:
        per_batch = tags.groupBy(self.key).agg(F.count(F.lit(1)).alias("frequency"))
        sinks.overwrite_batch(per_batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.path)


def run_batch_counts(spark: SparkSession, source: Topic, work_dir: str, kind: str = "hashtag",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Tag counts of every micro-batch, written under the batch id: ``batch_id, key, frequency``."""
    paths = StreamPaths(work_dir)
    tags = stream_tags(message_texts(spark, source, max_files_per_trigger), kind)
    q = (tags.writeStream.foreachBatch(_BatchCounts(paths.out("batch_counts"), kind))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    _run(q)
    if not fs.has_data(spark, paths.out("batch_counts")):
        return spark.createDataFrame([], f"batch_id bigint, {kind} string, frequency bigint")
    return spark.read.parquet(paths.out("batch_counts")).select(
        F.col("batch_id").cast("bigint"), kind, "frequency")


class _MessageCount:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, msgs: DataFrame, batch_id: int) -> None:
        n = msgs.groupBy().agg(F.count(F.lit(1)).alias("n_posts")).where(F.col("n_posts") > 0)
        sinks.overwrite_batch(n.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.path)


def run_posts_per_batch(spark: SparkSession, source: Topic, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages per micro-batch: ``batch_id, n_posts``."""
    paths = StreamPaths(work_dir)
    msgs = read_topic(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    q = (msgs.writeStream.foreachBatch(_MessageCount(paths.out("per_batch")))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    _run(q)
    if not fs.has_data(spark, paths.out("per_batch")):
        return spark.createDataFrame([], "batch_id bigint, n_posts bigint")
    return spark.read.parquet(paths.out("per_batch")).select(F.col("batch_id").cast("bigint"), "n_posts")


# ---------------------------------------------------------------- streaming ingest

class _IngestBatch:
    """One micro-batch of ingest: forward, quarantine and report progress, idempotently.

    The classification of the batch's lines is written once, partitioned by
    outcome and batch id: ``outcome=forwarded`` is the forwarded log and
    ``outcome=rejected`` the quarantine.  The keyless messages go to the posts
    folder (or Kafka) from that write, and the forwarded count is observed
    during it rather than counted again.
    """

    def __init__(self, paths: StreamPaths, every: int, posts: Topic | None, subscription: Subscription,
                 keep: tuple[str, ...] = ("line_id", "received_at")):
        self.paths, self.every, self.subscription, self.keep = paths, every, subscription, keep
        self.posts = posts or Topic(path=paths.out("posts"))
        self._id: str | None = None
        self._running: dict[int, int] = {}

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        outcomes = self.paths.out("outcomes")
        seen = Observation(f"ingest_{batch_id}")
        classified = classify(lines, self.subscription, self.keep).withColumn("batch_id", F.lit(batch_id).cast("bigint")).observe(
            seen, F.count(F.when(F.col("outcome") == FORWARDED, 1)).alias("forwarded"))
        classified.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("outcome", "batch_id").parquet(outcomes)
        n = int(seen.get.get("forwarded", 0))
        if n:
            # Only this batch's folder is listed and read, however long the stream has run.
            fwd = (spark.read.schema("value binary").parquet(f"{outcomes}/outcome={FORWARDED}/batch_id={batch_id}")
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            if self.posts.is_kafka:
                sinks.write_posts(fwd, self.posts)
            else:
                # Several jobs can append to one folder; a retry replaces only what this job wrote for the batch.
                own = fwd.select("value", F.lit(self._job(spark)).alias("job"), "batch_id")
                sinks.overwrite_batch(own, self.posts.path, "job", "batch_id")
        self._progress(spark, n, batch_id)

    def _job(self, spark: SparkSession) -> str:
        """The id that Spark gave the stream when its checkpoint was new."""
        if self._id is None:
            self._id = json.loads(spark.read.text(f"{self.paths.checkpoint}/metadata").first()[0])["id"]
        return self._id

    def _progress(self, spark: SparkSession, n: int, batch_id: int) -> None:
        counts_path, marks_path = self.paths.out("forward_counts"), self.paths.out("progress")
        before = self._count_before(spark, counts_path, batch_id)
        self._running = {b: c for b, c in self._running.items() if b < batch_id}
        self._running[batch_id] = before + n
        while len(self._running) > 2:
            self._running.pop(min(self._running))
        sinks.overwrite_batch(spark.createDataFrame([(batch_id, n, before + n)],
                                                    "batch_id bigint, n bigint, cumulative bigint"), counts_path)
        first = (before // self.every + 1) * self.every
        marks = [(m, batch_id) for m in range(first, before + n + 1, self.every)]
        sinks.overwrite_batch(spark.createDataFrame(marks, "milestone bigint, batch_id bigint"), marks_path)

    def _count_before(self, spark: SparkSession, path: str, batch_id: int) -> int:
        """Forwarded posts in all batches before ``batch_id`` (memory first, storage after a restart)."""
        earlier = [b for b in self._running if b < batch_id]
        if earlier:
            return self._running[max(earlier)]
        if not fs.has_data(spark, path):
            return 0
        row = spark.read.parquet(path).where(F.col("batch_id") < batch_id) \
            .agg(F.max_by("cumulative", "batch_id").alias("c")).first()
        return int(row["c"] or 0)


def start_ingest_stream(spark: SparkSession, source: str, work_dir: str, every: int = 100,
                        posts: Topic | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None,
                        subscription: Subscription = Subscription()) -> StreamingQuery:
    """Ingest as a stream: forward, quarantine and report progress per micro-batch, idempotently."""
    paths = StreamPaths(work_dir)
    lines = read_landed(spark, source, FEED_SCHEMA, streaming=True, max_files_per_trigger=max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(_IngestBatch(paths, every, posts, subscription))
              .option("checkpointLocation", paths.checkpoint))
    return set_trigger(writer, available_now, processing_time).start()


def start_text_ingest(spark: SparkSession, source: str, work_dir: str, subscription: Subscription, every: int = 100,
                      posts: Topic | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Ingest landed text files of JSON lines; unless ``available_now``, it runs until its query is stopped.

    Lines carry nothing but their text: every line that matches the subscription and
    holds '#' becomes a message, repeated lines each time.  Outputs are as those of
    ``start_ingest_stream``.
    """
    paths = StreamPaths(work_dir)
    lines = read_feed_text(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger).select(F.col("value").alias("line"))
    writer = with_checkpoint(lines.writeStream.foreachBatch(_IngestBatch(paths, every, posts, subscription, keep=())), paths.checkpoint)
    return set_trigger(writer, available_now, processing_time).start()


def run_ingest_stream(spark: SparkSession, source: str, work_dir: str, every: int = 100,
                      max_files_per_trigger: int | None = None,
                      subscription: Subscription = Subscription()) -> DataFrame:
    """Ingest landed feed files as a stream; returns the forwarded rows."""
    _run(start_ingest_stream(spark, source, work_dir, every, max_files_per_trigger=max_files_per_trigger,
                             subscription=subscription))
    return ingest_outputs(spark, work_dir)["forwarded"]


def ingest_outputs(spark: SparkSession, work_dir: str) -> dict[str, DataFrame]:
    """What an ingest stream wrote so far: forwarded rows, posts, quarantine, progress.

    Text files have no ``line_id`` and ``received_at``.
    """
    paths = StreamPaths(work_dir)
    schemas = {
        "forwarded": "line_id bigint, received_at timestamp, text string, value binary",
        "posts": "value binary",
        "quarantine": "line_id bigint, received_at timestamp, line string, reject_reason string",
        "progress": "milestone bigint, batch_id bigint",
    }
    sources = {"forwarded": ("outcomes", FORWARDED), "quarantine": ("outcomes", REJECTED),
               "posts": ("posts", None), "progress": ("progress", None)}
    out = {}
    for name, schema in schemas.items():
        folder, outcome = sources[name]
        cols = [c.split()[0] for c in schema.split(", ")]
        path = paths.out(folder)
        df = spark.read.parquet(path) if fs.has_data(spark, path) else None
        if df is not None and outcome is not None:
            df = df.where(F.col("outcome") == outcome) if "outcome" in df.columns else None
        if df is None:
            out[name] = spark.createDataFrame([], schema)
        else:
            out[name] = df.select(*(c for c in cols if c in df.columns))
    return out


# ---------------------------------------------------------------- filter stream

def run_filter_stream(spark: SparkSession, source: str, schema, work_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append subscribed '#' posts to a folder (exactly-once file sink); returns the folder."""
    paths = StreamPaths(work_dir)
    posts = flat_post_stream(spark, source, schema, max_files_per_trigger)
    kept = filters.filter_has_marker(filters.filter_subscription(posts, match="all")).select(*FLAT_POST_COLUMNS)
    q = (kept.writeStream.format("parquet").outputMode("append").option("path", paths.out("kept"))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(kept.schema).parquet(paths.out("kept"))


# ---------------------------------------------------------------- dashboard stream

class _ChartWriter:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, latest: DataFrame, batch_id: int) -> None:
        rows = latest.where(F.col("msg_offset").isNotNull()).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "msg_offset",
            F.map_keys("board").alias("hashtags"), F.map_values("board").alias("counts"))
        sinks.overwrite_batch(rows, self.path)


def run_latest_series_stream(spark: SparkSession, source: Topic, work_dir: str, partition: int = 0,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the chart arrays of the latest valid board of one results partition up to date."""
    paths = StreamPaths(work_dir)
    msgs = read_topic(spark, source, streaming=True, partitions=[partition],
                      max_files_per_trigger=max_files_per_trigger)
    boards = msgs.select("msg_offset", snapshots.board_column("value").alias("board")) \
        .where(F.col("board").isNotNull())
    latest = boards.groupBy().agg(F.max("msg_offset").alias("msg_offset"),
                                  F.max_by("board", "msg_offset").alias("board"))
    q = (latest.writeStream.outputMode("update").foreachBatch(_ChartWriter(paths.out("chart")))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    _run(q)
    if not fs.has_data(spark, paths.out("chart")):
        return spark.createDataFrame([], "hashtags array<string>, counts array<bigint>")
    chart = spark.read.parquet(paths.out("chart"))
    return chart.orderBy(F.col("batch_id").desc()).limit(1).select("hashtags", "counts")


# ---------------------------------------------------------------- bounded-state approximate board

class _SketchBatch:
    """Merge a micro-batch into a sketch of bounded size and publish its top k.

    The sketch after each micro-batch is stored under its batch id, so a restart resumes
    from the stored one and a retried batch starts again from the sketch before it.
    """

    def __init__(self, paths: StreamPaths, key: str, k: int, epsilon: float):
        self.paths, self.key, self.k, self.epsilon = paths, key, k, epsilon

    def __call__(self, tags: DataFrame, batch_id: int) -> None:
        spark, path = tags.sparkSession, self.paths.out("sketches")
        sketches = tags.agg(approx.sketch_of(self.key, self.epsilon).alias("sketch"))
        before = latest_before(spark, path, batch_id)
        if before is not None:
            sketches = sketches.unionByName(before.select("sketch"))
        merged = sketches.agg(approx.merged_sketch("sketch", self.epsilon).alias("sketch"))
        sinks.overwrite_batch(merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path)
        best = approx.top_of_sketch(spark.read.parquet(f"{path}/batch_id={batch_id}"), "sketch", self.key, self.k).orderBy("rank").collect()
        if best:
            sinks.overwrite_batch(snapshot_of(spark, batch_id, [(r[self.key], r["frequency"]) for r in best]), self.paths.out("boards"))


def run_approx_trending_stream(spark: SparkSession, source: Topic, work_dir: str, k: int = TOP_K,
                               epsilon: float = approx.DEFAULT_EPSILON,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running top k with a sketch of bounded size as its only state; final board."""
    paths = StreamPaths(work_dir)
    tags = stream_tags(message_texts(spark, source, max_files_per_trigger), "hashtag")
    q = (tags.writeStream.foreachBatch(_SketchBatch(paths, "hashtag", k, epsilon))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    _run(q)
    return final_board(spark, paths.out("boards"), "hashtag")


# ---------------------------------------------------------------- raw capture

def run_capture(stream: DataFrame, work_dir: str) -> DataFrame:
    """Append a stream to a folder with the exactly-once file sink; returns the folder.

    Used for the stream forms of the raw readers: over a whole table every row
    arrives once, unchanged, however the input is cut into micro-batches.
    """
    paths = StreamPaths(work_dir)
    q = (stream.writeStream.format("parquet").outputMode("append").option("path", paths.out("rows"))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    _run(q)
    return stream.sparkSession.read.schema(stream.schema).parquet(paths.out("rows"))


# ---------------------------------------------------------------- ingest and analysis linked by the posts topic

def run_end_to_end_stream(spark: SparkSession, feed_source: str, work_dir: str, k: int = TOP_K,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed feed files as a stream, then follow the posts folder it wrote; final board.

    The two stages are the two long-running jobs of the system, linked only by
    the posts topic (here its folder form); run back to back they give the
    same board as the batch chain.
    """
    ingest_dir = f"{work_dir}/ingest"
    _run(start_ingest_stream(spark, feed_source, ingest_dir, max_files_per_trigger=max_files_per_trigger))
    posts = StreamPaths(ingest_dir).out("posts")
    if not fs.has_data(spark, posts):
        return spark.createDataFrame([], "rank bigint, hashtag string, frequency bigint")
    return run_trending_stream(spark, Topic(path=posts), f"{work_dir}/trending", "hashtag", k,
                               max_files_per_trigger=None)
