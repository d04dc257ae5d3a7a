"""Commands for jobs that run beside a feed, with their settings as arguments.

    python -m tagtrends dashboard s3a://bucket/posts s3a://bucket/jobs/board --results s3a://bucket/boards
    python -m tagtrends ingest-lines /landing/feed /jobs/ingest --language en --language es --keyword '#' --box=-125,32,-114,42
    python -m tagtrends load-posts /landing/feed.parquet /tables/posts

``dashboard`` and ``ingest-lines`` run until they get an interrupt or SIGTERM; started
again with the same work folder, they go on where they stopped.  With ``--once`` they end
when everything available is processed.  A topic is a folder, or ``kafka:servers/name``.
"""

from __future__ import annotations

import argparse
import signal
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtrends.config import BATCH_SECONDS, TOP_K
from tagtrends.operators.filters import Subscription
from tagtrends.sources.post_table import load_feed
from tagtrends.sources.topics import Topic
from tagtrends.streaming import dashboard, jobs


def topic(text: str) -> Topic:
    """A topic from its name on the command line."""
    if not text.startswith("kafka:"):
        return Topic(path=text)
    servers, slash, name = text.removeprefix("kafka:").rpartition("/")
    if not (servers and name):
        raise argparse.ArgumentTypeError(f"expected kafka:servers/name, not {text!r}")
    return Topic(servers=servers, topic=name)


def box(text: str) -> tuple[float, ...]:
    """West, south, east and north, separated by commas."""
    edges = tuple(float(edge) for edge in text.split(","))
    if len(edges) != 4:
        raise argparse.ArgumentTypeError(f"expected west,south,east,north, not {text!r}")
    return edges


def run_until_stopped(query: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Wait for the stream to end; an interrupt, SIGTERM or ``stop`` ends it after its running micro-batch."""
    stop = stop or threading.Event()
    if threading.current_thread() is threading.main_thread():
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stop.set())
    while not query.awaitTermination(1):
        if stop.is_set() and not query.status["isTriggerActive"]:
            query.stop()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    texts = jobs.message_texts(spark, args.posts)
    run_until_stopped(dashboard.start_dashboard(
        texts, jobs.StreamPaths(args.work), args.top, args.results, args.once, f"{args.refresh} seconds"))


def _ingest_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    chosen = Subscription(args.language, args.keyword, args.box)
    run_until_stopped(jobs.start_text_ingest(
        spark, args.feed, args.work, chosen, posts=args.posts, available_now=args.once, processing_time=f"{args.refresh} seconds"))


def _load_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    load_feed(spark.read.parquet(args.feed), args.table, args.rejects or f"{args.table.rstrip('/')}-rejects")


def _live(command: argparse.ArgumentParser, refresh: int) -> None:
    command.add_argument("work", help="folder for the checkpoint and outputs of this job")
    command.add_argument("--refresh", type=int, default=refresh, metavar="SECONDS", help=f"time between micro-batches (default {refresh})")
    command.add_argument("--once", action="store_true", help="end when everything available is processed")


def add_commands(commands: argparse._SubParsersAction) -> None:
    board = commands.add_parser("dashboard", help="keep the boards of hashtags and mentions up to date")
    board.add_argument("posts", type=topic, help="topic of post messages")
    _live(board, BATCH_SECONDS)
    board.add_argument("--results", type=topic, help="topic that the boards are published to")
    board.add_argument("--top", type=int, default=TOP_K, help=f"size of a board (default {TOP_K})")
    board.set_defaults(run=_dashboard)

    lines = commands.add_parser("ingest-lines", help="forward posts from landed JSON-lines files")
    lines.add_argument("feed", help="folder that text files arrive in")
    _live(lines, 10)
    lines.add_argument("--language", action="append", default=[], help="repeat for several; none: any language")
    lines.add_argument("--keyword", action="append", default=[], help="repeat for several; none: any text")
    lines.add_argument("--box", action="append", default=[], type=box, metavar="W,S,E,N", help="repeat for several; none: anywhere")
    lines.add_argument("--posts", type=topic, help="topic that messages are appended to (default: a folder in the work folder)")
    lines.set_defaults(run=_ingest_lines)

    table = commands.add_parser("load-posts", help="merge feed lines into a lasting table of posts")
    table.add_argument("feed", help="Parquet folder of feed lines")
    table.add_argument("table", help="folder of the table")
    table.add_argument("--rejects", help="folder of rejected lines (default: beside the table)")
    table.set_defaults(run=_load_posts)
