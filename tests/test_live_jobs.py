"""Jobs that run beside a feed: late posts, restarts, shared folders and the command line, on made-up files."""

from __future__ import annotations

import json
import threading
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tagtrends import commands
from tagtrends.__main__ import main
from tagtrends.operators.filters import Subscription
from tagtrends.sources import sinks
from tagtrends.sources.topics import Topic
from tagtrends.streaming import dashboard, hourly, jobs
from tests.test_streaming import land_lines, land_messages

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
POSTS = "created_at timestamp, text string, full_text string"


@pytest.fixture
def post_hours(spark, tmp_path):
    """Land (hours after midnight, text) as one file and bring the hourly boards up to date."""
    src, paths = str(tmp_path / "posts"), jobs.StreamPaths(str(tmp_path / "work"))

    def run(*posts):
        rows = [(T0 + timedelta(hours=hour), text, None) for hour, text in posts]
        spark.createDataFrame(rows, POSTS).coalesce(1).write.mode("append").parquet(src)
        stream = jobs.flat_post_stream(spark, src, POSTS, 1)
        jobs._run(hourly.start_hourly_trends(stream, paths, k=2))
        boards = hourly.hourly_boards(spark, paths).select(F.unix_seconds("hour").alias("s"), "rank", "hashtag", "frequency").collect()
        return {((r.s - int(T0.timestamp())) // 3600, r.rank): (r.hashtag, r.frequency) for r in boards}
    run.paths = paths
    return run


def test_late_posts_revise_their_own_hour(spark, post_hours):
    first = post_hours((0.1, "#aa #bb #aa"), (1.5, "#cc"), (2.0, "none"))
    assert first == {(0, 1): ("#aa", 2), (0, 2): ("#bb", 1), (1, 1): ("#cc", 1)}
    before = spark.read.parquet(f"{post_hours.paths.out('hours')}/hour={int(T0.timestamp()) // 3600 + 1}").inputFiles()
    # A quiet tag comes back, another enters and pushes one out; the hour after is not written again.
    second = post_hours((0.99, "#dd #dd #bb"), (0.5, "#bb #dd #dd"))
    assert second == {(0, 1): ("#dd", 4), (0, 2): ("#bb", 3), (1, 1): ("#cc", 1)}
    assert spark.read.parquet(f"{post_hours.paths.out('hours')}/hour={int(T0.timestamp()) // 3600 + 1}").inputFiles() == before


def test_dashboard_has_both_boards_and_resumes(spark, tmp_path, monkeypatch):
    src, paths, results = tmp_path / "posts", jobs.StreamPaths(str(tmp_path / "work")), Topic(path=str(tmp_path / "results"))

    def run():
        texts = jobs.message_texts(spark, Topic(path=str(src)), 1)
        jobs._run(dashboard.start_dashboard(texts, paths, 2, results, available_now=True))
        return sorted((r.kind, r.rank, r.tag, r.frequency) for r in dashboard.dashboard_boards(spark, paths).collect())
    land_messages(src, 0, ["#aa @bob #aa", "@b #c"])
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "write_snapshots", lambda *a, **k: 1 / 0)  # the results topic is down
        assert run() == [("hashtag", 1, "#aa", 2), ("mention", 1, "@bob", 1)]
    land_messages(src, 1, ["#bb #bb #bb", "plain"])
    assert run() == [("hashtag", 1, "#bb", 3), ("hashtag", 2, "#aa", 2), ("mention", 1, "@bob", 1)]
    sent = {kind: [json.loads(r.value) for r in sinks.read_keyed(spark, f"{results.path}/{kind}").collect()] for kind in jobs.KINDS}
    assert sent == {"hashtag": [{"#bb": 3, "#aa": 2}], "mention": [{"@bob": 1}]}


def test_boards_of_a_kafka_topic_have_their_own_partitions():
    boards = Topic(servers="broker:9092", topic="boards")
    assert [boards.for_board(kind, n).partition for n, kind in enumerate(jobs.KINDS)] == [0, 1]


def test_a_job_runs_until_it_is_stopped(spark, tmp_path):
    land_messages(tmp_path / "posts", 0, ["#aa"])
    paths, stop = jobs.StreamPaths(str(tmp_path / "work")), threading.Event()
    query = dashboard.start_dashboard(jobs.message_texts(spark, Topic(path=str(tmp_path / "posts"))), paths, processing_time="1 second")
    waiting = threading.Thread(target=commands.run_until_stopped, args=(query, stop))
    waiting.start()
    while not query.lastProgress:
        waiting.join(0.2)
    assert query.isActive and waiting.is_alive()
    stop.set()
    waiting.join(60)
    assert not query.isActive and query.exception() is None
    assert dashboard.dashboard_boards(spark, paths).count() == 1


def feed(text, lang="en", at=(1.0, 1.0)):
    return json.dumps({"text": text, "lang": lang, "coordinates": {"coordinates": at}}, ensure_ascii=False)


def test_text_lines_follow_the_chosen_subscription(spark, tmp_path):
    lines = [feed("#a HTTPS://x"), feed("#a HTTPS://x"), feed("#b @y", "es", (2, 2)), feed("#c @y", "fr"), feed("#d"), feed("@e"), feed("#f @y", at=(3, 0)),
             "", "{cut", feed("#g @y").replace(", ", ",\r"), feed("#ü @\u2028y")]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.txt").write_bytes("\n".join(lines).encode())
    args = ["ingest-lines", str(tmp_path / "feed"), str(tmp_path / "work"), "--once", "--language", "en", "--language=es", "--keyword=@", "--keyword=https://",
            "--box=-1,-1,2,2", "--posts", str(tmp_path / "posts")]
    assert main(args) == 0
    out = jobs.ingest_outputs(spark, str(tmp_path / "work"))
    assert Counter(r.text for r in out["forwarded"].collect()) == {"#a HTTPS://x": 2, "#b @y": 1, "#ü @\u2028y": 1}
    assert Counter(json.loads(r.value)["text"] for r in spark.read.parquet(str(tmp_path / "posts")).collect()) == {"#a HTTPS://x": 2, "#b @y": 1, "#ü @\u2028y": 1}
    assert Counter(r.reject_reason for r in out["quarantine"].collect()) == {"malformed": 6}
    (tmp_path / "feed" / "b.txt").write_text(feed("#new @y"))
    assert main(args) == 0
    assert spark.read.parquet(str(tmp_path / "posts")).count() == 5


def test_ingest_jobs_share_a_posts_folder(spark, tmp_path):
    posts, anything = Topic(path=str(tmp_path / "posts")), Subscription((), (), ())
    for job, texts in (("x", ["#a", "#b", "#c"]), ("y", ["#d", "#e"])):
        land_lines(tmp_path / job, 0, [feed(text) for text in texts])
        jobs._run(jobs.start_ingest_stream(spark, str(tmp_path / job), str(tmp_path / f"{job}-work"), posts=posts, subscription=anything))
    found = [json.loads(r.value)["text"] for r in spark.read.parquet(posts.path).collect()]
    assert sorted(found) == ["#a", "#b", "#c", "#d", "#e"]
    # A retried micro-batch replaces its own messages only.
    again = jobs._IngestBatch(jobs.StreamPaths(str(tmp_path / "y-work")), 100, posts, anything)
    again(spark.read.parquet(str(tmp_path / "y")), 0)
    assert spark.read.parquet(posts.path).count() == 5


def test_load_posts_command(spark, tmp_path):
    land_lines(tmp_path / "feed", 0, [json.dumps({"id": 5, "text": "x"}), "bad"])
    assert main(["load-posts", str(tmp_path / "feed"), str(tmp_path / "table")]) == 0
    assert spark.read.parquet(str(tmp_path / "table")).count() == spark.read.parquet(str(tmp_path / "table-rejects")).count() == 1


def test_topics_and_boxes_on_the_command_line():
    assert commands.topic("kafka:a:1,b:2/posts") == Topic(servers="a:1,b:2", topic="posts")
    assert commands.topic("/data/posts") == Topic(path="/data/posts")
    assert commands.box("-1,2,3.5,4") == (-1, 2, 3.5, 4)
    for read, text in ((commands.topic, "kafka:posts"), (commands.box, "1,2,3")):
        with pytest.raises(Exception, match="expected"):
            read(text)
