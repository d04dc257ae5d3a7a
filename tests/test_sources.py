"""Topic readers and writers: Kafka options, folder round trips, snapshot replacement."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tagtrends.sources import sinks
from tagtrends.sources.topics import Topic, kafka_read_options, kafka_write_options, read_snapshots, read_topic
from tagtrends.streaming.boards import BoardPublisher, final_board, guard_batch


def test_kafka_options():
    t = Topic(servers="broker:9092", topic="boards")
    assert kafka_read_options(t) == {"kafka.bootstrap.servers": "broker:9092", "startingOffsets": "earliest",
                                     "subscribe": "boards"}
    assigned = kafka_read_options(t, partitions=[0])
    assert json.loads(assigned["assign"]) == {"boards": [0]} and "subscribe" not in assigned
    assert kafka_write_options(t) == {"kafka.bootstrap.servers": "broker:9092", "topic": "boards"}
    with pytest.raises(ValueError):
        kafka_read_options(Topic(path="/x"))


def test_posts_folder_is_append_only(spark, tmp_path):
    topic = Topic(path=str(tmp_path / "posts"))
    msgs = spark.createDataFrame([(b'{"text":"#a"}',), (b'{"text":"#b"}',)], "value binary")
    sinks.write_posts(msgs, topic)
    sinks.write_posts(msgs, topic)
    back = read_topic(spark, topic)
    assert back.count() == 4 and back.where(F.col("topic_partition").isNotNull()).count() == 0


def test_rewritten_snapshot_replaces_only_its_batch(spark, tmp_path):
    topic = Topic(path=str(tmp_path / "results"))
    first = spark.createDataFrame([(1, '{"#a":1}'), (2, '{"#a":2}'), (5000, '{"#z":1}')], "batch_id long, value string")
    sinks.write_snapshots(first, topic)
    sinks.write_snapshots(spark.createDataFrame([(2, '{"#b":3}')], "batch_id long, value string"), topic)
    sinks.write_snapshots(spark.createDataFrame([(2, '{"#b":3}')], "batch_id long, value string"), topic)
    got = {r.batch_id: r.value for r in sinks.read_keyed(spark, topic.path).collect()}
    assert got == {1: '{"#a":1}', 2: '{"#b":3}', 5000: '{"#z":1}'}


def test_read_snapshots_partition_zero(spark, tmp_path):
    path = str(tmp_path / "boards")
    spark.createDataFrame([(0, 0, None, b'{"#a":1}'), (1, 0, None, b'{"#b":1}'), (0, 1, None, b'{}')],
                          "topic_partition int, msg_offset long, msg_ts timestamp, value binary").write.parquet(path)
    got = sorted((r.batch_id, r.value) for r in read_snapshots(spark, Topic(path=path)).collect())
    assert got == [(0, '{"#a":1}'), (1, '{}')]


def test_guard_batch_policies(spark):
    def broken(df, batch_id):
        raise RuntimeError("made-up failure for the test")
    df = spark.range(1)
    guard_batch(broken, "skip")(df, 3)
    with pytest.raises(RuntimeError):
        guard_batch(broken)(df, 3)


def test_feed_text_files_read_and_parse(spark, tmp_path):
    from tagtrends.operators.posts import parse_posts
    from tagtrends.sources.topics import read_feed_text
    # Made-up landed feed lines, one broken.
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "part-0.json").write_text('{"text":"#a b"}\n\n{bad\n{"limit":{"track":1}}\n')
    lines = read_feed_text(spark, str(tmp_path / "feed"))
    assert lines.count() == 4 and lines.where(F.col("received_at").isNull()).count() == 0
    parsed = parse_posts(lines.withColumnRenamed("value", "line"), keep=())
    got = sorted((r.reject_reason or "", r.resolved_text or "") for r in parsed.collect())
    assert got == [("", "#a b"), ("malformed", ""), ("malformed", ""), ("no_text", "")]
    stream = read_feed_text(spark, str(tmp_path / "feed"), streaming=True)
    assert stream.isStreaming and "received_at" in stream.columns


def test_kafka_starting_offsets():
    t = Topic(servers="broker:9092", topic="posts", options={"maxOffsetsPerTrigger": "100000"})
    opts = kafka_read_options(t, starting="latest")
    assert opts["startingOffsets"] == "latest" and opts["maxOffsetsPerTrigger"] == "100000"


def test_snapshots_go_to_partition_zero_in_batch_order(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "batch_id bigint, value string")
    assert [(r["partition"], bytes(r["value"])) for r in sinks.in_batch_order(rows).collect()] == [(0, b"a"), (0, b"b"), (0, b"c")]


def test_a_folder_without_snapshots_reads_as_empty(spark, tmp_path):
    assert sinks.read_keyed(spark, str(tmp_path / "none")).count() == 0


def test_skipped_publish_keeps_the_totals(spark, tmp_path, monkeypatch):
    publisher = BoardPublisher(str(tmp_path / "boards"), results=Topic(path=str(tmp_path / "results")), on_error="skip")
    totals = lambda *rows: spark.createDataFrame(rows, "hashtag string, frequency bigint")
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "write_snapshots", lambda *a, **k: 1 / 0)
        publisher(totals(("#bb", 3)), 0)
    restarted = BoardPublisher(str(tmp_path / "boards"), results=Topic(path=str(tmp_path / "results")), on_error="skip")
    restarted(totals(("#aa", 1)), 1)
    assert {r["hashtag"]: r["frequency"] for r in final_board(spark, str(tmp_path / "boards")).collect()} == {"#bb": 3, "#aa": 1}
    assert sinks.read_keyed(spark, str(tmp_path / "results")).count() == 1
