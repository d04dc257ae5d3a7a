"""Streaming jobs on made-up files, one file per micro-batch, with restarts."""

from __future__ import annotations

import json
import os
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tagtrends.plans.ingest import run_ingest, IngestSinks
from tagtrends.sources.topics import Topic
from tagtrends.streaming import jobs
from tagtrends.streaming.boards import final_board

T0 = time.time() - 10_000


def land_messages(folder: Path, batch: int, texts: list[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    n = len(texts)
    table = pa.table({
        "topic_partition": pa.array([0] * n, pa.int32()),
        "msg_offset": pa.array(range(batch * 100, batch * 100 + n), pa.int64()),
        "msg_ts": pa.array([0] * n, pa.timestamp("us", tz="UTC")),
        "value": pa.array([json.dumps({"text": t}).encode() for t in texts], pa.binary()),
    })
    path = folder / f"part-{batch:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (T0 + batch, T0 + batch))


def land_lines(folder: Path, batch: int, lines: list[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    n = len(lines)
    table = pa.table({
        "line_id": pa.array(range(batch * 100, batch * 100 + n), pa.int64()),
        "received_at": pa.array([(batch * 60 + i) * 1_000_000 for i in range(n)], pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines, pa.string()),
    })
    path = folder / f"part-{batch:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (T0 + batch, T0 + batch))


# A script of post texts per batch and the board (k = 2) after each: nothing while no
# tag exists, a tie at the cut, a quiet tag kept, a batch without tags.
SCRIPT = [
    (["C# only"], None),
    (["#aa #bb #aa", "#cc"], {"#aa": 2, "#bb": 1}),
    (["#cc #cc", "#dd"], {"#cc": 3, "#aa": 2}),
    (["#a"], {"#cc": 3, "#aa": 2}),
]
AFTER_RESTART = (["#bb #bb #bb"], {"#bb": 4, "#cc": 3})


def _published(spark, work):
    rows = jobs.boards_published(spark, work).collect()
    return {r.batch_id: list(json.loads(r.value).items()) for r in rows}


def _run_board(spark, src, work):
    paths = jobs.StreamPaths(work)
    texts = jobs.message_texts(spark, Topic(path=str(src)), 1)
    jobs._run(jobs.start_board_stream(jobs.stream_tags(texts), paths, "hashtag", 2))


def test_board_stream_script_with_restart(spark, tmp_path):
    src, work = tmp_path / "posts", str(tmp_path / "work")
    for b, (texts, _) in enumerate(SCRIPT):
        land_messages(src, b, texts)
    _run_board(spark, src, work)
    want = {b: list(board.items()) for b, (_, board) in enumerate(SCRIPT) if board is not None}
    assert _published(spark, work) == want
    # A restart finds the new file and resumes the totals.
    land_messages(src, len(SCRIPT), AFTER_RESTART[0])
    _run_board(spark, src, work)
    want[len(SCRIPT)] = list(AFTER_RESTART[1].items())
    assert _published(spark, work) == want
    # A restart without new input publishes nothing.
    _run_board(spark, src, work)
    assert _published(spark, work) == want
    final = [(r.rank, r.hashtag, r.frequency) for r in final_board(spark, f"{work}/boards").collect()]
    assert sorted(final) == [(1, "#bb", 4), (2, "#cc", 3)]


def test_running_and_batch_counts_agree_with_batch_totals(spark, tmp_path):
    src = tmp_path / "posts"
    all_texts = []
    for b, (texts, _) in enumerate(SCRIPT + [AFTER_RESTART]):
        land_messages(src, b, texts)
        all_texts.extend(texts)
    truth = Counter(t for text in all_texts for t in text.split(" ") if t.startswith("#") and len(t) > 2)
    running = jobs.run_running_counts(spark, Topic(path=str(src)), str(tmp_path / "run"), max_files_per_trigger=1)
    assert {r.hashtag: r.frequency for r in running.collect()} == dict(truth)
    per_batch = jobs.run_batch_counts(spark, Topic(path=str(src)), str(tmp_path / "bc"), max_files_per_trigger=1)
    summed = Counter()
    for r in per_batch.collect():
        summed[r.hashtag] += r.frequency
    assert summed == truth
    assert per_batch.groupBy("batch_id", "hashtag").count().where(F.col("count") > 1).count() == 0


def test_posts_per_batch_counts_every_message(spark, tmp_path):
    src = tmp_path / "posts"
    for b, (texts, _) in enumerate(SCRIPT):
        land_messages(src, b, texts)
    got = jobs.run_posts_per_batch(spark, Topic(path=str(src)), str(tmp_path / "w"),
                               max_files_per_trigger=1).collect()
    assert sorted((r.batch_id, r.n_posts) for r in got) == [(0, 1), (1, 2), (2, 2), (3, 1)]


# Made-up feed lines for the ingest stream.
LINES = [
    '{"text":"#in box","lang":"en","coordinates":{"coordinates":[-122.4,37.7]}}',
    '{"text":"no tag","lang":"en","coordinates":{"coordinates":[-122.4,37.7]}}',
    '{"text":"#far","lang":"en","coordinates":{"coordinates":[10.0,10.0]}}',
    '{bad',
    '{"delete":{"status":{"id":1}}}',
    '{"text":"cut…","extended_tweet":{"full_text":"#full text"},"lang":"en",'
    '"coordinates":{"coordinates":[-122.0,37.0]}}',
]


def test_ingest_stream_resumes_without_loss_or_repeat(spark, tmp_path):
    src, work = tmp_path / "feed", str(tmp_path / "work")
    land_lines(src, 0, LINES)
    land_lines(src, 1, LINES[:3])
    jobs._run(jobs.start_ingest_stream(spark, str(src), work, every=2, max_files_per_trigger=1))
    land_lines(src, 2, LINES)
    jobs._run(jobs.start_ingest_stream(spark, str(src), work, every=2, max_files_per_trigger=1))
    out = jobs.ingest_outputs(spark, work)
    stream_rows = sorted((r.line_id, r.text) for r in out["forwarded"].collect())
    batch_in = spark.read.parquet(str(src))
    sinks = IngestSinks(posts=Topic(path=str(tmp_path / "b/posts")), quarantine=str(tmp_path / "b/q"),
                        progress=str(tmp_path / "b/p"), staging=str(tmp_path / "b/s"))
    batch_rows = sorted((r.line_id, r.text) for r in run_ingest(batch_in, sinks).collect())
    assert stream_rows == batch_rows == [(0, "#in box"), (5, "#full text"), (100, "#in box"),
                                         (200, "#in box"), (205, "#full text")]
    assert sorted(r.line_id for r in out["quarantine"].collect()) == [3, 4, 203, 204]
    assert out["posts"].count() == 5
    marks = sorted((r.milestone, r.batch_id) for r in out["progress"].collect())
    assert marks == [(2, 0), (4, 2)]


def test_approx_stream_bounds(spark, tmp_path):
    src = tmp_path / "posts"
    truth = Counter()
    for b in range(4):
        texts = [" ".join(f"#h{(i * (b + 3)) % 23}" for i in range(j % 7 + 1)) + " #hot" for j in range(40)]
        land_messages(src, b, texts)
        for text in texts:
            truth.update(text.split(" "))
    eps = 0.1
    got = jobs.run_approx_trending_stream(spark, Topic(path=str(src)), str(tmp_path / "w"), 3, eps,
                                         max_files_per_trigger=1).collect()
    n = sum(truth.values())
    f3 = sorted(truth.values(), reverse=True)[2]
    assert len(got) == 3
    for r in got:
        assert truth[r.hashtag] <= r.frequency <= truth[r.hashtag] + eps * n
    reported = {r.hashtag for r in got}
    assert all(t in reported for t, f in truth.items() if f > f3 + eps * n)
