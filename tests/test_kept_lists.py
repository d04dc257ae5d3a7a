"""Streams that keep lists and boards up to date, on made-up posts in files of one micro-batch each."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tagtrends.sources import sinks
from tagtrends.sources.topics import Topic
from tagtrends.streaming import archive, jobs, newest, subscriptions
from tagtrends.streaming.boards import final_board
from tests.test_streaming import land_messages

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
POSTS = "post_id long, created_at timestamp, received_at timestamp, screen_name string, lang string, lon double, lat double, text string, full_text string"


def land(spark, path, rows):
    spark.createDataFrame(rows, POSTS).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("seed", [1, 2])
def test_newest_posts_do_not_depend_on_arrival(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = []
    for received in range(60):
        text = " ".join(rng.choices(["#aa", "#bb", "#cc", "word"], k=3))
        rows.append((rng.randrange(12), T0 + timedelta(minutes=rng.randrange(6)), T0 + timedelta(hours=1, seconds=received), None, None, None, None, text, None))
    versions = {}
    for post, created, received, *_, text, _ in rows:
        for tag in {t for t in text.split() if t[0] == "#"}:
            best = versions.get((tag, post))
            if best is None or (created, -received.timestamp()) > (best[0], -best[1].timestamp()):
                versions[tag, post] = (created, received, text)
    lists = defaultdict(list)
    for (tag, post), (created, _, text) in versions.items():
        lists[tag].append((created, post, text))
    want = {(tag, rank, post, text) for tag, own in lists.items() for rank, (_, post, text) in enumerate(sorted(own, reverse=True)[:3], 1)}
    rng.shuffle(rows)
    src, paths = str(tmp_path / "posts"), jobs.StreamPaths(str(tmp_path / "work"))
    for start in range(0, 60, 20):  # each part is a run of its own on the same checkpoint
        land(spark, src, rows[start:start + 20] + rows[:2])
        jobs._run(newest.start_newest_posts(jobs.flat_post_stream(spark, src, POSTS, 1), paths, k=3))
    assert {(r.hashtag, r.rank, r.post_id, r.text) for r in newest.newest_posts(spark, paths).collect()} == want


def test_newest_posts_of_odd_rows(spark, tmp_path):
    """Texts, names and times may be missing, and a post may come again with another text."""
    def post(post_id, minute, received, text, full_text=None, name="ann"):
        created = None if minute is None else T0 + timedelta(minutes=minute)
        return (post_id, created, T0 + timedelta(hours=1, seconds=received), name, None, None, None, text, full_text)
    rows = [post(1, 0, 0, "#aa #aa #bb"), post(1, 0, 0, "#aa #aa #bb"), post(1, 0, 5, "#aa again"), post(1, 3, 9, "#bb newer"),
            post(2, 1, 1, None), post(3, 1, 2, ""), post(4, 2, 3, "#aa", "#bb #c", None), post(5, None, 4, "#aa"), post(None, 5, 4, "#aa")]
    spark.createDataFrame(rows, POSTS).write.parquet(str(tmp_path / "posts"))
    paths = jobs.StreamPaths(str(tmp_path / "work"))
    jobs._run(newest.start_newest_posts(jobs.flat_post_stream(spark, str(tmp_path / "posts"), POSTS, 100), paths))
    assert {(r.hashtag, r.rank, r.post_id, r.screen_name, r.text) for r in newest.newest_posts(spark, paths).collect()} == {
        ("#aa", 1, 1, "ann", "#aa #aa #bb"), ("#bb", 1, 1, "ann", "#bb newer"), ("#bb", 2, 4, None, "#bb #c")}


def test_newest_posts_read_a_micro_batch_once(spark, tmp_path, monkeypatch):
    land(spark, str(tmp_path / "posts"), [(1, T0, T0, None, None, None, None, "#aa #bb", None)])
    keep, merged = newest.NewestPosts(str(tmp_path / "lists")), []
    monkeypatch.setattr(keep.lists, "merge", merged.append)
    keep(spark.read.parquet(str(tmp_path / "posts")), 0)
    plan, parts = merged[0]._jdf.queryExecution().executedPlan().toString(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert plan.count("FileScan") == 1
    # Texts are repeated for their hashtags there, so the tasks are smaller.
    assert re.search(rf"hashpartitioning\(post_id#\d+L, {2 * parts}\)", plan)


def test_stored_lists_are_moved_once_to_merge_them(spark, tmp_path, monkeypatch):
    land(spark, str(tmp_path / "posts"), [(1, T0, T0, None, None, None, None, "#aa #bb", None)])
    keep, posts, written = newest.NewestPosts(str(tmp_path / "lists")), spark.read.parquet(str(tmp_path / "posts")), []
    keep(posts, 0)
    monkeypatch.setattr(sinks, "replace_parts", lambda rows, *_: written.append(rows))
    keep(posts, 1)
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(hashtag") == 1


def test_archive_is_added_once(spark, tmp_path):
    src, paths = tmp_path / "posts", jobs.StreamPaths(str(tmp_path / "work"))
    stored = spark.createDataFrame([("#old", 3), ("#aa", 2), ("#low", 1)], "hashtag string, frequency long")

    def run(totals, at=paths):
        tags = jobs.stream_tags(jobs.message_texts(spark, Topic(path=str(src)), 1))
        jobs._run(archive.start_from_archive(tags, totals, at, k=3))
        return [tuple(r) for r in final_board(spark, at.out("boards")).orderBy("rank").collect()]
    land_messages(src, 0, ["#aa #bb", "#aa"])
    assert run(stored) == [(1, "#aa", 4), (2, "#old", 3), (3, "#bb", 1)]
    land_messages(src, 1, ["#bb #bb", "#low"])
    assert run(stored) == [(1, "#aa", 4), (2, "#bb", 3), (3, "#old", 3)]
    # Without an archive the boards are those of the plain stream.
    plain = jobs.run_trending_stream(spark, Topic(path=str(src)), str(tmp_path / "plain"), k=3)
    assert run(stored.limit(0), jobs.StreamPaths(str(tmp_path / "empty"))) == [tuple(r) for r in plain.orderBy("rank").collect()]


def test_subscriptions_match_like_the_filters(spark, tmp_path):
    rng = random.Random(3)
    words = ["#ab", "##ab", "#abcd", "#ABé", "x#ab", "é😀é", "[a]", "plain", "#zz"]
    rows = [(i, T0, T0, None, rng.choice(["en", "es", None]), rng.choice([-1.0, -0.5, 0.0, 7.9, 120.0, None, float("nan")]), rng.choice([-3.0, 0.0, 8.0]),
             " ".join(rng.choices(words, k=3)), None) for i in range(120)]
    boxes = [(-1.0, -3.0, 0.0, 0.0), (-180.0, -90.0, 180.0, 90.0), (0.0, 0.0, 7.9, 8.0), (-1.0, 0.0, -1.0, 0.0)]
    subs = [(f"{keyword}/{lang}/{n}", lang, keyword, *box) for keyword in ("#ab", "#ABCD", "##a", "😀É", "[a", "ain", "b") for lang in ("en", "es") for n, box in enumerate(boxes)]
    counts = defaultdict(Counter)
    for _, _, _, _, lang, lon, lat, text, _ in rows:
        for name, language, keyword, west, south, east, north in subs:
            if lang == language and keyword.lower() in text.lower() and lon is not None and west <= lon <= east and south <= lat <= north:
                counts[name].update(t for t in text.split() if t[0] == "#")
    want = {(name, rank, tag, n) for name, own in counts.items() for rank, (tag, n) in enumerate(sorted(own.items(), key=lambda c: (-c[1], c[0]))[:2], 1)}
    table = str(tmp_path / "subscriptions")
    spark.createDataFrame(subs, "name string, language string, keyword string, west double, south double, east double, north double").write.parquet(table)
    src, paths = str(tmp_path / "posts"), jobs.StreamPaths(str(tmp_path / "work"))
    for start in (0, 60):
        land(spark, src, rows[start:start + 60])
        posts = jobs.flat_post_stream(spark, src, POSTS, 1)
        jobs._run(subscriptions.start_subscription_boards(posts, spark.read.parquet(table), paths, k=2))
    assert {tuple(r) for r in subscriptions.subscription_boards(spark, paths).collect()} == want
