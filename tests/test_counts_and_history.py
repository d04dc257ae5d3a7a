"""Counts, progress milestones and board histories against brute force on made-up rows."""

from __future__ import annotations

import heapq
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtrends.functions.batches import batch_id
from tagtrends.operators import counts, history, ranking


def test_batch_id_is_epoch_minutes_in_any_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2026-03-02 00:00:59.999999 UTC' AS ts UNION ALL "
                   "SELECT TIMESTAMP '2026-03-02 00:01:00 UTC' UNION ALL SELECT TIMESTAMP '1969-12-31 23:59:30 UTC'")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(r.b for r in df.select(batch_id("ts").alias("b")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == [-1, 29540160, 29540161]
    assert results[0] == results[1] == results[2]


def brute_history(rows, first, last, k):
    """Rank every tag's running total after every batch."""
    by_batch = {}
    for b, tag in rows:
        by_batch.setdefault(b, []).append(tag)
    totals, out = {}, []
    for b in range(first, last + 1):
        for tag in by_batch.get(b, []):
            totals[tag] = totals.get(tag, 0) + 1
        top = heapq.nsmallest(k, totals.items(), key=lambda kv: (-kv[1], kv[0]))
        out.extend((b, i + 1, tag, f) for i, (tag, f) in enumerate(top))
    return sorted(out)


@pytest.mark.parametrize("seed,block,k", [(1, 5, 3), (2, 7, 2), (3, 1440, 3), (4, 3, 1), (5, 11, 4)])
def test_leaderboard_history_matches_brute_force(spark, seed, block, k):
    rnd = random.Random(seed)
    tags = [f"#t{i}" for i in range(12)] + ["#T0", "#t0,", "#ü", "#日本"]
    rows = []
    for b in range(100, 160):
        if rnd.random() < 0.3:
            continue  # idle batch
        for _ in range(rnd.randint(1, 6)):
            # A long-tailed choice: low indexes are hot.
            rows.append((b, tags[min(int(rnd.expovariate(0.35)), len(tags) - 1)]))
    df = spark.createDataFrame(rows, "batch_id long, hashtag string")
    first, last = 95, 170
    got = sorted(tuple(r) for r in history.leaderboard_history(df, first, last, "hashtag", k, block).collect())
    assert got == brute_history(rows, first, last, k)


def test_history_repeats_board_over_idle_batches(spark):
    # A five-batch script as stored batches, k = 2: a tie at the cut, a quiet tag, an idle batch.
    rows = [(1, "#aa"), (1, "#bb"), (1, "#aa"), (1, "#cc"), (2, "#cc"), (2, "#cc"), (2, "#dd"),
            (4, "#bb"), (4, "#bb"), (4, "#bb")]
    df = spark.createDataFrame(rows, "batch_id long, hashtag string")
    got = {}
    for r in history.leaderboard_history(df, 0, 4, "hashtag", 2, 2).collect():
        got.setdefault(r.batch_id, []).append((r.rank, r.hashtag, r.frequency))
    assert {b: sorted(v) for b, v in got.items()} == {
        1: [(1, "#aa", 2), (2, "#bb", 1)],
        2: [(1, "#cc", 3), (2, "#aa", 2)],
        3: [(1, "#cc", 3), (2, "#aa", 2)],
        4: [(1, "#bb", 4), (2, "#cc", 3)],
    }


@pytest.mark.parametrize("block", [3, 1440])
def test_forward_progress_matches_brute_force(spark, block):
    rnd = random.Random(7)
    per = [(b, rnd.randint(0, 90)) for b in range(50, 90) if rnd.random() < 0.8]
    per = [(b, n) for b, n in per if n > 0]
    df = spark.createDataFrame(per, "batch_id long, n_posts long")
    got = sorted(tuple(r) for r in counts.forward_progress(df, 100, block_batches=block).collect())
    want, total = [], 0
    for b, n in per:
        for m in range((total // 100 + 1) * 100, total + n + 1, 100):
            want.append((m, b))
        total += n
    assert got == want


def test_running_totals_end_at_total_counts(spark):
    rows = [(b, f"#t{(b * 7 + i) % 5}") for b in range(20) for i in range(b % 4)]
    tags = spark.createDataFrame(rows, "batch_id long, hashtag string")
    running = counts.running_counts(counts.batch_counts(tags))
    last = {r.hashtag: r.frequency for r in running.groupBy("hashtag").agg(
        F.max_by("frequency", "batch_id").alias("frequency")).collect()}
    totals = {r.hashtag: r.frequency for r in counts.total_counts(tags).collect()}
    assert last == totals


def test_top_k_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("#b", 2), ("#a", 2), ("#é", 2), ("#Z", 2), ("#c", 3)],
                               "hashtag string, frequency long")
    got = [(r.rank, r.hashtag) for r in ranking.top_k(df, "hashtag", 4).collect()]
    assert got == [(1, "#c"), (2, "#Z"), (3, "#a"), (4, "#b")]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["#a", "#b", "#c", "#d", "#é", "#B", "#a,"])),
                     max_size=60),
       k=st.integers(1, 4), block=st.integers(1, 9))
def test_history_property_matches_brute_force(spark, rows, k, block):
    if not rows:
        return
    df = spark.createDataFrame(rows, "batch_id long, hashtag string")
    first, last = min(b for b, _ in rows) - 2, max(b for b, _ in rows) + 3
    got = sorted(tuple(r) for r in history.leaderboard_history(df, first, last, "hashtag", k, block).collect())
    assert got == brute_history(rows, first, last, k)
