"""Dashboard series from published boards, and the bounded-memory sketches."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tagtrends.operators import approx, snapshots

# Made-up published boards: (partition, offset, payload).
MESSAGES = [
    (0, 0, b'{"#a": 3, "#b": 1}'),
    (0, 1, b'{"#a": 4, "#c": 2}'),
    (0, 2, b'{"#a": 5, "#c"'),
    (0, 3, b'not a board'),
    (1, 0, b'{"#x": 9}'),
    (1, 1, b'{}'),
    (2, 0, b'{"#y": "1"}'),
]


def _msgs(spark):
    return spark.createDataFrame([(p, o, None, v) for p, o, v in MESSAGES],
                                 "topic_partition int, msg_offset long, msg_ts timestamp, value binary")


def test_latest_series_skips_invalid_boards(spark):
    got = snapshots.latest_series(_msgs(spark)).collect()
    assert [(r.hashtags, r.counts) for r in got] == [(["#a", "#c"], [4, 2])]


def test_latest_series_per_partition(spark):
    got = {r.topic_partition: (r.msg_offset, r.hashtags, r.counts)
           for r in snapshots.latest_series_per_partition(_msgs(spark)).collect()}
    assert got == {0: (1, ["#a", "#c"], [4, 2]), 1: (1, [], [])}


def test_decode_snapshots_skips_invalid_and_empty(spark):
    got = sorted(tuple(r) for r in snapshots.decode_snapshots(_msgs(spark)).drop("msg_ts").collect())
    assert got == [(0, 0, 1, "#a", 3), (0, 0, 2, "#b", 1), (0, 1, 1, "#a", 4), (0, 1, 2, "#c", 2),
                   (1, 0, 1, "#x", 9)]


def test_approx_top_meets_its_error_bound(spark):
    rnd = random.Random(3)
    tags = [f"#t{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    df = spark.createDataFrame([(t,) for t in tags], "hashtag string").repartition(6)
    eps = 0.01
    got = approx.approx_top(df, "hashtag", 10, eps).collect()
    truth = Counter(tags)
    n = len(tags)
    f10 = sorted(truth.values(), reverse=True)[9]
    assert len(got) == 10
    for r in got:
        assert truth[r.hashtag] <= r.frequency <= truth[r.hashtag] + eps * n
    reported = {r.hashtag for r in got}
    assert all(t in reported for t, f in truth.items() if f > f10 + eps * n)
    freqs = [(r.frequency, r.hashtag) for r in got]
    assert freqs == sorted(freqs, key=lambda x: (-x[0], x[1]))


def test_sketches_stay_bounded_and_merge(spark):
    df = spark.createDataFrame([(f"#u{i}",) for i in range(40000)] + [("#often",)] * 4000, "hashtag string").repartition(2)
    parts = [df.where(F.col("hashtag").endswith("1") == odd).agg(approx.sketch_of("hashtag", 0.1).alias("s")) for odd in (True, False)]
    merged = parts[0].unionByName(parts[1]).agg(approx.merged_sketch("s", 0.1).alias("s"))
    assert merged.select(F.length("s.sketch")).first()[0] < 5000
    (best,) = approx.top_of_sketch(merged, "s", k=1).collect()
    assert best.hashtag == "#often" and 4000 <= best.frequency <= 4000 + 0.1 * 44000


def test_approx_distinct_within_five_percent(spark):
    df = spark.createDataFrame([(f"#d{i % 3000}",) for i in range(20000)], "hashtag string")
    est = approx.approx_distinct(df).collect()[0].estimate
    assert abs(est - 3000) <= 0.05 * 3000
