"""Hot keys: one tag and one account holding a third of everything stay exact."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tagtrends.operators import counts, history, ranking, tokens
from tests.test_counts_and_history import brute_history


def _skewed_posts(n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # Made-up automated account: nearly the same text every time.
            text = f"Deal of the hour #megadeal #megadeal #megadeal https://deals.example/{i}"
        else:
            text = " ".join(f"#t{min(int(rnd.paretovariate(1.2)), 400)}" for _ in range(rnd.randint(1, 4)))
        rows.append((i, i // 40, text))
    return rows


def test_counts_and_board_with_a_hot_tag(spark):
    rows = _skewed_posts()
    df = spark.createDataFrame(rows, "post_id long, batch_id long, text string").repartition(6)
    truth = Counter(p for _, _, t in rows for p in t.split(" ") if p.startswith("#") and len(p) > 2)
    tags = tokens.hashtags(df, keep=("batch_id",))
    totals = {r.hashtag: r.frequency for r in counts.total_counts(tags).collect()}
    assert truth["#megadeal"] > sum(truth.values()) / 3
    assert totals == dict(truth)
    board = [(r.hashtag, r.frequency) for r in ranking.top_k(counts.total_counts(tags), "hashtag").collect()]
    assert board == sorted(truth.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    per_batch = counts.batch_counts(tags)
    assert per_batch.where(F.col("hashtag") == "#megadeal").agg(F.sum("frequency")).first()[0] == truth["#megadeal"]


def test_history_with_a_hot_tag(spark):
    rows = _skewed_posts(1200)
    pairs = [(b, p) for _, b, t in rows for p in t.split(" ") if p.startswith("#") and len(p) > 2]
    df = spark.createDataFrame(pairs, "batch_id long, hashtag string")
    got = sorted(tuple(r) for r in history.leaderboard_history(df, 0, 32, "hashtag", 10, 4).collect())
    assert got == brute_history(pairs, 0, 32, 10)
