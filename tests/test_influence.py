"""Influence of accounts against the same fixed point solved with numpy, on made-up posts and on a whole table."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtrends.operators import influence
from tagtrends.plans import trending
from tagtrends.sources.tables import flat_posts

POSTS = "post_id long, received_at timestamp, screen_name string, text string, full_text string"


def solved(posts):
    """Account to (accounts that link to it, score) for rows of POSTS, as a system of linear equations."""
    first = {}
    for post in sorted(posts, key=lambda p: p[1]):
        first.setdefault(post[0], post)
    weight, accounts = defaultdict(int), set()
    for _, _, name, text, full in first.values():
        if name is None:
            continue
        pieces = [p for p in (full if full is not None else text or "").split(" ") if p.startswith("@") and len(p) > 2]
        named = {re.match("@([A-Za-z0-9_]*)", p)[1].lower() for p in pieces} - {""}
        accounts |= named | {name.lower()}
        for other in named - {name.lower()}:
            weight[name.lower(), other] += 1
    order = {a: i for i, a in enumerate(sorted(accounts))}
    links = np.zeros((len(order), len(order)))
    for (a, b), n in weight.items():
        links[order[b], order[a]] = n
    given = links.sum(axis=0)
    handed = np.where(given > 0, links / np.maximum(given, 1), 1 / max(len(order), 1))
    score = np.linalg.solve(np.eye(len(order)) - 0.85 * handed, np.full(len(order), 0.15 / max(len(order), 1)))
    return {a: (int((links[i] > 0).sum()), score[i]) for a, i in order.items()}


def check(df, posts):
    assert df.columns == ["account", "mentioned_by", "score"]
    got, want = {r.account: (r.mentioned_by, r.score) for r in df.collect()}, solved(posts)
    assert got.keys() == want.keys()
    for account, (by, score) in want.items():
        assert got[account] == (by, pytest.approx(score, rel=1e-7)), account


@pytest.mark.parametrize("texts", [
    [("a", "@bb hi"), ("BB", "@A1 @bb"), ("A1", "x @BB: @BB @c @d1"), ("A1", "@d1 @d1"), ("c", None), (None, "@lost")],
    [("a", "@@ @- @é1")],
    [],
])
def test_scores_solve_the_equations(spark, tmp_path, texts):
    start = datetime(2026, 3, 2)
    posts = [(i, start, name, text, None) for i, (name, text) in enumerate(texts)]
    # A later delivery of the first post says something else and does not count.
    posts += [(0, start + timedelta(hours=1), "late", "@later", None)] if posts else []
    spark.createDataFrame(posts, POSTS).write.parquet(str(tmp_path / "flat_posts.parquet"))
    check(trending.influential_accounts(spark, str(tmp_path)), posts)


def test_whole_table(spark, sf001):
    posts = flat_posts(spark, sf001).select("post_id", F.unix_micros("received_at"), "screen_name", "text", "full_text").collect()
    check(trending.influential_accounts(spark, sf001), [tuple(p) for p in posts])


def test_scores_do_not_pass_through_the_driver(spark):
    accounts = spark.createDataFrame([("a",), ("b",), ("c",)], "account string")
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1)], "source string, target string, posts long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # a broadcast fails
    try:
        scores = {r.account: r.score for r in influence.influence(accounts, links).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert scores == pytest.approx(dict.fromkeys("abc", 1 / 3))
