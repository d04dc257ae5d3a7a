"""Jobs without reference SQL, checked against plain-Python brute force on whole tables."""

from __future__ import annotations

import heapq
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagtrends.functions import json as J
from tagtrends.plans import topics, trending


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return str(path)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _strict_object(raw):
    """The members of a payload that is one strict JSON object, in written order, else None."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8") if isinstance(raw, (bytes, bytearray)) else raw
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv,
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return pairs if isinstance(pairs, list) else None


def _board(raw):
    pairs = _strict_object(raw)
    if pairs is None or not all(isinstance(v, int) and not isinstance(v, bool) for _, v in pairs):
        return None
    return pairs


def _message_text(raw):
    pairs = _strict_object(raw)
    if pairs is None:
        return None
    text = dict(pairs).get("text")
    if isinstance(text, bool) or text is None:
        return None
    return json.dumps(text) if isinstance(text, (int, float)) else text


def test_decode_snapshots_and_series(spark, folder):
    rows = _table(folder, "board_messages")
    want, latest = Counter(), {}
    for r in rows:
        board = _board(r["value"])
        if board is None:
            continue
        for rank, (tag, freq) in enumerate(board, start=1):
            want[(r["topic_partition"], r["msg_offset"], rank, tag, freq)] += 1
        best = latest.get(r["topic_partition"])
        if best is None or r["msg_offset"] > best[0]:
            latest[r["topic_partition"]] = (r["msg_offset"], board)
    got = Counter(tuple(x) for x in topics.decode_snapshots(spark, folder).drop("msg_ts").collect())
    assert got == want
    per_part = {r.topic_partition: (r.msg_offset, list(zip(r.hashtags, r.counts)))
                for r in topics.latest_series_per_partition(spark, folder).collect()}
    assert per_part == {p: (o, [tuple(x) for x in b]) for p, (o, b) in latest.items()}
    series = [(list(r.hashtags), list(r.counts)) for r in topics.latest_series(spark, folder).collect()]
    if 0 in latest:
        assert series == [([t for t, _ in latest[0][1]], [c for _, c in latest[0][1]])]
    else:
        assert series == []


def test_replay_snapshots_match_brute_force(spark, folder):
    rows = _table(folder, "post_messages")
    by_batch, batches = {}, []
    for r in rows:
        b = int(r["msg_ts"].timestamp() * 1_000_000) // 60_000_000
        batches.append(b)
        text = _message_text(r["value"])
        if text is None:
            continue
        for piece in text.split(" "):
            if piece.startswith("#") and len(piece) > 2:
                by_batch.setdefault(b, []).append(piece)
    totals, want = Counter(), {}
    for b in range(min(batches), max(batches) + 1):
        totals.update(by_batch.get(b, []))
        if totals:
            top = heapq.nsmallest(10, totals.items(), key=lambda kv: (-kv[1], kv[0]))
            want[b] = [list(kv) for kv in top]
    got = {r.batch_id: [list(kv) for kv in json.loads(r.value, object_pairs_hook=lambda kv: kv)]
           for r in topics.replay_snapshots(spark, folder).collect()}
    assert got == want


def test_encoded_posts_decode_back(spark, folder):
    enc = trending.encode_posts(spark, folder)
    texts = trending.resolve_text(spark, folder).where(F.col("text").isNotNull())
    assert enc.count() == texts.count()
    back = Counter(r.t for r in enc.select(J.decode_text_message("value").alias("t")).collect())
    assert back == Counter(r.text for r in texts.collect())


def test_approx_distinct_within_five_percent(spark, folder):
    exact = trending.distinct_hashtags(spark, folder).first().n_distinct
    est = trending.approx_distinct_hashtags(spark, folder).first().estimate
    assert abs(est - exact) <= 0.05 * exact
