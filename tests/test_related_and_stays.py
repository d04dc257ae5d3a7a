"""Related hashtags, the hashtag catalogue and board stays against plain Python on made-up rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tagtrends.operators import stays
from tagtrends.plans import topics, trending
from tests.frames import duck

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def plain_stays(messages):
    """The stays of (partition, offset, time, payload) messages, one board after the other."""
    found, running = [], {}
    for partition, offset, time, value in sorted(messages, key=lambda m: m[:2]):
        try:
            board = json.loads(value, object_pairs_hook=list)
            assert value.lstrip()[:1] == b"{" and all(type(count) is int for _, count in board)
        except (ValueError, AssertionError):
            continue
        now = {}
        for rank, (tag, count) in enumerate(board, 1):
            first = running.get((partition, tag), (partition, tag, offset, offset, time, time, 0, rank, count))
            now[partition, tag] = (*first[:3], offset, first[4], time, first[6] + 1, min(first[7], rank), max(first[8], count))
        found += [stay for key, stay in running.items() if key not in now]
        running = now
    return sorted(found + list(running.values()))


def plain(rows):
    return sorted(tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in r) for r in rows)


@pytest.mark.parametrize("block", [1, 7, 10080])
def test_stays_do_not_depend_on_blocks(spark, block):
    draw = random.Random(3)
    values = [b"{}", b'{"#cut": 1', b"[]", b'{"#x": 1.5}'] + [json.dumps({f"#t{t}": draw.randrange(99) for t in draw.sample(range(5), 3)}).encode() for _ in range(9)]
    values.append(b'{"#t0": 5, "#t1": 4}')
    messages = [(partition, offset * (partition + 1), T0 + timedelta(seconds=offset), draw.choice(values + values[-1:] * 12)) for partition in (0, 1) for offset in range(60)]
    table = spark.createDataFrame(messages, "topic_partition int, msg_offset long, msg_ts timestamp, value binary").repartition(3)
    found = stays.board_stays(table, block).withColumns({c: F.to_timestamp_ntz(F.col(c).cast("string")) for c in ("entered_at", "last_seen_at")})
    assert plain(found.collect()) == plain_stays(messages)


def test_stays_of_a_whole_table(spark, sf001):
    messages = [(r.topic_partition, r.msg_offset, r.ts, bytes(r.value)) for r in topics.read_messages(spark, topics.results_topic(sf001)).withColumn("ts", F.unix_micros("msg_ts")).collect()]
    found = topics.board_stays(spark, sf001).withColumns({c: F.unix_micros(c) for c in ("entered_at", "last_seen_at")})
    assert plain(found.collect()) == plain_stays(messages)


def plain_totals(messages):
    """(partition, tag): runs and summed counts, board after board."""
    runs, before = {}, {}
    for partition, _, _, value in sorted(messages, key=lambda m: m[:2]):
        try:
            board = json.loads(value)
            assert isinstance(board, dict) and board and all(type(count) is int for count in board.values())
        except (ValueError, AssertionError):
            continue
        run, highest = before.get(partition, (0, 0))
        before[partition] = run, _ = run + (max(board.values()) < highest), max(board.values())
        for tag, count in board.items():
            own = runs.setdefault((partition, tag), {})
            own[run] = max(own.get(run, 0), count)
    return {(*key, len(own), sum(own.values())) for key, own in runs.items()}


@pytest.mark.parametrize("block", [1, 5, 10080])
def test_totals_go_on_after_restarts(spark, block):
    draw = random.Random(5)
    messages = [(partition, offset, T0, draw.choice([b"{}", b"{cut", *[json.dumps({f"#t{t}": offset % 17 * 9 + t for t in draw.sample(range(6), 3)}).encode()] * 5]))
                for partition in (0, 1) for offset in range(80)]
    table = spark.createDataFrame(messages, "topic_partition int, msg_offset long, msg_ts timestamp, value binary").repartition(3)
    assert set(map(tuple, stays.totals_across_restarts(table, block).collect())) == plain_totals(messages)


def test_totals_of_a_whole_table(spark, sf001):
    messages = [(r.topic_partition, r.msg_offset, None, bytes(r.value)) for r in topics.read_messages(spark, topics.results_topic(sf001)).collect()]
    assert set(map(tuple, topics.totals_across_restarts(spark, sf001).collect())) == plain_totals(messages)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_local_hashtags_match_reference_sql(spark, data_dir, name):
    if not (data_dir / name).exists():
        pytest.skip(f"{name} is absent")
    def digits(rows):
        return sorted((*r[:-1], round(r[-1], 6)) for r in rows)
    found = digits(trending.local_hashtags(spark, str(data_dir / name)).collect())
    assert found and found == digits(duck(data_dir / name).sql(trending.LOCAL_HASHTAGS_SQL).fetchall())
