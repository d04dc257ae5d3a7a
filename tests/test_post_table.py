"""The lasting table of posts: merging, deletions, repeated and interrupted loads, on made-up feed lines."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from tagtrends.sources import fs, post_table, sinks
from tests.frames import spark_rows

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
LATER = 1 << 50  # an id in another partition


def post(number, text, **more):
    return json.dumps({"id": number, "text": text, "created_at": "Mon Mar 02 01:30:00 +0100 2026", "user": {"id": 7, "screen_name": "sam"}, **more})


def delete(number):
    return json.dumps({"delete": {"status": {"id": number}}})


@pytest.fixture
def load(spark, tmp_path):
    table = str(tmp_path / "posts")

    def run(*lines):
        """Load (line id, minute of arrival, line) and return the table's texts."""
        rows = [(n, T0 + timedelta(minutes=minute), line) for n, minute, line in lines]
        post_table.load_feed(spark.createDataFrame(rows, "line_id long, received_at timestamp, line string"), table, f"{table}-rejects")
        return {r.post_id: r.text for r in post_table.read_posts(spark, table).collect()}
    run.table = table
    return run


def test_later_loads_merge_by_id_and_deletions_last(spark, load):
    first = [(1, 5, post(1, "second")), (2, 9, post(LATER, "far")), (3, 0, "{bad"), (4, 0, post("x", "no id")), (5, 1, delete(3)), (9, 5, post(1, "third"))]
    assert load(*first) == {1: "second", LATER: "far"}
    before = spark_rows(post_table.read_posts(spark, load.table))
    rejects = spark_rows(post_table.read_rejects(spark, f"{load.table}-rejects").select("line_id", "reject_reason"))
    assert rejects == {(3, "malformed"): 1, (4, "no_id"): 1, (5, "no_text"): 1}
    assert load(*first) == {1: "second", LATER: "far"}
    assert spark_rows(post_table.read_posts(spark, load.table)) == before
    assert post_table.read_rejects(spark, f"{load.table}-rejects").count() == 3
    # An earlier line of a known post, a post deleted before it came, a late delete notice, and a new post.
    assert load((10, 2, post(1, "first")), (11, 3, post(3, "gone")), (12, 99, delete(LATER)), (13, 9, post(4, "new"))) == {1: "first", 4: "new"}
    assert load(*first) == {1: "first", 4: "new"}


def test_values_come_whole_from_the_earliest_line(spark, load):
    load((1, 1, post(1, "kept", lang=None)), (2, 2, post(1, "other", lang="en", coordinates={"coordinates": [1.5, 2.5]})),
         (3, 1, post(2, "odd", created_at="yesterday", user=None)))
    rows = {r.post_id: r for r in post_table.read_posts(spark, load.table).collect()}
    assert (rows[1].lang, rows[1].lon, rows[1].user_id, rows[1].screen_name) == (None, None, 7, "sam")
    assert rows[1].created_at.astimezone(timezone.utc).isoformat() == "2026-03-02T00:30:00+00:00"
    assert (rows[2].created_at, rows[2].user_id) == (None, None)


def test_a_load_touches_only_partitions_of_its_posts(spark, load):
    load((1, 1, post(1, "a")), (2, 1, post(LATER, "b")))
    files = {part: spark.read.parquet(f"{load.table}/part={part}").inputFiles() for part in (0, 4)}
    load((3, 1, post(2, "c")))
    assert spark.read.parquet(f"{load.table}/part=4").inputFiles() == files[4]
    assert spark.read.parquet(f"{load.table}/part=0").inputFiles() != files[0]


def test_a_load_that_broke_off_is_completed(spark, load, monkeypatch):
    load((1, 1, post(1, "a")))
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "finish_replacing", lambda *_: None)
        load((2, 1, post(2, "b")))  # written aside, not yet in place
    assert post_table.read_posts(spark, load.table).count() == 1
    assert fs.exists(spark, f"{load.table}/_next/_SUCCESS")
    assert load((3, 1, post(3, "c"))) == {1: "a", 2: "b", 3: "c"}
    assert load() == {1: "a", 2: "b", 3: "c"}
