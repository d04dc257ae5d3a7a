"""Strict JSON parsing of feed lines, post messages and boards, against Python's json."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtrends.functions import json as J
from tagtrends.operators import posts, snapshots

# Made-up feed lines, including deliberately broken ones.
FEED_LINES = [
    '{"text":"a #bc"}',
    '{"text":"cut","extended_tweet":{"full_text":"full #tag"}}',
    '{"text":"#short","extended_tweet":{"full_text":"none"}}',
    '{"text":null,"extended_tweet":{"full_text":"#ok"}}',
    '{"extended_tweet":{"full_text":"#only"}}',
    '{"text":"#ab","extended_tweet":null}',
    '{"text":"#ab","extended_tweet":{}}',
    '{"text":"#ab","extended_tweet":{"full_text":null}}',
    '{"text":12}',
    '{"limit":{"track":5}}',
    '{"delete":{"status":{"id":1}}}',
    '{"text":null}',
    '{bad',
    "{'text':'#sq'}",
    '',
    '   ',
    '{"text":"x"} trailing',
    '{"text":"x"}{"text":"y"}',
    '[{"text":"in array"}]',
    '"just a string"',
    'null',
    '{"text":"raw\ttab"}',
    '{"text":"\\u00e9\\ud83d\\ude00 #t\\u00e4g"}',
    '{"text": "spaced" , "lang" : "en", "id": 2139538796738250752,'
    ' "coordinates": {"type": "Point", "coordinates": [-122.5, 36.9]}}',
    '{"text":"x","coordinates":null,"lang":"EN"}',
    '{"text":"#x","id":"not a number"}',
    '{"text":"#y","extended_tweet":"not an object"}',
    '{"text":"#z","coordinates":{"coordinates":"nowhere"},"lang":["en"]}',
    '{"text":true}',
    '{"text":"true"}',
    '{"text":{"a":"#b"},"extended_tweet":{"full_text":"#ok2"}}',
    '{"text":"[link] #x"}',
    '{"text":["#a"]}',
    '{"text":"#t","extended_tweet":{"full_text":false}}',
]


def _expected(line: str):
    try:
        doc = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    text = doc.get("text")
    et = doc.get("extended_tweet")
    full = et.get("full_text") if isinstance(et, dict) else None
    text, full = (v if isinstance(v, (str, int, float)) and not isinstance(v, bool) else None
                  for v in (text, full))
    if isinstance(text, (int, float)):
        text = json.dumps(text)
    resolved = full if full is not None else text
    return (None if resolved is not None else "no_text"), resolved


def test_parse_posts_matches_python_json(spark):
    lines = spark.createDataFrame(list(enumerate(FEED_LINES)), "line_id long, line string")
    got = {r.line_id: r for r in posts.parse_posts(lines).collect()}
    for i, line in enumerate(FEED_LINES):
        reason, resolved = _expected(line)
        assert got[i].reject_reason == reason, line
        assert got[i].resolved_text == resolved, line


def test_parse_posts_fields(spark):
    lines = spark.createDataFrame([(1, FEED_LINES[23])], "line_id long, line string")
    row = posts.parse_posts(lines).collect()[0]
    assert (row.post_id, row.lang, row.lon, row.lat) == (2139538796738250752, "en", -122.5, 36.9)


def test_reject_counts_sum_to_lines(spark):
    lines = spark.createDataFrame(list(enumerate(FEED_LINES)), "line_id long, line string")
    counts = {r.outcome: r.n_lines for r in posts.reject_counts(posts.parse_posts(lines)).collect()}
    assert sum(counts.values()) == len(FEED_LINES)
    assert set(counts) == {"accepted", "malformed", "no_text"}


# Made-up message payloads, including invalid bytes and cut-off values.
PAYLOADS = [
    (b'{"text": "a #b"}', "a #b"),
    (b'{"text": "x", "extra": [1, 2]}', "x"),
    (b'{"text": null}', None),
    (b'', None),
    (None, None),
    (b'{"text": "cut', None),
    (b'\xff\xfe{"text": "x"}', None),
    (b'{"text": "a\xffb"}', None),
    (b'{"text": 42}', "42"),
    (b'{"text": "\\ud83d\\ude00 \\u00fc"}', "\U0001F600 ü"),
    (b'not json', None),
    (b'{"text": "x"} tail', None),
    (b'{"text": false}', None),
    (b'{"text": "false"}', "false"),
    (b'{"text": {"inner": "#x"}}', None),
    (b'{"text": "{not an object} #x"}', "{not an object} #x"),
]


def test_decode_posts_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "msg_offset int, value binary")
    got = {r.msg_offset: r.text for r in posts.decode_posts(df, keep=("msg_offset",)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(PAYLOADS)}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=20))
def test_encode_decode_round_trip(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    enc = posts.encode_posts(df, keep=("id", "text"))
    back = {r.id: r.back for r in enc.select("id", J.decode_text_message("value").alias("back")).collect()}
    want = {i: t.encode("utf-8", "surrogatepass").decode("utf-8", "replace") for i, t in enumerate(texts)}
    assert back == want


BOARDS = [
    ('{"#b": 3, "#a": 3, "#c": 1}', [("#b", 3), ("#a", 3), ("#c", 1)]),
    ('{"#x": 1.5}', None),
    ('{"#x": "1"}', None),
    ('{}', []),
    ('{"#a": 1', None),
    ('[1, 2]', None),
    ('{"\\u00e9t\\u00e9": 2, "q\\"uote": 1}', [("été", 2), ('q"uote', 1)]),
]


def test_board_parsing_keeps_member_order(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BOARDS)], "i int, value string")
    got = {r.i: r.board for r in df.select("i", J.parse_board("value").alias("board")).collect()}
    for i, (_, want) in enumerate(BOARDS):
        if want is None:
            assert got[i] is None
        else:
            entries = df.where(F.col("i") == i).select(F.posexplode(J.parse_board("value"))).collect()
            assert [(r.key, r.value) for r in entries] == want


def test_snapshot_round_trip(spark):
    board = spark.createDataFrame(
        [(7, 1, "#zé", 5), (7, 2, '#q"', 5), (7, 3, "#a", 1), (8, 1, "#b", 9)],
        "batch_id long, rank long, hashtag string, frequency long")
    enc = snapshots.encode_snapshots(board)
    for r in enc.collect():
        assert list(json.loads(r.value).items()) == [
            (x.hashtag, x.frequency) for x in sorted(board.where(F.col("batch_id") == r.batch_id).collect(),
                                                     key=lambda x: x.rank)]
    msgs = enc.select(F.lit(0).alias("topic_partition"), F.col("batch_id").alias("msg_offset"),
                      F.lit(None).cast("timestamp").alias("msg_ts"), "value")
    back = snapshots.decode_snapshots(msgs).select(F.col("msg_offset").alias("batch_id"), "rank", "hashtag",
                                                   "frequency")
    assert sorted(back.collect()) == sorted(board.collect())


def test_text_after_the_object_is_rejected(spark):
    # Corrupted on purpose for the test: the extra text closes the array that the parser reads.
    rows = [('{"text":"#ab"}', "#ab"), ('{"text":"#ab"},{}] junk', None), ('{"text":"#ab"},{"_seal":1}]', None)]
    df = spark.createDataFrame([(v,) for v, _ in rows], "value string")
    got = df.select(J.decode_text_message(F.col("value").cast("binary")).alias("t"), J.is_json_object("value").alias("ok")).collect()
    assert [r["t"] for r in got] == [t for _, t in rows] and [r["ok"] for r in got] == [True, False, False]


def test_board_with_a_null_count_is_no_board(spark):
    df = spark.createDataFrame([('{"#a": null}',), ('{"#a": 2}',), ('{"#a": 2},{}] junk',), ("{}",)], "value string")
    assert [r[0] for r in df.select(J.parse_board("value")).collect()] == [None, {"#a": 2}, None, {}]
