"""Ingest follows the subscription it is given, and parses each raw line once."""

from __future__ import annotations

import json
import re
from datetime import datetime

from tagtrends.operators.filters import Subscription
from tagtrends.operators.posts import accepted, parse_posts, rejects
from tagtrends.plans.ingest import classify, default_sinks, run_ingest
from tagtrends.plans.ingest import top_hashtags_from_raw
from tagtrends.streaming import jobs
from tests.test_plans import plan_of

# Made-up posts: (language, text, longitude, latitude).
POSTS = [("de", "Kaffee #berlin", 13.4, 52.5), ("de", "Tee #berlin", 13.4, 52.5), ("en", "Kaffee #berlin", 13.4, 52.5),
         ("de", "kaffee #paris", 2.3, 48.8), ("en", "coffee #sf", -122.4, 37.7)]
BERLIN = Subscription(languages=("de",), keywords=("kaffee",), boxes=((13.0, 52.3, 13.8, 52.7),))


def _lines(spark):
    docs = [json.dumps({"lang": lang, "text": text, "coordinates": {"coordinates": [x, y]}}) for lang, text, x, y in POSTS]
    return spark.createDataFrame([(i, datetime(2024, 1, 1), d) for i, d in enumerate(docs)],
                                 "line_id long, received_at timestamp, line string")


def test_ingest_takes_another_subscription(spark, tmp_path):
    lines = _lines(spark)
    assert [r.line_id for r in run_ingest(lines, default_sinks(spark, "berlin"), BERLIN).collect()] == [0]
    assert [r.line_id for r in run_ingest(lines, default_sinks(spark, "default")).collect()] == [4]
    lines.write.parquet(str(tmp_path / "feed"))
    streamed = jobs.run_ingest_stream(spark, str(tmp_path / "feed"), str(tmp_path / "work"), subscription=BERLIN)
    assert [r.line_id for r in streamed.collect()] == [0]


def test_filters_do_not_parse_lines_again(spark, sf001):
    lines = _lines(spark)
    for frame in (classify(lines), accepted(parse_posts(lines)), rejects(parse_posts(lines)), top_hashtags_from_raw(spark, sf001)):
        conditions = re.findall(r"^Condition : .*$", plan_of(frame), re.M)
        assert not any("from_json" in c for c in conditions)
