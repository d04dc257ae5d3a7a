"""The tag rule, the tokenizer and the subscription filters on made-up posts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagtrends.operators import filters, tokens

TOKEN_CASES = [
    ("#ab #ab", ["#ab", "#ab"]),
    ("# #a #ab", ["#ab"]),
    ("#Spark #spark", ["#Spark", "#spark"]),
    ("#spark, #spark!", ["#spark,", "#spark!"]),
    ("a  #ab ", ["#ab"]),
    ("x\n#ab", []),
    ("#ab\n#cd", ["#ab\n#cd"]),
    ("#ab\t#cd", ["#ab\t#cd"]),
    ("#ab#cd", ["#ab#cd"]),
    ("C# (#ab)", []),
    ("### #12", ["###", "#12"]),
    ("#😀 #😀😀", ["#😀😀"]),
    ("#日本 ＃日本", ["#日本"]),
    ("#ab #cd", ["#ab #cd"]),
    ("​#ab #cd", ["#cd"]),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def token_posts(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id int, text string")


def test_tag_rule_cases(token_posts):
    got = {r.id: r.hashtags for r in tokens.post_tags(token_posts, keep=("id",)).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == want, TOKEN_CASES[i]


def test_extract_tags_counts_repeats(token_posts):
    rows = tokens.hashtags(token_posts, keep=("id",)).collect()
    assert sum(len(want) for _, want in TOKEN_CASES) == len(rows)


def test_tokenize_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, ""), (3, None), (4, " ")], "id int, text string")
    got = sorted((r.id, r.pos, r.token) for r in tokens.tokenize(df, keep=("id",)).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (2, 0, ""), (4, 0, ""), (4, 1, "")]


def test_mentions_keep_punctuation(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame([("RT @name: hi @Name @name, a@b.example @x",)], "text string")
    got = [r.mention for r in tokens.mentions(df).collect()]
    assert got == ["@name:", "@Name", "@name,"]


SUBSCRIPTION_CASES = [
    # lang, text, lon, lat, all, any
    ("en", "#inside", -122.4, 37.7, True, True),
    ("en", "#corner", -122.75, 36.8, True, True),
    ("en", "#edge", -121.75, 37.8, True, True),
    ("en", "#outside", -122.76, 37.0, False, True),
    ("en", "#nowhere", None, None, False, True),
    ("en", "plain", -122.4, 37.7, False, True),
    ("en", "plain", None, None, False, False),
    ("fr", "#inside", -122.4, 37.7, False, False),
    ("EN", "#inside", -122.4, 37.7, False, False),
    ("en-GB", "#inside", -122.4, 37.7, False, False),
    (None, "#inside", -122.4, 37.7, False, False),
    ("en", None, -122.4, 37.7, False, True),
    ("en", "C#", -122.4, 37.7, True, True),
    ("en", "＃wide", -122.4, 37.7, False, True),
]


@pytest.fixture(scope="module")
def sub_posts(spark):
    rows = [(i, lang, text, None, lon, lat) for i, (lang, text, lon, lat, _, _) in enumerate(SUBSCRIPTION_CASES)]
    return spark.createDataFrame(rows, "id int, lang string, text string, full_text string, lon double, lat double")


@pytest.mark.parametrize("match,col", [("all", 4), ("any", 5)])
def test_subscription_cases(sub_posts, match, col):
    kept = {r.id for r in filters.filter_subscription(sub_posts, match=match).collect()}
    want = {i for i, case in enumerate(SUBSCRIPTION_CASES) if case[col]}
    assert kept == want


def test_empty_criteria_keep_everything(sub_posts):
    assert filters.filter_subscription(sub_posts, [], [], []).count() == sub_posts.count()
    assert filters.filter_language(sub_posts, []).count() == sub_posts.count()
    assert filters.filter_bbox(sub_posts, []).count() == sub_posts.count()


def test_keywords_ignore_case(spark):
    df = spark.createDataFrame([(1, "Big SALE", None), (2, "cut…", "full sale"), (3, "none", None)],
                               "id int, text string, full_text string")
    kept = sorted(r.id for r in filters.filter_keywords(df, ["sale"]).collect())
    assert kept == [1, 2]


def test_marker_filter_keeps_hashtag_counts(sub_posts):
    all_tags = tokens.hashtags(sub_posts.select(F.coalesce("full_text", "text").alias("text")))
    kept = filters.filter_has_marker(sub_posts)
    kept_tags = tokens.hashtags(kept.select(F.coalesce("full_text", "text").alias("text")))
    assert sorted(all_tags.collect()) == sorted(kept_tags.collect())
