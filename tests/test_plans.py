"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from tagtrends.plans import ingest, trending


def plan_of(df) -> str:
    """The full formatted physical plan (what ``explain("formatted")`` prints)."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_is_partial_aggregate_and_top_k_without_python(spark, sf001):
    plan = plan_of(trending.top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Only the two text columns are read.
    assert "ReadSchema: struct<text:string,full_text:string>" in plan


def test_subscription_filters_reach_the_scan(spark, sf001):
    plan = plan_of(trending.top_hashtags_subscribed(spark, sf001))
    for pushed in ("EqualTo(lang,en)", "GreaterThanOrEqual(lon,-122.75)", "LessThanOrEqual(lat,37.8)"):
        assert pushed in plan


def test_per_batch_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(trending.batch_top_hashtags(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_raw_feed_is_parsed_in_the_jvm(spark, sf001):
    plan = plan_of(ingest.top_hashtags_from_raw(spark, sf001))
    assert "from_json" in plan and "EvalPython" not in plan


def test_no_job_plans_a_cross_join(spark, sf001):
    from tagtrends.__main__ import jobs
    for name, job in sorted(jobs().items()):
        plan = plan_of(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_history_limits_candidates_before_the_fold(spark, sf001):
    plan = plan_of(trending.leaderboard_history(spark, sf001))
    assert "WindowGroupLimit" in plan and "FlatMapGroupsInPandas" in plan
