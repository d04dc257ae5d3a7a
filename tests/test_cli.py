"""The command line finds every batch job and runs one."""

from __future__ import annotations

from tagtrends.__main__ import jobs, main


def test_jobs_are_the_public_table_jobs():
    found = jobs()
    assert {"top_hashtags", "leaderboard_history", "ingest_feed", "latest_series"} <= set(found)
    assert not any(name.startswith("_") for name in found)


def test_cli_writes_a_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_hashtags", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
