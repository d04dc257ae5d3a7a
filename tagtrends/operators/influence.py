"""Which accounts carry weight: being mentioned by much-mentioned accounts counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tagtrends.session import cut_lineage, new_work_dir

# The part of its score that an account hands on; the rest is shared by all.
HANDED_ON = 0.85

# Scores are final when a round changes none by more than this part of itself.
TOLERANCE = 1e-9


def account_links(posts: DataFrame, author: str = "author", named: str = "named") -> DataFrame:
    """``source, target, posts``: how many posts of one account name another; posts have one row each."""
    pairs = posts.select(F.col(author).alias("source"), F.explode(F.array_distinct(named)).alias("target"))
    return pairs.where("source != target").groupBy("source", "target").agg(F.count("*").alias("posts"))


def influence(accounts: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``account, mentioned_by, score``; scores sum to 1.

    ``accounts`` holds each account once.  An account hands 0.85 of its score to those it
    links to, by the number of posts, or to all equally if it has no links; what is left
    is shared by all.  Each round is one join and one sum over the links and is stored, so a
    lost executor repeats one round at most.  The error shrinks by 0.85 a round or faster.
    The joins sort both sides: a broadcast would send the scores through the driver every round.
    """
    spark = accounts.sparkSession
    given = links.groupBy("source").agg(F.sum("posts").alias("given"))
    shares = cut_lineage(links.join(given.hint("merge"), "source").select(F.col("source").alias("account"), "target", (F.col("posts") / F.col("given")).alias("share")))
    mentioned = shares.groupBy(F.col("target").alias("account")).agg(F.count("*").alias("mentioned_by"))
    state = cut_lineage(accounts.select("account").join(mentioned.hint("merge"), "account", "left").select(
        "account", F.coalesce("mentioned_by", F.lit(0)).cast("bigint").alias("mentioned_by"), F.lit(0.0).alias("received")))
    n, total, work = state.count(), 0.0, new_work_dir(spark, "influence")
    moved, turn = n > 0, 0
    while moved:
        scored = state.withColumn("score", _score(total, n))
        handed = scored.join(shares.hint("merge"), "account").select(F.col("target").alias("account"), (F.col("score") * F.col("share")).alias("received"))
        held = scored.select("account", F.lit(0.0).alias("received"), "mentioned_by", "score")
        summed = handed.unionByName(held, allowMissingColumns=True).groupBy("account").agg(
            F.sum("received").alias("received"), F.max("mentioned_by").alias("mentioned_by"), F.max("score").alias("before"))
        seen = Observation(f"influence_{turn}")
        # All scores get the same rest, which is only known when the round is over: the change of
        # what an account received and the change of the sum bound the change of its score.
        change = F.abs(HANDED_ON * F.col("received") - (F.col("before") - F.lit((1 - HANDED_ON * total) / n))) / F.col("before")
        summed.observe(seen, F.sum("received").alias("total"), F.max(change).alias("change")).drop("before").write.parquet(f"{work}/{turn}")
        state = spark.read.schema("account string, received double, mentioned_by bigint").parquet(f"{work}/{turn}")
        moved = seen.get["change"] > tolerance or abs(seen.get["total"] - total) > tolerance
        total, turn = seen.get["total"], turn + 1
    return state.select("account", "mentioned_by", _score(total, max(n, 1)).alias("score"))


def _score(total: float, n: int):
    return HANDED_ON * F.col("received") + F.lit((1 - HANDED_ON * total) / n)
