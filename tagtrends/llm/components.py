"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; the root is the smallest node it can reach.

    ``links`` has integer columns ``a`` and ``b``.  Each round points every node's
    larger neighbours, and then its smaller ones, to the smallest neighbour; the
    links end as stars after a number of rounds that grows with the logarithm of
    the nodes.  Links are never gathered in one task.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        pairs = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        stars = stored(pairs.select("link.*").where("a != b").distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
