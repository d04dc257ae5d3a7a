"""Ranking operators: global top-k, top-k per group, and SQL over the counts.

Ranking order everywhere: frequency descending, ties broken by the tag
ascending in code-point order (Spark's default binary string order, the same
as UTF-8 byte order); rank is the 1-based position.

A global top-k is ``orderBy(...).limit(k)``, which plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge, so no full sort or single-partition shuffle of
the counts happens.  Per-group top-k uses ``row_number() <= k``, for which
Spark adds a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.config import TOP_K

# The classic per-refresh statement over the counts table: frequency descending, limit 10.
TOP10_BY_FREQUENCY_SQL = "select hashtag, frequency from hashtags order by frequency desc limit 10"


def _order(key: str, freq: str):
    return [F.col(freq).desc(), F.col(key).asc()]


def top_k(counts: DataFrame, key: str = "hashtag", k: int = TOP_K, freq: str = "frequency") -> DataFrame:
    """The k largest counts with their rank: ``rank, key, frequency``."""
    best = counts.select(key, freq).orderBy(*_order(key, freq)).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(*_order(key, freq))
    return best.select(F.row_number().over(w).cast("bigint").alias("rank"), key,
                       F.col(freq).cast("bigint").alias(freq))


def top_k_per_group(counts: DataFrame, group: str, key: str = "hashtag", k: int = TOP_K,
                    freq: str = "frequency", keep: tuple[str, ...] = ()) -> DataFrame:
    """The k largest counts within each group: ``group, rank, key, frequency`` and the ``keep`` columns."""
    w = Window.partitionBy(group).orderBy(*_order(key, freq))
    ranked = counts.select(group, key, freq, *keep, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        group, F.col("rank").cast("bigint").alias("rank"), key, F.col(freq).cast("bigint").alias(freq), *keep)


def query_counts(counts: DataFrame, sql: str = TOP10_BY_FREQUENCY_SQL, view: str = "hashtags") -> DataFrame:
    """Expose ``counts`` as temporary view ``view`` and run ``sql`` on it."""
    counts.createOrReplaceTempView(view)
    return counts.sparkSession.sql(sql)
