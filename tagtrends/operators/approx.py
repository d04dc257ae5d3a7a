"""Bounded-memory sketches: distinct-tag estimate and heavy-hitter top-k.

Distinct tags use Spark's HyperLogLog++ (``approx_count_distinct``).  The approximate
top-k uses Spark's frequent-items sketches (``approx_top_k``), which tasks build over
their own rows and which merge into one.  A sketch with room for m counters overstates
a total by at most 3.5 / m of all occurrences and never understates it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.config import TOP_K
from tagtrends.operators.ranking import top_k

DEFAULT_EPSILON = 0.001


def items_for(epsilon: float) -> int:
    """Tags a sketch has to track so that no total is overstated by more than epsilon of all occurrences.

    Spark gives a sketch at least 4/3 as many counters as items, rounded up to a power of two.
    """
    return math.ceil(0.75 * 3.5 / epsilon)


def approx_distinct(tags: DataFrame, key: str = "hashtag", rsd: float = 0.01) -> DataFrame:
    """One row: ``estimate`` of the number of distinct values of ``key``."""
    return tags.agg(F.approx_count_distinct(key, rsd).cast("double").alias("estimate"))


def sketch_of(key: str, epsilon: float = DEFAULT_EPSILON) -> Column:
    """Aggregate: a mergeable sketch of the most frequent values of ``key``."""
    return F.expr(f"approx_top_k_accumulate(`{key}`, {items_for(epsilon)})")


def merged_sketch(sketch: str, epsilon: float = DEFAULT_EPSILON) -> Column:
    """Aggregate: one sketch for all that the column holds."""
    return F.expr(f"approx_top_k_combine(`{sketch}`, {items_for(epsilon)})")


def top_of_sketch(sketches: DataFrame, sketch: str, key: str = "hashtag", k: int = TOP_K) -> DataFrame:
    """The k most frequent values of a sketch: ``rank, key, frequency``."""
    best = sketches.select(F.expr(f"inline(approx_top_k_estimate(`{sketch}`, {k}))").alias(key, "frequency"))
    return top_k(best, key, k)


def approx_top(tags: DataFrame, key: str = "hashtag", k: int = TOP_K,
               epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """Top k by estimated frequency: ``rank, key, frequency`` with f <= e <= f + epsilon*N."""
    return top_of_sketch(tags.agg(sketch_of(key, epsilon).alias("sketch")), "sketch", key, k)
