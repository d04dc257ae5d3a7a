"""A board for every subscription, all from one running job.

Subscriptions are rows of a table: ``name, language, keyword, west, south, east, north``.
A post counts for each whose language, keyword and box match it, by the rules of
``tagtrends.operators.filters``.  Posts are not compared with every subscription.  They
meet on equal keys: the language, the square of the map, and how the keyword begins.

* Squares come in sizes of 1, 2, 4, ... degrees.  A box uses the size that is no smaller
  than itself, so it touches at most four squares.
* Of a keyword the first 1, 2, 4, ... characters are the key, as many as it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.config import HASHTAG, TOP_K
from tagtrends.functions.text import resolved_text, tags_of
from tagtrends.operators.ranking import top_k_per_group
from tagtrends.streaming.boards import with_checkpoint
from tagtrends.streaming.jobs import StreamPaths, set_trigger
from tagtrends.streaming.kept import KeptRows

_BOARDS = "name string, rank bigint, hashtag string, frequency bigint"


def _power_of_two(n: Column, up: bool) -> Column:
    exponent = F.log2(F.greatest(n, F.lit(1.0)))
    return F.pow(F.lit(2.0), F.ceil(exponent) if up else F.floor(exponent)).cast("int")


def keyed_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with their keys: one row for every square that the box touches."""
    word = F.lower("keyword")
    size = _power_of_two(F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south")), up=True)
    keyed = subscriptions.where("keyword != ''").select(
        "name", "language", "west", "south", "east", "north", word.alias("word"), size.alias("size"),
        F.substring(word, F.lit(1), _power_of_two(F.char_length(word).cast("double"), up=False)).alias("begins"))

    def squares(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / F.col("size")), F.floor(F.col(high) / F.col("size"))))
    return keyed.where("west <= east and south <= north").withColumn("x", squares("west", "east")).withColumn("y", squares("south", "north"))


def subscribed_tags(posts: DataFrame, keyed: DataFrame) -> DataFrame:
    """``name, hashtag`` for every hashtag of every post, for each subscription that matches the post.

    The sizes, the lengths and the first characters in use are looked up once.  There are about
    ten sizes, fewer lengths than the longest keyword has bits, and as many first characters as
    there are letters.
    """
    used = keyed.agg(F.collect_set("size").alias("sizes"), F.collect_set(F.char_length("begins")).alias("lengths"),
                     F.collect_set(F.substring("begins", 1, 1)).alias("firsts")).first()
    first = "".join(f"\\x{{{ord(c):x}}}" for c in sorted(used.firsts)) or "^\\x{0}-\\x{10ffff}"
    read = posts.select("lang", "lon", "lat", F.lower(resolved_text("text", "full_text")).alias("lowered"),
                        tags_of(resolved_text("text", "full_text"), HASHTAG).alias("tags"))
    read = read.where("lang is not null and abs(lon) < double('infinity') and abs(lat) < double('infinity') and size(tags) > 0")
    # A match of no width at every place where a keyword may begin; the group holds what stands there.
    begins = [F.regexp_extract_all("lowered", F.lit(f"(?s)(?=([{first}].{{{n - 1}}}))"), 1) for n in sorted(used.lengths)]
    squares = [F.struct(F.lit(n).alias("size"), F.floor(F.col("lon") / n).alias("x"), F.floor(F.col("lat") / n).alias("y")) for n in sorted(used.sizes)]
    if not begins:
        return read.where("false").select(F.lit("").alias("name"), F.explode("tags").alias("hashtag"))
    placed = read.withColumn("begins", F.explode(F.array_distinct(F.concat(*begins)))).select("*", F.inline(F.array(*squares)))
    met = placed.join(keyed.withColumnRenamed("language", "lang"), ["lang", "begins", "size", "x", "y"])
    met = met.where(F.col("lowered").contains(F.col("word")) & F.col("lon").between(F.col("west"), F.col("east"))
                    & F.col("lat").between(F.col("south"), F.col("north")))
    return met.select("name", F.explode("tags").alias("hashtag"))


class SubscriptionBoards:
    """``foreachBatch`` function: revise the boards of the subscriptions whose totals changed."""

    def __init__(self, path: str, k: int = TOP_K):
        def best(rows: DataFrame) -> DataFrame:
            # Totals only grow, so the largest is the current one.
            return top_k_per_group(rows.groupBy("name", "hashtag").agg(F.max("frequency").alias("frequency")), "name", k=k)
        self.boards = KeptRows(path, "name", _BOARDS, best)

    def __call__(self, changed: DataFrame, _: int) -> None:
        self.boards.merge(changed)


def start_subscription_boards(posts: DataFrame, subscriptions: DataFrame, paths: StreamPaths, k: int = TOP_K,
                              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the top k hashtags of every subscription up to date over a stream of flat posts.

    ``subscriptions`` should be a stored table, as every micro-batch reads it.  Those added
    to it are served from the next start on.
    """
    totals = subscribed_tags(posts, keyed_subscriptions(subscriptions)).groupBy("name", "hashtag").agg(F.count("*").alias("frequency"))
    writer = totals.writeStream.outputMode("update").foreachBatch(SubscriptionBoards(paths.out("boards"), k))
    return set_trigger(with_checkpoint(writer, paths.checkpoint), available_now, processing_time).start()


def subscription_boards(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every subscription's board as last stored: ``name, rank, hashtag, frequency``."""
    return SubscriptionBoards(paths.out("boards")).boards.read(spark)
