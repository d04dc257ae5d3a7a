"""Mixing sources to target weights.

The documents of a source are dealt by hash into blocks.  A source's target
says how often it is read: whole passes over its blocks first, then as many
blocks of one more pass as the rest needs.  Of the last block, those documents
are read that together come nearest to the rest, the largest first.  Documents
are never cut, so a source misses its target by less than the smallest document
left out of that block.

A multivariate-hypergeometric splitting tree then divides these block quotas
among the output shards.  Each node splits its quotas between its two halves
as drawing blocks without replacement would, from a seed of its own, so every
task can find the quotas of its shards by itself and all tasks agree.  A shard
owns a range of each source's permuted blocks; the ranges of all shards are
disjoint and cover everything.  Rows are shuffled within their shard only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.llm.store import row_in_table, stored

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (3.0, 1.0, 2.0)

BLOCK_WORDS = 1 << 16
# Bounds the rows that a window over one source's blocks sorts; above it, blocks grow instead.
MOST_BLOCKS = 1 << 16
SHARD_BLOCKS = 64
# Blocks whose readings are sent to all tasks; with more, documents are shuffled to them.
BROADCAST_BLOCKS = 1 << 19
SEED = 7

SOURCE_COLUMNS = pa.schema({"id": pa.int32(), "name": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "blocks": pa.int32()})


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 3, 1, 2, repeating, over the sources in code-point order, null last."""
    ranked = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: CYCLE[i % len(CYCLE)] for i, s in enumerate(ranked)}


def shared_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Divide ``share`` times all sizes by weight; what exceeds ``most`` times a source's size is shared again."""
    targets = {s: 0.0 for s in sizes}
    left, open_sources = share * sum(sizes.values()), [s for s in sizes if weights.get(s, 0) > 0]
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if left * weights[s] / weight > most * sizes[s]]
        for s in full or open_sources:
            targets[s] = most * float(sizes[s]) if full else left * weights[s] / weight
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in set(full)]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """Which blocks of a table a mix reads: its size follows the blocks, not the documents.

    ``sources`` has one row per source: ``id, name, source_size, target, blocks``.
    ``readings`` has one row per block that is read: ``id, block, takes``, with one entry
    per reading: ``pass, shard`` and, where it reads only some documents, their ``rows``.
    """

    sources: DataFrame
    readings: DataFrame
    key: str
    source: str
    seed: int

    def documents(self, docs: DataFrame, *columns: Column) -> DataFrame:
        """``row, place, block`` of every row of the table, with its source's columns and further ones."""
        rows = docs.select(row_in_table(docs).alias("row"), docs[f"`{self.source}`"].cast("string").alias("own_source"),
                           F.xxhash64(F.lit(self.seed), docs[f"`{self.key}`"].cast("string")).alias("place"), *columns)
        return rows.join(self.sources, F.col("own_source").eqNullSafe(F.col("name"))).drop("own_source", "name").withColumn("block", F.expr("cast(pmod(place, blocks) as int)"))


def mix_plan(docs: DataFrame, weights: Callable[[list[str | None]], Mapping[str | None, float]] = cyclic_weights,
             share: float = 1.5, most: float = 2.0, text: str = "text", source: str = "source", key: str = "doc_id",
             seed: int = SEED) -> MixPlan:
    """Plan a mix of a stored table whose sources have ``share`` times all words by weight.

    ``weights`` maps the list of source names, null included, to weights; its result
    lives on the driver, one number per source.  A null text has no words.  No row is read
    more than ``ceil(most)`` times.  Reruns give the same plan.  An empty table has none.
    """
    spark = docs.sparkSession
    size = word_count(docs[f"`{text}`"]).alias("size")
    total = {r["source"]: r["size"] for r in docs.groupBy(docs[f"`{source}`"].cast("string").alias("source")).agg(F.sum(size).alias("size")).collect()}
    targets = shared_targets(total, weights(list(total)), share, most)
    ranked = sorted(total, key=lambda s: (s is None, s or ""))
    table = [{"id": i, "name": s, "source_size": total[s], "target": targets[s], "blocks": min(MOST_BLOCKS, max(1, -(-total[s] // BLOCK_WORDS)))} for i, s in enumerate(ranked)]
    # An Arrow table reaches Spark as it is; a list of rows would take Python workers of another kind, which stay for a minute.
    sources = spark.createDataFrame(pa.Table.from_pylist(table, SOURCE_COLUMNS))
    plan = MixPlan(sources, spark.range(0), key, source, seed)
    placed = stored(plan.documents(docs, size), "sizes").withColumn("quota", F.round("target").cast("long"))

    # The blocks each pass reads, in that pass's order, with the words wanted of each.
    order = Window.partitionBy("id", "pass").orderBy("turn", "block")
    reads = (placed.where("source_size > 0").groupBy("id", "block", "source_size", "quota").agg(F.sum("size").alias("words"))
             .withColumn("pass", F.explode(F.expr("sequence(0, cast(quota div source_size as int))")))
             .withColumn("turn", F.xxhash64(F.lit(seed), "block", "pass"))
             .withColumn("before", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
             .withColumn("wanted", F.expr("quota - pass * source_size - before")).where("wanted > 0 and words > 0")
             .withColumn("position", F.row_number().over(Window.partitionBy("id").orderBy("pass", "turn", "block")) - 1)
             .select("id", "block", "pass", "position", "words", "wanted"))
    reads = stored(reads, "reads")
    partly = placed.join(reads.where("wanted < words").select("id", "block", "pass", "wanted"), ["id", "block"])
    chosen = partly.select("id", "block", "pass", "wanted", "row", "place", "size").groupBy("id").applyInPandas(_choose, "id int, block int, pass int, rows array<long>")

    counts = {r["id"]: r["count"] for r in reads.groupBy("id").count().collect()}
    quotas = np.array([counts.get(i, 0) for i in range(len(table))], np.int64)
    shards = split_quotas(spark, quotas, max(1, -(-int(quotas.sum()) // SHARD_BLOCKS)), seed)
    owned = shards.withColumn("position", F.explode(F.expr("sequence(first, first + blocks - 1)"))).select("id", "position", "shard")
    readings = reads.join(owned, ["id", "position"]).join(chosen, ["id", "block", "pass"], "left").groupBy("id", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard", "rows"))).alias("takes"))
    readings = stored(readings, "readings")
    return MixPlan(sources, F.broadcast(readings) if quotas.sum() <= BROADCAST_BLOCKS else readings, key, source, seed)


def _choose(block: pd.DataFrame) -> pd.DataFrame:
    """The documents to read of a source's partly read block: the largest that still fit, in turn."""
    left, rows = int(block["wanted"].iloc[0]), []
    for row, size in block.sort_values(["size", "place", "row"], ascending=[False, True, True])[["row", "size"]].itertuples(index=False):
        if size <= left:
            rows.append(row)
            left -= size
    return pd.DataFrame({"id": block["id"].iloc[:1], "block": block["block"].iloc[:1], "pass": block["pass"].iloc[:1], "rows": [rows]})


def mix(docs: DataFrame, plan: MixPlan, row: str | None = None) -> DataFrame:
    """The mixed rows of the plan's table: its columns, whole and repeated as often as read.

    Rows of a shard lie together, in random order; each is moved once, to its shard.
    ``row`` names a further column for a row's number in the table.
    """
    packed = plan.documents(docs, F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("kept")).select("id", "block", "row", "kept")
    read = packed.join(plan.readings, ["id", "block"]).select("row", "kept", F.explode("takes").alias("take"))
    read = read.where("take.rows is null or array_contains(take.rows, row)").select("row", "kept", "take.shard", "take.pass")
    dealt = read.repartition("shard").sortWithinPartitions("shard", F.xxhash64("row", "pass"))
    return dealt.select("kept.*", *([F.col("row").alias(row)] if row else []))


def taken_words(docs: DataFrame, plan: MixPlan, mixed: DataFrame, text: str = "text", row: str = "row") -> DataFrame:
    """For every row of the table its key, ``size, source_size, target`` and ``taken``: its words in the mixed rows."""
    taken = mixed.groupBy(row).agg(F.sum(word_count(mixed[f"`{text}`"])).alias("taken")).withColumnRenamed(row, "row")
    own = plan.documents(docs, docs[f"`{plan.key}`"].alias("key"), word_count(docs[f"`{text}`"]).alias("size"))
    return own.join(taken, "row", "left").select(F.col("key").alias(plan.key), "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def split_quotas(spark, quotas: np.ndarray, shards: int, seed: int = SEED) -> DataFrame:
    """``shard, id, first, blocks``: the range of each source's blocks that each shard owns."""
    quotas, total = quotas.copy(), int(quotas.sum())

    def walk(low: int, high: int, own: np.ndarray, first: np.ndarray, start: int, stop: int) -> Iterator[tuple]:
        if high <= start or low >= stop or not own.any():
            return
        if high - low == 1:
            yield from ((low, int(i), int(first[i]), int(own[i])) for i in np.flatnonzero(own))
            return
        middle = (low + high) // 2
        room = total * middle // shards - total * low // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(own, room)
        yield from walk(low, middle, left, first, start, stop)
        yield from walk(middle, high, own - left, first + left, start, stop)

    def shards_of_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                rows = list(walk(0, shards, quotas, np.zeros_like(quotas), int(frame["id"].min()), int(frame["id"].max()) + 1))
                yield pd.DataFrame(rows, columns=["shard", "id", "first", "blocks"])

    return spark.range(shards).mapInPandas(shards_of_task, "shard long, id int, first long, blocks long")
