"""Leaderboard history: the top-k board after every arrival batch.

The board after batch b ranks every tag by its total over batches <= b, so a
tag that goes quiet keeps its total and stays ranked.  Ranking only the rows
where a total changes is wrong (quiet tags vanish); materialising the full
batch x tag grid is exact but grows with tags x batches.

Totals only grow, which gives two exact shortcuts:

1. A tag that changed in batch b can be on the board of b only if it is in
   the top k of the tags that changed in b (they are a subset of all tags).
   A tag not on the board when it last changed cannot enter before it
   changes again, because every other total can only grow.  So per batch only
   the top k changed rows are candidates (``WindowGroupLimit`` prunes them
   before the shuffle).
2. board(b) = top k of (board(b-1) with updated totals) and (candidates of b).

The batch axis is cut into blocks (one day of one-minute batches by default).
The board at the end of every block is computed in parallel by applying
shortcut 1 at block granularity and carrying each candidate forward until its
tag changes again (at most k rows per block per later block).  Each block
then replays shortcut 2 from its seed board over its own batches in a
grouped-map pandas function whose input is bounded by k x (batches per block
+ 1) rows, however hot a tag or a minute is.  Blocks run in parallel.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends.config import TOP_K
from tagtrends.operators.counts import BLOCK_BATCHES, batch_counts, running_counts
from tagtrends.session import cut_lineage

# The pandas functions of this module run in Python workers; sending them by
# value means the workers need pandas and numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _top_changed(rows: DataFrame, group: str, key: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col("frequency").desc(), F.col(key).asc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def block_end_boards(running: DataFrame, key: str, k: int, block_batches: int,
                     last_block: int) -> DataFrame:
    """The board at the end of every block: ``block, key, frequency`` (ranks 1..k).

    Candidates (top k changed tags per block, by total at block end) are
    carried over the blocks until their tag's next change; there are at most
    k candidates per block, each carried over later blocks only.
    """
    blk = F.floor(F.col("batch_id") / F.lit(block_batches)).cast("bigint")
    at_end = (running.withColumn("block", blk)
              .groupBy("block", key).agg(F.max("frequency").alias("frequency")))
    # A row is valid until the tag's next change of any kind, candidate or not.
    nxt = F.lead("block", 1, last_block + 1).over(Window.partitionBy(key).orderBy("block"))
    cands = _top_changed(at_end.withColumn("_next", nxt), "block", key, k)
    carried = cands.select(F.explode(F.sequence("block", F.col("_next") - 1)).alias("block"),
                           key, "frequency")
    return _top_changed(carried, "block", key, k)


def _fold_schema(key: str) -> T.StructType:
    return T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField(key, T.StringType()),
        T.StructField("frequency", T.LongType()),
    ])


def _rank_key(kv: tuple[str, int]) -> tuple[int, str]:
    """Board order: frequency descending, then tag ascending in code-point order."""
    return -kv[1], kv[0]


def _make_fold(key: str, k: int, block_batches: int, first_batch: int, last_batch: int):
    rank_key = _rank_key

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf["block"].iloc[0])
        lo = max(first_batch, block * block_batches)
        hi = min(last_batch, block * block_batches + block_batches - 1)
        is_seed = pdf["batch_id"].isna().to_numpy()
        tags = pdf[key].to_numpy()
        freqs = pdf["frequency"].to_numpy(dtype="int64")
        ranked = heapq.nsmallest(k, zip(tags[is_seed], freqs[is_seed].tolist()), key=rank_key)
        batches = pdf["batch_id"].to_numpy()[~is_seed].astype("int64")
        order = np.argsort(batches, kind="stable")
        batches, ch_tags, ch_freqs = batches[order], tags[~is_seed][order], freqs[~is_seed][order].tolist()
        # Board states in batch order: (first batch, board); a state lasts until the next one.
        states: list[tuple[int, list]] = [(lo, ranked)]
        i, n = 0, len(batches)
        while i < n:
            b = int(batches[i])
            j = i
            current = dict(states[-1][1])
            while j < n and batches[j] == b:
                current[ch_tags[j]] = ch_freqs[j]
                j += 1
            if lo <= b <= hi:
                states.append((b, heapq.nsmallest(k, current.items(), key=rank_key)))
            i = j
        starts = [st for st, _ in states] + [hi + 1]
        out_b, out_r, out_t, out_f = [], [], [], []
        for (start, board), end in zip(states, starts[1:]):
            if not board or end <= start:
                continue
            span = np.arange(start, end, dtype="int64")
            m = len(board)
            out_b.append(np.repeat(span, m))
            out_r.append(np.tile(np.arange(1, m + 1, dtype="int64"), len(span)))
            out_t.append(np.tile(np.array([t for t, _ in board], dtype=object), len(span)))
            out_f.append(np.tile(np.array([f for _, f in board], dtype="int64"), len(span)))
        if not out_b:
            return pd.DataFrame({"batch_id": pd.Series([], dtype="int64"), "rank": pd.Series([], dtype="int64"),
                                 key: pd.Series([], dtype="object"), "frequency": pd.Series([], dtype="int64")})
        return pd.DataFrame({"batch_id": np.concatenate(out_b), "rank": np.concatenate(out_r),
                             key: np.concatenate(out_t), "frequency": np.concatenate(out_f)})
    return fold


def leaderboard_history(tags: DataFrame, first_batch: int, last_batch: int, key: str = "hashtag",
                        k: int = TOP_K, block_batches: int = BLOCK_BATCHES) -> DataFrame:
    """The top-k board after every batch in [first_batch, last_batch].

    ``tags`` has one row per occurrence with ``batch_id`` and ``key``.
    Batches before the first tag give no rows; a batch without tags repeats
    the previous board.  Returns ``batch_id, rank, key, frequency``.
    """
    running = running_counts(batch_counts(tags, key), key)
    # Candidates and block seeds both read the running totals: store them once.
    running = cut_lineage(running.where(F.col("batch_id") <= last_batch))
    cands = _top_changed(running, "batch_id", key, k)
    last_block = last_batch // block_batches
    ends = block_end_boards(running, key, k, block_batches, last_block)
    # The seed of block j is the board at the end of block j - 1.
    seeds = ends.select((F.col("block") + 1).alias("block"),
                        F.lit(None).cast("bigint").alias("batch_id"), key, "frequency")
    seeds = seeds.where(F.col("block") <= last_block)
    changes = cands.select(F.floor(F.col("batch_id") / F.lit(block_batches)).cast("bigint").alias("block"),
                           F.col("batch_id").cast("bigint"), key, F.col("frequency").cast("bigint"))
    changes = _prune_below_seed(changes, seeds, key, k)
    fold = _make_fold(key, k, block_batches, first_batch, last_batch)
    # One task per block: an explicit partition count keeps adaptive execution
    # from packing all blocks into one Python worker.
    n_blocks = last_block - first_batch // block_batches + 1
    return (seeds.unionByName(changes)
            .repartition(n_blocks, "block")
            .groupBy("block")
            .applyInPandas(fold, schema=_fold_schema(key)))


def _prune_below_seed(changes: DataFrame, seeds: DataFrame, key: str, k: int) -> DataFrame:
    """Drop changed rows that lose to the k-th entry of their block's seed board.

    Inside a block every board ranks at least as high as the seed: the seed's k
    tags keep totals at least as large as their seed values.  A changed total
    that loses to the seed's k-th entry therefore loses to k tags at every batch
    of the block and can never be on a board there.  Blocks whose seed holds
    fewer than k tags are not pruned.
    """
    w = Window.partitionBy("block").orderBy(F.col("frequency").desc(), F.col(key).asc())
    kth = (seeds.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == k)
           .select("block", F.col("frequency").alias("_kf"), F.col(key).alias("_kt")))
    joined = changes.join(kth, "block", "left")
    beats = (F.col("frequency") > F.col("_kf")) | (
        (F.col("frequency") == F.col("_kf")) & (F.col(key) < F.col("_kt")))
    return joined.where(F.col("_kf").isNull() | beats).drop("_kf", "_kt")


def batch_span(df: DataFrame, batch: str = "batch_id") -> tuple[int, int] | None:
    """(first, last) batch of ``df``; None when it is empty.  One aggregate row."""
    row = df.agg(F.min(batch).alias("lo"), F.max(batch).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def empty_board_history(spark, key: str = "hashtag") -> DataFrame:
    return spark.createDataFrame([], _fold_schema(key))
