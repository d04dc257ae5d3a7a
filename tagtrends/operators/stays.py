"""What the published boards tell over time: unbroken stays of tags, and totals across restarts.

Boards are numbered in the order of their offsets, so a stay is a run of consecutive
numbers.  The offsets of a results partition are cut into blocks, which are numbered and
searched for runs on their own; only runs that reach the border of their block are then
joined with their neighbours.  So one partition with most of the boards is no task of
its own, nor is a tag that never leaves the board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.operators.snapshots import board_column
from tagtrends.session import cut_lineage

# Offsets in one block: a week of boards once a minute.
BLOCK_OFFSETS = 10080

_STAY = ["topic_partition", "hashtag"]


def board_stays(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Every longest run of successive boards of one results partition that list a hashtag.

    Messages that are not boards are skipped and break nothing; an empty board ends all
    stays.  Missing offsets and counts that start again do not.
    """
    boards = messages.select("topic_partition", "msg_offset", "msg_ts", board_column("value").alias("board")).where("board is not null")
    boards = cut_lineage(boards.withColumn("block", F.expr(f"msg_offset div {block_offsets}")))
    sizes = boards.groupBy("topic_partition", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("topic_partition").orderBy("block")) - F.col("n")
    sizes = sizes.select("topic_partition", "block", before.alias("before"), (before + F.col("n")).alias("end"))
    place = F.row_number().over(Window.partitionBy("topic_partition", "block").orderBy("msg_offset"))
    numbered = boards.withColumn("place", place).join(sizes, ["topic_partition", "block"]).withColumn("nth", F.col("before") + F.col("place"))

    seen = numbered.select("topic_partition", "block", "nth", "before", "end", F.struct("nth", "msg_offset", "msg_ts").alias("at"),
                           F.posexplode("board").alias("pos", "hashtag", "frequency"))
    run = F.col("nth") - F.row_number().over(Window.partitionBy(*_STAY, "block").orderBy("nth"))
    runs = seen.withColumn("run", run).groupBy(*_STAY, "block", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("boards"), (F.min("pos") + 1).cast("bigint").alias("best_rank"),
        F.max("frequency").alias("peak"), F.first("before").alias("before"), F.first("end").alias("end"))
    runs = cut_lineage(runs.withColumn("open", (F.col("first.nth") == F.col("before") + 1) | (F.col("last.nth") == F.col("end"))).drop("before", "end", "block", "run"))

    in_order = Window.partitionBy(*_STAY).orderBy("first.nth")
    begins = F.coalesce(F.lag("last.nth").over(in_order) + 1 != F.col("first.nth"), F.lit(True))
    pieces = runs.where("open").withColumn("begins", begins.cast("int"))
    joined = pieces.withColumn("stay", F.sum("begins").over(in_order)).groupBy(*_STAY, "stay").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("boards").alias("boards"), F.min("best_rank").alias("best_rank"), F.max("peak").alias("peak"))
    return runs.where("not open").drop("open").unionByName(joined.drop("stay")).select(
        *_STAY, F.col("first.msg_offset").alias("first_offset"), F.col("last.msg_offset").alias("last_offset"),
        F.col("first.msg_ts").alias("entered_at"), F.col("last.msg_ts").alias("last_seen_at"), "boards", "best_rank", "peak")


def totals_across_restarts(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Lasting totals per results partition and hashtag: ``runs`` that list it, and ``frequency`` over all of them.

    Totals only grow while an analysis job runs, so a board whose highest count is lower
    than that of the board before it begins a new run.  A run counts a hashtag as often as
    its boards show at most.  Messages that are no boards, and empty boards, are skipped.
    """
    boards = messages.select("topic_partition", "msg_offset", board_column("value").alias("board")).where("size(board) > 0")
    boards = cut_lineage(boards.withColumns({"highest": F.array_max(F.map_values("board")), "block": F.expr(f"msg_offset div {block_offsets}")}))
    own, inside = ["topic_partition", "block"], Window.partitionBy("topic_partition", "block").orderBy("msg_offset")
    blocks = Window.partitionBy("topic_partition").orderBy("block")
    ends = boards.groupBy(*own).agg(F.max_by("highest", "msg_offset").alias("last"))
    ends = ends.select(*own, F.lag("last").over(blocks).alias("earlier"))
    before = F.coalesce(F.lag("highest").over(inside), F.col("earlier"))
    marked = boards.join(ends, own).withColumn("begins", F.coalesce(F.col("highest") < before, F.lit(False)).cast("int"))
    begun = marked.groupBy(*own).agg(F.sum("begins").alias("n"))
    begun = begun.select(*own, (F.sum("n").over(blocks) - F.col("n")).alias("begun"))
    runs = marked.withColumn("run", F.sum("begins").over(inside)).join(begun, own).withColumn("run", F.col("run") + F.col("begun"))
    shown = runs.select("topic_partition", "run", F.explode("board").alias("hashtag", "frequency"))
    highest = shown.groupBy("topic_partition", "run", "hashtag").agg(F.max("frequency").alias("frequency"))
    return highest.groupBy("topic_partition", "hashtag").agg(F.count("*").alias("runs"), F.sum("frequency").alias("frequency"))
