"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes.  The distinct blocks
are sorted and numbered, so equal blocks, and only those, share an integer
name.  Then each pair of adjacent names is a block of the next level and is
named in the same way, until one name is left for each text.  Two texts of the
same number of levels are equal exactly if their last names are: no hash
decides, so there are no collisions.

Before a block is shuffled, equal blocks of one Arrow batch are merged, so a
text that a third of all rows share reaches the sorting task once per batch.
Only small integers travel back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.memory import gives_back
from tagtrends.llm.store import drop_rows, row_in_table, stored

BLOCK_BYTES = 16384

_MERGED = "row long, at int, n int, first_row long, first_at int, block binary"


def exact_groups(docs: DataFrame, text: str = "text", order: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """Group the rows of a stored table whose texts are identical.

    One row per input row: ``row`` (its number in the table), the ``order``
    column, the ``carry`` columns, ``group_size``, ``keep`` (the largest
    ``order`` value of the group) and ``kept`` (true for exactly one row of
    each group, one with that value).  A null text counts as empty, and null
    ``order`` values rank below all others.  An empty table gives no rows.
    """
    columns = list(dict.fromkeys((order, *carry)))
    rows = docs.select(row_in_table(docs).alias("row"), F.struct(*[docs[f"`{c}`"] for c in columns]).alias("own"),
                       F.coalesce(docs[f"`{text}`"], F.lit("")).cast("binary").alias("text"))
    merged = rows.mapInArrow(_cut_and_merge, f"{_MERGED}, own {rows.schema['own'].dataType.simpleString()}")
    merged = stored(merged, "blocks")
    own = merged.where("at = 0").select("row", "own")
    level, finished = 0, []
    most = merged.agg(F.max("n")).first()[0] or 1
    while True:
        named = stored(_names(merged), "names")
        finished.append(named.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        if most <= 1:
            break
        name = F.lpad(F.hex("name"), 16, "0")
        pairs = (named.where("n > 1").groupBy("row", F.expr("at div 2").cast("int").alias("at"), F.expr("(n + 1) div 2").cast("int").alias("n"))
                 .agg(F.max(F.when(F.expr("at % 2 = 0"), name)).alias("left"), F.max(F.when(F.expr("at % 2 = 1"), name)).alias("right"))
                 .select("row", "at", "n", F.concat("left", F.coalesce("right", F.lit(""))).cast("binary").alias("block")))
        merged = stored(pairs.mapInArrow(_merge, _MERGED), "pairs")
        level, most = level + 1, (most + 1) // 2
    identity = finished[0]
    for more in finished[1:]:
        identity = identity.unionByName(more)
    members = stored(own.join(identity, "row").select("row", "own", "level", "name"), "identities")
    last = F.struct(F.col(f"own.`{order}`").alias("key"), F.col("row"))
    groups = stored(members.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.max(last).alias("last")), "groups")
    return members.join(groups, ["level", "name"]).select(
        "row", "own.*", "group_size", F.col("last.key").alias("keep"), (F.col("row") == F.col("last.row")).alias("kept"))


def drop_exact_copies(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """The table with one row of each group of identical texts: the one with the largest ``order``."""
    return drop_rows(docs, stored(exact_groups(docs, text, order).where("not kept").select("row"), "dropped"))


def _names(merged: DataFrame) -> DataFrame:
    """``row, at, n, name``: the integer name of every block."""
    first = (merged.where("block is not null").select("row", "at", "block")
             .repartition("block").sortWithinPartitions("block")
             .withColumn("part", F.spark_partition_id())
             .mapInArrow(_number_sorted, "first_row long, first_at int, name long"))
    return merged.select("row", "at", "n", "first_row", "first_at").join(first, ["first_row", "first_at"]).select("row", "at", "n", "name")


def _merged_batch(rows: list, ats: list, sizes: list, blocks: list) -> list[pa.Array]:
    """Point each block at the first equal block of the batch; only that one keeps its content."""
    seen: dict[bytes, int] = {}
    first = [seen.setdefault(b, i) for i, b in enumerate(blocks)]
    return [pa.array(rows, pa.int64()), pa.array(ats, pa.int32()), pa.array(sizes, pa.int32()),
            pa.array([rows[i] for i in first], pa.int64()), pa.array([ats[i] for i in first], pa.int32()),
            pa.array([b if i == k else None for k, (i, b) in enumerate(zip(first, blocks))], pa.binary())]


_MERGED_NAMES = ["row", "at", "n", "first_row", "first_at", "block"]


@gives_back
def _cut_and_merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, ats, sizes, blocks, source = [], [], [], [], []
        for i, (row, text) in enumerate(zip(batch["row"].to_pylist(), batch["text"])):
            text = text.as_py()
            n = max(1, -(-len(text) // BLOCK_BYTES))
            for at in range(n):
                rows.append(row)
                ats.append(at)
                sizes.append(n)
                blocks.append(text[at * BLOCK_BYTES:(at + 1) * BLOCK_BYTES])
                source.append(None if at else i)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [*_merged_batch(rows, ats, sizes, blocks), batch["own"].take(pa.array(source, pa.int64()))], names=[*_MERGED_NAMES, "own"])


@gives_back
def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(
                _merged_batch(*(batch[c].to_pylist() for c in ("row", "at", "n", "block"))), names=_MERGED_NAMES)


@gives_back
def _number_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct blocks of a sorted partition; the partition is the upper half of a name."""
    last, name = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        base, names = batch["part"][0].as_py() << 40, []
        for block in batch["block"]:
            block = block.as_py()
            if block != last:
                last, name = block, name + 1
            names.append(base + name)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["at"], pa.array(names, pa.int64())], names=["first_row", "first_at", "name"])
