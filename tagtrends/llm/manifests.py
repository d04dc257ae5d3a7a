"""Merkle manifests: one root digest for a table, and a proof for every row.

Each group of rows is a tree over its sorted leaves in which every two consecutive
nodes of a level have one parent, and the roots of the groups form one more tree.
The trees are computed by time-forward processing.  A node's label is its tree,
height and place; a digest is a message to the label of its parent, and nodes are
visited in the order of their labels.  Blocks of ``BLOCK`` neighbours are visited in
one task with a heap as their queue; between blocks, Spark's sorted shuffle is the
queue.  A second sweep in reversed order hands every node its parent's proof, until
each leaf has its own.  A task holds one block at a time, so neither the size of a
group nor that of the table matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.llm.store import stored

# A block has 2 ** BLOCK_BITS neighbouring nodes.
BLOCK_BITS = 10


def digest_of(*values: Column) -> Column:
    """The SHA-256 of values in a form that no other values share: ``-`` for null, else byte count, colon, value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """All rows and columns with ``subroot`` (of their group), ``root`` (of the table) and ``proof``.

    Leaves ascend by ``order`` within a group, groups by their text in UTF-8; null
    comes first in both.  Rows equal in ``order`` ascend by digest, so repeated rows
    change no root.  ``proof`` lists the siblings on the way to the root: ``<`` and a
    digest that stands to the left, ``>`` and one to the right, or nothing where a node
    has no sibling.  An empty table gives no rows.  Columns named as the new ones are
    replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), rows[f"`{group}`"].cast("string")), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), rows[f"`{order}`"].alias("key"), rows[f"`{leaf}`"].alias("digest"),
                                 F.struct(*[rows[f"`{c}`"] for c in kept]).alias("own")))
    groups = _levels(leaves)
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("own"))
    trunk = _levels(_placed(tops))
    root = trunk[-1].select("digest").first()
    above = _proved(trunk, trunk[-1].select("tree", "at", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("subroot")))
    above = above.select(F.col("own.tree").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"))
    return _proved(groups, above).select("own.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root unless the row was changed."""
    def parent(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)
    return F.aggregate(proof, leaf, parent)


def siblings(proof: Column) -> Column:
    """The digests of a proof as one text, from leaf to root."""
    return F.concat_ws("", F.transform(proof, lambda step: F.substring(step, 2, 64)))


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of every tree: adds ``at`` (from 0) and ``nodes`` (the tree's leaves)."""
    order = ("tree", "key", "digest")
    ordered = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                     .select("tree", "digest", "own", F.monotonically_increasing_id().alias("row")), "leaves")
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("nodes"))
    return ordered.join(runs, ["tree", "part"]).select("tree", (F.col("row") + F.col("shift")).alias("at"), "nodes", "digest", "own")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the roots of their blocks, and so on up to one node for each tree."""
    levels = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 1
    while most > 1 or len(levels) == 1:
        blocks = _in_blocks(levels[-1].select("tree", "at", "nodes", "digest"))
        levels.append(stored(blocks.mapInArrow(_block_roots, "tree string, at long, nodes long, digest string"), "nodes"))
        most = (most - 1 >> BLOCK_BITS) + 1
    return levels


def _proved(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the proofs of the trees' last nodes down to their leaves."""
    for nodes in reversed(levels[:-1]):
        nodes = nodes if "own" in nodes.columns else nodes.withColumn("own", F.lit(None).cast("string"))
        parents = above.select("tree", F.shiftleft("at", BLOCK_BITS).alias("at"), "proof", "subroot", F.lit(0).alias("turn"))
        messages = _in_blocks(parents.unionByName(nodes.withColumn("turn", F.lit(1)), allowMissingColumns=True))
        own = nodes.schema["own"].dataType.simpleString()
        above = messages.mapInArrow(_block_proofs, f"tree string, at long, digest string, own {own}, proof array<string>, subroot string")
    return above


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Bring the nodes of each block together in their order, a parent's proof before them."""
    blocks = nodes.withColumn("block", F.shiftright("at", BLOCK_BITS))
    turn = ["turn"] if "turn" in nodes.columns else []
    return blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", *turn, "at")


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block at a time."""
    held, last = [], None
    for batch in batches:
        start = 0
        for i, key in enumerate(zip(batch["tree"].to_pylist(), batch["block"].to_pylist())):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, start = [], key, i
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _visit(digests: list[str], nodes: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Visit a block's inner nodes by height and place: its root, and the digests that each node received."""
    top = min(BLOCK_BITS, (nodes - 1).bit_length())
    queue = [(0, at, digest) for at, digest in enumerate(digests)]  # sorted, so a heap
    received = []
    while queue[0][0] < top:
        height, at, digest = heappop(queue)
        run = [digest]
        if queue and queue[0][:2] == (height, at + 1):
            run.append(heappop(queue)[2])
        received.append((height, at, run))
        heappush(queue, (height + 1, at >> 1, sha256("".join(run).encode()).hexdigest()))
    return queue[0][2], received


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _each_block(batches):
        nodes = block["nodes"][0].as_py()
        root, _ = _visit(block["digest"].to_pylist(), nodes)
        yield pa.RecordBatch.from_pylist(
            [{"tree": block["tree"][0].as_py(), "at": block["block"][0].as_py(), "nodes": (nodes - 1 >> BLOCK_BITS) + 1, "digest": root}],
            pa.schema([("tree", pa.string()), ("at", pa.int64()), ("nodes", pa.int64()), ("digest", pa.string())]))


def _block_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _each_block(batches):
        proof, subroot = block["proof"][0].as_py(), block["subroot"][0].as_py()
        block = block.slice(1).combine_chunks()
        _, received = _visit(block["digest"].to_pylist(), block["nodes"][0].as_py())
        proofs = {(received[-1][0] + 1 if received else 0, 0): proof}
        for height, at, run in reversed(received):
            above = proofs.pop((height + 1, at >> 1))
            if len(run) == 1:
                proofs[height, at] = ["", *above]
            else:
                proofs[height, at], proofs[height, at + 1] = [">" + run[1], *above], ["<" + run[0], *above]
        own = [proofs[0, at] for at in range(block.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [*(block[c].combine_chunks() for c in ("tree", "at", "digest", "own")), pa.array(own, pa.list_(pa.string())),
             pa.array([subroot] * len(own), pa.string())], names=["tree", "at", "digest", "own", "proof", "subroot"])
