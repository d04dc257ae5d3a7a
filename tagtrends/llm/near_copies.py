"""Near duplicates: an exact Jaccard join of documents on their word shingles.

Documents and n-grams form a sparse incidence matrix, and the product of the
matrix with its transpose holds the overlap of every two documents.  Only parts
of the product that can hold a link are computed:

1. Documents of identical sets are one class; only one of them goes on.
2. A link leaves at most a fifth of a set unmatched.  Documents with more
   shingles of their own than that, in a share of the hash space, are dropped.
3. Of the rest, each keeps the columns of its rarest shingles, one more than a
   link may miss: two linked documents share at least one such column.
4. Columns of few documents give pairs, whose overlap is counted one by one.
   Documents that share frequent columns, as thousands of near copies do, are
   gathered into clusters.  All members are compared with one of them; those not
   linked to it are then multiplied with the others, block by block, and a block
   returns only as many links as connect its documents.

Pairs whose sizes alone rule out a link are discarded before counting.  Links
are exact up to 64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.components import components
from tagtrends.llm.memory import gives_back
from tagtrends.llm.store import drop_rows, maybe_among, row_in_table, stored
from tagtrends.llm.words import WordHasher, mixed, text_blocks

# The share of hash space looked at first, in 1024ths, and hashes that one task compares.
SHARE = 307
TASK_HASHES = 1 << 20
# Documents whose whole sets a task holds at once.
SET_ROWS = 1024
# Columns of more documents than this are frequent; documents in a block of the product; columns multiplied at once.
FREQUENT = 32
BLOCK_ROWS = 512
BLOCK_COLUMNS = 4096


def near_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``row, key, n_shingles, component`` for every row of a stored table.

    ``component`` is the smallest key reachable by links between documents with a
    Jaccard similarity of at least 0.8 over five-word shingles.  Texts without
    words, null or empty, have no shingles and no links.  Null keys count as larger
    than all others.
    """
    texts = docs.select(row_in_table(docs).alias("row"), docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].alias("text"))
    marks = stored(texts.mapInArrow(_marks, f"row long, key {texts.schema['key'].dataType.simpleString()}, n int, looked int, one long, two long"), "marks")
    classes = stored(marks.where("n > 0").groupBy("n", "one", "two", "looked").agg(F.min("row").alias("first")), "classes")

    parts = max(1, (marks.agg(F.sum("looked")).first()[0] or 0) // TASK_HASHES + 1)
    sent = stored(texts.select("text").mapInArrow(lambda b: _scatter_looked(b, parts), "part int, hashes binary, ids binary"), "looked")
    near = sent.where("part < 0").mapInArrow(_unpack, "id long, shared int")
    far = sent.where("part >= 0").repartition(parts, "part").mapInArrow(_count_shared, "id long, shared int")
    shared = near.unionByName(far).groupBy("id").agg(F.sum("shared").alias("shared"))
    likely = classes.join(shared, classes["one"] == shared["id"], "left").where("looked - coalesce(shared, 0) <= n div 5").select(F.col("first").alias("row"))
    likely = stored(likely, "likely")
    read = maybe_among(texts.select("row", "text"), likely).where("maybe").select("row", "text")
    sets = stored(read.join(likely, "row").mapInArrow(_sets, "id long, n int, hashes binary"), "sets")

    parts = max(1, (sets.agg(F.sum("n")).first()[0] or 0) // TASK_HASHES + 1)
    columns = (sets.mapInArrow(lambda b: _scatter(b, parts), "part int, hashes binary, ids binary, sizes binary").repartition(parts, "part")
               .mapInArrow(lambda b: _repeated(b, parts), "part int, hashes binary, ids binary, sizes binary, often binary").repartition(parts, "part")
               .mapInArrow(lambda b: _rarest(b, parts), "part int, hashes binary, ids binary, sizes binary").repartition(parts, "part"))
    found = stored(columns.mapInArrow(_candidates, "a long, b long, frequent boolean"), "candidates")
    one = sets.select(F.col("id").alias("a"), F.col("hashes").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.col("hashes").alias("y"))
    compared = lambda pairs: pairs.join(one, "a").join(two, "b").mapInArrow(_linked, "a long, b long")
    links = compared(found.where("not frequent").select("a", "b").distinct())
    if found.where("frequent").take(1):
        clusters = components(found.where("frequent").select("a", "b"))
        hubs = stored(compared(clusters.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))), "hubs")
        links = links.unionByName(hubs).unionByName(_multiply(clusters, hubs, sets))

    groups = components(links)
    own = marks.join(classes.select("n", "one", "two", "first"), ["n", "one", "two"], "left")
    own = own.join(groups, F.col("first") == F.col("node"), "left").select("row", "key", F.col("n").alias("n_shingles"), F.coalesce("root", "first", "row").alias("root"))
    own = stored(own, "members")
    least = stored(own.groupBy("root").agg(F.min("key").alias("component")), "least")
    return own.join(least, "root").select("row", F.col("key").alias(key), F.col("n_shingles").cast("long").alias("n_shingles"), "component")


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The table with one row of each component, one with its smallest key; rows without words all stay."""
    groups = stored(near_groups(docs, text, key).where("n_shingles > 0"), "groups")
    first = groups.groupBy("component").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), "row"))["row"].alias("row")).select("row")
    return drop_rows(docs, stored(groups.join(first, "row", "left_anti").select("row"), "dropped"))


def _multiply(clusters: DataFrame, hubs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of the cluster members that are not linked to their cluster's root, found by blocks of the matrix product."""
    members = clusters.join(hubs.select(F.col("a").alias("node"), F.lit(True).alias("core")), "node", "left").select(
        "root", "node", F.coalesce("core", F.col("node") == F.col("root")).alias("core"))
    members = stored(members, "clusters")
    blocks = members.groupBy("root").agg(*[F.ceil(F.count_if(F.col("core") == core) / BLOCK_ROWS).cast("int").alias(name) for core, name in ((True, "cores"), (False, "others"))])
    placed = members.join(blocks.where("others > 0"), "root").withColumn("block", F.expr("cast(pmod(xxhash64(node), if(core, cores, others)) as int)"))
    tasks = placed.withColumn("task", F.explode(F.expr("""if(core,
        transform(sequence(0, others - 1), i -> struct(i as x, -1 - block as y)),
        concat(transform(sequence(0, others - 1), i -> struct(greatest(i, block) as x, least(i, block) as y)),
               transform(filter(sequence(0, cores), i -> i < cores), i -> struct(block as x, -1 - i as y))))""")))
    return (tasks.select("root", "task", F.col("node").alias("id")).join(sets, "id").groupBy("root", "task").applyInArrow(_product, "a long, b long"))


def _doc_sets(column: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_blocks(column):
        yield from hasher.shingle_sets(data, offsets)


def _looked(own: np.ndarray) -> np.ndarray:
    return own[(own & np.uint64(1023)) < SHARE]


def _identity(own: np.ndarray) -> int:
    return int(mixed(own + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


@gives_back
def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        rows = [(len(s), len(_looked(s)), _identity(s), _identity(mixed(s))) for s in _doc_sets(batch["text"], hasher)]
        n, looked, one, two = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([batch["row"], batch["key"], pa.array(n, pa.int32()), pa.array(looked, pa.int32()), pa.array(one, pa.int64()), pa.array(two, pa.int64())],
                                         names=["row", "key", "n", "looked", "one", "two"])


@gives_back
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in (whole.slice(start, SET_ROWS) for whole in batches for start in range(0, whole.num_rows, SET_ROWS)):
        sets = list(_doc_sets(batch["text"], hasher))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array([len(s) for s in sets], pa.int32()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "n", "hashes"])


def _by_part(hashes: np.ndarray, parts: int, names: list[str], *values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of hashes and their values for each part of the hash space."""
    part = (hashes >> np.uint64(40)).astype(np.int64) * parts >> 24
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    some = np.flatnonzero(np.diff(bounds))
    arrays = [[v[order[bounds[p]:bounds[p + 1]]].tobytes() for p in some] for v in (hashes, *values)]
    if len(some):
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *[pa.array(a, pa.binary()) for a in arrays]], names=["part", *names])


def _gathered(batches: Iterator[pa.RecordBatch], **types: type) -> list[np.ndarray]:
    """The arrays of all rows of a partition, joined."""
    held: dict[str, list[bytes]] = {name: [] for name in types}
    for batch in batches:
        for name in types:
            held[name] += batch[name].to_pylist()
    return [np.frombuffer(b"".join(held[name]), kind) for name, kind in types.items()]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and their lengths."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


@gives_back
def _scatter_looked(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Send hashes to their parts; what several sets of a batch share is counted here and sent once, with id 0."""
    hasher = WordHasher()
    for batch in batches:
        sets = {_identity(s): _looked(s) for s in _doc_sets(batch["text"], hasher) if len(s)}
        if not sets:
            continue
        hashes, ids = np.concatenate(list(sets.values())), np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
        order = np.argsort(hashes)
        hashes, ids = hashes[order], ids[order]
        starts, lengths = _runs(hashes)
        own, counts = np.unique(ids[np.repeat(lengths > 1, lengths)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([counts.astype(np.int64).tobytes()], pa.binary()), pa.array([own.tobytes()], pa.binary())], names=["part", "hashes", "ids"])
        yield from _by_part(hashes[starts], parts, ["hashes", "ids"], np.where(lengths > 1, 0, ids[starts]))


def _shared_rows(ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int32())], names=["id", "shared"])


@gives_back
def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for counts, ids in zip(batch["hashes"].to_pylist(), batch["ids"].to_pylist()):
            yield _shared_rows(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int64))


@gives_back
def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, ids = _gathered(batches, hashes=np.uint64, ids=np.int64)
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    # Copies in different batches are one set.
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1]) | (ids[1:] == 0))) if len(ids) else np.zeros(0, bool)
    hashes, ids = hashes[new], ids[new]
    _, lengths = _runs(hashes)
    shared = ids[np.repeat(lengths > 1, lengths)]
    yield _shared_rows(*np.unique(shared[shared != 0], return_counts=True))


@gives_back
def _scatter(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["n"].to_numpy()
        hashes = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.uint64)
        yield from _by_part(hashes, parts, ["hashes", "ids", "sizes"], np.repeat(batch["id"].to_numpy(), sizes), np.repeat(sizes, sizes))


@gives_back
def _repeated(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Shingles of several sets with their frequency, sent on by set."""
    hashes, ids, sizes = _gathered(batches, hashes=np.uint64, ids=np.int64, sizes=np.int32)
    order = np.argsort(hashes)
    _, lengths = _runs(hashes[order])
    often = np.repeat(lengths, lengths).astype(np.int32)
    order, often = order[often > 1], often[often > 1]
    for batch in _by_part(mixed(ids[order].astype(np.uint64)), parts, ["unused", "hashes", "ids", "sizes", "often"], hashes[order], ids[order], sizes[order], often):
        yield batch.select(["part", "hashes", "ids", "sizes", "often"])


@gives_back
def _rarest(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Keep the columns that every link of a set must touch: its rarest shingles, unshared ones counted first."""
    hashes, ids, sizes, often = _gathered(batches, hashes=np.uint64, ids=np.int64, sizes=np.int32, often=np.int32)
    order = np.lexsort((hashes, often, ids))
    hashes, ids, sizes, often = hashes[order], ids[order], sizes[order], often[order]
    starts, lengths = _runs(ids)
    rank = np.arange(len(ids)) - np.repeat(starts, lengths)
    kept = rank < np.repeat(lengths, lengths) - sizes + sizes // 5 + 1
    yield from _by_part(hashes[kept], parts, ["hashes", "ids", "sizes"], ids[kept], sizes[kept])


@gives_back
def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that share a rare column; members of frequent columns only with the column's smallest."""
    hashes, ids, sizes = _gathered(batches, hashes=np.uint64, ids=np.int64, sizes=np.int32)
    order = np.lexsort((ids, hashes))
    hashes, ids, sizes = hashes[order], ids[order], sizes[order].astype(np.int64)
    starts, lengths = _runs(hashes)
    frequent, smallest = np.repeat(lengths > FREQUENT, lengths), np.repeat(ids[starts], lengths)
    pairs = []
    for step in range(1, FREQUENT):
        at = np.flatnonzero((hashes[step:] == hashes[:-step]) & ~frequent[step:]) if len(hashes) > step else np.zeros(0, np.int64)
        a, b = sizes[at], sizes[at + step]
        at = at[5 * np.minimum(a, b) >= 4 * np.maximum(a, b)]
        pairs.append(np.stack((ids[at + step], ids[at]), axis=1))
        if not len(at) and step > lengths.max(initial=0):
            break
    for found, hot in ((np.concatenate(pairs), False), (np.stack((ids[frequent], smallest[frequent]), axis=1), True)):
        found = np.unique(found, axis=0)
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(np.full(len(found), hot))], names=["a", "b", "frequent"])


def _is_link(both: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * both >= 80 * (a + b - both)


@gives_back
def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            possible = 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
            kept.append(bool(possible and _is_link(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _product(key: tuple, table: pa.Table) -> pa.Table:
    """The overlap of all sets of one or two blocks; returns each linked set with the smallest it reaches here."""
    ids, sizes = table["id"].to_numpy(), table["n"].to_numpy().astype(np.int64)
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    _, column, often = np.unique(hashes, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    shared = often[column] > 1
    column, owner = (np.cumsum(often > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        here = slice(*np.searchsorted(column, (low, low + BLOCK_COLUMNS)))
        incidence = np.zeros((len(ids), BLOCK_COLUMNS), np.float32)
        incidence[owner[here], column[here] - low] = 1
        overlap += incidence @ incidence.T
    linked = _is_link(overlap.astype(np.int64), sizes[:, None], sizes[None, :])
    np.fill_diagonal(linked, True)
    least = ids.copy()
    while True:
        reached = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (reached == least).all():
            break
        least = reached
    return pa.table({"a": ids[ids != least], "b": least[ids != least]})
