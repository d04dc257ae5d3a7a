"""Token ids of a corpus in compressed files with random access.

Documents are sorted by key over range partitions and encoded there.  A shard
is a run of whole documents; each shard is one row of a Parquet file:

* ``part, shard``: the order of shards; ``ids``: how many ids a shard holds;
* ``keys``: the documents' keys;
* ``symbols``: the ids after Re-Pair compression, unsigned 32-bit;
* ``ends``: where each document ends in ``symbols``;
* ``rules``: pairs of symbols.  Symbol ``first_rule + i`` stands for pair ``i``;
* ``lengths``: how many ids each rule expands to, so a reader can skip to an id
  without expanding what lies before it;
* ``before``: how many ids the earlier shards of the part hold.

Re-Pair replaces the most frequent pairs of neighbouring symbols by new ones,
again and again, until no pair is frequent.  A pair never spans two documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.llm.encoding import expand, shared_encoder
from tagtrends.llm.store import row_number_in_scan
from tagtrends.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END = 2

SHARD_IDS = 1 << 20
# A reader holds one row group at a time, so it has few shards.
GROUP_SHARDS = 16

# A pass replaces so many different pairs at most; a pair must occur so often to be worth a rule.
PASS_RULES = 4096
LEAST_COUNT = 64

# Pairs are hashed to so many bits by an odd factor near 2**64 / golden ratio, as a signed number.
HASH_BITS = 18
HASH_FACTOR = np.int64(0x9E3779B97F4A7C15 - (1 << 64))

_SHARD = "part int, shard int, ids long, keys array<long>, ends array<int>, first_rule int, symbols binary, rules binary, lengths binary, before long"


def _frequent(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that occur ``LEAST_COUNT`` times or more, sorted, and how often.

    Pairs are counted by a hash first: where few share it, none is frequent and none needs sorting.
    """
    slot = pairs * HASH_FACTOR
    slot >>= 64 - HASH_BITS
    slot &= (1 << HASH_BITS) - 1
    found, often = np.unique(pairs[np.bincount(slot, minlength=1 << HASH_BITS)[slot] >= LEAST_COUNT], return_counts=True)
    return found[often >= LEAST_COUNT], often[often >= LEAST_COUNT]


def _pairs(symbols: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """The symbols at each spot and after it, as one number."""
    pairs = symbols[spots].astype(np.int64)
    pairs <<= 32
    pairs |= symbols[1:][spots]
    return pairs


def _occurrences(symbols: np.ndarray, inside: np.ndarray, wanted: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``wanted`` pairs stand among the spots marked in ``inside``, and which one stands there."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, right = np.zeros((2, n_symbols), bool)
    left[wanted >> 32], right[wanted & 0xFFFFFFFF] = True, True
    spots = np.flatnonzero(inside)
    spots = spots[left[symbols[spots]]]
    spots = spots[right[symbols[1:][spots]]]
    pairs = _pairs(symbols, spots)
    which = np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)
    hit = wanted[which] == pairs
    return spots[hit], which[hit]


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the symbols, the documents' ends in them, the rules and their expansion lengths."""
    symbols = ids.astype(np.int32)
    last = np.zeros(len(symbols), bool)
    filled = np.diff(ends, prepend=0) > 0
    last[ends[filled] - 1] = True
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.ones(first_rule, np.int64)
    # Counts of known pairs only fall, so after the first pass only pairs with a new symbol can become frequent.
    newest, frequent = 0, np.zeros(0, np.int64)
    while len(symbols) > 1:
        new = symbols >= newest
        new = new[:-1] | new[1:]
        inside = new & ~last[:-1]
        found, often = _frequent(_pairs(symbols, np.flatnonzero(inside)))
        known, still = _occurrences(symbols, ~(new | last[:-1]), frequent, len(lengths))
        inside[known] = True
        still = np.bincount(still, minlength=len(frequent))
        found, often = np.concatenate((frequent, found)), np.concatenate((still, often))
        found, often = found[often >= LEAST_COUNT], often[often >= LEAST_COUNT]
        if not len(found):
            break
        newest, frequent = len(lengths), np.sort(found)
        chosen = frequent
        if len(found) > PASS_RULES:
            chosen = np.sort(found[np.lexsort((found, -often))[:PASS_RULES]])
        pair = np.stack((chosen >> 32, chosen & 0xFFFFFFFF), axis=1).astype(np.uint32)
        spots, rule = _occurrences(symbols, inside, chosen, len(lengths))
        # In a run of overlapping hits every other one is replaced, from the left.
        starts = np.concatenate(([True], np.diff(spots) > 1))
        even = (spots - spots[starts][np.cumsum(starts) - 1]) % 2 == 0
        spots, rule = spots[even], rule[even]
        symbols[spots] = len(lengths) + rule
        kept = np.ones(len(symbols), bool)
        kept[spots + 1] = False
        last[spots] = last[spots + 1]
        symbols, last = symbols[kept], last[kept]
        rules.append(pair)
        lengths = np.concatenate((lengths, lengths[pair].sum(axis=1)))
    # An empty document ends where the one before it does.
    ends = np.concatenate(([0], np.flatnonzero(last) + 1))[np.cumsum(filled)]
    return symbols.astype("<u4"), ends, np.concatenate(rules), lengths[first_rule:]


def expansions(rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every symbol, one after the other, and where each symbol's begin."""
    size = np.concatenate((np.ones(first_rule, np.int64), lengths))
    begin = np.cumsum(size) - size
    table = np.zeros(int(size.sum()), np.uint32)
    table[:first_rule] = np.arange(first_rule)
    for i, (left, right) in enumerate(rules.tolist(), first_rule):
        middle = begin[i] + size[left]
        table[begin[i]:middle] = table[begin[left]:begin[left] + size[left]]
        table[middle:begin[i] + size[i]] = table[begin[right]:begin[right] + size[right]]
    return table, np.append(begin, len(table))


def write(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id", path: str | None = None, end: int = END) -> str:
    """Encode every text, append the id ``end``, and write token files in ascending key order; returns their folder.

    Keys are integers; null keys come first, equal keys in scan order.  Null texts
    count as empty and hold only the end id.  Without ``path`` a new folder under
    ``spark.checkpoint.dir`` is used.  The tokenizer file is read once, on the driver.
    """
    spark = docs.sparkSession
    path = path or new_work_dir(spark, "tokens")
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"tokenizer": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, spaces=False)
        first_rule = encoder.ids
        closing = np.array([end], "<u4").tobytes()
        shard, before, keys, coded, held = 0, 0, [], [], 0
        part = None

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            symbols, ends, rules, lengths = compress(ids, np.cumsum([len(c) // 4 for c in coded]), first_rule)
            values = [part, shard, len(ids), keys, ends.tolist(), first_rule, symbols.tobytes(), rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), before]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              names=["part", "shard", "ids", "keys", "ends", "first_rule", "symbols", "rules", "lengths", "before"])

        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
            for k, ids in zip(batch["key"].to_pylist(), encoder.encode_column(batch["text"])):
                keys.append(k)
                coded.append(ids + closing)
                held += len(ids) // 4 + 1
                if held >= SHARD_IDS:
                    yield row()
                    shard, before, keys, coded, held = shard + 1, before + held, [], [], 0
        if keys:
            yield row()

    rows = docs.select(docs[f"`{key}`"].cast("long").alias("key"), row_number_in_scan().alias("row"), docs[f"`{text}`"].alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "key", "row").sortWithinPartitions("key", "row").select(F.spark_partition_id().alias("part"), "key", "text")
    rows.mapInArrow(run, _SHARD).write.option("parquet.block.row.count.limit", GROUP_SHARDS).parquet(path)
    return path


def read(spark: SparkSession, path: str) -> DataFrame:
    """The shards of token files, each with ``start``: the ids of all shards before it.

    Totals are summed by part, and one row for each part is sorted and sent to all tasks.
    The shards themselves stay where they are read.  Files without ``before`` must be written anew.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    sums = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    parts = shards.groupBy("part").agg(F.sum("ids").alias("ids")).select("part", (sums - F.col("ids")).alias("base"))
    before = F.coalesce("before", F.raise_error(F.lit("token files without the column before: write them anew")).cast("long"))
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + before).drop("base", "before")


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The shards of batches, each copied only when its turn comes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def checksums(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document in the shards, its end id included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in _one_by_one(batches):
            table, begin = expansions(np.frombuffer(one["rules"], "<u4").reshape(-1, 2), np.frombuffer(one["lengths"], "<u4").astype(np.int64), one["first_rule"])
            if max(len(table), one["ids"]) < 1 << 31:
                begin = begin.astype(np.int32)  # half as wide, so expanding takes half the time
            symbols = np.frombuffer(one["symbols"], "<u4").astype(np.int64)
            ids = memoryview(expand(symbols, table, begin).astype("<u4", copy=False))
            ends = np.concatenate(([0], np.cumsum(begin[symbols + 1] - begin[symbols], dtype=np.int64)))[one["ends"]]
            counts = np.diff(ends, prepend=0)
            sums = [zlib.crc32(ids[low:high]) for low, high in zip((ends - counts).tolist(), ends.tolist())]
            starts = one["start"] + ends - counts
            yield pa.RecordBatch.from_arrays([pa.array(one["keys"], pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                                             names=["key", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def unfold(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a few symbols stand for, replacing rules by their pairs until none is left."""
    while (ruled := symbols >= first_rule).any():
        at = np.flatnonzero(ruled) + np.arange(np.count_nonzero(ruled))
        pairs = rules[symbols[ruled] - first_rule]
        symbols = np.repeat(symbols, 1 + ruled)
        symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def read_ids(shards: DataFrame, start: int, stop: int) -> DataFrame:
    """The corpus's ids from place ``start`` up to ``stop``, as rows of ``start, ids``, one for each shard that holds some.

    Places are those of ``checksums``.  Only shards in the range are read, and only symbols that reach into it are expanded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in _one_by_one(batches):
            symbols, first_rule = np.frombuffer(one["symbols"], "<u4").astype(np.int64), one["first_rule"]
            sizes = np.concatenate((np.ones(first_rule, np.int64), np.frombuffer(one["lengths"], "<u4")))[symbols]
            ends = np.cumsum(sizes)
            low, high = max(start - one["start"], 0), min(stop - one["start"], one["ids"])
            first, last = np.searchsorted(ends, (low, high - 1), side="right")
            ids = unfold(symbols[first:last + 1], np.frombuffer(one["rules"], "<u4").reshape(-1, 2).astype(np.int64), first_rule)
            skipped = low - int(ends[first] - sizes[first])
            yield pa.RecordBatch.from_arrays([pa.array([one["start"] + low], pa.int64()), pa.array([ids[skipped:skipped + high - low]], pa.list_(pa.int64()))], names=["start", "ids"])

    wanted = shards.where((F.col("start") < stop) & (F.col("start") + F.col("ids") > start) & F.lit(start < stop))
    return wanted.select("start", "ids", "first_rule", "symbols", "rules", "lengths").mapInArrow(run, "start long, ids array<long>")
