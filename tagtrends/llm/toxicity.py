"""Toxicity scores from subword embeddings, so that unseen misspellings count too.

A text is the bag of its character n-grams, word edges included, each hashed to
one of ``BUCKETS`` embeddings.  The text's vector is their average, and a linear
softmax over two classes reads it.  Embeddings and softmax are trained jointly,
in numpy, by gradient steps with momentum over the whole sample.

With two classes, the classes' difference of the softmax sees only one number
of each embedding.  Training uses that for its gradients, and scoring needs
just one float per bucket: texts are scored by table lookups on their bytes.
N-grams are runs of UTF-8 bytes, with A-Z counted as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.memory import gives_back
from tagtrends.llm.words import WordHasher, text_blocks

BUCKETS = 1 << 18
SIZE = 8
GRAMS = (3, 4, 5, 6)

# Bounds of the labelled sample that the model is fitted to, by label.
MOST_TOXIC = 1500
MOST_OTHER = 3000

LEAST_DEVIATIONS = 4.0
STEPS = 150
RATE = 2.0
DECAY = 1e-4
SEED = 11
THRESHOLD = 0.7


def gram_buckets(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the buckets of all n-grams of a text block and the first of each text.

    An n-gram lies within a word, or reaches one white-space character beyond its edges.
    """
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded = np.full(len(data) + len(offsets), 0x20, np.uint8)
    padded[np.arange(len(data)) + texts + 1] = data
    edges = offsets + np.arange(len(offsets))
    inside = hasher.inside[padded]
    codes = np.where(inside, hasher.codes[padded], np.uint64(0))
    for n in GRAMS:
        length = len(padded) - n + 1
        if length <= 0:
            yield np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
            continue
        rolled, whole = np.zeros(length, np.uint64), np.ones(length, bool)
        for k in range(n):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C17) + codes[k:k + length]
            if 0 < k < n - 1:
                whole &= inside[k:k + length]
        at = np.flatnonzero(whole)
        mixed = (rolled[at] ^ (rolled[at] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        yield (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64), np.searchsorted(at, edges)


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Fit the model; returns the score of each bucket, and last the intercept."""
    hasher, columns, shares, starts = WordHasher(), [], [], [0]
    for _, _, data, offsets in text_blocks(texts):
        parts = list(gram_buckets(data, offsets, hasher))
        for i in range(len(offsets) - 1):
            found, often = np.unique(np.concatenate([b[first[i]:first[i + 1]] for b, first in parts]), return_counts=True)
            columns.append(found.astype(np.int32))
            shares.append((often / max(1, often.sum())).astype(np.float32))
            starts.append(starts[-1] + len(found))
    column, share = np.concatenate(columns), np.concatenate(shares)
    owner = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(starts))

    # Only n-grams that clearly more texts of one label hold get an embedding; chance differences would be learnt by heart.
    toxic, other = np.bincount(column, labels[owner], BUCKETS), np.bincount(column, 1 - labels[owner], BUCKETS)
    many, few = labels.sum(), len(labels) - labels.sum()
    held = (toxic + other) / len(labels)
    spread = np.sqrt(np.maximum(held * (1 - held), 1 / len(labels)) * (1 / many + 1 / few))
    used = np.flatnonzero(np.abs(toxic / many - other / few) >= LEAST_DEVIATIONS * spread)
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used), dtype=np.int32)
    kept = place[column] >= 0
    # Rare n-grams learn faster, as their shares are smaller.
    column, share, owner = place[column[kept]], share[kept], owner[kept]
    weight = 1 / np.sqrt(np.bincount(column, share, len(used)) / len(labels) + 1 / BUCKETS).astype(np.float32)
    share = share * weight[column]

    random = np.random.default_rng(SEED)
    table = random.normal(0, 0.01, (len(used), SIZE)).astype(np.float32)
    softmax, intercept = random.normal(0, SIZE**-0.5, SIZE).astype(np.float32), np.zeros(1, np.float32)
    values = [table, softmax, intercept]
    speeds = [np.zeros_like(v) for v in values]
    for _ in range(STEPS):
        logit = np.bincount(owner, (table @ softmax)[column] * share, len(labels)) + intercept
        error = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        pulled = np.bincount(column, share * error[owner], len(used)).astype(np.float32)
        slopes = [np.outer(pulled, softmax) + DECAY * table, table.T @ pulled + DECAY * softmax, error.sum(keepdims=True)]
        for v, speed, slope in zip(values, speeds, slopes):
            speed *= 0.9
            speed -= RATE * slope
            v += speed
    model = np.zeros(BUCKETS + 1, np.float32)
    model[used], model[-1] = (table @ softmax) * weight, intercept[0]
    return model


def scores(texts: pa.Array, model: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """The probability of the toxic class for each text; null counts as empty."""
    out = []
    for _, _, data, offsets in text_blocks(texts):
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, first in gram_buckets(data, offsets, hasher):
            sums = np.concatenate(([0.0], np.cumsum(model[buckets], dtype=np.float64)))
            total += np.diff(sums[first])
            count += np.diff(first)
        out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model[-1], -50, 50))))
    return np.concatenate(out) if out else np.zeros(0)


def held_out(key: Column) -> Column:
    """True for the third of all rows, by checksum of the key, that training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> np.ndarray:
    """Train on labelled rows outside the held-out third, at most ``MOST_TOXIC`` and ``MOST_OTHER`` of each label.

    Larger tables are sampled by hash of the key.  A key labelled twice is toxic if
    one label says so; null keys, labels and texts are passed over.  Without rows
    of both labels every text scores 0.
    """
    known = (labels.select(labels[f"`{key}`"].alias("key"), labels[f"`{label}`"].alias("label"))
             .where(F.col("label").isNotNull() & F.col("key").isNotNull() & ~held_out(F.col("key")))
             .groupBy("key").agg(F.max("label").cast("int").alias("label")))
    drawn = lambda rows, most: rows.orderBy(F.xxhash64("key"), "key").limit(most)
    sample = drawn(known.where("label = 1"), MOST_TOXIC).unionByName(drawn(known.where("label = 0"), MOST_OTHER))
    rows = (docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].alias("text")).where("text is not null").join(F.broadcast(sample), "key")
            .orderBy(F.xxhash64("key"), "key", F.xxhash64("text")).limit(MOST_TOXIC + MOST_OTHER).select("text", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())])).combine_chunks()
        marks = whole["label"].to_numpy().astype(np.float32)
        if 0 < marks.sum() < len(marks):
            yield pa.RecordBatch.from_arrays([pa.array([train(whole["text"], marks).astype("<f4").tobytes()], pa.binary())], names=["model"])

    model = rows.coalesce(1).mapInArrow(run, "model binary").collect()
    return np.frombuffer(model[0][0], "<f4") if model else np.append(np.zeros(BUCKETS, np.float32), np.float32(-50))


def score(docs: DataFrame, model: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row; columns of these names are replaced."""
    added = ("score", "predicted")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("kept"), docs[f"`{text}`"].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @gives_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(scores(batch["text"], shared.value, hasher), pa.float64())], names=["kept", "score"])

    scored = packed.mapInArrow(run, f"kept {packed.schema['kept'].dataType.simpleString()}, score double")
    return scored.select("kept.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
