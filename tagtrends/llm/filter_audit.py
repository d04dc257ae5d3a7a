"""What each of five quality filters removes, alone and in every order of application.

The filters fail short texts (A), texts that repeat their words (B), shouting (C),
symbols (D) and texts that an earlier document already holds (E).  For E, full texts
are dealt to tasks by ranges of their first bytes.  The ranges follow the data: Spark
samples the beginnings and cuts narrower ranges where texts crowd, and texts with one
beginning are told apart by a hash of the whole.  Each task inserts its texts into
compressed tries whose ends hold the smallest id; a text that ends where a smaller id
stands is a repeat.

A document is then one bit mask of the filters it fails.  Counting masks is all that
120 orders need: what is left after some filters is the number of masks without their bits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.store import stored

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that do not begin a code point

# Bytes at the beginning of a text that ranges are cut by.
HEAD_BYTES = 64

# A trie is given up for a new one beyond so many bytes of text.
TRIE_BYTES = 1 << 24

# Bytes of a text split into words at once.
PIECE_BYTES = 1 << 20


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the ``carry`` columns and ``fails``: bit n is set where the document fails filter n of ``FILTERS``.

    One row per document.  A null text is empty, and all empty texts are equal.  Of
    equal texts, those with the smallest key pass E; a null key is the smallest.
    Memory follows the longest text, not the number of equal ones.
    """
    rows = docs.select(docs[f"`{key}`"].alias("key"), F.struct(*[docs[f"`{c}`"] for c in (key, *carry)]).alias("own"),
                       F.coalesce(docs[f"`{text}`"], F.lit("")).cast("binary").alias("text"))
    types = f"key {rows.schema['key'].dataType.simpleString()}, own {rows.schema['own'].dataType.simpleString()}, fails int"
    screened = stored(rows.mapInArrow(_screen, f"{types}, text binary"), "screened")
    order = (F.substring("text", 1, HEAD_BYTES), F.xxhash64("text"))
    dealt = (screened.where("text is not null").withColumns({"head": order[0], "hash": order[1]})
             .repartitionByRange("head", "hash").sortWithinPartitions("head", "hash", "key").drop("head"))
    known = screened.where("text is null").select("own", "fails")
    return known.unionByName(dealt.mapInArrow(_find_repeats, types).select("own", "fails")).select("own.*", "fails")


def audit(failed: DataFrame, part: str, **counted: str) -> DataFrame:
    """Counts for every part, order of the filters and step; at each step one filter is applied.

    ``kept`` documents are left after the step, ``removed`` fall to it, ``redundant`` ones
    fail its filter but fell before, ``unique_fails`` fail no other.  ``shapley`` sums
    ``removed`` over all orders.  Each further argument names a boolean column whose true
    rows are counted among the removed.  All steps of a part are there, with zeros.
    """
    masks = failed.groupBy(failed[f"`{part}`"].alias("part"), "fails").agg(
        F.count("*").alias("all"), *[F.count_if(failed[f"`{column}`"]).alias(name) for name, column in counted.items()])
    every = range(1 << len(FILTERS))
    free = masks.groupBy("part").agg(*[  # free[s]: documents that fail none of the filters in s
        F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(s) == 0, F.col(name)).otherwise(0)) for s in every]).alias(name)
        for name in ("all", *counted)])

    def falls(name: str, before: Column, after: Column) -> Column:
        return F.get(name, before) - F.get(name, after)
    values = [sum(factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) * falls("all", F.lit(s), F.lit(s | 1 << f))
                  for s in every if not s >> f & 1) for f in range(len(FILTERS))]
    steps = [{"filter_order": "".join(order), "step": n + 1, "filter": FILTERS.index(f), "before": sum(1 << FILTERS.index(g) for g in order[:n])}
             for order in permutations(FILTERS) for n, f in enumerate(order)]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter int, before int>>")
    rows = free.withColumn("values", F.array(*values)).select("*", F.inline(steps))
    own = F.expr("shiftleft(1, filter)")
    after = F.col("before").bitwiseOR(own)
    return rows.select(
        "part", "filter_order", "step", F.get("all", after).alias("kept"), falls("all", F.col("before"), after).alias("removed"),
        (falls("all", F.lit(0), own) - falls("all", F.col("before"), after)).alias("redundant"),
        falls("all", F.lit(len(every) - 1) - own, F.lit(len(every) - 1)).alias("unique_fails"),
        *[falls(name, F.col("before"), after).alias(name) for name in counted], F.get("values", F.col("filter")).alias("shapley"))


_SPACE = re.compile(rb"[\t-\r ]|\Z")


def _count_words(text: bytes) -> tuple[int, int]:
    """Words and distinct words."""
    words, distinct, start = 0, set(), 0
    while start < len(text):
        end = _SPACE.search(text, start + PIECE_BYTES).start() if start + PIECE_BYTES < len(text) else len(text)
        piece = text[start:end].split()
        words += len(piece)
        distinct.update(piece)
        start = end
    return words, len(distinct)


def _fails(text: bytes) -> int:
    """The bits of filters A to D."""
    words, distinct = _count_words(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    checks = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words,
              100 * capitals > MOST_CAPITALS_PERCENT * len(text.translate(None, CONTINUED)), len(text.translate(None, SYMBOLS)) < len(text))
    return sum(failed << bit for bit, failed in enumerate(checks))


def _rank(key) -> tuple:
    return (key is not None, key)


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply filters A to D; of equal texts in a batch, only those with the smallest key keep their text."""
    for batch in batches:
        keys, texts = batch["key"].to_pylist(), batch["text"].to_pylist()
        least: dict[bytes, tuple[tuple, int]] = {}
        for key, text in zip(keys, texts):
            known = least.get(text)
            if known is None:
                least[text] = _rank(key), _fails(text)
            elif _rank(key) < known[0]:
                least[text] = _rank(key), known[1]
        fails = [least[text][1] for text in texts]
        first = [_rank(key) == least[text][0] for key, text in zip(keys, texts)]
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["own"], pa.array([f if own else f | REPEATED for f, own in zip(fails, first)], pa.int32()),
             pa.array([text if own else None for text, own in zip(texts, first)], pa.binary())], names=["key", "own", "fails", "text"])


class TextTrie:
    """A compressed trie of byte strings; where one ends, the key that came first with it is kept."""

    def __init__(self) -> None:
        self.root = [b"", {}]  # the bytes that lead to a node, its children by first byte, and the key if a text ends here
        self.size = 0

    def first_key(self, text: bytes, key):
        """Insert a text and return the first key that it was inserted with."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}]
                self.size += len(text) - at
            elif not text.startswith(child[0], at):
                shared = _shared(child[0], text[at:at + len(child[0])])
                upper = node[1][text[at]] = [child[0][:shared], {child[0][shared]: child}]
                child[0] = child[0][shared:]
                child = upper
            node, at = child, at + len(child[0])
        if len(node) == 2:
            node.append(key)
        return node[2]


def _shared(a: bytes, b: bytes) -> int:
    """The length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the texts of a sorted partition that a smaller key has; equal texts stand together, smallest key first."""
    trie, last = TextTrie(), None
    for batch in batches:
        fails = []
        for key, mask, text, own_hash in zip(*(batch[c].to_pylist() for c in ("key", "fails", "text", "hash"))):
            if own_hash != last and trie.size > TRIE_BYTES:
                trie = TextTrie()
            last = own_hash
            fails.append(mask if trie.first_key(text, key) == key else mask | REPEATED)
        yield pa.RecordBatch.from_arrays([batch["key"], batch["own"], pa.array(fails, pa.int32())], names=["key", "own", "fails"])
