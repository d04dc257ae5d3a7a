"""Repeated lines, also with one word changed, by a deletion-neighbourhood join.

Lines within one inserted, deleted or replaced word of each other share a
variant: the line itself or the line without one of its words.  Each line emits
the hashes of its variants; equal variants meet, and the positions of the words
left out tell whether the two lines are really within the bound.  The earliest
line stays.

Most lines have no such neighbour.  Of two lines one word apart, one half of the
line is the same in both, so only lines that share a half with another line emit
variants.  Equal lines are merged before anything is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.near_copies import TASK_HASHES, _by_part, _gathered, _runs
from tagtrends.llm.store import maybe_among, row_in_table, stored
from tagtrends.llm.words import BASE, WordHasher, mixed, text_blocks

# Lines of so many words and more may differ by a word; shorter ones repeat only equal lines.
LEAST_WORDS_EDITED = 10

# A line's place in the table.
PLACE = "struct<row: bigint, at: int>"

_STEP = np.uint64(BASE)
_BACK = np.uint64(pow(BASE, -1, 2**64))


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``row, key, n_lines, repeated`` for every row of a stored table.

    ``repeated`` lists the lines (from 0) for which an earlier line of the table, by
    file path and place in the file, is equal or, from ``LEAST_WORDS_EDITED`` words on, one word away.
    Case of A-Z and white space do not count.  Lines without words are left
    alone.  Null and empty texts have one line.
    """
    texts = docs.select(row_in_table(docs).alias("row"), docs[f"`{key}`"].alias("key"), F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    schema = "row long, at int, n int, line long, halves array<long>"
    lines = stored(texts.select("row", "text").mapInArrow(_lines, schema).withColumn("place", F.struct("row", "at")), "lines")
    firsts = stored(lines.groupBy("line", "n").agg(F.min(F.struct("place", "halves")).alias("first"), F.count("*").alias("times"))
                    .select("line", "n", "times", "first.*"), "firsts")
    halves = firsts.where(f"n >= {LEAST_WORDS_EDITED - 1}").select("place", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    likely = halves.join(common, "half").select("place.row", "place.at").distinct().groupBy("row").agg(F.sort_array(F.collect_list("at")).alias("chosen"))
    likely = stored(likely, "likely")
    words = likely.agg(F.sum(F.size("chosen"))).first()[0] or 0
    parts = words * 64 // TASK_HASHES + 1
    read = maybe_among(texts.select("row", "text"), likely).where("maybe").select("row", "text")
    near = (read.join(likely, "row").mapInArrow(lambda b: _variants(b, parts), "part int, variants binary, rows binary, ats binary, left_out binary")
            .repartition(parts, "part").mapInArrow(_earliest, f"place {PLACE}, earlier {PLACE}").groupBy("place").agg(F.min("earlier").alias("earlier")))
    known = stored(firsts.join(near, "place", "left").where("times > 1 or earlier is not null")
                   .select("line", "n", F.least("place", "earlier").alias("earliest")), "known")
    repeated = lines.join(known, ["line", "n"]).where("place > earliest").groupBy("row").agg(F.sort_array(F.collect_list("at")).alias("repeated"))
    return (texts.select("row", F.col("key").alias(key), F.size(F.split("text", "\n")).alias("n_lines")).join(repeated, "row", "left")
            .withColumn("repeated", F.coalesce("repeated", F.array().cast("array<int>"))))


def drop_lines(docs: DataFrame, repeated: DataFrame, text: str = "text") -> DataFrame:
    """The stored table without the lines listed for its rows; all other columns unchanged, null texts stay null."""
    packed = docs.select(row_in_table(docs).alias("row"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("kept"))
    lines = F.split(F.col(f"kept.`{text}`"), "\n")
    rest = F.array_join(F.transform(F.filter(F.transform(lines, lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
                                             lambda x: ~F.array_contains("repeated", x["i"])), lambda x: x["line"]), "\n")
    return packed.join(repeated.select("row", "repeated"), "row").select(F.col("kept").withField(f"`{text}`", rest).alias("kept")).select("kept.*")


def _line_words(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The word hashes of every line of each text."""
    row = 0
    for _, _, data, offsets in text_blocks(texts):
        breaks = np.flatnonzero(data == 0x0A) + 1
        bounds = np.unique(np.concatenate((offsets, breaks)))
        words, first = hasher.words(data, bounds)
        begin = np.searchsorted(bounds, offsets)
        for i in range(len(offsets) - 1):
            # A text that ends with a line break has an empty last line, which holds no words.
            yield row, [words[first[j]:first[j + 1]] for j in range(begin[i], begin[i + 1])]
            row += 1


def _polynomial(words: np.ndarray) -> np.ndarray:
    """Prefix sums of word hashes times powers, from which any variant's hash follows."""
    steps = np.full(len(words), _STEP)
    steps[:1] = 1
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(steps))))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        rows, ats, sizes, hashes, halves = [], [], [], [], []
        numbers = batch["row"].to_pylist()
        for row, lines in _line_words(batch["text"], hasher):
            for at, words in enumerate(lines):
                n = len(words)
                if not n:
                    continue
                sums = _polynomial(words)
                rows.append(numbers[row])
                ats.append(at)
                sizes.append(n)
                hashes.append(int(mixed(sums[-1:]).astype(np.int64)[0]))
                # Lines of n and n + 1 words agree on one length of a half.
                cut = sorted({(n - 1) // 2, n // 2}) if n >= LEAST_WORDS_EDITED - 1 else []
                tails = [_polynomial(words[n - h:])[-1] + np.uint64(2 * h + 1) for h in cut]
                halves.append(mixed(np.array([sums[h] + np.uint64(2 * h) for h in cut] + tails, np.uint64)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(ats, pa.int32()), pa.array(sizes, pa.int32()), pa.array(hashes, pa.int64()), pa.array(halves, pa.list_(pa.int64()))],
                                         names=["row", "at", "n", "line", "halves"])


def _variants(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The line itself (left out: -1) and the line without each of its words."""
    hasher = WordHasher()
    for batch in batches:
        variants, rows, ats, left_out = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        numbers, chosen = batch["row"].to_pylist(), batch["chosen"].to_pylist()
        for row, lines in _line_words(batch["text"], hasher):
            for at in chosen[row]:
                words = lines[at]
                sums, n = _polynomial(words), len(words)
                without = sums[:-1] + (sums[-1] - sums[1:]) * _BACK
                if n < LEAST_WORDS_EDITED:
                    without = without[:0]
                variants.append(mixed(np.append(without, sums[-1])))
                rows.append(np.full(len(without) + 1, numbers[row], np.int64))
                ats.append(np.full(len(without) + 1, at, np.int32))
                left_out.append(np.append(np.arange(len(without)), -1).astype(np.int32))
        yield from _by_part(np.concatenate(variants), parts, ["variants", "rows", "ats", "left_out"], np.concatenate(rows), np.concatenate(ats), np.concatenate(left_out))


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line the earliest line within one word of it that shares a variant."""
    variants, rows, ats, left_out = _gathered(batches, variants=np.uint64, rows=np.int64, ats=np.int32, left_out=np.int32)
    # Within this task a line's place is a number: its rank among the lines here.
    ranked = np.lexsort((ats, rows))
    rows, ats = rows[ranked], ats[ranked]
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (ats[1:] != ats[:-1]))) if len(rows) else np.zeros(0, bool)
    places = np.empty(len(rows), np.int64)
    places[ranked] = np.cumsum(new) - 1
    rows, ats = rows[new], ats[new]
    order = np.lexsort((places, left_out, variants))
    variants, places, left_out = variants[order], places[order], left_out[order]
    found = np.zeros((0, 2), np.int64)
    if len(places):
        starts, lengths = _runs(variants)
        # A whole line is one word away from each line that has it as a variant; two shortened lines are if the same place is left out.
        whole = np.minimum.reduceat(np.where(left_out == -1, places, np.iinfo(np.int64).max), starts)
        any_line = np.minimum.reduceat(places, starts)
        same, run = _runs(mixed(variants) + left_out.astype(np.uint64))
        alike = np.repeat(np.minimum.reduceat(places, same), run)
        earlier = np.where(left_out == -1, np.repeat(any_line, lengths), np.minimum(np.repeat(whole, lengths), alike))
        kept = earlier < places
        found = np.unique(np.stack((places[kept], earlier[kept]), axis=1), axis=0)
    place = lambda ranks: pa.StructArray.from_arrays([pa.array(rows[ranks]), pa.array(ats[ranks])], names=["row", "at"])
    yield pa.RecordBatch.from_arrays([place(found[:, 0]), place(found[:, 1])], names=["place", "earlier"])
