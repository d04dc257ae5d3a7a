"""Intermediate tables in the cluster's shared folder, and the rows they refer to."""

from __future__ import annotations

import json
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.session import new_work_dir

# A file's rows are numbered in so many bits, its place among the files in the bits above.
FILE_ROWS_BITS = 40

# Bits of one of Spark's bitmaps, and most bitmaps that are sent to all tasks: 64 MB.
BITMAP_BITS = 32768
MOST_BITMAPS = 16384


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and continue from the file.

    For intermediates that several branches read: they are computed once, a lost
    executor costs no recomputation behind them, and their sizes are known to
    the planner.  The folders can be deleted once the job's result is written.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_in_table(table: DataFrame) -> Column:
    """A unique number for each row of a table stored as Parquet: rising by file path, then by place in the file.

    How a scan splits the files does not change it, so that a decision can be
    joined back to its row by a later scan, even where keys are null or repeated.
    """
    # Paths of rows are written without an empty host.
    paths = sorted(path.replace(":///", ":/", 1) for path in table.inputFiles())
    # Paths lie in as many buckets as there are paths, so finding one takes as long among many as among few.
    buckets: list[list[dict]] = [[] for _ in paths or [None]]
    for number, path in enumerate(paths, 1):
        buckets[crc32(path.encode()) % len(buckets)].append({"path": path, "number": number})
    scanned = table.metadataColumn("_metadata")
    own = F.get(F.from_json(F.lit(json.dumps(buckets)), "array<array<struct<path string, number long>>>"),
                (F.crc32(scanned["file_path"].cast("binary")) % len(buckets)).cast("int"))
    file = F.get(F.filter(own, lambda known: known["path"] == scanned["file_path"]), 0)["number"]
    known = F.coalesce(file, F.raise_error(F.concat(F.lit("not a file of the table: "), scanned["file_path"])).cast("long"))
    return F.call_function("shiftleft", known, F.lit(FILE_ROWS_BITS)) + scanned["row_index"]


def row_number_in_scan() -> Column:
    """A unique number for each row of one scan.

    Another scan may split the files differently and number the rows otherwise, so
    rows are joined back by ``row_in_table`` instead.
    """
    return F.monotonically_increasing_id()


def keep_rows(table: DataFrame, rows: DataFrame, row: str = "row") -> DataFrame:
    """The rows of a stored table whose numbers are in ``rows``, all columns unchanged."""
    packed = _numbered(table, row)
    return maybe_among(packed, rows, row).where("maybe").join(rows.select(row), row, "left_semi").select("kept.*")


def drop_rows(table: DataFrame, rows: DataFrame, row: str = "row") -> DataFrame:
    """The rows of a stored table whose numbers are not in ``rows``, all columns unchanged."""
    packed = maybe_among(_numbered(table, row), rows, row)
    return packed.where("not maybe").select("kept.*").unionByName(packed.where("maybe").join(rows.select(row), row, "left_anti").select("kept.*"))


def maybe_among(table: DataFrame, rows: DataFrame, row: str = "row") -> DataFrame:
    """Add ``maybe``: true for every row whose number is in ``rows``, and for few others.

    A join that needs only few rows of a wide table need not move the rest.  The
    numbers are marked in a bitmap that all tasks get; it has 16 bits for each number and
    ends at ``MOST_BITMAPS`` times 4 kB.  Beyond that more rows pass than need to.
    """
    bits = BITMAP_BITS * min(MOST_BITMAPS, rows.count() * 16 // BITMAP_BITS + 1)
    spot = F.pmod(F.xxhash64(row), F.lit(bits))
    maps = rows.select(spot.alias("spot")).groupBy(F.expr(f"spot div {BITMAP_BITS}").alias("map")).agg(F.bitmap_construct_agg(F.expr(f"spot % {BITMAP_BITS}")).alias("bitmap"))
    marked = table.withColumn("spot", spot).withColumn("map", F.expr(f"spot div {BITMAP_BITS}")).join(F.broadcast(maps), "map", "left")
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast(spot % {BITMAP_BITS} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_set = F.coalesce(F.expr("shiftleft(1, cast(spot % 8 as int))").bitwiseAND(byte) != 0, F.lit(False))
    return marked.select(*table.columns, is_set.alias("maybe"))


def _numbered(table: DataFrame, row: str) -> DataFrame:
    return table.select(row_in_table(table).alias(row), F.struct(*[table[f"`{c}`"] for c in table.columns]).alias("kept"))
