"""Helpers to compare Spark results with DuckDB statements or Python brute force."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

TABLES = ("feed_lines", "post_messages", "flat_posts", "board_messages")


def duck(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(folder) / (t + '.parquet')}')")
    return con


def _plain(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def arrow_rows(table: pa.Table) -> Counter:
    """Rows as a multiset of tuples; timestamps become UTC epoch microseconds."""
    cols = []
    for name, col in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(col.type):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64())
        cols.append(col.to_pylist())
    return Counter(tuple(_plain(v) for v in row) for row in zip(*cols))


def spark_rows(df) -> Counter:
    return arrow_rows(df.toArrow())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return arrow_rows(con.sql(sql).to_arrow_table())


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
