"""Arrival batches: consecutive fixed-length slices of arrival time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrends.config import BATCH_SECONDS
from tagtrends.functions.text import col_of


def batch_id(ts: str | Column, seconds: int = BATCH_SECONDS) -> Column:
    """Whole ``seconds``-long slices since 1970-01-01 00:00 UTC.

    ``unix_micros`` of a TIMESTAMP is an instant, so the result does not depend
    on the session time zone.  Integer arithmetic keeps it exact, and the
    ``pmod`` form floors correctly for instants before 1970 as well.
    """
    micros = F.unix_micros(col_of(ts))
    width = F.lit(int(seconds) * 1_000_000)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def batch_start(batch: str | Column, seconds: int = BATCH_SECONDS) -> Column:
    """The first instant of a batch."""
    return F.timestamp_micros(col_of(batch) * F.lit(int(seconds) * 1_000_000))


def utc_day(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(column))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
