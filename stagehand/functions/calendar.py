"""Calendar predicates on UTC ``timestamp_ntz`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_start(year: int) -> Column:
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def in_year(ts: Column | str, year: int) -> Column:
    """Half-open range test, so the predicate reaches the Parquet scan.

    NULL never lies in a year.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= year_start(year)) & (col < year_start(year + 1))


def clock_literal(clock: dt.datetime | str) -> Column:
    """A fixed batch clock as a ``timestamp_ntz`` literal."""
    if isinstance(clock, str):
        clock = dt.datetime.fromisoformat(clock)
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")


DEFAULT_CLOCK = dt.datetime(2025, 1, 31, 13, 4, 5)
