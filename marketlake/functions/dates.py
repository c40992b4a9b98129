"""Date helpers written as ranges, so that filters reach the Parquet scan and partition pruning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_range(c: Column, year: int) -> Column:
    """``c`` falls in calendar year ``year``: half-open [y-01-01, (y+1)-01-01).

    Written as a range rather than ``year(c) = y`` because only a range is pushed to Parquet.
    """
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def month_start(c: Column) -> Column:
    """First day of the calendar month of ``c``."""
    return F.trunc(c, "month")


def date_bounds(c: Column, start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """``start <= c <= end``, both inclusive; a ``None`` bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    return cond
