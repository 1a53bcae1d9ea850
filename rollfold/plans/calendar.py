"""Calendar chunks: periods of n years, months, days, hours, minutes or seconds.

Month and year chunks are counted from the start and clamped to short
months, so a chunk never overflows into the next month.  Rows are assigned
to chunks by arithmetic on their time, so no range join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.functions.timegrid import add_months

FIXED_SECONDS = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
UNITS = ("YEAR", "MONTH", *FIXED_SECONDS)


def chunk_bounds(start: dt.datetime, end: dt.datetime, unit: str, n: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Chunk bounds covering ``[start, end)``; the last chunk ends at ``end`` or later."""
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit}")
    out, k = [], 0
    while True:
        if unit in ("YEAR", "MONTH"):
            months = n * (12 if unit == "YEAR" else 1)
            lo = dt.datetime.combine(add_months(start.date(), k * months), start.time())
            hi = dt.datetime.combine(add_months(start.date(), (k + 1) * months), start.time())
        else:
            step = dt.timedelta(seconds=FIXED_SECONDS[unit] * n)
            lo, hi = start + k * step, start + (k + 1) * step
        if lo >= end:
            return out
        out.append((lo, hi))
        k += 1


def calendar_chunks(spark: SparkSession, start: dt.datetime, end: dt.datetime, unit: str, n: int,
                    as_dates: bool = False) -> DataFrame:
    """The chunks as rows ``chunk_index, chunk_start, chunk_end``; whole dates for day and coarser units."""
    bounds = chunk_bounds(start, end, unit, n)
    rows = [(i, lo.date() if as_dates else lo, hi.date() if as_dates else hi) for i, (lo, hi) in enumerate(bounds)]
    t = "date" if as_dates else "timestamp_ntz"
    return spark.createDataFrame(rows, f"chunk_index long, chunk_start {t}, chunk_end {t}")


def chunk_index(ts: Column, start: dt.datetime, unit: str, n: int) -> Column:
    """Index of the calendar chunk holding ``ts``."""
    if unit in ("YEAR", "MONTH"):
        months = n * (12 if unit == "YEAR" else 1)
        elapsed = (F.year(ts) - start.year) * 12 + F.month(ts) - start.month
        before_anchor = F.dayofmonth(ts) < F.lit(start.day)
        return F.floor((elapsed - F.when(before_anchor, 1).otherwise(0)) / F.lit(months)).cast("long")
    days = F.datediff(F.to_date(ts), F.lit(start.date())).cast("long")
    secs = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts) \
        - (start.hour * 3600 + start.minute * 60 + start.second)
    return F.floor(secs / F.lit(FIXED_SECONDS[unit] * n)).cast("long")
