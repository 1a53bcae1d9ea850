"""Time-grid functions on zone-less timestamps.

All arithmetic stays on ``timestamp_ntz`` and dates, so results do not depend
on the session time zone: minutes are counted from an origin with date and
clock fields, and converted back with ``timestampadd``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1)
MILLENNIUM = dt.datetime(2000, 1, 1)


def ntz(value: dt.datetime | dt.date | str | None) -> Column:
    """A ``timestamp_ntz`` literal, built from its text so no time zone takes part."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def literal_for(value, dtype: T.DataType) -> Column:
    """A literal of the given column type; zone-less timestamps are built without a time zone."""
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, (dt.datetime, dt.date, str)):
        return ntz(value)
    return F.lit(value).cast(dtype)


def minutes_since(ts: Column, origin: dt.datetime = EPOCH) -> Column:
    """Whole minutes from ``origin`` to ``ts``, seconds dropped."""
    days = F.datediff(F.to_date(ts), F.lit(origin.date()))
    own = F.hour(ts) * 60 + F.minute(ts)
    base = origin.hour * 60 + origin.minute
    return days.cast("long") * 1440 + own - base


def from_minutes(n: Column, origin: dt.datetime = EPOCH) -> Column:
    """The timestamp ``n`` minutes after ``origin``."""
    return F.timestamp_add("MINUTE", n, ntz(origin))


def bucket_floor(ts: Column, minutes: int, origin: dt.datetime = EPOCH) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``, counted from ``origin``."""
    m = minutes_since(ts, origin)
    return from_minutes(F.floor(m / F.lit(minutes)) * minutes, origin)


def bucket_nearest(ts: Column, minutes: int, origin: dt.datetime = MILLENNIUM) -> Column:
    """Nearest ``minutes`` mark counted from ``origin``, seconds ignored, halves upward.

    With 5 minutes, minute 2 goes down and minutes 3 and 4 go up.
    """
    m = minutes_since(ts, origin)
    return from_minutes(F.floor((m * 2 + minutes) / F.lit(2 * minutes)) * minutes, origin)



def whole_seconds_between(a: Column, b: Column) -> Column:
    """Number of whole-second boundaries from ``a`` to ``b`` (both truncated to the second)."""
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    secs = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return days * 86400 + secs(b) - secs(a)


def seconds_between(a: Column, b: Column) -> Column:
    """Exact seconds, with microseconds, from ``a`` to ``b`` as a decimal."""
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("decimal(20,6)")
    secs = lambda t: (F.hour(t) * 3600 + F.minute(t) * 60).cast("decimal(20,6)") + F.date_part(F.lit("SECOND"), t)
    return days * 86400 + secs(b) - secs(a)


def hours_between(a: Column, b: Column) -> Column:
    """Exact hours from ``a`` to ``b`` as a double."""
    return (seconds_between(a, b) / F.lit(3600)).cast("double")


def quarter_start(d: dt.date) -> dt.date:
    """First day of the quarter holding ``d``."""
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    """``d`` moved by ``n`` calendar months, clamped to the month's last day."""
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (first_next - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def default_ready_time(now: dt.datetime) -> dt.datetime:
    """The day before the previous quarter began, the ready time of a source with no data."""
    prev_q = add_months(quarter_start(now.date()), -3)
    d = prev_q - dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day)
