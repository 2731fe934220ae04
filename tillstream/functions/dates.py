"""Date parameters and date predicates on wall-clock columns.

Stored order times are wall clock at UTC+5 and expense dates are UTC; both
are timestamp_ntz and are compared as stored.  Day predicates are half-open
ranges on the raw column, so Parquet filters push down and no per-row date
function runs before the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The outlet's fixed offset from UTC, used for order times.
BUSINESS_OFFSET = dt.timedelta(hours=5)


def as_date(value) -> dt.date:
    """Parse a date parameter (``date``, ``datetime`` or ``'YYYY-MM-DD'``); raise on anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value.strip()[:10])
        except ValueError as exc:
            raise ValueError(f"not a date: {value!r}") from exc
    raise ValueError(f"not a date: {value!r}")


def as_timestamp(value) -> dt.datetime:
    """Parse a wall-clock timestamp parameter (naive ``datetime`` or ISO text)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        return as_timestamp(dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00")))
    raise ValueError(f"not a timestamp: {value!r}")


def ts_lit(value) -> Column:
    """A timestamp_ntz literal (constant-folded, so it reaches the scan as a pushed filter)."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast(T.TimestampNTZType())


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast(T.DateType())


def start_of(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def in_days(col: Column | str, first, last) -> Column:
    """``col`` falls on a day from ``first`` to ``last``, both included.

    Written as ``first 00:00 <= col < last+1 00:00``; a reversed range is empty
    and a NULL time never matches.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = start_of(first)
    hi = start_of(last) + dt.timedelta(days=1)
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def on_day(col: Column | str, day) -> Column:
    """``col`` falls on ``day`` (from 00:00 inclusive to the next 00:00 exclusive)."""
    return in_days(col, day, day)


def hour_label(col: Column | str) -> Column:
    """``'HH:00'`` of a wall-clock time, as the hourly breakdown labels it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lpad(F.hour(c).cast("string"), 2, "0"), F.lit(":00"))


def month_of(col: Column | str) -> Column:
    """First day of the month of a wall-clock time, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def business_date(instant_utc) -> dt.date:
    """The outlet's calendar date of a UTC instant (the date at UTC+5)."""
    if isinstance(instant_utc, str):
        instant_utc = dt.datetime.fromisoformat(instant_utc.strip().replace("Z", "+00:00"))
    if instant_utc.tzinfo is not None:
        instant_utc = instant_utc.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (instant_utc + BUSINESS_OFFSET).date()


def business_wall_clock(instant: Column | str) -> Column:
    """Wall clock at UTC+5 of an instant column, cut to whole seconds, as timestamp_ntz.

    Computed from epoch seconds, so the result does not depend on the
    session time zone.
    """
    c = F.col(instant) if isinstance(instant, str) else instant
    secs = F.unix_seconds(c) + F.lit(int(BUSINESS_OFFSET.total_seconds()))
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def utc_wall_clock(instant: Column | str) -> Column:
    """UTC wall clock of an instant column as timestamp_ntz, independent of the session zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    micros = F.unix_micros(c)
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                      (micros / F.lit(1000000)).cast("decimal(18,6)"))


def month_so_far(as_of) -> tuple[dt.date, dt.date]:
    """The days from the first of the month to ``as_of``."""
    d = as_date(as_of)
    return d.replace(day=1), d


def ntz_to_instant(c: Column) -> Column:
    """The instant whose UTC wall clock is the timestamp_ntz ``c`` (for watermarks, which
    need instants), computed from the difference to the epoch, so the session time
    zone does not matter."""
    d = c - F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    secs = (F.extract(F.lit("DAY"), d).cast("decimal(20,0)") * 86400
            + F.extract(F.lit("HOUR"), d) * 3600 + F.extract(F.lit("MINUTE"), d) * 60
            + F.extract(F.lit("SECOND"), d))
    return F.timestamp_micros((secs * 1000000).cast("bigint"))


def prune_months(df, first, last, column: str = "month"):
    """Also filter on the ``month`` partition column when the table has one (as the
    month-split layout of backups does), so a day or range reads only its months'
    folders.  Tables without the column are returned as they are."""
    if column not in df.columns:
        return df
    a, b = as_date(first).replace(day=1), as_date(last)
    return df.where((F.col(column) >= date_lit(a)) & (F.col(column) <= date_lit(b)))

