"""Date helpers as column expressions (UTC, calendar arithmetic)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def storage_day(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The storage day of a row as a DATE, from its partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def event_day(ts: Column | str = "timestamp") -> Column:
    """UTC calendar date of an epoch-seconds timestamp.

    Computed by day arithmetic from the epoch, so it is the UTC date whatever
    the session time zone is.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(c / 86400).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday on or before a date (time-zone free)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def day_filter(day: dt.date) -> Column:
    """Predicate on the partition columns selecting one storage day."""
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)


def day_range_filter(start: dt.date, end: dt.date) -> Column:
    """Predicate selecting storage days start..end inclusive.

    Written on the raw partition columns, so on a partitioned layout it
    becomes a partition filter and on a flat file a pushed-down row-group
    filter.
    """
    if start > end:
        raise ValueError(f"start day {start} is after end day {end}")
    key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    return key.between(lo, hi) & (F.col("year").between(start.year, end.year))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def default_run_day(now: dt.datetime | None = None, hours_back: int = 24) -> dt.date:
    """The day a daily job processes: the UTC date of now minus ``hours_back``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now - dt.timedelta(hours=hours_back)).date()


def epoch_parts(ts: Column | str = "timestamp") -> list[Column]:
    """Year, month, day, hour, minute and second (UTC) of epoch seconds, in any session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = event_day(c)
    return [F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
            *(F.pmod(F.floor(c / size), F.lit(count)).cast("int").alias(name)
              for name, size, count in (("hour", 3600, 24), ("minute", 60, 60), ("second", 1, 60)))]
