"""Arithmetic on wall-clock times (`timestamp_ntz`).

Spark's `date_trunc`, `timestamp_diff` and `date_format` convert through the session time zone and shift
times that fall into a daylight-saving gap. These expressions give the same result in every time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    second,
    year,
)

from casemirror.defaults import LOOKBACK_HOURS

HOUR = timedelta(hours=1)


def wall_clock(moment: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal, or null if `moment` is None."""
    return lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(time)
    )


def elapsed(start: Column, end: Column, unit: timedelta = HOUR) -> Column:
    """Return the signed, unrounded duration from `start` to `end`, measured in `unit`."""
    return (end - start).cast("decimal(18,6)").cast("double") / unit.total_seconds()


def period_number(time: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of size `duration` containing `time`, counted from the Unix epoch."""
    return floor(elapsed(wall_clock(datetime(1970, 1, 1)), time, duration))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Return the signed number of hour boundaries crossed, e.g. 1 from 10:59:59 to 11:00:00."""
    return elapsed(hour_start(start), hour_start(end)).cast("bigint")


def lookback_cutoff(since: Column, hours: int = LOOKBACK_HOURS) -> Column:
    """Return the earliest timestamp that is fewer than `hours` hour boundaries before `since`."""
    return hour_start(since) - lit(timedelta(hours=hours - 1))


def format_stamp(time: Column) -> Column:
    """Format a timestamp as MM/dd/yyyy HH:mm:ss for human-readable summaries."""
    time_of_day = format_string(
        " %02d:%02d:%02d", hour(time), minute(time), second(time)
    )
    return concat(date_format(time.cast("date"), "MM/dd/yyyy"), time_of_day)


def month_index(date: Column | str) -> Column:
    """Return the month number counted from year 0, for range windows over calendar months."""
    return year(date) * 12 + month(date)
