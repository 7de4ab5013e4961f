"""Date and time helpers. All assume a UTC session time zone; see ``session.configure``."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    date_trunc,
    datediff,
    expr,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    make_dt_interval,
    next_day,
    regexp_extract,
    sequence,
    timestamp_diff,
    trunc,
    unix_micros,
    weekday,
    when,
)

from schoolsignal.functions.columns import ColumnOrName, as_column
from schoolsignal.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000
LEADING_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a date or timestamp."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return lit(datetime.combine(day, time(), UTC))


def require_monday(day: date) -> None:
    """Raise ``ValueError`` unless ``day`` is a Monday."""
    if day.weekday() != 0:
        raise ValueError(f"Snapshots are taken on Mondays, but {day} is a {day:%A}")


def to_local_time(timestamp: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``; null if the time zone is null."""
    return from_utc_timestamp(timestamp, as_column(timezone)).cast("timestamp_ntz")


def truncate_to_local_hour(timestamp: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Truncate a timestamp to the local hour in ``timezone``, for any UTC offset."""
    local_time = from_utc_timestamp(timestamp, as_column(timezone))
    return date_trunc("hour", local_time).cast("timestamp_ntz")


def is_weekday(timestamp: ColumnOrName) -> Column:
    """Return true for Monday through Friday."""
    return weekday(timestamp) < 5


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return trunc(timestamp, "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(timestamp, "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractions."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 24-hour periods (not calendar days) between timestamps, truncated toward zero."""
    return timestamp_diff("DAY", start, end)


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading yyyy-MM-dd date of a device-reported timestamp; null if invalid."""
    return regexp_extract(text, LEADING_DATE_PATTERN, 0).try_cast("date")


def count_weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the Monday-to-Friday dates from ``start`` to ``end``, inclusive."""
    weeks_apart = integer_divide(datediff(week_start(end), week_start(start)), 7)
    weekdays_through_end = least(weekday(end) + 1, lit(5))
    weekdays_before_start = least(weekday(start), lit(5))
    return weeks_apart * 5 + weekdays_through_end - weekdays_before_start


def mondays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of Mondays from ``start`` to ``end``, inclusive; null if there are none."""
    first_monday = next_day(date_sub(start, 1), "Mon")
    return when(
        first_monday <= as_column(end),
        sequence(first_monday, end, expr("INTERVAL 7 DAYS")),
    )


def snapshot_dates_covering(
    day: ColumnOrName, start: date, end: date, window_days: int
) -> Column:
    """Return the Mondays in ``[start, end]`` whose lookback window contains a non-null ``day``.

    Exploding these four or five dates avoids a range join with a calendar table.
    """
    return mondays_between(
        greatest(day, lit(start)), least(date_add(day, window_days), lit(end))
    )
