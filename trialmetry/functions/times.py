"""Arithmetic on ``timestamp_ntz`` values, where a day is always 24 hours.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` apply the session time zone and shift values
around daylight-saving transitions, so these expressions use plain intervals and dates instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    trunc,
    when,
)

ColumnOrName = Column | str

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TRIAL_WEEKS = (1, 2, 3, 4)


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal."""
    return expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(HOUR)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(DAY)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from ``start`` to ``end``, rounded down, so -12 hours gives -1."""
    return floor(days_between(start, end)).cast("int")


def trial_day(days: ColumnOrName = "days_into_trial") -> Column:
    """Return the integer trial day, clamping negative values to 0 and preserving nulls."""
    days = _to_column(days)
    return when(days < 0, 0).otherwise(floor(days)).cast("int")


def trial_week(day: ColumnOrName) -> Column:
    """Return the trial week (1 to 4) for an integer trial day, or null from day 28 onwards."""
    day = _to_column(day)
    return when(day < 7 * len(TRIAL_WEEKS), floor(day / 7) + 1).cast("int")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return floor(epoch_micros(timestamp) / to_micros(width))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = _to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return trunc(_to_column(timestamp).cast("date"), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the first day of the month."""
    return trunc(_to_column(timestamp).cast("date"), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(_to_column(timestamp).cast("date"), "yyyy-MM")
