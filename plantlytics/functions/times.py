"""Column expressions for wall-clock timestamps.

All timestamps are ``timestamp_ntz``. Several built-ins (``date_trunc``, ``date_format``,
``timestampdiff``) convert such values through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName, as_column
from plantlytics.functions.numbers import round_to_decimal

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the day."""
    return F.to_date(ts).cast("timestamp_ntz")


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(ts) + F.hour(ts) * F.lit(HOUR)


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(ts), "month")


def months_of_year(year: int) -> Column:
    """Return an array with the first day of each month of the year."""
    return F.sequence(
        F.lit(date(year, 1, 1)), F.lit(date(year, 12, 1)), F.expr("INTERVAL 1 MONTH")
    )


def interval_to_units(interval: ColumnOrName, unit: timedelta) -> Column:
    """Convert an interval to whole units, truncating toward zero."""
    return F.call_function("div", interval, F.lit(unit))


def elapsed_units(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole units elapsed from ``start`` to ``end``."""
    return interval_to_units(as_column(end) - as_column(start), unit)


def to_epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return elapsed_units(timestamp_literal(_EPOCH), ts)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_epoch_micros``."""
    return timestamp_literal(_EPOCH) + as_column(micros) * F.lit(MICROSECOND)


def units_to_micros(duration: ColumnOrName, unit: timedelta) -> Column:
    """Convert a decimal duration in the given unit to microseconds."""
    return as_column(duration) * Decimal(unit // MICROSECOND)


def micros_to_units(
    micros: ColumnOrName, unit: timedelta, scale: int, precision: int = 18
) -> Column:
    """Convert microseconds to the given unit, rounded to ``scale`` decimal places (at most six)."""
    # Truncating to one extra place rounds the same way and avoids a slow decimal division.
    step_size = Decimal(1).scaleb(-scale - 1)
    num_steps = F.call_function(
        "div", micros, F.lit(int(unit // MICROSECOND * step_size))
    )
    return round_to_decimal(num_steps * step_size, scale, precision)


def in_period(ts: ColumnOrName, start: date | datetime, end: date | datetime) -> Column:
    """Check whether a timestamp is in the half-open range ``[start, end)``."""
    return (as_column(ts) >= timestamp_literal(start)) & (
        as_column(ts) < timestamp_literal(end)
    )


def in_year(ts: ColumnOrName, year: int) -> Column:
    """Check whether a timestamp is in the calendar year, using a range for Parquet pushdown."""
    return in_period(ts, date(year, 1, 1), date(year + 1, 1, 1))


def in_trailing_days(ts: ColumnOrName, as_of: datetime, days: int) -> Column:
    """Check whether a timestamp is in the trailing window ``(as_of - days, as_of]``."""
    return (as_column(ts) > timestamp_literal(as_of - days * DAY)) & (
        as_column(ts) <= timestamp_literal(as_of)
    )


def format_month(ts: ColumnOrName) -> Column:
    """Format a timestamp as year and month, e.g. ``2026-03``."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def format_datetime(ts: ColumnOrName) -> Column:
    """Format a timestamp truncated to the minute, e.g. ``25.03.2026 14:05``."""
    time_part = F.format_string(" %02d:%02d", F.hour(ts), F.minute(ts))
    return F.concat(F.date_format(F.to_date(ts), "dd.MM.yyyy"), time_part)
