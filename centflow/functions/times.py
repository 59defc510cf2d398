"""Arithmetic on ``timestamp_ntz`` values, which are always interpreted as UTC.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` use the session time zone and shift timestamps
that fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

Clock = Callable[[], datetime]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_timestamp_literal(moment: datetime) -> str:
    """Format a datetime as a SQL ``TIMESTAMP_NTZ`` literal. Naive datetimes are treated as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'"


def instant(moment: datetime) -> Column:
    """Return a datetime as a literal ``timestamp_ntz`` column."""
    return F.expr(to_timestamp_literal(moment))


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return F.expr(f"(`{timestamp_col}` - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def from_epoch_seconds(seconds_col: str) -> Column:
    """Convert a column of seconds since the Unix epoch to a timestamp."""
    return F.expr(f"{_EPOCH} + `{seconds_col}` * INTERVAL '1' SECOND")


def period_number(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a time; negative before period 0."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def truncate_to_day(timestamp_col: Column | str) -> Column:
    """Return the date of a timestamp."""
    return F.to_date(timestamp_col)


def truncate_to_month(timestamp_col: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")
