"""Timestamp expressions. Timestamps are `timestamp_ntz` values interpreted as UTC.

Spark's built-in `date_trunc`, `unix_micros` and `date_format` convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These helpers are independent of
the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_PERIOD_ORIGIN = "TIMESTAMP_NTZ '-1000-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal that is constant across rows and task retries."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_iso(column: ColumnOrName) -> Column:
    """Parse an ISO timestamp string to UTC, or null if invalid. A missing offset implies UTC."""
    column = as_column(column)
    has_offset = column.endswith("Z") | F.substring(column, -6, 1).isin("+", "-")
    with_offset = F.when(has_offset, column).otherwise(F.concat(column, F.lit("Z")))
    return F.when(
        column.rlike(_ISO_TIMESTAMP_PATTERN),
        from_instant(with_offset.try_cast("timestamp_ltz")),
    )


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the sequential index of the `duration`-long period that contains the timestamp."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_PERIOD_ORIGIN), F.lit(duration)
    )


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, the only type a watermark accepts."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a `timestamp_ltz` to a UTC `timestamp_ntz`; the inverse of `to_instant`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(instant)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.trunc(to_utc_date(timestamp), "week")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_time(timestamp, HOUR)


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the second."""
    return truncate_time(timestamp, timedelta(seconds=1))


def truncate_time(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Truncate a timestamp to a multiple of `unit`."""
    remainder = F.pmod(epoch_micros(timestamp), F.lit(duration_micros(unit)))
    return as_column(timestamp) - F.expr(_MICROSECOND) * remainder
