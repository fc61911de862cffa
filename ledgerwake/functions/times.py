"""Conversions between epoch values, strings and UTC ``timestamp_ntz`` values.

Conversions use arithmetic on a ``timestamp_ntz`` epoch, because the results of Spark's
``timestamp_millis``, ``timestampdiff`` and ``date_trunc`` depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Epoch values below this are seconds; each further factor of 1000 selects the next finer unit.
_EPOCH_SECONDS_THRESHOLD = 31_536_000_000

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_YEAR_1_US = -62_135_596_800_000_000
_YEAR_10000_US = 253_402_300_800_000_000
_DATE_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
)
_ZONE_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def _from_epoch(epoch_value: str, unit_us: int) -> str:
    in_range = f"{epoch_value} >= {_YEAR_1_US // unit_us} and {epoch_value} < {_YEAR_10000_US // unit_us}"
    return f"if({in_range}, timestampadd(microsecond, ({epoch_value}) * {unit_us}L, {_EPOCH}), null)"


def _epoch_us(timestamp: str) -> str:
    return f"(({timestamp} - {_EPOCH}) div interval '0.000001' second)"


def _floor_div(dividend: str, divisor: int) -> str:
    return f"(({dividend}) div {divisor} - if(({dividend}) % {divisor} < 0, 1, 0))"


def from_epoch_ms(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return expr(_from_epoch(millis, 1000))


def from_epoch_us(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; null outside the years 1 to 9999."""
    return expr(_from_epoch(micros, 1))


def from_epoch_days(days: str) -> Column:
    """Convert epoch days to a date; null outside the years 1 to 9999."""
    return expr(f"cast({_from_epoch(days, DAY_MS * 1000)} as date)")


def epoch_us(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return expr(_epoch_us(timestamp))


def epoch_ms(timestamp: str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return time_bucket(timestamp, 1)


def time_bucket(timestamp: str, bucket_ms: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return expr(_floor_div(_epoch_us(timestamp), bucket_ms * 1000))


def time_bucket_from_ms(millis: str, bucket_ms: int) -> Column:
    """Return the ``time_bucket`` index for a time in epoch milliseconds."""
    return expr(_floor_div(millis, bucket_ms))


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return expr(f"trunc(cast({timestamp} as date), 'month')")


def parse_timestamp(text: str) -> Column:
    """Parse a naive ISO timestamp, or an epoch value whose unit is inferred from its magnitude."""
    epoch_value = f"try_cast({text} as bigint)"
    nanos_as_micros = f"try_cast(left({text}, length({text}) - 3) as bigint)"
    return expr(
        rf"""case when {text} rlike r'^[0-9]+\z' then
                 case when {epoch_value} < {_EPOCH_SECONDS_THRESHOLD} then {_from_epoch(epoch_value, 10**6)}
                      when {epoch_value} < {_EPOCH_SECONDS_THRESHOLD * 10**3} then {_from_epoch(epoch_value, 10**3)}
                      when {epoch_value} < {_EPOCH_SECONDS_THRESHOLD * 10**6} then {_from_epoch(epoch_value, 1)}
                      else {_from_epoch(nanos_as_micros, 1)} end
             when {text} rlike r'{_DATE_TIME_PATTERN}\z' then try_cast({text} as timestamp_ntz) end"""
    )


def parse_instant(text: str) -> Column:
    """Parse an ISO timestamp and convert it to UTC, assuming UTC if it has no offset."""
    micros = f"unix_micros(try_cast({text} as timestamp_ltz))"
    return expr(
        rf"""case when {text} rlike r'{_DATE_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z'
                  then timestampadd(microsecond, {micros}, {_EPOCH})
                  when {text} rlike r'{_DATE_TIME_PATTERN}\z' then try_cast({text} as timestamp_ntz) end"""
    )


def format_instant(timestamp: str) -> Column:
    """Format a UTC timestamp as an ISO string with a ``+00:00`` offset."""
    return expr(f"concat(replace(cast({timestamp} as string), ' ', 'T'), '+00:00')")


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def to_epoch_ms(value: datetime) -> int:
    """Convert a datetime to epoch milliseconds, rounding down."""
    return (as_utc(value) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return expr(f"timestamp_ntz'{as_utc(value).isoformat()}'")
