"""Helpers for UTC times stored as ``timestamp_ntz``. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    minute,
    pmod,
    second,
    substring,
    unix_date,
    unix_micros,
    when,
)

# The format producers use for created_at: yyyy-MM-dd HH:mm:ss. Year 0 is invalid.
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def timestamp_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(text).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string. Return null unless it is a valid time in exactly ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, TIMESTAMP_LENGTH)


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, truncating fractional seconds."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    return ((days * 24 + hour(timestamp)) * 60 + minute(timestamp)) * 60 + second(
        timestamp
    )


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned interval of the given length that contains ``timestamp``."""
    unix_time = epoch_seconds(timestamp)
    return timestamp_literal("1970-01-01") + (
        unix_time - pmod(unix_time, seconds)
    ) * expr("INTERVAL 1 SECOND")


def as_utc(instant: Column) -> Column:
    """Convert an instant, such as a broker timestamp, to a UTC ``timestamp_ntz``."""
    return timestamp_literal("1970-01-01") + unix_micros(instant) * expr(
        "INTERVAL 1 MICROSECOND"
    )
