"""Timestamp parsing, formatting and arithmetic.

Timestamps are UTC values without a time zone (``timestamp_ntz``). Spark's ``date_trunc`` and
``date_format`` convert through the session time zone, which shifts values that fall in a
daylight-saving gap, so this module avoids both.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 formats used by producers: a date, an optional time and, only after a time, an optional UTC offset.
# Group 1 captures the local date and time without the offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r"(?::[0-5][0-9](?:\.[0-9]{3}(?:[0-9]{3})?)?)?"
TIMESTAMP_PATTERN = (
    rf"\A({_DATE}(?:[T ]{_HOUR_MINUTE}{_SECONDS}|\z))(?:Z|[+-]{_HOUR_MINUTE})?\z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, or null if invalid. Any UTC offset is dropped, not applied."""
    return F.expr(
        f"try_cast(regexp_extract({text}, r'{TIMESTAMP_PATTERN}', 1) AS timestamp_ntz)"
    )


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, omitting the fraction when it is zero."""
    # The cast trims trailing zeros from the fraction and padding restores them. If there is no fraction,
    # padding adds seven zeros, which are then removed.
    return F.expr(
        f"replace(rpad(replace(CAST({timestamp} AS string), ' ', 'T'), 26, '0'), '0000000', '')"
    )


def truncate_to_millis(timestamp: str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    # Interval division rounds, so add half a millisecond before dividing and subtract one millisecond afterward.
    rounded_up = (
        f"({timestamp} - {_YEAR_ONE} + INTERVAL 500 MICROSECONDS) / 1000 * 1000"
    )
    return F.expr(f"{_YEAR_ONE} + ({rounded_up} - INTERVAL 1 MILLISECOND)")


def to_year_month(timestamp: str) -> Column:
    """Convert a timestamp or date to a yyyyMM integer."""
    return F.expr(f"year({timestamp}) * 100 + month({timestamp})")


def epoch_micros(timestamp: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.expr(
        f"CAST(CAST({timestamp} - {_EPOCH} AS decimal(18,6)) * 1000000 AS bigint)"
    )


def epoch_millis(timestamp: str) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return F.expr(
        f"CAST(floor(CAST({timestamp} - {_EPOCH} AS decimal(18,6)) * 1000) AS bigint)"
    )


def truncate_to_period(timestamp: str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-length period. Periods are aligned to the Unix epoch."""
    return F.expr(timestamp) - F.expr(_MICROSECOND) * F.pmod(
        epoch_micros(timestamp), F.lit(duration_to_micros(period))
    )


def to_zoned_timestamp(timestamp: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's zoned timestamp, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(timestamp))


def to_utc_ntz(zoned_timestamp: str) -> Column:
    """Convert a zoned timestamp to a UTC ``timestamp_ntz``. Inverse of :func:`to_zoned_timestamp`."""
    return F.expr(f"{_EPOCH} + {_MICROSECOND} * unix_micros({zoned_timestamp})")


def current_utc_timestamp() -> Column:
    """Return the current UTC time. In streaming, this is the micro-batch timestamp and is stable across retries."""
    return to_utc_ntz("current_timestamp()")


def current_load_timestamp() -> Column:
    """Return the load timestamp for stored rows: the current UTC time truncated to seconds."""
    return to_utc_ntz("timestamp_seconds(unix_seconds(current_timestamp()))")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as a string accepted by Spark windows and watermarks."""
    return f"{duration_to_micros(duration)} microseconds"


def to_interval_sql(duration: timedelta) -> str:
    """Format a duration as a SQL ``INTERVAL`` literal."""
    return f"INTERVAL {format_duration(duration)}"


def to_timestamp_sql(dt: datetime) -> str:
    """Format a UTC datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{dt.isoformat()}'"


def datetime_to_year_month(dt: datetime) -> int:
    """Convert a datetime to a yyyyMM integer."""
    return dt.year * 100 + dt.month


def format_window_label(window_duration: timedelta) -> str:
    """Format a window duration as a report label, such as ``1min`` or ``45s``."""
    minutes, remainder = divmod(window_duration, timedelta(minutes=1))
    return f"{window_duration.total_seconds():g}s" if remainder else f"{minutes}min"
