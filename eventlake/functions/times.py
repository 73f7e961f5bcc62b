"""ISO 8601 timestamps, tumbling windows and durations. Assumes the session time zone is UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# A date, optionally followed by a time and then a UTC offset. Spark's cast alone would also
# accept "2026", "now", padded strings and time zone names.
_ISO_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?)?\z"
)
_MINUTES_BEFORE_ZONE_PATTERN = r"^.{16}(?=[Z+-])"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_iso_time(text: str) -> str:
    """Build SQL that parses ISO 8601 ``text``, truncating to microseconds; null if it is invalid."""
    validated = f"regexp_extract({text}, r'{_ISO_TIME_PATTERN}', 0)"
    with_seconds = (
        f"regexp_replace({validated}, r'{_MINUTES_BEFORE_ZONE_PATTERN}', '$0:00')"
    )
    return f"try_cast({with_seconds} AS timestamp)"


def format_iso_time(timestamp: str) -> str:
    """Build SQL that formats ``timestamp`` as ISO 8601 with microseconds and a UTC offset."""
    return rf"date_format({timestamp}, 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSxxx')"


def to_utc(dt: datetime) -> datetime:
    """Convert to UTC, treating naive datetimes as UTC regardless of the system time zone."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    return to_micros(to_utc(dt) - _EPOCH)


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def window_start(timestamp: Column | str, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``size`` containing ``timestamp``."""
    since_epoch = F.unix_micros(timestamp)
    return F.timestamp_micros(since_epoch - F.pmod(since_epoch, F.lit(to_micros(size))))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the date of ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "week")
