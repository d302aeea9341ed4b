"""Timetable times, as seconds since the start of the service day. They may exceed 24 hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import div_trunc, div_floor
from kerbside.functions.values import ColumnOrName, column

# Hours are limited to 15 digits so that the total seconds always fit in a 64-bit integer.
_DURATION_PATTERN = r"\A0*[0-9]{1,15}:[0-5][0-9]:[0-5][0-9]\z"
_VALID_TIME_PATTERN = r"\A(?:[0-3][0-9]|4[0-7]|[0-9]):[0-5][0-9]:[0-5][0-9]\z"

_MICROSECONDS_PER_DAY = 86_400_000_000


def _to_seconds(text: Column) -> Column:
    hours = F.substring_index(text, ":", 1).try_cast("long")
    minutes, seconds = (text.substr(start, 2).try_cast("long") for start in (-5, -2))
    return hours * 3600 + minutes * 60 + seconds


def is_duration(text: ColumnOrName) -> Column:
    """Check that the text matches ``hours:MM:SS`` with no surrounding characters."""
    return column(text).rlike(_DURATION_PATTERN)


def is_valid_time(text: ColumnOrName) -> Column:
    """Check that the text is a duration with a one- or two-digit hour of at most 47."""
    return column(text).rlike(_VALID_TIME_PATTERN)


def parse_duration(text: ColumnOrName) -> Column:
    """Parse a duration to seconds without wrapping or capping: ``25:30:00`` is 91800."""
    return F.when(is_duration(text), _to_seconds(column(text)))


def parse_valid_time(text: ColumnOrName) -> Column:
    """Parse a valid time to seconds. The result has at most 172,800 distinct values."""
    return F.when(is_valid_time(text), _to_seconds(column(text)))


def has_invalid_time() -> Column:
    """Check whether a raw visit has a non-null but invalid time. Never returns null."""
    invalid = ~is_valid_time("arrival_time") | ~is_valid_time("departure_time")
    return F.coalesce(invalid, F.lit(False))


def service_hour(seconds: ColumnOrName) -> Column:
    """Return the hour of the service day. It does not wrap at 24, so 25 is distinct from 1."""
    return div_trunc(column(seconds), 3600)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = div_floor(F.unix_micros(timestamp), F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date(epoch_days.cast("int"))
