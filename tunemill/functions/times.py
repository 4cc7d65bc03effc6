"""Helpers for fixed-format dates and timestamps, independent of the session time zone.

Spark's casts tolerate padding, short fields and trailing text, so each parser validates the exact
format first and relies on the cast only for calendar validation. Invalid input becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.columns import ColumnOrName, as_column

YEAR = r"(?!0000)\d{4}"
_DATE = YEAR + r"-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_full_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``."""
    return _cast_if_matches(text, _DATE, "date")


def parse_partial_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``. A missing month or day defaults to 1."""
    return _cast_if_matches(text, YEAR + r"(?:-\d\d){0,2}", "date")


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse a date and time separated by ``T``, ``t`` or a space, up to microsecond precision."""
    pattern = rf"{_DATE}[T ]{_TIME}(?:\.\d{{1,6}})?"
    return _cast_if_matches(
        F.replace(text, F.lit("t"), F.lit("T")), pattern, "timestamp_ntz"
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or an offset such as ``-07:00``."""
    return _cast_if_matches(text, rf"{_DATE}T{_TIME}(?:Z|[+-]\d\d:\d\d)", "timestamp")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM-ddTHH:mm:ss.ffffff``.

    ``date_format`` would convert through the session time zone and shift times that fall in a
    daylight saving time gap.
    """
    iso_text = F.replace(as_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    fraction = F.rpad(F.substring(iso_text, 21, 6), 6, "0")
    return F.concat(F.substring(iso_text, 1, 19), F.lit("."), fraction)


def local_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a date or ``TIMESTAMP_NTZ`` to whole seconds since 1970-01-01 00:00."""
    local_ts = as_column(timestamp).cast("timestamp_ntz")
    hours = F.unix_date(local_ts.cast("date")).cast("long") * 24 + F.hour(local_ts)
    return (hours * 60 + F.minute(local_ts)) * 60 + F.second(local_ts)
