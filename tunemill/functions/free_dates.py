"""Parsing of free-form dates with month names, slashes, dots, ordinals or approximation markers."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.columns import ColumnOrName
from tunemill.functions.times import YEAR, is_full_match

# English approximation markers, weekdays and month names, with their common abbreviations.
_APPROXIMATE_MARKER = r"\b(?:circa|ca|c|about|around|approx(?:imately)?|or so)\b|~"
_WEEKDAY = r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
_MONTH_NAME = "january|february|march|april|may|june|july|august|september|sept|october|november|december"

# Regex replacements, applied in order, that leave date components separated by single spaces.
_REWRITES = (
    (r"(?s)(?:\b\d)?\?.*", ""),
    (r"[t ]\d\d?:\d\d(?::\d\d(?:\.\d+)?)? ?(?:[ap]m|z|[+-]\d\d:?\d\d)?", " "),
    (rf"{_APPROXIMATE_MARKER}|{_WEEKDAY}|\b(?:the|of)\b|(?<=\d)(?:st|nd|rd|th)\b", " "),
    (rf"\b(?=([a-z]{{3}}))(?:{_MONTH_NAME})\b", "$1"),
    (r"(?U)[\s,./年月日-]+", " "),
)


class _DateFormat(NamedTuple):
    shape: str
    pattern: str
    precision: str


_NUMBER = r"\d\d?"
_MONTH_ABBREVIATION = "[a-z]{3}"
_MONTH_FIRST = _DateFormat(f"{_NUMBER} {_NUMBER} {YEAR}", "M d yyyy", "day")
_DAY_FIRST = _DateFormat(f"{_NUMBER} {_NUMBER} {YEAR}", "d M yyyy", "day")
_UNAMBIGUOUS_FORMATS = (
    _DateFormat(f"{YEAR} {_NUMBER} {_NUMBER}", "yyyy M d", "day"),
    _DateFormat(YEAR, "yyyy", "year"),
    _DateFormat(f"{YEAR} {_NUMBER}", "yyyy M", "month"),
    _DateFormat(f"{_MONTH_ABBREVIATION} {YEAR}", "MMM yyyy", "month"),
    _DateFormat(f"{YEAR} {_MONTH_ABBREVIATION}", "yyyy MMM", "month"),
    _DateFormat(f"{_NUMBER} {YEAR}", "M yyyy", "month"),
    _DateFormat(f"{_NUMBER} {_MONTH_ABBREVIATION} {YEAR}", "d MMM yyyy", "day"),
    _DateFormat(f"{_MONTH_ABBREVIATION} {_NUMBER} {YEAR}", "MMM d yyyy", "day"),
    _DateFormat(f"{YEAR} {_MONTH_ABBREVIATION} {_NUMBER}", "yyyy MMM d", "day"),
    _DateFormat(YEAR + r"\d{4}", "yyyyMMdd", "day"),
)


def is_approximate_date(text: ColumnOrName) -> Column:
    """Check whether the text has an approximation marker, as in ``c. 1750`` or ``1902 or so``."""
    return F.lower(text).rlike(_APPROXIMATE_MARKER)


def normalize_date_text(text: ColumnOrName) -> Column:
    """Normalise text to its date components: ``Sunday, May 3rd, 1970`` becomes ``may 3 1970``.

    Question marks denote an unknown component, which is dropped along with everything after it:
    ``1970-??-17`` becomes ``1970``.
    """
    normalized = F.lower(text)
    for pattern, replacement in _REWRITES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.trim(normalized)


def parse_normalized_date(text: ColumnOrName, day_first: bool = False) -> Column:
    """Parse ``normalize_date_text`` output into a struct of ``date`` and ``precision``, or null.

    ``day_first`` only affects ambiguous dates such as ``3/4/1970``.
    """
    ambiguous_formats = (
        (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    )
    return F.coalesce(
        *(
            _parse_with_format(text, fmt)
            for fmt in _UNAMBIGUOUS_FORMATS + ambiguous_formats
        )
    )


def _parse_with_format(text: ColumnOrName, fmt: _DateFormat) -> Column:
    date = F.when(is_full_match(text, fmt.shape), F.try_to_date(text, fmt.pattern))
    parsed = F.struct(date, F.lit(fmt.precision)).cast(
        "STRUCT<date DATE, precision STRING>"
    )
    return F.when(date.isNotNull(), parsed)
