"""Column expressions for dates and durations. All are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    expr,
    floor,
    lit,
    replace,
    timestamp_add,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

from tablegate.functions.text import regex_literal

ISO_DATE = "%Y-%m-%d"
# Used when a run or entry does not specify a batch date.
DEFAULT_BATCH_DATE = "2025-01-01"

# Maps each supported strptime directive to its validation regex and Spark pattern.
_DIRECTIVES = {
    "%Y": ("(?!0000)[0-9]{4}", "yyyy"),
    "%m": ("[0-9]{1,2}", "M"),
    "%d": ("[0-9]{1,2}", "d"),
    "%b": ("[A-Za-z]{3}", "MMM"),
    "%B": ("[A-Za-z]{3,9}", "MMMM"),
}
_TIME_DIRECTIVES = {
    "%H": ("[0-9]{2}", "HH"),
    "%M": ("[0-9]{2}", "mm"),
    "%S": ("[0-9]{2}", "ss"),
}
# Formats without separators need fixed-width months and days to be unambiguous.
_PACKED_DIRECTIVES = {"%m": ("[0-9]{2}", "MM"), "%d": ("[0-9]{2}", "dd")}

_SECONDS_PER_MINUTE = 60
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400

_EXCEL_EPOCH = date(1899, 12, 30)


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a date with a strptime format or Spark pattern. Return null unless the entire untrimmed string is valid."""
    regex, pattern = _translate_format(date_format, _DIRECTIVES)
    # Casting is much faster than a formatter, and is strict once the regex has validated the format.
    parsed = (
        text.try_cast("date") if date_format == ISO_DATE else try_to_date(text, pattern)
    )
    return when(text.rlike(regex), parsed)


def parse_timestamp(text: Column, timestamp_format: str) -> Column:
    """Parse a ``TIMESTAMP_NTZ`` using the same rules as ``parse_date``."""
    regex, pattern = _translate_format(timestamp_format, _DIRECTIVES | _TIME_DIRECTIVES)
    # Only the time-zone-aware parser has a non-raising variant. Parse as UTC, which has no DST gaps or overlaps.
    parsed = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return when(text.rlike(regex), to_utc_timestamp_ntz(parsed))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def batch_day(text: Column, default: str = DEFAULT_BATCH_DATE) -> Column:
    """Parse a batch date, using ``default`` if it is null. Invalid dates return null."""
    return parse_date(coalesce(text, lit(default)))


def batch_stamp(text: Column, default: str = DEFAULT_BATCH_DATE) -> Column:
    """Format the result of ``batch_day`` as yyyyMMdd."""
    return replace(batch_day(text, default).cast("string"), lit("-"))


def in_years(date_col: Column, years: Iterable[int | str]) -> Column:
    """Return whether a date falls in any of the given years.

    Uses date range predicates, which unlike ``year()`` can be pushed down to skip Parquet row groups.
    """
    predicates = (
        date_col.between(
            _date_literal(date(year, 1, 1)), _date_literal(date(year, 12, 31))
        )
        for year in sorted(set(map(int, years)))
    )
    return reduce(or_, predicates, lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def format_duration(seconds: Column) -> Column:
    """Format a duration to two decimal places: in seconds if under a minute, minutes if under an hour, else hours."""
    decimal_seconds = seconds.cast("decimal(20,6)")

    def format_in_unit(seconds_per_unit: int, unit: str) -> Column:
        return concat(
            F.round(decimal_seconds / seconds_per_unit, 2).cast("string"),
            lit(f" {unit}"),
        )

    return (
        when(decimal_seconds < _SECONDS_PER_MINUTE, format_in_unit(1, "seconds"))
        .when(
            decimal_seconds < _SECONDS_PER_HOUR,
            format_in_unit(_SECONDS_PER_MINUTE, "minutes"),
        )
        .otherwise(format_in_unit(_SECONDS_PER_HOUR, "hours"))
    )


def serial_to_date(serial: Column) -> Column:
    """Convert an Excel serial date (days since 1899-12-30) to a date."""
    return date_add(
        _date_literal(_EXCEL_EPOCH), floor(_parse_serial_days(serial)).cast("int")
    )


def serial_to_timestamp(serial: Column) -> Column:
    """Convert an Excel serial date to a ``TIMESTAMP_NTZ``, rounded to the nearest second."""
    seconds = F.round(_parse_serial_days(serial) * _SECONDS_PER_DAY).cast("bigint")
    return _date_literal(_EXCEL_EPOCH).cast("timestamp_ntz") + seconds.cast(
        "interval second"
    )


def _parse_serial_days(serial: Column) -> Column:
    """Parse a serial date as an exact decimal. Return null if it falls outside the years 1 to 9999."""
    days = serial.try_cast("decimal(27,20)")
    min_days, max_days = ((bound - _EXCEL_EPOCH).days for bound in (date.min, date.max))
    return when((days >= min_days) & (days < max_days + 1), days)


def _date_literal(value: date) -> Column:
    return expr(f"DATE '{value.isoformat()}'")


def _translate_format(
    datetime_format: str, directives: dict[str, tuple[str, str]]
) -> tuple[str, str]:
    """Translate a format to a validation regex and a Spark pattern. Formats without ``%`` are already Spark patterns."""
    if "%" not in datetime_format:
        return "^", datetime_format
    tokens = re.findall(r"%.?|[^%]+", datetime_format)
    if re.search("%[md]%|%.%[md]", datetime_format):
        directives = directives | _PACKED_DIRECTIVES
    if unsupported := [
        token for token in tokens if token.startswith("%") and token not in directives
    ]:
        raise ValueError(
            f"Date format {datetime_format!r} uses {unsupported}; supported are {list(directives)}"
        )
    regexes, patterns = zip(
        *(directives.get(token) or _translate_literal(token) for token in tokens),
        strict=True,
    )
    return rf"^{''.join(regexes)}\z", "".join(patterns)


def _translate_literal(text: str) -> tuple[str, str]:
    return regex_literal(text), "'" + text.replace("'", "''") + "'"
