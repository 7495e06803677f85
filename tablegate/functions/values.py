"""Column expressions that strictly parse string fields into typed values without raising.

Spark's built-in readers and casts are too lenient for a quality gate: they accept ``12,34`` as 1234,
``2020`` as a date and ``yes`` as true. Each cast here is guarded by a check for the exact format it accepts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, ltrim, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tablegate.functions.dates import ISO_DATE, parse_date, parse_timestamp

AMOUNT_TYPE = DecimalType(18, 2)
AMOUNT_TOTAL_TYPE = DecimalType(38, 2)

_INTEGER = "[+-]?[0-9]++"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = f"{_MANTISSA}(?:[eE]{_INTEGER})?"
_SHORT_EXPONENT_NUMBER = f"{_MANTISSA}(?:[eE][+-]?0?[0-9])?"

# Valid input patterns for the types that only need a regex-guarded cast.
_TYPE_PATTERNS = {
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    TimestampNTZType: "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    BooleanType: "(?i:1|0|true|false)",
}

VALUE_PUNCTUATION = "+-.: "
_NEVER_MATCH = "(?!)"
# Matches any date in the years 1000 to 2999 except leap days.
_FAST_PATH_DATE = (
    "[12][0-9]{3}-"
    "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_FAST_PATH_PATTERNS = {
    IntegerType: "-?[0-9]{1,9}+",
    LongType: "-?[0-9]{1,18}+",
    DoubleType: r"-?[0-9]{1,18}+(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,2}+)?",
    DateType: _FAST_PATH_DATE,
    TimestampNTZType: f"{_FAST_PATH_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    BooleanType: _TYPE_PATTERNS[BooleanType],
}

# Numbers below this magnitude round to zero in every decimal type.
_ZERO_THRESHOLD = 1e-40


def is_blank(text: Column) -> Column:
    """Return whether a field is null, empty or all spaces."""
    return coalesce(ltrim(text), lit("")) == ""


def parse_value(
    text: Column,
    data_type: DataType,
    date_format: str = ISO_DATE,
    timestamp_format: str | None = None,
) -> Column:
    """Parse a field as ``data_type``, returning null if it is blank or invalid.

    Strings are returned unchanged. Other types allow leading and trailing spaces.
    """
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_date(trim(text), date_format)
        case TimestampNTZType() if timestamp_format:
            return parse_timestamp(trim(text), timestamp_format)
        case DecimalType():
            return _parse_decimal(text, data_type)
        case DoubleType():
            number = text.try_cast("double")
            return when(
                _matches_pattern(text, _NUMBER) & (F.abs(number) < math.inf), number
            )
        case _:
            return when(
                _matches_pattern(text, _TYPE_PATTERNS[type(data_type)]),
                text.try_cast(data_type.simpleString()),
            )


def get_fast_path_pattern(
    data_type: DataType,
    date_format: str = ISO_DATE,
    timestamp_format: str | None = None,
) -> str:
    """Return a regex for a type's common formats. Every match is valid, but not every valid value matches.

    Matches contain only letters, digits and ``VALUE_PUNCTUATION``.
    """
    match data_type:
        case DecimalType(precision=precision, scale=scale):
            integer_part = (
                f"[0-9]{{1,{precision - scale}}}+" if precision > scale else "0"
            )
            return rf"-?{integer_part}(?:\.[0-9]{{0,{scale}}}+)?"
        case DateType() if date_format != ISO_DATE:
            return _NEVER_MATCH
        case TimestampNTZType() if timestamp_format:
            return _NEVER_MATCH
        case _:
            return _FAST_PATH_PATTERNS[type(data_type)]


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount to two decimal places, returning null if it is blank, invalid or overflows."""
    return parse_value(text, AMOUNT_TYPE)


def sum_amounts(amount: Column) -> Column:
    """Sum amounts exactly, using a wider decimal type to avoid overflow."""
    return F.sum(amount.cast(AMOUNT_TOTAL_TYPE))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *+\z")


def _parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, checking the magnitude first if the exponent is long.

    Spark's cast rejects ``0e50`` and is very slow on ``1e-9999999``.
    """
    target_type = data_type.simpleString()
    direct_cast = text.try_cast(target_type)
    guarded_cast = when(
        F.abs(text.try_cast("double")) < _ZERO_THRESHOLD,
        expr(f"CAST(0 AS {target_type})"),
    ).otherwise(direct_cast)
    return when(_matches_pattern(text, _SHORT_EXPONENT_NUMBER), direct_cast).when(
        _matches_pattern(text, _NUMBER), guarded_cast
    )
