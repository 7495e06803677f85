"""Naive, character-by-character reference implementations of the parsing rules, used to verify Spark's results."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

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

DIGITS = set("0123456789")


def read_fields(text: str, delimiter: str) -> tuple[list[str], bool]:
    """Return the fields parsed from ``text`` and whether it ends inside an unclosed quote."""
    fields = [""]
    position = 0
    at_field_start = True
    in_quotes = False
    while position < len(text):
        step, starts_field = 1, False
        if in_quotes and text.startswith('""', position):
            fields[-1] += '"'
            step = 2
        elif text[position] == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif not in_quotes and text.startswith(delimiter, position):
            fields.append("")
            step, starts_field = len(delimiter), True
        else:
            fields[-1] += text[position]
        position = position + step
        at_field_start = starts_field
    return fields, in_quotes


def read_multi_line(lines: list[str], delimiter: str) -> list[list[str]]:
    records, pending = [], None
    for line in lines:
        pending = line if pending is None else f"{pending}\n{line}"
        if not read_fields(pending, delimiter)[1]:
            records.append(pending)
            pending = None
    if pending is not None:
        records.append(pending)
    return [
        read_fields(record, delimiter)[0] for record in records if record.strip(" ")
    ]


def read_value(text: str | None, data_type: DataType):
    if text is None or isinstance(data_type, StringType):
        return text
    text = text.strip(" ")
    try:
        match data_type:
            case IntegerType() | LongType() if set(text) <= DIGITS | set("+-"):
                limit = 2**31 if isinstance(data_type, IntegerType) else 2**63
                return int(text) if -limit <= int(text) < limit else None
            case DecimalType() if set(text) <= DIGITS | set("+-.eE"):
                unit = Decimal(1).scaleb(-data_type.scale)
                return Decimal(text).quantize(
                    unit, ROUND_HALF_UP, Context(prec=data_type.precision)
                )
            case DoubleType() if set(text) <= DIGITS | set("+-.eE"):
                return float(text) if math.isfinite(float(text)) else None
            case DateType():
                return _parse_date(text)
            case TimestampNTZType():
                date_part, time_part = text.split(" ")
                return datetime(
                    *_parse_date(date_part).timetuple()[:3],
                    *_parse_int_parts(time_part, ":", [{2}, {2}, {2}]),
                )
            case BooleanType():
                return {"1": True, "true": True, "0": False, "false": False}.get(
                    text.lower()
                )
    except (ValueError, InvalidOperation):
        return None
    return None


def _parse_date(text: str) -> date:
    return date(*_parse_int_parts(text, "-", [{4}, {1, 2}, {1, 2}]))


def _parse_int_parts(text: str, separator: str, widths: list[set[int]]) -> list[int]:
    parts = text.split(separator)
    if any(
        len(part) not in width or not set(part) <= DIGITS
        for part, width in zip(parts, widths, strict=True)
    ):
        raise ValueError(text)
    return [int(part) for part in parts]
