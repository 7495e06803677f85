"""Column expressions for splitting delimited lines into fields.

Spark's CSV reader does not expose a line's field count and discards the raw line after parsing.
Validation needs both, so lines are split here with built-in expressions instead.

A field that starts with the quote character extends to its closing quote, or to the end of the
input if unclosed. It may contain the delimiter, and a doubled quote inside it is an escaped quote.
Any other quote is literal. Text after a closing quote is appended to the field. A dialect may also
define an escape character, which escapes a following quote or escape character inside quotes.

The patterns never backtrack into a field, so fields of any length match in linear time and constant stack space.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    length,
    lit,
    ltrim,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)

from tablegate.functions.text import regex_literal

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
SPLIT_RULES_TYPE = "struct<delimiter: string, quote: string, delimiter_pattern: string, piece_pattern: string>"

_FIELD_SEPARATOR = "\N{INFORMATION SEPARATOR ONE}"


@dataclass(frozen=True)
class Dialect:
    """The delimiter, quote character and escape character of a file."""

    delimiter: str = "|"
    quote: str = '"'
    escape: str | None = None

    @property
    def has_escapes(self) -> bool:
        return self.escape not in (None, "", self.quote)

    def split(self, line: Column) -> Column:
        """Split a line into an array of unquoted fields. Empty fields are empty strings."""
        if self.has_escapes:
            return self._split_escaped(line)
        return split_fields(
            line,
            struct(*(lit(rule).alias(name) for name, rule in self.split_rules.items())),
        )

    def ends_inside_quotes(self, line: Column) -> Column:
        """Return whether the first line of a record ends inside an unclosed quoted field."""
        return line.rlike(
            rf"^(?:{self._whole_field}{self._separator})*+{self._mark}{self._quoted_text}\z"
        )

    def record_pattern(self, field_patterns: Sequence[str | None]) -> str:
        """Build a regex for lines with one optionally quoted field per pattern.

        None matches any field. A pattern must not match across fields.
        """
        quote = self._mark
        first, *rest = (
            (
                self._whole_field
                if pattern is None
                else f"(?:{pattern}|{quote}{pattern}{quote})"
            )
            for pattern in field_patterns
        )
        repeated_groups = (
            f"(?:{self._separator}{field}){{{len(list(group))}}}+"
            for field, group in groupby(rest)
        )
        return rf"^{first}{''.join(repeated_groups)}\z"

    @property
    def split_rules(self) -> dict[str, str]:
        """Parsing rules for ``split_fields``. ``piece_pattern`` matches a field or a segment split at doubled quotes."""
        separator = self._separator
        quote = self._mark
        unquoted_text = self._plain_text
        quoted_segment = f"(?:{separator}{quote}|{quote}({quote}))([^{quote}]*)(?:{quote}(?!{quote})({unquoted_text}))?"
        return {
            "delimiter": self.delimiter,
            "quote": self.quote,
            "delimiter_pattern": separator,
            "piece_pattern": f"{quoted_segment}|{separator}({unquoted_text})",
        }

    def _split_escaped(self, line: Column) -> Column:
        quote = self._mark
        escape = regex_literal(self.escape)
        field_pattern = f"{self._separator}((?:{quote}{self._quoted_text}{quote}?+)?+{self._plain_text})"
        quoted_pattern = f"(?s)^{quote}({self._quoted_text}){quote}?+(.*)"

        def unquote(text: Column) -> Column:
            content, suffix = (
                regexp_extract(text, quoted_pattern, group) for group in (1, 2)
            )
            unescaped = regexp_replace(
                content, f"{escape}([{quote}{escape}])|{quote}({quote})", "$1$2"
            )
            return when(
                text.startswith(self.quote), concat(unescaped, suffix)
            ).otherwise(text)

        return transform(
            regexp_extract_all(concat(lit(self.delimiter), line), lit(field_pattern)),
            unquote,
        )

    @property
    def _separator(self) -> str:
        return regex_literal(self.delimiter)

    @property
    def _mark(self) -> str:
        return regex_literal(self.quote)

    @property
    def _plain_text(self) -> str:
        return (
            f"(?>[^{self._separator}]*)"
            if len(self.delimiter) == 1
            else f"(?s:(?!{self._separator}).)*+"
        )

    @property
    def _quoted_text(self) -> str:
        if self.has_escapes:
            escape = regex_literal(self.escape)
            return f"(?:[^{self._mark}{escape}]++|{escape}[{self._mark}{escape}]?+|{self._mark}{self._mark})*+"
        return f"(?>[^{self._mark}]*)(?:{self._mark}{self._mark}[^{self._mark}]*)*+"

    @property
    def _whole_field(self) -> str:
        return f"(?:(?!{self._mark})|{self._mark}{self._quoted_text}{self._mark}){self._plain_text}"


def split_fields(line: Column, rules: Column) -> Column:
    """Split a line into fields using a dialect's ``split_rules``, which may vary per row.

    Most lines contain no quotes and use a plain split. For the rest, a single pass unquotes each
    segment and prefixes it with a sentinel. Sentinels before doubled quotes are removed, and the line
    is split on those that remain. Unlike a ``transform`` over the fields, this compiles to one loop.
    """
    quote = rules["quote"]
    # A line can't contain its own hash, so the sentinel never collides with the data.
    sentinel = when(
        contains(line, lit(_FIELD_SEPARATOR)), concat(lit(_FIELD_SEPARATOR), md5(line))
    ).otherwise(_FIELD_SEPARATOR)
    segments = regexp_replace(
        concat(rules["delimiter"], line),
        rules["piece_pattern"],
        concat(sentinel, lit("$1$2$3$4")),
    )
    unquoted_line = substr(
        replace(segments, concat(sentinel, quote), quote), length(sentinel) + 1
    )
    return when(contains(line, quote), F.split(unquoted_line, sentinel)).otherwise(
        F.split(line, rules["delimiter_pattern"])
    )


def is_non_blank_line(line: Column) -> Column:
    """Return whether a line contains any character other than a space."""
    return ltrim(line) != ""


def drop_byte_order_mark(line: Column) -> Column:
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def is_comment(line: Column, prefix: str) -> Column:
    return line.startswith(prefix) | line.startswith(BYTE_ORDER_MARK + prefix)


def null_marker_to_empty(fields: Column, null_marker: Column | str) -> Column:
    """Replace fields equal to the null marker with empty strings."""
    return transform(
        fields, lambda field: when(field == null_marker, "").otherwise(field)
    )


def field_at(position: int | str) -> Column:
    """Return the ``fields`` element at a zero-based index (integer or SQL expression), or null if empty or missing."""
    element = f"get(fields, {position})"
    return expr(f"CASE WHEN {element} <> '' THEN {element} END")


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)
