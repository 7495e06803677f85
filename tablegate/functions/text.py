"""Column expressions for amount strings, name lists and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)


def quote_identifier(name: str) -> str:
    """Quote a column or table name for Spark SQL, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote_identifier(name))


def regex_literal(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "".join(
        character if character.isalnum() else "\\" + character for character in text
    )


def strip_non_numeric(text: Column) -> Column:
    """Keep only ASCII digits and dots. Signs are removed too, so use the result for diagnostics, not as an amount."""
    return regexp_replace(text, "[^0-9.]", "")


def is_non_numeric(text: Column) -> Column:
    """Return whether a string contains no digits or dots. Null input returns null."""
    return ~text.rlike("[0-9.]")


def decimal_comma_to_dot(text: Column) -> Column:
    """Replace every comma with a dot. The result is still a string."""
    return replace(text, lit(","), lit("."))


def bracket_list(text: Column) -> Column:
    """Parse ``A`` or ``[A, B]`` into an array of trimmed, non-empty names. Null input returns an empty array."""
    names = split(btrim(coalesce(text, lit("")), lit("[]")), ",")
    return array_remove(transform(names, lambda name: trim(name)), "")


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Return the directory part of a path, including the trailing slash."""
    return regexp_extract(path, "(?s)^.*/", 0)


def replace_root(path: Column, old_root: str, new_root: str) -> Column:
    """Replace a path's ``old_root`` prefix with ``new_root``. Paths without that prefix are unchanged."""
    new_path = concat(lit(new_root), substr(path, lit(len(old_root) + 1)))
    return when(path.startswith(old_root), new_path).otherwise(path)
