"""Feed configuration from the manifest: source file patterns, reader options and output table format."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields, replace
from enum import StrEnum

from pyspark.sql import Column

from tablegate.errors import InvalidOption
from tablegate.functions.dates import ISO_DATE
from tablegate.functions.fields import Dialect, null_marker_to_empty
from tablegate.functions.text import regex_literal
from tablegate.sheets import Sheet
from tablegate.storage import escape_glob

_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


@dataclass(frozen=True)
class ReadOptions(Dialect):
    """Options for parsing a delimited file into records.

    With ``multi_line``, a quoted field may span lines. Without ``header``, the first line is read
    as data. Lines that start with ``comment`` are skipped, even before the header. A field equal
    to ``null_value``, quoted or not, is treated as empty. The date and timestamp formats are
    strptime formats, or Spark datetime patterns if they contain no percent sign.
    """

    header: bool = True
    multi_line: bool = False
    comment: str | None = None
    null_value: str | None = None
    date_format: str = ISO_DATE
    timestamp_format: str | None = None

    def __post_init__(self) -> None:
        if (
            not self.delimiter
            or len(self.quote) != 1
            or len(self.escape or self.quote) != 1
        ):
            raise InvalidOption(
                "The delimiter can't be empty, and the quote and the escape are one character each"
            )
        if self.comment and self.multi_line:
            raise InvalidOption("The options comment and multi_line exclude each other")

    @property
    def formats(self) -> tuple[str, str | None]:
        return self.date_format, self.timestamp_format

    def overridden(self, **overrides: str | bool | None) -> ReadOptions:
        """Return a copy with overrides applied. Also accepts Spark option names such as ``sep`` or ``nullValue``."""
        option_names = {
            option.name.replace("_", ""): option.name for option in fields(self)
        } | {"sep": "delimiter"}
        changes = {}
        for key, value in overrides.items():
            name = option_names.get(key.replace("_", "").lower())
            if name is None:
                raise InvalidOption(
                    f"Unknown reader option {key!r}. Known are {sorted(set(option_names.values()))}"
                )
            changes[name] = (
                _parse_flag(key, value)
                if isinstance(getattr(self, name), bool)
                else value
            )
        return replace(self, **changes)

    def split_values(self, line: Column) -> Column:
        """Split a line into fields, replacing null markers with empty strings."""
        return (
            null_marker_to_empty(self.split(line), self.null_value)
            if self.null_value
            else self.split(line)
        )


@dataclass(frozen=True)
class FilePattern:
    """A ``prefix*suffix`` path pattern, where ``*`` excludes slashes. Without a suffix, matches ``prefix`` exactly."""

    prefix: str
    suffix: str | None = None

    # Depth of the matching files relative to ``folder``.
    depth = 1

    @property
    def folder(self) -> str:
        """The parent directory of all matching files, with a trailing slash."""
        return self.prefix[: self.prefix.rfind("/") + 1]

    @property
    def glob(self) -> str:
        return "*".join(map(escape_glob, self._literals))

    @property
    def regex(self) -> str:
        return "^" + "[^/]*".join(map(regex_literal, self._literals)) + r"\z"

    def __str__(self) -> str:
        return "*".join(self._literals)

    @property
    def _literals(self) -> tuple[str, ...]:
        return (self.prefix,) if self.suffix is None else (self.prefix, self.suffix)


@dataclass(frozen=True)
class WildcardPath:
    """A glob supporting only ``*`` (zero or more characters) and ``?`` (one character). Neither matches a slash."""

    path: str

    @property
    def folder(self) -> str:
        """The longest directory prefix without wildcards, with a trailing slash."""
        return re.match(r"([^*?]*/)?", self.path)[0]

    @property
    def depth(self) -> int:
        return self.path.removeprefix(self.folder).count("/") + 1

    @property
    def glob(self) -> str:
        return "".join(
            character if character in _WILDCARDS else escape_glob(character)
            for character in self.path
        )

    @property
    def regex(self) -> str:
        return (
            "^"
            + "".join(
                _WILDCARDS.get(character) or regex_literal(character)
                for character in self.path
            )
            + r"\z"
        )


Pattern = FilePattern | WildcardPath


class TableFormat(StrEnum):
    """Output format of a published table: Snappy Parquet, or gzip-compressed, pipe-delimited text with headers."""

    PARQUET = "parquet"
    GZIP = "gzip"

    @classmethod
    def named(cls, name: str | None) -> TableFormat:
        try:
            return cls((name or cls.PARQUET).lower())
        except ValueError:
            raise InvalidOption(
                f"Unknown table format {name!r}. Known are {', '.join(cls)}"
            ) from None


@dataclass(frozen=True)
class Feed:
    """A set of delimited files loaded into a single table named ``job_name``."""

    job_name: str
    batch_name: str
    source_directory: str
    file_name: str
    file_type: str
    sheet: Sheet
    enabled: bool = True
    options: ReadOptions = ReadOptions()
    table_format: TableFormat = TableFormat.PARQUET

    @property
    def pattern(self) -> FilePattern:
        return FilePattern(
            f"{self.source_directory}/{self.file_name}", f".{self.file_type}"
        )

    def with_options(self, **overrides: str | bool | None) -> Feed:
        """Return a copy of this feed with the given reader options overriding the manifest and defaults."""
        return replace(self, options=self.options.overridden(**overrides))


def _parse_flag(name: str, value: str | bool | None) -> bool:
    if str(value).lower() not in ("true", "false"):
        raise InvalidOption(
            f"The reader option {name!r} is true or false, not {value!r}"
        )
    return str(value).lower() == "true"
