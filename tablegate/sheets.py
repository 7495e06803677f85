"""Schema sheets: the column names and SQL types that a data provider declares for a feed."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablegate.errors import InvalidSchemaSheetError

# Length limit for text columns declared with MAX.
MAX_TEXT_LENGTH = 4000
MAX_DECIMAL_DIGITS = 38

# Supported SQL type names and the Spark types they map to.
_SIZED_TEXT_TYPES = ("varchar", "nvarchar", "char")
_DECIMAL_TYPES = ("decimal", "numeric")
_PLAIN_TYPES = {
    "money": StringType(),
    "tinyint": IntegerType(),
    "smallint": IntegerType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": DoubleType(),
    "double": DoubleType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "bit": BooleanType(),
}

_TYPE_DECLARATION_PATTERN = re.compile(
    r"(?P<name>[a-z]+)(?:\((?P<arguments>[^()]*)\))?"
)
_DECIMAL_ARGUMENTS_PATTERN = re.compile(r"(?P<precision>[0-9]+)(?:,(?P<scale>[0-9]+))?")

log = logging.getLogger(__name__)


class TypeFamily(StrEnum):
    """Groups of data types that share the same validation and reporting."""

    TEXT = "text"
    INTEGER = "integer"
    DECIMAL = "decimal"
    FLOAT = "float"
    DATE = "date"
    BIT = "bit"


NON_TEXT_FAMILIES = frozenset(TypeFamily) - {TypeFamily.TEXT}

_FAMILY_BY_TYPE = {
    StringType: TypeFamily.TEXT,
    IntegerType: TypeFamily.INTEGER,
    LongType: TypeFamily.INTEGER,
    DecimalType: TypeFamily.DECIMAL,
    DoubleType: TypeFamily.FLOAT,
    DateType: TypeFamily.DATE,
    TimestampNTZType: TypeFamily.DATE,
    BooleanType: TypeFamily.BIT,
}


@dataclass(frozen=True)
class SheetColumn:
    """A column definition in a schema sheet. ``data_type`` is None if the declared type is unknown."""

    position: int
    name: str
    declared: str | None
    data_type: DataType | None = None
    max_length: int | None = None

    @classmethod
    def declare(
        cls, position: int, name: str, declared_type: str | None
    ) -> SheetColumn:
        """Resolve a declaration such as ``Decimal(18, 2)``, in which case and spaces don't matter."""
        match = _TYPE_DECLARATION_PATTERN.fullmatch(
            (declared_type or "").replace(" ", "").lower()
        )
        if match is None:
            return cls(position, name, declared_type)
        type_name = match["name"]
        arguments = match["arguments"] or ""
        if type_name in _SIZED_TEXT_TYPES:
            return cls(
                position,
                name,
                declared_type,
                StringType(),
                _parse_text_length(arguments),
            )
        if type_name in _DECIMAL_TYPES:
            return cls(position, name, declared_type, _parse_decimal_type(arguments))
        return cls(position, name, declared_type, _PLAIN_TYPES.get(type_name))

    @property
    def family(self) -> TypeFamily | None:
        return _FAMILY_BY_TYPE.get(type(self.data_type))


@dataclass(frozen=True)
class Sheet:
    """The declared columns of a feed, in file order."""

    name: str
    columns: tuple[SheetColumn, ...] = ()

    @classmethod
    def declare(
        cls, name: str, declarations: Iterable[tuple[str, str | None]]
    ) -> Sheet:
        """Build a schema sheet from (column name, declared type) pairs."""
        return cls(
            name,
            tuple(SheetColumn.declare(i, *pair) for i, pair in enumerate(declarations)),
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def problems(self) -> list[str]:
        """Validation errors that prevent loading with this sheet. Empty if the sheet is valid."""
        if not self.columns:
            return [f"Schema sheet '{self.name}' is missing or empty"]
        unknown_type_errors = [
            f"Schema sheet '{self.name}' gives column '{column.name}' the unknown type {column.declared!r}"
            for column in self.columns
            if column.data_type is None
        ]
        duplicate_name_errors = [
            f"Schema sheet '{self.name}' names column '{name}' {count} times"
            for name, count in Counter(name.lower() for name in self.names).items()
            if count > 1
        ]
        return unknown_type_errors + duplicate_name_errors

    @property
    def usable(self) -> bool:
        return not self.problems

    @property
    def schema(self) -> StructType:
        """The schema of the published table."""
        self.require_usable()
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    def require_usable(self) -> None:
        if errors := self.problems:
            raise InvalidSchemaSheetError("; ".join(errors))

    def columns_of(self, families: Iterable[TypeFamily]) -> list[SheetColumn]:
        selected_families = set(families)
        return [column for column in self.columns if column.family in selected_families]

    def completed_from(self, schema: StructType) -> Sheet:
        """Return a copy with undeclared types filled in from ``schema`` by position, logging a warning for each."""
        types_by_position = dict(enumerate(field.dataType for field in schema))
        columns = list(self.columns)
        for column in self.columns:
            if column.declared is None and (
                data_type := types_by_position.get(column.position)
            ):
                message = (
                    "Schema sheet '%s' gives column '%s' no type, so it is read as %s"
                )
                log.warning(message, self.name, column.name, data_type.simpleString())
                columns[column.position] = replace(column, data_type=data_type)
        return replace(self, columns=tuple(columns))


def _parse_text_length(arguments: str) -> int | None:
    if arguments == "max":
        return MAX_TEXT_LENGTH
    return int(arguments) if arguments.isdecimal() else None


def _parse_decimal_type(arguments: str) -> DecimalType | None:
    if not arguments:
        return DecimalType(10, 0)
    match = _DECIMAL_ARGUMENTS_PATTERN.fullmatch(arguments)
    if match is None:
        return None
    precision = int(match["precision"])
    scale = int(match["scale"] or 0)
    return (
        DecimalType(precision, scale)
        if 1 <= precision <= MAX_DECIMAL_DIGITS and scale <= precision
        else None
    )
