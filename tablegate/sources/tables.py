"""File-backed tables and their registration in the catalog."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline, lit, size
from pyspark.sql.types import StringType, StructField, StructType

from tablegate.frames import nested_literal, create_local_dataframe, union_all
from tablegate.functions.text import quote_identifier
from tablegate.storage import Storage, escape_glob, scratch_folder

# Options the CSV writer and reader must share for text to round-trip unchanged. By default,
# they trim whitespace and escape quotes with backslashes.
_DEFAULT_DELIMITED_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

log = logging.getLogger(__name__)


def delimited_options(**overrides: str) -> dict[str, str]:
    """Return the default CSV export options with ``overrides`` applied."""
    options = {
        name.lower(): value
        for name, value in {**_DEFAULT_DELIMITED_OPTIONS, **overrides}.items()
    }
    options["sep"] = options.pop("delimiter", options["sep"])
    options.setdefault("escape", options["quote"])
    return options


@dataclass(frozen=True)
class StoredTable:
    """The location, format and read options of a table's files.

    ``column_names`` renames the stored columns by position. Without a ``schema``, Parquet uses its
    embedded schema and delimited files are read as strings, with column names from the header.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None
    column_names: Sequence[str] = ()

    @classmethod
    def delimited(
        cls, location: str, schema: StructType | None = None, **overrides: str
    ) -> StoredTable:
        """Define a table over a plain or compressed delimited export. Accepts any Spark CSV option as an override."""
        return cls(
            location,
            "csv",
            delimited_options(**{"multiLine": "true", **overrides}),
            schema,
        )

    def as_text(self) -> StoredTable:
        """Return this delimited table with every column read as a raw string."""
        if self.schema is None:
            return self
        return replace(
            self,
            schema=StructType(
                [StructField(name, StringType()) for name in self.schema.names]
            ),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        df = self._scan(spark)
        if not self.column_names:
            return df
        names_by_position = dict(enumerate(self.column_names))
        return df.toDF(
            *(
                names_by_position.get(position, name)
                for position, name in enumerate(df.columns)
            )
        )

    def with_schema(self, spark: SparkSession) -> StoredTable:
        """Return this table with its schema resolved, so later reads skip schema inference."""
        return (
            self
            if self.schema is not None
            else replace(self, schema=self._scan(spark).schema)
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            escape_glob(self.location), self.format, self.schema, **self.options
        )


class Catalog:
    """Manages external tables in one database. Names are case-insensitive, and data is never copied or deleted."""

    def __init__(self, spark: SparkSession, database: str | None = None) -> None:
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()

    def register(self, name: str, table: StoredTable) -> bool:
        """Register a table unless the name is already in use. Return whether the name exists afterwards.

        Nothing is registered if the location does not exist.
        """
        if table.column_names:
            raise ValueError("A catalog table has the column names of its files")
        if self.spark.catalog.tableExists(self._qualified(name)):
            return True
        storage = Storage(self.spark)
        if not storage.exists(table.location):
            log.warning(
                "Table %s is not registered, because %s does not exist",
                name,
                table.location,
            )
            return False
        location = storage.qualify(table.location)
        self.spark.catalog.createTable(
            self._qualified(name), location, table.format, table.schema, **table.options
        )
        return True

    def replace(self, name: str, table: StoredTable) -> DataFrame:
        """Re-register ``name`` to point at ``table`` and return its rows. The old table's files are left in place."""
        if not Storage(self.spark).exists(table.location):
            raise FileNotFoundError(table.location)
        qualified_name = self._qualified(name)
        if self.spark.catalog.tableExists(qualified_name):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is not an external table, and dropping it could delete its data"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.register(name, table)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table, since a load may have replaced its files after the last read."""
        self.spark.catalog.refreshTable(self._qualified(name))
        return self.spark.table(self._qualified(name))

    def names(self) -> list[str]:
        """Return the database's table names, lowercased and sorted."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)}"
        ).where("NOT isTemporary")
        return sorted(row.tableName.lower() for row in tables.collect())

    def sizes(self) -> DataFrame:
        """Return one row per table with ``table_name``, ``column_count`` and ``row_count``."""
        return self._summaries().select(
            "table_name", size("columns").alias("column_count"), "row_count"
        )

    def describe(self) -> DataFrame:
        """Return one row per table column with its position, name and type, and the table's ``row_count``."""
        return self._summaries().select("table_name", inline("columns"), "row_count")

    def details(self, name: str) -> DataFrame:
        """Return a table's columns, followed by its provider, location and other storage metadata."""
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._qualified(name)}")

    def _summaries(self) -> DataFrame:
        columns_type = (
            "array<struct<column_no: int, column_name: string, data_type: string>>"
        )
        summaries = [
            create_local_dataframe(
                self.spark,
                [],
                f"table_name string, columns {columns_type}, row_count bigint",
            )
        ]
        for name in self.names():
            table = self.table(name)
            columns = [
                {
                    "column_no": position,
                    "column_name": column.name,
                    "data_type": column.dataType.simpleString(),
                }
                for position, column in enumerate(table.schema)
            ]
            metadata_columns = (
                lit(name).alias("table_name"),
                nested_literal(columns, columns_type).alias("columns"),
            )
            summaries.append(
                table.agg(*metadata_columns, count("*").alias("row_count"))
            )
        return union_all(summaries)

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(name.lower())}"


@contextmanager
def temporary_catalog(spark: SparkSession) -> Iterator[Catalog]:
    """Yield a catalog for a new, empty database that is dropped on exit. DataFrames read from it remain usable."""
    database = f"tablegate_{uuid.uuid4().hex}"
    location = Storage(spark).qualify(scratch_folder(spark, "database"))
    spark.sql(f"CREATE DATABASE {database} LOCATION :location", {"location": location})
    try:
        yield Catalog(spark, database)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
