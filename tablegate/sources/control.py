"""Control tables: the feed manifest, schema sheets, data quality rules and rule scripts."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct

from tablegate.errors import InvalidOption, TablegateError
from tablegate.feeds import Feed, ReadOptions, TableFormat
from tablegate.functions.text import named
from tablegate.sheets import Sheet
from tablegate.sources.landing import FolderLanding
from tablegate.sources.scans import scan_by_header
from tablegate.storage import Storage, escape_glob

# Control tables are manually maintained configuration, so exceeding this limit indicates a mistake.
MAX_CONTROL_ROWS = 1_000_000

_SCHEMAS = {
    "feed_manifest": (
        "job_name string, batch_name string, source_directory string, file_name string, file_type string,"
        " flag int, field_delimiter string, reader_options string, table_format string"
    ),
    "schema_sheets": "sheet_name string, column_no int, column_name string, data_type string",
    "quality_rules": "dqc_id string, batch_name string, scripts string, run int, ref_table string, sp int",
    "rule_scripts": "script_path string, script_text string",
}

# Control file headers, mapped to their target column names and types.
_MANIFEST_HEADERS = {
    "BatchName": ("batch_name", "string"),
    "JobName": ("job_name", "string"),
    "SourceDirectory": ("source_directory", "string"),
    "FileName": ("file_name", "string"),
    "FileType": ("file_type", "string"),
    "Flag": ("flag", "int"),
    "Delimiter": ("field_delimiter", "string"),
    "ReaderOptions": ("reader_options", "string"),
    "TableFormat": ("table_format", "string"),
}
_OPTIONAL_HEADERS = ("ReaderOptions", "TableFormat")
_RULE_HEADERS = {
    "BatchName": ("batch_name", "string"),
    "DqcId": ("dqc_id", "string"),
    "Scripts": ("scripts", "string"),
    "Run": ("run", "int"),
    "RefTable": ("ref_table", "string"),
    "SP": ("sp", "int"),
}
_SHEET_HEADERS = ("ColumnName", "DataType")


@dataclass(frozen=True)
class Rule:
    """An enabled data quality rule. ``scripts`` is an inline query or a script path; ``sql`` is the SQL to run."""

    dqc_id: str
    batch_name: str
    scripts: str | None
    is_script: bool
    sql: str | None


class ControlTables(ABC):
    """Base class that exposes control tables as DataFrames and as parsed job specifications.

    Columns are resolved by name. Extra columns are ignored.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @property
    @abstractmethod
    def manifest(self) -> DataFrame:
        """The feed manifest, with one row per feed."""

    @property
    @abstractmethod
    def sheet_rows(self) -> DataFrame:
        """The schema sheets, with one row per declared column."""

    @property
    @abstractmethod
    def rule_rows(self) -> DataFrame:
        """The data quality rules, with one row per rule, including disabled rules."""

    @abstractmethod
    def scripts(self, paths: Collection[str]) -> dict[str, str]:
        """Return script contents by path, omitting scripts that don't exist."""

    @cached_property
    def feeds(self) -> list[Feed]:
        """All feeds in the manifest with their schema sheets, including disabled feeds."""
        declarations = defaultdict(list)
        for row in sorted(
            _collect_control_rows(self.sheet_rows), key=lambda row: row.column_no
        ):
            declarations[row.sheet_name].append((row.column_name, row.data_type))
        return [
            Feed(
                job_name=row.job_name,
                batch_name=row.batch_name,
                source_directory=row.source_directory,
                file_name=row.file_name,
                file_type=row.file_type,
                sheet=Sheet.declare(row.file_name, declarations[row.file_name]),
                enabled=row.flag == 1,
                options=_parse_read_options(row),
                table_format=TableFormat.named(row.table_format),
            )
            for row in _collect_control_rows(self.manifest)
        ]

    def set_formats(self, formats: Mapping[str, TableFormat]) -> None:
        """Override the manifest's table format for the given job names in subsequent loads."""
        self.feeds = [
            replace(f, table_format=formats.get(f.job_name, f.table_format))
            for f in self.feeds
        ]

    def feed(self, job_name: str) -> Feed:
        for feed in self.named_feeds([job_name]):
            return feed
        raise TablegateError(f"The manifest has no feed named {job_name!r}")

    def named_feeds(self, job_names: Collection[str]) -> list[Feed]:
        """Return the feeds whose job names match exactly, including disabled feeds."""
        return [feed for feed in self.feeds if feed.job_name in job_names]

    def enabled_feeds(self, batch_names: Collection[str] | None = None) -> list[Feed]:
        """Return the enabled feeds in the given batches, or in all batches if ``batch_names`` is None."""
        return [
            f
            for f in self.feeds
            if f.enabled and (batch_names is None or f.batch_name in batch_names)
        ]

    def enabled_rules(self, batch_names: Collection[str] | None = None) -> list[Rule]:
        """Return the enabled rules in the given batches, or in all batches if ``batch_names`` is None."""
        rows = _collect_control_rows(self.rule_rows.where("run = 1"))
        rows = [
            row for row in rows if batch_names is None or row.batch_name in batch_names
        ]
        paths = {row.scripts for row in rows if row.sp == 1 and row.scripts}
        sql_by_path = self.scripts(paths) if paths else {}
        return [
            Rule(
                dqc_id=row.dqc_id,
                batch_name=row.batch_name,
                scripts=row.scripts,
                is_script=row.sp == 1,
                sql=sql_by_path.get(row.scripts) if row.sp == 1 else row.scripts,
            )
            for row in rows
        ]


class ParquetControl(ControlTables):
    """Control tables stored in one directory as four Parquet tables, such as ``feed_manifest.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._folder = folder

    @cached_property
    def manifest(self) -> DataFrame:
        return self._read("feed_manifest")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self._read("schema_sheets")

    @cached_property
    def rule_rows(self) -> DataFrame:
        return self._read("quality_rules")

    def scripts(self, paths: Collection[str]) -> dict[str, str]:
        return dict(
            _collect_control_rows(
                self._read("rule_scripts").where(col("script_path").isin(*paths))
            )
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{escape_glob(self._folder)}/{name}.parquet"
        )


class FileControl(ControlTables):
    """Control tables stored as pipe-delimited files with headers, and scripts stored as SQL files.

    ``sheets`` is a directory with one ``<FileName>.csv`` per feed. ``rules`` is only needed to run rules.
    """

    def __init__(
        self, spark: SparkSession, manifest: str, sheets: str, rules: str | None = None
    ) -> None:
        super().__init__(spark)
        self._manifest_path = manifest
        self._sheets_folder = sheets
        self._rules_path = rules

    @cached_property
    def manifest(self) -> DataFrame:
        return self._read(self._manifest_path, _MANIFEST_HEADERS)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        # Read the schema sheets as a feed, because each file may have different extra columns.
        schema_sheet = Sheet.declare(
            "sheets", [(header, "varchar") for header in _SHEET_HEADERS]
        )
        sheets_feed = Feed(
            "sheets",
            "control",
            self._sheets_folder.rstrip("/"),
            "",
            "csv",
            schema_sheet,
        )
        lineage_cols = [
            regexp_extract("file_path", r"([^/]*)\.csv$", 1),
            struct("block_no", "line_no"),
        ]
        df = scan_by_header(FolderLanding(self.spark), sheets_feed, lineage_cols)
        return df.toDF("sheet_name", "column_no", "column_name", "data_type").fillna(
            "", ["column_name"]
        )

    @cached_property
    def rule_rows(self) -> DataFrame:
        if self._rules_path is None:
            raise TablegateError("No rule file was given")
        return self._read(self._rules_path, _RULE_HEADERS)

    def scripts(self, paths: Collection[str]) -> dict[str, str]:
        storage = Storage(self.spark)
        uris = {
            path: storage.uri(storage.qualify(path))
            for path in paths
            if storage.exists(path)
        }
        scripts_df = self.spark.read.text(
            [escape_glob(path) for path in uris], wholetext=True
        )
        sql_by_uri = dict(
            _collect_control_rows(scripts_df.select("_metadata.file_path", "value"))
        )
        return {path: sql_by_uri.get(uri, "") for path, uri in uris.items()}

    def _read(self, path: str, header_map: dict[str, tuple[str, str]]) -> DataFrame:
        df = self.spark.read.csv(
            escape_glob(path), sep="|", escape='"', header=True, multiLine=True
        )
        file_headers = {header.lower() for header in df.columns}
        df = df.withColumns(
            {
                name: lit(None)
                for name in _OPTIONAL_HEADERS
                if name.lower() not in file_headers
            }
        )
        return df.select(
            *(
                named(header).try_cast(dtype).alias(name)
                for header, (name, dtype) in header_map.items()
            )
        )


def parse_batch_names(names: str | Iterable[str] | None) -> list[str] | None:
    """Parse distinct batch names from an iterable or comma-separated string. Return None (all batches) if empty."""
    raw_names = names.split(",") if isinstance(names, str) else names or ()
    return (
        list(dict.fromkeys(filter(None, (name.strip(" ") for name in raw_names))))
        or None
    )


def _parse_read_options(row: Row) -> ReadOptions:
    """Build read options from a manifest row's delimiter and optional JSON overrides."""
    options = ReadOptions(row.field_delimiter) if row.field_delimiter else ReadOptions()
    try:
        return options.overridden(**json.loads(row.reader_options or "{}"))
    except (InvalidOption, TypeError, ValueError) as error:
        raise InvalidOption(
            f"Feed {row.job_name} has unusable reader options: {error}"
        ) from error


def _collect_control_rows(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise TablegateError(f"A control table has more than {MAX_CONTROL_ROWS} rows")
    return rows
