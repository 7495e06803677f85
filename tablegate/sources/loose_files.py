"""Read files that have no schema sheet, taking column names from the header and inferring types from the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from tablegate.errors import UnsupportedFormatError
from tablegate.feeds import FilePattern, ReadOptions, WildcardPath
from tablegate.frames import create_local_dataframe, materialize, union_all
from tablegate.functions.fields import empty_to_null, field_at
from tablegate.functions.inference import (
    INFERRED_TYPES,
    infer_common_type,
    compatible_types,
)
from tablegate.functions.text import quote_identifier
from tablegate.functions.values import parse_value
from tablegate.joins import Lookup
from tablegate.sessions import map_concurrently
from tablegate.sources.landing import LandingZone
from tablegate.sources.records import header_names, read_record_texts, read_records
from tablegate.storage import Storage

UNSUPPORTED = "unsupported"

_FORMATS = ("csv", "parquet")


def detect_file_format(path: str) -> str:
    """Return 'csv', 'parquet' or 'unsupported' based on the file extension (case-sensitive)."""
    return next(
        (extension for extension in _FORMATS if path.endswith(f".{extension}")),
        UNSUPPORTED,
    )


class DelimitedFiles:
    """Reader for the delimited files that match a path. ``count`` is the number of matches.

    Column names come from the first header in path order and are applied to every file by position.
    """

    def __init__(self, landing: LandingZone, path: str, options: ReadOptions) -> None:
        self._listing = landing.listing([WildcardPath(path)])
        self._options = options
        files = self._listing.files(comment=options.comment)
        header = when(
            col("header_line").isNotNull(),
            struct("file_path", header_names(options.split)),
        )
        self.count, first_header = files.agg(count("*"), F.min(header)).first()
        self.names = deduplicate_column_names(
            name if options.header else None
            for name in (first_header[1] if first_header else ())
        )
        self._files = Lookup.of(self._listing.files(headers=False).select("file_id"))

    def unparsed(self) -> DataFrame:
        """Return one unparsed row per record, for row counts."""
        return read_record_texts(self._listing, self._files, self._options)

    def read(self, infer_types: bool) -> DataFrame:
        """Read the files into a DataFrame.

        With ``infer_types``, the text is parsed once and materialized as Parquet for inference and all later queries.
        """
        records = read_records(self._listing, self._files, self._options)
        columns = [f"text_{position}" for position in range(len(self.names))]
        raw_df = records.select(*map(field_at, range(len(columns)))).toDF(*columns)
        if not infer_types or not columns:
            return raw_df.toDF(*self.names)
        raw_df = materialize(raw_df, "parsed")
        types_df = _infer_column_types(raw_df.select(array(*columns).alias("fields")))
        types = dict(types_df.select("column_no", "inferred_type").collect())
        values = (
            parse_value(col(name), INFERRED_TYPES[types.get(n, "string")])
            for n, name in enumerate(columns)
        )
        return raw_df.select(*values).toDF(*self.names)


class ParquetFiles:
    """Reader for the Parquet files or folders that match a path. ``count`` is the number of matches."""

    def __init__(self, landing: LandingZone, path: str) -> None:
        self._spark = landing.spark
        self._glob = WildcardPath(path).glob
        self.count = Storage(landing.spark).count(self._glob)

    @cached_property
    def _table(self) -> DataFrame:
        return self._spark.read.parquet(self._glob)

    @property
    def names(self) -> list[str]:
        return self._table.columns

    def unparsed(self) -> DataFrame:
        return self._table

    def read(self, infer_types: bool) -> DataFrame:
        return self._table


def find_files(
    landing: LandingZone, path: str, options: ReadOptions = ReadOptions()
) -> DelimitedFiles | ParquetFiles:
    """Return a reader for the files that match ``path``, which may contain ``*`` and ``?`` wildcards.

    The file extension determines the format. Raises ``UnsupportedFormatError`` for an extension other
    than .csv or .parquet, and ``FileNotFoundError`` if no files match.
    """
    if detect_file_format(path) == UNSUPPORTED:
        raise UnsupportedFormatError(f"{path} ends in neither .csv nor .parquet")
    files = (
        DelimitedFiles(landing, path, options)
        if detect_file_format(path) == "csv"
        else ParquetFiles(landing, path)
    )
    if not files.count:
        raise FileNotFoundError(f"No file matches {path}")
    return files


def open_file(
    landing: LandingZone,
    path: str,
    *,
    infer_types: bool = True,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Read the files matched by ``find_files`` into one DataFrame.

    If ``infer_types`` is false, all columns of delimited files are strings.
    """
    return find_files(landing, path, options).read(infer_types)


def infer_file_types(
    landing: LandingZone, pattern: FilePattern, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Return one row per matching file and header column, with the narrowest type that fits all of its values."""
    listing = landing.listing([pattern])
    files = listing.files(comment=options.comment)
    columns_df = files.select(
        "file_id",
        "file_path",
        posexplode(header_names(options.split)).alias("column_no", "name"),
    )
    types_df = _infer_column_types(
        read_records(listing, Lookup.of(files.select("file_id")), options), "file_id"
    )
    return columns_df.join(types_df, ["file_id", "column_no"], "left").select(
        "file_path",
        "column_no",
        empty_to_null(col("name")).alias("column_name"),
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
        coalesce("non_null", lit(0)).alias("non_null"),
    )


def register_file_views(
    landing: LandingZone, views: Iterable[tuple[str, str]], *, infer_types: bool = True
) -> None:
    """Register each (path, name) pair as a temporary view in the landing zone's Spark session."""

    def register_view(view: tuple[str, str]) -> None:
        path, name = view
        open_file(landing, path, infer_types=infer_types).createOrReplaceTempView(
            quote_identifier(name)
        )

    map_concurrently(landing.spark, register_view, views)


def measure_files(landing: LandingZone, paths: Mapping[str, str]) -> DataFrame:
    """Return the file format, column count and row count of each path, labeled with its key in ``paths``.

    Unsupported or missing paths get null counts and do not affect the others.
    """

    def measure_path(label: str) -> DataFrame:
        metadata_columns = (
            lit(label).alias("path"),
            lit(detect_file_format(paths[label])).alias("file_format"),
        )
        try:
            files = find_files(landing, paths[label])
        except (UnsupportedFormatError, FileNotFoundError):
            null_counts_df = create_local_dataframe(
                landing.spark, [(None, None)], "column_count int, row_count bigint"
            )
            return null_counts_df.select(*metadata_columns, "*")
        column_count = lit(len(files.names)).alias("column_count")
        return files.unparsed().agg(
            *metadata_columns, column_count, count("*").alias("row_count")
        )

    return union_all(map_concurrently(landing.spark, measure_path, paths))


def deduplicate_column_names(names: Iterable[str | None]) -> list[str]:
    """Make header names unique, ignoring case. Empty names become ``_c<position>``; duplicates get a position suffix."""
    unique_names: dict[str, str] = {}
    for position, name in enumerate(names):
        name = name or f"_c{position}"
        while name.lower() in unique_names:
            name = f"{name}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _infer_column_types(records: DataFrame, *group_keys: str) -> DataFrame:
    values = records.select(
        *group_keys, posexplode("fields").alias("column_no", "text")
    ).where("text <> ''")
    return (
        values.withColumn("fits", compatible_types(col("text")))
        .groupBy(*group_keys, "column_no")
        .agg(
            infer_common_type(col("fits")).alias("inferred_type"),
            count("*").alias("non_null"),
        )
    )
