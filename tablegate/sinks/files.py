"""File writers that overwrite a directory. Each returns a ``StoredTable`` that can be read or registered."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.sources.tables import StoredTable, delimited_options


def write_parquet(
    rows: DataFrame, folder: str, max_files: int | None = None
) -> StoredTable:
    """Overwrite ``folder`` with Snappy-compressed Parquet, writing at most ``max_files`` files if set."""
    writer = (
        _limit_files(rows, max_files)
        .write.mode("overwrite")
        .options(**_file_options(max_files))
    )
    writer.parquet(folder, compression="snappy")
    return StoredTable(folder, schema=rows.schema)


def write_delimited(
    rows: DataFrame, folder: str, max_files: int | None = None, **overrides: str
) -> StoredTable:
    """Overwrite ``folder`` with pipe-delimited files with headers. ``overrides`` accepts any CSV writer option.

    Nulls and empty strings are both written as empty fields. The returned table has the schema of ``rows``.
    """
    options = export_options(**overrides)
    if len(rows.columns) == 1:
        # An unquoted null in a single-column table would produce a blank line, which readers skip.
        options.setdefault("quoteall", "true")
    _limit_files(rows, max_files).write.mode("overwrite").options(
        **options, **_file_options(max_files)
    ).csv(folder)
    return StoredTable.delimited(folder, rows.schema, **options)


def write_gzip_delimited(
    rows: DataFrame, folder: str, max_files: int | None = None, **overrides: str
) -> StoredTable:
    """Call ``write_delimited`` with gzip compression. Gzip isn't splittable, so prefer many output files."""
    return write_delimited(
        rows, folder, max_files, **{"compression": "gzip", **overrides}
    )


def export_options(**overrides: str) -> dict[str, str]:
    """Return CSV export options. ``lineSep`` is explicit because auto-detection alters carriage returns in values."""
    return delimited_options(**{"lineSep": "\n", **overrides})


def _limit_files(rows: DataFrame, max_files: int | None) -> DataFrame:
    """Repartition only if partitions exceed ``max_files``. ``coalesce`` would also reduce upstream parallelism."""
    if max_files is None or rows.rdd.getNumPartitions() <= max_files:
        return rows
    return rows.repartition(max_files)


def _file_options(max_files: int | None) -> dict[str, str]:
    """Return writer options that stop a session-level ``maxRecordsPerFile`` from breaking the ``max_files`` limit."""
    return {} if max_files is None else {"maxRecordsPerFile": "0"}
