"""Helpers for querying a dataset directory with DuckDB."""

from collections import Counter
from collections.abc import Iterable

import duckdb

from tablegate.plans.dataset import SCHEMAS

CONTROL_TABLES = ("feed_manifest", "schema_sheets", "quality_rules", "rule_scripts")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (*CONTROL_TABLES, *SCHEMAS):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
