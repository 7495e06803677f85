"""A commit log that stores results as sequentially numbered, atomic commits."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablegate.storage import Storage, escape_glob


class CommitLog:
    """A directory of commits (``committed/0``, ``committed/1``, ...), each containing named Parquet tables.

    A commit is staged under ``attempts``, renamed to its final path, and immutable from then on. Output
    from failed attempts is never read. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._storage = Storage(spark)

    def has(self, commit_id: int) -> bool:
        return self._storage.exists(f"{self._folder}/committed/{commit_id}")

    def steps(self) -> int:
        """Return the number of commits. IDs are contiguous, so an exponential search avoids a directory listing."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda commit_id: not self.has(commit_id)
        )

    @contextmanager
    def writing(self, commit_id: int) -> Iterator[str]:
        """Yield a new staging directory and commit it on success, unless ``commit_id`` is already committed."""
        attempt_path = f"{self._folder}/attempts/{commit_id}-{uuid.uuid4().hex}"
        yield attempt_path
        if not self.has(commit_id):
            self._storage.move(attempt_path, f"{self._folder}/committed/{commit_id}")

    def read_last(self, table_name: str, schema: StructType | str) -> DataFrame:
        """Read a table from the latest commit. Return an empty DataFrame if there are no commits."""
        return self._read(str(self.steps() - 1), table_name, schema)

    def read_all(self, table_name: str, schema: StructType | str) -> DataFrame:
        """Read a table's rows from all commits."""
        return self._read("*", table_name, schema)

    def _read(
        self, commit_pattern: str, table_name: str, schema: StructType | str
    ) -> DataFrame:
        glob = f"{escape_glob(self._folder)}/committed/{commit_pattern}/{escape_glob(table_name)}"
        return self.spark.read.schema(schema).parquet(
            *[glob] * bool(self._storage.count(glob))
        )
