"""File and folder utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from tablegate.errors import TablegateError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
GLOB_CHARACTER_PATTERN = r"[\\*?\[\]{}]"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_shared_folder_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which is shared by all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. It may be left unset only in local mode,
    where it defaults to a new temporary folder that is removed on process exit.
    """
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_folder:
        return configured_folder.rstrip("/")
    context = spark.sparkContext
    with _shared_folder_lock:
        if context.getCheckpointDir() is None:
            if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
                raise TablegateError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            temp_folder = tempfile.mkdtemp(prefix="tablegate-")
            atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
            context.setCheckpointDir(temp_folder)
        return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder. The folder is not created until the first write."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit."""
    folder = scratch_folder(spark, "temporary")
    file_system, hadoop_path = Storage(spark)._resolve(folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats ``path`` literally."""
    return re.sub(GLOB_CHARACTER_PATTERN, r"\\\g<0>", path)


class Storage:
    """File operations missing from the DataFrame API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        file_system, target = self._resolve(path)
        return file_system.exists(target)

    def count(self, pattern: str) -> int:
        """Count the files and folders that match a Hadoop glob."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a Hadoop glob. Makes JVM calls per path, so use it for small listings."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def children(self, folder: str) -> dict[str, str]:
        """Map a folder's entry names to paths, skipping those Spark treats as hidden. Empty for a missing folder."""
        paths_by_name = {
            path.rpartition("/")[2]: path
            for path in self.glob(f"{escape_glob(folder)}/*")
        }
        return {
            name: path
            for name, path in paths_by_name.items()
            if not name.startswith(("_", "."))
        }

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        file_system, target = self._resolve(path)
        return file_system.makeQualified(target).toString()

    def uri(self, qualified_path: str) -> str:
        """Convert a path to the percent-encoded URI that a scan reports as ``_metadata.file_path``."""
        return self._path(qualified_path).toUri().toString()

    def write_text(self, path: str, text: str = "") -> None:
        file_system, target = self._resolve(path)
        with closing(file_system.create(target)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        file_system, target = self._resolve(path)
        with closing(file_system.open(target)) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, destination: str) -> None:
        """Rename ``source`` to a path that does not exist yet."""
        file_system, target = self._resolve(destination)
        if file_system.exists(target):
            raise FileExistsError(destination)
        file_system.mkdirs(target.getParent())
        if not file_system.rename(self._path(source), target):
            raise OSError(f"Could not move {source} to {destination}")

    def _matches(self, pattern: str):
        file_system, target = self._resolve(pattern)
        return file_system.globStatus(target) or ()

    def _resolve(self, path: str):
        target = self._path(path)
        return target.getFileSystem(self._settings), target
