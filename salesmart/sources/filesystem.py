"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, without recursing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._files, self._handle = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._handle)

    def subfolder(self, name: str) -> str:
        """Return the path of a subdirectory, creating it if it does not exist."""
        self._files.mkdirs(self._handle.suffix(f"/{name}"))
        return f"{self.path}/{name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._handle)
