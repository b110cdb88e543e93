"""Folder utilities for Hadoop-compatible file systems."""

import re

from pyspark.sql import SparkSession

# Spark writes this file once a job's output is complete, unless the cluster disables it.
_SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A Hadoop FileSystem wrapper for folder operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self.file_system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self.location.toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def entry_count(self) -> int:
        """Count the immediate child files and folders, including hidden ones."""
        return len(self.file_system.listStatus(self.location)) if self.exists() else 0

    def create(self) -> None:
        self.file_system.mkdirs(self.location)

    def holds(self, name: str) -> bool:
        return self.file_system.exists(self._new_path(self.location, name))

    def mark(self, name: str) -> None:
        """Create an empty marker file with the given name."""
        self.file_system.create(self._new_path(self.location, name)).close()

    def is_complete(self) -> bool:
        """Return whether a write with `SUCCESS_MARKER_OPTIONS` has completed in this folder."""
        return self.holds(_SUCCESS_MARKER)

    def subfolders(self) -> list[str]:
        """Return the sorted immediate subfolder names, excluding those Spark treats as hidden."""
        entries = self.file_system.listStatus(self.location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))
