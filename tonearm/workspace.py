"""Scratch storage that is shared by all executors and survives executor loss.

Intermediate tables are written under the directory configured in ``spark.checkpoint.dir``. The
setting is optional only for local sessions, which fall back to a temporary directory.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tonearm.session import is_local, unless_set
from tonearm.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"tonearm-{uuid.uuid4().hex}"
_used_run_folders: set[str] = set()
_used_databases: set[str] = set()
_intermediate_folders: ContextVar[list[str]] = ContextVar("passing_folders")

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tonearm-", ignore_cleanup_errors=True)


def _get_run_folder(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/{_RUN_NAME}"


def _unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch folder."""
    run_folder = _get_run_folder(spark)
    _used_run_folders.add(run_folder)
    return f"{run_folder}/{_unique_name(label)}"


def new_temp_database_location(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return a unique name and location for a new scratch database."""
    name = _unique_name(label)
    _used_databases.add(name)
    return name, new_temp_path(spark, label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage in a way that tolerates executor loss. It also gives Spark accurate
    size statistics for choosing between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    _intermediate_folders.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate data.

    Intermediate tables are deleted at the end, and each step's shuffle files as soon as its table
    is written. Peak disk usage for a sequence of jobs is then that of the largest job.
    """
    intermediate_paths: list[str] = []
    token = _intermediate_folders.set(intermediate_paths)
    try:
        with unless_set(spark, _DROP_SHUFFLE_FILES, "true"):
            try:
                result = build()
            finally:
                _intermediate_folders.reset(token)
            return materialize(result, label)
    finally:
        for path in intermediate_paths:
            _delete_scratch_folder(spark, path)


def cleanup_workspace(spark: SparkSession) -> None:
    """Delete this process's scratch databases and folders. Results must not be read afterwards."""
    while _used_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_used_databases.pop()} CASCADE")
    while _used_run_folders:
        _delete_scratch_folder(spark, _used_run_folders.pop())


def _delete_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    folder = Folder(spark, own_folder)
    folder.file_system.delete(folder.location, True)
