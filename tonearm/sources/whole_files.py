"""Read files as rows. Listing and reading run on executors, so the file list is never collected.

Spark's built-in file index would skip empty files and any directory whose name starts with a dot
or an underscore.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.text import file_name
from tonearm.session import get_shuffle_partitions
from tonearm.sources.folders import Folder
from tonearm.sources.task_files import (
    list_folders,
    move_files,
    read_lines,
    read_file_heads,
)

SPLIT_BYTES = 32 * 1024**2

_ENTRY = "location string, size_bytes long"


def decode_uri(uri: Column | str) -> Column:
    """Percent-decode a file name or path reported by Spark."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def filename_matches(path: Column | str, pattern: str) -> Column:
    """Return whether a path's file name matches a glob pattern. ``*`` is the only wildcard."""
    return file_name(path).rlike(
        "(?s)^" + ".*".join(map(re.escape, pattern.split("*"))) + r"\z"
    )


def is_visible() -> Column:
    """Return false for a hidden ``file_path``, e.g. Spark's marker, checksum and staging files."""
    return ~F.col("file_path").rlike("(?:^|/)[._]")


def list_files(
    spark: SparkSession, root: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    """List files recursively, with root-relative ``file_path``, ``size_bytes`` and ``location``.

    The top-level entries of the root, or of the given subfolders, are distributed across tasks,
    which list them recursively. The listing is recomputed on every action.
    """
    root = str(Folder(spark, root))
    folders = (
        [root] if subfolders is None else [f"{root}/{name}" for name in subfolders]
    )
    num_partitions = get_shuffle_partitions(spark)
    folder = F.get(F.lit(folders).cast("array<string>"), F.col("id").cast("int"))
    entries = (
        spark.range(len(folders), numPartitions=min(len(folders), num_partitions) or 1)
        .select(folder.alias("location"), F.lit(None).cast("long").alias("size_bytes"))
        .mapInArrow(partial(list_folders, recursive=False), _ENTRY)
        .repartition(num_partitions, "location")
        .mapInArrow(partial(list_folders, recursive=True), _ENTRY)
    )
    relative_path = F.substr("location", F.lit(len(root) + 2))
    return entries.select(relative_path.alias("file_path"), "size_bytes", "location")


def content(max_bytes: int | None = None) -> Column:
    """Return the binary content of the file at ``location``, reading at most ``max_bytes``."""

    def read_content(locations: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return read_file_heads(locations, max_bytes)

    return F.arrow_udf(read_content, "binary")("location")


def split_files(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per file split (bytes ``start`` to ``end``), repartitioned across tasks."""
    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    )
    splits = files.filter(F.col("size_bytes") > 0).withColumn("start", offsets)
    splits = splits.withColumn("end", F.col("start") + split_bytes)
    return splits.repartition(
        get_shuffle_partitions(files.sparkSession), "location", "start"
    )


def with_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per ``line`` of each file, byte for byte. Splits are read in parallel."""
    splits = split_files(files, split_bytes)
    schema = splits.withColumn("lines", F.lit(None).cast("array<binary>")).schema
    lines = F.explode(F.col("lines").cast("array<string>")).alias("line")
    return splits.mapInArrow(read_lines, schema).select(*files.columns, lines)


def move_all(files: DataFrame) -> None:
    """Move each ``location`` to its ``target`` on the executors. The target must not exist."""
    moved = files.select("location", "target").mapInArrow(move_files, "target string")
    moved.write.format("noop").mode("append").save()
