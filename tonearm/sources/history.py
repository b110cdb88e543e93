"""Read uploaded listening exports: one folder per export, containing JSON files of play events."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.session import get_shuffle_partitions
from tonearm.sources.whole_files import content, list_files, filename_matches
from tonearm.workspace import materialize

# Matches an export's audio history files. Video history and notes are ignored.
HISTORY_FILE_PATTERN = "Streaming_History_Audio_*.json"


def list_history_files(spark: SparkSession, uploads_dir: str) -> DataFrame:
    """List history files recursively, regardless of their parent folder names."""
    return list_files(spark, uploads_dir).filter(
        filename_matches("file_path", HISTORY_FILE_PATTERN)
    )


def require_history_files(files_df: DataFrame, uploads_dir: str) -> None:
    """Raise if no history files were found, which usually means the path is wrong."""
    if files_df.isEmpty():
        raise FileNotFoundError(
            f"No file below {uploads_dir} is named {HISTORY_FILE_PATTERN}."
        )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add each file's ``content``, repartitioning first since Spark sees only a small listing."""
    partitioned_df = files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "location"
    )
    return partitioned_df.sortWithinPartitions("location").withColumn(
        "content", content()
    )


def read_history_files(spark: SparkSession, uploads_dir: str) -> DataFrame:
    """Read each history file's ``file_path``, ``size_bytes`` and ``content``; raise if none exist."""
    files_df = materialize(list_history_files(spark, uploads_dir), "history_files")
    require_history_files(files_df, uploads_dir)
    return with_content(files_df)
