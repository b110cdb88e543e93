"""The access log archive: plain text files partitioned by date.

Partitions are written as ``log_date=2025-02-22``. Folders named with just the date are also read.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.text import file_name
from tonearm.functions.times import epoch
from tonearm.operators.packing import pack_lines
from tonearm.sources.file_streams import create_file_stream_reader
from tonearm.sources.folders import Folder
from tonearm.sources.staging import stage_batch
from tonearm.sources.whole_files import (
    SPLIT_BYTES,
    content,
    is_visible,
    list_files,
    move_all,
    with_lines,
)

MAX_FILE_BYTES = 5 * 1024 * 1024

_DAY_PREFIX = "log_date="


def stream_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of rotated log files, adding a UTC ``ingest_ts`` to each ``line``.

    Spark reads a file only once, so files must be complete when they appear in the folder.
    """
    now = epoch() + F.make_dt_interval(
        secs=F.unix_micros(F.current_timestamp()).cast("decimal(18, 0)") / 1_000_000
    )
    lines_df = create_file_stream_reader(spark).text(folder, lineSep="\n")
    return lines_df.select(now.alias("ingest_ts"), F.col("value").alias("line"))


@dataclass(frozen=True)
class LogArchive:
    """A log archive at ``root`` that writes files of at most ``max_file_bytes``.

    Lines are read in splits of ``split_bytes``.
    """

    spark: SparkSession
    root: str
    max_file_bytes: int = MAX_FILE_BYTES
    split_bytes: int = SPLIT_BYTES

    def days(self) -> list[str]:
        """Return the partition dates, newest first."""
        names = Folder(self.spark, self.root).subfolders()
        return sorted({name.removeprefix(_DAY_PREFIX) for name in names}, reverse=True)

    def files(self, days: list[str] | None = None) -> DataFrame:
        """List files with ``log_date``, ``file_name``, ``size_bytes``, ``location`` and ``content``.

        ``days`` restricts the listing to those partitions. Files are opened only if content is used.
        """
        files_df = list_files(self.spark, self.root, self._folders(days))
        return files_df.filter(is_visible()).select(
            F.regexp_extract("file_path", f"^(?:{_DAY_PREFIX})?([^/]*)", 1).alias(
                "log_date"
            ),
            file_name("file_path").alias("file_name"),
            "size_bytes",
            "location",
            content().alias("content"),
        )

    def lines(self, days: list[str] | None = None) -> DataFrame:
        """Read each ``line`` as raw bytes, with its ``log_date``."""
        files_df = self.files(days).drop("file_name", "content")
        return with_lines(files_df, self.split_bytes).select("log_date", "line")

    def replace_days(self, lines_df: DataFrame, bytes_by_day: dict[str, int]) -> None:
        """Overwrite only the date partitions present in ``lines_df``."""
        self._write(lines_df, bytes_by_day, "dynamic", self.root)

    def add_batch(
        self, lines_df: DataFrame, bytes_by_day: dict[str, int], batch_name: str
    ) -> None:
        """Append lines as new files. Retrying the latest batch is idempotent.

        Files are written to a hidden staging folder, then moved to their partitions by executors.
        A retry reuses the staged batch and moves only the remaining files.
        """
        write_fn = partial(self._write, lines_df, bytes_by_day, "static")
        staged = LogArchive(
            self.spark, stage_batch(self.spark, self.root, batch_name, write_fn)
        )
        partition_path = F.concat(
            F.lit(f"{Folder(self.spark, self.root)}/{_DAY_PREFIX}"), "log_date"
        )
        target_name = F.regexp_replace(
            "file_name", r"^part-(.*)\.txt$", f"access.{batch_name}.$1.log"
        )
        move_all(
            staged.files().withColumn(
                "target", F.concat_ws("/", partition_path, target_name)
            )
        )

    def _write(
        self, lines_df: DataFrame, bytes_by_day: dict[str, int], scope: str, path: str
    ) -> None:
        files_df = pack_lines(lines_df, "log_date", bytes_by_day, self.max_file_bytes)
        writer = files_df.write.options(
            maxRecordsPerFile=1, partitionOverwriteMode=scope
        )
        writer.mode("overwrite").partitionBy("log_date").text(path, compression="none")

    def _folders(self, days: list[str] | None) -> list[str]:
        names = Folder(self.spark, self.root).subfolders()
        return [
            name
            for name in names
            if days is None or name.removeprefix(_DAY_PREFIX) in days
        ]
