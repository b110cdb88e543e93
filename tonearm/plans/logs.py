"""Log archive jobs: log monitor exports and small-file compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.sources.folders import Folder
from tonearm.sources.log_archive import LogArchive
from tonearm.sources.tables import export_json
from tonearm.traffic.access_log import parse_lines
from tonearm.traffic.archive import build_file_listing, previews
from tonearm.workspace import materialize

DEFAULT_LISTING_DAYS = 5


def export_listing(
    archive: LogArchive, out: str, num_days: int = DEFAULT_LISTING_DAYS
) -> DataFrame:
    """Export the latest days' file listing to ``<out>/files``. Older partitions are not scanned."""
    latest_days = archive.days()[:num_days]
    files_df = materialize(
        archive.files(latest_days).drop("location", "content"), "log_files"
    )
    return export_json(build_file_listing(files_df, latest_days), out, "files")


def export_monitor_feed(
    archive: LogArchive, out: str, num_days: int = DEFAULT_LISTING_DAYS
) -> DataFrame:
    """Export the parsed preview of the listing's first file to ``<out>/feed``."""
    files_df = archive.files(archive.days()[:num_days]).drop("content")
    first_file_df = files_df.orderBy(F.desc("log_date"), "file_name").limit(1)
    return export_json(parse_lines(previews(first_file_df)), out, "feed")


def compact_archive(
    source: LogArchive, target: LogArchive, days: list[str] | None = None
) -> DataFrame:
    """Compact the small files of the given days (default: all) into larger files in ``target``.

    The source is left untouched and the target's date partitions are overwritten, so the job is
    idempotent. Returns per-day statistics computed from the written files.
    """
    roots = sorted(
        f"{Folder(archive.spark, archive.root)}/" for archive in (source, target)
    )
    if roots[1].startswith(roots[0]):
        raise ValueError(
            "The compacted archive must lie apart from the one that it is made from."
        )

    size_aggs = F.count("*").alias("files_before"), F.sum("size_bytes").alias(
        "bytes_before"
    )
    source_stats_df = materialize(
        source.files(days).groupBy("log_date").agg(*size_aggs), "days"
    )
    bytes_by_day = dict(source_stats_df.select("log_date", "bytes_before").collect())
    target.replace_days(source.lines(days), bytes_by_day)

    line_counts_df = (
        target.lines(days)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("line").alias("distinct_lines"),
        )
    )
    target_stats_df = (
        target.files(days)
        .groupBy("log_date")
        .agg(F.sum("size_bytes").alias("size_bytes"), F.count("*").alias("files_after"))
    )
    summary_df = source_stats_df.join(line_counts_df, "log_date", "left").join(
        target_stats_df, "log_date", "left"
    )
    return summary_df.drop("bytes_before").fillna(0)
