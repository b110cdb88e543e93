"""Streaming jobs that archive the access log and monitor it for server errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonearm.sources.log_archive import LogArchive
from tonearm.sources.tables import write_batch
from tonearm.streaming.batches import cached, start_foreach_batch
from tonearm.streaming.totals import RunningTotals
from tonearm.traffic.access_log import (
    count_status_class,
    log_date,
    parse_lines,
    with_request_time,
)

# How often a running archiver rolls over to new files.
ROLL_INTERVAL = "120 seconds"

_WINDOW_TOTALS = RunningTotals(
    "windows",
    "month int, window_start timestamp_ntz",
    "requests bigint, not_ok bigint, server_errors bigint",
)


def archive_lines(
    lines: DataFrame,
    archive: LogArchive,
    out: str,
    interval: str | None = ROLL_INTERVAL,
) -> StreamingQuery:
    """Archive every line unchanged, partitioned by ingestion date.

    Files roll over with each batch and on reaching the archive's size limit. Unlike the other
    jobs, this one keeps running unless ``interval`` is set to None.
    """

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        bytes_per_date = batch.groupBy("log_date").agg(
            F.sum(F.octet_length("line") + 1)
        )
        archive.add_batch(batch, dict(bytes_per_date.collect()), batch_name)

    dated_lines = lines.select(log_date().cast("string").alias("log_date"), "line")
    return start_foreach_batch(dated_lines, out, process_batch, interval)


def follow_error_rates(
    lines: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain request and error counts per 10-minute event-time window in ``<out>/windows``.

    Lines without a parseable timestamp are written to ``<out>/rejects``.
    """
    has_timestamp = F.col("requested_at").isNotNull()

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch) as parsed:
            write_batch(
                parsed.filter(~has_timestamp).select(*lines.columns),
                f"{out}/rejects",
                batch_name,
            )
            _WINDOW_TOTALS.add(_count_requests_by_window(parsed), out, batch_name)

    parsed = with_request_time(parse_lines(lines)).withColumn(
        "line", F.when(~has_timestamp, F.col("line"))
    )
    projected = parsed.select(*lines.columns, "requested_at", "status", "is_ok")
    return start_foreach_batch(projected, out, process_batch, interval)


def _count_requests_by_window(parsed: DataFrame) -> DataFrame:
    window_start = F.col("window.start")
    return parsed.groupBy(F.window("requested_at", "10 minutes")).agg(
        (F.year(window_start) * 100 + F.month(window_start)).alias("month"),
        window_start.alias("window_start"),
        F.count("*").alias("requests"),
        F.count_if(~F.col("is_ok")).alias("not_ok"),
        count_status_class("5").alias("server_errors"),
    )


def error_rates(
    spark: SparkSession, out: str, alert_threshold: float = 0.1
) -> DataFrame:
    """Read the `follow_error_rates` windows, setting ``alert`` at or above the threshold."""
    error_rate = F.col("server_errors") / F.col("requests")
    windows = _WINDOW_TOTALS.read(spark, out).drop("month")
    return windows.withColumns(
        {"error_rate": error_rate, "alert": error_rate >= alert_threshold}
    )
