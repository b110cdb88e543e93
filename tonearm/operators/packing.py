"""Bin packing of text lines into size-limited files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FILES_PER_BUCKET = 16
_RUN_BITS = 10


def pack_lines(
    lines: DataFrame, day_col: str, bytes_per_day: dict[str, int], max_bytes: int
) -> DataFrame:
    """Return one row per output file, with its day and ``content`` (no trailing newline).

    No file exceeds ``max_bytes`` unless it holds a single oversized line, and files are more than
    half full on average. Each day is split into buckets (``_lane``) in proportion to its size in
    ``bytes_per_day``, so large days are packed in parallel. Runs of consecutive lines stay together
    and in order.
    """
    bucket_bytes = _FILES_PER_BUCKET * max_bytes
    buckets_per_day = F.map_from_arrays(
        F.lit(list(bytes_per_day)).cast("array<string>"),
        F.lit([size // bucket_bytes + 1 for size in bytes_per_day.values()]).cast(
            "array<int>"
        ),
    )
    run_id = F.shiftright("_position", _RUN_BITS)
    bucketed = (
        lines.select(
            day_col, "line", F.monotonically_increasing_id().alias("_position")
        )
        .withColumn(
            "_lane",
            F.pmod(F.hash(run_id), F.try_element_at(buckets_per_day, F.col(day_col))),
        )
        .withColumn("_bytes", F.octet_length("line") + 1)
    )

    # Lines are assigned to files by start offset, so reserve space for the bucket's longest line.
    needs_own_file = F.col("_bytes") > max_bytes // 2
    packed_bytes = F.when(needs_own_file, 0).otherwise(F.col("_bytes"))
    bucket_window = Window.partitionBy(day_col, "_lane").orderBy("_position")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_offset = F.zeroifnull(F.sum(packed_bytes).over(preceding_window))
    capacity = max_bytes - F.max(packed_bytes).over(full_window)
    file_id = F.when(needs_own_file, -1 - F.col("_position")).otherwise(
        F.floor(start_offset / capacity)
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("_position", "line")))
    return (
        bucketed.withColumn("_file", file_id)
        .groupBy(day_col, "_lane", "_file")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("content"))
        .select(day_col, "content")
    )
