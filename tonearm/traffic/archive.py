"""Listings and previews of archived log files for the log monitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.display import size_label
from tonearm.functions.text import strip
from tonearm.operators.ranking import rank_skewed_groups
from tonearm.sources.whole_files import content

# A preview shows the last PREVIEW_LINES lines within the first PREVIEW_BYTES bytes of a file.
PREVIEW_BYTES = 4096
PREVIEW_LINES = 20


def build_file_listing(files: DataFrame, dates: list[str]) -> DataFrame:
    """List files and sizes for ``dates``, ranking dates in the given order and files by name."""
    sizes = files.select("log_date", "file_name", "size_bytes").filter(
        F.col("log_date").isin(dates)
    )
    folder_rank = F.array_position(
        F.lit(dates).cast("array<string>"), F.col("log_date")
    )
    return rank_skewed_groups(sizes, "log_date", ["file_name"]).select(
        "log_date",
        "file_name",
        folder_rank.cast("int").alias("folder_rank"),
        F.col("rank").alias("position"),
        "size_bytes",
        size_label(F.col("size_bytes")).alias("size_label"),
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file's text ``content`` into ``line`` rows, ignoring a trailing newline."""
    lines = F.split(F.regexp_replace("content", r"\n\z", ""), "\n")
    return files.filter(F.col("content") != "").select(F.explode(lines).alias("line"))


def previews(
    files: DataFrame,
    max_bytes: int | None = PREVIEW_BYTES,
    max_lines: int = PREVIEW_LINES,
) -> DataFrame:
    """Return the last lines of each file's first ``max_bytes``, or of the whole file if None.

    The last line may be truncated, and a partial multi-byte character becomes U+FFFD. A blank file
    yields one empty line. Only the bytes within the limit are read.
    """
    text = strip(F.make_valid_utf8(content(max_bytes).cast("string")))
    tail_lines = F.split(F.substring_index(text, "\n", -max_lines), "\n")
    exploded = files.select(
        "log_date", "file_name", F.posexplode(tail_lines).alias("position", "line")
    )
    return exploded.withColumn("position", F.col("position") + 1)
