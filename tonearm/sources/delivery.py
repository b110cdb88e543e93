"""Read deliveries of the denormalised track CSV."""

import csv
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.functions.numbers import parse_long
from tonearm.operators.columns import with_computed
from tonearm.session import get_shuffle_partitions
from tonearm.sources.csv_splits import (
    extract_header,
    read_ranges,
    report_splits,
    settle_ranges,
)
from tonearm.sources.whole_files import (
    SPLIT_BYTES,
    content,
    split_files,
    is_visible,
    list_files,
)
from tonearm.workspace import materialize

# RFC 4180: quotes are escaped by doubling, quoted fields may span lines, whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_HEADER_BYTES = 1024**2
_SPLIT_SCHEMA = "location string, start long, end long"


def read_delivery(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a CSV file, or a folder of part files with the same header, into `schemas.RAW_CATALOG`.

    The first column is the row key ``id``, regardless of its header; the others are matched by name
    and kept as strings. ``line_no`` gives the delivery order. It comes from the input column of that
    name if present, and is otherwise the row number across the part files in name order.

    Records end in LF or CRLF. Large files are split across tasks without shuffling any records.
    Files are listed only once, so a late-arriving file can't change row numbers on a task retry.
    """
    files_df = list_files(spark, path).filter(is_visible() & (F.col("size_bytes") > 0))
    files_df = materialize(files_df, "delivery_parts")
    first_file_head = (
        files_df.orderBy("location").limit(1).select(content(_HEADER_BYTES)).collect()
    )
    if not first_file_head:
        raise FileNotFoundError(f"There is no delivery at {path}.")
    header = extract_header(bytes(first_file_head[0][0]))
    column_names = next(csv.reader([header.decode(errors="replace")]))[1:]
    missing_columns = [
        name for name in schemas.DELIVERY_COLUMNS if name not in column_names
    ]
    if missing_columns:
        raise ValueError(
            f"The delivery at {path} lacks the columns {', '.join(missing_columns)}."
        )

    schema_ddl = ", ".join(f"_{index} string" for index in range(len(column_names) + 1))
    parsed = F.from_csv(F.col("record").cast("string"), schema_ddl, CSV_DIALECT)
    columns = {
        name: F.col(f"cells._{index}")
        for index, name in enumerate(column_names, start=1)
    }
    return with_computed(
        _read_records(files_df, header, split_bytes), "cells", parsed
    ).select(
        columns.get("line_no", F.col("position")).cast("bigint").alias("line_no"),
        parse_long("cells._0").alias("id"),
        *(columns[name].alias(name) for name in schemas.DELIVERY_COLUMNS),
    )


def _read_records(files_df: DataFrame, header: bytes, split_bytes: int) -> DataFrame:
    splits_df = split_files(files_df, split_bytes).select(
        "location", "start", "end", "size_bytes"
    )
    reports_df = splits_df.mapInArrow(
        report_splits,
        f"{_SPLIT_SCHEMA}, size_bytes long, inside boolean, records long, last_end long",
    )
    # Each split produces only two small reports, so a single task can process them all.
    sorted_df = reports_df.repartition(1).sortWithinPartitions(
        "location", "start", "inside"
    )
    ranges_df = sorted_df.mapInArrow(
        settle_ranges, f"{_SPLIT_SCHEMA}, has_header boolean, before long"
    )
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(files_df.sparkSession)
    )
    return partitioned_df.mapInArrow(
        partial(read_ranges, header=header), "position long, record binary"
    )
