"""A typed table of all requests, partitioned by request date.

Each load has its own partition within each date. Rerunning a complete or partial load overwrites
only those, so loads are idempotent without deduplication: identical lines may be real repeats.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.session import run_in_parallel
from tonearm.sources.tables import read_if_exists, replace_partitions, store_table
from tonearm.traffic.access_log import parse_requests
from tonearm.workspace import materialize

_REQUEST = (
    "request_date date, requested_at timestamp_ntz, source string, client_ip string, "
    "remote_user string, method string, target string, protocol string, status int, "
    "body_bytes bigint, referer string, agent string"
)


def load_requests(
    lines_df: DataFrame, source: str, out: str, load_name: str = "initial"
) -> None:
    """Parse each ``line`` into ``<out>/requests``, writing malformed lines to ``<out>/rejects``.

    Use a unique ``load_name`` for each additional batch from the same ``source``.
    """
    load_id = f"{source}-{load_name}"
    is_valid = F.col("requested_at").isNotNull()
    parsed_df = parse_requests(lines_df.select("line", F.lit(source).alias("source")))
    parsed_df = materialize(
        parsed_df.withColumn("line", F.when(~is_valid, F.col("line"))), "requests"
    )
    partition_cols = {
        "request_date": F.col("requested_at").cast("date"),
        "load": F.lit(load_id),
    }
    requests_df = parsed_df.filter(is_valid).drop("line").withColumns(partition_cols)
    rejects_df = parsed_df.filter(~is_valid).select("source", "line")
    run_in_parallel(
        lines_df.sparkSession,
        partial(replace_partitions, requests_df, f"{out}/requests", *partition_cols),
        partial(store_table, rejects_df, f"{out}/rejects", load_id),
    )


def read_requests(spark: SparkSession, out: str) -> DataFrame:
    """Read all valid requests written by `load_requests`."""
    return read_if_exists(spark, f"{out}/requests", StructType.fromDDL(_REQUEST))
