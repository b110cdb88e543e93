"""Shared helpers for streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_SETTING = "spark.tonearm.bytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 1024**3

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap file listing parallelism at two tasks per core, unless it is already configured.

    By default Spark starts a task for every path, which takes far longer than reading small files.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, 2 * spark.sparkContext.defaultParallelism
        )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one micro-batch per trigger, for jobs with their own file discovery."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader with size-limited micro-batches and effectively no file age limit.

    Copied and extracted files keep their modification times, and by default Spark ignores files
    more than a week older than the newest one.
    """
    limit_listing_tasks(spark)
    return spark.readStream.options(
        maxBytesPerTrigger=get_max_batch_bytes(spark), maxFileAge="36500d"
    )
