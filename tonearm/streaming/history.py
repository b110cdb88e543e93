"""Incrementally publish uploaded history files to the play topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tonearm.listening.history import explode_history_files
from tonearm.session import run_in_parallel
from tonearm.sources.file_streams import get_max_batch_bytes, create_trigger_stream
from tonearm.sources.history import (
    list_history_files,
    require_history_files,
    with_content,
)
from tonearm.sources.staging import stage_batch
from tonearm.sources.tables import read_batches, write_batch
from tonearm.sources.topics import Topic
from tonearm.streaming.batches import cached, start_foreach_batch
from tonearm.workspace import materialize

# The headers identify each message's source file and its position in that file's JSON array.
HEADERS_SCHEMA = StructType().add("file_path", "string").add("position", "integer")

_REJECTED_SCHEMA = StructType().add("file_path", "string").add("size_bytes", "long")
_INGESTED_SCHEMA = StructType([*_REJECTED_SCHEMA]).add("events", "long")


def ingest_history(
    spark: SparkSession,
    upload_dir: str,
    topic: Topic,
    out: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the elements of each history file exactly once, unchanged and in order.

    A file must be complete when it appears. If it isn't a single valid JSON array, it is skipped
    and recorded in `rejected_files`. On each trigger, the executors list the uploads and anti-join
    them against the processed files. Spark's file source would track every file name on the
    driver, and would skip empty files and directories like ``_dj_bob``.
    """
    # The first trigger reuses the listing validated here.
    pending_listings = [materialize(list_history_files(spark, upload_dir), "uploads")]
    require_history_files(pending_listings[0], upload_dir)

    def stage_new_files(target: str) -> None:
        processed = (
            ingested_files(spark, out).drop("events").union(rejected_files(spark, out))
        )
        listing = (
            pending_listings.pop()
            if pending_listings
            else list_history_files(spark, upload_dir)
        )
        with cached(listing.join(processed, "file_path", "anti")) as new_files:
            num_chunks = (
                new_files.agg(F.sum("size_bytes")).first()[0] or 0
            ) // get_max_batch_bytes(spark) + 1
            chunked = new_files.withColumn(
                "lot", F.pmod(F.xxhash64("file_path"), F.lit(num_chunks))
            )
            chunked.write.parquet(target, mode="overwrite")

    def process_batch(_trigger_batch: DataFrame, batch_name: str) -> None:
        new_files = spark.read.parquet(
            stage_batch(spark, out, batch_name, stage_new_files)
        )
        for (chunk_id,) in sorted(new_files.select("lot").distinct().collect()):
            publish_files(
                with_content(new_files.filter(F.col("lot") == chunk_id)),
                f"{batch_name}-{chunk_id}",
            )

    def publish_files(files: DataFrame, batch_name: str) -> None:
        with cached(explode_history_files(files)) as elements:
            messages = elements.dropna(subset="position").select(
                *HEADERS_SCHEMA.names, "payload"
            )
            topic.publish(messages, batch_name)
            valid_by_file = elements.filter("readable").groupBy(*_REJECTED_SCHEMA.names)
            ingested = valid_by_file.agg(F.count("position").alias("events"))
            rejected = (
                elements.filter("NOT readable")
                .select(*_REJECTED_SCHEMA.names)
                .hint("rebalance")
            )
            run_in_parallel(
                spark,
                partial(write_batch, ingested, f"{out}/ingested_files", batch_name),
                partial(write_batch, rejected, f"{out}/rejected_files", batch_name),
            )

    return start_foreach_batch(
        create_trigger_stream(spark), out, process_batch, interval
    )


def ingested_files(spark: SparkSession, out: str) -> DataFrame:
    """Return the published files with their ``events`` counts."""
    return read_batches(spark, f"{out}/ingested_files", _INGESTED_SCHEMA)


def rejected_files(spark: SparkSession, out: str) -> DataFrame:
    """Return the rejected files. The files themselves remain in the upload directory."""
    return read_batches(spark, f"{out}/rejected_files", _REJECTED_SCHEMA)
