"""Topics of unkeyed UTF-8 JSON messages, backed by Kafka or by a folder that emulates it.

Jobs publish rows with a ``payload`` column. Any other columns describe the message's origin and
are sent as headers. Reads return ``partition_id``, ``msg_offset``, ``payload`` and the requested
headers.
"""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm import schemas
from tonearm.sources.file_streams import create_file_stream_reader
from tonearm.sources.folders import Folder
from tonearm.sources.tables import create_empty_df, read_batches, write_batch

NO_HEADERS = StructType()

# Number of low bits in which monotonically_increasing_id stores a row's position in its partition.
_POSITION_BITS = 33
# When offsets have gaps, the lookback window grows by this factor on each retry.
_LOOK_BACK_FACTOR = 64


class Topic(Protocol):
    """Interface for publishing to and reading from a topic."""

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        """Publish messages. ``batch_name`` is stable across retries and replays of a batch."""

    def read(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        """Read all partitions from the earliest offset to the latest."""

    def stream(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        """Stream all partitions, starting at the earliest offset."""

    def offset_ranges(self, spark: SparkSession) -> dict[int, range]:
        """Return the available offset range of each non-empty partition."""

    def read_ranges(
        self, spark: SparkSession, ranges: Mapping[int, range]
    ) -> DataFrame:
        """Read the given offset ranges. At least one partition is required."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one subfolder per batch. Supports one publisher at a time.

    Publishing is idempotent: completed batches are skipped.
    """

    path: str

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        folder = Folder(messages_df.sparkSession, self.path)
        batch_index = folder.entry_count() - folder.holds(batch_name)
        position = F.monotonically_increasing_id() % (1 << _POSITION_BITS)
        records_df = messages_df.withColumns(
            {
                "partition_id": F.spark_partition_id().cast("bigint"),
                "msg_offset": position + (batch_index << _POSITION_BITS),
            }
        )
        write_batch(records_df, self.path, batch_name)

    def read(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        return read_batches(spark, self.path, _message_schema(header_schema))

    def stream(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        Folder(spark, self.path).create()
        reader = create_file_stream_reader(spark).schema(_message_schema(header_schema))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def offset_ranges(self, spark: SparkSession) -> dict[int, range]:
        partitions = self.read(spark).groupBy("partition_id")
        bounds_df = partitions.agg(F.min("msg_offset"), F.max("msg_offset"))
        return {
            partition: range(first, last + 1)
            for partition, first, last in bounds_df.collect()
        }

    def read_ranges(
        self, spark: SparkSession, ranges: Mapping[int, range]
    ) -> DataFrame:
        def build_predicate(partition_ranges: list[tuple[int, range]]) -> Column:
            if mid := len(partition_ranges) // 2:
                return build_predicate(partition_ranges[:mid]) | build_predicate(
                    partition_ranges[mid:]
                )
            [(partition, offsets)] = partition_ranges
            in_range = F.col("msg_offset").between(offsets.start, offsets.stop - 1)
            return (F.col("partition_id") == partition) & in_range

        return self.read(spark).filter(build_predicate(list(ranges.items())))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink is at-least-once, so a retried publish produces duplicates. Their headers
    stay the same, which lets consumers deduplicate them.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        writer = to_kafka_records(messages_df).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def read(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self._subscription()), header_schema
        )

    def stream(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        records_df = spark.readStream.load(format="kafka", **self._subscription())
        return from_kafka_records(records_df, header_schema)

    def offset_ranges(self, spark: SparkSession) -> dict[int, range]:
        """Fetch offset ranges from the brokers using the Java client in Spark's connector."""
        kafka = spark._jvm.org.apache.kafka
        config = spark._jvm.java.util.Properties()
        for option, value in self._connection().items():
            if option.startswith("kafka."):
                config.put(option.removeprefix("kafka."), value)
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = [
                kafka.common.TopicPartition(self.name, partition_id)
                for partition_id in partition_ids
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
            ranges = {p.partition(): range(starts[p], ends[p]) for p in partitions}
        return {partition: offsets for partition, offsets in ranges.items() if offsets}

    def read_ranges(
        self, spark: SparkSession, ranges: Mapping[int, range]
    ) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.assignment(ranges))
        )

    def assignment(self, ranges: Mapping[int, range]) -> dict[str, str]:
        """Build the Kafka source options for reading only the given offset ranges."""
        options = {
            "assign": list(ranges),
            "startingOffsets": {
                partition: offsets.start for partition, offsets in ranges.items()
            },
            "endingOffsets": {
                partition: offsets.stop for partition, offsets in ranges.items()
            },
        }
        return self._connection() | {
            key: json.dumps({self.name: v}) for key, v in options.items()
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return {**defaults, **self._connection()}


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for ``kafka://host:port[,host:port]/name``, else a `FolderTopic`."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"{address} should look like kafka://host:port/name.")
    return KafkaTopic(servers, name)


def read_tail(spark: SparkSession, topic: Topic, n: int) -> DataFrame:
    """Read at least the last ``n`` messages of each partition, looking back from its end offset."""
    full_ranges = topic.offset_ranges(spark)
    lookback = dict.fromkeys(full_ranges, n)
    while full_ranges:
        tail_ranges = {
            partition: full_ranges[partition][-lookback[partition] :]
            for partition in full_ranges
        }
        tail_df = topic.read_ranges(spark, tail_ranges)
        counts = dict(
            tail_df.groupBy("partition_id")
            .agg(F.count_distinct("msg_offset"))
            .collect()
        )
        retry_partitions = [
            p
            for p in full_ranges
            if counts.get(p, 0) < n and tail_ranges[p] != full_ranges[p]
        ]
        if not retry_partitions:
            return tail_df
        lookback |= {
            partition: lookback[partition] * _LOOK_BACK_FACTOR
            for partition in retry_partitions
        }
    return create_empty_df(spark, schemas.MESSAGES)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages_df.columns
        if name != "payload"
    ]
    value = F.col("payload").cast("binary").alias("value")
    return messages_df.select(
        value, *([F.array(*headers).alias("headers")] if headers else [])
    )


def from_kafka_records(
    records_df: DataFrame, header_schema: StructType = NO_HEADERS
) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return F.try_element_at(matches, F.lit(-1))["value"].cast("string")

    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("value").cast("string").alias("payload"),
        *(
            get_header(header.name).try_cast(header.dataType).alias(header.name)
            for header in header_schema
        ),
    )


def _message_schema(header_schema: StructType) -> StructType:
    return StructType([*schemas.MESSAGES, *header_schema])
