"""Encode and decode play events as topic messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.functions.strict_json import parse_object, get_typed_field
from tonearm.listening.plays import feed
from tonearm.operators.columns import with_computed
from tonearm.operators.ranking import top_k, top_k_per_group
from tonearm.schemas import PLAY_EVENT, REPORTED_EVENT

FEED_LENGTH = 10

# Caps the size of the offset filter. Partitions beyond this limit are scanned in full.
_MAX_SEEKS = 500


def encode_plays(plays: DataFrame) -> DataFrame:
    """Serialise each play to ``seq`` and a JSON ``payload`` of its other columns, keeping nulls."""
    payload = F.to_json(F.struct(*PLAY_EVENT.names), {"ignoreNullFields": "false"})
    return plays.select("seq", payload.alias("payload"))


def decode_messages(
    messages: DataFrame, schema: StructType = REPORTED_EVENT
) -> DataFrame:
    """Parse each ``payload``, adding a ``decoded`` flag and the fields in ``schema``.

    If a payload isn't a single valid JSON object, ``decoded`` is false and all its fields are null.
    A field that is missing or has the wrong type is null and doesn't affect the others.
    """
    payload, event = F.col("payload"), F.col("_event")
    return with_computed(messages, "_event", parse_object(payload, schema)).select(
        *messages.columns,
        event.isNotNull().alias("decoded"),
        *(get_typed_field(event, payload, field).alias(field.name) for field in schema),
    )


def triage_messages(messages: DataFrame) -> DataFrame:
    """Apply `decode_messages`, keeping the payload only for rejected messages to save space."""
    rejected_payload = F.when(~F.col("decoded"), F.col("payload"))
    return decode_messages(messages).withColumn("payload", rejected_payload)


def get_rejected_messages(triaged: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their partition and offset."""
    return triaged.filter(~F.col("decoded")).select(
        "partition_id", "msg_offset", "payload"
    )


def build_latest_feed(messages: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """Build a feed of the first ``n`` decodable messages among each partition's last ``n``."""
    position_cols = ["partition_id", "msg_offset"]
    recent = (
        _filter_latest_offsets(messages, n).select(*position_cols, "payload").distinct()
    )
    latest_per_partition = top_k_per_group(
        recent, ["partition_id"], [F.desc("msg_offset")], n
    )
    decoded = decode_messages(latest_per_partition.drop("rank")).filter("decoded")
    return feed(top_k(decoded, position_cols, n), "rank", *position_cols)


def _filter_latest_offsets(messages: DataFrame, n: int) -> DataFrame:
    """Filter to each partition's last ``n`` offsets to avoid reading older payloads."""
    offset_rank = F.dense_rank().over(
        Window.partitionBy("partition_id").orderBy(F.desc("msg_offset"))
    )
    latest = messages.withColumn("from_end", offset_rank).filter(F.col("from_end") <= n)
    start_offsets = (
        latest.groupBy("partition_id").agg(F.min("msg_offset")).take(_MAX_SEEKS)
    )
    predicates = [
        f"(partition_id != {partition} OR msg_offset >= {offset})"
        for partition, offset in start_offsets
    ]
    return messages.filter(" AND ".join(predicates)) if predicates else messages
