"""Jobs that publish to the play topic, decode its messages and export listening reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.functions.text import parent_path
from tonearm.listening import report
from tonearm.listening.messages import (
    decode_messages,
    encode_plays,
    build_latest_feed,
    get_rejected_messages,
    triage_messages,
)
from tonearm.session import run_in_parallel
from tonearm.sources.tables import export_json, store_table
from tonearm.sources.topics import Topic
from tonearm.streaming import history
from tonearm.workspace import materialize

_SEQ_HEADER = schemas.select_fields(schemas.PLAYS, ["seq"])


def replay_plays(plays_df: DataFrame, topic: Topic, name: str = "replay") -> DataFrame:
    """Publish stored plays unchanged, and return the topic's messages with their decoded fields."""
    topic.publish(encode_plays(plays_df), name)
    published_df = topic.read(plays_df.sparkSession, _SEQ_HEADER)
    decoded_df = published_df.withColumn(
        "event", F.from_json("payload", schemas.PLAY_EVENT)
    )
    return decoded_df.select("seq", "payload", "event.*")


def decode_topic(messages: DataFrame, out: str) -> DataFrame:
    """Write every message's fields to ``<out>/events``, and bad messages to ``<out>/rejects``."""
    events_df = store_table(triage_messages(messages), out, "events")
    store_table(get_rejected_messages(events_df), out, "rejects")
    return events_df.select(
        "partition_id", "msg_offset", "decoded", *schemas.REPORTED_EVENT.names
    )


def export_listening_report(messages: DataFrame, out: str) -> DataFrame:
    """Export the eight sections to ``<out>/report`` and write bad messages to ``<out>/rejects``."""
    events_df = materialize(triage_messages(messages), "events")
    aggregates_df, _ = run_in_parallel(
        messages.sparkSession,
        partial(
            materialize,
            report.aggregate_sections(events_df.filter("decoded")),
            "tallies",
        ),
        partial(store_table, get_rejected_messages(events_df), out, "rejects"),
    )
    return export_json(report.build_report_rows(aggregates_df), out, "report")


def export_latest_feed(messages: DataFrame, out: str) -> DataFrame:
    """Export the topic's latest messages to ``<out>/feed`` in human-readable form."""
    return export_json(build_latest_feed(messages), out, "feed")


def run_listening_report_pipeline(
    spark: SparkSession, uploads_dir: str, topic: Topic, out: str
) -> DataFrame:
    """Publish newly uploaded history files, then export per-folder summary metrics from the topic.

    Writes one record to ``<out>/headlines`` for each folder that contains a readable history file.
    """
    history.ingest_history(spark, uploads_dir, topic, out).awaitTermination()
    folder_col = parent_path("file_path").alias("folder")
    folders_df = history.ingested_files(spark, out).select(folder_col).distinct()
    events_df = decode_messages(topic.read(spark, history.HEADERS_SCHEMA)).filter(
        "decoded"
    )
    metrics_df = report.headlines(
        events_df.select("*", folder_col), folders_df, "folder"
    )
    return export_json(metrics_df, out, "headlines")
