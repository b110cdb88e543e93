"""Streaming jobs over plays: the listening report, deduplication and daily genre totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonearm.catalog.views import deduplicate_recordings, with_genre
from tonearm.listening import report
from tonearm.listening.enrichment import genre_days
from tonearm.listening.messages import get_rejected_messages, triage_messages
from tonearm.listening.plays import get_timestamped_plays
from tonearm.schemas import PLAY_EVENT
from tonearm.session import unless_set
from tonearm.sources.folders import Folder
from tonearm.sources.tables import (
    export_json,
    read_batches,
    replace_partitions,
    write_batch,
)
from tonearm.streaming.batches import cached, start_foreach_batch
from tonearm.streaming.totals import RunningTotals
from tonearm.workspace import materialize

TALLY_BUCKETS = 128

_TALLY = "bucket int, section string, label string", "amount decimal(38, 0)"
_TALLIES = RunningTotals("tallies", *_TALLY)
_CONTENDERS = RunningTotals("contenders", *_TALLY)
_GENRE_DAYS = RunningTotals(
    "genre_days",
    "play_year int, play_date date, genre_name string",
    "plays bigint, skips bigint, ms_played bigint",
)
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def follow_listening(
    messages: DataFrame,
    out: str,
    interval: str | None = None,
    num_buckets: int = TALLY_BUCKETS,
) -> StreamingQuery:
    """Maintain the eight listening results in ``<out>/report`` without rereading the topic.

    Totals are partitioned into ``num_buckets`` buckets; that count must not change for a given
    ``out``. A batch reads and overwrites only the affected buckets, and the report needs only each
    bucket's top rows. Messages that can't be decoded are written to ``<out>/rejects``.
    """
    bucket = report.bucket(num_buckets)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch) as classified:
            write_batch(get_rejected_messages(classified), f"{out}/rejects", batch_name)
            deltas = report.aggregate_sections(classified.filter("decoded"))
            updated_totals = _TALLIES.add(
                deltas.withColumn("bucket", bucket), out, batch_name
            )
        replace_partitions(
            report.contenders(updated_totals), f"{out}/{_CONTENDERS.name}", "bucket"
        )
        export_json(read_listening_results(batch.sparkSession, out), out, "report")

    return start_foreach_batch(triage_messages(messages), out, process_batch, interval)


def read_listening_results(spark: SparkSession, out: str) -> DataFrame:
    """Read the current output of `follow_listening`."""
    return report.build_report_rows(_CONTENDERS.read(spark, out))


def follow_genre_days(
    plays: DataFrame,
    tracks: DataFrame,
    genres: DataFrame,
    out: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily plays, skips and listening time per genre. Late plays update their event date.

    The genre comes from the recording's first listing, in a catalog snapshot taken at job start.
    """
    genre_lookup = with_genre(deduplicate_recordings(tracks), genres).select(
        "track_id", "genre_name"
    )
    genre_lookup = materialize(genre_lookup, "recording_genres")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        deltas = genre_days(batch, genre_lookup).withColumn(
            "play_year", F.year("play_date")
        )
        _GENRE_DAYS.add(deltas, out, batch_name)

    timestamped_plays = get_timestamped_plays(plays).select(
        "played_at", "track_id", "skipped", "ms_played"
    )
    return start_foreach_batch(timestamped_plays, out, process_batch, interval)


def read_daily_genre_listening(spark: SparkSession, out: str) -> DataFrame:
    """Read the current output of `follow_genre_days`."""
    return _GENRE_DAYS.read(spark, out).drop("play_year")


def follow_distinct_plays(
    plays: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated events to ``<out>/plays``, regardless of how late duplicates arrive.

    Spark's state store holds a SHA-256 digest of every event. It uses RocksDB unless the session
    sets another provider, so a batch costs one lookup per row and never scans the stored plays.
    """

    def process_batch(new_events: DataFrame, batch_name: str) -> None:
        # A replayed batch must be evaluated to update the state store, even if already written.
        if Folder(new_events.sparkSession, f"{out}/plays/{batch_name}").is_complete():
            new_events.write.save(format="noop", mode="append")
        else:
            write_batch(new_events, f"{out}/plays", batch_name)

    digest = F.unhex(F.sha2(F.to_json(F.struct(*PLAY_EVENT.names)), 256)).alias(
        "digest"
    )
    events = (
        plays.select(*PLAY_EVENT.names, digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with unless_set(plays.sparkSession, _STATE_STORE, _ROCKS_DB):
        return start_foreach_batch(events, out, process_batch, interval)


def distinct_plays(spark: SparkSession, out: str) -> DataFrame:
    """Read the current output of `follow_distinct_plays`."""
    return read_batches(spark, f"{out}/plays", PLAY_EVENT)
