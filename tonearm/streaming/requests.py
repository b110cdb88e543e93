"""Streaming jobs over app requests: usage events, visitor sessions and trending artists."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tonearm import schemas
from tonearm.catalog.names import resolve_names
from tonearm.functions.times import seconds
from tonearm.operators.ranking import top_k_per_group
from tonearm.operators.sessions import aggregate_time_slots, with_session_start
from tonearm.sources.tables import read_if_exists, replace_partitions
from tonearm.sources.topics import Topic
from tonearm.streaming.batches import start_foreach_batch
from tonearm.streaming.totals import RunningTotals
from tonearm.traffic import usage

_SESSION_COUNT_COLUMNS = ("requests", "searches", "artist_pages")
_SESSION_TOTALS = RunningTotals(
    "sessions",
    "end_date date, client_ip string, session_start timestamp_ntz, session_end timestamp_ntz",
    "requests bigint, searches bigint, artist_pages bigint",
    weight="requests",
)
_VIEW_TOTALS = RunningTotals(
    "views",
    "start_date date, window_start timestamp_ntz, artist_id bigint",
    "views bigint",
)
_RANKINGS_SCHEMA = (
    "window_start timestamp_ntz, rank int, artist_id bigint, artist_name string, views bigint, "
    "start_date date"
)


def publish_usage(
    requests: DataFrame,
    artists: DataFrame,
    topic: Topic,
    out: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish an event for each search and for each view of an existing artist."""

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        topic.publish(
            usage.encode_usage(usage.build_usage_events(batch, artists)), batch_name
        )

    return start_foreach_batch(
        requests.select("seq", "kind", "term"), out, process_batch, interval
    )


def read_usage_events(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the events published by `publish_usage`."""
    return usage.decode_usage(
        topic.read(spark, schemas.select_fields(schemas.APP_REQUESTS, ["seq"]))
    )


def follow_sessions(
    requests: DataFrame, out: str, interval: str | None = None, gap_seconds: int = 1800
) -> StreamingQuery:
    """Maintain each visitor's sessions, including open ones, in ``<out>/sessions``.

    A batch retracts the stored sessions within ``gap_seconds`` of its requests and reinserts them
    merged with those requests, so a late request that bridges two sessions merges them into one.
    """

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        min_date = batch.select(F.min("requested_at").cast("date")).first()[0]
        if min_date is None:
            return
        lookback_days = timedelta(seconds=gap_seconds).days + 1
        stored_sessions = _SESSION_TOTALS.read(batch.sparkSession, out)
        recent_sessions = stored_sessions.filter(
            F.col("end_date") >= F.date_sub(F.lit(min_date), lookback_days)
        )
        deltas = _compute_session_deltas(
            batch, recent_sessions.drop("end_date"), gap_seconds
        )
        _SESSION_TOTALS.add(
            deltas.withColumn("end_date", F.to_date("session_end")), out, batch_name
        )

    return start_foreach_batch(
        requests.select("client_ip", "requested_at", "kind"),
        out,
        process_batch,
        interval,
    )


def read_visitor_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Read the current output of `follow_sessions`."""
    return _SESSION_TOTALS.read(spark, out).drop("end_date")


def _compute_session_deltas(
    requests: DataFrame, stored_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions to insert, plus retractions (negated counts) for those they replace."""
    count_exprs = [
        F.count("*").alias("requests"),
        F.count_if(F.col("kind") == "search").alias("searches"),
        F.count_if(F.col("kind") == "artist").alias("artist_pages"),
    ]
    new_slots = aggregate_time_slots(
        requests, "client_ip", "requested_at", gap_seconds, count_exprs
    )
    time_bounds = requests.groupBy("client_ip").agg(
        (F.min("requested_at") - seconds(gap_seconds)).alias("earliest"),
        (F.max("requested_at") + seconds(gap_seconds)).alias("latest"),
    )
    reopened = (
        stored_sessions.join(time_bounds, "client_ip")
        .filter("session_end >= earliest AND session_start <= latest")
        .select(*stored_sessions.columns)
    )

    spans = reopened.withColumnsRenamed(
        {"session_start": "first_seen", "session_end": "last_seen"}
    )
    spans = spans.unionByName(new_slots.drop("slot"))
    merged = (
        with_session_start(spans, "client_ip", "first_seen", "last_seen", gap_seconds)
        .groupBy("client_ip", "session_start")
        .agg(
            F.max("last_seen").alias("session_end"),
            *(F.sum(c).alias(c) for c in _SESSION_COUNT_COLUMNS),
        )
    )
    return merged.unionByName(
        reopened.withColumns({c: -F.col(c) for c in _SESSION_COUNT_COLUMNS})
    )


def follow_trending(
    requests: DataFrame,
    artists: DataFrame,
    out: str,
    interval: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the ``k`` most viewed artists per sliding window in ``<out>/rankings``.

    Windows are 24 hours long and slide every 6 hours. View counts are stored for all artists,
    since a late request can move any of them into an earlier window's top ``k``.
    """
    window = F.window("requested_at", "24 hours", "6 hours")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        term_counts = batch.groupBy(window, "term").agg(F.count("*").alias("views"))
        views = resolve_names(term_counts, "term", artists, "artist").withColumns(
            {
                "window_start": F.col("window.start"),
                "start_date": F.to_date("window.start"),
            }
        )
        totals = _VIEW_TOTALS.add(views, out, batch_name)
        top_artists = top_k_per_group(
            totals, ["window_start"], [F.desc("views"), "artist_id"], k
        )
        replace_partitions(
            top_artists.join(artists, "artist_id"), f"{out}/rankings", "start_date"
        )

    page_requests = usage.filter_artist_page_requests(requests).select(
        "requested_at", "term"
    )
    return start_foreach_batch(page_requests, out, process_batch, interval)


def read_trending_artists(spark: SparkSession, out: str) -> DataFrame:
    """Read the current output of `follow_trending`."""
    rankings = read_if_exists(
        spark, f"{out}/rankings", StructType.fromDDL(_RANKINGS_SCHEMA)
    )
    return rankings.drop("start_date")
