"""App usage analytics: searches, artist page views and search-to-view conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.catalog.names import resolve_names
from tonearm.functions.text import strip
from tonearm.functions.times import seconds_between
from tonearm.operators.as_of import join_as_of_forward
from tonearm.operators.skew import find_hot_keys

_USAGE_EVENT_SCHEMA = "event string, query string, artist string"


def searches(requests: DataFrame) -> DataFrame:
    """Return non-blank search requests, with the trimmed search term as ``query``."""
    search_requests = requests.filter(F.col("kind") == "search").withColumn(
        "query", strip("term")
    )
    return search_requests.filter(F.col("query") != "")


def filter_artist_page_requests(requests: DataFrame) -> DataFrame:
    """Return artist page requests with a non-null name, whether or not the artist exists."""
    return requests.filter((F.col("kind") == "artist") & F.col("term").isNotNull())


def count_requests_by_page(requests: DataFrame) -> DataFrame:
    """Count artist page ``requests`` per raw page name (``term``)."""
    return (
        filter_artist_page_requests(requests)
        .groupBy("term")
        .agg(F.count("*").alias("requests"))
    )


def match_artist_views(requests: DataFrame, artists: DataFrame) -> DataFrame:
    """Return page requests that match a known artist, with the resolved ``artist_id``."""
    return resolve_names(
        filter_artist_page_requests(requests),
        "term",
        artists,
        "artist",
        spread_by="seq",
    )


def build_usage_events(requests: DataFrame, artists: DataFrame) -> DataFrame:
    """Build a ``search`` event per search, even with no results, and an ``artist_view`` per view."""
    view_events = match_artist_views(requests, artists).select(
        "seq", F.lit("artist_view").alias("event"), F.col("term").alias("artist")
    )
    search_events = searches(requests).select(
        "seq", F.lit("search").alias("event"), "query"
    )
    return search_events.unionByName(view_events, allowMissingColumns=True)


def encode_usage(events: DataFrame) -> DataFrame:
    """Serialize usage events to JSON payloads with only ``event`` and that event type's field."""
    payload = F.to_json(
        F.struct("event", "query", "artist"), {"ignoreNullFields": "true"}
    )
    return events.select("seq", payload.alias("payload"))


def decode_usage(messages: DataFrame) -> DataFrame:
    """Deserialize the JSON messages produced by `encode_usage` into usage events."""
    decoded = messages.select(
        "seq", F.from_json("payload", _USAGE_EVENT_SCHEMA).alias("fields")
    )
    return decoded.select("seq", "fields.*")


def compute_search_conversions(
    requests: DataFrame, artists: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Join each search to the same client's first artist view within ``within_seconds``, if any."""
    join_cols = ["client_ip", "requested_at"]
    matched = join_as_of_forward(
        searches(requests).select(*join_cols, "seq", "query"),
        match_artist_views(requests, artists).select(*join_cols, "seq", "artist_id"),
        *join_cols,
        within_seconds,
        hot=find_hot_keys(requests, "client_ip"),
    )
    wait_seconds = seconds_between(F.col("requested_at"), F.col("next.requested_at"))
    return matched.select(
        "seq",
        "query",
        F.col("next.seq").alias("view_seq"),
        "next.artist_id",
        wait_seconds.cast("double").alias("wait_seconds"),
    )
