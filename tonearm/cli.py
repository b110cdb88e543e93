"""Command-line interface with one subcommand per job.

Each command is a function below. Its parameters after ``spark`` become positional arguments, or
options if they have a default.
"""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tonearm.artists import pages
from tonearm.artists.search import search_artists
from tonearm.catalog import cleaning
from tonearm.listening.history import file_counts
from tonearm.listening.messages import FEED_LENGTH
from tonearm.plans import listening, loading, logs, reporting, requests
from tonearm.session import build_session
from tonearm.sources.catalog_store import CatalogStore
from tonearm.sources.database import Database
from tonearm.sources.delivery import read_delivery
from tonearm.sources.history import read_history_files
from tonearm.sources.log_archive import LogArchive, stream_log_lines
from tonearm.sources.tables import (
    Catalog,
    read_catalog,
    read_table,
    read_tables,
    store_table,
    stream_table,
)
from tonearm.sources.topics import open_topic, read_tail
from tonearm.sources.warehouse import Warehouse
from tonearm.sources.whole_files import decode_uri
from tonearm.streaming import history as history_stream
from tonearm.streaming import logs as log_streams
from tonearm.streaming import plays as play_streams
from tonearm.streaming import requests as request_streams
from tonearm.traffic.archive import previews
from tonearm.workspace import cleanup_workspace

_QUERY_PACKAGES = (
    "catalog",
    "artists",
    "listening",
    "traffic",
    "models",
    "plans",
    "streaming",
)
_CREDENTIAL_ENV_VARS = {
    "user": "TONEARM_DATABASE_USER",
    "password": "TONEARM_DATABASE_PASSWORD",
}
_CATALOG_NAME = "music_catalog"
_WAREHOUSE_NAME = "music_warehouse"
_MAX_DISPLAY_ROWS = 100

_ARGUMENT_HELP = {
    "archive": "folder of the log archive, with one subfolder per day",
    "catalog": "folder of the four catalog tables, or where it is only read, a jdbc: URL",
    "catalog_name": "the catalog's database in Spark SQL; by default, %(default)s",
    "csv": "the delivered CSV file, or a folder of its parts",
    "data": "folder with the tables, each as <name>.parquet",
    "days": "comma-separated days; by default, all",
    "interval": "keep running, with a batch as often as this, such as '120 seconds'",
    "load_name": "the name under which this load is recorded; a rerun replaces that record",
    "names": "comma-separated reports out of Q1 to Q10; by default, all",
    "out": "folder for the job's results",
    "topic": "kafka://host:port/name, or a folder that stands for the topic",
    "uploads": "folder with one subfolder per uploaded export",
    "warehouse": "folder of the tab-separated copies",
    "warehouse_name": "the warehouse's database in Spark SQL; by default, %(default)s",
}

_COMMANDS: list[Callable] = []


def _command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


def _configure_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database.configured(spark, url, **credentials)


def _load_catalog(spark: SparkSession, location: str) -> Catalog:
    if location.startswith("jdbc:"):
        return _configure_database(spark, location).read()
    return read_catalog(spark, location)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name. Each runs on a folder of tables."""
    modules = [
        import_module(f"tonearm.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@_command
def query(spark, query_name, data, out=None):
    """Run one query on a folder of tables, and store its result as <out>/<query_name>."""
    result = get_available_queries()[query_name](spark, data)
    return store_table(result, out, query_name) if out else result


@_command
def audit_delivery(spark, csv):
    """Count the missing, unparseable and out-of-range values in a delivery."""
    return cleaning.audit_delivery(read_delivery(spark, csv))


@_command
def load_catalog(spark, csv, catalog, load_name="latest", catalog_name=_CATALOG_NAME):
    """Merge a delivery into a catalog, creating the catalog if it does not exist."""
    store = CatalogStore(spark, catalog_name, catalog)
    return loading.load_delivery(read_delivery(spark, csv), store, load_name)


@_command
def upsert_popularity(spark, csv, catalog, out):
    """Upsert a delivery into the current popularity table."""
    tracks = _load_catalog(spark, catalog).tracks
    changes = loading.upsert_popularity(read_delivery(spark, csv), tracks, out)
    return changes.groupBy("outcome").count()


@_command
def load_database(spark, catalog, url):
    """Insert a catalog into the relational database at a jdbc: URL."""
    loading.load_database(
        _load_catalog(spark, catalog), _configure_database(spark, url)
    )


@_command
def refresh_warehouse(spark, catalog, warehouse, warehouse_name=_WAREHOUSE_NAME):
    """Overwrite the warehouse's tracks, artists and genres tables."""
    target = Warehouse(spark, warehouse_name, warehouse)
    reporting.refresh_warehouse(_load_catalog(spark, catalog), target)


@_command
def scan_legacy_export(spark, export, warehouse, out, warehouse_name=_WAREHOUSE_NAME):
    """Register a legacy TSV export in the warehouse, and store its typed rows."""
    target = Warehouse(spark, warehouse_name, warehouse)
    target.create()
    tracks = cleaning.parse_legacy_lines(target.attach_lines("legacy_tracks", export))
    return store_table(tracks, out, "legacy_tracks")


@_command
def migrate_legacy_export(
    spark, export, catalog, load_name="legacy", catalog_name=_CATALOG_NAME
):
    """Load the recoverable tracks of a legacy TSV export into a catalog."""
    raw_lines = spark.read.text(export, lineSep="\n", recursiveFileLookup=True)
    lines = raw_lines.select(decode_uri("_metadata.file_name"), "value").toDF(
        "file_name", "line"
    )
    store = CatalogStore(spark, catalog_name, catalog)
    return (
        loading.migrate_legacy_export(lines, store, load_name)
        .groupBy("repaired")
        .count()
    )


@_command
def run_reports(spark, catalog, out, names=None):
    """Store the catalog reports as result tables."""
    tables = _load_catalog(spark, catalog)
    report_names = names.split(",") if names else list(reporting.REPORTS)
    return reporting.unpivot_reports(
        reporting.run_reports(tables.tracks, tables.genres, out, report_names)
    )


@_command
def delivery_to_report(
    spark,
    csv,
    catalog,
    warehouse,
    out,
    catalog_name=_CATALOG_NAME,
    warehouse_name=_WAREHOUSE_NAME,
):
    """Load a delivery, refresh the warehouse and store the genre profile."""
    store = CatalogStore(spark, catalog_name, catalog)
    target = Warehouse(spark, warehouse_name, warehouse)
    return reporting.delivery_to_report(read_delivery(spark, csv), store, target, out)


@_command
def home_page(spark, catalog, out):
    """Export the home page's tables as JSON."""
    return reporting.publish_home_page(_load_catalog(spark, catalog), out)["top_tracks"]


@_command
def search(spark, catalog, text):
    """List the artists whose name contains the search text."""
    return search_artists(_load_catalog(spark, catalog).artists, text)


@_command
def artist(spark, catalog, name):
    """Show one artist's profile and tracks."""
    artist_catalog = pages.filter_catalog_by_artist(_load_catalog(spark, catalog), name)
    pages.profiles(artist_catalog).show(truncate=False, vertical=True)
    return pages.build_discographies(artist_catalog).orderBy("rank")


@_command
def count_history(spark, uploads, out):
    """Count the events in each uploaded history file."""
    return store_table(
        file_counts(read_history_files(spark, uploads)), out, "file_counts"
    )


@_command
def ingest_history(spark, uploads, topic, out, interval=None):
    """Publish the events of newly uploaded history files."""
    streaming_query = history_stream.ingest_history(
        spark, uploads, open_topic(topic), out, interval
    )
    streaming_query.awaitTermination()


@_command
def uploads_to_report(spark, uploads, topic, out):
    """Publish new history files, and export summary metrics for each upload."""
    return listening.run_listening_report_pipeline(
        spark, uploads, open_topic(topic), out
    )


@_command
def replay_plays(spark, data, topic):
    """Publish the stored plays to a topic."""
    listening.replay_plays(read_table(spark, data, "plays"), open_topic(topic))


@_command
def decode_topic(spark, topic, out):
    """Store the play topic's messages as typed events and rejected records."""
    return listening.decode_topic(open_topic(topic).read(spark), out)


@_command
def listening_report(spark, topic, out):
    """Export the eight listening report sections for the entire play topic."""
    results = listening.export_listening_report(open_topic(topic).read(spark), out)
    return results.orderBy("section", "rank", "label")


@_command
def latest_plays(spark, topic, out):
    """Export the play topic's latest messages as a feed."""
    return listening.export_latest_feed(
        read_tail(spark, open_topic(topic), FEED_LENGTH), out
    )


@_command
def follow_listening(spark, topic, out, interval=None):
    """Update the eight listening report sections from the play stream."""
    play_streams.follow_listening(
        open_topic(topic).stream(spark), out, interval
    ).awaitTermination()


@_command
def follow_distinct_plays(spark, data, out, interval=None):
    """Maintain a table of deduplicated plays."""
    plays = stream_table(spark, data, "plays")
    play_streams.follow_distinct_plays(plays, out, interval).awaitTermination()


@_command
def follow_genre_days(spark, data, out, interval=None):
    """Maintain a table of daily listening metrics per genre."""
    plays = stream_table(spark, data, "plays")
    tables = read_tables(spark, data, "tracks", "genres")
    play_streams.follow_genre_days(plays, *tables, out, interval).awaitTermination()


@_command
def publish_usage(spark, data, topic, out, interval=None):
    """Publish an event for each search and artist view."""
    app_requests = stream_table(spark, data, "app_requests")
    artists = read_table(spark, data, "artists")
    streaming_query = request_streams.publish_usage(
        app_requests, artists, open_topic(topic), out, interval
    )
    streaming_query.awaitTermination()


@_command
def follow_sessions(spark, data, out, interval=None):
    """Maintain a table of visitor sessions."""
    app_requests = stream_table(spark, data, "app_requests")
    request_streams.follow_sessions(app_requests, out, interval).awaitTermination()


@_command
def follow_trending(spark, data, out, interval=None):
    """Maintain the rankings of the most viewed artists."""
    app_requests = stream_table(spark, data, "app_requests")
    artists = read_table(spark, data, "artists")
    request_streams.follow_trending(
        app_requests, artists, out, interval
    ).awaitTermination()


@_command
def archive_logs(spark, rotated_logs, archive, out, interval=None):
    """Copy lines from a folder of rotated log files into the date-partitioned archive."""
    lines = stream_log_lines(spark, rotated_logs)
    log_streams.archive_lines(
        lines, LogArchive(spark, archive), out, interval
    ).awaitTermination()


@_command
def follow_error_rates(spark, rotated_logs, out, interval=None):
    """Track server error rates from a folder of rotated log files, and show the alerts."""
    lines = stream_log_lines(spark, rotated_logs)
    log_streams.follow_error_rates(lines, out, interval).awaitTermination()
    return log_streams.error_rates(spark, out).filter("alert")


@_command
def monitor_logs(spark, archive, out):
    """Export a listing of the archive's newest files, and a parsed preview of the first."""
    logs.export_listing(LogArchive(spark, archive), out)
    return logs.export_monitor_feed(LogArchive(spark, archive), out)


@_command
def preview_logs(spark, archive, out, days=None):
    """Store a preview of every archive file."""
    files = LogArchive(spark, archive).files(days.split(",") if days else None)
    return store_table(previews(files), out, "previews")


@_command
def compact_logs(spark, archive, compacted, days=None):
    """Compact an archive's daily partitions into a few large files in a second archive."""
    source = LogArchive(spark, archive)
    target = LogArchive(spark, compacted)
    return logs.compact_archive(source, target, days.split(",") if days else None)


@_command
def load_requests(spark, archive, out, days=None):
    """Load or reload daily partitions of the log archive into the typed table <out>/requests."""
    source = LogArchive(spark, archive)
    for day in days.split(",") if days else source.days():
        requests.load_requests(source.lines([day]), "archive", out, day)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonearm")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if name == "query_name":
        parser.add_argument(
            name, choices=get_available_queries(), metavar=name, help="%(choices)s"
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(name, help=_ARGUMENT_HELP.get(name))
    else:
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, default=parameter.default, help=_ARGUMENT_HELP.get(name)
        )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and show the first rows of its result, if any."""
    kwargs = dict(vars(args))
    result = kwargs.pop("function")(spark, **kwargs)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session(f"tonearm {args.function.__name__}") as spark:
        try:
            run(spark, args)
        finally:
            cleanup_workspace(spark)
