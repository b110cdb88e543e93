"""Parse uploaded history files, each of which should contain one JSON array of play events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.functions.json_source import source_elements
from tonearm.functions.strict_json import array_elements
from tonearm.functions.text import file_name
from tonearm.listening.messages import decode_messages
from tonearm.operators.columns import with_computed
from tonearm.operators.skew import salted_lookup
from tonearm.sources.history import HISTORY_FILE_PATTERN
from tonearm.sources.whole_files import filename_matches
from tonearm.workspace import materialize

_INSPECTION_SCHEMA = schemas.select_fields(
    schemas.PLAYS, ["ts", schemas.ARTIST_FIELD, "ms_played"]
)


def file_counts(files: DataFrame) -> DataFrame:
    """Count the ``events`` in each file. The count is null if the file isn't ``readable``."""
    event_count = F.array_size(source_elements("content")).cast("bigint")
    return with_computed(files, "events", event_count).select(
        "file_path",
        file_name("file_path").alias("file_name"),
        F.col("events").isNotNull().alias("readable"),
        "events",
    )


def explode_history_files(files: DataFrame) -> DataFrame:
    """Return one row per array element, in order, with its ``position`` and raw JSON ``payload``.

    A file that has no elements, or that isn't ``readable``, yields one row with a null position.
    """
    return with_computed(files, "elements", source_elements("content")).select(
        "file_path",
        "size_bytes",
        F.col("elements").isNotNull().alias("readable"),
        F.posexplode_outer("elements").alias("position", "payload"),
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """List non-empty history files, setting ``original_path`` on duplicates of an earlier file.

    ``files`` must also have a ``modified_at`` column. The comparison ignores JSON whitespace and
    escaping but is order-sensitive. Only each file's digest is shuffled, never its events.
    """
    history_files = files.filter(filename_matches("file_path", HISTORY_FILE_PATTERN))
    normalised_elements = array_elements(
        F.try_validate_utf8(F.col("content").cast("string"))
    )
    digests = with_computed(history_files, "elements", normalised_elements).select(
        "file_path",
        "modified_at",
        F.array_size("elements").cast("bigint").alias("events"),
        F.sha2(F.array_join("elements", ","), 256).alias("digest"),
    )
    digests = materialize(digests.filter(F.col("events") > 0), "digests")
    first_path = F.min(F.struct("modified_at", "file_path"))["file_path"].alias(
        "first_path"
    )
    first_uploads = digests.groupBy("digest").agg(first_path)
    joined = salted_lookup(digests, first_uploads, "digest", spread_by="file_path")
    original_path = F.nullif("first_path", "file_path").alias("original_path")
    return joined.select("file_path", "events", original_path)


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return published messages with ``field_count`` and three key fields to verify ingestion."""
    field_count = F.when(F.col("decoded"), F.array_size(F.json_object_keys("payload")))
    return decode_messages(messages, _INSPECTION_SCHEMA).select(
        "file_path",
        "position",
        "payload",
        field_count.alias("field_count"),
        "ts",
        F.col(schemas.ARTIST_FIELD).alias("artist"),
        "ms_played",
    )
