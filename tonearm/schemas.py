"""Table schemas and catalog integrity constraints."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_BOOLEAN = BooleanType()
_FLOAT = FloatType()
_INT = IntegerType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: list[str]) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# Track measure columns and their data types after cleaning.
TRACK_MEASURES = {
    "popularity": _INT,
    "duration_ms": _INT,
    "explicit": _BOOLEAN,
    "danceability": _FLOAT,
    "energy": _FLOAT,
    "key": _INT,
    "loudness": _FLOAT,
    "mode": _INT,
    "speechiness": _FLOAT,
    "acousticness": _FLOAT,
    "instrumentalness": _FLOAT,
    "liveness": _FLOAT,
    "valence": _FLOAT,
    "tempo": _FLOAT,
    "time_signature": _INT,
}
INT_MEASURES = tuple(
    name for name, data_type in TRACK_MEASURES.items() if data_type == _INT
)
FLOAT_MEASURES = tuple(
    name for name, data_type in TRACK_MEASURES.items() if data_type == _FLOAT
)

# The seven features on a scale of 0 to 1 that make up an audio fingerprint, in chart order.
AUDIO_FEATURES = (
    "energy",
    "danceability",
    "valence",
    "acousticness",
    "speechiness",
    "liveness",
    "instrumentalness",
)

# Maximum length, in code points, of each text column in the relational catalog.
MAX_TEXT_LENGTHS = {
    "track_id": 62,
    "track_name": 500,
    "album_name": 500,
    "artist_name": 255,
    "genre_name": 100,
}

GENRES = _schema(genre_id=_BIGINT, genre_name=_STRING)
ARTISTS = _schema(artist_id=_BIGINT, artist_name=_STRING)
TRACKS = _schema(
    id=_BIGINT,
    track_id=_STRING,
    track_name=_STRING,
    album_name=_STRING,
    **TRACK_MEASURES,
    genre_id=_BIGINT,
)
# Here track_id references the primary key tracks.id, not the external recording id tracks.track_id.
TRACK_ARTISTS = _schema(track_id=_BIGINT, artist_id=_BIGINT)

PRIMARY_KEYS = {
    "genres": ["genre_id"],
    "artists": ["artist_id"],
    "tracks": ["id"],
    "track_artists": ["track_id", "artist_id"],
}
REQUIRED_COLUMNS = {
    "genres": ["genre_id", "genre_name"],
    "artists": ["artist_id", "artist_name"],
    "tracks": ["id", "track_id"],
    "track_artists": ["track_id", "artist_id"],
}
# For each table, maps its foreign key columns to the tables they reference.
FOREIGN_KEYS = {
    "genres": {},
    "artists": {},
    "tracks": {"genre_id": "genres"},
    "track_artists": {"track_id": "tracks", "artist_id": "artists"},
}

# The named columns of a delivered track CSV. They follow an unnamed primary key column.
DELIVERY_COLUMNS = (
    "track_id",
    "artists",
    "album_name",
    "track_name",
    *TRACK_MEASURES,
    "track_genre",
)
RAW_CATALOG = _schema(
    line_no=_BIGINT, id=_BIGINT, **dict.fromkeys(DELIVERY_COLUMNS, _STRING)
)

ARTIST_FIELD = "master_metadata_album_artist_name"
TRACK_FIELD = "master_metadata_track_name"

PLAYS = _schema(
    seq=_BIGINT,
    ts=_STRING,
    username=_STRING,
    platform=_STRING,
    ms_played=_BIGINT,
    master_metadata_track_name=_STRING,
    master_metadata_album_artist_name=_STRING,
    track_id=_STRING,
    episode_name=_STRING,
    reason_start=_STRING,
    shuffle=_BOOLEAN,
    skipped=_BOOLEAN,
)
# Payload schema of a play message: every field except the arrival sequence number.
PLAY_EVENT = select_fields(PLAYS, PLAYS.names[1:])
# The fields of a play message that the listening reports and the feed read.
REPORTED_EVENT = select_fields(
    PLAYS,
    [
        "ts",
        "ms_played",
        ARTIST_FIELD,
        TRACK_FIELD,
        "platform",
        "skipped",
        "episode_name",
    ],
)

MESSAGES = _schema(msg_offset=_BIGINT, partition_id=_BIGINT, payload=_STRING)
APP_REQUESTS = _schema(
    seq=_BIGINT, requested_at=_TIMESTAMP, client_ip=_STRING, kind=_STRING, term=_STRING
)
ACCESS_LOG = _schema(ingest_ts=_TIMESTAMP, line=_STRING)

TABLES = {
    "genres": GENRES,
    "artists": ARTISTS,
    "tracks": TRACKS,
    "track_artists": TRACK_ARTISTS,
    "raw_catalog": RAW_CATALOG,
    "legacy_track_lines": _schema(file_name=_STRING, line=_STRING),
    "plays": PLAYS,
    "play_messages": MESSAGES,
    "history_files": _schema(
        file_path=_STRING, modified_at=_TIMESTAMP, content=_STRING
    ),
    "app_requests": APP_REQUESTS,
    "access_log": ACCESS_LOG,
    "log_files": _schema(file_name=_STRING, log_date=_STRING, content=_STRING),
}
