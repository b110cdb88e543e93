"""DuckDB reference SQL that defines the expected results of the catalog queries."""

from tonearm import schemas
from tonearm.catalog.cleaning import MISSING_MARKERS
from tonearm.functions.duckdb_sql import (
    parse_finite_float,
    name_key,
    rank_query,
    rounded_mean,
    strip,
    parse_truncated_int,
)


def _nullify_missing(column: str) -> str:
    return f'if("{column}" IN {MISSING_MARKERS}, NULL, "{column}")'


def _cast_cell(column: str) -> str:
    if column not in schemas.TRACK_MEASURES:
        return _nullify_missing(column)
    trimmed = strip(_nullify_missing(column))
    casts_by_type = {
        "int": parse_truncated_int(trimmed),
        "float": parse_finite_float(trimmed),
        "boolean": f"lower({trimmed}) = 'true'",
    }
    return casts_by_type[schemas.TRACK_MEASURES[column].simpleString()]


CLEAN_DELIVERY = f"""
SELECT line_no, id, {", ".join(f'{_cast_cell(column)} AS "{column}"' for column in schemas.DELIVERY_COLUMNS)}
FROM raw_catalog
"""

_GENRE_STATS = f"""
SELECT genre_name, count(*) AS track_count,
       {rounded_mean("popularity", 1)} AS avg_popularity,
       {rounded_mean("tempo", 1)} AS avg_tempo,
       {rounded_mean("loudness", 2)} AS avg_loudness,
       {rounded_mean("energy", 3)} AS avg_energy,
       {rounded_mean("danceability", 3)} AS avg_danceability,
       {rounded_mean("acousticness", 3)} AS avg_acousticness
FROM tracks JOIN genres USING (genre_id)
GROUP BY genre_name
"""


def _genre_ranking_sql(limit: int | None, *measures: str) -> str:
    base_query = f"SELECT genre_name, {', '.join(measures)} FROM ({_GENRE_STATS})"
    return rank_query(base_query, f"{measures[0]} DESC NULLS LAST, genre_name", limit)


GENRE_ENERGY = _genre_ranking_sql(None, "avg_energy")
GENRE_PROFILE = _genre_ranking_sql(
    15, "avg_popularity", "avg_energy", "avg_danceability"
)
GENRE_TRACK_COUNTS = _genre_ranking_sql(10, "track_count")
FASTEST_GENRES = _genre_ranking_sql(10, "avg_tempo")
DANCEABLE_GENRES = _genre_ranking_sql(10, "avg_danceability")
LOUDEST_GENRES = _genre_ranking_sql(10, "avg_loudness")
ACOUSTIC_GENRES = _genre_ranking_sql(10, "avg_acousticness", "avg_energy")

TOP_TRACKS = rank_query(
    """
    SELECT track_name, max(popularity) AS popularity, max(energy) AS energy,
           max(danceability) AS danceability
    FROM tracks GROUP BY track_name
    """,
    "popularity DESC NULLS LAST, track_name NULLS LAST",
    20,
)

EXPLICIT_STATS = f"""
SELECT explicit, count(*) AS track_count,
       {rounded_mean("popularity", 1)} AS avg_popularity, {rounded_mean("energy", 3)} AS avg_energy
FROM tracks GROUP BY explicit
"""

DURATION_BUCKETS = """
SELECT if(duration_ms < 300000, if(duration_ms < 180000, 'short (<3min)', 'medium (3-5min)'),
          'long (>5min)') AS duration_bucket,
       count(*) AS track_count
FROM tracks GROUP BY ALL
"""

CATALOG_TOTALS = """
SELECT (SELECT count(*) FROM tracks) AS track_count,
       (SELECT count(*) FROM artists) AS artist_count,
       (SELECT count(*) FROM genres) AS genre_count
"""

CATALOG_CONSTRAINT_CHECK = f"""
SELECT 'genres' AS table_name, 'primary_key' AS rule,
       count(*) - count(DISTINCT [genre_id]) AS violations FROM genres
UNION ALL SELECT 'artists', 'primary_key', count(*) - count(DISTINCT [artist_id]) FROM artists
UNION ALL SELECT 'tracks', 'primary_key', count(*) - count(DISTINCT [id]) FROM tracks
UNION ALL SELECT 'track_artists', 'primary_key', count(*) - count(DISTINCT [track_id, artist_id])
    FROM track_artists
UNION ALL SELECT 'genres', 'not_null', count(*)
    FROM genres WHERE genre_id IS NULL OR genre_name IS NULL
UNION ALL SELECT 'artists', 'not_null', count(*)
    FROM artists WHERE artist_id IS NULL OR artist_name IS NULL
UNION ALL SELECT 'tracks', 'not_null', count(*) FROM tracks WHERE id IS NULL OR track_id IS NULL
UNION ALL SELECT 'track_artists', 'not_null', count(*)
    FROM track_artists WHERE track_id IS NULL OR artist_id IS NULL
UNION ALL SELECT 'genres', 'unique_name',
    count(genre_name) - count(DISTINCT {name_key("genre_name")}) FROM genres
UNION ALL SELECT 'artists', 'unique_name',
    count(artist_name) - count(DISTINCT {name_key("artist_name")}) FROM artists
UNION ALL SELECT 'genres', 'max_length', count(*) FROM genres WHERE length(genre_name) > 100
UNION ALL SELECT 'artists', 'max_length', count(*) FROM artists WHERE length(artist_name) > 255
UNION ALL SELECT 'tracks', 'max_length', count(*) FROM tracks
    WHERE length(track_id) > 62 OR length(track_name) > 500 OR length(album_name) > 500
UNION ALL SELECT 'tracks', 'genre_reference', count(genre_id)
    FROM tracks ANTI JOIN genres USING (genre_id)
UNION ALL SELECT 'track_artists', 'track_reference', count(l.track_id)
    FROM track_artists l ANTI JOIN tracks t ON l.track_id = t.id
UNION ALL SELECT 'track_artists', 'artist_reference', count(artist_id)
    FROM track_artists ANTI JOIN artists USING (artist_id)
"""

_OUT_OF_RANGE = {
    "popularity": "value NOT BETWEEN 0 AND 100",
    **dict.fromkeys(schemas.AUDIO_FEATURES, "value NOT BETWEEN 0 AND 1"),
    "track_id": "length(value) > 62",
    "track_name": "length(value) > 500",
    "album_name": "length(value) > 500",
    "track_genre": "length(value) > 100",
    "artists": f"list_max([length({strip('name')}) FOR name IN string_split(value, ';')]) > 255",
}

CATALOG_DELIVERY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count(cell) AS missing,
           count(cell) - count(value) AS unreadable,
           count(*) FILTER ({_OUT_OF_RANGE.get(column, "false")}) AS out_of_range,
           count(value) - out_of_range AS accepted
    FROM (
        SELECT {_nullify_missing(column)} AS cell,
               if('{column}' = 'explicit' AND lower({strip("cell")}) NOT IN ('true', 'false'),
                  NULL, {_cast_cell(column)}) AS value
        FROM raw_catalog
    )
    """ for column in schemas.DELIVERY_COLUMNS)

GENRE_ACOUSTIC_ENERGY_CORRELATION = """
SELECT genre_name, count(*) AS pairs,
       if(count(DISTINCT acousticness) > 1 AND count(DISTINCT energy) > 1,
          corr(energy, acousticness), NULL) AS correlation,
       if(count(DISTINCT acousticness) > 1, regr_slope(energy, acousticness), NULL) AS slope
FROM tracks JOIN genres USING (genre_id)
WHERE acousticness IS NOT NULL AND energy IS NOT NULL
GROUP BY genre_name
"""

RECORDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE songs AS (
    SELECT id, artist_id, duration_ms::BIGINT AS ms, {name_key(strip("track_name"))} AS title
    FROM tracks t JOIN track_artists l ON l.track_id = t.id
    WHERE {strip("track_name")} <> ''
), ties AS (
    SELECT a.id, b.id AS other FROM tracks a JOIN tracks b USING (track_id) WHERE track_id <> ''
    UNION
    SELECT a.id, b.id FROM songs a JOIN songs b USING (artist_id, title)
    WHERE abs(a.ms - b.ms) <= 2000
), reach AS (
    SELECT id, id AS reached FROM tracks
    UNION
    SELECT reach.id, other FROM reach JOIN ties ON ties.id = reached
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY popularity DESC NULLS LAST, id) = 1
           AS is_best
FROM tracks JOIN (SELECT id, min(reached) AS group_id FROM reach GROUP BY id) USING (id)
"""
