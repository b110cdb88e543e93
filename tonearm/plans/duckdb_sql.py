"""DuckDB reference queries that define the expected output of the batch jobs."""

from tonearm.catalog import duckdb_sql as catalog
from tonearm.functions.duckdb_sql import parse_finite_float, name_key, rank_query, strip
from tonearm.listening import duckdb_sql as listening
from tonearm.schemas import TRACK_MEASURES, TRACKS
from tonearm.traffic.access_log import REQUEST_FIELDS, REQUEST_PATTERN
from tonearm.traffic.duckdb_sql import ARTIST_KEYS

MEASURE_COLUMNS = ", ".join(f'"{name}"' for name in TRACK_MEASURES)

# CTEs for the delivery's accepted rows, the first row per id, and the exploded artist credits.
DELIVERY_CTES = f"""
accepted AS (
    SELECT *, {name_key("track_genre")} AS genre_key FROM ({catalog.CLEAN_DELIVERY})
    WHERE id IS NOT NULL
), first_rows AS (
    SELECT * FROM accepted QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
), credits AS (
    SELECT line_no, id, place, {strip("piece")} AS name, {name_key("name")} AS name_key
    FROM (SELECT line_no, id, unnest(string_split(artists, ';')) AS piece,
                 generate_subscripts(string_split(artists, ';'), 1) AS place FROM accepted)
)
"""

CATALOG_INCREMENTAL_LOAD = f"""
WITH {DELIVERY_CTES}, resolved AS (
    SELECT DISTINCT id AS track_id, name_key, artist_id
    FROM credits LEFT JOIN ({ARTIST_KEYS}) USING (name_key)
), growth(table_name, rows_before, rows_inserted) AS (
    SELECT 'genres', (SELECT count(*) FROM genres), count(DISTINCT genre_key)
    FROM accepted ANTI JOIN genres ON genre_key = {name_key("genre_name")}
    UNION ALL
    SELECT 'artists', (SELECT count(*) FROM artists), count(DISTINCT name_key)
    FROM resolved WHERE artist_id IS NULL
    UNION ALL
    SELECT 'tracks', (SELECT count(*) FROM tracks), count(*)
    FROM first_rows ANTI JOIN tracks USING (id)
    UNION ALL
    SELECT 'track_artists', (SELECT count(*) FROM track_artists), count(*)
    FROM resolved ANTI JOIN track_artists USING (track_id, artist_id)
)
SELECT *, rows_before + rows_inserted AS rows_after FROM growth
"""

TRACK_INSERT_IF_ABSENT = f"""
WITH {DELIVERY_CTES}
SELECT *, false AS is_new FROM tracks
UNION ALL
SELECT id, coalesce(track_id, ''), track_name, album_name, {MEASURE_COLUMNS},
       (SELECT min(genre_id) FROM genres WHERE {name_key("genre_name")} = genre_key), true
FROM first_rows ANTI JOIN tracks USING (id)
"""

TRACK_ARTIST_LINKS = f"""
WITH {DELIVERY_CTES}
SELECT track_id, artist_id, bool_and(is_new) AS is_new
FROM (SELECT *, false AS is_new FROM track_artists
      UNION ALL
      SELECT id, artist_id, true FROM credits JOIN ({ARTIST_KEYS}) USING (name_key))
GROUP BY track_id, artist_id
"""


def _merged_names_sql(entity: str, names_query: str) -> str:
    return f"""
    WITH {DELIVERY_CTES}, offered AS (
        SELECT name_key, first(name ORDER BY line_no, place) AS name,
               count(DISTINCT line_no) AS delivered_rows
        FROM ({names_query}) WHERE name IS NOT NULL GROUP BY name_key
    )
    SELECT coalesce({entity}_name, name) AS {entity}_name, {entity}_id AS stored_id,
           coalesce(delivered_rows, 0) AS delivered_rows
    FROM {entity}s FULL JOIN offered ON {name_key(f"{entity}_name")} = name_key
    """


# The ids assigned to new names are unspecified, so these two queries omit that column.
MERGED_GENRE_NAMES = _merged_names_sql(
    "genre",
    "SELECT line_no, 1 AS place, track_genre AS name, genre_key AS name_key FROM accepted",
)
MERGED_ARTIST_NAMES = _merged_names_sql("artist", "SELECT * FROM credits")

TRACK_POPULARITY_UPSERT = f"""
WITH {DELIVERY_CTES}, latest AS (
    SELECT id, arg_max(popularity, line_no) AS delivered FROM accepted
    WHERE popularity IS NOT NULL GROUP BY id
)
SELECT id, popularity AS previous_popularity, coalesce(delivered, popularity) AS popularity,
       CASE WHEN tracks.id IS NULL THEN 'inserted'
            WHEN delivered IS NULL OR delivered = tracks.popularity THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM tracks FULL JOIN latest USING (id)
"""

CATALOG_DATABASE_LOAD = f"""
SELECT id, left(track_id, 62) AS track_id, left(track_name, 500) AS track_name,
       left(album_name, 500) AS album_name, {MEASURE_COLUMNS}, left(genre_name, 100) AS genre_name,
       (SELECT count(DISTINCT artist_id) FROM track_artists l JOIN artists USING (artist_id)
        WHERE l.track_id = tracks.id) AS artist_count
FROM tracks LEFT JOIN genres ON genres.genre_id = tracks.genre_id
WHERE tracks.genre_id IS NULL OR genres.genre_id IS NOT NULL
"""

WAREHOUSE_SNAPSHOT = (
    "SELECT tracks.*, genre_name FROM tracks LEFT JOIN genres USING (genre_id)"
)


def _unpivot_report_sql(
    report_name: str, query: str, label_col: str, *measures: str
) -> str:
    values = ", ".join(f"{measure}::DOUBLE" for measure in measures)
    return f"""
    SELECT '{report_name}' AS report, {label_col}::VARCHAR AS label, unnest({list(measures)}) AS measure,
           unnest([{values}]) AS value
    FROM ({query})
    """


_AVERAGES = ("avg_popularity", "avg_energy")
CATALOG_REPORT_SUITE = " UNION ALL ".join(
    [
        _unpivot_report_sql(
            "Q1",
            catalog.TOP_TRACKS,
            "track_name",
            "popularity",
            "energy",
            "danceability",
        ),
        _unpivot_report_sql("Q2", catalog.GENRE_ENERGY, "genre_name", "avg_energy"),
        _unpivot_report_sql(
            "Q3", catalog.GENRE_PROFILE, "genre_name", *_AVERAGES, "avg_danceability"
        ),
        _unpivot_report_sql(
            "Q4", catalog.GENRE_TRACK_COUNTS, "genre_name", "track_count"
        ),
        _unpivot_report_sql(
            "Q5", catalog.EXPLICIT_STATS, "explicit", "track_count", *_AVERAGES
        ),
        _unpivot_report_sql("Q6", catalog.FASTEST_GENRES, "genre_name", "avg_tempo"),
        _unpivot_report_sql(
            "Q7", catalog.DANCEABLE_GENRES, "genre_name", "avg_danceability"
        ),
        _unpivot_report_sql("Q8", catalog.LOUDEST_GENRES, "genre_name", "avg_loudness"),
        _unpivot_report_sql(
            "Q9", catalog.DURATION_BUCKETS, "duration_bucket", "track_count"
        ),
        _unpivot_report_sql(
            "Q10",
            catalog.ACOUSTIC_GENRES,
            "genre_name",
            "avg_acousticness",
            "avg_energy",
        ),
    ]
)

HOME_PAGE_TABLES = f"""
SELECT rank, track_name, coalesce(popularity, 0) AS popularity,
       printf('%.2f', round(coalesce(energy, 0)::DOUBLE * 100) / 100) AS energy_text,
       printf('%.2f', round(coalesce(danceability, 0)::DOUBLE * 100) / 100) AS danceability_text
FROM ({catalog.TOP_TRACKS})
"""

PLAY_TOPIC_DECODE = f"""
SELECT partition_id, msg_offset, {listening.decoded_fields_sql("payload")} FROM play_messages
"""

LISTENING_REPORT = f"""
WITH plays AS (SELECT * FROM ({PLAY_TOPIC_DECODE}) WHERE decoded)
SELECT 'top_artists' AS section, artist AS label, rank, hours AS value
    FROM ({listening.TOP_LISTENED_ARTISTS})
UNION ALL SELECT 'top_tracks', track_label, rank, hours FROM ({listening.TOP_LISTENED_TRACKS})
UNION ALL SELECT 'platforms', platform, rank, plays FROM ({listening.TOP_PLATFORMS})
UNION ALL SELECT 'most_skipped', artist, rank, skips FROM ({listening.MOST_SKIPPED_ARTISTS})
UNION ALL SELECT 'total_events', 'all', NULL, total_events FROM ({listening.LISTENING_TOTALS})
UNION ALL SELECT 'total_hours', 'all', NULL, total_hours FROM ({listening.LISTENING_TOTALS})
UNION ALL SELECT 'hours_by_year', play_year::VARCHAR, NULL, hours FROM ({listening.HOURS_BY_YEAR})
UNION ALL SELECT 'hour_of_day', play_hour::VARCHAR, NULL, plays FROM ({listening.PLAYS_BY_HOUR})
"""

LATEST_PLAY_FEED = rank_query(
    f"""
    SELECT partition_id, msg_offset, {listening.FEED_COLUMNS} FROM ({PLAY_TOPIC_DECODE})
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset DESC) <= 10 AND decoded
    """,
    "partition_id, msg_offset",
    10,
)

REQUEST_WAREHOUSE_LOAD = rf"""
WITH lines AS (
    SELECT 'archive' AS source, unnest(string_split(content, chr(10))) AS line FROM log_files
    UNION ALL SELECT 'live', line FROM access_log),
fields AS (
    SELECT source, unnest(regexp_extract(line, '^{REQUEST_PATTERN}$', {REQUEST_FIELDS}))
    FROM lines),
timed AS (
    SELECT *, try_strptime(time_text[:20], '%d/%b/%Y:%H:%M:%S')
              - to_minutes(try((time_text[22] || '1')::INTEGER
                               * (time_text[23:24]::INTEGER * 60 + time_text[25:]::INTEGER)))
              AS requested_at
    FROM fields
    WHERE regexp_full_match(time_text,
        '\d\d/[A-Z][a-z][a-z]/\d\d\d\d:\d\d:\d\d:\d\d [+-]([01]\d|2[0-3])[0-5]\d'))
SELECT requested_at::DATE AS request_date, requested_at, source, client_ip,
       nullif(remote_user, '-') AS remote_user, method, target, protocol, status::INTEGER AS status,
       body_bytes::BIGINT AS body_bytes, nullif(referer, '-') AS referer,
       nullif(agent, '-') AS agent
FROM timed WHERE requested_at IS NOT NULL
"""


def _parse_legacy_field_sql(field_name: str) -> str:
    cell_sql = f"cells[{sorted(TRACKS.names).index(field_name) + 1}]"
    data_type = TRACKS[field_name].dataType.simpleString()
    if data_type in ("string", "float"):
        return cell_sql if data_type == "string" else parse_finite_float(cell_sql)
    pattern = "(?i)true|false|1|0" if data_type == "boolean" else r"[+-]?\d+"
    return f"if(regexp_full_match({cell_sql}, '{pattern}'), try_cast({cell_sql} AS {data_type}), NULL)"


LEGACY_EXPORT_MIGRATION = rf"""
WITH split AS (SELECT DISTINCT line, string_split(line, chr(9)) AS p FROM legacy_track_lines),
divided AS (SELECT *, unnest(range(len(p) - 19)) AS shift FROM split),
cut AS (
    SELECT line, len(p) > 20 AS repaired, list_transform(
        [p[1], array_to_string(p[2:2 + shift], chr(9))] || p[3 + shift:18 + shift]
            || [array_to_string(p[19 + shift:-2], chr(9)), p[-1]],
        lambda cell: if(cell IN ('null', '\N'), NULL, cell)) AS cells
    FROM divided),
recovered AS (
    SELECT line, {", ".join(f'{_parse_legacy_field_sql(name)} AS "{name}"' for name in TRACKS.names)}, repaired
    FROM cut
    WHERE id IS NOT NULL AND track_id IS NOT NULL AND list_count(cells) =
          {" + ".join(f'("{name}" IS NOT NULL)::INTEGER' for name in TRACKS.names)}
    QUALIFY count(*) OVER (PARTITION BY line) = 1)
SELECT r.* EXCLUDE (line) REPLACE (g.genre_id AS genre_id)
FROM recovered r LEFT JOIN genres g ON r.genre_id = g.genre_id
WHERE id NOT IN (SELECT id FROM tracks) QUALIFY line = min(line) OVER (PARTITION BY id)
"""
